"""Small crash tables built by hand for edge-case tests.  Every value here
is made up for the tests."""

from __future__ import annotations

import datetime as dt

from roadlens import schema

T0 = dt.datetime(2021, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)


def rows_df(spark, table: str, rows: list[dict]):
    """A DataFrame with the full schema of ``table``; missing fields NULL."""
    names = list(schema.TABLES[table])
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema.struct_type(table))


def unit(crash, nbr, **kw):
    base = {"CRASH_ID": crash, "UNIT_NBR": nbr, "CRASH_TS": T0, "LOAD_TS": T0 + dt.timedelta(days=1)}
    base.update(kw)
    return base


def person(crash, nbr, prsn, **kw):
    base = {"CRASH_ID": crash, "UNIT_NBR": nbr, "PRSN_NBR": prsn}
    base.update(kw)
    return base
