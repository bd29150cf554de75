"""Compare a Spark result with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

CRASH_TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CRASH_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    assert scols == dcols, (scols, dcols)
    s = [tuple(_norm(v) for v in r) for r in srows]
    d = [tuple(_norm(v) for v in r) for r in drows]
    if ordered:
        assert s == d
    else:
        assert Counter(s) == Counter(d), (sorted(Counter(s) - Counter(d), key=str)[:5], sorted(Counter(d) - Counter(s), key=str)[:5])
