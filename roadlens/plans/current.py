"""The current units table: one row per unit key, the latest arrival.

The units extract re-sends a unit when its report is corrected, and repeats
rows exactly now and then.  Most unit-level analyses therefore start from
this table, in which the row with the greatest ``LOAD_TS`` wins for each
(CRASH_ID, UNIT_NBR).

An analysis names the columns it needs, and only those are read: the
latest version is picked by ``max(struct(LOAD_TS, needed columns))``, so a
two-column analysis scans two columns of a wide table.  Rows that share
the greatest ``LOAD_TS`` but differ resolve to the greatest needed values
(NULL the smallest); the choice among such rows is otherwise open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import UNIT_KEY, UNITS


def _needed(columns: Sequence[str] | None, available: Sequence[str]) -> list[str]:
    cols = list(available) if columns is None else list(columns)
    return [c for c in cols if c not in UNIT_KEY]


def current_units(units: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct unit key with its latest ``LOAD_TS``: the key
    and ``columns`` (default: every column, in table order).

    An aggregate with a map-side partial step, so a key that holds a large
    share of all rows is reduced within each task before the shuffle.  A
    NULL key part is a key value like any other.
    """
    cols = _needed(columns, units.columns)
    order = ["LOAD_TS"] + [c for c in cols if c != "LOAD_TS"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("__best")
    out = units.groupBy(*UNIT_KEY).agg(best).select(*UNIT_KEY, *[F.col(f"__best.{c}").alias(c) for c in cols])
    return out


def current_units_sql(columns: Sequence[str] | None = None) -> str:
    """DuckDB SQL of :func:`current_units` with the same tie rule."""
    cols = _needed(columns, list(UNITS))
    order = ["LOAD_TS"] + [c for c in cols if c != "LOAD_TS"]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT {', '.join([*UNIT_KEY, *cols])} FROM units "
        f"QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY {ties}) = 1"
    )


def current_units_cte(columns: Sequence[str] | None = None) -> str:
    """The same as a view named ``cu`` for the SQL of other analyses."""
    return f"cu AS ({current_units_sql(columns)})"


CURRENT_UNITS_SQL = current_units_sql()
