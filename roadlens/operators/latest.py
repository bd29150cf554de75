"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """One row per distinct key: the row with the greatest ``order_col``.

    Written as ``max(struct(order_col, other columns))`` per key, an
    aggregate with a map-side partial step.  A key that holds a large share
    of all rows is therefore reduced to one row per task before the shuffle,
    unlike a window ranking, which would sort the whole key in one task.
    Ties on ``order_col`` resolve to the greatest remaining columns, so the
    choice is deterministic.  NULL key values form groups of their own.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ordered = [order_col] + [c for c in rest if c != order_col]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in rest])
