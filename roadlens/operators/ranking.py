"""Top-k, rank slices, maxima with ties and most-frequent-value filters.

Every ranking orders by the measure descending with NULL last, then by the
key columns ascending with NULL last, so a tie at a cut-off always resolves
the same way.  Global top-k plans as Spark's ``TakeOrderedAndProject`` (each
task keeps only its own k best rows), so no ranking sorts a whole table in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ranked_order(measure: str, keys: str | Sequence[str] = ()) -> list[Column]:
    """Sort order: measure descending, then keys ascending, NULLs last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in _keys(keys)]


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest measure (fewer if there are fewer)."""
    return df.orderBy(*ranked_order(measure, keys)).limit(k)


def rank_slice(df: DataFrame, measure: str, keys: str | Sequence[str], lo: int, hi: int) -> DataFrame:
    """Rows at positions ``lo`` to ``hi`` inclusive (1-based) of the ranked
    order; empty when there are fewer than ``lo`` rows."""
    if lo < 1 or hi < lo:
        raise ValueError(f"bad rank slice {lo}..{hi}")
    return df.orderBy(*ranked_order(measure, keys)).offset(lo - 1).limit(hi - lo + 1)


def numbered_slice(
    df: DataFrame, measure: str, keys: str | Sequence[str], lo: int, hi: int, position_col: str = "position"
) -> DataFrame:
    """Like :func:`rank_slice`, with each row's 1-based position in the
    ranked order.  The numbering runs over the ``hi`` best rows only, a
    table bounded by ``hi``, so its single ordering partition stays small."""
    if lo < 1 or hi < lo:
        raise ValueError(f"bad rank slice {lo}..{hi}")
    order = ranked_order(measure, keys)
    best = df.orderBy(*order).limit(hi)
    numbered = best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(position_col) >= lo)


def at_max(df: DataFrame, measure: str, partition_by: str | Sequence[str] = ()) -> DataFrame:
    """Rows whose measure equals the maximum, globally or per partition;
    every tie is kept and a NULL measure never qualifies.

    The global form joins against the one-row maximum, which is broadcast:
    its size is one row by construction.
    """
    parts = _keys(partition_by)
    m = F.col(measure)
    if not parts:
        peak = df.agg(F.max(m).alias("__peak"))
        return df.join(F.broadcast(peak), m == F.col("__peak"), "inner").drop("__peak")
    w = Window.partitionBy(*parts).orderBy(m.desc_nulls_last())
    return df.where(m.isNotNull()).withColumn("__rnk", F.rank().over(w)).where("__rnk = 1").drop("__rnk")


def top_with_ties(
    df: DataFrame,
    measure: str,
    partition_by: str | Sequence[str],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """Per partition, rows whose rank (1 plus the number of rows of the same
    partition with a larger measure) is at most ``n``; ties all kept.

    Spark turns the rank filter into a partial ``WindowGroupLimit`` that
    drops rows before the shuffle.
    """
    w = Window.partitionBy(*_keys(partition_by)).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_values(df: DataFrame, col: str, n: int, weight: str | None = None) -> DataFrame:
    """The ``n`` most frequent values of ``col`` (NULL ranked like a value),
    by row count or by a summed weight column.  At most ``n`` rows."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = df.groupBy(col).agg(measure.alias("__freq"))
    return top_k(counted, "__freq", col, n).select(col)


def keep_top_values(df: DataFrame, col: str, n: int, weight: str | None = None) -> DataFrame:
    """Rows whose ``col`` is among its ``n`` most frequent values.

    A semi join with plain equality, so a NULL value can take one of the
    ``n`` places but its rows are never kept.  The list of values is at most
    ``n`` rows, so it is broadcast.
    """
    top = top_values(df, col, n, weight)
    return df.join(F.broadcast(top), col, "left_semi")
