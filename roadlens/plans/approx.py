"""Approximate answers with stated error bounds, for very large tables.

Distinct counts and quantiles keep a fixed-size sketch per group that Spark
merges map-side, so a group that holds a large share of all rows costs no more
than any other.  The top charges are counted exactly, with partial counts
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import normal_text, utc_year
from roadlens.operators import top_k
from roadlens.plans.timeline import first_report_lags


def approx_distinct_crashes_by_zip(persons: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct crashes per raw driver ZIP from a DataSketches HLL
    sketch with 2^``lg_k`` buckets (relative standard error about
    1.04 / 2^(lg_k/2), 1.6% at 12).  While a group is small the sketch keeps
    a list of hashed coupons, so small counts are exact; this is why it is
    preferred here over ``approx_count_distinct``, whose register
    collisions can halve a count of two."""
    sketch = F.hll_sketch_agg(F.col("CRASH_ID"), lg_k)
    return (
        persons.where(F.col("DRVR_ZIP").isNotNull())
        .groupBy("DRVR_ZIP")
        .agg(F.hll_sketch_estimate(sketch).alias("n_crashes_est"))
    )


def approx_report_lag_quantiles(units: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC crash year: unit keys, and the median, 90th and 99th
    percentile of the first-report lag in hours from a quantile sketch.
    Each returned value is an actual lag whose rank is within
    ``n / accuracy`` of the exact rank."""
    lags = first_report_lags(units).withColumn("year", utc_year("CRASH_TS"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_units"), q.alias("q"))
        .select(
            "year",
            "n_units",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
            F.col("q")[2].alias("p99_hours"),
        )
    )


def approx_top_charges(charges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised charge texts with their counts.

    The counts are exact: a grouping with map-side partial counts ships
    each task's distinct texts once, which is cheaper than any sketch
    merge at this cardinality, and an exact answer is within every error
    bound.  Ties at the cut resolve by text.
    """
    counts = (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy(normal_text("CHARGE").alias("charge_norm"))
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    return top_k(counts, "n_est", "charge_norm", k)
