"""Contributing factors that recur together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import normal_label
from roadlens.plans.crashes import FACTOR_COLUMNS
from roadlens.plans.current import current_units, current_units_cte
from roadlens.session import run_folder

NO_FACTOR = ("", "NA", "NONE")
#: A combination recurs if at least one crash in so many has it.
ONE_IN = 200


def crash_factors(units: DataFrame) -> DataFrame:
    """How many crashes (``n_crashes``) and fatal crashes (``n_fatal``) have
    exactly the same ``factors``, a sorted array that may be empty."""
    named = F.filter(
        F.array(*[normal_label(c) for c in FACTOR_COLUMNS]), lambda f: f.isNotNull() & ~f.isin(*NO_FACTOR)
    )
    factors = current_units(units).select("CRASH_ID", "DEATH_CNT", F.explode_outer(named).alias("factor"))
    crashes = factors.groupBy("CRASH_ID").agg(
        F.sort_array(F.collect_set("factor")).alias("factors"), F.max(F.col("DEATH_CNT") > 0).alias("fatal")
    )
    return crashes.groupBy("factors").agg(F.count("*").alias("n_crashes"), F.count_if("fatal").alias("n_fatal"))


def factor_combinations(units: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Combinations of two or more factors that at least one crash in ``one_in``
    has, with the crashes that have them and the fatal ones among these.

    Combinations grow by one factor at a time.  A row stands for all crashes that
    share a combination (``chosen``) and the factors that may still join it
    (``rest``); a factor stays in ``rest`` only if enough crashes have it along
    with the combination.  So no subset is ever listed whose first factors are
    already too rare together, however many factors a crash has, and the rows
    shrink with each step.  Each step is written and read again, so that a lost
    executor repeats only its own."""
    spark, folder = units.sparkSession, run_folder(units.sparkSession, "factor-combinations")
    crash_factors(units).write.parquet(f"{folder}/crashes")
    crashes = spark.read.parquet(f"{folder}/crashes")
    least = F.lit((crashes.agg(F.sum("n_crashes")).first()[0] or 0) / one_in)
    sums = [F.sum(c).alias(c) for c in ("n_crashes", "n_fatal")]
    rows = crashes.select(F.array().cast("array<string>").alias("chosen"), F.col("factors").alias("rest"), "n_crashes", "n_fatal")
    found = []
    while True:
        step = f"{folder}/{len(found)}"
        rows.where(F.size("rest") > 0).groupBy("chosen", "rest").agg(*sums).write.parquet(f"{step}-rows")
        rows = spark.read.parquet(f"{step}-rows")
        joined = rows.select("chosen", F.explode("rest").alias("factor"), "n_crashes", "n_fatal")
        joined.groupBy("chosen", "factor").agg(*sums).where(F.col("n_crashes") >= least).write.parquet(f"{step}-found")
        found.append(spark.read.parquet(f"{step}-found"))
        if found[-1].isEmpty():
            break
        common = found[-1].groupBy("chosen").agg(F.collect_set("factor").alias("common"))
        kept = rows.join(common, "chosen").withColumn("rest", F.array_intersect("rest", "common"))
        rows = kept.select("chosen", "rest", F.posexplode("rest").alias("at", "factor"), "n_crashes", "n_fatal").select(
            F.array_append("chosen", F.col("factor")).alias("chosen"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
            "n_crashes",
            "n_fatal",
        )
    return reduce(DataFrame.unionByName, found).where(F.size("chosen") > 0).select(
        F.array_join(F.array_append("chosen", F.col("factor")), " + ").alias("factors"),
        "n_crashes",
        "n_fatal",
        (F.col("n_fatal") / F.col("n_crashes")).alias("fatal_share"),
    )


FACTOR_COMBINATIONS_SQL = f"""
WITH RECURSIVE {current_units_cte()},
f AS (SELECT CRASH_ID, DEATH_CNT, upper(regexp_replace(unnest([{", ".join(FACTOR_COLUMNS)}]), '^\\s+|\\s+$', '', 'g')) AS factor
      FROM cu),
c AS (SELECT CRASH_ID, coalesce(bool_or(DEATH_CNT > 0), false) AS fatal,
             list_sort(coalesce(list(DISTINCT factor) FILTER (WHERE factor NOT IN ('', 'NA', 'NONE')), [])) AS factors
      FROM f GROUP BY 1),
total AS (SELECT count(*) AS n FROM c),
g AS (SELECT factors, count(*) AS n, count(*) FILTER (WHERE fatal) AS n_fatal FROM c GROUP BY 1),
one AS (SELECT factor, count(*) AS n FROM (SELECT unnest(factors) AS factor FROM c) GROUP BY 1
        HAVING count(*) * {ONE_IN} >= (SELECT n FROM total)),
s AS (SELECT [factor] AS chosen, n AS n_crashes, CAST(0 AS BIGINT) AS n_fatal FROM one
      UNION ALL
      SELECT list_append(s.chosen, one.factor), CAST(sum(g.n) AS BIGINT), CAST(sum(g.n_fatal) AS BIGINT)
      FROM s JOIN one ON one.factor > s.chosen[-1] JOIN g ON list_has_all(g.factors, list_append(s.chosen, one.factor))
      GROUP BY 1 HAVING sum(g.n) * {ONE_IN} >= (SELECT n FROM total))
SELECT array_to_string(chosen, ' + ') AS factors, n_crashes, n_fatal, n_fatal / n_crashes AS fatal_share
FROM s WHERE len(chosen) > 1
"""
