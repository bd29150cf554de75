"""Crash-level analyses: size, timing, casualties and hit-and-run.

A crash has no row of its own; it is the set of units sharing a CRASH_ID.
Its time is the least CRASH_TS of its units, and calendar parts are taken
in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import iso_weekday, month_start, utc_date, utc_hour
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import UNIT_KEY


SUMMARY_COLUMNS = ("CRASH_TS", "DEATH_CNT", "TOT_INJRY_CNT")


def _sum0(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def crash_summary(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per crash of the current units: time, units, persons,
    deaths and injuries."""
    per_crash = current_units(units, SUMMARY_COLUMNS).groupBy("CRASH_ID").agg(
        F.min("CRASH_TS").alias("crash_ts"),
        F.count(F.lit(1)).alias("n_units"),
        _sum0("DEATH_CNT").alias("deaths"),
        _sum0("TOT_INJRY_CNT").alias("injuries"),
    )
    people = (
        persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .distinct()
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    return per_crash.join(people, "CRASH_ID", "left").select(
        "CRASH_ID", "crash_ts", "n_units", "deaths", "injuries",
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
    )


CRASH_SUMMARY_SQL = f"""
WITH {current_units_cte(SUMMARY_COLUMNS)},
c AS (SELECT CRASH_ID, min(CRASH_TS) AS crash_ts, count(*) AS n_units,
             CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
             CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries
      FROM cu GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n_persons FROM
        (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons) GROUP BY CRASH_ID)
SELECT c.CRASH_ID, crash_ts, n_units, deaths, injuries, coalesce(n_persons, 0) AS n_persons
FROM c LEFT JOIN p ON c.CRASH_ID = p.CRASH_ID
"""


def crash_size_distribution(units: DataFrame) -> DataFrame:
    """How many crashes involve 1, 2, 3, ... distinct unit numbers."""
    sizes = units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n_units"))
    return sizes.groupBy("n_units").agg(F.count(F.lit(1)).alias("n_crashes"))


CRASH_SIZE_DISTRIBUTION_SQL = """
SELECT n_units, count(*) AS n_crashes FROM (
  SELECT CRASH_ID, count(*) AS n_units FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units)
  GROUP BY CRASH_ID)
GROUP BY n_units
"""


def pileup_crashes(units: DataFrame, min_units: int = 10) -> DataFrame:
    """Crashes with at least ``min_units`` current units, with their UTC
    date and deaths."""
    per_crash = current_units(units, ("CRASH_TS", "DEATH_CNT")).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.min("CRASH_TS").alias("first_ts"),
        _sum0("DEATH_CNT").alias("deaths"),
    )
    return per_crash.where(F.col("n_units") >= min_units).select(
        "CRASH_ID", "n_units", utc_date("first_ts").alias("crash_date"), "deaths"
    )


PILEUP_CRASHES_SQL = f"""
WITH {current_units_cte(("CRASH_TS", "DEATH_CNT"))}
SELECT CRASH_ID, count(*) AS n_units,
       CAST(make_timestamp(epoch_us(min(CRASH_TS))) AS DATE) AS crash_date,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM cu GROUP BY CRASH_ID HAVING count(*) >= 10
"""


def monthly_fatal_crashes(units: DataFrame) -> DataFrame:
    """Per UTC month of the crash: crashes, crashes with a death, deaths."""
    per_crash = current_units(units, ("CRASH_TS", "DEATH_CNT")).groupBy("CRASH_ID").agg(
        F.min("CRASH_TS").alias("first_ts"),
        F.max(F.col("DEATH_CNT") > 0).alias("fatal"),
        F.sum("DEATH_CNT").alias("deaths"),
    )
    return (
        per_crash.withColumn("month", month_start(utc_date("first_ts")))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_crashes"),
            F.count_if(F.col("fatal")).alias("n_fatal_crashes"),
            _sum0("deaths").alias("deaths"),
        )
    )


MONTHLY_FATAL_CRASHES_SQL = f"""
WITH {current_units_cte(("CRASH_TS", "DEATH_CNT"))},
c AS (SELECT CRASH_ID, min(CRASH_TS) AS first_ts, bool_or(DEATH_CNT > 0) AS fatal, sum(DEATH_CNT) AS deaths
      FROM cu GROUP BY CRASH_ID)
SELECT CAST(date_trunc('month', CAST(make_timestamp(epoch_us(first_ts)) AS DATE)) AS DATE) AS month,
       count(*) AS n_crashes, count(*) FILTER (WHERE fatal) AS n_fatal_crashes,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM c GROUP BY 1
"""


def crashes_by_weekday_hour(units: DataFrame) -> DataFrame:
    """Distinct crashes by UTC weekday (1 = Monday) and hour of their
    first unit's time."""
    first = units.groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("first_ts"))
    return (
        first.select(iso_weekday(utc_date("first_ts")).alias("weekday"), utc_hour("first_ts").alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("n_crashes"))
    )


CRASHES_BY_WEEKDAY_HOUR_SQL = """
WITH c AS (SELECT CRASH_ID, make_timestamp(epoch_us(min(CRASH_TS))) AS t FROM units GROUP BY CRASH_ID)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n_crashes
FROM c GROUP BY 1, 2
"""


def hit_and_run_by_hour(units: DataFrame) -> DataFrame:
    """Share of current units flagged hit-and-run, by UTC hour of the
    crash."""
    return (
        current_units(units, ("CRASH_TS", "VEH_HNR_FL"))
        .withColumn("hour", utc_hour("CRASH_TS"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.count_if(F.col("VEH_HNR_FL") == "Y").alias("n_hit_and_run"),
        )
        .withColumn("share", F.col("n_hit_and_run") / F.col("n_units"))
    )


HIT_AND_RUN_BY_HOUR_SQL = f"""
WITH {current_units_cte(("CRASH_TS", "VEH_HNR_FL"))}
SELECT CAST(hour(make_timestamp(epoch_us(CRASH_TS))) AS INTEGER) AS hour, count(*) AS n_units,
       count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS n_hit_and_run,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / count(*) AS share
FROM cu GROUP BY 1
"""


def casualties_by_body_style(units: DataFrame) -> DataFrame:
    """Current units, injuries and deaths per body style, with deaths per
    thousand units."""
    return (
        current_units(units, ("VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"))
        .groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            _sum0("TOT_INJRY_CNT").alias("injuries"),
            _sum0("DEATH_CNT").alias("deaths"),
        )
        .withColumn("deaths_per_1000", F.lit(1000.0) * F.col("deaths") / F.col("n_units"))
    )


CASUALTIES_BY_BODY_STYLE_SQL = f"""
WITH {current_units_cte(("VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"))}
SELECT VEH_BODY_STYL_ID, count(*) AS n_units,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       1000 * CAST(coalesce(sum(DEATH_CNT), 0) AS DOUBLE) / count(*) AS deaths_per_1000
FROM cu GROUP BY 1
"""


def property_damage_by_month(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Per UTC month of the crash (least CRASH_TS in units): crashes with a
    damaged-property record and distinct damaged-property records.  The
    damages rows are counted per crash before the join, so a crash with
    many records is one row in it."""
    months = units.groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("first_ts"))
    records = damages.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    return (
        records.join(months, "CRASH_ID", "inner")
        .groupBy(month_start(utc_date("first_ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_crashes"), F.sum("n").cast("bigint").alias("n_properties"))
    )


PROPERTY_DAMAGE_BY_MONTH_SQL = """
WITH c AS (SELECT CRASH_ID, min(CRASH_TS) AS t FROM units GROUP BY 1),
d AS (SELECT DISTINCT * FROM damages)
SELECT CAST(date_trunc('month', CAST(make_timestamp(epoch_us(c.t)) AS DATE)) AS DATE) AS month,
       count(DISTINCT d.CRASH_ID) AS n_crashes, count(*) AS n_properties
FROM d JOIN c ON d.CRASH_ID = c.CRASH_ID GROUP BY 1
"""


FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
FACTOR_OUTCOME_COLUMNS = (*FACTOR_COLUMNS, "DEATH_CNT", "TOT_INJRY_CNT")


def contributing_factor_outcomes(units: DataFrame) -> DataFrame:
    """Per contributing factor named on a current unit (any of its three
    factor columns, counted once per unit): units, units with a death,
    deaths, injuries and the share of units with a death.  Shows which
    recorded factors go with fatal outcomes."""
    factor = F.explode(F.array_distinct(F.array(*[F.col(c) for c in FACTOR_COLUMNS]))).alias("factor")
    named = (
        current_units(units, FACTOR_OUTCOME_COLUMNS)
        .select("DEATH_CNT", "TOT_INJRY_CNT", factor)
        .where(F.col("factor").isNotNull())
    )
    return (
        named.groupBy("factor")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.count_if(F.col("DEATH_CNT") > 0).alias("n_fatal_units"),
            _sum0("DEATH_CNT").alias("deaths"),
            _sum0("TOT_INJRY_CNT").alias("injuries"),
        )
        .withColumn("fatal_share", F.col("n_fatal_units") / F.col("n_units"))
    )


CONTRIBUTING_FACTOR_OUTCOMES_SQL = f"""
WITH {current_units_cte(FACTOR_OUTCOME_COLUMNS)},
f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, factor, DEATH_CNT, TOT_INJRY_CNT
      FROM cu, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS t(factor)
      WHERE factor IS NOT NULL)
SELECT factor, count(*) AS n_units, count(*) FILTER (WHERE DEATH_CNT > 0) AS n_fatal_units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS fatal_share
FROM f GROUP BY 1
"""
