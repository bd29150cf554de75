"""Time series of crashes and of report arrival.

Calendar series fill in the months or days without data, then apply
running or trailing windows.  Those windows run over one row per calendar
period, a table whose size is set by the date range and not by the data
volume, so ordering it in one partition is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import month_start, utc_date
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import UNIT_KEY

_MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_HOURS = 720


def _calendar(df: DataFrame, col: str, step: str) -> DataFrame:
    """Every period from the least to the greatest value of ``col``."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {step}"))).alias(col))


def monthly_deaths_running_total(units: DataFrame) -> DataFrame:
    """Deaths of current units per UTC month, every month from the first to
    the last, with the running total."""
    monthly = (
        current_units(units, ("CRASH_TS", "DEATH_CNT"))
        .groupBy(month_start(utc_date("CRASH_TS")).alias("month"))
        .agg(F.sum("DEATH_CNT").alias("deaths"))
    )
    filled = _calendar(monthly, "month", "MONTH").join(monthly, "month", "left")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "month",
        F.coalesce("deaths", F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("deaths").over(w), F.lit(0)).cast("bigint").alias("deaths_to_date"),
    )


MONTHLY_DEATHS_RUNNING_TOTAL_SQL = f"""
WITH {current_units_cte(("CRASH_TS", "DEATH_CNT"))},
m AS (SELECT CAST(date_trunc('month', CAST(make_timestamp(epoch_us(CRASH_TS)) AS DATE)) AS DATE) AS month,
             sum(DEATH_CNT) AS deaths FROM cu GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM m) b,
        unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) t(g))
SELECT cal.month, CAST(coalesce(m.deaths, 0) AS BIGINT) AS deaths,
       CAST(sum(coalesce(m.deaths, 0)) OVER (ORDER BY cal.month) AS BIGINT) AS deaths_to_date
FROM cal LEFT JOIN m ON cal.month = m.month
"""


def rolling_28day_crashes(units: DataFrame, days: int = 28) -> DataFrame:
    """Crashes per UTC date of their first unit, every date from the first
    to the last, with the total of the trailing ``days`` days."""
    daily = (
        units.groupBy("CRASH_ID")
        .agg(F.min("CRASH_TS").alias("first_ts"))
        .groupBy(utc_date("first_ts").alias("crash_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    filled = _calendar(daily, "crash_date", "DAY").join(daily, "crash_date", "left")
    day_no = F.unix_date("crash_date")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return filled.select(
        "crash_date",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_crashes"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("n_crashes_28d"),
    )


ROLLING_28DAY_CRASHES_SQL = """
WITH d AS (SELECT CAST(make_timestamp(epoch_us(min(CRASH_TS))) AS DATE) AS crash_date FROM units GROUP BY CRASH_ID),
c AS (SELECT crash_date, count(*) AS n FROM d GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS crash_date FROM (SELECT min(crash_date) AS lo, max(crash_date) AS hi FROM c) b,
        unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) t(g))
SELECT cal.crash_date, coalesce(c.n, 0) AS n_crashes,
       CAST(sum(coalesce(c.n, 0)) OVER (ORDER BY cal.crash_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS n_crashes_28d
FROM cal LEFT JOIN c ON cal.crash_date = c.crash_date
"""


def first_report_lags(units: DataFrame) -> DataFrame:
    """Per distinct unit key: its first arrival (least LOAD_TS, then least
    CRASH_TS among those rows), the crash time and the lag in hours."""
    first = units.groupBy(*UNIT_KEY).agg(F.min(F.struct("LOAD_TS", "CRASH_TS")).alias("f"))
    lag = (F.unix_micros("f.LOAD_TS") - F.unix_micros("f.CRASH_TS")) / F.lit(float(_MICROS_PER_HOUR))
    return first.select(*UNIT_KEY, F.col("f.CRASH_TS").alias("CRASH_TS"), lag.alias("lag_hours"))


def exact_lower_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact lower quantiles per group: for fraction q, the smallest value
    v of the group with at least q of its values at most v.

    A group is sorted only where its values lie close to a quantile; many
    equal values there are sorted together.  A first pass finds, per group, an
    approximate bracket around each quantile with ``percentile_approx``
    (rank error at most 1/``accuracy``, widened tenfold) together with the
    group size.  A second pass counts the values below each bracket and
    keeps only the values inside it; the rank-th value is then picked by
    a window over those few values.  The brackets hold one row per group
    and quantile, so they are broadcast.  Returns ``group``, ``n`` and one
    column per name.
    """
    margin = 10.0 / accuracy
    lows = [max(0.0, q - margin) for q in fractions]
    highs = [min(1.0, q + margin) for q in fractions]
    v = F.col(value)
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, lows, accuracy).alias("lo"),
        F.percentile_approx(v, highs, accuracy).alias("hi"),
    )
    brackets = stats.select(
        group,
        "n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(i) for i in range(len(fractions))]).alias("qi"),
                F.array(*[F.lit(float(q)) for q in fractions]).alias("q"),
                F.col("lo"),
                F.col("hi"),
            )
        ).alias("b"),
    ).select(
        group,
        "n",
        F.col("b.qi").alias("qi"),
        F.ceil(F.col("b.q").cast("decimal(12,9)") * F.col("n")).cast("long").alias("target"),
        F.col("b.lo").alias("lo"),
        F.col("b.hi").alias("hi"),
    )
    tagged = df.select(group, v.alias("__v")).join(F.broadcast(brackets), group, "inner")
    below = tagged.groupBy(group, "qi").agg(F.count_if(F.col("__v") < F.col("lo")).alias("below"))
    band = tagged.where(F.col("__v").between(F.col("lo"), F.col("hi")))
    w = Window.partitionBy(group, "qi").orderBy("__v")
    picked = (
        band.withColumn("__pos", F.row_number().over(w))
        .join(below, [group, "qi"], "inner")
        .where(F.col("__pos") + F.col("below") == F.greatest(F.col("target"), F.lit(1)))
        .select(group, "qi", "n", "__v")
    )
    wide = picked.groupBy(group, "n").pivot("qi", list(range(len(fractions)))).agg(F.first("__v"))
    return wide.select(group, "n", *[F.col(str(i)).alias(nm) for i, nm in enumerate(names)])


def report_lag_by_month(units: DataFrame) -> DataFrame:
    """Per UTC crash month: unit keys and the exact lower median and 90th
    percentile of the first-report lag in hours."""
    lags = first_report_lags(units).withColumn("month", month_start(utc_date("CRASH_TS")))
    q = exact_lower_quantiles(lags, "month", "lag_hours", [0.5, 0.9], ["p50_hours", "p90_hours"])
    return q.select("month", F.col("n").alias("n_units"), "p50_hours", "p90_hours")


REPORT_LAG_BY_MONTH_SQL = """
WITH k AS (SELECT CRASH_ID, UNIT_NBR, min(LOAD_TS) AS l FROM units GROUP BY 1, 2),
f AS (SELECT k.CRASH_ID, k.UNIT_NBR, k.l, min(u.CRASH_TS) AS c FROM k JOIN units u
        ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR AND u.LOAD_TS = k.l GROUP BY 1, 2, 3),
g AS (SELECT CAST(date_trunc('month', CAST(make_timestamp(epoch_us(c)) AS DATE)) AS DATE) AS month,
             CAST(epoch_us(l) - epoch_us(c) AS DOUBLE) / 3600000000 AS lag FROM f),
r AS (SELECT month, lag, row_number() OVER (PARTITION BY month ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY month) AS n FROM g)
SELECT month, max(n) AS n_units,
       max(lag) FILTER (WHERE pos = ceil(0.5 * n)) AS p50_hours,
       max(lag) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_hours
FROM r GROUP BY 1
"""


def late_arrivals_by_month(units: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC arrival month: rows received and rows that arrived more than
    ``late_hours`` after their crash (all rows, repeats included)."""
    late = F.unix_micros("LOAD_TS") - F.unix_micros("CRASH_TS") > F.lit(late_hours * _MICROS_PER_HOUR)
    return units.groupBy(month_start(utc_date("LOAD_TS")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )


LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(make_timestamp(epoch_us(LOAD_TS)) AS DATE)) AS DATE) AS month,
       count(*) AS n_rows, count(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 720 * 3600000000) AS n_late
FROM units GROUP BY 1
"""
