"""The units as they stood at other times than now.

A corrected report arrives as a further row of its unit, so the units table
holds its own past: the state at a time T is the latest row of each unit among
those that had arrived by T.  Where differing rows of a unit arrived at the same
time, the greatest counts, compared column by column in table order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import month_start, utc_date
from roadlens.plans.current import CURRENT_UNITS_SQL, current_units
from roadlens.schema import UNIT_KEY, UNITS

UTC = dt.timezone.utc


def whole_row(units: DataFrame) -> Column:
    """A unit's row as a struct whose greatest value is its latest version."""
    rest = [c for c in units.columns if c not in (*UNIT_KEY, "LOAD_TS")]
    return F.struct("LOAD_TS", *rest)


def _ties(columns: str = ", ".join(f"{c} DESC NULLS LAST" for c in UNITS)) -> str:
    return f"LOAD_TS DESC, {columns}"


def unit_versions(units: DataFrame) -> DataFrame:
    """Every version of every unit with ``valid_to``, the arrival of the next
    one; NULL for the latest.

    The next arrival is looked up within the day, and for a day's last version
    among the first arrivals of days.  So a unit that is re-sent without end is
    spread over many tasks by its days.  Whole rows are dealt out once, by day and
    unit; the next day's arrival joins them as a row without a load time."""
    day = utc_date("LOAD_TS")
    by_day = Window.partitionBy(*UNIT_KEY).orderBy("day")
    days = units.groupBy(*UNIT_KEY, day.alias("day")).agg(F.min("LOAD_TS").alias("first"))
    following = days.select(*UNIT_KEY, "day", F.lead("first").over(by_day).alias("next_day")).dropna()
    rows = units.withColumn("day", day).unionByName(following, allowMissingColumns=True)
    versions = (
        rows.repartitionByRange("day", *UNIT_KEY)
        .groupBy("day", *UNIT_KEY, "LOAD_TS")
        .agg(F.max(whole_row(units)).alias("row"), F.max("next_day").alias("next_day"))
    )
    within = Window.partitionBy("day", *UNIT_KEY).orderBy("LOAD_TS")
    valid_to = F.coalesce(F.lead("LOAD_TS").over(within), F.max("next_day").over(within))
    named = [c if c in UNIT_KEY else F.col(f"row.{c}").alias(c) for c in units.columns]
    return versions.withColumn("valid_to", valid_to).where("next_day IS NULL").select(*named, "valid_to")


def store_history(units: DataFrame, path: str) -> None:
    """Write all versions to a new table at ``path``, in folders by month of
    arrival, so that reading an early state skips what arrived later."""
    versions = unit_versions(units).withColumn("arrived", month_start(utc_date("LOAD_TS")))
    versions.write.partitionBy("arrived").parquet(path)  # a task holds few days, so few months


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions."""
    return spark.read.parquet(path).drop("arrived")


def units_known_at(spark: SparkSession, path: str, at: dt.datetime) -> DataFrame:
    """The current units as they were known at ``at`` (with a time zone), from
    the history stored at ``path``."""
    month = at.astimezone(UTC).date().replace(day=1)
    began = (F.col("arrived") <= F.lit(month)) & (F.col("LOAD_TS") <= F.lit(at))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))
    return spark.read.parquet(path).where(began & lasting).drop("arrived", "valid_to")


UNIT_VERSION_HISTORY_SQL = f"""
SELECT *, lead(LOAD_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS) AS valid_to
FROM (SELECT * FROM units
      QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, LOAD_TS ORDER BY {_ties()}) = 1)
"""


def current_units_ties(units: DataFrame) -> DataFrame:
    """The latest row of each unit, whole; of differing rows that arrived at the
    same time the greatest, so the order of the input changes nothing."""
    return current_units(units).select(*units.columns)


CURRENT_UNITS_TIES_SQL = CURRENT_UNITS_SQL


def units_changed_between(
    units: DataFrame,
    since: dt.datetime = dt.datetime(2023, 12, 1, tzinfo=UTC),
    until: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """What to remove from the current units as known at ``since``, and what to
    add, to have them as known at ``until``.  A corrected unit has a row of each
    kind.  Both states come from one pass over the units."""

    def state(at: dt.datetime) -> Column:
        return F.max(F.when(F.col("LOAD_TS") <= F.lit(at), whole_row(units)))

    states = (
        units.where(F.col("LOAD_TS") <= F.lit(max(since, until)))
        .groupBy(*UNIT_KEY)
        .agg(state(since).alias("before"), state(until).alias("after"))
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )
    kinds = F.create_map(F.lit("removed"), F.col("before"), F.lit("added"), F.col("after"))
    changes = states.select(*UNIT_KEY, F.explode(kinds).alias("change", "row")).where("row IS NOT NULL")
    return changes.select("change", *[c if c in UNIT_KEY else F.col(f"row.{c}").alias(c) for c in units.columns])


def _state_sql(at: str) -> str:
    return (
        f"SELECT * FROM units WHERE LOAD_TS <= TIMESTAMPTZ '{at} 00:00:00+00' "
        f"QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY {_ties()}) = 1"
    )


UNITS_CHANGED_BETWEEN_SQL = f"""
WITH a AS ({_state_sql("2023-12-01")}), b AS ({_state_sql("2024-01-01")})
SELECT 'removed' AS change, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'added', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def casualties_known_by_month(units: DataFrame) -> DataFrame:
    """Units, deaths and injuries of each crash month as they were known at the
    end of each later month.

    Only the last version of a unit in a month of arrival can count at its end.
    It adds its figures to its crash month and takes those of the unit's version
    before it out again; running sums over the months of arrival then give every
    state without computing any of them anew."""

    def month(ts: str | Column) -> Column:
        return month_start(utc_date(ts))

    known_by = month("LOAD_TS").alias("known_by")
    versions = units.groupBy(*UNIT_KEY, known_by).agg(F.max(whole_row(units)).alias("row"))
    figures = versions.select(
        *UNIT_KEY,
        "known_by",
        F.struct(
            month("row.CRASH_TS").alias("crash_month"),
            F.coalesce("row.DEATH_CNT", F.lit(0)).cast("bigint").alias("deaths"),
            F.coalesce("row.TOT_INJRY_CNT", F.lit(0)).cast("bigint").alias("injuries"),
        ).alias("new"),
    )
    earlier = F.lag("new").over(Window.partitionBy(*UNIT_KEY).orderBy("known_by"))
    signs = F.create_map(F.lit(1), F.col("new"), F.lit(-1), F.col("old"))
    steps = figures.withColumn("old", earlier).select("known_by", F.explode(signs).alias("sign", "of"))
    # What was reported before its crash month began counts from that month on.
    changes = steps.where("of IS NOT NULL").groupBy(
        "of.crash_month", F.greatest("known_by", "of.crash_month").alias("known_by")
    ).agg(*[F.sum(F.col("sign") * value).alias(name) for name, value in
            (("n_units", F.lit(1)), ("deaths", F.col("of.deaths")), ("injuries", F.col("of.injuries")))])

    last = units.agg(month(F.max("LOAD_TS"))).scalar()
    months = units.select(month("CRASH_TS").alias("crash_month")).distinct().withColumn("last", last)
    every = F.explode(F.sequence("crash_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("known_by")
    grid = months.where("crash_month <= last").select("crash_month", every)
    so_far = Window.partitionBy("crash_month").orderBy("known_by")
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("n_units", "deaths", "injuries")]
    return grid.join(changes, ["crash_month", "known_by"], "left").select("crash_month", "known_by", *totals)


def _month_sql(ts: str) -> str:
    return f"CAST(date_trunc('month', make_timestamp(epoch_us({ts}))) AS DATE)"


# Straight from the definition: the latest rows are picked anew for each month.
CASUALTIES_KNOWN_BY_MONTH_SQL = f"""
WITH c AS (SELECT DISTINCT {_month_sql("CRASH_TS")} AS crash_month FROM units),
k AS (SELECT CAST(unnest(generate_series((SELECT min(crash_month) FROM c), (SELECT {_month_sql("max(LOAD_TS)")} FROM units),
                                         INTERVAL 1 MONTH)) AS DATE) AS known_by),
r AS (SELECT *, row_number() OVER (ORDER BY {_ties()}) AS place FROM units),
s AS (SELECT k.known_by, {_month_sql("r.CRASH_TS")} AS crash_month, r.DEATH_CNT, r.TOT_INJRY_CNT
      FROM k JOIN r ON {_month_sql("r.LOAD_TS")} <= k.known_by
      QUALIFY row_number() OVER (PARTITION BY k.known_by, r.CRASH_ID, r.UNIT_NBR ORDER BY r.place) = 1)
SELECT c.crash_month, k.known_by, count(s.crash_month) AS n_units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths, CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries
FROM c JOIN k ON k.known_by >= c.crash_month
LEFT JOIN s ON s.crash_month = c.crash_month AND s.known_by = k.known_by GROUP BY 1, 2
"""
