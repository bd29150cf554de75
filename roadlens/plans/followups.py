"""Crashes that happen soon after another one in the same area.

A range join would compare all crashes of a ZIP code with each other.  Here each
ZIP code's timeline is cut into days instead, and what happens shortly before
midnight is also shown to the next day, so a window within one day sees
everything it needs.  A busy ZIP code is spread over as many tasks as it has days,
and crashes at the same instant are one row of the timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import clean_zip
from roadlens.plans.current import current_units, current_units_sql
from roadlens.schema import UNITS

_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def crashes_soon_after_another(units: DataFrame, persons: DataFrame, hours: int = 2) -> DataFrame:
    """Per crash and ZIP code of one of its drivers: how many crashes of that ZIP
    code it follows by more than nothing and at most ``hours`` (up to 24), and
    the latest of these, on equal times the one with the least id.

    A crash's time is the least one of its current units; crashes without units
    and persons without a usable ZIP code are left out."""
    if not 0 < hours <= 24:
        raise ValueError("hours must be from 1 to 24")
    span = hours * _HOUR
    # Tied versions are told apart by the columns up to the crash time alone.
    deciding = list(UNITS)[: list(UNITS).index("CRASH_TS") + 1]
    times = current_units(units, deciding).groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crash_ts"))
    zips = persons.select("CRASH_ID", clean_zip("DRVR_ZIP").alias("zip")).where("zip IS NOT NULL").distinct()
    crashes = zips.join(times, "CRASH_ID")

    instants = crashes.groupBy("zip", F.unix_micros("crash_ts").alias("at")).agg(
        F.count("*").alias("n"), F.min("CRASH_ID").alias("least_id")
    )
    own = F.floor(F.col("at") / F.lit(_DAY))
    seen_by = F.sequence(own, F.floor((F.col("at") + span) / F.lit(_DAY)))
    before = Window.partitionBy("zip", "day").orderBy("at").rangeBetween(-span, -1)
    followed = (
        instants.withColumn("day", F.explode(seen_by))
        .withColumn("n_earlier", F.sum("n").over(before))
        .withColumn("prior_crash_id", F.last("least_id").over(before))
        .where((F.col("day") == own) & F.col("n_earlier").isNotNull())
        .select("zip", F.timestamp_micros("at").alias("crash_ts"), "n_earlier", "prior_crash_id")
    )
    return crashes.join(followed, ["zip", "crash_ts"]).select("CRASH_ID", "zip", "crash_ts", "n_earlier", "prior_crash_id")


CRASHES_SOON_AFTER_ANOTHER_SQL = f"""
WITH cu AS ({current_units_sql()}),
t AS (SELECT CRASH_ID, min(CRASH_TS) AS ts FROM cu GROUP BY 1),
p AS (SELECT CRASH_ID, regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS z FROM persons),
c AS (SELECT DISTINCT CRASH_ID, z[1:5] AS zip, ts FROM p JOIN t USING (CRASH_ID)
      WHERE regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{4}})?') AND z[1:5] <> '00000')
SELECT b.CRASH_ID, b.zip, b.ts AS crash_ts, count(*) AS n_earlier,
       first(a.CRASH_ID ORDER BY a.ts DESC, a.CRASH_ID) AS prior_crash_id
FROM c b JOIN c a ON a.zip = b.zip AND a.ts < b.ts AND epoch_us(b.ts) - epoch_us(a.ts) <= 7200000000
GROUP BY 1, 2, 3
"""
