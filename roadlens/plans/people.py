"""Person-level outcome analyses.

Each counts distinct persons rows, so an exactly repeated row of the
extract counts once.  De-duplication is a grouping on all columns, which
Spark aggregates map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _killed() -> F.Column:
    return F.col("PRSN_INJRY_SEV_ID") == "KILLED"


def fatality_rate_by_restraint(persons: DataFrame) -> DataFrame:
    """Share of drivers and passengers killed, by restraint used."""
    occupants = persons.distinct().where(F.col("PRSN_TYPE_ID").isin("DRIVER", "PASSENGER/OCCUPANT"))
    return (
        occupants.groupBy("PRSN_REST_ID")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if(_killed()).alias("n_killed"))
        .withColumn("kill_rate", F.col("n_killed") / F.col("n_persons"))
    )


FATALITY_RATE_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, count(*) AS n_persons, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS kill_rate
FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_TYPE_ID IN ('DRIVER', 'PASSENGER/OCCUPANT')
GROUP BY 1
"""


def motorcyclist_helmet_outcomes(persons: DataFrame) -> DataFrame:
    """Outcomes of motorcycle drivers by helmet use."""
    riders = persons.distinct().where(F.col("PRSN_TYPE_ID") == "DRIVER OF MOTORCYCLE TYPE VEHICLE")
    return (
        riders.groupBy("PRSN_HELMET_ID")
        .agg(
            F.count(F.lit(1)).alias("n_persons"),
            F.count_if(_killed()).alias("n_killed"),
            F.count_if(F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY").alias("n_incapacitated"),
        )
        .withColumn("kill_rate", F.col("n_killed") / F.col("n_persons"))
    )


MOTORCYCLIST_HELMET_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID, count(*) AS n_persons,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS n_incapacitated,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS kill_rate
FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE'
GROUP BY 1
"""


def age_band(age: str = "PRSN_AGE", lo: int = 1, hi: int = 110) -> F.Column:
    """Ten-year band of a plausible age (``lo`` to ``hi``), else NULL."""
    a = F.col(age)
    return F.when(a.between(lo, hi), (F.floor(a / 10) * 10).cast("int"))


def deaths_by_age_band_gender(persons: DataFrame) -> DataFrame:
    """Persons and deaths by ten-year age band and gender."""
    return (
        persons.distinct()
        .groupBy(age_band().alias("age_band"), "PRSN_GNDR_ID")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if(_killed()).alias("n_killed"))
    )


DEATHS_BY_AGE_BAND_GENDER_SQL = """
SELECT CAST(CASE WHEN PRSN_AGE BETWEEN 1 AND 110 THEN 10 * floor(PRSN_AGE / 10) END AS INTEGER) AS age_band,
       PRSN_GNDR_ID, count(*) AS n_persons, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed
FROM (SELECT DISTINCT * FROM persons) GROUP BY 1, 2
"""


def alcohol_positive_drivers_by_state(persons: DataFrame) -> DataFrame:
    """Drivers, alcohol-tested drivers and positive results by licence
    state."""
    result = F.col("PRSN_ALC_RSLT_ID")
    drivers = persons.distinct().where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
    return (
        drivers.groupBy("DRVR_LIC_STATE_ID")
        .agg(
            F.count(F.lit(1)).alias("n_drivers"),
            F.count_if(result.isin("POSITIVE", "NEGATIVE")).alias("n_tested"),
            F.count_if(result == "POSITIVE").alias("n_positive"),
        )
        .withColumn(
            "positive_rate",
            F.when(F.col("n_tested") > 0, F.col("n_positive") / F.col("n_tested")),
        )
    )


ALCOHOL_POSITIVE_DRIVERS_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS n_drivers,
       count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('POSITIVE', 'NEGATIVE')) AS n_tested,
       count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'POSITIVE') AS n_positive,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'POSITIVE') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('POSITIVE', 'NEGATIVE')), 0) AS positive_rate
FROM (SELECT DISTINCT * FROM persons) WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')
GROUP BY 1
"""


def bac_by_severity(persons: DataFrame) -> DataFrame:
    """Blood-alcohol results by injury severity: count, mean and maximum."""
    tested = persons.distinct().where(F.col("PRSN_BAC_TEST_RSLT").isNotNull())
    return tested.groupBy("PRSN_INJRY_SEV_ID").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.avg("PRSN_BAC_TEST_RSLT").alias("mean_bac"),
        F.max("PRSN_BAC_TEST_RSLT").cast("double").alias("max_bac"),
    )


BAC_BY_SEVERITY_SQL = """
SELECT PRSN_INJRY_SEV_ID, count(*) AS n_tests, avg(PRSN_BAC_TEST_RSLT) AS mean_bac,
       CAST(max(PRSN_BAC_TEST_RSLT) AS DOUBLE) AS max_bac
FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_BAC_TEST_RSLT IS NOT NULL GROUP BY 1
"""
