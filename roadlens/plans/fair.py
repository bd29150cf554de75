"""Deaths compared between makes as if their vehicles and occupants were alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import normal_label
from roadlens.plans.current import current_units, current_units_cte
from roadlens.plans.people import age_band
from roadlens.schema import UNIT_KEY

ALIKE = ("VEH_BODY_STYL_ID", "PRSN_TYPE_ID", "PRSN_REST_ID", "age_band")


def make_deaths_vs_expected(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: persons, those killed, and how many deaths to expect if each had
    the risk of all persons alike: same body style, person type, restraint and
    age band, whatever the make.

    Persons are counted per make and kind first; the risks are worked out on
    those few counts, so a kind that most persons belong to is no burden."""
    severity = F.col("PRSN_INJRY_SEV_ID")
    known = persons.distinct().where(severity.isNotNull() & ~severity.isin("UNKNOWN", "NA"))
    vehicles = current_units(units).where("VEH_MAKE_ID IS NOT NULL").select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID")
    counts = (
        known.withColumn("age_band", age_band())
        .join(vehicles, list(UNIT_KEY))
        .groupBy(normal_label("VEH_MAKE_ID").alias("make"), *ALIKE)
        .agg(F.count("*").alias("persons"), F.count_if(severity == "KILLED").alias("killed"))
    )
    kind = Window.partitionBy(*ALIKE)
    risk = F.sum("killed").over(kind) / F.sum("persons").over(kind)
    makes = counts.withColumn("expected", F.col("persons") * risk).groupBy("make").agg(
        F.sum("persons").alias("n_persons"), F.sum("killed").alias("n_killed"), F.sum("expected").alias("expected_killed")
    )
    ratio = F.when(F.col("expected_killed") != 0, F.col("n_killed") / F.col("expected_killed"))
    return makes.withColumn("ratio", ratio)


MAKE_DEATHS_VS_EXPECTED_SQL = f"""
WITH {current_units_cte()},
j AS (SELECT upper(regexp_replace(cu.VEH_MAKE_ID, '^\\s+|\\s+$', '', 'g')) AS make, p.PRSN_INJRY_SEV_ID = 'KILLED' AS killed,
             cu.VEH_BODY_STYL_ID AS b, p.PRSN_TYPE_ID AS t, p.PRSN_REST_ID AS r,
             CASE WHEN p.PRSN_AGE BETWEEN 1 AND 110 THEN floor(p.PRSN_AGE / 10) END AS a
      FROM (SELECT DISTINCT * FROM persons) p JOIN cu ON p.CRASH_ID = cu.CRASH_ID AND p.UNIT_NBR = cu.UNIT_NBR
      WHERE cu.VEH_MAKE_ID IS NOT NULL AND p.PRSN_INJRY_SEV_ID NOT IN ('UNKNOWN', 'NA')),
k AS (SELECT make, killed, avg(CAST(killed AS INTEGER)) OVER (PARTITION BY b, t, r, a) AS risk FROM j)
SELECT make, count(*) AS n_persons, count(*) FILTER (WHERE killed) AS n_killed, sum(risk) AS expected_killed,
       count(*) FILTER (WHERE killed) / nullif(sum(risk), 0) AS ratio
FROM k GROUP BY 1
"""
