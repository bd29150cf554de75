"""Cross-tables and subtotals: a severity pivot and a state/make rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import UNIT_KEY

# Injury severity labels and their pivot column names, in order of severity.
SEVERITY_COLUMNS = (
    ("KILLED", "killed"),
    ("INCAPACITATING INJURY", "incapacitating"),
    ("NON-INCAPACITATING INJURY", "non_incapacitating"),
    ("POSSIBLE INJURY", "possible"),
    ("NOT INJURED", "not_injured"),
)
OTHER_SEVERITY = "other_or_null"


def severity_by_body_pivot(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons of current units counted per body style, one column
    per injury severity.  Persons are counted per unit and severity before
    the join, and the pivot values are fixed, so Spark plans one
    aggregation without first scanning for them."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    bucket = F.lit(OTHER_SEVERITY)
    for label, name in reversed(SEVERITY_COLUMNS):
        bucket = F.when(sev == label, name).otherwise(bucket)
    per_unit = persons.distinct().groupBy(*UNIT_KEY, bucket.alias("severity")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_unit.join(current_units(units, ("VEH_BODY_STYL_ID",)), list(UNIT_KEY), "inner")
    names = [n for _, n in SEVERITY_COLUMNS] + [OTHER_SEVERITY]
    wide = joined.groupBy("VEH_BODY_STYL_ID").pivot("severity", names).agg(F.sum("n"))
    return wide.select("VEH_BODY_STYL_ID", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


SEVERITY_BY_BODY_PIVOT_SQL = f"""
WITH {current_units_cte(("VEH_BODY_STYL_ID",))}
SELECT cu.VEH_BODY_STYL_ID,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = '{label}') AS {name}" for label, name in SEVERITY_COLUMNS
) + """,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID IS NULL OR p.PRSN_INJRY_SEV_ID NOT IN ("""  + ", ".join(
    f"'{label}'" for label, _ in SEVERITY_COLUMNS
) + """)) AS other_or_null
FROM (SELECT DISTINCT * FROM persons) p JOIN cu ON p.CRASH_ID = cu.CRASH_ID AND p.UNIT_NBR = cu.UNIT_NBR
GROUP BY 1
"""


def casualties_rollup_state_make(units: DataFrame) -> DataFrame:
    """Current units, deaths and injuries per (plate state, make), per plate
    state and in total, told apart by ``level`` 0, 1 and 2."""
    gid = F.grouping_id("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
    return (
        current_units(units, ("VEH_LIC_STATE_ID", "VEH_MAKE_ID", "DEATH_CNT", "TOT_INJRY_CNT"))
        .rollup("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
            F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
            gid.alias("__gid"),
        )
        .select(
            "VEH_LIC_STATE_ID",
            "VEH_MAKE_ID",
            F.when(F.col("__gid") == 3, 2).otherwise(F.col("__gid")).cast("int").alias("level"),
            "n_units",
            "deaths",
            "injuries",
        )
    )


CASUALTIES_ROLLUP_STATE_MAKE_SQL = f"""
WITH {current_units_cte(("VEH_LIC_STATE_ID", "VEH_MAKE_ID", "DEATH_CNT", "TOT_INJRY_CNT"))}
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID,
       CAST(CASE grouping(VEH_LIC_STATE_ID, VEH_MAKE_ID) WHEN 3 THEN 2 ELSE grouping(VEH_LIC_STATE_ID, VEH_MAKE_ID) END AS INTEGER) AS level,
       count(*) AS n_units, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries
FROM cu GROUP BY ROLLUP (VEH_LIC_STATE_ID, VEH_MAKE_ID)
"""
