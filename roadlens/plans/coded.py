"""The eight classic crash analyses, with their literal rules and cut-offs.

These keep the exact rules of the long-standing crash report: some of them
sum identifiers or injuries where the question would suggest counting
crashes, and they are kept that way so that their reports stay comparable
over time.  :mod:`roadlens.plans.questions` has the counting variants.

Joins that multiply rows (a unit with several persons, a person with
several charges) are computed on pre-aggregated sides: each side is first
counted per join key, and the product of the counts stands for the joined
rows.  The answers are the same, but a key that holds a large share of the
rows no longer explodes into the product of its rows.

Each function also has a DuckDB SQL text over tables named like the
arguments, stating the same answer the plain way, which the tests run as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import any_contains, damage_level, is_car
from roadlens.operators import at_max, keep_top_values, rank_slice, top_k
from roadlens.schema import PERSON_KEY, UNIT_KEY

FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def _matched_rows_only(df: DataFrame) -> DataFrame:
    # A global aggregate always returns one row; these analyses return none
    # when nothing matched.
    return df.where(F.col("__n") > 0).drop("__n")


def male_fatalities(persons: DataFrame, severity: str = "KILLED", gender: str = "MALE") -> DataFrame:
    """Deaths summed over persons recorded as killed and male (repeats count
    each time); one row, or none when nothing matches."""
    hits = persons.where((F.col("PRSN_INJRY_SEV_ID") == severity) & (F.col("PRSN_GNDR_ID") == gender))
    agg = hits.agg(F.sum("DEATH_CNT").cast("bigint").alias("deaths"), F.count(F.lit(1)).alias("__n"))
    return _matched_rows_only(agg).select(
        F.lit(severity).alias("PRSN_INJRY_SEV_ID"), F.lit(gender).alias("PRSN_GNDR_ID"), "deaths"
    )


MALE_FATALITIES_SQL = """
SELECT PRSN_INJRY_SEV_ID, PRSN_GNDR_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths
FROM persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
GROUP BY PRSN_INJRY_SEV_ID, PRSN_GNDR_ID
"""


def parked_motorcycles(units: DataFrame, body_text: str = "MOTORCYCLE") -> DataFrame:
    """Unit numbers summed over parked motor-vehicle motorcycles, labelled as
    one motorcycle group; one row, or none when nothing matches."""
    hits = units.where(
        (F.col("UNIT_DESC_ID") == "MOTOR VEHICLE")
        & F.col("VEH_BODY_STYL_ID").contains(body_text)
        & (F.col("VEH_PARKED_FL") == "Y")
    )
    agg = hits.agg(F.sum("UNIT_NBR").cast("bigint").alias("unit_nbr_sum"), F.count(F.lit(1)).alias("__n"))
    return _matched_rows_only(agg).select(
        F.lit("MOTOR VEHICLE").alias("UNIT_DESC_ID"),
        F.lit("Y").alias("VEH_PARKED_FL"),
        F.lit(body_text).alias("VEH_BODY_STYL_ID_motor"),
        "unit_nbr_sum",
    )


PARKED_MOTORCYCLES_SQL = """
SELECT 'MOTOR VEHICLE' AS UNIT_DESC_ID, 'Y' AS VEH_PARKED_FL, 'MOTORCYCLE' AS VEH_BODY_STYL_ID_motor,
       CAST(sum(UNIT_NBR) AS BIGINT) AS unit_nbr_sum
FROM units
WHERE UNIT_DESC_ID = 'MOTOR VEHICLE' AND VEH_PARKED_FL = 'Y' AND contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
HAVING count(*) > 0
"""


def top_state_female_injuries(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Licence state or states with the most injuries summed over female
    persons; every tie is kept and the NULL state is left out."""
    by_state = (
        persons.where(F.col("PRSN_GNDR_ID") == gender)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries"))
        .where(F.col("DRVR_LIC_STATE_ID").isNotNull())
    )
    return at_max(by_state, "injuries")


TOP_STATE_FEMALE_INJURIES_SQL = """
WITH s AS (
  SELECT DRVR_LIC_STATE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries
  FROM persons WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
  GROUP BY DRVR_LIC_STATE_ID)
SELECT DRVR_LIC_STATE_ID, injuries FROM s WHERE injuries = (SELECT max(injuries) FROM s)
"""


def makes_by_casualties(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Makes ranked by summed injuries plus deaths (a NULL in either loses
    the unit), positions ``lo`` to ``hi``.  The NULL make is a group and the
    text ``NA`` an ordinary make."""
    per_make = units.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("bigint").alias("casualties")
    )
    return rank_slice(per_make, "casualties", "VEH_MAKE_ID", lo, hi)


MAKES_BY_CASUALTIES_SQL = """
SELECT VEH_MAKE_ID, casualties FROM (
  SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS casualties
  FROM units GROUP BY VEH_MAKE_ID)
ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 11 OFFSET 4
"""


def top_body_ethnicity_pairs(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Rows of units left-joined to persons with an ethnicity, counted per
    (body style, ethnicity), the ``k`` largest pairs overall.  Units without
    such a person count once with a NULL ethnicity; fan-out counts."""
    u = units.groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("nu"))
    p = (
        persons.where(F.col("PRSN_ETHNICITY_ID").isNotNull())
        .groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID")
        .agg(F.count(F.lit(1)).alias("np"))
    )
    pairs = (
        u.join(p, list(UNIT_KEY), "left")
        .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .agg(F.sum(F.col("nu") * F.coalesce(F.col("np"), F.lit(1))).cast("bigint").alias("n_rows"))
    )
    return top_k(pairs, "n_rows", ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], k)


TOP_BODY_ETHNICITY_PAIRS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n_rows
FROM units u
LEFT JOIN (SELECT * FROM persons WHERE PRSN_ETHNICITY_ID IS NOT NULL) p
  ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY 1, 2
ORDER BY n_rows DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST
LIMIT 10
"""


def alcohol_zips_by_injuries(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver ZIPs by the injuries of alcohol-related cars, the unit's
    injuries counted once per joined person; the ``k`` largest."""
    cars = units.where(is_car() & any_contains(FACTOR_COLUMNS, "ALCOHOL"))
    u = cars.groupBy(*UNIT_KEY).agg(F.sum("TOT_INJRY_CNT").alias("inj"))
    p = (
        persons.where(F.col("DRVR_ZIP").isNotNull())
        .groupBy(*UNIT_KEY, "DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("np"))
    )
    per_zip = (
        p.join(u, list(UNIT_KEY), "inner")
        .groupBy("DRVR_ZIP")
        .agg(F.sum(F.col("np") * F.col("inj")).cast("bigint").alias("injuries"))
    )
    return top_k(per_zip, "injuries", "DRVR_ZIP", k)


ALCOHOL_ZIPS_BY_INJURIES_SQL = """
SELECT p.DRVR_ZIP, CAST(sum(u.TOT_INJRY_CNT) AS BIGINT) AS injuries
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.VEH_BODY_STYL_ID, 'CAR') OR u.VEH_BODY_STYL_ID = 'SPORT UTILITY VEHICLE')
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')
       OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
GROUP BY 1
ORDER BY injuries DESC NULLS LAST, 1 ASC NULLS LAST
LIMIT 5
"""


def insured_high_damage_crashes(
    units: DataFrame, min_level: int = 4, insurance: str = "PROOF OF LIABILITY INSURANCE"
) -> DataFrame:
    """Distinct crashes with a liability-insured car whose first damage
    scale is above ``min_level`` and whose second reads ``NO DAMAGE``.  A
    NULL crash id counts as one value; always one row."""
    hits = units.where(
        is_car()
        & (damage_level("VEH_DMAG_SCL_1_ID") > min_level)
        & (F.col("VEH_DMAG_SCL_2_ID") == "NO DAMAGE")
        & (F.col("FIN_RESP_TYPE_ID") == insurance)
    )
    return hits.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).alias("distinct_crash_ids_count"))


INSURED_HIGH_DAMAGE_CRASHES_SQL = """
SELECT count(*) AS distinct_crash_ids_count FROM (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE (contains(VEH_BODY_STYL_ID, 'CAR') OR VEH_BODY_STYL_ID = 'SPORT UTILITY VEHICLE')
    AND TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1), '') AS INTEGER) > 4
    AND VEH_DMAG_SCL_2_ID = 'NO DAMAGE'
    AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE')
"""


def commercial_speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    licence_type: str = "COMMERCIAL DRIVER LIC.",
    charge_text: str = "SPEED",
    n_colours: int = 10,
    n_states: int = 25,
    k: int = 5,
) -> DataFrame:
    """Makes by speeding charges of commercial drivers, after keeping the
    ``n_colours`` commonest colours of those charge rows and then the
    ``n_states`` commonest licence states of what is left; the ``k`` top.

    One joined row per charge is represented by a weight: each of persons,
    units and charges is first counted per join key, so the three-way join
    runs on distinct keys.  The two cascading cut-offs then work on a small
    table of weights per (colour, state, make).
    """
    p = (
        persons.where(F.col("DRVR_LIC_TYPE_ID") == licence_type)
        .groupBy(*PERSON_KEY, "DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("mp"))
    )
    c = (
        charges.where(F.col("CHARGE").contains(charge_text))
        .groupBy(*PERSON_KEY)
        .agg(F.count(F.lit(1)).alias("mc"))
    )
    u = (
        units.where(F.col("VEH_COLOR_ID").isNotNull() & F.col("VEH_MAKE_ID").isNotNull())
        .groupBy(*UNIT_KEY, "VEH_COLOR_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("mu"))
    )
    charged = (
        p.join(c, list(PERSON_KEY), "inner")
        .groupBy(*UNIT_KEY, "DRVR_LIC_STATE_ID")
        .agg(F.sum(F.col("mp") * F.col("mc")).alias("mpc"))
    )
    weights = (
        charged.join(u, list(UNIT_KEY), "inner")
        .groupBy("VEH_COLOR_ID", "DRVR_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(F.sum(F.col("mpc") * F.col("mu")).alias("w"))
    )
    top_colours = keep_top_values(weights, "VEH_COLOR_ID", n_colours, weight="w")
    top_states = keep_top_values(top_colours, "DRVR_LIC_STATE_ID", n_states, weight="w")
    per_make = top_states.groupBy("VEH_MAKE_ID").agg(F.sum("w").cast("bigint").alias("n_charges"))
    return top_k(per_make, "n_charges", "VEH_MAKE_ID", k)


COMMERCIAL_SPEEDING_MAKES_SQL = """
WITH rows AS (
  SELECT u.VEH_COLOR_ID, p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID
  FROM persons p
  JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  JOIN charges c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  WHERE p.DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'
    AND u.VEH_COLOR_ID IS NOT NULL AND u.VEH_MAKE_ID IS NOT NULL
    AND contains(c.CHARGE, 'SPEED')),
colours AS (
  SELECT VEH_COLOR_ID FROM rows GROUP BY 1
  ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 10),
r2 AS (SELECT * FROM rows WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)),
states AS (
  SELECT DRVR_LIC_STATE_ID FROM r2 GROUP BY 1
  ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 25),
r3 AS (SELECT * FROM r2 WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states))
SELECT VEH_MAKE_ID, count(*) AS n_charges FROM r3 GROUP BY 1
ORDER BY n_charges DESC, 1 ASC NULLS LAST LIMIT 5
"""
