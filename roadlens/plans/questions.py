"""The crash questions answered as asked: crashes counted as distinct
crashes, motorcycles as distinct units, body styles each with their own top
ethnic group, and property damage checked against the damages table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import any_contains, damage_level, is_car
from roadlens.operators import at_max, top_k, top_values
from roadlens.plans.coded import FACTOR_COLUMNS
from roadlens.schema import PERSON_KEY, UNIT_KEY


def crashes_with_male_fatality(persons: DataFrame) -> DataFrame:
    """Number of distinct crashes in which a male person was killed."""
    hits = persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_GNDR_ID") == "MALE"))
    return hits.agg(F.count_distinct("CRASH_ID").alias("n"))


CRASHES_WITH_MALE_FATALITY_SQL = """
SELECT count(DISTINCT CRASH_ID) AS n FROM persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
"""


def two_wheelers_in_crashes(units: DataFrame) -> DataFrame:
    """Number of distinct motorcycle units (unit keys), parked or not."""
    bikes = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    return bikes.select(*UNIT_KEY).distinct().agg(F.count(F.lit(1)).alias("n"))


TWO_WHEELERS_IN_CRASHES_SQL = """
SELECT count(*) AS n FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))
"""


def top_state_female_crashes(persons: DataFrame) -> DataFrame:
    """Licence state or states with the most distinct crashes involving a
    female person; ties kept."""
    per_state = (
        persons.where((F.col("PRSN_GNDR_ID") == "FEMALE") & F.col("DRVR_LIC_STATE_ID").isNotNull())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count_distinct("CRASH_ID").alias("n"))
    )
    return at_max(per_state, "n")


TOP_STATE_FEMALE_CRASHES_SQL = """
WITH s AS (
  SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS n FROM persons
  WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL GROUP BY 1)
SELECT * FROM s WHERE n = (SELECT max(n) FROM s)
"""


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the ethnic group or groups most frequent among
    the persons of its units (joined rows, fan-out counted); ties kept."""
    u = (
        units.where(F.col("VEH_BODY_STYL_ID").isNotNull())
        .groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID")
        .agg(F.count(F.lit(1)).alias("nu"))
    )
    p = (
        persons.where(F.col("PRSN_ETHNICITY_ID").isNotNull())
        .groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID")
        .agg(F.count(F.lit(1)).alias("np"))
    )
    pairs = (
        u.join(p, list(UNIT_KEY), "inner")
        .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .agg(F.sum(F.col("nu") * F.col("np")).cast("bigint").alias("n"))
    )
    return at_max(pairs, "n", "VEH_BODY_STYL_ID")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID IS NOT NULL
  GROUP BY 1, 2)
SELECT * FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.VEH_BODY_STYL_ID = c.VEH_BODY_STYL_ID)
"""


def alcohol_zips_by_crashes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver ZIPs by distinct alcohol-related car crashes, the ``k`` top.

    Semi joins on distinct keys: fan-out cannot change a distinct count, so
    no joined row is ever multiplied out."""
    cars = (
        units.where(is_car() & any_contains(FACTOR_COLUMNS, "ALCOHOL")).select(*UNIT_KEY).distinct()
    )
    zips = persons.where(F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP").distinct()
    per_zip = (
        zips.join(cars, list(UNIT_KEY), "left_semi")
        .groupBy("DRVR_ZIP")
        .agg(F.count_distinct("CRASH_ID").alias("n"))
    )
    return top_k(per_zip, "n", "DRVR_ZIP", k)


ALCOHOL_ZIPS_BY_CRASHES_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT u.CRASH_ID) AS n
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.VEH_BODY_STYL_ID, 'CAR') OR u.VEH_BODY_STYL_ID = 'SPORT UTILITY VEHICLE')
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')
       OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
GROUP BY 1 ORDER BY n DESC, 1 ASC LIMIT 5
"""


def no_property_damage_crashes(units: DataFrame, damages: DataFrame, min_level: int = 4) -> DataFrame:
    """Distinct crashes with an insured car damaged above ``min_level`` on
    either scale and no damaged property on record."""
    hits = units.where(
        is_car()
        & ((damage_level("VEH_DMAG_SCL_1_ID") > min_level) | (damage_level("VEH_DMAG_SCL_2_ID") > min_level))
        & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & F.col("CRASH_ID").isNotNull()
    ).select("CRASH_ID")
    clean = hits.join(damages.select("CRASH_ID").distinct(), "CRASH_ID", "left_anti")
    return clean.agg(F.count_distinct("CRASH_ID").alias("n"))


NO_PROPERTY_DAMAGE_CRASHES_SQL = """
SELECT count(DISTINCT CRASH_ID) AS n FROM units u
WHERE (contains(VEH_BODY_STYL_ID, 'CAR') OR VEH_BODY_STYL_ID = 'SPORT UTILITY VEHICLE')
  AND (TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1), '') AS INTEGER) > 4
       OR TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1), '') AS INTEGER) > 4)
  AND contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND CRASH_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""


def licensed_speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    licence_text: str = "DRIVER LIC",
    charge_text: str = "SPEED",
    n_colours: int = 10,
    n_states: int = 25,
    k: int = 5,
) -> DataFrame:
    """Makes by distinct licensed drivers charged with speeding, among the
    ``n_colours`` commonest vehicle colours over all units and the
    ``n_states`` licence states with the most charges; the ``k`` top."""
    speeders = charges.where(F.col("CHARGE").contains(charge_text)).select(*PERSON_KEY)
    drivers = (
        persons.where(F.col("DRVR_LIC_TYPE_ID").contains(licence_text))
        .select(*PERSON_KEY, "DRVR_LIC_STATE_ID")
        .distinct()
        .join(speeders, list(PERSON_KEY), "left_semi")
    )
    colours = top_values(units.where(F.col("VEH_COLOR_ID").isNotNull()), "VEH_COLOR_ID", n_colours)
    charged = charges.where(F.col("CHARGE").isNotNull()).groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("nc"))
    stated = (
        persons.where(F.col("DRVR_LIC_STATE_ID").isNotNull())
        .groupBy(*PERSON_KEY, "DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("np"))
    )
    state_weights = charged.join(stated, list(PERSON_KEY), "inner").select(
        "DRVR_LIC_STATE_ID", (F.col("nc") * F.col("np")).alias("w")
    )
    states = top_values(state_weights, "DRVR_LIC_STATE_ID", n_states, weight="w")
    vehicles = (
        units.where(F.col("VEH_MAKE_ID").isNotNull())
        .select(*UNIT_KEY, "VEH_COLOR_ID", "VEH_MAKE_ID")
        .join(F.broadcast(colours), "VEH_COLOR_ID", "left_semi")
        .select(*UNIT_KEY, "VEH_MAKE_ID")
        .distinct()
    )
    kept = (
        drivers.join(F.broadcast(states), "DRVR_LIC_STATE_ID", "left_semi")
        .select(*PERSON_KEY)
        .distinct()
        .join(vehicles, list(UNIT_KEY), "inner")
    )
    per_make = kept.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    return top_k(per_make, "n", "VEH_MAKE_ID", k)


LICENSED_SPEEDING_MAKES_SQL = """
WITH drivers AS (
  SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.DRVR_LIC_STATE_ID FROM persons p
  WHERE contains(p.DRVR_LIC_TYPE_ID, 'DRIVER LIC')
    AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR
                AND c.PRSN_NBR = p.PRSN_NBR AND contains(c.CHARGE, 'SPEED'))),
colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID IS NOT NULL GROUP BY 1
  ORDER BY count(*) DESC, 1 ASC LIMIT 10),
states AS (
  SELECT p.DRVR_LIC_STATE_ID FROM charges c JOIN persons p
    ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
  WHERE c.CHARGE IS NOT NULL AND p.DRVR_LIC_STATE_ID IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 25),
kept AS (
  SELECT DISTINCT d.CRASH_ID, d.UNIT_NBR, d.PRSN_NBR, u.VEH_MAKE_ID
  FROM drivers d JOIN units u ON d.CRASH_ID = u.CRASH_ID AND d.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND d.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states)
    AND u.VEH_MAKE_ID IS NOT NULL)
SELECT VEH_MAKE_ID, count(*) AS n FROM kept GROUP BY 1 ORDER BY n DESC, 1 ASC LIMIT 5
"""
