"""Driver licence analyses: endorsements, restrictions, licence and plate
states, insurance and vehicle age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import normal_label, utc_year
from roadlens.operators import top_with_ties
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import UNIT_KEY

COMMERCIAL = "COMMERCIAL DRIVER LIC."


def drivers(persons: DataFrame) -> DataFrame:
    """Distinct persons rows whose person type starts with ``DRIVER``."""
    return persons.distinct().where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))


def commercial_driver_endorsements(persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Distinct units driven by commercial licence holders, per endorsement
    they hold (NULL for a unit with none)."""
    units = persons.where(F.col("DRVR_LIC_TYPE_ID") == COMMERCIAL).select(*UNIT_KEY).distinct()
    held = endorsements.select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    return (
        units.join(held, list(UNIT_KEY), "left")
        .groupBy("DRVR_LIC_ENDORS_ID")
        .agg(F.count(F.lit(1)).alias("n_units"))
    )


COMMERCIAL_DRIVER_ENDORSEMENTS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons WHERE DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.')
SELECT e.DRVR_LIC_ENDORS_ID, count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS n_units
FROM u LEFT JOIN endorsements e ON u.CRASH_ID = e.CRASH_ID AND u.UNIT_NBR = e.UNIT_NBR
GROUP BY 1
"""


def restrictions_by_licence_class(persons: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Distinct units per (driver licence class, restriction)."""
    classes = drivers(persons).select(*UNIT_KEY, "DRVR_LIC_CLS_ID").distinct()
    held = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    return (
        classes.join(held, list(UNIT_KEY), "inner")
        .groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_RESTRIC_ID")
        .agg(F.count_distinct(*UNIT_KEY).alias("n_units"))
    )


RESTRICTIONS_BY_LICENCE_CLASS_SQL = """
SELECT d.DRVR_LIC_CLS_ID, r.DRVR_LIC_RESTRIC_ID, count(DISTINCT (d.CRASH_ID, d.UNIT_NBR)) AS n_units
FROM (SELECT DISTINCT * FROM persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')) d
JOIN restrictions r ON d.CRASH_ID = r.CRASH_ID AND d.UNIT_NBR = r.UNIT_NBR
GROUP BY 1, 2
"""


def plate_licence_state_mismatch(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per normalised plate state, drivers of current units and how many
    hold a licence from another state."""
    plates = current_units(units, ("VEH_LIC_STATE_ID",)).select(
        *UNIT_KEY, normal_label("VEH_LIC_STATE_ID").alias("plate_state")
    )
    licences = (
        drivers(persons)
        .groupBy(*UNIT_KEY, normal_label("DRVR_LIC_STATE_ID").alias("lic_state"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        licences.join(plates, list(UNIT_KEY), "inner")
        .where(F.col("plate_state").isNotNull() & F.col("lic_state").isNotNull())
        .groupBy("plate_state")
        .agg(
            F.sum("n").cast("bigint").alias("n_drivers"),
            F.sum(F.when(F.col("lic_state") != F.col("plate_state"), F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("n_mismatch"),
        )
    )


PLATE_LICENCE_STATE_MISMATCH_SQL = f"""
WITH {current_units_cte(("VEH_LIC_STATE_ID",))},
j AS (SELECT upper(regexp_replace(cu.VEH_LIC_STATE_ID, '^\\s+|\\s+$', '', 'g')) AS plate_state,
             upper(regexp_replace(d.DRVR_LIC_STATE_ID, '^\\s+|\\s+$', '', 'g')) AS lic_state
      FROM (SELECT DISTINCT * FROM persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')) d
      JOIN cu ON d.CRASH_ID = cu.CRASH_ID AND d.UNIT_NBR = cu.UNIT_NBR)
SELECT plate_state, count(*) AS n_drivers, count(*) FILTER (WHERE lic_state <> plate_state) AS n_mismatch
FROM j WHERE plate_state IS NOT NULL AND lic_state IS NOT NULL GROUP BY 1
"""


def uninsured_units_by_state(units: DataFrame) -> DataFrame:
    """Share of current motor-vehicle units without a recorded proof of
    financial responsibility, by plate state."""
    fin = F.col("FIN_RESP_TYPE_ID")
    return (
        current_units(units, ("UNIT_DESC_ID", "VEH_LIC_STATE_ID", "FIN_RESP_TYPE_ID"))
        .where(F.col("UNIT_DESC_ID") == "MOTOR VEHICLE")
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("n_units"), F.count_if(fin.isNull() | (fin == "NA")).alias("n_no_proof"))
        .withColumn("share", F.col("n_no_proof") / F.col("n_units"))
    )


UNINSURED_UNITS_BY_STATE_SQL = f"""
WITH {current_units_cte(("UNIT_DESC_ID", "VEH_LIC_STATE_ID", "FIN_RESP_TYPE_ID"))}
SELECT VEH_LIC_STATE_ID, count(*) AS n_units,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL OR FIN_RESP_TYPE_ID = 'NA') AS n_no_proof,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL OR FIN_RESP_TYPE_ID = 'NA') AS DOUBLE) / count(*) AS share
FROM cu WHERE UNIT_DESC_ID = 'MOTOR VEHICLE' GROUP BY 1
"""


def vehicle_age_at_crash(units: DataFrame) -> DataFrame:
    """Mean vehicle age in the crash year, by body style, over current
    units with a plausible model year (1900 to the crash year plus one)."""
    year = utc_year("CRASH_TS")
    model = F.col("VEH_MOD_YEAR")
    return (
        current_units(units, ("VEH_MOD_YEAR", "CRASH_TS", "VEH_BODY_STYL_ID"))
        .where(model.isNotNull() & (model >= 1900) & (model <= year + 1))
        .groupBy("VEH_BODY_STYL_ID")
        .agg(F.count(F.lit(1)).alias("n_units"), F.avg((year - model).cast("double")).alias("mean_age"))
    )


VEHICLE_AGE_AT_CRASH_SQL = f"""
WITH {current_units_cte(("VEH_MOD_YEAR", "CRASH_TS", "VEH_BODY_STYL_ID"))},
a AS (SELECT VEH_BODY_STYL_ID, year(make_timestamp(epoch_us(CRASH_TS))) - VEH_MOD_YEAR AS age FROM cu
      WHERE VEH_MOD_YEAR IS NOT NULL AND VEH_MOD_YEAR >= 1900
        AND VEH_MOD_YEAR <= year(make_timestamp(epoch_us(CRASH_TS))) + 1)
SELECT VEH_BODY_STYL_ID, count(*) AS n_units, avg(CAST(age AS DOUBLE)) AS mean_age FROM a GROUP BY 1
"""


def make_rank_by_year(units: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` makes with the most current units per UTC crash year, ties
    kept."""
    counts = (
        current_units(units, ("VEH_MAKE_ID", "CRASH_TS"))
        .where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy(utc_year("CRASH_TS").alias("year"), "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    return top_with_ties(counts, "n_units", "year", n)


MAKE_RANK_BY_YEAR_SQL = f"""
WITH {current_units_cte(("VEH_MAKE_ID", "CRASH_TS"))},
c AS (SELECT CAST(year(make_timestamp(epoch_us(CRASH_TS))) AS INTEGER) AS year, VEH_MAKE_ID, count(*) AS n_units
      FROM cu WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY n_units DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 5
"""


def licence_type_outcomes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per driver licence type: distinct drivers, drivers killed, and the
    share of their units with any death (the unit's DEATH_CNT above 0 on
    its current version).  Drivers are counted per unit and licence type
    before the join, so a unit with many driver rows is one row in it."""
    per_unit = drivers(persons).groupBy(*UNIT_KEY, "DRVR_LIC_TYPE_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")
    )
    fatal = current_units(units, ("DEATH_CNT",)).select(*UNIT_KEY, (F.col("DEATH_CNT") > 0).alias("fatal"))
    return (
        per_unit.join(fatal, list(UNIT_KEY), "left")
        .groupBy("DRVR_LIC_TYPE_ID")
        .agg(
            F.sum("n").cast("bigint").alias("n_drivers"),
            F.sum("killed").cast("bigint").alias("n_killed"),
            F.count(F.lit(1)).alias("n_units"),
            F.count_if(F.col("fatal")).alias("n_fatal_units"),
        )
        .withColumn("fatal_unit_share", F.col("n_fatal_units") / F.col("n_units"))
    )


LICENCE_TYPE_OUTCOMES_SQL = f"""
WITH {current_units_cte(("DEATH_CNT",))},
d AS (SELECT CRASH_ID, UNIT_NBR, DRVR_LIC_TYPE_ID, count(*) AS n,
             count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed
      FROM (SELECT DISTINCT * FROM persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')) GROUP BY 1, 2, 3)
SELECT d.DRVR_LIC_TYPE_ID, CAST(sum(n) AS BIGINT) AS n_drivers, CAST(sum(killed) AS BIGINT) AS n_killed,
       count(*) AS n_units, count(*) FILTER (WHERE cu.DEATH_CNT > 0) AS n_fatal_units,
       CAST(count(*) FILTER (WHERE cu.DEATH_CNT > 0) AS DOUBLE) / count(*) AS fatal_unit_share
FROM d LEFT JOIN cu ON d.CRASH_ID = cu.CRASH_ID AND d.UNIT_NBR = cu.UNIT_NBR
GROUP BY 1
"""

VEHICLE_AGE_COLUMNS = ("VEH_MOD_YEAR", "CRASH_TS")


def vehicle_age_outcomes(units: DataFrame, persons: DataFrame, band_years: int = 5) -> DataFrame:
    """Occupant outcomes by vehicle age band (crash year minus model year,
    in bands of ``band_years``, over current units with a plausible model
    year from 1900 to the crash year plus one): distinct persons, persons
    killed and the kill rate.  Persons are counted per unit first."""
    year = utc_year("CRASH_TS")
    model = F.col("VEH_MOD_YEAR")
    age = F.greatest(year - model, F.lit(0))
    vehicles = (
        current_units(units, VEHICLE_AGE_COLUMNS)
        .where(model.isNotNull() & (model >= 1900) & (model <= year + 1))
        .select(*UNIT_KEY, (F.floor(age / band_years) * band_years).cast("int").alias("age_band"))
    )
    per_unit = persons.distinct().groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")
    )
    return (
        per_unit.join(vehicles, list(UNIT_KEY), "inner")
        .groupBy("age_band")
        .agg(F.sum("n").cast("bigint").alias("n_persons"), F.sum("killed").cast("bigint").alias("n_killed"))
        .withColumn("kill_rate", F.col("n_killed") / F.col("n_persons"))
    )


VEHICLE_AGE_OUTCOMES_SQL = f"""
WITH {current_units_cte(VEHICLE_AGE_COLUMNS)},
v AS (SELECT CRASH_ID, UNIT_NBR,
             CAST(floor(greatest(year(make_timestamp(epoch_us(CRASH_TS))) - VEH_MOD_YEAR, 0) / 5) * 5 AS INTEGER)
               AS age_band
      FROM cu WHERE VEH_MOD_YEAR IS NOT NULL AND VEH_MOD_YEAR >= 1900
        AND VEH_MOD_YEAR <= year(make_timestamp(epoch_us(CRASH_TS))) + 1),
p AS (SELECT * FROM (SELECT DISTINCT * FROM persons))
SELECT v.age_band, count(*) AS n_persons, count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       CAST(count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS kill_rate
FROM p JOIN v ON p.CRASH_ID = v.CRASH_ID AND p.UNIT_NBR = v.UNIT_NBR
GROUP BY 1
"""
