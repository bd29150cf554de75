"""Charge analyses over the free-text CHARGE column.

Officers type charges by hand, so the same offence appears in several
cases and spacings.  These analyses compare charges in a normal form
(see :func:`roadlens.functions.normal_text`) or by case-insensitive
keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import charge_category, normal_text
from roadlens.operators import top_with_ties
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import PERSON_KEY, UNIT_KEY


def speeding_charges_by_make(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Speed-related charges (exact repeats once) per make of the charged
    person's current unit, with the number of distinct units charged.
    Charges are counted per unit key before the join, so each unit key is
    one row on both sides."""
    speeding = (
        charges.distinct()
        .where(F.upper("CHARGE").contains("SPEED"))
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("nc"))
    )
    vehicles = current_units(units, ("VEH_MAKE_ID",))
    return (
        speeding.join(vehicles, list(UNIT_KEY), "inner")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum("nc").cast("bigint").alias("n_charges"), F.count(F.lit(1)).alias("n_units"))
    )


SPEEDING_CHARGES_BY_MAKE_SQL = f"""
WITH {current_units_cte(("VEH_MAKE_ID",))}
SELECT cu.VEH_MAKE_ID, count(*) AS n_charges, count(DISTINCT (c.CRASH_ID, c.UNIT_NBR)) AS n_units
FROM (SELECT DISTINCT * FROM charges) c JOIN cu ON c.CRASH_ID = cu.CRASH_ID AND c.UNIT_NBR = cu.UNIT_NBR
WHERE contains(upper(c.CHARGE), 'SPEED')
GROUP BY 1
"""


def charge_categories(charges: DataFrame) -> DataFrame:
    """Charges and distinct charged persons per offence category."""
    return (
        charges.withColumn("category", charge_category(normal_text("CHARGE")))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_charges"), F.count_distinct(*PERSON_KEY).alias("n_persons"))
    )


_NORM_SQL = "upper(regexp_replace(regexp_replace(CHARGE, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

CHARGE_CATEGORIES_SQL = f"""
WITH n AS (SELECT *, {_NORM_SQL} AS t FROM charges)
SELECT CASE WHEN t IS NULL THEN NULL
            WHEN contains(t, 'SPEED') THEN 'SPEED'
            WHEN contains(t, 'INTOXICATED') OR starts_with(t, 'DWI') THEN 'DWI'
            WHEN contains(t, 'LICENSE') THEN 'LICENSE'
            WHEN contains(t, 'INSURANCE') OR contains(t, 'FINANCIAL RESPONSIBILITY') THEN 'INSURANCE'
            WHEN contains(t, 'YIELD') THEN 'YIELD'
            ELSE 'OTHER' END AS category,
       count(*) AS n_charges, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS n_persons
FROM n GROUP BY 1
"""


def top_charges_per_licence_state(charges: DataFrame, persons: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent normalised charges per driver licence state,
    ties kept.  Charges and persons are counted per person key first, so a
    person with many charges or repeated rows never multiplies rows."""
    c = (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy(*PERSON_KEY, normal_text("CHARGE").alias("charge_norm"))
        .agg(F.count(F.lit(1)).alias("nc"))
    )
    p = persons.distinct().groupBy(*PERSON_KEY, "DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("np"))
    counts = (
        c.join(p, list(PERSON_KEY), "inner")
        .groupBy("DRVR_LIC_STATE_ID", "charge_norm")
        .agg(F.sum(F.col("nc") * F.col("np")).cast("bigint").alias("n_charges"))
    )
    return top_with_ties(counts, "n_charges", "DRVR_LIC_STATE_ID", n)


TOP_CHARGES_PER_LICENCE_STATE_SQL = f"""
WITH c AS (
  SELECT p.DRVR_LIC_STATE_ID, {_NORM_SQL.replace('CHARGE', 'ch.CHARGE')} AS charge_norm, count(*) AS n_charges
  FROM charges ch JOIN (SELECT DISTINCT * FROM persons) p
    ON ch.CRASH_ID = p.CRASH_ID AND ch.UNIT_NBR = p.UNIT_NBR AND ch.PRSN_NBR = p.PRSN_NBR
  WHERE ch.CHARGE IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY DRVR_LIC_STATE_ID ORDER BY n_charges DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 3
"""
