"""Data-quality checks of the crash extract: repeats, conflicting re-sends,
orphans, label spellings, ZIP codes, damage labels, implausible values and
per-column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import clean_zip, damage_level, normal_label, utc_year
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import PERSON_KEY, TABLES, UNIT_KEY


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def exact_repeat_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns, and repeats."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct_rows"),
            )
        )
    return _union(parts).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct_rows"))


EXACT_REPEAT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
    for t in ("units", "persons", "charges", "damages", "endorsements", "restrictions")
)


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys reported in two or more distinct versions, with their
    arrival span and whether the death count changed (NULL a value of its
    own)."""
    d = F.col("DEATH_CNT")
    death_values = F.count_distinct(d) + F.max(d.isNull().cast("int"))
    return (
        units.distinct()
        .groupBy(*UNIT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("LOAD_TS").alias("first_load_ts"),
            F.max("LOAD_TS").alias("last_load_ts"),
            (death_values > 1).alias("deaths_changed"),
        )
        .where(F.col("n_versions") >= 2)
    )


UNIT_KEY_CONFLICTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, count(*) AS n_versions, min(LOAD_TS) AS first_load_ts, max(LOAD_TS) AS last_load_ts,
       count(DISTINCT coalesce(CAST(DEATH_CNT AS VARCHAR), 'null')) > 1 AS deaths_changed
FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2 HAVING count(*) >= 2
"""


def orphan_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person keys whose unit key is in no units row (a NULL key part never
    matches), with their number of rows."""
    keys = persons.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return keys.join(units.select(*UNIT_KEY).distinct(), list(UNIT_KEY), "left_anti")


ORPHAN_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n_rows FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY 1, 2, 3
"""


def orphan_charges(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charged person keys that are in no persons row, with their number of
    charges."""
    keys = charges.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("n_charges"))
    return keys.join(persons.select(*PERSON_KEY).distinct(), list(PERSON_KEY), "left_anti")


ORPHAN_CHARGES_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n_charges FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR
                  AND p.PRSN_NBR = c.PRSN_NBR)
GROUP BY 1, 2, 3
"""


def units_without_person(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per unit description: current unit keys and those with no persons
    row."""
    carried = persons.select(*UNIT_KEY).distinct().withColumn("__has_person", F.lit(True))
    return (
        current_units(units, ("UNIT_DESC_ID",))
        .select(*UNIT_KEY, "UNIT_DESC_ID")
        .join(carried, list(UNIT_KEY), "left")
        .groupBy("UNIT_DESC_ID")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.count_if(F.col("__has_person").isNull()).alias("n_without_person"),
        )
    )


UNITS_WITHOUT_PERSON_SQL = f"""
WITH {current_units_cte(("UNIT_DESC_ID",))}
SELECT UNIT_DESC_ID, count(*) AS n_units,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = cu.CRASH_ID
                                          AND p.UNIT_NBR = cu.UNIT_NBR)) AS n_without_person
FROM cu GROUP BY 1
"""


def zip_code_cleaning(persons: DataFrame) -> DataFrame:
    """Persons rows and distinct raw spellings per cleaned five-digit ZIP."""
    return persons.groupBy(clean_zip("DRVR_ZIP").alias("clean_zip")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("DRVR_ZIP").alias("n_raw_spellings")
    )


ZIP_CODE_CLEANING_SQL = """
WITH z AS (SELECT DRVR_ZIP, regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS t FROM persons),
c AS (SELECT DRVR_ZIP, CASE WHEN regexp_full_match(t, '[0-9]{5}') THEN t
                            WHEN regexp_full_match(t, '[0-9]{5}-[0-9]{4}') THEN substr(t, 1, 5) END AS f FROM z)
SELECT CASE WHEN f <> '00000' THEN f END AS clean_zip, count(*) AS n_rows, count(DISTINCT DRVR_ZIP) AS n_raw_spellings
FROM c GROUP BY 1
"""

LABEL_COLUMNS = (("units", "VEH_MAKE_ID"), ("persons", "DRVR_LIC_STATE_ID"))


def label_variant_report(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Make and licence-state labels spelled several ways that differ only
    by case or surrounding spaces."""
    frames = {"units": units, "persons": persons}
    parts = []
    for table, col in LABEL_COLUMNS:
        parts.append(
            frames[table]
            .where(F.col(col).isNotNull())
            .groupBy(normal_label(col).alias("norm_value"))
            .agg(F.count_distinct(col).alias("n_spellings"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_spellings") > 1)
            .select(F.lit(col).alias("column_name"), "norm_value", "n_spellings", "n_rows")
        )
    return _union(parts)


LABEL_VARIANT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS norm_value, "
    f"count(DISTINCT {c}) AS n_spellings, count(*) AS n_rows FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY 2 HAVING count(DISTINCT {c}) > 1"
    for t, c in LABEL_COLUMNS
)


def damage_level_parse(units: DataFrame) -> DataFrame:
    """Every damage-scale label with its numeric level and its use on each
    scale.  Units are counted by both scales first, so only the few pairs of
    labels are unpivoted."""
    pairs = units.groupBy("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID").count()
    both = pairs.select(
        "count",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("scale"), F.col("VEH_DMAG_SCL_1_ID").alias("label")),
                F.struct(F.lit(2).alias("scale"), F.col("VEH_DMAG_SCL_2_ID").alias("label")),
            )
        ).alias("x")
    ).select("count", "x.scale", "x.label")

    def uses(scale: int) -> Column:
        return F.sum(F.when(F.col("scale") == scale, F.col("count")).otherwise(0))

    return both.groupBy("label", damage_level("label").alias("level")).agg(
        uses(1).alias("n_scale_1"),
        uses(2).alias("n_scale_2"),
    )


DAMAGE_LEVEL_PARSE_SQL = """
WITH l AS (SELECT VEH_DMAG_SCL_1_ID AS label, 1 AS s FROM units UNION ALL SELECT VEH_DMAG_SCL_2_ID, 2 FROM units)
SELECT label, TRY_CAST(NULLIF(regexp_extract(label, '([0-9]+)', 1), '') AS INTEGER) AS level,
       count(*) FILTER (WHERE s = 1) AS n_scale_1, count(*) FILTER (WHERE s = 2) AS n_scale_2
FROM l GROUP BY label
"""


def implausible_values(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Rows breaking each plausibility rule; always seven rows."""
    year = F.col("VEH_MOD_YEAR")
    u = units.agg(
        F.count_if(year == 0).alias("model_year_zero"),
        F.count_if(year > utc_year("CRASH_TS") + 1).alias("model_year_future"),
        F.count_if(F.col("LOAD_TS") < F.col("CRASH_TS")).alias("load_before_crash"),
    )
    age, bac, alc = F.col("PRSN_AGE"), F.col("PRSN_BAC_TEST_RSLT"), F.col("PRSN_ALC_RSLT_ID")
    p = persons.agg(
        F.count_if(age == 0).alias("age_zero"),
        F.count_if(age > 110).alias("age_over_110"),
        F.count_if((bac < 0) | (bac > 0.5)).alias("bac_out_of_range"),
        F.count_if(bac.isNotNull() & (alc.isNull() | (alc != "POSITIVE"))).alias("bac_without_positive"),
    )
    return u.unpivot([], u.columns, "rule", "n_rows").unionByName(p.unpivot([], p.columns, "rule", "n_rows"))


IMPLAUSIBLE_VALUES_SQL = """
SELECT 'model_year_zero' AS rule, count(*) FILTER (WHERE VEH_MOD_YEAR = 0) AS n_rows FROM units
UNION ALL SELECT 'model_year_future', count(*) FILTER (WHERE VEH_MOD_YEAR > year(make_timestamp(epoch_us(CRASH_TS))) + 1) FROM units
UNION ALL SELECT 'load_before_crash', count(*) FILTER (WHERE LOAD_TS < CRASH_TS) FROM units
UNION ALL SELECT 'age_zero', count(*) FILTER (WHERE PRSN_AGE = 0) FROM persons
UNION ALL SELECT 'age_over_110', count(*) FILTER (WHERE PRSN_AGE > 110) FROM persons
UNION ALL SELECT 'bac_out_of_range', count(*) FILTER (WHERE PRSN_BAC_TEST_RSLT < 0 OR PRSN_BAC_TEST_RSLT > 0.5) FROM persons
UNION ALL SELECT 'bac_without_positive', count(*) FILTER (WHERE PRSN_BAC_TEST_RSLT IS NOT NULL
  AND (PRSN_ALC_RSLT_ID IS NULL OR PRSN_ALC_RSLT_ID <> 'POSITIVE')) FROM persons
"""


def unit_person_count_mismatch(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Current units whose death count is below the deaths of their distinct
    persons rows."""
    person_deaths = persons.distinct().groupBy(*UNIT_KEY).agg(F.sum("DEATH_CNT").alias("pd"))
    return (
        current_units(units, ("DEATH_CNT",))
        .where(F.col("DEATH_CNT").isNotNull())
        .select(*UNIT_KEY, F.col("DEATH_CNT").alias("unit_deaths"))
        .join(person_deaths, list(UNIT_KEY), "left")
        .select(*UNIT_KEY, "unit_deaths", F.coalesce("pd", F.lit(0)).cast("bigint").alias("person_deaths"))
        .where(F.col("unit_deaths") < F.col("person_deaths"))
    )


UNIT_PERSON_COUNT_MISMATCH_SQL = f"""
WITH {current_units_cte(("DEATH_CNT",))},
p AS (SELECT CRASH_ID, UNIT_NBR, sum(DEATH_CNT) AS pd FROM (SELECT DISTINCT * FROM persons) GROUP BY 1, 2)
SELECT cu.CRASH_ID, cu.UNIT_NBR, cu.DEATH_CNT AS unit_deaths, CAST(coalesce(p.pd, 0) AS BIGINT) AS person_deaths
FROM cu LEFT JOIN p ON cu.CRASH_ID = p.CRASH_ID AND cu.UNIT_NBR = p.UNIT_NBR
WHERE cu.DEATH_CNT IS NOT NULL AND cu.DEATH_CNT < coalesce(p.pd, 0)
"""


def column_profile_sql(tables: Mapping[str, list[str]]) -> str:
    """DuckDB SQL of :func:`column_profile` for tables with these columns."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, count(DISTINCT \"{c}\") AS n_distinct FROM {t}"
        for t, cols in tables.items()
        for c in cols
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of
    every table.

    One small aggregate per column, unioned into one job: each reads only
    its own column from a columnar source, and each exact distinct count
    is a two-phase aggregation on that column alone, so no row is copied
    once per column.
    """
    parts = []
    for name, df in tables.items():
        for col in df.columns:
            c = F.col(f"`{col}`")
            parts.append(
                df.select(c.alias("v")).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("v").isNull()).alias("n_null"),
                    F.count_distinct("v").alias("n_distinct"),
                )
            )
    return _union(parts)


COLUMN_PROFILE_SQL = column_profile_sql({t: list(cols) for t, cols in TABLES.items()})
