"""Flat and partitioned exports for downstream users.

Exports are written partitioned by calendar parts so that readers filtering
on a year or month read only those folders.  Rows are range-partitioned on
the partition columns and the crash id before writing: each task then holds
a contiguous slice, writes one or two partition folders with one file open
at a time, and a busy year or month is split over several tasks by its
crash ids instead of landing in one.  The file count stays near the task
count instead of tasks times partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import utc_date, utc_year
from roadlens.plans.current import current_units, current_units_cte
from roadlens.schema import PERSON_KEY, UNIT_KEY

VEHICLE_COLUMNS = ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "CRASH_TS")
PERSON_EXTRACT_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_AGE", "VEH_MAKE_ID",
    "VEH_BODY_STYL_ID", "CRASH_TS", "crash_year", "n_charges", "n_speed_charges",
)


def person_crash_table(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per distinct person key with the unit's vehicle, the crash
    time and year, and the person's charge counts.  When a person key has
    differing rows, severity and age come together from one of them."""
    people = persons.groupBy(*PERSON_KEY).agg(
        F.max(F.struct("PRSN_INJRY_SEV_ID", "PRSN_AGE")).alias("p")
    )
    vehicles = current_units(units, VEHICLE_COLUMNS)
    charged = charges.groupBy(*PERSON_KEY).agg(
        F.count(F.lit(1)).alias("n_charges"),
        F.count_if(F.upper("CHARGE").contains("SPEED")).alias("n_speed_charges"),
    )
    return (
        people.join(vehicles, list(UNIT_KEY), "left")
        .join(charged, list(PERSON_KEY), "left")
        .select(
            *PERSON_KEY,
            F.col("p.PRSN_INJRY_SEV_ID").alias("PRSN_INJRY_SEV_ID"),
            F.col("p.PRSN_AGE").alias("PRSN_AGE"),
            "VEH_MAKE_ID",
            "VEH_BODY_STYL_ID",
            "CRASH_TS",
            utc_year("CRASH_TS").alias("crash_year"),
            F.coalesce("n_charges", F.lit(0)).cast("bigint").alias("n_charges"),
            F.coalesce("n_speed_charges", F.lit(0)).cast("bigint").alias("n_speed_charges"),
        )
    )


def person_crash_extract(
    spark: SparkSession, persons: DataFrame, units: DataFrame, charges: DataFrame, out_path: str
) -> DataFrame:
    """Write the person extract to ``out_path`` partitioned by crash year,
    replacing earlier output, and return it as read back."""
    table = person_crash_table(persons, units, charges)
    ranged = table.repartitionByRange("crash_year", "CRASH_ID").sortWithinPartitions("crash_year")
    ranged.write.mode("overwrite").partitionBy("crash_year").parquet(out_path)
    return spark.read.schema(table.schema).parquet(out_path).select(*PERSON_EXTRACT_COLUMNS)


def _swap_in(spark: SparkSession, staging: str, target: str) -> str | None:
    """Move a finished ``staging`` folder to ``target``.  An earlier folder
    at ``target`` is moved aside, not deleted, and its new path returned.
    Readers see a whole export or, between the two moves, none; if the second
    move fails the earlier folder is moved back."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = dst.getFileSystem(conf)
    aside = None
    if fs.exists(dst):
        aside = f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex}"
        if not fs.rename(dst, jvm.org.apache.hadoop.fs.Path(aside)):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), dst):
        if aside:
            fs.rename(jvm.org.apache.hadoop.fs.Path(aside), dst)
        raise OSError(f"could not move {staging} to {target}")
    return aside


def partitioned_units_export(spark: SparkSession, units: DataFrame, out_path: str) -> DataFrame:
    """Write the current units partitioned by UTC crash year and month.

    The export is written whole to a staging folder beside ``out_path`` and
    then moved into place, so a failed run leaves the previous export
    untouched.  The previous export is kept beside it under a
    ``.replaced-<id>`` suffix for the caller's retention policy.  Returns
    rows per written partition, counted from the export as read back.
    """
    day = utc_date("CRASH_TS")
    table = current_units(units).withColumn("year", F.year(day)).withColumn("month", F.month(day))
    staging = f"{out_path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    ranged = table.repartitionByRange("year", "month", "CRASH_ID").sortWithinPartitions("year", "month")
    ranged.write.mode("errorifexists").partitionBy("year", "month").parquet(staging)
    _swap_in(spark, staging, out_path)
    return (
        spark.read.schema(table.schema)
        .parquet(out_path)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_units"))
    )


PERSON_CRASH_EXTRACT_SQL = f"""
WITH {current_units_cte(VEHICLE_COLUMNS)},
p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, PRSN_AGE FROM persons
      QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
                                 ORDER BY PRSN_INJRY_SEV_ID DESC NULLS LAST, PRSN_AGE DESC NULLS LAST) = 1),
c AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n, count(*) FILTER (WHERE contains(upper(CHARGE), 'SPEED')) AS s
      FROM charges GROUP BY 1, 2, 3)
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_INJRY_SEV_ID, p.PRSN_AGE, cu.VEH_MAKE_ID, cu.VEH_BODY_STYL_ID,
       cu.CRASH_TS, CAST(year(make_timestamp(epoch_us(cu.CRASH_TS))) AS INTEGER) AS crash_year,
       coalesce(c.n, 0) AS n_charges, coalesce(c.s, 0) AS n_speed_charges
FROM p LEFT JOIN cu ON p.CRASH_ID = cu.CRASH_ID AND p.UNIT_NBR = cu.UNIT_NBR
LEFT JOIN c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
"""

PARTITIONED_UNITS_EXPORT_SQL = f"""
WITH {current_units_cte()}
SELECT CAST(year(make_timestamp(epoch_us(CRASH_TS))) AS INTEGER) AS year,
       CAST(month(make_timestamp(epoch_us(CRASH_TS))) AS INTEGER) AS month, count(*) AS n_units
FROM cu GROUP BY 1, 2
"""
