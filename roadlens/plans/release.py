"""Person-level outcomes that can be published without identifying anyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import clean_zip, utc_year
from roadlens.plans.people import age_band
from roadlens.schema import PERSON_KEY, PERSONS

DETAILS = ("crash_year", "zip3", "age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")
#: Details that are withheld before each further level.
COARSENED = ("zip3", "PRSN_ETHNICITY_ID")
#: A row lists at most so many persons when equal ones are told apart again.
TOGETHER = 10_000


def public_person_release(persons: DataFrame, units: DataFrame, at_least: int = 10) -> DataFrame:
    """One row for each person whose details ``at_least`` persons share, if need
    be after the ZIP area, then the ethnicity too, is withheld; ``level`` says
    how many steps it took.  Whoever still stands out is left out.

    Persons are counted by details and severity first and every test runs on
    those counts, so no personal key gets beyond the first step, and a common
    combination is one row until the release is written out."""
    rest = [c for c in persons.columns if c not in PERSON_KEY]
    people = persons.groupBy(*PERSON_KEY).agg(F.max(F.struct(*rest)).alias("row")).select("CRASH_ID", "row.*")
    years = units.groupBy("CRASH_ID").agg(utc_year(F.min("CRASH_TS")).alias("crash_year"))
    left = (
        people.withColumns({"zip3": F.substring(clean_zip("DRVR_ZIP"), 1, 3), "age_band": age_band()})
        .groupBy("CRASH_ID", *DETAILS[1:], "PRSN_INJRY_SEV_ID")
        .agg(F.count("*").alias("n"))
        .join(years, "CRASH_ID", "left")
        .groupBy(*DETAILS, "PRSN_INJRY_SEV_ID")
        .agg(F.sum("n").alias("n"))
        .withColumn("level", F.lit(0))
    )
    alike = F.sum("n").over(Window.partitionBy("level", *DETAILS))
    for level, withheld in enumerate((None, *COARSENED), 1):
        # Persons released at an earlier level keep theirs and aren't counted again.
        waiting = F.col("level") == 0
        if withheld:
            left = left.withColumn(withheld, F.when(~waiting, F.col(withheld)))
        left = left.withColumn("alike", alike).withColumn(
            "level", F.when(waiting & (F.col("alike") >= at_least), level).otherwise(F.col("level"))
        )
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / TOGETHER)))
    size = F.least(F.lit(TOGETHER), F.col("n") - F.col("part") * TOGETHER).cast("int")
    released = left.where("level > 0").withColumn("part", parts).repartition("part", *DETAILS)
    return released.withColumn("copy", F.explode(F.array_repeat(F.lit(0), size))).select(*DETAILS, "PRSN_INJRY_SEV_ID", "level")


_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in PERSONS)
_BY_DETAILS = "OVER (PARTITION BY crash_year, zip3, age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID)"
PUBLIC_PERSON_RELEASE_SQL = f"""
WITH p AS (SELECT * FROM persons QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
             ORDER BY {_TIES}) = 1),
y AS (SELECT CRASH_ID, CAST(year(make_timestamp(epoch_us(min(CRASH_TS)))) AS INTEGER) AS crash_year FROM units GROUP BY 1),
d AS (SELECT y.crash_year, regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS z, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID,
             CAST(CASE WHEN PRSN_AGE BETWEEN 1 AND 110 THEN 10 * floor(PRSN_AGE / 10) END AS INTEGER) AS age_band
      FROM p LEFT JOIN y ON p.CRASH_ID = y.CRASH_ID),
a AS (SELECT crash_year, age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID,
             CASE WHEN regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{4}})?') AND z[:5] <> '00000' THEN z[:3] END AS zip3 FROM d),
a1 AS (SELECT *, count(*) {_BY_DETAILS} AS n FROM a),
b AS (SELECT * EXCLUDE (n) REPLACE (NULL::VARCHAR AS zip3) FROM a1 WHERE n < 10),
b1 AS (SELECT *, count(*) {_BY_DETAILS} AS n FROM b),
c AS (SELECT * EXCLUDE (n) REPLACE (NULL::VARCHAR AS PRSN_ETHNICITY_ID) FROM b1 WHERE n < 10),
c1 AS (SELECT *, count(*) {_BY_DETAILS} AS n FROM c)
SELECT crash_year, zip3, age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID, level
FROM (SELECT *, 1 AS level FROM a1 UNION ALL BY NAME SELECT *, 2 AS level FROM b1 UNION ALL BY NAME SELECT *, 3 AS level FROM c1)
WHERE n >= 10
"""
