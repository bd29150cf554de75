"""Typed loading with quarantine.

Raw crash files are read as text and checked before they are trusted: a
row whose key is missing or not an integer, or whose casualty count is not
a non-negative integer, is set aside unchanged in a quarantine table with
the name of its table and of the first failing column.  The other rows are
cast to the known schema and stored as the clean table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schema import TABLES
from roadlens.sources.reports import TIMESTAMP_FORMAT
from roadlens.sources.tables import cast_known_columns

KEY_COLUMNS = (("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("PRSN_NBR", "int"))
COUNT_COLUMNS = ("TOT_INJRY_CNT", "DEATH_CNT")
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_NON_NEGATIVE = r"^\s*\+?[0-9]+\s*$"


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a string, the way a delimited file reads.  Timestamps
    carry their offset, since a local time can stand for two moments."""

    def text(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        return (F.date_format(value, TIMESTAMP_FORMAT) if kind == "timestamp" else value.cast("string")).alias(name)

    return df.select(*[text(name, kind) for name, kind in df.dtypes])


def _failure(df: DataFrame) -> Column:
    """Name of the first failing column of a row, NULL when the row is good."""
    checks = []
    for col, typ in KEY_COLUMNS:
        if col in df.columns:
            v = F.col(col)
            ok = v.isNotNull() & v.rlike(_INTEGER) & F.trim(v).try_cast(typ).isNotNull()
            checks.append((col, ok))
    for col in COUNT_COLUMNS:
        if col in df.columns:
            v = F.col(col)
            ok = v.isNull() | (v.rlike(_NON_NEGATIVE) & F.trim(v).try_cast("int").isNotNull())
            checks.append((col, ok))
    out = F.lit(None).cast("string")
    for col, ok in reversed(checks):
        out = F.when(~ok, F.lit(col)).otherwise(out)
    return out


def _checked(df: DataFrame) -> DataFrame:
    text = as_text(df)
    return text.withColumn("__failed", _failure(text))


def _split(checked: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    columns = [c for c in checked.columns if c != "__failed"]
    good = cast_known_columns(checked.where(F.col("__failed").isNull()).select(*columns), table)
    bad = checked.where(F.col("__failed").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("__failed").alias("failed_column"), *columns
    )
    return good, bad


def validate_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a text table into typed good rows and unchanged bad rows with
    ``table_name`` and ``failed_column``."""
    return _split(_checked(df), table)


def typed_load(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate each text table, store good rows typed under
    ``<out_dir>/clean/<table>`` and bad rows under
    ``<out_dir>/quarantine/<table>`` (both replaced), and return the counts
    of each, read back from what was stored."""
    out_dir = out_dir.rstrip("/")
    parts = []
    for name, df in tables.items():
        # Each output reads the source again, which costs less than keeping
        # every row as text until both are written.
        good, bad = validate_table(df, name)
        good.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        stored = spark.read.parquet(f"{out_dir}/clean/{name}").select(F.lit(True).alias("good")).unionByName(
            spark.read.parquet(f"{out_dir}/quarantine/{name}").select(F.lit(False).alias("good"))
        )
        parts.append(
            stored.agg(
                F.lit(name).alias("table_name"),
                F.count_if(F.col("good")).alias("n_good"),
                F.count_if(~F.col("good")).alias("n_bad"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _typed_load_sql(table: str, columns: tuple[str, ...]) -> str:
    keys = [c for c, _ in KEY_COLUMNS if c in columns]
    counts = [c for c in COUNT_COLUMNS if c in columns]
    good = " AND ".join([f"{c} IS NOT NULL" for c in keys] + [f"({c} IS NULL OR {c} >= 0)" for c in counts])
    return (
        f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {good}) AS n_good, "
        f"count(*) FILTER (WHERE NOT ({good})) AS n_bad FROM {table}"
    )


# Good and quarantined rows per crash table, for tables already typed.
TYPED_CRASH_LOAD_SQL = " UNION ALL ".join(_typed_load_sql(t, tuple(cols)) for t, cols in TABLES.items())
