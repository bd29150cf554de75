"""Writing tables in any Spark file format and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.sources.reports import NULL_TOKEN, TIMESTAMP_FORMAT, escape_null_token, unescape_null_token

# Options that make delimited text keep every value exactly: NULL is written
# as the token \N (Spark reads an empty field as NULL whether quoted or not,
# so the token is what keeps NULL apart from the empty string; text that is
# literally \N gets one more backslash), spaces and line breaks survive, and
# timestamps keep their microseconds.
LOSSLESS_CSV = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "escapeQuotes": "true",
}
LOSSLESS_CSV_READ = {**LOSSLESS_CSV, "multiLine": "true"}
LOSSLESS_JSON = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` in parallel with the given format, save mode, partition
    columns and options.  Text formats default to lossless options."""
    defaults = {"csv": LOSSLESS_CSV, "json": LOSSLESS_JSON}.get(format, {})
    options = {**defaults, **options}
    if format == "csv":
        df = escape_null_token(df, options["nullValue"])
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table_back(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder written by :func:`write_table`, text formats with the
    given schema and the matching lossless options."""
    defaults = {"csv": LOSSLESS_CSV_READ, "json": LOSSLESS_JSON}.get(format, {})
    options = {**defaults, **options}
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.load(path)
    return unescape_null_token(table, options["nullValue"]) if format == "csv" else table


def format_roundtrip(spark: SparkSession, df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite",
                     **options: str) -> DataFrame:
    """Write ``df`` in ``format`` with the given save mode and options, then
    read it back in the same format (text formats with ``df``'s schema)."""
    write_table(df, path, format, mode, **options)
    schema = df.schema if format in ("csv", "json", "text") else None
    return read_table_back(spark, path, format, schema, **options)


# The charges table unchanged.
FORMAT_ROUNDTRIP_SQL = "SELECT * FROM charges"
