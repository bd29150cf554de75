"""Single-file tab-separated reports.

A report is a folder holding one tab-separated part file whose first line
names the columns.  NULL is written as ``\\N`` so that a row holding only
NULL is still a non-empty line (an empty line would be skipped on reading),
and reads back as NULL; an empty string is written as ``""`` and reads back
as an empty string.  Surrounding spaces are kept.  A text value that is
literally ``\\N`` is written with one more backslash, which reading takes away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _text_options(sep: str, null_value: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "nullValue": null_value,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    columns = ((F.col(f"`{name}`"), name, kind) for name, kind in df.dtypes)
    return df.select(*(change(c).alias(name) if kind == "string" else c for c, name, kind in columns))


def escape_null_token(df: DataFrame, null_value: str = NULL_TOKEN) -> DataFrame:
    """Put a backslash before each text that is the NULL token, or the token
    after backslashes, so that no text looks like NULL in a delimited file."""
    pattern = rf"\A\\*\Q{null_value}\E\z"
    return _map_texts(df, lambda c: F.when(c.rlike(pattern), F.concat(F.lit("\\"), c)).otherwise(c))


def unescape_null_token(df: DataFrame, null_value: str = NULL_TOKEN) -> DataFrame:
    """Undo :func:`escape_null_token`."""
    pattern = rf"\A\\+\Q{null_value}\E\z"
    return _map_texts(df, lambda c: F.when(c.rlike(pattern), F.substring(c, 2, F.length(c))).otherwise(c))


def write_report(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    null_value: str = NULL_TOKEN,
    order: Sequence[Column] = (),
    columns: Sequence[Column] | None = None,
) -> None:
    """Replace the folder ``path`` with one delimited file of ``df``, its lines in
    the given ``order``, with these ``columns`` (default: all).

    The rows are gathered into one partition by a shuffle, so the stages
    that compute them keep their parallelism; only the final write is one
    task.  Meant for report-sized results.
    """
    lines = df.repartition(1)
    if order:
        lines = lines.sortWithinPartitions(*order)
    if columns is not None:
        lines = lines.select(*columns)
    escape_null_token(lines, null_value).write.mode("overwrite").options(**_text_options(sep, null_value)).csv(path)


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = "\t",
    null_value: str = NULL_TOKEN,
) -> DataFrame:
    """Read a report written by :func:`write_report`.  Without a schema
    every column is a string."""
    reader = spark.read.options(**_text_options(sep, null_value)).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return unescape_null_token(reader.csv(path), null_value)


def report_fields(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every field of a report's file as it stands there: ``report`` (``name``),
    ``line_nbr`` (0 is the header), ``column_nbr`` from 1 and ``value``."""
    options = _text_options("\t", NULL_TOKEN) | {"header": "false", "multiLine": "true"}
    lines = unescape_null_token(spark.read.options(**options).csv(path))
    fields = lines.select(F.array(*lines.columns).alias("fields"), F.monotonically_increasing_id().alias("place"))
    # A report is small, and its numbering needs the order of its lines.
    numbered = fields.withColumn("line_nbr", F.row_number().over(Window.orderBy("place")) - 1)
    return numbered.select("line_nbr", F.posexplode("fields").alias("at", "value")).select(
        F.lit(name).alias("report"), "line_nbr", (F.col("at") + 1).alias("column_nbr"), "value"
    )


def report_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a report into ``path`` (replacing it) and read it back
    with the same options and schema."""
    write_report(df, path)
    return read_report(spark, path, df.schema)


# The distinct ethnicity labels, NULL included.
REPORT_TSV_ROUNDTRIP_SQL = "SELECT DISTINCT PRSN_ETHNICITY_ID FROM persons"
