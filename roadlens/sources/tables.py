"""Reading crash tables.

Crash extracts usually arrive as comma-separated text with a header line,
but any Spark file format works.  Text files are read with every column as
a string and the known columns are then cast *by name*, because a partial
schema on a delimited file binds by position and the real column order of
an extract is not guaranteed.  A value that does not parse becomes NULL
instead of failing the load; labels such as ZIP codes and ``*_ID`` codes
stay text, leading zeros, spaces and the text ``NA`` included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema

TEXT_FORMATS = {"csv", "text"}

#: Quoted values may hold doubled quotes, separators and line breaks.  Line
#: breaks keep a file in one task; pass ``multiLine="false"`` for large files
#: without them, so that Spark can split the files.
QUOTED_TEXT = {"escape": '"', "multiLine": "true"}


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    nrows: int | None = None,
    header: bool = True,
    sep: str = ",",
    infer_schema: bool = True,
    **options: str,
) -> DataFrame:
    """Read any Spark file format.  For delimited text the header, separator
    and type inference apply; other formats take their options as given.
    ``nrows`` keeps at most that many rows, and 0 or None keeps all."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", header).option("sep", sep).option("inferSchema", infer_schema)
        reader = reader.options(**QUOTED_TEXT)
    return cap_rows(reader.options(**options).load(path), nrows)


def cap_rows(df: DataFrame, nrows: int | None) -> DataFrame:
    """At most ``nrows`` unchanged rows of ``df``; 0 or None returns every
    row.  Which rows are kept is open: Spark stops reading once it has
    enough, so a cap is cheap on any table size."""
    if nrows is None or nrows == 0:
        return df
    if nrows < 0:
        raise ValueError("a row cap cannot be negative")
    return df.limit(nrows)


def cast_known_columns(df: DataFrame, table: str) -> DataFrame:
    """Cast every column the crash schema knows to its type, by name and
    whatever its position; unparsable values become NULL.  Columns the
    schema does not know pass through unchanged."""
    cols = []
    for field in df.schema.fields:
        t = schema.known_type(table, field.name)
        c = F.col(f"`{field.name}`")
        if t is not None and t != field.dataType:
            if t.typeName() == "timestamp" and field.dataType.typeName() == "string":
                c = F.try_to_timestamp(F.trim(c))
            elif field.dataType.typeName() == "string" and t.typeName() != "string":
                c = F.trim(c).try_cast(t)
            else:
                c = c.try_cast(t)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_crash_table(
    spark: SparkSession,
    path: str,
    table: str,
    format: str = "csv",
    **options: str,
) -> DataFrame:
    """Read one crash file and cast its known columns by name.  Delimited
    text is read as strings with a header line unless ``options`` say
    otherwise."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", True).option("inferSchema", False).options(**QUOTED_TEXT)
    return cast_known_columns(reader.options(**options).load(path), table)


def load_crash_tables(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, str] | None = None,
    format: str = "csv",
    **options: str,
) -> dict[str, DataFrame]:
    """Read a set of crash tables from one folder.

    ``files`` maps table name to file name; by default every crash table is
    read from ``<name>.<format>``.  All files share the same format
    (comma-separated text with a header line unless stated) and reader
    options.  A missing file fails the load.
    """
    if files is None:
        files = {t: f"{t}.{format}" for t in schema.CRASH_TABLES}
    folder = folder.rstrip("/")
    return {
        name: read_crash_table(spark, f"{folder}/{file}", name, format, **options)
        for name, file in files.items()
    }


def table_load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per loaded table: its name, its number of rows and of columns."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rows and columns per crash table.
CRASH_TABLE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns"
    for t in schema.CRASH_TABLES
)

# Uncapped, the units table itself.
CAPPED_TABLE_READ_SQL = "SELECT * FROM units"


def preview(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """At most ``n`` rows of each table as JSON text, for a quick look at
    what was loaded; each table is read only until ``n`` rows are found."""
    parts = [
        df.limit(n).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
