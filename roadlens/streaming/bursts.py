"""Bursts of reports: when reporting on a crash went quiet and when it resumed.

Rows of a crash belong to one burst as long as each comes less than ``QUIET``
after the one before.  Rows may arrive up to ``LATE`` out of order, so a late row
can join two bursts, and a burst is final once the stream is ``LATE`` and
``QUIET`` past its end.

Rows of one crash and one UTC day are always in the same burst.  So the job keeps
one row per crash, day and unit, however many reports arrive, and looks for gaps
between the days of a crash only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.plans import upsert

#: A day each, in microseconds.  A longer day of rows could hold two bursts.
QUIET = LATE = 86_400_000_000
_PIECES = "CRASH_ID long, day int, UNIT_NBR int, first long, last long, n_rows long, burst long, burst_end long"
_COLUMNS = ["CRASH_ID", "first_load_ts", "last_load_ts", "n_rows", "n_units"]


def _in_bursts(pieces: DataFrame) -> DataFrame:
    """Pieces (crash, day, unit) merged, with the start and end of their burst."""
    key = ["CRASH_ID", "day"]
    merged = pieces.groupBy(*key, "UNIT_NBR").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows")
    )
    days = merged.groupBy(*key).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("CRASH_ID").orderBy("day")
    gap = F.col("first") - F.lag("last").over(in_order)
    starts = days.withColumn("start", F.when(F.coalesce(gap >= QUIET, F.lit(True)), F.col("first")))
    named = starts.withColumn("burst", F.last("start", ignorenulls=True).over(in_order))
    end = F.max("last").over(Window.partitionBy("CRASH_ID", "burst"))
    return merged.join(named.select(*key, "burst", end.alias("burst_end")), key)


def _summed(pieces: DataFrame) -> DataFrame:
    """One row for each burst."""
    return pieces.groupBy("CRASH_ID", F.timestamp_micros("burst").alias("first_load_ts")).agg(
        F.timestamp_micros(F.max("last")).alias("last_load_ts"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("UNIT_NBR").alias("n_units"),
    )


def _split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The stored pieces of bursts that further rows can still join, and of
    those that are final."""
    pieces = spark.read.schema(_PIECES).parquet(path)
    final = F.col("burst_end") + QUIET + LATE <= pieces.agg(F.max("last")).scalar()
    return pieces.where(~final), pieces.where(final)


def _claim(spark: SparkSession, folder: str) -> None:
    """Refuse a stream that starts anew over results of another one: it counts
    its micro-batches from 0 again, so they would pass for known ones."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    owner = upsert.latest_finished(spark, folder)
    if owner is None:
        spark.createDataFrame([(stream,)], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/0")
    elif spark.read.text(owner).first().value != stream:
        raise ValueError(f"{folder} belongs to a stream with another checkpoint")


def _last_batch(spark: SparkSession, base: str) -> int:
    """The last micro-batch that was written to the end, or -1."""
    path = upsert.latest_finished(spark, f"{base}/final")
    return int(path.rsplit("/", 1)[1]) if path else -1


def start_report_bursts(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Write each burst once to ``<out_dir>/final``, when no further row can join
    it.  ``<out_dir>/pieces`` holds the open ones after each micro-batch; one that
    comes again after a stop starts from the state before it."""
    day = F.floor(F.unix_micros("LOAD_TS") / F.lit(QUIET)).cast("int")
    at = F.unix_micros("LOAD_TS")
    rows = arrivals.select(
        "CRASH_ID", day.alias("day"), "UNIT_NBR", at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("n_rows")
    )
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _claim(spark, f"{base}/stream")
        if _last_batch(spark, base) >= batch_id:
            return
        previous = upsert.latest_finished(spark, f"{base}/pieces", batch_id - 1)
        pieces = batch.unionByName(_split(spark, previous)[0].select(*batch.columns)) if previous else batch
        path = f"{base}/pieces/{batch_id:08d}"
        _in_bursts(pieces).write.mode("overwrite").parquet(path)
        final = _summed(_split(spark, path)[1]).withColumn("batch_id", F.lit(batch_id).cast("long"))
        final.write.mode("overwrite").parquet(f"{base}/final/{batch_id:08d}")

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(dict(trigger) if trigger else {"availableNow": True}))
        .start()
    )


def read_report_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All bursts as of the last finished micro-batch, open ones included."""
    base = out_dir.rstrip("/")
    last = _last_batch(spark, base)
    if last < 0:
        raise ValueError(f"{base} holds no finished micro-batch")
    final = spark.read.parquet(f"{base}/final/*").where(F.col("batch_id") <= last).select(*_COLUMNS)
    return final.unionByName(_summed(_split(spark, f"{base}/pieces/{last:08d}")[0]).select(*_COLUMNS))


REPORT_BURSTS_SQL = """
WITH g AS (SELECT *, epoch_us(LOAD_TS) - lag(epoch_us(LOAD_TS)) OVER w >= 86400000000 AS apart
           FROM units WINDOW w AS (PARTITION BY CRASH_ID ORDER BY LOAD_TS)),
b AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY CRASH_ID ORDER BY LOAD_TS) AS burst FROM g)
SELECT CRASH_ID, min(LOAD_TS) AS first_load_ts, max(LOAD_TS) AS last_load_ts, count(*) AS n_rows,
       count(DISTINCT UNIT_NBR) AS n_units
FROM b GROUP BY CRASH_ID, burst
"""
