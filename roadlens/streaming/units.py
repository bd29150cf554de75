"""Streaming jobs over unit rows as they arrive from the crash extract.

New unit rows land as Parquet files in a landing folder.  Each job reads
them with Spark's file stream source and keeps its progress in a
checkpoint folder, so it can be stopped at any point, before, during or
after a micro-batch, and restarted with no row lost or counted twice:

* appends go through Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* keyed results are written by ``foreachBatch`` into a folder named after
  the micro-batch id, replaced as a whole when a batch is replayed after a
  failure, so a replay overwrites its own output instead of adding to it;
* current versions of units are merged into a keyed table whose commit log
  names every micro-batch merged so far;
* the units already alerted live in Spark's state store inside the checkpoint.

Every ``start_*`` function returns the running ``StreamingQuery``; the
matching ``read_*`` function returns the job's result table as a batch
DataFrame.  ``trigger`` takes the keyword arguments of
``DataStreamWriter.trigger`` and defaults to ``availableNow`` (process what
has landed, then stop), which suits scheduled runs; pass for example
``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlens.functions import utc_date
from roadlens.operators import latest_per_key
from roadlens.plans import upsert
from roadlens.schema import UNIT_KEY, struct_type

_MICROS_PER_DAY = 86_400_000_000
_LATE_MICROS = 720 * 3_600_000_000
BATCH_COLUMN = "batch_id"


def unit_arrivals(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of unit rows from Parquet files landing under ``landing``
    (a folder or a glob such as ``landing/*``), in the units schema."""
    reader = spark.readStream.schema(struct_type("units"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(trigger: Mapping[str, object] | None) -> dict:
    return dict(trigger) if trigger else {"availableNow": True}


def _batch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each micro-batch to its own
    folder, replaced when the batch is replayed."""
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    return write


# Raw rows, appended.


def start_ingest(
    arrivals: DataFrame, table_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append every arriving row unchanged to the Parquet table
    ``table_dir``."""
    return (
        arrivals.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table: exactly the committed rows (the sink's log hides
    files of uncommitted batches)."""
    return spark.read.schema(struct_type("units")).parquet(table_dir)


# Current version per unit key.


def start_upsert(
    arrivals: DataFrame, store_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep the current units table up to date from the stream.

    Each micro-batch is merged into a stored table keyed by unit (see
    :mod:`roadlens.plans.upsert`): a unit not seen before is inserted, and a
    stored one is replaced by an arriving row whose ``LOAD_TS`` is later or
    equal.  The stream itself keeps no rows, and a micro-batch that is
    replayed after a failure changes nothing.
    """
    columns = struct_type("units").fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert.apply_numbered(store_dir, batch_id, batch.select(*columns))

    return (
        arrivals.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_upserted(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current units table: one row per unit key, as of the last
    micro-batch that was merged to the end."""
    return upsert.read_store(spark, store_dir)


# Daily casualties over current units, revised by corrections.

_DAY_COUNTS = ("n_units", "deaths", "injuries")
_DAY_TOTALS = "day int, n_units long, deaths long, injuries long, changed boolean"


def start_daily_casualties(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Per UTC crash date: current units, deaths and injuries, revised as
    late and corrected reports arrive.

    A stored table in ``<out_dir>/versions`` holds the counted version of each
    unit: its day, deaths and injuries.  A micro-batch is merged into it, and
    the touched buckets before and after the merge tell how much each day
    changed.  The batch then writes the totals of all days to
    ``<out_dir>/totals`` and those of changed days to ``<out_dir>/revised``.
    Late rows are never dropped.

    The store keeps both states of a merge, so a micro-batch that is replayed
    after a stop at any point finds the same changes again.
    """
    versions = arrivals.select(
        *UNIT_KEY,
        F.unix_micros("LOAD_TS").alias("load_us"),
        F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0)).alias("deaths"),
        F.coalesce(F.col("TOT_INJRY_CNT").cast("long"), F.lit(0)).alias("injuries"),
        F.floor(F.unix_micros("CRASH_TS") / F.lit(_MICROS_PER_DAY)).cast("int").alias("day"),
    )
    base = out_dir.rstrip("/")
    store = f"{base}/versions"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Versions loaded at the same time count by deaths, injuries and day, so
        # that the choice does not depend on where batches begin.
        upsert.apply_numbered(store, batch_id, batch, ["load_us"], most_folders=1)
        after = upsert.latest_commit(spark, store, batch_id).folders
        earlier = upsert.latest_commit(spark, store, batch_id - 1)
        before = earlier.folders if earlier else {}
        touched = {bucket: folder for bucket, folder in after.items() if folder != before.get(bucket)}
        replaced = {bucket: before[bucket] for bucket in touched if bucket in before}

        def counted(folders: dict[int, tuple[str, ...]], sign: int) -> DataFrame:
            rows = upsert.read_buckets(spark, store, folders, batch.schema).withColumn("n_units", F.lit(1))
            return rows.select("day", *((F.col(c) * sign).cast("long").alias(c) for c in _DAY_COUNTS))

        net = _summed(counted(touched, 1).unionByName(counted(replaced, -1)))
        changes = net.withColumn("changed", F.greatest(*(F.abs(c) for c in _DAY_COUNTS)) > 0)
        previous = upsert.latest_finished(spark, f"{base}/totals", batch_id - 1)
        if previous:
            totals = spark.read.schema(_DAY_TOTALS).parquet(previous).withColumn("changed", F.lit(False))
            changes = _summed(totals.unionByName(changes), F.bool_or("changed").alias("changed"))
        path = f"{base}/totals/{batch_id:08d}"
        changes.write.mode("overwrite").parquet(path)
        revised = _day_totals(spark.read.schema(_DAY_TOTALS).parquet(path).where("changed"))
        revised.write.mode("overwrite").parquet(f"{base}/revised/{BATCH_COLUMN}={batch_id}")

    return (
        versions.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def _summed(days: DataFrame, *more: Column) -> DataFrame:
    return days.groupBy("day").agg(*(F.sum(c).alias(c) for c in _DAY_COUNTS), *more)


def _day_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_units") > 0).select(F.date_from_unix_date("day").alias("crash_date"), *_DAY_COUNTS)


def read_daily_casualties(spark: SparkSession, out_dir: str) -> DataFrame:
    """Day totals as of the last micro-batch that was counted to the end."""
    path = upsert.latest_finished(spark, f"{out_dir.rstrip('/')}/totals")
    rows = spark.read.schema(_DAY_TOTALS).parquet(path) if path else spark.createDataFrame([], _DAY_TOTALS)
    return _day_totals(rows)


# Daily casualties with a lateness allowance.


def start_daily_casualties_watermarked(
    arrivals: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "30 days",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Per UTC crash date: arriving unit rows, deaths and injuries, each
    day closed and written once the stream's crash times have moved
    ``lateness`` past it; rows for a closed day are dropped.  Unlike
    :func:`start_daily_casualties`, state is bounded: a day's totals leave
    the state store when the day closes."""
    daily = (
        arrivals.withWatermark("CRASH_TS", lateness)
        .groupBy(F.window("CRASH_TS", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
            F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
        )
        .select(utc_date(F.col("window.start")).alias("crash_date"), "n_units", "deaths", "injuries")
    )
    return (
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_watermarked_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("crash_date date, n_units bigint, deaths bigint, injuries bigint").parquet(out_dir)


# One alert per fatal unit.


def _first_alert(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = min(int(p["load_us"].min()) for p in batches)
    if state.exists:
        return
    state.update((first,))
    yield pd.DataFrame({"CRASH_ID": [key[0]], "UNIT_NBR": [key[1]], "load_us": [first]})


def start_fatal_unit_alerts(
    arrivals: DataFrame, alerts_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Emit one alert per unit key, at its first arriving row with a death.

    The state store remembers the alerted keys (only fatal units enter the
    stateful step), and the file sink commits each batch's alerts once, so
    a restart neither repeats nor loses an alert."""
    fatal = arrivals.where(F.col("DEATH_CNT") > 0).select(*UNIT_KEY, F.unix_micros("LOAD_TS").alias("load_us"))
    alerts = fatal.groupBy(*UNIT_KEY).applyInPandasWithState(
        _first_alert, "CRASH_ID long, UNIT_NBR int, load_us long", "load_us long", "append",
        GroupStateTimeout.NoTimeout,
    ).select(*UNIT_KEY, F.timestamp_micros("load_us").alias("alert_load_ts"))
    return (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return spark.read.schema("CRASH_ID bigint, UNIT_NBR int, alert_load_ts timestamp").parquet(alerts_dir)


# Arrival monitor.


def start_late_report_monitor(
    arrivals: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Per UTC arrival date: rows received and rows more than 30 days
    (720 hours) after their crash, updated as batches arrive."""
    late = F.unix_micros("LOAD_TS") - F.unix_micros("CRASH_TS") > F.lit(_LATE_MICROS)
    counts = arrivals.groupBy(utc_date("LOAD_TS").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_late_report_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counts per arrival date."""
    log = spark.read.parquet(out_dir)
    return latest_per_key(log, ["arrival_date"], BATCH_COLUMN).select("arrival_date", "n_rows", "n_late")
