"""Keeping a stored current-units table up to date batch by batch.

Unit rows arrive in batches.  Each batch is merged into a stored table
keyed by (CRASH_ID, UNIT_NBR): an unseen key is inserted, and a stored key
is replaced by an arriving row whose LOAD_TS is later than or equal to the
stored one; within a batch the latest row per key wins.

Rows are kept in hash buckets of the unit key.  A batch writes its latest rows to
a new folder, beside the earlier folders of the buckets it touches.  A bucket that
has several folders already is merged with the batch into the new one.  So a
stored row is not written again for each batch, and readers have few folders of a
bucket to merge.  The batch's commit entry names the folders of every bucket.
Readers follow the latest entry alone, so a folder without an entry, as a
stopped run leaves it, is never seen, and the batch is applied again on
restart.  Folders that no entry names any more are left to the owner's
retention policy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.operators import latest_per_key
from roadlens.schema import UNIT_KEY, struct_type

ARRIVED = "__arrived"
BUCKET_COLUMN = "bucket"
_PART = "__part"
DEFAULT_BUCKETS = 64
#: Tasks that may share the rows of one bucket.
_PARTS = 8
#: Folders that a bucket has before they are merged.
MOST_FOLDERS = 4
#: A row counts by its load time, and of those loaded at the same time the one
#: of the last batch does.
LATEST = ("LOAD_TS", ARRIVED)
_COMMIT = "seq int, names string, buckets int, folders array<struct<bucket:int,folder:string>>, stream string"


def merged(rows: DataFrame, order: Sequence[str] = LATEST, key: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Per key the row that is greatest by ``order``, then by its other columns.
    The number of its batch, in ``ARRIVED``, is left out."""
    columns = [c for c in rows.columns if c != ARRIVED]
    ordered = rows.select(*key, F.struct(*order).alias("__order"), *[c for c in columns if c not in key])
    return latest_per_key(ordered, key, "__order").select(*columns)


def unit_bucket(buckets: int) -> Column:
    """Hash bucket of the unit key, 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(*UNIT_KEY), F.lit(buckets)).cast("int")


def touched_buckets(batch: DataFrame, buckets: int) -> list[int]:
    """The buckets a batch touches: at most ``buckets`` numbers."""
    rows = batch.select(unit_bucket(buckets).alias(BUCKET_COLUMN)).distinct().collect()
    return sorted(r[0] for r in rows)


class Commit(NamedTuple):
    """State of a store after a batch: ``names`` is a digest of all batch
    names so far, ``folders`` holds the folders of each bucket, oldest first, and
    ``stream`` the id of the stream that the batches come from, if any."""

    seq: int
    names: str
    buckets: int
    folders: dict[int, tuple[str, ...]]
    stream: str | None = None


def _extended(names: str, name: str) -> str:
    return hashlib.sha256(f"{names}/{name}".encode()).hexdigest()


def latest_finished(spark: SparkSession, folder: str, last: int | None = None) -> str | None:
    """Of the numbered folders in ``folder``, the highest one that was written
    to the end; with ``last``, of those up to that number."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(folder)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(parent):
        return None
    found = {int(x.getPath().getName()): str(x.getPath()) for x in fs.listStatus(parent)}
    for number in sorted(found, reverse=True):
        if (last is None or number <= last) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{found[number]}/_SUCCESS")):
            return found[number]
    return None


def latest_commit(spark: SparkSession, store_dir: str, last: int | None = None) -> Commit | None:
    """The last finished entry of the commit log, or the last one up to batch
    number ``last``; no other one is read."""
    path = latest_finished(spark, f"{store_dir}/_commits", last)
    if path is None:
        return None
    r = spark.read.schema(_COMMIT).json(path).first()
    folders: dict[int, tuple[str, ...]] = {}
    for f in r.folders:
        folders[f.bucket] = (*folders.get(f.bucket, ()), f.folder)
    return Commit(r.seq, r.names, r.buckets, folders, r.stream)


def read_buckets(
    spark: SparkSession, store_dir: str, folders: dict[int, tuple[str, ...]], schema: StructType
) -> DataFrame:
    """All rows in the given folders of these buckets, with the number of the
    batch that wrote them."""
    if not folders:
        return spark.createDataFrame([], schema).withColumn(ARRIVED, F.lit(0))
    paths = [f"{store_dir}/data/{folder}/{BUCKET_COLUMN}={b}" for b, named in sorted(folders.items()) for folder in named]
    number = F.regexp_extract("_metadata.file_path", rf"/data/(\d+)-[^/]*/{BUCKET_COLUMN}=\d+/[^/]*$", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn(ARRIVED, number.cast("int"))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored table as of the last committed batch (empty before any).
    A batch being applied meanwhile changes nothing that this reads."""
    store_dir = store_dir.rstrip("/")
    commit = latest_commit(spark, store_dir)
    folders = commit.folders if commit else {}
    several = {b: named for b, named in folders.items() if len(named) > 1}
    single = {b: named for b, named in folders.items() if len(named) == 1}
    rows = read_buckets(spark, store_dir, single, struct_type("units")).drop(ARRIVED)
    if not several:
        return rows
    # A folder has each unit once, so nothing is gained by sorting rows before they travel.
    return rows.unionByName(merged(read_buckets(spark, store_dir, several, rows.schema).repartition(*UNIT_KEY)))


def _apply(
    store_dir: str, commit: Commit, seq: int, name: str, batch: DataFrame, order: Sequence[str], most_folders: int
) -> Commit:
    """Merge one batch into the state that ``commit`` describes."""
    spark = batch.sparkSession
    touched = touched_buckets(batch, commit.buckets)
    folders = dict(commit.folders)
    if touched:
        full = {b: folders[b] for b in touched if len(folders.get(b, ())) >= most_folders}
        folder = f"{seq:08d}-{uuid.uuid4().hex}"
        rows = batch.withColumn(ARRIVED, F.lit(seq))
        if full:
            rows = read_buckets(spark, store_dir, full, batch.schema).unionByName(rows)
        # Rows travel once, dealt out so that a key is in one task and a bucket in few.
        part = F.pmod(F.hash(*UNIT_KEY), F.lit(_PARTS))
        dealt = rows.withColumns({BUCKET_COLUMN: unit_bucket(commit.buckets), _PART: part}).repartition(BUCKET_COLUMN, _PART)
        latest = merged(dealt, order, [BUCKET_COLUMN, _PART, *UNIT_KEY]).drop(_PART)
        latest.write.partitionBy(BUCKET_COLUMN).parquet(f"{store_dir}/data/{folder}")
        folders |= {b: (folder,) if b in full else (*folders.get(b, ()), folder) for b in touched}
    commit = Commit(seq, _extended(commit.names, name), commit.buckets, folders, commit.stream)
    listed = [(b, folder) for b, named in sorted(folders.items()) for folder in named]
    entry = spark.createDataFrame([(*commit[:3], listed, commit.stream)], _COMMIT).coalesce(1)
    entry.write.mode("overwrite").json(f"{store_dir}/_commits/{seq:08d}")
    return commit


def apply_numbered(
    store_dir: str,
    number: int,
    batch: DataFrame,
    order: Sequence[str] = LATEST,
    most_folders: int = MOST_FOLDERS,
) -> None:
    """Merge the batch of this number, as a stream counts them, into the
    store.  A batch that comes again changes nothing.  A stream that starts with
    a new checkpoint counts from 0 again, so that its rows would pass for batches
    already merged; it is refused, and needs the old checkpoint or a new store.

    ``order`` names the columns by which the greatest row of a unit is kept.  With
    ``most_folders`` 1, each bucket is merged at once and has one row per unit."""
    store_dir = store_dir.rstrip("/")
    commit = latest_commit(batch.sparkSession, store_dir) or Commit(-1, "", DEFAULT_BUCKETS, {})
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if stream and commit.stream and stream != commit.stream:
        raise ValueError(f"{store_dir} belongs to a stream with another checkpoint")
    commit = commit._replace(stream=stream or commit.stream)
    if number > commit.seq:
        _apply(store_dir, commit, number, str(number), batch, order, most_folders)


def apply_batches(
    spark: SparkSession,
    store_dir: str,
    batches: Sequence[tuple[str, DataFrame]],
    stop_after: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the named batches, in order, into the store at ``store_dir``,
    skipping those already applied, and return the stored table.

    ``stop_after`` applies at most that many new batches and then returns,
    as a scheduled run with a budget would.  The list must start with the
    batches already applied, in the same order, and ``buckets`` must be the
    number that the store began with; anything else is refused.  One run
    writes to a store at a time.
    """
    store_dir = store_dir.rstrip("/")
    columns = list(struct_type("units").fieldNames())
    commit = latest_commit(spark, store_dir) or Commit(-1, "", buckets, {})
    if commit.buckets != buckets:
        raise ValueError(f"the store has {commit.buckets} buckets, not {buckets}")
    names = ""
    for name, _ in batches[: commit.seq + 1]:
        names = _extended(names, name)
    if commit.seq >= len(batches) or names != commit.names:
        raise ValueError(f"the list does not start with the {commit.seq + 1} batches applied so far")
    last = len(batches) if stop_after is None else min(len(batches), commit.seq + 1 + stop_after)
    for seq in range(commit.seq + 1, last):
        name, batch = batches[seq]
        commit = _apply(store_dir, commit, seq, name, batch.select(*columns), LATEST, MOST_FOLDERS)
    return read_store(spark, store_dir)
