"""Pack documents into a fixed number of shards of near-equal size.

Equal texts form groups that stay together.  Groups are sorted by size, largest
first, and each enters the bin with the tightest remaining capacity that still
holds it, found in a balanced tree; the smallest capacity at which everything
fits the given number of bins is searched.

Only *parcels* are packed on the driver, and their number has a fixed bound.  A
group above a small share of a shard is a parcel of its own, and the rest is
dealt into a fixed number of parcels by a hash of the text.  Only a group larger
than a whole shard is split over several, since no shard could hold it.

Defined cases: a NULL text is empty; every row has a base size, so empty texts
are spread too; repeated rows are counted one by one; an empty table gives an
empty result; further columns stay, but those named like a column of the result
are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import run_folder

#: Parcels of small groups per shard.
PARCELS_PER_SHARD = 200


class Capacities:
    """A treap of (remaining capacity, bin) pairs, balanced by hashed
    priorities."""

    def __init__(self):
        self.root = None

    def add(self, key: tuple[int, int]) -> None:
        smaller, larger = self._split(self.root, key)
        node = [key, hash((key, 0x5BD1E995)), None, None]
        self.root = self._joined(self._joined(smaller, node), larger)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least pair with room for ``size``."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            smaller, rest = self._split(self.root, best)
            _, larger = self._split(rest, (best[0], best[1] + 1))
            self.root = self._joined(smaller, larger)
        return best

    def _split(self, node, key):
        """Two trees: keys below ``key`` and the others."""
        if not node:
            return None, None
        if node[0] < key:
            node[3], larger = self._split(node[3], key)
            return node, larger
        smaller, node[2] = self._split(node[2], key)
        return smaller, node

    def _joined(self, smaller, larger):
        if not smaller or not larger:
            return smaller or larger
        if smaller[1] > larger[1]:
            smaller[3] = self._joined(smaller[3], larger)
            return smaller
        larger[2] = self._joined(smaller, larger[2])
        return larger


def best_fit(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """The bin of each size, given largest first; None if they don't fit."""
    room = Capacities()
    for b in range(bins):
        room.add((capacity, b))
    out = []
    for size in sizes:
        found = room.take_tightest(size)
        if not found:
            return None
        room.add((found[0] - size, found[1]))
        out.append(found[1])
    return out


def packed(sizes: list[int], bins: int) -> list[int]:
    """Best fit, largest first, at about the least capacity that suffices."""
    total = sum(sizes)
    low, high = -(-total // bins), -(-total // bins) + max(sizes, default=0)
    best = best_fit(sizes, high, bins)
    while high - low > max(1, total // bins // 2000):
        middle = (low + high) // 2
        fits = best_fit(sizes, middle, bins)
        if fits:
            best, high = fits, middle
        else:
            low = middle
    return best


def shard(docs: DataFrame, shards: int, text: str = "text", base_bytes: int = 16, order: str = "doc_id") -> DataFrame:
    """``docs`` without the text, with its ``size`` in bytes, its checksum
    ``text_crc32``, its ``shard`` and its ``slot``, gapless from 0 in a shard."""
    spark = docs.sparkSession
    folder = run_folder(spark, "shards")
    value = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in docs.columns if c not in (text, "size", "text_crc32", "shard", "slot")]
    docs.select(
        *rest,
        (F.octet_length(value) + base_bytes).cast("long").alias("size"),
        F.crc32(value).alias("text_crc32"),
        F.xxhash64(value).alias("__group"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    most = max(1, total // (shards * PARCELS_PER_SHARD))
    # Groups above such a parcel: fewer than shards * PARCELS_PER_SHARD by their size.
    large = rows.groupBy("__group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
    # One larger than a shard is split into tenths of a shard; its rows are dealt by their ids.
    tenths = F.ceil(F.col("bytes") * 10 * shards / max(1, total)).cast("int")
    large = large.select("__group", F.when(F.col("bytes") * shards > total, tenths).otherwise(1).alias("__parts"))
    spread = F.pmod(F.xxhash64("__group", F.lit(1)), F.lit(shards * PARCELS_PER_SHARD))
    part = F.pmod(F.xxhash64(order, "__group"), F.col("__parts"))
    parcel = F.when(F.col("__parts").isNull(), F.struct(F.lit(0).cast("long").alias("group"), spread.alias("part")))
    parcel = parcel.otherwise(F.struct(F.col("__group").alias("group"), part.alias("part")))
    dealt = rows.join(F.broadcast(large), "__group", "left").withColumn("__parcel", parcel).drop("__parts", "__group")

    sizes = dealt.groupBy("__parcel").agg(F.sum("size").alias("bytes")).collect()
    sizes.sort(key=lambda r: (-r.bytes, r["__parcel"]))
    bins = packed([r.bytes for r in sizes], shards)
    plan = spark.createDataFrame(
        [(*r["__parcel"], b) for r, b in zip(sizes, bins or [], strict=True)], "__of_group long, __of_part long, shard int"
    )
    same = (F.col("__parcel.group") == F.col("__of_group")) & (F.col("__parcel.part") == F.col("__of_part"))
    placed = dealt.join(F.broadcast(plan), same)
    return _numbered(placed.drop("__parcel", "__of_group", "__of_part"), order)


def _numbered(placed: DataFrame, order: str) -> DataFrame:
    """Number the rows of each shard.  Rows are numbered within blocks of a
    shard, and a small table of block sizes gives each block its first slot."""
    block: Column = F.pmod(F.xxhash64(order, "text_crc32"), F.lit(64)).cast("int")
    placed = placed.withColumn("__block", block)
    counts = placed.groupBy("shard", "__block").count()
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    inside = Window.partitionBy("shard", "__block").orderBy(order, "text_crc32")
    return (
        placed.withColumn("__at", F.row_number().over(inside) - 1)
        .join(F.broadcast(first), ["shard", "__block"])
        .withColumn("slot", F.col("__first") + F.col("__at"))
        .drop("__block", "__at", "__first")
    )
