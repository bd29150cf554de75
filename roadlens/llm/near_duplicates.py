"""Groups of near-duplicate documents, found with an LSH forest.

A document is the set of its word shingles, and its signature holds the least
hash of that set under many hash functions.  Each of several *orders* sorts all
signatures by another rotation of their values.  Documents with the longest
common prefix end up next to each other and become candidates.  Candidates are
confirmed on the full shingle sets, and confirmed links join into components.

Comparing each document of a dense group with all its neighbours would cost many
pairs for each.  So a document is first compared with one partner in each order,
the least one, which most of its group have in common.  The orders are then sorted
again with the documents that have candidates at all, and from now on only those
in different components are compared: first with the *hubs* of a crowded region,
the documents with most links, then with their neighbours, and with further hubs
until no link is added.  A dense region also holds many documents that are close but
not close enough.  A *sketch* of each full set, the parity of its hashes in some bins,
shows that two sets differ in too many shingles before they are paired.

Documents with equal sets are one vertex from the start: thousands of copies
cost one signature.  A range sort deals out the orders, so a dense region also
spreads over tasks.

Defined cases: NULL and wordless texts link with nothing and are their own
component; a text of fewer words than a shingle is one shingle; repeated rows
are equal sets; the component of rows without an id is NULL unless one of the
group has an id.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import stars
from roadlens.llm.words import WHITE_SPACE, hashed_texts, shingles
from roadlens.session import run_folder

#: With these, a pair of similarity 0.8 meets in some order with probability
#: 1 - 1e-5: it shares the first MIN_DEPTH values of an order with 0.8 ** 4.
ORDERS = 24
MIN_DEPTH = 4
DEPTH = 12
#: Values of the compared prefix that must agree for a candidate.
AGREEING = 9
#: Regions of more documents are split by a deeper prefix.
REGION = 16
#: Documents of a crowded region that the others are compared with in a round.
HUBS = 8
#: Pairs whose texts are unpacked together.
COMPARED = 64
#: Bits that tell which texts may be needed: 4 MB for any number of documents.
MARKS = 1 << 25
#: Bits of a sketch, as a power of two.
SKETCH = 9

_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, (2, ORDERS * MIN_DEPTH), dtype=np.uint64)
_SEEDS[0] |= np.uint64(1)


def _signature(values: np.ndarray) -> bytes:
    """16 bits of the least hash under each function, big-endian."""
    least = np.full(len(_SEEDS[0]), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 4096):
        block = values[at : at + 4096, None] * _SEEDS[0] + _SEEDS[1]
        np.minimum(least, block.min(0), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2").tobytes()


def _sketch(values: np.ndarray) -> bytes:
    """Whether an odd number of hashes fall into each bin.  Sketches differ in no
    more bits than their sets do in shingles."""
    bins = (values >> np.uint64(64 - SKETCH)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=1 << SKETCH) & 1).tobytes()


def _sets(size: int):
    """Per text: how many shingles, a digest of their set, its signature and its
    sketch."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures, sketches = [], [], [], []
            for words in hashed_texts((x.as_py() for x in batch.column("text")), WHITE_SPACE):
                values = np.unique(shingles(words, size))
                counts.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                signatures.append(_signature(values) if len(values) else None)
                sketches.append(_sketch(values) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(counts, pa.int64())]
                + [pa.array(x, pa.binary()) for x in (keys, signatures, sketches)],
                ["doc_id", "row", "n_shingles", "set_key", "signature", "sketch"],
            )

    return sets


def _regions(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the regions of sorted prefixes, and of the parts that crowded
    ones are split into."""
    shared = np.zeros(len(prefix), int)  # length of the prefix in common with the row before
    shared[1:] = np.cumprod(prefix[1:] == prefix[:-1], axis=1).sum(1)
    starts = shared < MIN_DEPTH + 1  # the order's number comes first
    starts[0] = True
    wide = np.cumsum(starts) - 1
    part = wide
    for depth in range(MIN_DEPTH + 2, DEPTH + 2):
        starts |= (np.bincount(part)[part] > REGION) & (shared < depth)
        part = np.cumsum(starts) - 1
    return wide, part


def _neighbours(wide: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows that stand close to each other."""
    for step in range(1, min(REGION, len(wide))):
        near = part[step:] == part[:-step]
        if step <= 2:  # closest neighbours meet even where a region was split
            near |= wide[step:] == wide[:-step]
        i = np.flatnonzero(near)
        if not len(i):
            break
        yield i, i + step


def _with_best(wide: np.ndarray, order: np.ndarray, able: np.ndarray, ranks: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all rows, each with those of these ``ranks`` in its region, out
    of the ``able`` ones in this ``order``."""
    order = order[able[order]]
    order = order[np.argsort(wide[order], kind="stable")]
    counts = np.bincount(wide[order], minlength=wide[-1] + 1)
    first = np.cumsum(counts) - counts
    for rank in ranks:
        i = np.flatnonzero(counts[wide] > rank)
        if not len(i):
            break
        yield i, order[first[wide[i]] + rank]


def _pairs(rows: dict[str, np.ndarray], number: int) -> np.ndarray:
    """Candidate pairs of this round among rows sorted by prefix.  Those of the
    first round include each document that has candidates, paired with itself."""
    prefix, vertex, size, root = (rows[c] for c in ("prefix", "vertex", "n_shingles", "root"))
    wide, part = _regions(prefix)
    crowded = np.bincount(wide)[wide] > REGION

    def alike(places: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        found = [np.empty((0, 2), np.int64)]
        for a, b in places:
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            ok = (prefix[a] == prefix[b]).sum(1) > AGREEING
            ok &= np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * 80
            a, b = a[ok], b[ok]
            if number:  # sets with 80 % of their union in common differ in a ninth of their sizes at most
                differing = np.bitwise_count(rows["sketch"][a] ^ rows["sketch"][b]).sum(1, dtype=np.int64)
                ok = 9 * differing <= size[a] + size[b]
                a, b = a[ok], b[ok]
            found.append(np.sort(np.stack([vertex[a], vertex[b]], 1), axis=1))
        return np.unique(np.concatenate(found), axis=0)

    if number:
        hubs = range(HUBS * (number - 1), HUBS * number)
        best = _with_best(wide, np.lexsort((vertex, -rows["degree"])), crowded & (rows["degree"] > 0), hubs)
        # Where many stand close, hubs join most of them before neighbours meet.
        near = ((i, k) for i, k in _neighbours(wide, part) for ok in [crowded[i] == (number == 2)] for i, k in [(i[ok], k[ok])])
        return alike(itertools.chain(best, near if number <= 2 else ()))
    everyone = np.ones(len(vertex), bool)
    pairs = alike(itertools.chain(_with_best(wide, np.argsort(vertex), everyone, range(1)), _neighbours(wide, part)))
    involved = np.unique(np.r_[pairs.ravel(), vertex[crowded]])
    _, least = np.unique(pairs[:, 1], return_index=True)  # sorted by the lesser one first
    return np.concatenate([pairs[least], np.stack([involved, involved], 1)])


def _candidates(number: int):
    """Pairs within each task's stretch of the sorted orders.  A region cut by a
    batch is carried over whole; one cut between tasks is met again in the other
    orders."""

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, np.ndarray] | None = None

        def emit(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _pairs(rows, number).T], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {c: batch.column(c).to_numpy() for c in batch.schema.names if c not in ("prefix", "sketch")}
            if number:
                rows["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            rows["prefix"] = np.frombuffer(b"".join(batch.column("prefix").to_pylist()), ">u2").reshape(-1, DEPTH + 1)
            rows.setdefault("root", rows["vertex"])
            if kept:
                rows = {k: np.concatenate([kept[k], v]) for k, v in rows.items()}
            same = (rows["prefix"][:, : MIN_DEPTH + 1] == rows["prefix"][-1, : MIN_DEPTH + 1]).all(1)
            cut = int(np.flatnonzero(same)[0])
            if cut == 0 and len(same) > 200_000:
                cut = len(same) - REGION  # a region wider than this is dense throughout
            if cut:
                yield emit({k: v[:cut] for k, v in rows.items()})
            kept = {k: v[cut:] for k, v in rows.items()}
        if kept:
            yield emit(kept)

    return candidates


def _met(vertices: DataFrame, number: int) -> DataFrame:
    """Distinct pairs (a, b) of ``vertices`` to compare in this round."""
    turned = F.concat("signature", "signature")
    orders = vertices.withColumns({"turned": turned, "k": F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))})
    order = F.unhex(F.lpad(F.hex("k"), 4, "0"))
    prefix = F.concat(order, F.substring("turned", F.col("k") * 2 * MIN_DEPTH + 1, F.lit(2 * DEPTH)))
    # Rows with equal prefixes are told apart by a hash that differs by order.
    sort_key = [F.col("prefix"), F.hash("vertex", "prefix")]
    told = ["root", "degree", "sketch"] if number else []
    orders = orders.select(prefix.alias("prefix"), "vertex", "n_shingles", *told)
    dealt = orders.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    return dealt.mapInArrow(_candidates(number), "a long, b long").distinct()


def _marked(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``texts`` of these ``rows`` and few others, so that the rest need not
    travel to be joined."""
    slot = F.pmod("row", F.lit(MARKS))
    number, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = rows.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("number", number).join(F.broadcast(marks), "number")
    return marked.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*texts.columns)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one: a third of the size of their shingle sets."""
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        packed = [compressor.compress((x.as_py() or "").encode("utf-8", "surrogatepass")) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(packed, pa.binary())], ["row", "packed"])


def _confirmed(size: int, percent: int):
    """Pairs whose full sets are similar enough."""

    def alike(pairs: list[tuple[bytes, bytes]]) -> Iterator[bool]:
        unpack = zstandard.ZstdDecompressor().decompress
        packed = list({text for pair in pairs for text in pair})
        texts = (unpack(x).decode("utf-8", "surrogatepass") for x in packed)
        sets = {x: np.unique(shingles(w, size)) for x, w in zip(packed, hashed_texts(texts, WHITE_SPACE), strict=True)}
        for left, right in pairs:
            x, y = sets[left], sets[right]
            both = len(np.intersect1d(x, y, assume_unique=True))
            yield 100 * both >= percent * (len(x) + len(y) - both)

    def confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok: list[bool] = []
            for at in range(0, batch.num_rows, COMPARED):
                part = batch.slice(at, COMPARED)
                ok += alike(list(zip(part.column("left").to_pylist(), part.column("right").to_pylist(), strict=True)))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return confirmed


def _joined(linked: DataFrame, added: DataFrame, folder: str) -> DataFrame:
    """Components after more links: only the roots that these touch are joined."""
    edges = added
    for end in ("a", "b"):
        roots = linked.select(F.col("vertex").alias(end), "root")
        edges = edges.join(roots, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    merged = stars(edges, f"{folder}/roots")
    moved = linked.join(merged.select(F.col("vertex").alias("root"), F.col("root").alias("least")), "root", "left")
    moved = moved.select("vertex", F.coalesce("least", "root").alias("root"))
    moved.union(merged).write.parquet(f"{folder}/all")
    return linked.sparkSession.read.parquet(f"{folder}/all")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least doc_id reachable over links), ``kept`` (the row's id is that one) and
    ``row`` (a hash of id and text).

    Documents link if their sets have at least ``percent`` percent of their
    union in common; 80 is the least that the forest is made for."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    texts.mapInArrow(
        _sets(shingle_words), "doc_id long, row long, n_shingles long, set_key binary, signature binary, sketch binary"
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # One vertex for each distinct set, named by one of its rows.
    sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row").alias("vertex"),
        F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch"),
    ).write.parquet(f"{folder}/vertices")
    vertices = spark.read.parquet(f"{folder}/vertices")

    _met(vertices, 0).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    involved = found.where("a = b").select(F.col("a").alias("row"))
    full = _marked(texts.select("row", "text"), involved).mapInArrow(_packed, "row long, packed binary")
    full.join(involved, "row", "left_semi").dropDuplicates(["row"]).write.parquet(f"{folder}/full")
    full = spark.read.parquet(f"{folder}/full")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = full.select(F.col("row").alias("a"), F.col("packed").alias("left"))
        right = full.select(F.col("row").alias("b"), F.col("packed").alias("right"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        return both.mapInArrow(_confirmed(shingle_words, percent), "a long, b long")

    confirmed(found.where("a != b")).write.parquet(f"{folder}/links/0")
    links = spark.read.parquet(f"{folder}/links/0")
    linked = stars(links, f"{folder}/components")
    degrees = links.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("degree"))
    members = vertices.join(involved.withColumnRenamed("row", "vertex"), "vertex").join(degrees, "vertex", "left")
    degree = F.coalesce("degree", F.lit(0)).alias("degree")
    members.select("vertex", "n_shingles", "signature", "sketch", degree).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    for number in itertools.count(1):
        placed = members.join(linked, "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
        confirmed(_met(placed, number)).write.parquet(f"{folder}/links/{number}")
        added = spark.read.parquet(f"{folder}/links/{number}")
        if not added.isEmpty():
            linked = _joined(linked, added, f"{folder}/components-{number}")
        elif number > 1:
            break

    named = vertices.join(linked, "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
    component = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of_set = named.select("set_key", "root").join(component, "root").select("set_key", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sets.join(of_set, "set_key", "left")
        .withColumn("component_id", own)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row")
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` (columns ``doc_id`` and ``text``) for each group of
    near duplicates; exact repeats of a row count as one."""
    kept = near_duplicates(docs, **options).where("kept").select(F.col("row").alias("__row"))
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
