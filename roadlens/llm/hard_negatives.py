"""Hard negatives for training an embedding model: rows of another label that
score nearly as high with an anchor as its positives do.

All rows are scored against every anchor, in blocks, by packed products.  Several
rows' components, made non-negative by a common bias, stand side by side in the
fields of one wide integer.  One multiplication by an anchor's component then
serves all of them, and no field can run over into the next one, since its width
comes from the greatest possible sum.  Wide integers up to 2 ** 53 are held as
doubles, which are exact there and which matrix products are fastest for; greater
ones as Python's unbounded integers.  The scores are exact in both cases.

The first pass finds the best rows of the anchor's own label, the second one the
best rows of other labels within the range that each positive's score allows.  A
block returns only its best few for each anchor, so the last ranking sees little.

Defined cases: rows with a NULL id, label or vector, or with a NULL or non-finite
component, take no part; of rows with one id, the one with the greatest label, then
vector, counts; a shorter vector goes on in zeros; equal scores rank by smaller
id; an anchor without another row of its label has no result, nor has a positive
with a negative score; other columns are ignored; an empty table gives an empty
result.  Components and scores beyond 64 bits are held at their limits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import run_folder

#: Rows and anchors that one task scores together, on average.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
#: Anchors whose scores are in memory at a time.
STEP = 64
#: Integers up to 2 ** 53 are exact as doubles.
EXACT_BITS = 53
#: Rows side by side in one unbounded integer.
WIDE_FIELDS = 8
#: Components are whole multiples of 1 / SCALE, rounded down.
SCALE = 256


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products of whole-number vectors: for each ``STEP`` anchors
    an array with a line for each of them and a column for each row."""
    low_anchor, low_row = int(anchors.min(initial=0)), int(rows.min(initial=0))
    greatest = rows.shape[1] * (int(anchors.max(initial=0)) - low_anchor) * (int(rows.max(initial=0)) - low_row)
    width = max(greatest.bit_length(), 1)
    fields, wide, whole = EXACT_BITS // width, np.float64, np.int64
    if not fields:
        fields, wide, whole = WIDE_FIELDS, object, object
    anchors, rows = anchors.astype(whole), rows.astype(whole)
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), wide)
    for field in range(fields):
        part = (rows[field::fields] - low_row).astype(wide)
        packed[: len(part)] += part * 2 ** (width * field)
    row_sums = rows.sum(1)
    for at in range(0, len(anchors), STEP):
        some = anchors[at : at + STEP]
        products = ((some - low_anchor).astype(wide) @ packed.T).astype(whole)
        scores = np.empty((len(some), len(rows)), whole)
        for field in range(fields):
            sums = (products >> (width * field)) & ((1 << width) - 1)
            scores[:, field::fields] = sums[:, : len(range(field, len(rows), fields))]
        # Take the share of both biases out again.
        scores += low_anchor * row_sums + (low_row * (some.sum(1) - rows.shape[1] * low_anchor))[:, None]
        yield scores if whole is np.int64 else np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)


def first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` places with the highest scores, ties by place."""
    if len(among) > count:
        least = np.partition(scores[among], -count)[-count]
        among = among[scores[among] >= least]
    return among[np.argsort(~scores[among], kind="stable")][:count]


def _whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    numbers = np.zeros((len(vectors), width))
    numbers[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors), np.float64)
    return np.clip(np.floor(numbers * SCALE), -(2.0**62), 2.0**62).astype(np.int64)


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its scores with all rows."""
    if anchors.num_rows and rows.num_rows:
        sides = anchors["vector"], rows["vector"]
        width = max(pc.max(pc.list_value_length(side)).as_py() for side in sides)
        blocks = packed_scores(*(_whole_numbers(side, width) for side in sides))
        yield from enumerate(scores for block in blocks for scores in block)


def _block_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        anchor_ids, anchor_labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
        found = [np.empty((3, 0), np.int64)]
        for at, scores in _scored(anchors, rows):
            same = np.flatnonzero((labels == anchor_labels[at]) & (ids != anchor_ids[at]))
            best = first(scores, same, count)
            found.append(np.stack([np.full(len(best), anchor_ids[at]), ids[best], scores[best]]))
        return pa.table(list(np.concatenate(found, 1)), ["anchor_id", "positive_id", "positive_score"])

    return search


def _block_negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        anchor_ids, anchor_labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
        positives = anchors["positives"].to_pylist()
        found = [np.empty((5, 0), np.int64)]
        for at, scores in _scored(anchors, rows):
            other = np.flatnonzero(labels != anchor_labels[at])
            others = scores[other]
            for positive in positives[at]:
                score = positive["positive_score"]
                # Whole scores s with low * score <= 100 * s <= high * score.
                least, most = -(-low * score // 100), high * score // 100
                best = first(scores, other[(others >= least) & (others <= most)], count)
                known = np.array([[anchor_ids[at]], [positive["positive_id"]], [score]]).repeat(len(best), 1)
                found.append(np.concatenate([known, [ids[best], scores[best]]]))
        return pa.table(list(np.concatenate(found, 1)), names)

    return search


def _against_all(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search, schema: str) -> DataFrame:
    """``search`` applied to each block of anchors with each block of rows."""
    groups, parts = blocks

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("group", block(groups)).withColumn("part", every(parts))
    right = rows.withColumn("part", block(parts)).withColumn("group", every(groups))
    return left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(search, schema)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score is ``low`` to ``high``
    per cent of the positive's, ranked from 1."""
    spark = rows.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    taking_part = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(id).cast("long").alias("id"),
        F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor")).alias("row"),
    )
    path = run_folder(spark, "hard-negatives")
    taking_part.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*").write.parquet(path)
    rows = spark.read.parquet(path).drop("anchor")
    anchors = spark.read.parquet(path).where("anchor").drop("anchor")
    blocks = anchors.count() // BLOCK_ANCHORS + 1, rows.count() // BLOCK_ROWS + 1

    def best(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    pairs = "anchor_id long, positive_id long, positive_score long"
    found = _against_all(anchors, rows, blocks, _block_positives(positives), pairs)
    chosen = best(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    triples = f"{pairs}, negative_id long, negative_score long"
    found = _against_all(anchors.join(chosen, "id"), rows, blocks, _block_negatives(negatives, low, high), triples)
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
