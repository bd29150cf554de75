"""Score documents with gradient-boosted trees over statistics of their text.

The statistics are those of the quality rules.  Spark grows the trees on
histograms of each statistic, over all labelled documents up to a bound.  The
trees are then flattened into a few arrays, and whole batches of documents walk
down all trees at once in numpy.

Defined cases: a NULL text has the statistics of an empty one; without labelled
documents of both classes every document gets the share of label 1, or 0.5
without any label; a label counts for every row with its id; rows without an id
only get scores; an empty table gives an empty result; further columns play no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadlens.llm.quality_rules import measured
from roadlens.session import run_folder

RATIOS = (
    "mean_word_chars symbols_per_word shouting_ratio stop_word_ratio dup_line_ratio distinct_word_ratio".split()
)


class FlatTrees:
    """All nodes of all trees in arrays; a leaf is its own child."""

    def __init__(self, model):
        self.feature, self.threshold, self.children, self.value = [], [], [], []
        weights = model.treeWeights
        self.roots = np.array([self._add(t._call_java("rootNode"), w) for t, w in zip(model.trees, weights, strict=True)])
        self.depth = max(t.depth for t in model.trees)
        self.feature, self.threshold = np.array(self.feature), np.array(self.threshold)
        self.children, self.value = np.array(self.children), np.array(self.value)

    def _add(self, node, weight: float) -> int:
        at = len(self.value)
        self.feature.append(0)
        self.threshold.append(0.0)
        self.children.append((at, at))
        self.value.append(weight * node.prediction())
        if node.subtreeDepth() > 0:
            self.feature[at] = node.split().featureIndex()
            self.threshold[at] = node.split().threshold()
            self.children[at] = self._add(node.leftChild(), weight), self._add(node.rightChild(), weight)
        return at

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.feature[at], 1) > self.threshold[at]
            at = self.children[at, right.astype(int)]
        return 1 / (1 + np.exp(-2 * self.value[at].sum(1)))


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the ``features`` of each text, as an array."""
    m = F.col("measures")
    repeated = F.coalesce(F.try_divide(m["n_repeat_words"], m["n_words"]), F.lit(0.0))
    columns = [F.log1p(m["n_words"]), repeated, *(m[c] for c in RATIOS)]
    return measured(docs, text).select("doc_id", F.array(*(c.cast("double") for c in columns)).alias("features"))


def train(examples: DataFrame, trees: int = 20, depth: int = 4) -> FlatTrees:
    """Trees for rows of ``features`` and a ``label`` of 0 or 1."""
    rows = examples.select(array_to_vector("features").alias("features"), F.col("label").cast("double"))
    return FlatTrees(GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.2, seed=7).fit(rows))


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", max_examples: int = 1_000_000) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``, learnt from ``labels``
    (``doc_id``, ``label``).  Of more than about ``max_examples`` labelled
    documents, a sample chosen by a hash of the id is learnt from."""
    spark = docs.sparkSession
    path = run_folder(spark, "quality-model")
    statistics(docs, text).write.parquet(path)
    rows = spark.read.parquet(path)

    usable = labels.where("label in (0, 1) and doc_id is not null")
    count, ones = usable.agg(F.count("*"), F.sum("label")).first()
    if not count or ones in (0, count):
        return rows.select("doc_id", F.lit(ones / count if count else 0.5).alias("score"))
    share = min(1.0, max_examples / count)
    sampled = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = rows.join(sampled, "doc_id").select("features", "label")
    examples.write.parquet(f"{path}-examples")
    examples = spark.read.parquet(f"{path}-examples")
    found = [r.label for r in examples.select("label").distinct().collect()]
    if len(found) < 2:
        return rows.select("doc_id", F.lit(float(found[0]) if found else ones / count).alias("score"))
    model = spark.sparkContext.broadcast(train(examples))

    @F.pandas_udf(DoubleType())
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores(np.stack(features)) if len(features) else [], dtype=float)

    return rows.select("doc_id", score("features").alias("score"))
