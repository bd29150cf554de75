import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadlens.llm.queries import document_scores
from roadlens.llm.quality_model import FlatTrees, quality_scores, statistics
from tests.llm.conftest import TEXT_ROWS


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_scores(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality", "score")
    got = rows.toPandas()
    assert (got.predicted == got.quality).mean() > 0.95
    assert got.score.between(0, 1).all()


def test_flat_trees_equal_the_model(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = statistics(docs).join(labels, "doc_id").select("features", F.col("quality").cast("double").alias("label")).cache()
    vectors = rows.withColumn("features", array_to_vector("features"))
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(vectors)
    expected = [r.probability[1] for r in model.transform(vectors).select("probability").collect()]
    features = np.array([r.features for r in rows.collect()])
    assert FlatTrees(model).scores(features) == pytest.approx(expected)


def test_odd_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality_scores(documents(TEXT_ROWS), none).collect()} == {0.5}
    one = spark.createDataFrame([(4, 1), (None, 0), (5, None)], "doc_id long, label int")
    assert {r.score for r in quality_scores(documents(TEXT_ROWS), one).collect()} == {1.0}
    assert quality_scores(documents([]), none).count() == 0
    both = spark.createDataFrame([(1, 0), (-7, 1)], "doc_id long, label int")
    assert quality_scores(documents([]), both).count() == 0
    assert {r.score for r in quality_scores(documents([(1, "a text")]), both).collect()} == {0.0}
