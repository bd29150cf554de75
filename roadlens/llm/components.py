"""Connected components of a graph that lives in files.

Edges are turned into stars around the smallest vertex of each component by
alternating two steps: every vertex hands its larger neighbours, then its
smaller ones, to the smallest vertex it knows.  Each round is written to the
given shared folder, so no lineage builds up and no vertex or component ever
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stars(edges: DataFrame, folder: str) -> DataFrame:
    """For edges (a, b) of comparable ids: every vertex with a smaller one in
    its component, as ``vertex``, and the smallest one as ``root``."""
    spark = edges.sparkSession
    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    state = None
    known = Window.partitionBy("u")
    for number in range(100):
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours go to the smallest one; then, of what remains,
        # smaller ones do, and the vertex itself follows.
        larger = both.withColumn("least", F.least("u", F.min("v").over(known))).where("v > u")
        larger = larger.select(F.col("v").alias("u"), F.col("least").alias("v")).repartition("u").distinct()
        smaller = larger.withColumn("least", F.min("v").over(known))
        moved = smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u != v")
        path = f"{folder}/{number}"
        moved.distinct().write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError("the components did not settle")
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
