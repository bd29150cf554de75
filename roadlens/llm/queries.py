"""The corpus operators applied to the tables of a folder.

Each function reads ``<folder>/<table>.parquet`` and returns one row for each
row of its table, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    bpe,
    decontaminate,
    licence_scan,
    near_duplicates,
    page_text,
    passages,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
)

#: Documents of more tokens don't fit into one training sequence.
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and what they decode to."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), bpe.read_vocabulary())
    return coded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        _sha256(F.col("tokens")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's text and the verdict of the quality rules."""
    judged = quality_rules.quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    found = licence_scan.licence_notices(_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates over two-word shingles."""
    documents = _table(spark, folder, "documents")
    return near_duplicates.near_duplicates(documents, shingle_words=2).drop("row")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one."""
    return passages.repeated_passages(_table(spark, folder, "documents")).drop("row")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document.  A third of the ids, by checksum, is
    held out: their labels are never learnt from."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_model.quality_scores(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        _sha256(personal_data.spans_text(spans, personal_data.BASE_KINDS)).alias("base_sha256"),
        personal_data.spans_text(spans).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of near-equal bytes."""
    placed = sharding.shard(_table(spark, folder, "documents").select("doc_id", "text"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    extracted = page_text.page_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one
    training sequence."""
    counted = token_counts.token_counts(_table(spark, folder, "documents").select("doc_id", "text"), bpe.read_vocabulary())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
