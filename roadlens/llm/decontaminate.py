"""Find benchmark passages in documents: a prefix-filtered containment join.

A benchmark item becomes windows of consecutive words, and a window a set of
short word shingles.  A document can hold a window only if it holds all of its
shingles, so looking for one of them is enough, and the rarest one gives the
fewest candidates.  One pass over the documents keeps every place that holds a
shingle of the benchmark, with the words around it; these places tell how rare
each shingle is, and windows with a shingle that no document holds are out at
once.  A candidate must fit between the document's first and last word and then
match the window word for word.

Only DataFrame functions run.  The pass broadcasts shingle hashes in blocks of
a fixed size, so a larger benchmark costs more passes and not more memory.

Defined cases: a NULL text has no words; an item shorter than a window is one
window; an item without words never occurs; items that share an id count once,
and those without an id don't count; each repeated document row gets its own
result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.columns import let
from roadlens.session import run_folder

#: ASCII characters other than letters and digits end a word.
_SEPARATORS = "".join(chr(c) for c in (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Shingle hashes broadcast at a time: some 16 MB.
BLOCK_SHINGLES = 1_000_000
#: Stands in place of a shingle at the end of every document.
END = 0


def plain_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case and other capitals as
    they are."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower())
    )
    trimmed = F.btrim(lower, F.lit(_SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).otherwise(
        F.array().cast("array<string>")
    )


def _shingles(words: Column, size: int) -> Column:
    """A hash for every ``size`` consecutive words."""
    return F.when(
        F.size(words) >= size,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - size),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _windows(benchmark: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.slice(words, i, size))

    item = F.col(item_id).cast("string").alias("item")
    return (
        benchmark.select(item, F.explode_outer(let(plain_words(F.col(text)), cut)).alias("window"))
        .where(F.size("window") > 0)
        .select("item", "window", F.xxhash64("window").alias("window_id"))
    )


def _postings(docs: DataFrame, wanted: DataFrame, size: int, reach: int) -> DataFrame:
    """Where documents hold a wanted shingle, with the words up to ``reach``
    before and after it, and for each document one row of shingle END."""
    both = let(
        docs["words"],
        lambda w: F.struct(w.alias("words"), F.array_append(_shingles(w, size), F.lit(END)).alias("shingles")),
    )
    placed = docs.select("doc_id", "version", both.alias("both")).select(
        "doc_id", "version", "both.words", F.posexplode_outer("both.shingles").alias("at", "shingle")
    )
    first = F.greatest(F.col("at") - reach, F.lit(0))
    return placed.join(F.broadcast(wanted), "shingle").select(
        "doc_id",
        "version",
        "shingle",
        "at",
        F.size("words").alias("n_words"),
        first.alias("first"),
        F.when(F.col("shingle") != END, F.slice("words", first + 1, size + 2 * reach)).alias("nearby"),
    )


def _occurrences(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Where windows stand in documents.  Of each window only the rarest
    shingle is looked up; position and length bound the candidates and equal
    words confirm them."""
    counted = postings.groupBy("shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle"))
    necessary = (
        shingles.join(counted, "shingle", "left")
        .groupBy("window_id")
        .agg(F.first("window").alias("window"), rarest.alias("rarest"))
        .where("rarest.count > 0")
        .select("window_id", "window", "rarest.offset", "rarest.shingle")
    )
    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= F.col("first")) & (start + length <= F.col("n_words"))
    same = F.slice("nearby", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window")
    return (
        postings.join(necessary, "shingle")
        .where(fits & same)
        .select("doc_id", "version", start.alias("start"), (start + length).alias("end"), "window_id")
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurring window), ``items`` (ids of items with one, sorted) and
    ``version`` (a hash of the text, to tell rows with one id apart)."""
    spark = docs.sparkSession
    folder = run_folder(spark, "decontaminate")
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), plain_words(F.col(text)).alias("words")
    )
    _windows(benchmark, item_id, item_text, window_words).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    def postings_of(shingles: DataFrame, size: int, others: DataFrame) -> DataFrame:
        wanted = shingles.select("shingle").distinct()
        blocks = wanted.count() // BLOCK_SHINGLES + 1
        for block in range(blocks):
            inside = wanted.where(F.pmod("shingle", F.lit(blocks)) == block).union(others.where(F.lit(block == 0)))
            _postings(keyed, inside, size, window_words - size).write.parquet(f"{folder}/{size}-words/{block}")
        return spark.read.parquet(*(f"{folder}/{size}-words/{block}" for block in range(blocks)))

    def placed(part: DataFrame, size: int) -> DataFrame:
        places = F.posexplode_outer(_shingles(F.col("window"), size)).alias("offset", "shingle")
        return part.dropDuplicates(["window_id"]).select("window_id", "window", places)

    ends = spark.range(1).select(F.lit(END).cast("long").alias("shingle"))
    shingles = placed(windows.where(F.size("window") >= shingle_words), shingle_words)
    postings = postings_of(shingles, shingle_words, ends)
    found = _occurrences(shingles, postings.where(F.col("shingle") != END))
    short = windows.where(F.size("window") < shingle_words)
    if not short.isEmpty():  # too short for a shingle: looked up by single words
        words = placed(short, 1)
        found = found.union(_occurrences(words, postings_of(words, 1, ends.where("false"))))
    found.write.parquet(f"{folder}/occurrences")
    occurrences = spark.read.parquet(f"{folder}/occurrences").withColumn("doc", F.coalesce("doc_id", F.lit(0)))

    earlier = Window.partitionBy("doc", "version").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (
        occurrences.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("doc", "version")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        occurrences.select("doc", "version", "window_id")
        .distinct()
        .join(windows.select("window_id", "item").distinct(), "window_id")
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        postings.where(F.col("shingle") == END)
        .withColumn("doc", F.coalesce("doc_id", F.lit(0)))
        .join(hits, ["doc", "version"], "left")
        .join(items, ["doc", "version"], "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            "version",
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (columns ``doc_id`` and ``text``) that hold no
    benchmark passage."""
    leaks = benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id", "version").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["version"])
    return docs.join(leaks, same, "left_anti")
