"""Find licence notices in texts by diagonal voting.

Every few consecutive words (a gram) of a text that also stand in a template
vote for a *diagonal*: the word at which the template would have to start.  A
notice copied whole puts all its votes on one diagonal; each inserted or missing
word moves the rest to the next one, so neighbouring diagonals are merged.  A
span counts once enough different grams of the template are found on it, and all
of them for short phrases, which are then word for word the same; a gram that the
text repeats counts once.  One changed word breaks
most grams of a short notice, so these have shorter grams and a lower share, but
must hold their distinctive words.

Tasks keep only grams that some template has; the join to template positions,
the votes and the merging run in Spark.  Templates are a small fixed table.

Defined cases: a NULL text has no words; repeated rows each get their result; an
empty table gives an empty result; further columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.words import PUNCTUATION, hashed_texts, shingles
from roadlens.session import run_folder


@dataclass(frozen=True)
class Template:
    """``exact`` phrases must match whole; other texts may differ by some
    words, but not in the ``distinctive`` pairs of words of a short notice."""

    label: str
    text: str
    exact: bool = False
    distinctive: tuple[str, ...] = ()


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
_MIT, _APACHE = ("mit license",), ("apache license", "2 0")
NOTICES = (
    Template("mit", "released under the MIT License", distinctive=_MIT),
    Template("mit", "licensed under the MIT License", distinctive=_MIT),
    Template("mit", "released under the terms of the MIT License", distinctive=_MIT),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template("apache-2.0", "licensed under the Apache License, Version 2.0", distinctive=_APACHE),
    Template("apache-2.0", "licensed under the Apache License 2.0", distinctive=_APACHE),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
)
#: Words to a gram: phrases can be as short as two, and short notices have the
#: grams of phrases.
PHRASE_GRAM, NOTICE_GRAM = 2, 3
#: Share of a notice's grams that must be found, and how many words may be
#: missing or added in one place.
MIN_COVER, SLACK = 0.7, 3
#: The same share for short notices.
SHORT_COVER = 0.6


def _grams(template: Template) -> np.ndarray:
    words = next(hashed_texts([template.text], PUNCTUATION))
    return shingles(words, PHRASE_GRAM if template.exact or template.distinctive else NOTICE_GRAM).view(np.int64)


def _required(template: Template) -> int:
    """A bit for the place of each distinctive pair of words."""
    wanted = [shingles(w, PHRASE_GRAM).view(np.int64)[0] for w in hashed_texts(template.distinctive, PUNCTUATION)]
    return sum(1 << _grams(template).tolist().index(gram) for gram in wanted)


def _found(known: np.ndarray):
    """Per text: its number of words, and place and hash of each known gram."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.int64())]))
        for batch in batches:
            counts, hits = [], []
            for words in hashed_texts((x.as_py() for x in batch.column("text")), PUNCTUATION):
                counts.append(len(words))
                mine = []
                for size in (PHRASE_GRAM, NOTICE_GRAM):
                    if len(words) >= size:
                        grams = shingles(words, size).view(np.int64)
                        at = np.flatnonzero(known[np.searchsorted(known, grams) % len(known)] == grams)
                        mine += [{"at": int(i), "gram": int(grams[i])} for i in at]
                hits.append(mine)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(counts, pa.int64()), pa.array(hits, kind)],
                ["doc_id", "version", "n_words", "hits"],
            )

    return found


def licence_spans(rows: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Verified spans of the templates: ``label``, ``exact``, ``start`` and
    ``cover`` for the ``doc`` and ``version`` of ``rows``."""
    spark = rows.sparkSession
    places = [
        (t, x.label, x.exact, _required(x), len(grams), at, int(gram))
        for t, x in enumerate(templates)
        for grams in [_grams(x)]
        for at, gram in enumerate(grams)
    ]
    table = spark.createDataFrame(places, "template int, label string, exact boolean, required long, n int, position int, gram long")
    votes = (
        rows.select("doc", "version", F.inline("hits"))
        .join(F.broadcast(table), "gram")
        .select("doc", "version", "template", "label", "exact", "required", "n", "at", "position")
        .distinct()
        .withColumn("diagonal", F.col("at") - F.col("position"))
    )
    of_text = ["doc", "version", "template"]
    bit = F.expr("shiftleft(1L, position)")  # only read for short notices
    in_order = Window.partitionBy(*of_text).orderBy("diagonal")
    slack = F.when(F.col("exact"), 0).otherwise(SLACK)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > slack, F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy(*of_text, "label", "exact", "required", "n", "span")
        .agg(F.min("diagonal").alias("start"), F.count_distinct("position").alias("votes"), F.bit_or(bit).alias("places"))
        .withColumn("cover", F.col("votes") / F.col("n"))
    )
    least = F.when(F.col("exact"), 1.0).when(F.col("required") > 0, SHORT_COVER).otherwise(MIN_COVER)
    return spans.where((F.col("cover") >= least) & (F.col("places").bitwiseAND(F.col("required")) == F.col("required")))


def licence_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, the places of exact
    phrases (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all
    ``labels`` and a ``score``, the best cover of a template."""
    templates = tuple(phrases) + tuple(notices)
    known = np.unique(np.concatenate([_grams(t) for t in templates]))
    path = run_folder(docs.sparkSession, "licences")
    docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")
    ).mapInArrow(
        _found(known), "doc_id long, version long, n_words long, hits array<struct<at:long,gram:long>>"
    ).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).withColumn("doc", F.coalesce("doc_id", F.lit(0)))
    start = F.when(F.col("exact"), F.col("start"))
    summary = licence_spans(rows, templates).groupBy("doc", "version").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("cover").alias("score"),
    )
    none = F.array().cast("array<string>")
    return rows.join(summary, ["doc", "version"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
