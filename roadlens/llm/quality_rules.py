"""Rules that reject documents unfit for training, as one Spark projection.

``THRESHOLDS`` names a measure of the text and the range in which it passes.
:func:`quality_rules` compiles the table into column expressions: no user
function runs, no row moves, and a new rule is one more line in the table.

A NULL text counts as a text without words.  Rows are neither merged nor
dropped: repeated documents are measured once each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.columns import let

#: Words are split at blank, tab, line feed, vertical tab, form feed and
#: carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on are as with be by this at or an "
    "le la les un une des et est que qui pour dans en du de au il ne pas sur par "
    "der die das und ist ein eine zu mit den von nicht auf dem im "
    "el los las una y es se no con su lo como del al"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure passes between ``least`` and ``most``, both included; texts of
    fewer than ``from_words`` words pass anyway."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


#: Ratios are per word, but for the line ratio (per line with a word).  Short
#: texts, such as headlines, may well have no stop word.
THRESHOLDS: tuple[Rule, ...] = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.25),
    Rule("shouting_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02, from_words=50),
    Rule("dup_line_ratio", most=0.4),
)


def split_words(text: Column) -> Column:
    """The words of a text between white space; none for an empty one."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def repeated_words(words: Column, n_words: Column, window: int = 5) -> Column:
    """How many words stand in a window of consecutive words that the text
    holds twice or more, the first time included."""

    def covered(marked: Column) -> Column:
        starts = F.array_sort(F.transform(marked, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["n"] + at + window - F.greatest(at, acc["end"])).alias("n"),
                (at + window).alias("end"),
            ),
            lambda acc: acc["n"],
        )

    def same_as_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: F.coalesce(x["key"] == F.get(ordered, i - 1)["key"], F.lit(False))
            | F.coalesce(x["key"] == F.get(ordered, i + 1)["key"], F.lit(False)),
        )

    def count(keys: Column) -> Column:
        placed = F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            let(F.sort_array(placed), lambda ordered: covered(same_as_neighbour(ordered)))
        )

    keys = F.transform(
        F.sequence(F.lit(0), n_words - window),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))),
    )
    return F.when(n_words > window, let(keys, count)).otherwise(F.lit(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts and ratios."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    def measures(words: Column) -> Column:
        n_words = F.size(words)
        chars = F.length(F.array_join(words, ""))
        symbols = F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", ""))
        stops = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        capitals = F.length(F.regexp_replace(value, r"[^A-Z]+", ""))
        return let(
            lines,
            lambda kept: F.struct(
                n_words.cast("long").alias("n_words"),
                chars.cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
                repeated_words(words, n_words).cast("long").alias("n_repeat_words"),
                ratio(chars, n_words).alias("mean_word_chars"),
                ratio(symbols, n_words).alias("symbols_per_word"),
                ratio(F.size(F.array_distinct(words)), n_words).alias("distinct_word_ratio"),
                ratio(capitals, chars).alias("shouting_ratio"),
                ratio(stops, n_words).alias("stop_word_ratio"),
                ratio(F.size(kept) - F.size(F.array_distinct(kept)), F.size(kept)).alias("dup_line_ratio"),
            ),
        )

    return docs.withColumn("measures", let(split_words(value), measures))


def passes(measures: Column, rules: Sequence[Rule]) -> Column:
    """Whether every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        short = measures["n_words"] < rule.from_words if rule.from_words else F.lit(False)
        if rule.least is not None:
            verdict = verdict & (short | (value >= rule.least))
        if rule.most is not None:
            verdict = verdict & (short | (value <= rule.most))
    return verdict


def quality_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = THRESHOLDS,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more
    than ``max_repeat_percent`` percent of their words in repeated windows;
    ``kept`` documents pass that and every rule of the table.  Columns of these
    names in ``docs`` are replaced.
    """
    m = F.col("measures")
    return (
        measured(docs, text)
        .withColumn(
            "base_failed",
            (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"]),
        )
        .withColumn("kept", ~F.col("base_failed") & passes(m, rules))
    )
