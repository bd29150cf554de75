"""Passages that repeat across documents, word for word or nearly so.

Changed words cost shingles, so similar passages have a long run of words in common:
25 of them for passages of 50 words, of whose shingles of 5 words four fifths agree.
Some runs of 17 words are the *anchors* of a text: those with the least hash among
their neighbours.  So a run of 25 words has the same anchor in every text.

Anchors are sorted by hash over all tasks, and those with one hash by the text
that follows or precedes them.  Equal passages then stand side by side, and
comparing neighbours links them without comparing each with every other one.  A
passage in a third of all documents links each of them to the next, and the sort
spreads it over tasks.

What neighbours leave out is compared afterwards: all pairs of texts around one
anchor, unless both belong to passages that are linked already.  Counting common
shingles, many texts at a time, leaves only pairs that may be similar.  Those are
compared at once, and texts that this joins need few further links.  For a line
that stands in very many different texts, this count grows with the square of
their number, in blocks of bounded size over all tasks.

Defined cases: NULL and short texts have no passages; copies of a text repeat
each other, and so do repeated rows with different ids; rows equal in id and
text count as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import stars
from roadlens.llm.words import WHITE_SPACE, hashed_texts, mixed, shingles
from roadlens.session import run_folder

#: How many neighbours on either side an anchor is compared with at first.
NEAR = 2
#: Texts around one anchor that are compared with as many others at a time.
BLOCK = 2048
#: Columns of the matrices that count common shingles.
_COLUMNS = 1024
#: Columns of those that tell which shingles a text has.
_PRESENT = 8192
#: Texts around an anchor with so many links are only compared with texts that they
#: are not joined to.
LINKS = 4
#: Pairs that are looked at together.
_PAIRS = 4096
_PLACE = np.uint64((1 << 20) - 1)


def common_run(width: int, size: int, percent: int) -> int:
    """Words that two texts with similar stretches of ``width`` or more shingles
    have in common in one piece."""
    lengths = np.arange(width, 20 * width)
    agreeing = -(-2 * percent * lengths // (100 + percent))
    # A changed, inserted or missing word takes all shingles with it from one
    # text and all but one from the other.
    changes = 2 * (100 - percent) * lengths // ((100 + percent) * (2 * size - 1))
    return int((-(-agreeing // (changes + 1))).min()) + size - 1


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, place of the least value and last place of every compact
    window of at least ``width`` values, as far as passages of ``width`` values
    around the least one reach."""
    n = len(values)
    if n < width:
        return (np.empty(0, np.int64),) * 3
    least = (values & ~_PLACE) | (np.arange(n, dtype=np.uint64) & _PLACE)  # which value it was
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], len(least)] + width - 2
    centres = starts + ((least[starts] - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    return starts, centres, ends


def _beside(grams: np.ndarray, at: np.ndarray, size: int, anchor: int) -> np.ndarray:
    """A byte of each of eight shingles that follow an anchor or precede it; its
    first shingle decides which."""
    after = (grams[at] & np.uint64(1)).astype(bool)[:, None]
    steps = np.arange(8) * size
    places = at[:, None] + np.where(after, anchor - size + 1 + steps, -1 - steps)
    inside = (places >= 0) & (places < len(grams))
    found = np.where(inside, grams[np.where(inside, places, 0)] >> np.uint64(56), 0).astype(np.uint8)
    return found.view(">i8")[:, 0].astype(np.int64)


def _anchors(size: int, width: int, run: int, anchor: int):
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = (x.as_py() for x in batch.column("text"))
            for row, words in zip(batch.column("row").to_numpy(), hashed_texts(texts, WHITE_SPACE), strict=True):
                if len(words) < width + size - 1:
                    continue
                values = shingles(words, anchor)
                at = np.unique(compact_windows(values, run - anchor + 1)[1])
                # Where few words are repeated over and over, the ends tell all.
                same = values[at][1:] == values[at][:-1]
                at = at[~(np.r_[False, same] & np.r_[same, False])]
                found.append((values[at].view(np.int64), np.full(len(at), row), at, _beside(shingles(words, size), at, size, anchor)))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["value", "row", "at", "beside"])

    return anchors


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close anchors with one value: rows ``a`` and ``b``, the place in
    the first and how far the second text is shifted.  Anchors that have more
    partners than these follow as ``crowded`` ones: value, row and place."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        fresh = 0
        if last:
            fresh = len(last[0])
            rows = [np.concatenate(x) for x in zip(last, rows, strict=True)]
        last = [c[-NEAR:] for c in rows]
        value, row, at = rows
        found = []
        for step in range(1, NEAR + 1):
            i = np.arange(max(0, fresh - step), len(row) - step)
            k = i + step
            ok = (value[i] == value[k]) & (row[i] != row[k])
            i, k = i[ok], k[ok]
            found.append((row[i], row[k], at[i], at[i] - at[k], np.zeros(len(i), bool)))
        # The first and last value of a batch may go on in another one.
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        sizes = np.diff(np.r_[starts, len(value)])
        crowded = sizes > NEAR + 1
        crowded[[0, -1]] = True
        i = np.flatnonzero(np.repeat(crowded, sizes))
        i = i[i >= fresh]
        found.append((value[i], row[i], at[i], np.zeros(len(i), np.int64), np.ones(len(i), bool)))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "at", "shift", "crowded"])


def _alike(around: list[bytes], first: np.ndarray, second: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``first`` texts may have ``least`` places in common with
    which of the ``second`` ones.  None that has is left out."""
    grams = np.frombuffer(b"".join(around), np.uint32)
    text = np.repeat(np.arange(len(around)), [len(x) // 4 for x in around])
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1
    if not shared.any():
        return (np.empty(0, np.int64),) * 2
    columns = min(int(shared.sum()), _COLUMNS)
    column = (np.cumsum(shared) - 1) % columns
    kept = shared[which]
    counts = np.bincount(text[kept] * columns + column[which[kept]], minlength=len(around) * columns)
    counts = counts.reshape(-1, columns).astype(np.float32)
    left, right = counts[first], counts[second]
    # Each text must have that many places, as one of them may repeat a shingle.
    enough = (left @ (right > 0).astype(np.float32).T >= least) & ((left > 0).astype(np.float32) @ right.T >= least)
    i, k = np.nonzero(enough)
    return first[i], second[k]


def _columns(around: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the columns of its shingles in order, and which columns it has.
    The last column stands for shingles of no other text and is never set."""
    sizes = np.array([len(x) // 4 for x in around])
    _, which, times = np.unique(np.frombuffer(b"".join(around), np.uint32), return_inverse=True, return_counts=True)
    last = min(int((times > 1).sum()), _PRESENT)
    column = np.where(times > 1, (np.cumsum(times > 1) - 1) % max(last, 1), last)
    places = np.full((len(around), int(sizes.max())), last)
    places[np.arange(places.shape[1]) < sizes[:, None]] = column[which]
    present = np.zeros((len(around), last + 1), bool)
    present[np.arange(len(around))[:, None], places] = True
    present[:, last] = False
    return places, present


def _dense(
    places: np.ndarray, present: np.ndarray, i: np.ndarray, k: np.ndarray, width: int, percent: int
) -> np.ndarray:
    """Whether one of two texts has a stretch that mostly stands in the other one,
    as all have that share a similar one."""

    def found(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        gain = np.zeros((len(a), places.shape[1] + 1), np.int32)
        np.cumsum(present[b[:, None], places[a]] * np.int32(100 + percent) - np.int32(2 * percent), axis=1, out=gain[:, 1:])
        return (gain[:, width:] >= np.minimum.accumulate(gain[:, :-width], axis=1)).any(1)

    if places.shape[1] < width:
        return np.zeros(len(i), bool)
    return found(i, k) | found(k, i)


def _links(
    around: list[bytes], label: np.ndarray, before: np.ndarray, i: np.ndarray, k: np.ndarray, width: int, percent: int
) -> list[int]:
    """Which of the pairs (i, k) are similar, as far as they join texts or these have
    few links yet.  ``before`` tells how many shingles precede each anchor."""
    places, present = _columns(around)
    texts = [np.frombuffer(x, np.uint32) for x in around]
    root, links, out = np.unique(label, return_inverse=True)[1], np.zeros(len(around), int), []
    for at in range(0, len(i), _PAIRS):
        a, b = i[at : at + _PAIRS], k[at : at + _PAIRS]
        some = np.flatnonzero((root[a] != root[b]) | (np.maximum(links[a], links[b]) < LINKS))
        for n in some[_dense(places, present, a[some], b[some], width, percent)].tolist():
            x, y = int(a[n]), int(b[n])
            if root[x] == root[y] and max(links[x], links[y]) >= LINKS:
                continue
            if similar_stretches(texts[x], texts[y], int(before[y] - before[x]), width, percent):
                root[root == root[y]] = root[x]
                links[[x, y]] += 1
                out.append(at + n)
    return out


def _remaining(least: int, width: int, percent: int):
    """Pairs of texts that are similar around one anchor, from rows sorted by
    value and block; a block is carried over whole from batch to batch."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        value, low, high, block, label, row, at = (
            rows.column(c).to_numpy() for c in ("value", "low", "high", "block", "label", "row", "at")
        )
        around = rows.column("around").to_pylist()
        changes = (value[1:] != value[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        starts = np.flatnonzero(np.r_[True, changes])
        found = [np.empty((0, 4), np.int64)]
        for s, e in zip(starts, [*starts[1:], len(value)], strict=True):
            within = low[s] == high[s]
            first = np.flatnonzero(block[s:e] == low[s])
            second = first if within else np.flatnonzero(block[s:e] == high[s])
            i, k = _alike(around[s:e], first, second, least)
            ok = (label[s + i] != label[s + k]) & (row[s + i] != row[s + k]) & ((i < k) | (not within))
            i, k = i[ok], k[ok]
            if not len(i):
                continue
            linked = _links(around[s:e], label[s:e], np.minimum(at[s:e], 2 * width), i, k, width, percent)
            i, k = s + i[linked], s + k[linked]
            found.append(np.stack([row[i], row[k], at[i], at[i] - at[k]], 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["a", "b", "at", "shift"])

    def remaining(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, rows]) if kept else rows
            key = np.stack([rows.column(c).to_numpy() for c in ("value", "low", "high")], 1)
            cut = int(np.flatnonzero((key == key[-1]).all(1))[0])
            if cut:
                yield pairs(rows.slice(0, cut))
            kept = rows.slice(cut)
        if kept:
            yield pairs(kept)

    return remaining


def _shingled(size: int):
    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column("text"))
            grams = [shingles(w, size).astype(np.uint32).tobytes() for w in hashed_texts(texts, WHITE_SPACE)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(grams, pa.binary())], ["row", "doc_id", "grams"]
            )

    return shingled


def _matched(left: np.ndarray, right: np.ndarray, shift: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal shingles, each with the one nearest to ``shift`` places
    on, at most ``reach`` from there.  A match that no neighbour shares the shift of is chance."""
    low = np.uint64(0xFFFFFFFF)
    order = np.sort((right.astype(np.uint64) << np.uint64(32)) | np.arange(len(right), dtype=np.uint64))
    expected = np.clip(np.arange(len(left)) + shift, 0, None)
    at = np.searchsorted(order, (left.astype(np.uint64) << np.uint64(32)) | expected.astype(np.uint64))
    place, distance = np.zeros(len(left), np.int64), np.full(len(left), reach + 1)
    for near in (np.maximum(at - 1, 0), np.minimum(at, len(order) - 1)):
        there = (order[near] & low).astype(np.int64)
        closer = (order[near] >> np.uint64(32) == left) & (abs(there - expected) < distance)
        place[closer], distance[closer] = there[closer], abs(there - expected)[closer]
    x = np.flatnonzero(distance <= reach)
    moved = place[x] - x
    same = np.r_[False, moved[1:] == moved[:-1], False]
    kept = same[1:] | same[:-1]
    return x[kept], place[x][kept]


def similar_stretches(
    left: np.ndarray, right: np.ndarray, shift: int, width: int, percent: int
) -> list[tuple[int, int, int, int]]:
    """The longest stretches of at least ``width`` shingles in both texts whose
    sets have ``percent`` percent of their union in common: first place and end
    in the left text, then in the right one.  Words may be changed, inserted or
    missing."""
    if min(len(left), len(right)) < width:
        return []
    found, turned = _from_left(left, right, shift, width, percent)
    if turned:  # the text that repeats less finds its way in the other one
        found |= {(a, a_end, b, b_end) for b, b_end, a, a_end in _from_left(right, left, -shift, width, percent)[0]}
    return sorted(found)


def _from_left(
    left: np.ndarray, right: np.ndarray, shift: int, width: int, percent: int
) -> tuple[set[tuple[int, int, int, int]], bool]:
    """The similar stretches that matches of the left text with the right one
    show, and whether these lead back anywhere."""
    x, y = _matched(left, right, shift, len(left) + len(right) + abs(shift))
    # Where text repeats, the nearest match may be in another copy of it.
    turns = np.flatnonzero(np.diff(y) <= 0)
    shifts = {shift, *(y - x)[turns].tolist(), *(y - x)[turns + 1].tolist()}
    matches = (_matched(left, right, s, width // 2) for s in shifts)
    return {found for x, y in matches for found in _stretches(left, right, x, y, width, percent)}, len(turns) > 0


def _stretches(
    left: np.ndarray, right: np.ndarray, x: np.ndarray, y: np.ndarray, width: int, percent: int
) -> list[tuple[int, int, int, int]]:
    """The longest similar stretches among matches of ``x`` with ``y``."""
    # From match s to match e, enough agree if gain[e] >= gain[s] - spare.
    gain, spare = (100 + percent) * np.arange(len(x)) - percent * (x + y), 100 - percent
    # Text that the left one repeats leads back in the right one.
    turns = np.flatnonzero(np.diff(y) <= 0) + 1
    out, parts = [], list(zip([0, *turns], [*turns, len(x)], strict=True))
    while parts:
        lo, hi = parts.pop()
        if hi - lo < width * percent // 100:
            continue
        best = np.maximum.accumulate(gain[lo:hi][::-1])[::-1]
        last = lo + np.searchsorted(-best, spare - gain[lo:hi], side="right") - 1
        lengths = np.minimum(x[last] - x[lo:hi], y[last] - y[lo:hi]) + 1
        s = int(lengths.argmax())
        if lengths[s] < width:
            continue
        s, e = lo + s, int(last[s])
        a, b = np.unique(left[x[s] : x[e] + 1]), np.unique(right[y[s] : y[e] + 1])
        both = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * both >= percent * (len(a) + len(b) - both):
            out.append((int(x[s]), int(x[e]) + 1, int(y[s]), int(y[e]) + 1))
        else:  # shingles that repeat were counted more than once: the unbroken parts may do
            breaks = np.flatnonzero((np.diff(x[s : e + 1]) != 1) | (np.diff(y[s : e + 1]) != 1)) + s + 1
            for f, g in zip([s, *breaks], [*breaks, e + 1], strict=True):
                if g - f >= width:
                    out.append((int(x[f]), int(x[g - 1]) + 1, int(y[f]), int(y[g - 1]) + 1))
        parts += [(lo, s), (e + 1, hi)]
    return out


def _compared(size: int, width: int, percent: int):
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x in batch.to_pylist():
                left, right = np.frombuffer(x["left"], np.uint32), np.frombuffer(x["right"], np.uint32)
                shift = x["first"] - x["shift"] - x["start"]
                for a, a_end, b, b_end in similar_stretches(left, right, shift, width, percent):
                    out.append((x["a"], x["b"], x["first"] + a, x["start"] + b, a_end - a + size - 1, b_end - b + size - 1))
            columns = zip(*out, strict=True) if out else [[]] * 6
            names = ["a", "b", "at_a", "at_b", "n_a", "n_b"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return compared


def _part(first: Column, end: Column) -> Column:
    """Only the stretch in question travels, not the text."""
    return F.substring("grams", 4 * first + 1, 4 * (end - first))


def _compare(pairs: DataFrame, full: DataFrame, size: int, width: int, percent: int) -> DataFrame:
    turned = F.col("a") > F.col("b")
    pairs = pairs.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.when(turned, F.col("at") - F.col("shift")).otherwise(F.col("at")).alias("at"),
        F.when(turned, -F.col("shift")).otherwise(F.col("shift")).alias("shift"),
    )
    # A passage may reach beyond the anchors by some changes.
    pairs = pairs.groupBy("a", "b", "shift").agg(
        F.greatest(F.min("at") - 2 * width, F.lit(0)).alias("first"), (F.max("at") + 2 * width).alias("end")
    )
    half = pairs.join(full.select(F.col("row").alias("a"), "grams"), "a")
    half = half.select("a", "b", "shift", "first", "end", _part(F.col("first"), F.col("end")).alias("left"))
    both = half.join(full.select(F.col("row").alias("b"), "grams"), "b")
    # Inserted and missing words move the rest to neighbouring shifts.
    start = F.greatest(F.col("first") - F.col("shift") - width // 2, F.lit(0))
    right = _part(start, F.col("end") - F.col("shift") + width // 2).alias("right")
    return both.select("a", "b", "shift", "first", start.alias("start"), "left", right).mapInArrow(
        _compared(size, width, percent), "a long, b long, at_a long, at_b long, n_a long, n_b long"
    ).distinct()


def _around(
    crowded: DataFrame, repeats: DataFrame, linked: DataFrame, full: DataFrame, width: int, anchor: int
) -> DataFrame:
    """The shingles around those ``crowded`` anchors that are not all in linked
    passages.  Anchors in linked ones have the same ``label``."""
    sides = repeats.select(F.col("a").alias("row"), F.col("at_a").alias("start"), (F.col("at_a") + F.col("n_a")).alias("end"))
    sides = sides.union(repeats.select("b", "at_b", F.col("at_b") + F.col("n_b")))
    known = sides.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("passages"))
    roots = linked.select(F.col("vertex").alias("row"), "root")
    known = known.join(roots, "row", "left").select("row", "passages", F.coalesce("root", "row").alias("root"))
    inside = F.exists("passages", lambda p: (p["start"] <= F.col("at")) & (F.col("at") + anchor <= p["end"]))
    label = F.when(inside, F.col("root")).otherwise(F.xxhash64("row", F.lit("alone")))
    labelled = crowded.join(known, "row", "left").select("value", "row", "at", label.alias("label"))

    mixed_values = labelled.groupBy("value").agg(F.min("label").alias("least"), F.max("label").alias("greatest"))
    labelled = labelled.join(mixed_values.where("least != greatest").select("value"), "value")
    reach = 2 * width  # a longer similar stretch has a shorter one in it
    first = F.greatest(F.col("at") - reach, F.lit(0))
    placed = labelled.join(full.select("row", "grams"), "row")
    # Equal texts around an anchor are compared once for each group of linked ones.
    texts = placed.select("value", "label", "row", "at", _part(first, F.col("at") + reach).alias("around"))
    texts = texts.groupBy("value", "label", F.xxhash64("around").alias("digest")).agg(F.min(F.struct("row", "at", "around")).alias("x"))
    return texts.select("value", "label", "x.*")


def _all_pairs(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of rows with different labels that may be similar around an anchor,
    out of all that share one."""
    blocks = texts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select("value", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    dealt = texts.join(blocks, "value").withColumn("block", F.pmod(F.xxhash64("row", "at"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("value", "label", "row", "at", "around", "block", other)
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    key = ["value", "low", "high"]
    # Of two similar stretches of this width, so many places agree at least.
    least = -(-2 * width * percent // (100 + percent))
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _remaining(least, width, percent), "a long, b long, at long, shift long"
    )


def repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row for each document with a passage of ``min_words`` or more that
    another one repeats: ``doc_id``, ``class_id`` (least id among documents
    joined by passages), ``other_ids`` (those it was compared with) and
    ``passages`` (start word and end, exclusive), and ``row``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    width = min_words - shingle_words + 1
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    run = common_run(width, shingle_words, percent)
    anchor = (2 * run + 2) // 3
    anchors = texts.select("row", "text").mapInArrow(
        _anchors(shingle_words, width, run, anchor), "value long, row long, at long, beside long"
    )
    sort_key = ["value", "beside", "row"]
    anchors.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key).drop("beside").mapInArrow(
        _neighbours, "a long, b long, at long, shift long, crowded boolean"
    ).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    crowded = found.where("crowded").select(F.col("a").alias("value"), F.col("b").alias("row"), "at")

    compared = F.when(F.col("crowded"), F.array("b")).otherwise(F.array("a", "b"))
    involved = found.select(F.explode(compared).alias("row")).distinct()
    texts.join(involved, "row", "left_semi").select("row", "doc_id", "text").mapInArrow(
        _shingled(shingle_words), "row long, doc_id long, grams binary"
    ).write.parquet(f"{folder}/texts")
    full = spark.read.parquet(f"{folder}/texts")

    def repeats_of(pairs: DataFrame, name: str) -> DataFrame:
        """The similar stretches around the anchors that rows have in common."""
        _compare(pairs, full, shingle_words, width, percent).write.parquet(f"{folder}/repeats/{name}")
        return spark.read.parquet(f"{folder}/repeats/{name}")

    near = repeats_of(found.where("not crowded"), "near")
    linked = stars(near.select("a", "b"), f"{folder}/linked")
    _around(crowded, near, linked, full, width, anchor).write.parquet(f"{folder}/around")
    rest = _all_pairs(spark.read.parquet(f"{folder}/around"), width, percent)
    repeats = near.union(repeats_of(rest, "rest"))

    ids = full.select("row", "doc_id").distinct()
    roots = stars(repeats.select("a", "b"), f"{folder}/classes")
    rows = ids.join(roots, ids["row"] == roots["vertex"], "left").select("row", "doc_id", F.coalesce("root", "row").alias("root"))
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    sides = repeats.select("a", "b", F.col("at_a").alias("at"), F.col("n_a").alias("n")).union(
        repeats.select("b", "a", "at_b", "n_b")
    )
    other = ids.select(F.col("row").alias("b"), F.col("doc_id").alias("other_id"))
    found = (
        sides.join(other, "b")
        .groupBy(F.col("a").alias("row"))
        .agg(
            F.array_sort(F.collect_set("other_id")).alias("other_ids"),
            F.array_sort(F.collect_set(F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end")))).alias(
                "passages"
            ),
        )
    )
    return found.join(rows, "row").join(classes, "root").select("doc_id", "class_id", "other_ids", "passages", "row")
