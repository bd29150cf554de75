"""Stretches of a text in which the same words come round again and again.

A run of period ``q`` is a longest stretch of words in which every word equals
the one ``q`` places on, with ``q`` as small as possible.  Texts with long runs
are mostly stuck generators, tables of equal rows and pasted blocks.

Periods are searched by scale.  At scale ``b`` (1, 2, 4, ...) the text is cut
into blocks of ``b`` words, and each block is slid over the window that follows
it.  The sum of squared differences between the words' numbers is worked out
for all distances at once, by a number-theoretic transform in exact integers; it
is zero where the block occurs again.  A run of at least four periods between
``b`` and ``2 * b`` holds two such blocks at least, next to each other and with
the same distance.  So blocks with one distance are chained, and a chain grows
by less than a block on either side to the exact ends of its run.

Two shortcuts lose nothing: a block with a word that doesn't return within the
window can't occur there, and a block deep inside a run of a smaller period
finds only multiples of that period.  What is left is little in ordinary text.

Defined cases: NULL, empty and blank texts have no runs and collapse to an
empty text; repeated rows are treated one by one; an empty table gives an empty
result; input columns named ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A run has at least this many periods, and at least so many words.
PERIODS = 4
LEAST_WORDS = 6
#: A prime that is one more than a multiple of 2 ** 30, so that transforms of up
#: to 2 ** 30 words exist, and one of its primitive roots.
PRIME = 3 * 2**30 + 1
ROOT = 5
#: Texts are searched together until they have so many bytes.
TOGETHER = 1 << 20
#: Numbers held by one step of a search.
STEP = 1 << 20

_P = np.uint64(PRIME)
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RUNS = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


@lru_cache(maxsize=64)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    base = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    base = pow(base, -1, PRIME) if inverse else base
    out = np.ones(half, np.uint64)
    done = 1
    while done < half:
        out[done : 2 * done] = out[:done] * np.uint64(pow(base, done, PRIME)) % _P
        done *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; its places come out in
    bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(first + second) % _P, (first + _P - second) % _P * _powers(half, False) % _P], 2)
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` turns into these."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % _P
        rows = np.stack([(first + second) % _P, (first + _P - second) % _P], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block of ``b`` numbers and each of the first ``b`` places in
    its window of ``2 * b`` numbers: the sum of squared differences there,
    modulo the prime."""
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, :size] = blocks[:, ::-1]
    products = restore(transform(turned) * transform(windows) % _P)[:, size - 1 : 2 * size - 1]
    sums = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    squares = (sums[:, size : 2 * size] - sums[:, :size]) + (blocks * blocks % _P).sum(1, dtype=np.uint64)[:, None]
    return (squares % _P + np.uint64(2) * (_P - products)) % _P


def _returns(numbers: np.ndarray) -> np.ndarray:
    """How far on each number comes again."""
    order = np.argsort(numbers, kind="stable")
    again = numbers[order[1:]] == numbers[order[:-1]]
    out = np.full(len(numbers), len(numbers))
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def _steps(count: int, width: int) -> Iterator[slice]:
    step = max(1, STEP // width)
    return (slice(at, at + step) for at in range(0, count, step))


def _occurrences(numbers: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, by their starts, that occur again from ``size`` to ``2 * size - 1``
    places on, and those distances."""
    found = [(np.empty(0, np.int64),) * 2]
    for part in _steps(len(starts), 4 * size):
        at = starts[part]
        blocks = numbers[at[:, None] + np.arange(size)]
        windows = numbers[at[:, None] + np.arange(size, 3 * size)]
        block, distance = np.nonzero(squared_differences(blocks, windows) == 0)
        found.append((at[block], distance + size))
    starts, distances = (np.concatenate(x) for x in zip(*found, strict=True))
    # A sum may also be a multiple of the prime.
    same = np.ones(len(starts), bool)
    for part in _steps(len(starts), size):
        places = starts[part, None] + np.arange(size)
        same[part] = (numbers[places] == numbers[places + distances[part, None]]).all(1)
    return starts[same], distances[same]


def _grown(numbers: np.ndarray, edge: np.ndarray, distance: np.ndarray, size: int, way: int) -> np.ndarray:
    """How many words on from each edge still equal those ``distance`` places
    on; fewer than ``size``."""
    out = np.zeros(len(edge), np.int64)
    for part in _steps(len(edge), size):
        places = edge[part, None] + np.arange(size) * way
        out[part] = (numbers[places] != numbers[places + distance[part, None]]).argmax(1)
    return out


def find_runs(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in sequences of numbers below
    2 ** 31.  The sequences stand one after another, from ``bounds[i]`` to
    ``bounds[i + 1] - 1``, and the last place of each holds a number of its own."""
    longest = int(np.diff(bounds).max(initial=0))
    scales = [1 << k for k in range(longest.bit_length()) if PERIODS << k <= longest]
    if not scales:
        return np.empty((0, 3), np.int64)
    # One number of its own comes first, and enough of them last for the
    # windows of the last blocks.
    total, widest = len(numbers) + 1, scales[-1]
    padded = -(-total // widest) * widest + 2 * widest
    own = np.arange(padded - total + 1) + int(numbers.max()) + 1
    numbers = np.concatenate([own[:1], numbers, own[1:]]).astype(np.uint64)
    reach = _returns(numbers)[: padded - 2 * widest]
    covered = np.zeros(padded, np.int64)  # end of the runs that start here or before
    runs = [np.empty((0, 3), np.int64)]
    for size in scales:
        if size > 1:
            reach = np.maximum(reach[::2], reach[1::2])
        starts = np.flatnonzero(reach < 2 * size) * size
        starts = starts[covered[starts] < starts + 3 * size - 1]
        starts, distances = _occurrences(numbers, starts, size)
        new = covered[starts] < starts + size + distances
        starts, distances = starts[new], distances[new]
        if not len(starts):
            continue
        order = np.lexsort([starts, distances])
        starts, distances = starts[order], distances[order]
        breaks = (np.diff(distances) != 0) | (np.diff(starts) != size)
        first, last = starts[np.r_[True, breaks]], starts[np.r_[breaks, True]] + size
        period = distances[np.r_[True, breaks]]
        able = last - first + 2 * size > (PERIODS - 1) * period
        first, last, period = first[able], last[able], period[able]
        first = first - _grown(numbers, first - 1, period, size, -1)
        length = last + _grown(numbers, last, period, size, 1) + period - first
        long = length >= np.maximum(PERIODS * period, LEAST_WORDS)
        found = np.stack([first, length, period], 1)[long]
        runs.append(found - [1, 0, 0])
        np.maximum.at(covered, found[:, 0], found[:, 0] + found[:, 1])
        covered = np.maximum.accumulate(covered)
    found = np.concatenate(runs)
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def _searched(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and the text without their repetitions."""
    known: dict[bytes, int] = {}
    split = [text.split() for text in texts]  # bytes split at ASCII white space alone
    numbers = [[known.setdefault(w, len(known)) for w in words] for words in split]
    bounds = np.cumsum([0, *(len(words) + 1 for words in split)])
    joined = np.empty(bounds[-1], np.int64)
    for i, sequence in enumerate(numbers):
        joined[bounds[i] : bounds[i + 1] - 1] = sequence
        joined[bounds[i + 1] - 1] = len(known) + i
    runs = find_runs(joined, bounds)
    owners = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(split):
        own = runs[owners[i] : owners[i + 1]] - [bounds[i], 0, 0]
        if len(own):
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, own[:, 0] + own[:, 2], 1)
            np.add.at(inside, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
        yield [tuple(run) for run in own.tolist()], b" ".join(words)


@F.arrow_udf(RUNS)
def _runs(texts: pa.Array) -> pa.Array:
    found: list[dict] = []
    held: list[bytes] = []

    def search() -> None:
        for runs, rest in _searched(held):
            named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
            found.append({"runs": named, "collapsed": rest.decode()})
        held.clear()

    size = 0
    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= TOGETHER:
            search()
            size = 0
    search()
    return pa.array(found, to_arrow_type(RUNS))


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each whole text (first word, from 0, number
    of words and period; by start, then period), and the ``collapsed`` text, in
    which each run keeps only its first period, its words joined by one blank."""
    found = docs.withColumn("__found", _runs(F.col(text)))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("runs", "collapsed")}).drop("__found")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id`` and ``text``): how many runs
    it has, the one with most periods (on ties the first, then the one of the
    smallest period), and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
