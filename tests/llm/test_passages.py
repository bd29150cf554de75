import random

import numpy as np

from roadlens.llm.passages import _all_pairs, compact_windows, repeated_passages, similar_stretches
from tests.llm.conftest import TEXT_ROWS


def subtrees(values, first, last, width):
    """Compact windows by splitting at the least value."""
    if last - first + 1 < width:
        return []
    at = min(range(first, last + 1), key=lambda i: values[i])
    reach = max(first, at - width + 1), at, min(last, at + width - 1)
    return [reach, *subtrees(values, first, at - 1, width), *subtrees(values, at + 1, last, width)]


def test_compact_windows_equal_the_tree():
    rng = np.random.default_rng(1)
    for n, width in ((0, 3), (3, 3), (200, 1), (200, 7), (300, 46)):
        values = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        got = zip(*(x.tolist() for x in compact_windows(values, width)), strict=True)
        assert sorted(got) == sorted(subtrees(values.tolist(), 0, n - 1, width))


def test_finds_planted_passages_only(documents):
    rng = random.Random(1)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passages = [words(rng.randrange(50, 90)) for _ in range(30)]
    hot, rows, planted = words(50), [], {}
    for i in range(240):
        text = words(rng.randrange(200))
        at = rng.randrange(len(text) + 1)
        if i < 90:
            planted[i], part = i % 30, passages[i % 30]
            if i >= 60:  # one word changed near the middle of a longer passage
                part = [*part[:27], "changed", *part[28:]] + part[:30]
            text[at:at] = part
        elif i < 170:
            planted[i] = "hot"
            text[at:at] = hot
        rows.append((i, " ".join(text)))
    copy = " ".join(words(60))
    rows += [(500, copy), (501, copy), (501, copy), (None, copy), *TEXT_ROWS[:3]]
    got = {r.doc_id: r for r in repeated_passages(documents(rows)).collect()}
    assert set(got) == set(planted) | {500, 501, None}
    assert len({got[i].class_id for i in planted if planted[i] == "hot"}) == 1
    assert all(got[i].class_id == i % 30 for i in range(60))
    assert got[501].class_id == 500 and [tuple(p) for p in got[501].passages] == [(0, 60)]
    assert repeated_passages(documents([])).count() == 0


def test_passages_made_of_frequent_lines(documents):
    rng = random.Random(2)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    lines = [words(30) for _ in range(2)]
    rows = [(i, " ".join([*words(40), *lines[i % 2], *words(40)])) for i in range(2000)]
    rows += [(5000 + i, " ".join([*words(40), *lines[0], *lines[1], *words(40)])) for i in range(6)]
    framed = [*words(15), *lines[0], *words(15)]
    rows += [(6000 + i, " ".join([*words(40), *framed, *words(40)])) for i in range(2)]
    got = {r.doc_id: r.class_id for r in repeated_passages(documents(rows)).collect()}
    assert got == {5000 + i: 5000 for i in range(6)} | {6000: 6000, 6001: 6000}


def test_changed_passages(documents):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    rows = []
    for i in range(0, 120, 4):
        long, short = words(80), words(60)
        pairs = (long, [*long[:39], "two", "changed", *long[41:]]), (short, [*short[:30], "inserted", *short[30:]])
        rows += [(i + k, " ".join([*words(30), *part, *words(30)])) for k, part in enumerate(pairs[0] + pairs[1])]
    got = {r.doc_id: r.class_id for r in repeated_passages(documents(rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_changed_passages_made_of_frequent_lines(documents):
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    first, second = words(26), words(26)
    rows = [(i, " ".join([*words(40), *(first if i % 2 else second), *words(40)])) for i in range(600)]
    rows += [(1000 + i, " ".join([*words(40), *first, f"changed{i}", *second, *words(40)])) for i in range(5)]
    got = {r.doc_id: r for r in repeated_passages(documents(rows)).collect()}
    assert {i: r.class_id for i, r in got.items()} == {1000 + i: 1000 for i in range(5)}
    assert all(len(r.other_ids) == 4 for r in got.values())


def test_similar_stretches_in_either_order():
    start, end = np.arange(12, dtype=np.uint32), np.arange(100, 116, dtype=np.uint32)
    fewer, more = (np.concatenate([start, np.full(n, 50, np.uint32), end]) for n in (20, 24))
    assert similar_stretches(fewer, more, 0, 46, 80) == [(0, 48, 0, 52)]
    assert similar_stretches(more, fewer, 0, 46, 80) == [(0, 52, 0, 48)]


def test_many_similar_texts_around_an_anchor_need_few_links(spark):
    rng = np.random.default_rng(5)
    line = rng.integers(0, 1 << 32, 184, dtype=np.uint32)
    rows = []
    for i in range(300):  # the last third has too many changes to be similar
        text = line.copy()
        text[rng.integers(0, 10) :: 5 if i >= 200 else 80] = rng.integers(0, 1 << 32)
        rows.append((7, i, i, 92, bytearray(text.tobytes())))
    texts = spark.createDataFrame(rows, "value long, label long, row long, at long, around binary")
    pairs = [(r.a, r.b) for r in _all_pairs(texts, 46, 80).collect()]
    assert {x for pair in pairs for x in pair} == set(range(200))
    assert len(pairs) < 5 * 200
