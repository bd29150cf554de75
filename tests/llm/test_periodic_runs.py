import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import periodic_runs
from tests.llm.conftest import TEXT_ROWS


def brute_force(words):
    """Every run, straight from the definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def found_in(texts):
    return list(periodic_runs._searched([t.encode() for t in texts]))


@st.composite
def repetitive(draw):
    """Words of a small vocabulary with stretches that come round again."""
    parts = draw(st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 9)), max_size=5))
    return [c for part, times in parts for c in part * times]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(repetitive(), min_size=1, max_size=4))
def test_same_runs_as_brute_force(texts):
    for words, (runs, rest) in zip(texts, found_in([" ".join(w) for w in texts]), strict=True):
        assert runs == brute_force(words)
        assert rest.decode() == collapsed(words, runs)


@pytest.mark.parametrize("period", [1, 2, 31, 32, 33, 1000, 4999, 70_000])
def test_long_periods(period):
    tail = [f"w{i}" for i in range(period)]
    words = ["before", *(tail * 7)[: 4 * period + period // 2 + 3], "after"]
    [(runs, rest)] = found_in([" ".join(words)])
    assert runs == [(1, len(words) - 2, period)]
    assert rest.decode().split() == ["before", *tail, "after"]


def test_transform_counts_squared_differences():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(0, 1 << 20, (3, 8), np.uint64), rng.integers(0, 1 << 20, (3, 16), np.uint64)
    got = periodic_runs.squared_differences(blocks, windows)
    for i in range(3):
        for at in range(8):
            expected = sum((int(a) - int(b)) ** 2 for a, b in zip(blocks[i], windows[i, at : at + 8], strict=True))
            assert got[i, at] == expected % periodic_runs.PRIME


def test_tables(documents):
    rows = [*TEXT_ROWS, (6, "so  la " * 4 + "\n end"), (6, "so  la " * 4 + "\n end"), (7, "x " * 100_000)]
    docs = documents(rows).withColumnRenamed("lang", "runs")
    out = [r.asDict() for r in periodic_runs.periodic_runs(docs).orderBy("doc_id").collect()]
    assert [len(r["runs"]) for r in out] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert out[0]["collapsed"] == "" and out[3]["collapsed"] == "one" and out[7]["collapsed"] == "x"
    assert out[5]["collapsed"] == "so la end" and out[5]["n_words"] == 7
    assert periodic_runs.periodic_runs(documents([])).count() == 0


def test_digests(documents):
    words = "a a a a a a b c b c b c b c z".split()
    row = periodic_runs.run_digests(documents([" ".join(words), ""])).orderBy("doc_id").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,6,1\n6,8,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c z").hexdigest()
