import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows):
    """The definition, over whole-number vectors of the rows that take part."""
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    out = []
    for a, (label, vector) in whole.items():
        if a % 5:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v, strict=True)) for i, (_, v) in whole.items()}
        ranked = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if i != a and whole[i][0] == label][:5]:
            inside = [i for i in ranked if whole[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(inside[:10], 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with many equal ones, so that scores tie."""
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(0.1, 0.2, (90, 6)), 1).astype(np.float32)
    values[30:60] = values[7]
    return [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("block", [16_384, 7])
def test_same_as_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    expected = brute_force(vectors)
    assert len(expected) > 100
    assert mined(spark, vectors) == expected


def test_odd_rows(spark, vectors):
    odd = [
        (100, None, [0.5] * 6), (105, 1, None), (110, 1, [0.5, None, 0.5, 0.5, 0.5, 0.5]),
        (115, 1, [math.nan] * 6), (120, 1, [math.inf] * 6), (None, 1, [0.5] * 6), vectors[0], vectors[8],
    ]
    short = [(200, 1, [0.5, 0.25]), (205, 2, [])]
    padded = [(200, 1, [0.5, 0.25, 0, 0, 0, 0]), (205, 2, [0.0] * 6)]
    assert mined(spark, vectors + odd + short) == brute_force(vectors + padded)
    assert mined(spark, []) == []


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 62), st.integers(0, 70), st.integers(1, 9), st.integers(1, 5), st.integers(0, 1000))
def test_packed_scores_are_exact(bits, anchors, rows, width, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(-(2 ** (bits // 2)), 2 ** (bits // 2), (anchors, width))
    r = rng.integers(-(2**bits) // 2, 2**bits // 2, (rows, width))
    got = [line.tolist() for block in hard_negatives.packed_scores(a, r) for line in block]
    exact = a.astype(object) @ r.astype(object).T if anchors else np.empty((0, rows))
    assert got == np.clip(exact, -(2**63), 2**63 - 1).tolist()
