"""Operators and expressions against brute-force Python versions, on
generated inputs with NULLs, ties and odd spacing."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.functions import clean_zip, damage_level, normal_label, normal_text
from roadlens.operators import at_max, keep_top_values, latest_per_key, rank_slice, top_k, top_with_ties

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f"]))
measures = st.one_of(st.none(), st.integers(0, 4))
rows = st.lists(st.tuples(keys, measures), max_size=25)


def _sort_key(k, m):
    # measure descending with NULL last, then key ascending with NULL last
    return (m is None, -(m or 0), k is None, k or "")


def _df(spark, data):
    return spark.createDataFrame(data, "k string, m int")


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(list("abcdefgh")), measures), max_size=12, unique_by=lambda t: t[0]),
       lo=st.integers(1, 6), width=st.integers(0, 5))
def test_rank_slice_and_top_k(spark, data, lo, width):
    df = _df(spark, data)
    ranked = sorted(data, key=lambda t: _sort_key(*t))
    assert [tuple(r) for r in rank_slice(df, "m", "k", lo, lo + width).collect()] == ranked[lo - 1:lo + width]
    assert [tuple(r) for r in top_k(df, "m", "k", lo).collect()] == ranked[:lo]


@SETTINGS
@given(data=rows)
def test_at_max_per_group_keeps_all_ties(spark, data):
    df = spark.createDataFrame([(k, k2, m) for (k, m), k2 in zip(data, "xyxyzxyzzx" * 3)], "k string, g string, m int")
    got = sorted((tuple(r) for r in at_max(df, "m", "g").collect()), key=str)
    want = []
    for g in {g for (_, _), g in zip(data, "xyxyzxyzzx" * 3)}:
        members = [(k, g, m) for (k, m), gg in zip(data, "xyxyzxyzzx" * 3) if gg == g and m is not None]
        if members:
            peak = max(m for _, _, m in members)
            want += [t for t in members if t[2] == peak]
    assert got == sorted(want, key=str)


@SETTINGS
@given(data=rows, n=st.integers(1, 3))
def test_top_with_ties_is_rank_at_most_n(spark, data, n):
    df = spark.createDataFrame([(k or "x", m) for k, m in data], "g string, m int")
    got = sorted(((r.g, r.m, r.rnk) for r in top_with_ties(df, "m", "g", n).collect()), key=str)
    want = []
    for g in {k or "x" for k, _ in data}:
        ms = [m for k, m in data if (k or "x") == g]
        for m in ms:
            rank = 1 + sum(1 for o in ms if o is not None and (m is None or o > m))
            if rank <= n:
                want.append((g, m, rank))
    assert got == sorted(want, key=str)


@SETTINGS
@given(data=st.lists(keys, max_size=30), n=st.integers(1, 4))
def test_keep_top_values_drops_null_even_when_it_ranks(spark, data, n):
    df = spark.createDataFrame([(v,) for v in data], "v string")
    counts = {}
    for v in data:
        counts[v] = counts.get(v, 0) + 1
    top = sorted(counts, key=lambda v: (-counts[v], v is None, v or ""))[:n]
    want = sorted(v for v in data if v is not None and v in top)
    assert sorted(r.v for r in keep_top_values(df, "v", n).collect()) == want


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3)),
                               st.integers(0, 5), st.one_of(st.none(), st.integers(0, 2))), max_size=25))
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "a int, b int, t int, x int")
    got = sorted((tuple(r) for r in latest_per_key(df, ["a", "b"], "t").collect()), key=str)
    best = {}
    for a, b, t, x in data:
        cand = (t, (x is not None, x or 0))
        if (a, b) not in best or cand > best[(a, b)][0]:
            best[(a, b)] = (cand, (a, b, t, x))
    assert got == sorted((v for _, v in best.values()), key=str)


texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t0123456789-abcXYZ", max_size=14),
    st.sampled_from(["01234", " 01234 ", "01234-5678", "00000", "1234", "DAMAGED 7 HIGHEST", "NA", "LEVEL 10"]),
)


def _clean_zip(z):
    if z is None:
        return None
    t = z.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[0-9]{5}", t):
        five = t
    elif re.fullmatch(r"[0-9]{5}-[0-9]{4}", t):
        five = t[:5]
    else:
        return None
    return None if five == "00000" else five


def _level(s):
    if s is None:
        return None
    m = re.search(r"[0-9]+", s)
    return int(m.group()) if m and int(m.group()) < 2**31 else None


def _norm_text(s):
    return None if s is None else " ".join(s.split()).upper()


@SETTINGS
@given(values=st.lists(texts, max_size=20))
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", clean_zip("v").alias("z"), damage_level("v").alias("l"), normal_text("v").alias("n"),
                    normal_label("v").alias("nl")).collect()
    for r in out:
        assert r.z == _clean_zip(r.v)
        assert r.l == _level(r.v)
        assert r.n == _norm_text(r.v)
        assert r.nl == (None if r.v is None else r.v.strip(" \t\n\r\f\v").upper())


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 6).map(float)),
                     min_size=1, max_size=40))
def test_exact_lower_quantiles_match_brute_force(spark, data):
    import math

    from roadlens.plans.timeline import exact_lower_quantiles

    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           exact_lower_quantiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    want = {}
    for g in {g for g, _ in data}:
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        want[g] = (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])
    assert got == want
