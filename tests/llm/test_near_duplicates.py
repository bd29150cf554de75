import random
import re

from pyspark.sql import functions as F

from roadlens.llm import near_duplicates as module
from roadlens.llm.components import stars
from roadlens.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.conftest import TEXT_ROWS


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(rows, k=2):
    sets = [shingle_set(t, k) for _, t in rows]
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                label = [label[j] if v == label[i] else v for v in label]
    least = {v: min(d for (d, _), w in zip(rows, label, strict=True) if w == v) for v in set(label)}
    return sorted((d, len(s), least[v], d == least[v]) for (d, _), s, v in zip(rows, sets, label, strict=True))


def made_up(seed, groups, copies):
    """Texts with edited copies, exact copies and unrelated ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "É"] * 30
    out = []
    for _ in range(groups):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 150))]
        for _ in range(rng.randrange(1, copies)):
            changed = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in words]
            out.append(" ".join(changed))
        out.append(" ".join(words).title())
    rng.shuffle(out)
    return list(enumerate(out))


def test_equals_brute_force(documents):
    rows = [*made_up(1, 60, 6), *((1000 + i, t) for i, t in TEXT_ROWS)]
    got = near_duplicates(documents(rows), shingle_words=2).drop("row").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_large_group(documents):
    rows = made_up(3, 1, 2)[:1]
    words = [f"w{i}" for i in range(200)]
    rng = random.Random(4)
    for i in range(600):
        at = rng.randrange(200)
        rows.append((10 + i, " ".join([*words[:at], f"x{i}", *words[at + 1 :]])))
    got = near_duplicates(documents(rows)).where("doc_id >= 10").select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [10]


def test_a_dense_group_costs_few_pairs(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_folder", lambda *_: str(tmp_path))
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        at = rng.randrange(200)
        rows.append((i, " ".join([*words[:at], f"x{i}", *words[at + 1 :]])))
    assert near_duplicates(documents(rows)).where("component_id = 0").count() == len(rows)
    pairs = spark.read.parquet(str(tmp_path / "candidates")).where("a != b")
    assert pairs.select("a", "b").distinct().count() < 8 * len(rows)


def test_copies_that_are_not_close_enough_are_not_paired(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_folder", lambda *_: str(tmp_path))
    rng = random.Random(7)
    rows = []
    for i in range(600):  # 0.67 like each other
        words = [f"w{i}" for i in range(200)]
        for at in rng.sample(range(200), 10):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    assert near_duplicates(documents(rows), shingle_words=2).where("kept").count() == len(rows)
    members = spark.read.parquet(str(tmp_path / "members")).withColumn("root", F.col("vertex"))
    assert members.count() > 500
    assert module._met(members, 1).count() + module._met(members, 2).count() < len(rows)


def test_copies_that_resemble_only_the_original(documents):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 1001):  # 0.85 like the original, 0.73 like each other
        words = list(original)
        for at in rng.sample(range(200), 8):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(documents(rows), shingle_words=2)
    assert got.where("component_id = 0").count() == len(rows)


def test_one_document_stays(documents):
    words = " ".join(f"w{i}" for i in range(30))
    docs = documents([(3, words), (2, words.upper()), (2, words.upper()), (5, "other"), (None, None), (None, words)])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5]
    assert near_duplicates(documents([])).count() == 0


def test_components(spark, tmp_path):
    chain = [(i, i + 1) for i in range(50)] + [(100 + i, 100) for i in range(1, 40)] + [(7, 7), (60, 55)]
    found = stars(spark.createDataFrame(chain, "a long, b long"), str(tmp_path / "components")).collect()
    assert {r.vertex: r.root for r in found} == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)} | {60: 55}
