import random
import re

from roadlens.llm.decontaminate import benchmark_hits, without_benchmark
from tests.llm.conftest import TEXT_ROWS

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size=10):
    words, hit, ids = plain(text), set(), set()
    for item, item_text in items:
        w = plain(item_text)
        for i in range(max(len(w) - size + 1, 1) if w else 0):
            window = w[i : i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


def check(documents, spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(documents(rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
        (d or 0, *brute_force(t, items)) for d, t in rows
    )


def test_equals_brute_force(documents, spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "Dé", "x1", "the"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 7, 2, 1, 0])] + [(9, None), (None, text(11)), (3, text(14))]
    rows = [(i, text(rng.randrange(30))) for i in range(20)]
    rows += [(100 + i, text(5) + items[i % 3][1].upper().replace("É", "É") + text(5)) for i in range(12)]
    check(documents, spark, rows + rows[:3] + [(None, items[0][1]), (0, text(9))] + TEXT_ROWS, items)


def test_only_long_items_and_none(documents, spark):
    long_item = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"start {long_item[:60]} end"), (1, long_item), (2, "w1 w2 w3"), *TEXT_ROWS]
    check(documents, spark, rows, [(7, long_item), (8, long_item)])
    check(documents, spark, rows, [])
    assert benchmark_hits(documents([]), spark.createDataFrame([(7, long_item)], "item_id long, text string")).count() == 0


def test_leaks_are_dropped(documents, spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = documents([(1, item), (1, "clean"), (None, item), (None, None), (4, "w1 w2")])
    kept = without_benchmark(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (1, "clean"), (4, "w1 w2")]
