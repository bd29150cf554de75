import random
import zlib
from collections import Counter, defaultdict

from roadlens.llm.sharding import Capacities, packed, shard
from tests.llm.conftest import TEXT_ROWS


def test_tightest_bin():
    rng, tree, plain = random.Random(1), Capacities(), []
    for i in range(400):
        pair = (rng.randrange(50), i)
        tree.add(pair)
        plain.append(pair)
        size = rng.randrange(60)
        expected = min((p for p in plain if p[0] >= size), default=None)
        assert tree.take_tightest(size) == expected
        if expected:
            plain.remove(expected)


def test_packing_is_even():
    sizes = sorted((random.Random(2).randrange(1, 1000) for _ in range(2000)), reverse=True)
    bins = Counter()
    for size, b in zip(sizes, packed(sizes, 8), strict=True):
        bins[b] += size
    assert max(bins.values()) - min(bins.values()) < 0.01 * sum(sizes) / 8
    assert packed([], 3) == []


def test_rows_fill_shards(documents):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randrange(400)) for i in range(1500)] + [(5000 + i, "a hot text") for i in range(900)]
    rows += [*TEXT_ROWS, *TEXT_ROWS, (None, "a hot text")]
    out = shard(documents(rows), 4).collect()
    assert len(out) == len(rows)
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(zlib.crc32((t or "").encode()))
    slots, size, shards = defaultdict(list), Counter(), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        assert r.text_crc32 in texts[r.doc_id]
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}
    assert max(size.values()) < 1.03 * min(size.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 1
    assert shard(documents([]), 4).count() == 0


def test_columns_of_any_name_stay(documents):
    docs = documents([(i, f"text {i}") for i in range(20)])
    for name in ("group", "part", "parts", "bytes", "count"):
        docs = docs.withColumn(name, docs.doc_id + 1)
    out = shard(docs, 3).collect()
    assert len(out) == 20
    assert all(r[name] == r.doc_id + 1 for r in out for name in ("group", "part", "parts", "bytes", "count"))


def test_groups_that_fit_a_shard_stay_whole(documents):
    rows = [(f"group {g}").ljust(84) for g, n in enumerate((900, 700, 500)) for _ in range(n)]
    rows += [f"single {i}".ljust(84) for i in range(1900)]  # four shards of 1000 rows
    shards = defaultdict(set)
    for r in shard(documents(rows), 4).collect():
        shards[r.text_crc32].add(r.shard)
    assert max(map(len, shards.values())) == 1
