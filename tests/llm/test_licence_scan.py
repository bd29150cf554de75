import random
import re

from roadlens.llm.licence_scan import PHRASES, licence_notices
from tests.llm.conftest import TEXT_ROWS


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase in PHRASES:
        wanted = phrase.text.split()
        places += [(i, phrase.label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def test_phrases_equal_brute_force(documents):
    rng = random.Random(1)
    words = "cc by general public license all rights reserved CC-BY and É".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(80)]
    rows += [*TEXT_ROWS, rows[5], (None, "cc by"), (77, "all rights reserved " * 50)]
    got = licence_notices(documents(rows)).collect()
    assert sorted((r.doc_id or 0, *map(str, r[1:6])) for r in got) == sorted(
        (d or 0, *map(str, brute_force(t))) for d, t in rows
    )
    assert licence_notices(documents([])).count() == 0


def test_notices_with_small_changes(documents):
    mit = (
        "Permission is hereby granted, free of charge, to any natural person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    )
    rows = [(1, "words before " * 30 + mit), (2, "Released under the MIT License."), (3, "the license of this software")]
    got = {r.doc_id: (r.labels, r.score) for r in licence_notices(documents(rows)).collect()}
    assert got[1][0] == ["mit"] and 0.7 <= got[1][1] < 1
    assert got[2] == (["mit"], 1.0) and got[3] == ([], 0.0)


def test_repeated_words_are_no_notice(documents):
    rows = ["NC 4.0 " * 6, "of this software " * 40, "of this software " * 40 + "licensed under CC BY-NC 4.0"]
    got = licence_notices(documents(rows)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [[], [], ["cc-by", "cc-by-nc"]]


def test_short_notices_in_other_words(documents):
    wordings = {
        "licensed under the Apache License 2.0": ["apache-2.0"],
        "Licensed under Apache License, Version 2.0": ["apache-2.0"],
        "licensed under the Apache License 1.1": [],
        "released under the terms of the MIT License": ["mit"],
        "distributed under the MIT License": ["mit"],
        "released under the terms of the lease": [],
        "released under the new license": [],
    }
    got = licence_notices(documents([f"This work is {x}, see below." for x in wordings])).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(wordings.values())
