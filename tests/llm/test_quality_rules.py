import random
import re
from collections import Counter

from roadlens.llm.quality_rules import quality_rules
from tests.llm.conftest import TEXT_ROWS

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated.update(range(i, i + 5))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(documents):
    rng = random.Random(2)
    parts = ["a", "b", "É|", "c#", "\n", "\t", "  ", "\x0b", "\n\n", "\x85", "long-word"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for i in range(120)]
    rows += [*TEXT_ROWS, rows[0], (900, "a b c d e " * 300)]
    got = quality_rules(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        m = r.measures
        counts = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
        assert counts == brute_force(r.text)
        assert r.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)
        assert not (r.kept and r.base_failed)
    assert quality_rules(documents([])).count() == 0


def test_rejects_junk_and_keeps_prose(documents):
    prose = "The road to the mill was long and it rained for most of the way, so we were late."
    junk = ["FREE MONEY!! CLICK HERE NOW!! BUY ONE AND GET TWO FOR THE PRICE!!", "x$$$ y%%% z### " * 5, "ab | cd | ef | " * 5]
    kept = [r.kept for r in quality_rules(documents([prose, *junk])).orderBy("doc_id").collect()]
    assert kept == [True, False, False, False]


def test_short_texts_need_no_stop_word(documents):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(50)]
    rows = [" ".join(words[:10]), " ".join(words[:49]), " ".join(words)]
    assert [r.kept for r in quality_rules(documents(rows)).orderBy("doc_id").collect()] == [True, True, False]
