"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks.  Each is described by the hashed names on its
tag path, the hashed words of all its text and a few measures of it.  A
bidirectional LSTM reads the sequence both ways, so that the label of every block depends on the
whole page.  It runs in numpy on batches of pages of like length.

The model is trained on composed pages: known page parts in many layouts, filled
with words of a bounded sample of the real pages, so the labels are known and no
page needs marking by hand.

Defined cases: a NULL or empty page has empty text; repeated pages give repeated
rows; without any page with text, nothing is extracted; a column named ``text``
is replaced, and others stay.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.llm.page_blocks import Block, blocks

PATH_SLOTS, WORD_SLOTS, MEASURES = 512, 32, 4
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES
HIDDEN = 16
_PAGES_AT_ONCE = 128

#: Page parts as element names with the words of their classes.
MAIN_PARTS = (
    "article", "main", "div content", "div main content", "div article body", "section post", "div entry content",
    "div post body", "div story", "article post", "main article", "div text", "td content",
)
OTHER_PARTS = (
    "nav", "header", "footer", "aside", "form", "menu", "div ad", "div ads", "div advert", "div advertisement",
    "div sponsored", "div promo", "div banner", "div sidebar", "div side bar", "div menu", "div nav", "div navigation",
    "ul menu", "div breadcrumb", "div cookie notice", "div cookie banner", "div notice", "div consent", "div alert",
    "div popup", "div modal", "div newsletter", "div subscribe", "div share", "div social", "div related", "div tags",
    "div comments", "section comments", "ol comment list", "div comment", "div comment reply", "div header",
    "div footer", "div site footer", "div copyright", "div widget", "div search", "div login", "div pagination",
    "aside comments", "section related",
)
MAIN_LEAVES = ("h1", "h2", "h3", "p", "p", "p", "p", "p", "ul/li", "ol/li", "blockquote/p", "pre", "table/tr/td", "figure/figcaption", "dl/dd", "div", "")
OTHER_LEAVES = ("p", "p", "div", "ul/li", "ul/li", "h2", "h3", "h4", "", "", "ol/li", "button")
WRAPPERS = ("", "", "div container", "div wrapper", "div page", "div row/div col")


@lru_cache(maxsize=4096)
def _path_slots(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Slots of all names on the path, and of the innermost element alone."""
    names = {f"{name}" for element in path for name in element}
    leaf = f"leaf {path[-1][0]}" if path else "leaf"
    return np.array(sorted({crc32(x.encode()) % PATH_SLOTS for x in (*names, leaf)}))


@lru_cache(maxsize=65536)
def _word_slot(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % WORD_SLOTS


def described(page: Sequence[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(rows, page, strict=True):
        row[_path_slots(block.path)] = 1
        slots = [_word_slot(word) for word in block.text.lower().split()]
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(slots, minlength=WORD_SLOTS) / len(slots)
        n = len(block.text)
        row[-MEASURES:] = np.log1p(n) / 8, min(1, block.linked / n), block.text[-1] in ".!?", min(1, len(block.path) / 16)
    return rows


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, (place, page, input), and where a block stands."""
    longest = max(map(len, pages))
    rows = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    there = np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        rows[: len(page), i], there[: len(page), i] = page, 1
    return rows, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs, one for each direction, and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.1, (2 * HIDDEN, 1)), "bias": np.zeros(1)}
        for way in "fb":
            self.weights[f"{way}x"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            self.weights[f"{way}h"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))
            self.weights[f"{way}b"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, rows: np.ndarray, there: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states in one direction; padding leaves the state as it is."""
        w = self.weights
        from_input = rows @ w[f"{way}x"] + w[f"{way}b"]
        out = np.zeros((*rows.shape[:2], HIDDEN), np.float32)
        h = c = np.zeros((rows.shape[1], HIDDEN), np.float32)
        for t in range(len(rows)) if way == "f" else range(len(rows) - 1, -1, -1):
            gates = from_input[t] + h @ w[f"{way}h"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            squashed = np.tanh(new)
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, squashed))
            c = np.where(there[t], new, c)
            h = np.where(there[t], o * squashed, h)
            out[t] = h
        return out

    def chances(self, rows: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Chance that each block belongs to the main text."""
        states = np.concatenate([self._read(way, rows, there) for way in "fb"], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, rows: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by going back through both readings."""
        w, traces = self.weights, {"f": [], "b": []}
        states = np.concatenate([self._read(way, rows, there, traces[way]) for way in "fb"], axis=2)
        error = (_sigmoid(states @ w["out"] + w["bias"]) - labels[..., None]) * there / there.sum()
        grads = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum((0, 1))}
        to_states = np.split(error @ w["out"].T, 2, axis=2)
        for way, from_above in zip("fb", to_states, strict=True):
            to_gates = np.zeros((*rows.shape[:2], 4 * HIDDEN), np.float32)
            recurrent = np.zeros_like(w[f"{way}h"])
            dh = dc = np.zeros((rows.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed in reversed(traces[way]):
                total = dh + from_above[t]
                here = total * there[t]
                cell = dc * there[t] + here * o * (1 - squashed**2)
                step = np.concatenate(
                    [cell * g * i * (1 - i), cell * c * f * (1 - f), here * squashed * o * (1 - o), cell * i * (1 - g**2)], 1
                )
                to_gates[t] = step
                recurrent += h.T @ step
                dh = step @ w[f"{way}h"].T + total * (1 - there[t])
                dc = cell * f + dc * (1 - there[t])
            grads[f"{way}x"] = np.einsum("tbi,tbg->ig", rows, to_gates, optimize=True)
            grads[f"{way}h"], grads[f"{way}b"] = recurrent, to_gates.sum((0, 1))
        return grads


def composed_page(rng: random.Random, words: Sequence[str]) -> tuple[list[Block], list[int]]:
    """A page of known parts in a random layout, and its labels."""

    def elements(spec: str) -> list[tuple[str, ...]]:
        return [tuple(x.split()) for x in spec.split("/") if x]

    def said(least: int, most: int) -> str:
        return " ".join(rng.choice(words) for _ in range(rng.randint(least, most)))

    page, labels = [], []

    def add(path: list, label: int, least: int, most: int, linked: bool = False) -> None:
        text = said(least, most) + ("." if rng.random() < 0.7 else "")
        page.append(Block(tuple(path), text, len(text) * linked))
        labels.append(label)

    def other(base: list) -> None:
        part, leaf = base + elements(rng.choice(OTHER_PARTS)), elements(rng.choice(OTHER_LEAVES))
        links = rng.random() < 0.4
        for _ in range(rng.choice((1, 1, 1, 2, 6))):
            add(part + leaf, 0, 1, 3 if links else 40, links)

    root = [("html",)]
    add([*root, ("head",), ("title",)], 0, 2, 12)
    body = root + [("body",)] + elements(rng.choice(WRAPPERS))
    for _ in range(rng.randrange(5)):
        other(body)
    main = body + elements(rng.choice(("article", rng.choice(MAIN_PARTS))))
    if rng.random() < 0.8:
        add(main + elements(rng.choice(("h1", "h1", "header/h1"))), 1, 1, 14)
    for _ in range(rng.choice((0, 1, 2, 4, 8, 16))):
        add(main + elements(rng.choice(MAIN_LEAVES)), 1, 1, 60)
        if rng.random() < 0.12:
            other(main)
    for _ in range(rng.randrange(5)):
        other(body)
    return page, labels


def train(words: Sequence[str], pages: int = 1500, rounds: int = 6, seed: int = 1) -> BlockLabeller:
    """Fit a labeller to composed pages with Adam."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    made = sorted((composed_page(rng, words) for _ in range(pages)), key=lambda x: len(x[0]))
    batches = []
    for at in range(0, pages, 32):
        part = made[at : at + 32]
        rows, there = _padded([described(page) for page, _ in part])
        labels, _ = _padded([np.array(x, np.float32)[:, None] for _, x in part])
        batches.append((rows, there, labels[..., 0]))
    first, second, step = {}, {}, 0
    for _ in range(rounds):
        rng.shuffle(batches)
        for batch in batches:
            step += 1
            for k, g in model.gradients(*batch).items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                model.weights[k] = (model.weights[k] - 0.01 * move).astype(np.float32)
    return model


def main_texts(pages: Sequence[str | None], model: BlockLabeller) -> Iterator[str]:
    """The main text of each page, in order: its blocks, one to a line."""
    cut = [blocks(html) for html in pages]
    texts = [""] * len(cut)
    by_length = sorted((i for i, page in enumerate(cut) if page), key=lambda i: len(cut[i]))
    for at in range(0, len(by_length), _PAGES_AT_ONCE):
        part = by_length[at : at + _PAGES_AT_ONCE]
        chances = model.chances(*_padded([described(cut[i]) for i in part]))
        for column, i in enumerate(part):
            texts[i] = "\n".join(b.text for b, chance in zip(cut[i], chances[:, column], strict=False) if chance >= 0.5)
    return iter(texts)


def page_texts(pages: DataFrame, html: str = "html", sample: int = 200) -> DataFrame:
    """``pages`` with their main ``text``.  Words for the training pages come
    from ``sample`` pages, those with the least hashes."""
    shown = pages.where(F.length(html) > 0).select(F.col(html).alias("html"))
    hashed = shown.select("html", F.xxhash64("html").alias("order"))
    # The hashes first: only the chosen pages travel.
    least = [r.order for r in hashed.select("order").distinct().orderBy("order").limit(sample).collect()]
    chosen = hashed.where(F.col("order").isin(least)).groupBy("order").agg(F.min("html").alias("html")).orderBy("order").collect()
    words = [w for row in chosen for block in blocks(row.html) for w in block.text.split()]
    if not words:
        return pages.withColumn("text", F.lit(""))
    model = pages.sparkSession.sparkContext.broadcast(train(words))

    @F.pandas_udf(StringType())
    def text(values: pd.Series) -> pd.Series:
        out: list[str] = []
        for at in range(0, len(values), 1024):
            out += main_texts(values.iloc[at : at + 1024].tolist(), model.value)
        return pd.Series(out, dtype=object)

    return pages.withColumn("text", text(F.col(html)))
