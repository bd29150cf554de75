"""Words of many texts as arrays of 64-bit hashes.

Tasks that compare texts word by word never need the words themselves, only
whether two are equal.  The functions here find and hash the words of whole
batches of texts with numpy, in blocks, so that memory stays bounded by the
number of words and not by temporary arrays per byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes that end a word.  White space: blank, tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character other than digits and lower-case letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_BLOCK = 1 << 18
#: Longer words are hashed with a cryptographic hash: the polynomial below is
#: only safe for short ones.
_LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C13
_U64 = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _block_words(block: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(block) + 2, np.int8)
    inside[1:-1] = ~ends_word[block]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((block + np.uint64(1)) * _UP[: len(block)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * _DOWN[starts])
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        hashes[i] = _long_hash(block[starts[i] : ends[i]].tobytes())
    return starts, hashes


def words(data: bytes, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(raw):
        end = min(at + _BLOCK, len(raw))
        if end < len(raw):
            cuts = np.flatnonzero(ends_word[raw[at:end]])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
            else:  # one word fills the block
                while end < len(raw) and not (found := ends_word[raw[end : end + _BLOCK]]).any():
                    end += _BLOCK
                end = end + int(found.argmax()) if end < len(raw) else len(raw)
                starts.append(np.array([at]))
                hashes.append(np.array([_long_hash(data[at:end])], np.uint64))
                at = end
                continue
        s, h = _block_words(raw[at:end], ends_word)
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def hashed_texts(
    texts: Iterable[str | None], ends_word: np.ndarray, chunk: int = 1 << 20
) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; ASCII capitals count as lower
    case, and None as an empty text."""

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = words(b" ".join(held), ends_word)
        bounds = np.cumsum([0, *(len(x) + 1 for x in held)])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield hashes[a:b]

    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        held.append(data)
        size += len(data)
        if size >= chunk:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for every ``k`` consecutive words; fewer words, but not none,
    count as one shingle."""
    n = len(hashes)
    k = min(k, n)
    if not n:
        return hashes
    out = hashes[: n - k + 1].copy()
    for i in range(1, k):
        out = out * np.uint64(_BASE) + hashes[i : n - k + 1 + i]
    return mixed(out + np.uint64(k))
