"""Word shingles of texts as 64-bit hashes, and MinHash over them."""

from __future__ import annotations

import functools
import re
import sys

import numpy as np
import xxhash

#: Words in a shingle, and the Jaccard similarity from which texts are near copies.
SHINGLE_WORDS = 5
SIMILARITY = 0.8

_WORD = re.compile(r"\w+")
find_words, iterate_words = _WORD.findall, _WORD.finditer

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MEMO_SIZE = 100_000


class _WordHashes(dict):
    """Remembers the hash of each word; emptied when it has grown too large."""

    def __missing__(self, word: str) -> int:
        if len(self) > _MEMO_SIZE:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def fold(text: str) -> str:
    """Lower case with one character for each of ``text``, so that offsets stay."""
    return text.replace("İ", "i").lower()


@functools.cache
def _word_characters() -> np.ndarray:
    """Which code points belong to words."""
    found = np.zeros(sys.maxunicode + 1, bool)
    for run in iterate_words("".join(map(chr, range(sys.maxunicode + 1)))):
        found[slice(*run.span())] = True
    return found


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The first character of each word of a text, and the one behind its last."""
    inside = _word_characters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    changes = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return changes[::2], changes[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in order, whatever their case and punctuation."""
    words = find_words(fold(text or ""))
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each run of ``size`` words, in order; none if there are fewer words."""
    count = max(len(words) - size + 1, 0)
    value = np.zeros(count, np.uint64)
    for i in range(size):
        value = value * _ODD + words[i:i + count]
    return mix(value)


def text_shingles(text: str | None) -> np.ndarray:
    """The sorted set of a text's shingles.

    A text of fewer words than a shingle has one shingle of all its words, so
    that short texts can be copies too; a text without words has none.
    """
    words = word_hashes(text)
    return np.unique(shingle_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` hash functions, the same everywhere."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * _ODD)
    return seeds[:count] | np.uint64(1), seeds[count:]


def minhash(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of each hash function over a non-empty set of shingles."""
    factors, offsets = functions
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        values = part[None, :] * factors[:, None] + offsets[:, None]
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(1), out=least)
    return least
