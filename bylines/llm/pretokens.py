"""Splitting texts into pre-tokens, totals over them, and token ids by merge ranks."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import regex
import tiktoken

#: The split pattern of the byte-level vocabularies: contractions, runs of
#: letters, digits or other signs with one space before them, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

#: White space as the Unicode property has it: unlike ``\s`` of this module it
#: leaves out the separators U+001C to U+001F, as the tokenizer libraries do.
_SPACE = r"\p{White_Space}"
find_pretokens = regex.compile(
    PATTERN.replace(r"[^\s", "[^" + _SPACE).replace(r"\S", r"\P{White_Space}")
    .replace(r"\s", _SPACE)).findall

#: Characters of text split at a time, and pre-tokens remembered per worker.
SLICE_CHARS = 1_000_000
MEMO_SIZE = 200_000
#: Texts from this length on are split here: the encoder fails on very long runs of white space.
LONG_TEXT = 100_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def slices(texts: Iterable[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Lists of whole texts with about ``most`` characters each."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= most:
            yield part
            part, chars = [], 0
    if part:
        yield part


class PretokenMemo:
    """Totals over the pre-tokens of texts, with each distinct pre-token worked out once.

    ``compute`` gives the values of a list of pre-tokens, ``combine`` adds up
    the values of one text.  The memory is emptied when it holds more than
    ``size`` pre-tokens, so a worker's memory stays bounded whatever the
    vocabulary of the corpus.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable],
                 combine: Callable[[Iterable], object], size: int = MEMO_SIZE):
        self._compute, self._combine, self._size, self._known = compute, combine, size, {}

    def totals(self, texts: Iterable[str]) -> Iterator:
        """The combined value of each text, in order."""
        for part in slices(texts):
            split = [find_pretokens(text) for text in part]
            new = list(set().union(*split).difference(self._known))
            self._known.update(zip(new, self._compute(new), strict=True))
            for pieces in split:
                yield self._combine(map(self._known.__getitem__, pieces))
            if len(self._known) > self._size:
                self._known.clear()


class RankEncoding:
    """Token ids of texts of any length, by the ranks that the order of ``tokens`` gives."""

    def __init__(self, tokens: Iterable[bytes]):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encode = self._encoder(PATTERN)

    def _encoder(self, pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}).encode_ordinary

    @functools.cached_property
    def _encode_pretoken(self) -> Callable[[str], list[int]]:
        return self._encoder("(?s).+")

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self._encode(text)
        return list(chain.from_iterable(map(self._encode_pretoken, find_pretokens(text))))
