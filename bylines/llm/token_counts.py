"""Exact token counts of byte-level BPE by rank-synchronous array merging.

All pre-tokens of a slice of texts lie in one flat array of symbols.  Each
round looks up the rank of every neighbouring pair, finds the lowest rank of
each sequence and applies that pair everywhere in its sequence at once; what
is left when no pair has a rank is the token count.
"""

from __future__ import annotations

import functools
import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.pretokens import PretokenMemo, read_bytes, vocabulary_path

#: Documents with more tokens than this do not fit one training sequence.
SEQUENCE_TOKENS = 512

_NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class MergeRanks:
    """The merges of a vocabulary file as sorted arrays, ready for whole-array lookup."""

    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        ids, merges = file["model"]["vocab"], file["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self._width = max(ids.values()) + 1
        self._byte_ids = np.array([ids[letter] for letter in byte_letters()], np.int64)
        keys = np.array([ids[a] * self._width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = order.astype(np.int64)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)[order]
        special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._memo = PretokenMemo(self.count_pretokens, sum)

    def count_pretokens(self, pieces: list[str]) -> list[int]:
        """Tokens of each pre-token (none empty), all merged together."""
        if not pieces:
            return []
        raw = [piece.encode() for piece in pieces]
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self._byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), counts)
        while len(symbols) > 1:
            keys = symbols[:-1] * self._width + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = (self._keys[at] == keys) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self._ranks[at], _NO_PAIR), _NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hit = (rank == lowest) & (lowest != _NO_PAIR)
            # In a run such as "aaaa" neighbouring hits overlap: every second one counts.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - run_start) % 2 == 1
            where = np.flatnonzero(hit)
            counts -= np.bincount(owner[where], minlength=len(counts))
            symbols[where] = self._merged[at[where]]
            keep = lowest != _NO_PAIR
            keep[where + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts.tolist()

    def count_texts(self, texts: Iterable[str]) -> Iterator[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        if self._special is None:
            yield from self._memo.totals(texts)
            return
        sizes: deque[int] = deque()

        def parts() -> Iterator[str]:
            for text in texts:
                split = self._special.split(text)
                sizes.append(len(split))
                yield from split

        counted = self._memo.totals(parts())
        for first in counted:
            size = sizes.popleft()
            yield first + sum(next(counted) for _ in range(size - 1)) + size - 1


@functools.lru_cache(maxsize=4)
def _merge_ranks(vocabulary: bytes) -> MergeRanks:
    return MergeRanks(vocabulary)


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of a text column under the vocabulary file at ``vocabulary``.

    The file is read once by the caller and travels with the function.  Null
    texts and empty texts have 0 tokens.
    """
    data = read_bytes(vocabulary)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_merge_ranks(data).count_texts(text.as_py() for text in texts),
                        pa.int64())

    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, tokens and whether a document overruns one training sequence.

    Repeated rows are counted each; null texts count as empty.
    """
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
