"""Alignment of two tokenizers over a corpus, counted with inverted pair bitmaps.

Both tokenizers cut the same bytes.  Where a token of each ends at one place,
the two are linked.  For every pair of linked tokens an index keeps compressed
bitmaps of the documents that link them: one of all such documents, and one for
each binary digit of the further links that a document has.  A corpus-wide
count is then a sum of population counts, whatever the number of links, and
the same postings return the counts to the documents.

Hardly any token reaches from the end of a word into the white space behind it.
Texts are therefore aligned word by word, each distinct word once in a task, and
cut only where no token of either vocabulary can lie.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.functions.names import WHITE_SPACE_CLASS
from bylines.llm.pretokens import RankEncoding, read_bytes, slices, vocabulary_path
from bylines.llm.tables import written
from bylines.llm.token_counts import byte_letters

#: Documents that one bitmap covers, as a power of two, and its bytes.
BITMAP_DOCUMENTS = 13
BITMAP_BYTES = 1 << BITMAP_DOCUMENTS - 3
#: Links that a task holds before it writes their bitmaps, and letters of words that it remembers.
LINKS_AT_ONCE = 2_000_000
MEMO_CHARS = 4_000_000

#: Fields of the sentencepiece format, which override earlier ones: message 3
#: (normaliser) of two bytes with its field 3 (put a space before a text) as 0.
_NO_SPACE_BEFORE = bytes([3 << 3 | 2, 2, 3 << 3, 0])

_SPACE = WHITE_SPACE_CLASS
_OTHER = _SPACE.replace("[", "[^")
_find_space_behind = re.compile(f"(?<={_OTHER}){_SPACE}").findall


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Words with the white space before them, cut where no piece lies across.

    Some pieces hold a word's end and a sign of white space behind it, such as
    a carriage return.  No cut is made before such signs.
    """
    joined = "".join({re.escape(sign) for piece in pieces for sign in _find_space_behind(piece)})
    on = f"(?:[{joined}]{_SPACE}*{_OTHER}*)*" if joined else ""
    return re.compile(f"{_SPACE}*{_OTHER}+{on}|{_SPACE}+")


def _token_bytes(vocabulary: bytes) -> list[bytes]:
    """The tokens of a byte-level vocabulary file by id, special ones left out.

    Ids must stand in the order of the merges, so that they serve as ranks.
    """
    file = json.loads(vocabulary)
    special = {token["id"] for token in file["added_tokens"]}
    ids = {token: i for token, i in file["model"]["vocab"].items() if i not in special}
    merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in file["model"]["merges"])
    merged = [ids[first + second] for first, second in merges]
    if sorted(ids.values()) != list(range(len(ids))) or merged != sorted(merged):
        raise ValueError("the ids of the vocabulary don't follow its merges")
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    return [bytes(map(byte_of.__getitem__, token)) for token in sorted(ids, key=ids.get)]


class _Lists:
    """Growing lists of numbers, read many at a time."""

    def __init__(self):
        self._values, self._starts = np.empty(0, np.int64), np.zeros(1, np.int64)

    def extend(self, lists: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        new = np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum())
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        self._values = np.append(self._values, new)

    def gather(self, which: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists ``which`` in a row, and the bounds of each owner's share of them."""
        sizes = self._starts[which + 1] - self._starts[which]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[which] - (ends - sizes), sizes) + np.arange(sizes.sum())
        return self._values[places], np.append(0, ends)[np.searchsorted(owner, np.arange(owners + 1))]


class Aligner:
    """Aligns a byte-level vocabulary (A) with a sentencepiece vocabulary (B)."""

    def __init__(self, vocabulary_a: bytes, vocabulary_b: bytes):
        tokens_a = _token_bytes(vocabulary_a)
        self._a = RankEncoding(tokens_a)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_b + _NO_SPACE_BEFORE)
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.encode()
                         for i, piece in enumerate(pieces)]
        self._find_words = word_pattern(pieces).findall
        self._lengths = tuple(np.array([len(token) for token in side]) for side in (tokens_a, self._bytes_b))
        # A token is spelled with the sign behind it: within a group, or at the end of its side.
        self._spelled = [f"{i}{sign}" for size, last in zip(map(len, self._lengths), "|;")
                         for i in range(size) for sign in (",", last)]
        self._forget()

    def _forget(self) -> None:
        self._known, self._chars = {}, 0
        self._tokens = [_Lists(), _Lists()]

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of new words; words that B doesn't spell byte by byte get the number -1."""
        a = [self._a.encode(word) for word in words]
        b = self._b.encode(words, num_threads=1)
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._chars += sum(map(len, words))
        for tokens, new in zip(self._tokens, (a, b)):
            tokens.extend(new)
        if b"".join(map(self._bytes_b.__getitem__, chain.from_iterable(b))) != "".join(words).encode():
            self._known.update((word, -1) for word, ids in zip(words, b)
                               if b"".join(map(self._bytes_b.__getitem__, ids)) != word.encode())

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both vocabularies, the ids of all texts in a row and where each text begins and ends."""
        split = [self._find_words(text) for text in texts]
        new = set().union(*split).difference(self._known)
        if self._chars + sum(map(len, new)) > MEMO_CHARS:
            self._forget()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        count = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, count.sum())
        text = np.repeat(np.arange(len(split)), count)
        exact = np.bincount(text[words < 0], minlength=len(split)) == 0
        words, text = words[exact[text]], text[exact[text]]
        return [tokens.gather(words, text, len(split)) for tokens in self._tokens]

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Tokens of A and of B, groups, their text and the links of each text, a space put before it.

        Null and empty texts, and texts that B doesn't spell exactly, have no tokens.
        """
        for part in slices(" " + text if text else "" for text in texts):
            (a, bounds_a), (b, bounds_b) = self._encode(part)
            ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b))]
            cuts = []
            for own, other in (ends, ends[::-1]):
                reached = np.zeros(int(own[-1]) + 1 if len(own) else 0, bool)
                reached[other] = True
                cuts.append(reached[own])
            last_a, last_b = map(np.flatnonzero, cuts)
            links = a[last_a] * len(self._bytes_b) + b[last_b]
            # In the spelling, the tokens of A in a group stand before those of B.
            group_a, group_b = (np.cumsum(cut) - cut for cut in cuts)
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a + cuts[0]
            order[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self._lengths[0]) + b) + cuts[1]
            spelled = [self._spelled[i] for i in order.tolist()]
            bounds = np.stack([bounds_a, bounds_b, np.searchsorted(last_a, bounds_a)], 1).tolist()
            for (a0, b0, g0), (a1, b1, g1) in pairwise(bounds):
                yield a1 - a0, b1 - b0, g1 - g0, "".join(spelled[a0 + b0:a1 + b1])[:-1], links[g0:g1]


@functools.lru_cache(maxsize=2)
def _aligner(vocabulary_a: bytes, vocabulary_b: bytes) -> Aligner:
    return Aligner(vocabulary_a, vocabulary_b)


def compress(places: np.ndarray) -> bytes:
    """A set of places below 8,192, sorted: as 16-bit numbers, or as a bitmap where that is shorter."""
    if 2 * len(places) < BITMAP_BYTES:
        return places.astype("<u2").tobytes()
    bits = np.zeros(1 << BITMAP_DOCUMENTS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def expand(packed: bytes) -> np.ndarray:
    """The places of a compressed set."""
    if len(packed) < BITMAP_BYTES:
        return np.frombuffer(packed, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def pair_bitmaps(pairs: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
    """For each plane of links: its number, the pairs, and the number and bitmap of their documents.

    Plane 0 holds all documents that link a pair.  Plane ``n`` from 1 on holds
    digit ``n - 1`` of the binary number of further links in a document.
    """
    held, times = np.unique(pairs << BITMAP_DOCUMENTS | places, return_counts=True)
    further = times - 1
    digits = range(int(further.max(initial=0)).bit_length())
    for plane, held in enumerate([held, *(held[(further >> digit & 1).astype(bool)] for digit in digits)]):
        pair, place = held >> BITMAP_DOCUMENTS, held & (1 << BITMAP_DOCUMENTS) - 1
        bounds = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
        yield (plane, pair[bounds[:-1]], np.diff(bounds),
               [compress(place[start:end]) for start, end in zip(bounds[:-1], bounds[1:])])


#: What one pass over the texts writes: rows of documents, and rows of the index.
_DOCUMENT = {"at": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
             "n_links": pa.int64(), "groups_sha256": pa.string(), "groups": pa.string()}
_POSTING = {"block": pa.int64(), "pair": pa.int64(), "plane": pa.int32(), "documents": pa.int64(), "bitmap": pa.binary()}
_ROWS = pa.schema(_DOCUMENT | _POSTING)
_ROWS_SQL = ("at long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "groups string, block long, pair long, plane int, documents long, bitmap binary")


def _rows(columns: dict) -> pa.RecordBatch:
    """A batch with the given columns and nulls in the others."""
    count = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns
                                       else pa.nulls(count, field.type) for field in _ROWS], schema=_ROWS)


def _index(vocabulary_a: bytes, vocabulary_b: bytes, keep_groups: bool):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aligns the documents of a task and writes the bitmaps of each block of them."""
        aligner = _aligner(vocabulary_a, vocabulary_b)
        links, places, held, block = [], [], 0, None

        def bitmaps() -> Iterator[pa.RecordBatch]:
            if held:
                for plane, pair, documents, packed in pair_bitmaps(np.concatenate(links), np.concatenate(places)):
                    yield _rows({"block": np.full(len(pair), block), "pair": pair,
                                 "plane": np.full(len(pair), plane, np.int32), "documents": documents, "bitmap": packed})

        for batch in batches:
            found = []
            texts = (text.as_py() for text in batch["text"])
            for at, doc_id, (n_a, n_b, n_groups, groups, linked) in zip(
                    batch["at"].to_pylist(), batch["doc_id"].to_pylist(), aligner.align(texts)):
                if at >> BITMAP_DOCUMENTS != block or held > LINKS_AT_ONCE:
                    yield from bitmaps()
                    links, places, held, block = [], [], 0, at >> BITMAP_DOCUMENTS
                links.append(linked)
                places.append(np.full(len(linked), at & (1 << BITMAP_DOCUMENTS) - 1))
                held += len(linked)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                found.append((at, doc_id, n_a, n_b, n_groups, len(linked), digest, groups if keep_groups else None))
            if found:
                yield _rows(dict(zip(_DOCUMENT, zip(*found))))
        yield from bitmaps()
    return index


def _return_scores(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a block: the summed counts of its links, and how many are the best of their B token."""
    count_sum, n_best = (np.zeros(1 << BITMAP_DOCUMENTS, np.int64) for _ in range(2))
    for batch in batches:
        places = [expand(packed.as_py()) for packed in batch["bitmap"]]
        links = np.left_shift(1, np.maximum(batch["plane"].to_numpy() - 1, 0), dtype=np.int64)
        sizes = batch["documents"].to_numpy()
        where = np.concatenate(places)
        np.add.at(count_sum, where, np.repeat(links * batch["count"].to_numpy(), sizes))
        np.add.at(n_best, where, np.repeat(links * batch["best"].to_numpy(zero_copy_only=False), sizes))
    linked = np.flatnonzero(count_sum)
    yield pa.RecordBatch.from_pydict({"at": (key[0].as_py() << BITMAP_DOCUMENTS) + linked,
                                      "n_best": n_best[linked], "count_sum": count_sum[linked]})


@dataclass(frozen=True)
class Alignment:
    """Two tokenizers aligned over a corpus: its documents and the inverted index of linked pairs."""

    documents: DataFrame
    postings: DataFrame
    size_b: int

    def pairs(self) -> DataFrame:
        """``a, b, documents, count, best``: where a pair of ids is linked, and how often.

        ``best`` pairs have the highest count of their B id, ties included.
        """
        links = F.expr("documents * shiftleft(1L, greatest(plane - 1, 0))")
        counted = self.postings.groupBy("pair").agg(
            F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"), F.sum(links).alias("count"))
        return counted.selectExpr(
            "pair", f"pair div {self.size_b} AS a", f"pair % {self.size_b} AS b", "documents", "count",
            f"count = max(count) OVER (PARTITION BY pair % {self.size_b}) AS best")

    def scores(self) -> DataFrame:
        """``documents`` with ``n_best`` and ``count_sum``, over the links of each document."""
        scored = (self.postings.join(self.pairs().select("pair", "count", "best"), "pair")
                  .select("block", "plane", "documents", "bitmap", "count", "best")
                  .groupBy("block").applyInArrow(_return_scores, "at long, n_best long, count_sum long"))
        return self.documents.join(scored, "at", "left").drop("at").fillna(0, ["n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, doc_id: str = "doc_id", text: str = "text",
                 keep_groups: bool = True) -> Alignment:
    """Align the vocabulary files A (byte-level BPE) and B (sentencepiece) over all texts.

    The documents have ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256,
    groups``.  Groups are the shortest runs of tokens that both vocabularies
    begin and end together, spelled ``a1,a2|b1;a3|b2,b3``.  A space stands
    before every text.  Null and empty texts, and those that B doesn't spell
    byte by byte, have no tokens.  Repeated rows count each; further columns
    of ``docs`` are ignored.
    """
    files = read_bytes(vocabulary_a), read_bytes(vocabulary_b)
    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text"))
    found = written(rows.mapInArrow(_index(*files, keep_groups), _ROWS_SQL), "token-alignment")
    return Alignment(found.where("at IS NOT NULL").select(*_DOCUMENT), found.where("pair IS NOT NULL").select(*_POSTING),
                     sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size())


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    alignment = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path("byte_bpe_50k.json"),
                             vocabulary_path("piece_bpe_32k.model"), keep_groups=False)
    return alignment.scores().select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
