"""Byte-level BPE encoding and decoding through a serialised sentencepiece model.

The model is written straight from a rank file: every token's bytes become
printable letters, its score is its negative rank, and normalisation is the
identity.  Sentencepiece then merges exactly as the ranks say.  Texts are
split into pre-tokens first and each distinct pre-token is encoded once;
decoding maps ids back to their bytes.

Token ids travel as packed little-endian unsigned 32-bit integers, the form
in which training shards store them.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.pretokens import PretokenMemo, read_bytes, vocabulary_path
from bylines.llm.token_counts import byte_letters

#: Values of the model format: piece type "unknown", model type "BPE".
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def read_ranks(vocabulary: bytes) -> list[bytes]:
    """The tokens of a rank file in order of rank."""
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model in which token ``i`` has id ``i`` and score ``-i``."""
    letters = byte_letters()
    pieces = [_message(1, _message(1, "".join(letters[b] for b in token).encode())
                       + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
              for rank, token in enumerate(tokens)]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, _UNKNOWN_PIECE))
    trainer = _message(2, _number(3, _BPE_MODEL) + _number(4, len(tokens) + 1)
                       + _number(40, len(tokens)))
    as_is = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + unknown + trainer + _message(3, as_is)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, vocabulary: bytes):
        tokens = read_ranks(vocabulary)
        self._ids = {token: i for i, token in enumerate(tokens)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self._letters = dict(enumerate(byte_letters()))
        self._memo = PretokenMemo(self._encode_pretokens, b"".join)
        self._tokens = tokens

    def _encode_pretokens(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each pre-token; one that is a token itself needs no merging."""
        raw = [piece.encode() for piece in pieces]
        out = [self._ids.get(piece) for piece in raw]
        rest = [i for i, known in enumerate(out) if known is None]
        spelled = [raw[i].decode("latin-1").translate(self._letters) for i in rest]
        merged = self._model.encode(spelled, num_threads=1) if rest else []
        packed = [b"" if i is None else struct.pack("<I", i) for i in out]
        for i, ids in zip(rest, merged, strict=True):
            packed[i] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        return self._memo.totals(texts)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@functools.lru_cache(maxsize=4)
def _byte_bpe(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


def encode(text: Column | str, vocabulary: str) -> Column:
    """Packed token ids (binary) of a text column; null texts encode as empty."""
    data = read_bytes(vocabulary)

    @F.arrow_udf(T.BinaryType())
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(_byte_bpe(data).encode(text.as_py() for text in texts), pa.binary())

    # Not repeatable in the optimiser's eyes, so that readers of the ids do not encode again.
    once = encode_texts.asNondeterministic()
    return once(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The bytes that packed token ids stand for; null ids give null."""
    data = read_bytes(vocabulary)

    @F.arrow_udf(T.BinaryType())
    def decode_ids(packed: pa.Array) -> pa.Array:
        bpe = _byte_bpe(data)
        return pa.array((bpe.decode(ids.as_py()) if ids.is_valid else None for ids in packed), pa.binary())

    return decode_ids(ids)


def encode_and_decode(text: Column | str, vocabulary: str) -> Column:
    """Struct of ``ids`` and the bytes they decode to, ``decoded``, made in one pass."""
    data = read_bytes(vocabulary)

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        bpe = _byte_bpe(data)
        ids = list(bpe.encode(text.as_py() for text in texts))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
            names=["ids", "decoded"])

    once = round_trip.asNondeterministic()
    return once(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    both = docs.select("doc_id", encode_and_decode("text", vocabulary).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
