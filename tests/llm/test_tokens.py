"""Token ids and counts equal those of the tokenizer libraries."""

import base64
import os
import random
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer

from bylines.llm.byte_bpe import decode, encode, read_ranks
from bylines.llm.pretokens import LONG_TEXT, PATTERN, RankEncoding, read_bytes, vocabulary_path
from bylines.llm.token_counts import token_count
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    noise = ["".join(pick.choice("ab 1'st\n\t.é漢 \x1c\x1f\x85") for _ in range(60)) for _ in range(200)]
    return [*ODD_TEXTS, "a<|endoftext|>b<|endoftext|>", "aaaa aaaaa don't we'll", prose(1, 300), prose(1, 300), *noise]


def test_counts_equal_the_library(spark, texts):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = documents(spark, texts).select("doc_id", token_count("text", path).alias("n")).collect()
    assert {row["doc_id"]: row["n"] for row in rows} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = documents(spark, texts).select("doc_id", encode("text", path).alias("ids"))
    for row in encoded.withColumn("bytes", decode("ids", path)).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert bytes(row["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row["bytes"]) == text.encode()


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        read_ranks(b"YQ== 0\nYg== 2\n")


def test_an_empty_table_has_no_counts(spark):
    path = vocabulary_path("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    assert documents(spark, []).select(token_count("text", path)).count() == 0


def test_long_texts_have_the_ids_of_short_ones():
    data = read_bytes(vocabulary_path("byte_bpe_50k.tiktoken"))
    encoding = RankEncoding(read_ranks(data))
    for text in (f"a{' ' * 1_000_000}b", "\n" * 1_000_000):
        assert len(encoding.encode(text)) > 1_000
    text = "".join(f"{one or ''} \x1c it's 2024\n\n  - 漢字 " for one in ODD_TEXTS)
    assert len(text) > LONG_TEXT
    assert encoding.encode(text) == encoding._encode(text)
