"""Aligned tokenizers against the libraries and a count over plain lists."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bylines.llm.pretokens import vocabulary_path
from bylines.llm.token_alignment import align_tokens, compress, expand, pair_bitmaps
from bylines.llm.token_counts import byte_letters
from tests.llm.rows import ODD_TEXTS, documents, prose

A, B = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
TEXTS = [*ODD_TEXTS, prose(1, 200), prose(1, 200), "a line;\r\n next  line\r", "  two  spaces ", "▁", "<s> </s> <|endoftext|>",
         "tab\tend　wide", "the the the the the the the the the", "don't stop at 12345678 or naïve café"]


def expected(texts):
    """Groups and links of each text, from whole texts and end offsets alone."""
    library_a, library_b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    library_a.encode_special_tokens = True
    byte_of = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        a = library_a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = library_b.encode(text) if text else []
        spelled = [[b"".join(map(byte_of.__getitem__, library_a.id_to_token(i))) for i in a],
                   [bytes([int(library_b.id_to_piece(i)[3:5], 16)]) if library_b.is_byte(i)
                    else library_b.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in spelled):
            found.append((0, 0, "", []))
            continue
        ends = [dict(zip(np.cumsum(list(map(len, side))).tolist(), ids)) for side, ids in zip(spelled, (a, b))]
        groups, links, start = [], [], 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for end, i in side.items() if start < end <= cut) for side in ends))
            links.append((ends[0][cut], ends[1][cut]))
            start = cut
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_groups_links_and_scores_equal_a_plain_count(spark):
    want = expected(TEXTS)
    counts = Counter(link for *_, links in want for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    alignment = align_tokens(documents(spark, TEXTS), A, B)
    rows = {row["doc_id"]: row for row in alignment.scores().collect()}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        row = rows[i]
        assert (row["n_a"], row["n_b"], row["groups"]) == (n_a, n_b, groups), TEXTS[i]
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row["n_groups"] == row["n_links"] == len(links)
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in links)
    pairs = {(row["a"], row["b"]): (row["documents"], row["count"]) for row in alignment.pairs().collect()}
    assert pairs == {link: (sum(link in links for *_, links in want), n) for link, n in counts.items()}


def test_bitmaps_keep_every_document_and_multiplicity():
    for places in ([], [0], [8191], list(range(0, 8192, 3)), list(range(511)), list(range(512))):
        assert expand(compress(np.array(places, np.int64))).tolist() == places
    pick = np.random.default_rng(3)
    pairs, places = pick.integers(0, 5, 3000), pick.integers(0, 40, 3000)
    links = Counter()
    for plane, pair, documents_, packed in pair_bitmaps(pairs, places):
        for p, n, bits in zip(pair.tolist(), documents_.tolist(), packed):
            assert len(expand(bits)) == n
            links.update({(p, place): 1 << max(plane - 1, 0) for place in expand(bits).tolist()})
    assert links == Counter(zip(pairs.tolist(), places.tolist()))


@pytest.mark.parametrize("name", ["at", "block", "pair", "bitmap", "n_links"])
def test_other_columns_do_not_matter(spark, name):
    docs = documents(spark, ["one two", None]).withColumnRenamed("source", name)
    assert sorted(row["n_a"] for row in align_tokens(docs, A, B).scores().collect()) == [0, 2]


def test_an_empty_table_has_no_pairs(spark):
    alignment = align_tokens(documents(spark, []), A, B)
    assert alignment.scores().count() == alignment.pairs().count() == 0
