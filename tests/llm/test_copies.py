"""Near copies, shared passages, benchmark items, components and shards against brute force."""

import random

import numpy as np
import pytest

from bylines.llm import near_copies
from bylines.llm.components import connected_components
from bylines.llm.decontamination import drop_contaminated, find_items
from bylines.llm.near_copies import (TREES, estimated_recall, first_meetings, forest_labels, keep_one_of_each_group,
                                     near_copy_groups, shortest_prefix)
from bylines.llm.pretokens import read_bytes, vocabulary_path
from bylines.llm.repeated_passages import _merged, paragraph_bands, repeated_passages, similar_passages
from bylines.llm.sharding import _encoding, assign_shards
from bylines.llm.shingles import shingle_hashes, word_hashes
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def edited(text, seed, edits):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [1_000, 5])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block_texts)
    texts = [edited(prose(g, 120), 10 * g + i, i % 4) for g in range(6) for i in range(12)] + [prose(50 + i, 90) for i in range(20)]
    got = {row["doc_id"]: row for row in near_copy_groups(documents(spark, texts)).collect()}
    sets = [shingles(text) for text in texts]
    linked = {i: {j for j in range(len(sets)) if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
              for i in range(len(sets))}
    assert {i: row["n_links"] for i, row in got.items()} == {i: len(others) for i, others in linked.items()}
    assert all(got[i]["group_id"] == got[j]["group_id"] for i, others in linked.items() for j in others)
    for i, row in got.items():
        assert row["group_id"] == i or linked[i]


def test_one_of_each_group_stays(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, text.upper(), edited(text, 3, 1), prose(2, 100), *ODD_TEXTS], [(None, text, None, None, None)])
    kept = [row["doc_id"] for row in keep_one_of_each_group(docs).collect()]
    assert {0, 3, None} <= set(kept) and not {1, 2} & set(kept)
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    text = prose(1, 100)
    again = [(i, text if i < 4 else prose(i, 90), "en", "s0", 1) for i in (0, 0, 1, 5, 5)]
    texts = [text, edited(text, 3, 1), prose(2, 100), *(prose(10 + i, 70) for i in range(2)), prose(5, 90)]
    docs = documents(spark, texts, [*again, (0, edited(text, 4, 1), "en", "s0", 1), (None, text, "en", "s0", 1)])
    for name in ("text_key", "stays", "group_id", "n"):
        docs = docs.withColumn(name, docs["source"])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if row["doc_id"] is None else row["doc_id"] for row in kept.collect()) == [-1, 0, 2, 3, 4, 5]


def test_prefixes_shorten_until_the_recall_is_reached():
    assert shortest_prefix(recall=0.5) > shortest_prefix(recall=0.999) >= 1
    assert shortest_prefix(similarity=0.95) > shortest_prefix(similarity=0.8)
    alike, unlike = np.zeros(101), np.zeros(101)
    alike[98], unlike[80] = 500, 500
    assert estimated_recall(alike, 8) > 0.9999 > 0.99 > estimated_recall(unlike, 8)
    assert estimated_recall(unlike, 6) > estimated_recall(unlike, 7) > estimated_recall(unlike, 8)
    assert estimated_recall(np.zeros(101), 8) == 0


def test_labels_begin_alike_as_often_as_texts_are_similar():
    pick = np.random.default_rng(3)
    for common, own, similarity in ((160, 20, 0.8), (120, 60, 0.5)):
        alike = []
        for _ in range(400):
            hashes = pick.integers(0, 2**63, common + 2 * own, dtype=np.uint64)
            one, other = (forest_labels(part) >> np.uint64(56) for part in (hashes[:-own], np.delete(hashes, slice(own))))
            alike.append(one == other)
        assert abs(np.mean(alike) - similarity) < 0.02


def test_every_pair_that_meets_is_compared_once():
    pick = np.random.default_rng(1)
    labels = pick.integers(0, 3, (40, TREES, 8)).astype(np.uint8).view(">u8").astype(np.uint64)[:, :, 0]
    times = np.zeros((40, 40), int)
    for length in (8, 7, 6, 5, 4):
        prefixes = labels >> np.uint64(8 * (8 - length))
        for tree in range(TREES):
            meet = prefixes[:, tree][:, None] == prefixes[:, tree][None, :]
            times += meet & first_meetings(labels, labels, tree, length)
    met = ((labels >> np.uint64(32))[:, None] == (labels >> np.uint64(32))[None, :]).any(2)
    np.fill_diagonal(times, 1)
    assert (times == met).all() and 40 < met.sum() < 1600


def test_components_equal_union_find(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 330)] + [(7, 7)]
    root = {node: node for edge in edges for node in edge}
    for _ in range(200):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == root


def test_shared_passages_are_found_wherever_they_stand(spark):
    passage = prose(9, 55)
    texts = [f"{prose(i, 40 + i)} {passage} {prose(100 + i, 33)}" for i in range(5)] + [prose(200 + i, 90) for i in range(5)]
    rows = repeated_passages(documents(spark, [*texts, *ODD_TEXTS])).collect()
    assert {row["doc_id"] for row in rows} == set(range(5))
    assert {row["doc_id"] for row in rows if not row["removed"]} == {0}
    for row in rows:
        assert texts[row["doc_id"]][row["start"]:row["end"]] in passage


def test_near_copies_of_repeated_passages_are_linked(spark):
    """Each family has two variants of one paragraph, of which one or both stand in several documents."""
    texts = []
    for family in range(20):
        one = prose(300 + family, 30)
        other = one.rsplit(" ", 1)[0] + " other"
        texts += [one, one, other, other if family % 2 else prose(400 + family, 30)]
    rows = {row["doc_id"]: row["kept_in"] for row in repeated_passages(documents(spark, texts)).collect()}
    assert rows == {i: i - i % 4 for i in range(80) if i % 4 < 3 or i // 4 % 2}


def test_edited_copies_of_short_passages_are_found(spark):
    """One word in the middle of each shared passage differs, which leaves it at least 0.8 similar."""
    lengths = [50, 55, 60, 70, 85, 100] * 10
    texts = []
    for i, length in enumerate(lengths):
        words = prose(1000 + i, length).split()
        other = [*words[:length // 2], "changed", *words[length // 2 + 1:]]
        texts += [f"{prose(2000 + 4 * i + k, 70)} before{k} {' '.join(own)} after{k} {prose(2002 + 4 * i + k, 70)}"
                  for k, own in enumerate((words, other))]
    rows = [row for row in repeated_passages(documents(spark, texts)).collect() if row["removed"]]
    found = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(found) and set(found) == set(range(1, 2 * len(lengths), 2))
    for i, row in found.items():
        assert row["kept_in"] == i - 1
        assert len(texts[i][row["start"]:row["end"]].split()) == lengths[i // 2]


def test_repeated_passages_equal_brute_force(spark):
    """Documents are made of a few parts of 10 to 60 words that others may hold too."""
    pick = random.Random(8)
    parts = [prose(3000 + i, 10 + i) for i in range(51)]
    texts = [" ".join([prose(4000 + i, 20), *pick.sample(parts, 2), prose(5000 + i, 20)]) for i in range(80)]
    runs = {}
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(len(words) - 24):
            runs.setdefault(tuple(words[k:k + 25]), set()).add(i)
    shared = {i for holders in runs.values() if len(holders) > 1 for i in holders}
    assert {row["doc_id"] for row in repeated_passages(documents(spark, texts)).collect()} == shared


def test_passages_are_found_whose_parts_stand_in_earlier_documents(spark):
    """Each earlier document has 24 words of the passage, too few to be reported by themselves."""
    passage = prose(60, 60)
    words = passage.split()
    texts = [f"{prose(6100 + i, 60)} {' '.join(words[i:i + 24])} {prose(6200 + i, 60)}" for i in range(37)]
    texts += [f"{prose(6300 + i, 50)} {passage} {prose(6400 + i, 50)}" for i in range(3)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {(row["doc_id"], row["kept_in"]) for row in rows} == {(37, 37), (38, 37), (39, 37)}
    assert all(texts[row["doc_id"]][row["start"]:row["end"]] == passage for row in rows)


def test_passages_with_one_word_more_have_a_common_band():
    """22 words on either side of the new word keep a passage 0.8 similar."""
    pick = np.random.default_rng(5)
    for _ in range(5_000):
        words = pick.integers(0, 2**63, 244, dtype=np.uint64)
        one, other = (np.concatenate([words[a:a + 50], words[200:222], new, words[222:], words[a + 50:a + 100]])
                      for a, new in ((0, words[:0]), (100, words[:1])))
        assert np.isin(paragraph_bands(one)[0], paragraph_bands(other)[0]).any()


def test_passages_whose_phrases_also_stand_before_them_are_found(spark):
    passage = prose(80, 30)
    phrase = " ".join(passage.split()[12:18])
    texts = [f"{prose(81, 40)} {phrase} {prose(82, 5)} {passage} {prose(83, 40)}", f"{prose(84, 40)} {passage} {prose(85, 40)}"]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {texts[row["doc_id"]][row["start"]:row["end"]] for row in rows} == {passage} and len(rows) == 2


def test_repeated_words_match_only_as_many():
    zeros, few, many = (shingle_hashes(word_hashes(f"{prose(1, 9)} {'0 ' * n} {prose(2, 9)}")) for n in (60, 8, 30))
    own = zeros[9:-9]
    assert not list(similar_passages(own, few))
    assert [(a, b, d - c >= 25) for a, b, c, d in similar_passages(own, many)] == [(0, len(own) + 4, True)]


def test_overlapping_passages_of_a_text_are_merged_without_its_copies(spark):
    spans = [(1, 0, 50, 7), (1, 10, 60, 7), (1, 61, 90, 7), (1, 10, 60, 8), (2, 40, 70, 7)]
    merged = _merged(spark.createDataFrame(spans, "text_key long, start int, end int, kept_in long"))
    assert sorted(tuple(row) for row in merged.select("text_key", "start", "end", "kept_in").collect()) == [
        (1, 0, 60, 7), (1, 10, 60, 8), (1, 61, 90, 7), (2, 40, 70, 7)]


def test_passages_of_unusual_tables(spark):
    text = prose(7, 60)
    docs = documents(spark, [text, text, text], [(1, text, None, None, None), (None, text, None, None, None)])
    for name in ("text_key", "home", "part", "own", "node", "band"):
        docs = docs.withColumn(name, docs["source"])
    rows = sorted(repeated_passages(docs).collect())
    assert [tuple(row) for row in rows] == [(i, 0, len(text), 0, i > 0) for i in range(3)]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_items_are_found_inside_long_documents(spark):
    items = [prose(i, n) for i, n in enumerate((5, 9, 14, 40, 59, 130))]
    docs = [f"{prose(50 + i, 700)} {item.title()}, {prose(70 + i, 900)}" for i, item in enumerate(items)]
    docs += [prose(99, 500), f"{prose(98, 50)} {' '.join(items[3].split()[:20])} {prose(97, 50)}", *ODD_TEXTS]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    found = find_items(documents(spark, docs), benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(i, i) for i in range(6)}
    kept = {row["doc_id"] for row in drop_contaminated(documents(spark, docs), benchmark).collect()}
    assert kept == set(range(6, len(docs)))
    assert find_items(documents(spark, docs), benchmark.limit(0)).count() == 0


def test_shards_balance_bytes_and_number_documents_without_gaps(spark):
    texts = [prose(i, 20 + i % 60) for i in range(600)] + [prose(1, 50)] * 300 + ODD_TEXTS[:7]
    rows = assign_shards(documents(spark, texts), shards=5).collect()
    assert len(rows) == len(texts)
    sizes = {shard: sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(5)}
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in range(5):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(documents(spark, [])).count() == 0


def test_shards_balance_tokens_of_texts_without_spaces(spark):
    """Half of the texts have many tokens for their bytes; no space tells how many."""
    pick = random.Random(4)
    texts = ["".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(80 + i % 50)) for i in range(800)]
    texts += [prose(i, 30 + i % 20) for i in range(800)]
    encoding = _encoding(read_bytes(vocabulary_path("byte_bpe_50k.tiktoken")))
    rows = assign_shards(documents(spark, texts), shards=4).collect()
    tokens = [sum(len(encoding.encode(texts[row["doc_id"]])) for row in rows if row["shard"] == shard)
              for shard in range(4)]
    assert max(tokens) < 1.05 * min(tokens)
