"""Manifest and proofs against a tree built level by level from plain lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bylines.llm import manifest
from bylines.llm.manifest import build_log, build_manifest, fold, levels_of, log_position, row_digest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += [nodes[i] for i in run if i != own]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("count", [1, 2, 16, 17, 256, 257, 300, 4095, 4096])
def test_siblings_are_found_by_arithmetic(count):
    leaves = [digest(str(i)) for i in range(count)]
    root, proofs = tree(leaves)
    log, levels = build_log([leaf.encode() for leaf in leaves], levels_of(count)), levels_of(count)
    assert log[-64:].decode() == root
    assert log_position(levels, 0, count) == len(log) // 64 - 1
    for i in {0, 1, count // 2, count - 1}:
        if i < count:
            path = siblings(log, i, count, levels)
            assert b"".join(node for level in path for node in level).decode() == "".join(proofs[i])
            assert fold(leaves[i].encode(), path).decode() == root


def rows(spark, values):
    frame = spark.createDataFrame(values, "tree string, id long, value string")
    return frame.withColumn("digest", row_digest(F.col("id"), F.col("value"))).withColumn("claimed", F.col("digest"))


def test_proofs_over_several_rounds_of_builders(spark):
    values = [(None, i, f"v{i}") for i in range(3)] + [("b", i, "x") for i in range(4500)] + [("ä", 7, None), ("B", None, "")]
    found = build_manifest(rows(spark, values))
    groups = {}
    for name, i, value in values:
        text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, value))
        groups.setdefault(name, []).append(digest(text))
    order = [None, "B", "b", "ä"]
    trees = {name: tree(groups[name]) for name in order}
    root, tops = tree([trees[name][0] for name in order])
    want = {leaf: (trees[name][0], digest(*proof, *top), root)
            for name, top in zip(order, tops) for leaf, proof in zip(groups[name], trees[name][1])}
    assert found.root == root
    assert {row["leaf"]: (row["subroot"], row["proof_sha256"], row["folded_root"])
            for row in found.prove().collect()} == want


def test_an_altered_row_does_not_verify(spark):
    stored = rows(spark, [("a", i, "same") for i in range(20)])
    claimed = stored.withColumn("claimed", F.when(F.col("id") == 3, F.lit("0" * 64)).otherwise(F.col("digest")))
    found = build_manifest(claimed)
    assert {row["id"] for row in found.prove().collect() if row["folded_root"] != found.root} == {3}


def test_repeated_rows_and_other_columns(spark):
    twice = rows(spark, [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y")]).withColumn("place", F.lit(9)).withColumn("path", F.lit(0))
    found = build_manifest(twice)
    assert [row["folded_root"] for row in found.prove().collect()] == [found.root] * 3


def test_an_empty_table_has_no_root(spark):
    found = build_manifest(rows(spark, []))
    assert found.root is None and found.prove().count() == 0


def test_length_prefixes_keep_neighbouring_values_apart(spark):
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "a string, b string")
    assert pairs.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 4
    assert manifest.PIECE == 4096
