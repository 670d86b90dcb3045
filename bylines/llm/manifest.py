"""Merkle manifest of a dataset, kept as a postorder append log.

Rows are leaves.  Each group of rows (a source, say) is a tree of its own over
its leaves in order, and the roots of the groups are the leaves of a last tree,
whose root stands for the whole dataset.

A tree is built in aligned pieces of 4,096 leaves.  Each builder appends its
nodes in the order in which they are complete, children before their parent,
and hands the last one, the root of its piece, to the next round of builders.
Where a node lies in such a log follows from the sizes of the subtrees before
it, so a proof finds the siblings of a leaf by arithmetic and no index of nodes
is kept.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.llm.tables import written

#: Children of a node, and levels that one builder adds on top of its leaves.
FAN_OUT = 16
LEVELS = 3
PIECE = FAN_OUT ** LEVELS

#: Characters of a digest: lowercase hex of SHA-256.
_HEX = 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text; null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(nodes: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(nodes)).hexdigest().encode()


def levels_of(leaves: int) -> int:
    """Levels of a piece in a tree of so many leaves: all, or as many as its root needs."""
    return next((level for level in range(LEVELS) if FAN_OUT ** level >= leaves), LEVELS)


@functools.lru_cache(maxsize=4 * PIECE)
def log_position(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of ``level`` lies in the log of a piece of ``leaves`` leaves.

    Before it lie the nodes up to its own level that end where it ends or
    earlier, and the higher nodes that end before it starts.
    """
    start, end = index * FAN_OUT ** level, min((index + 1) * FAN_OUT ** level, leaves)
    return (sum(-(-end // FAN_OUT ** lower) for lower in range(level + 1))
            + sum(start // FAN_OUT ** higher for higher in range(level + 1, LEVELS + 1)) - 1)


def build_log(leaves: list[bytes], levels: int) -> bytes:
    """All nodes of a piece in the order of their completion; the last one is its root."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for place, node in enumerate(leaves, 1):
        log.append(node)
        runs[0].append(node)
        level = 0
        while level < levels and (len(runs[level]) == FAN_OUT or place == len(leaves)):
            node, runs[level] = _digest(runs[level]), []
            level += 1
            log.append(node)
            runs[level].append(node)
    return b"".join(log)


def siblings(log: bytes, leaf: int, leaves: int, levels: int) -> list[tuple[bytes, bytes]]:
    """For each level from a leaf up, the nodes before and behind its ancestor in their run."""
    path = []
    for level in range(levels):
        own = leaf // FAN_OUT ** level
        first, count = own - own % FAN_OUT, -(-leaves // FAN_OUT ** level)
        at = [_HEX * log_position(level, index, leaves) for index in range(first, min(first + FAN_OUT, count))]
        nodes = [log[start:start + _HEX] for start in at]
        path.append((b"".join(nodes[:own - first]), b"".join(nodes[own - first + 1:])))
    return path


def fold(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, behind in path:
        leaf = _digest([before, leaf, behind])
    return leaf


def number_leaves(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their 0-based place in their tree, and ``leaves``, its size.

    Rows are sorted over all tasks and numbered by their place in a task plus
    the rows of earlier tasks, so no task meets a whole tree.
    """
    dealt = rows.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(tree, *order, "_copy")
    ordered = written(dealt.sortWithinPartitions(tree, *order).drop("_copy")
                      .withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("_at", 33)
    earlier = ("coalesce(sum(_rows) OVER (PARTITION BY _tree ORDER BY _task "
               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _earlier")
    counts = (ordered.groupBy(F.col(tree).alias("_tree"), task.alias("_task"))
              .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
              .selectExpr("*", earlier, "sum(_rows) OVER (PARTITION BY _tree) AS leaves"))
    joined = ordered.join(counts, F.col(tree).eqNullSafe(F.col("_tree")) & (task == F.col("_task")))
    return joined.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_earlier")).alias("place"), "leaves")


def _with_piece(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("piece", F.floor(F.col("place") / PIECE))


def _build(key: tuple[pa.Scalar, pa.Scalar], nodes: pa.Table) -> pa.Table:
    """The log of one piece."""
    nodes = nodes.sort_by("place")
    leaves = nodes["leaves"][0].as_py()
    log = build_log([digest.encode() for digest in nodes["digest"].to_pylist()], levels_of(leaves))
    return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "piece": [key[1].as_py()],
                     "leaves": [leaves], "log": [log], "root": [log[-_HEX:].decode()]})


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees over ``tree, place, leaves, digest``: one table for each round of builders.

    A table has ``tree, piece, leaves, log, root``, where ``leaves`` counts the
    nodes that the tree has in that round.  A tree is complete in the round in
    which it has a single piece.
    """
    rounds = []
    while not rounds or not nodes.isEmpty():
        logs = written(_with_piece(nodes.select("tree", "place", "leaves", "digest")).groupBy("tree", "piece")
                       .applyInArrow(_build, "tree string, piece long, leaves long, log binary, root string"),
                       "manifest-log")
        rounds.append(logs)
        nodes = logs.where(F.col("leaves") > PIECE).select(
            "tree", F.col("piece").alias("place"), F.ceil(F.col("leaves") / PIECE).alias("leaves"),
            F.col("root").alias("digest"))
    return rounds


def tree_roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    complete = [logs.where(F.col("leaves") <= PIECE).select("tree", "root") for logs in rounds]
    return functools.reduce(DataFrame.union, complete)


_PATH = "array<struct<before: binary, behind: binary>>"
_PATH_ARROW = pa.list_(pa.struct([("before", pa.binary()), ("behind", pa.binary())]))


def _paths(nodes: pa.Table, logs: pa.Table) -> list[list[tuple[bytes, bytes]]]:
    """The siblings of each node of one piece, up to the last root."""
    if not len(nodes):
        return []
    log, leaves, piece = (logs[name][0].as_py() for name in ("log", "leaves", "piece"))
    above = [(level["before"], level["behind"]) for level in logs["path"][0].as_py()]
    first = piece * PIECE
    return [siblings(log, place - first, min(leaves - first, PIECE), levels_of(leaves)) + above
            for place in nodes["place"].to_pylist()]


def _extract(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    paths = [[{"before": before, "behind": behind} for before, behind in path] for path in _paths(nodes, logs)]
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(paths, _PATH_ARROW)})


def _prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
    paths = _paths(rows, logs)
    proofs = [hashlib.sha256(b"".join(node for level in path for node in level)).hexdigest() for path in paths]
    folded = [fold(leaf.encode(), path).decode() for leaf, path in zip(rows["claimed"].to_pylist(), paths)]
    return pa.table({"id": rows["id"], "leaf": rows["digest"],
                     "subroot": pa.array(logs["subroot"].to_pylist()[:1] * len(rows), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _by_piece(nodes: DataFrame, logs: DataFrame):
    return _with_piece(nodes).groupBy("tree", "piece").cogroup(logs.groupBy("tree", "piece"))


def _log_paths(rounds: list[DataFrame], tree_paths: DataFrame | None) -> DataFrame:
    """The first round's logs, each with the path from its root up; ``tree_paths`` continue it."""
    above = None
    for logs in reversed(rounds):
        complete = logs.where(F.col("leaves") <= PIECE)
        if tree_paths is None:
            found = complete.withColumn("path", F.array().cast(_PATH))
        else:
            found = (complete.join(tree_paths.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree")))
                     .drop("_tree"))
        if above is not None:
            parts = logs.where(F.col("leaves") > PIECE)
            paths = (_by_piece(parts.select("tree", F.col("piece").alias("place")), above)
                     .applyInArrow(_extract, f"tree string, place long, path {_PATH}").toDF("_tree", "_place", "path"))
            found = found.union(parts.join(
                paths, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("piece") == F.col("_place")))
                .drop("_tree", "_place"))
        above = found
    return above


@dataclass(frozen=True)
class Manifest:
    """The logs of a dataset's trees and the digest that stands for all of it."""

    leaves: DataFrame
    groups: list[DataFrame]
    top_leaves: DataFrame
    top: list[DataFrame]
    root: str | None

    def prove(self) -> DataFrame:
        """``id, leaf, subroot, proof_sha256, folded_root`` for every row.

        The proof of a row is the siblings of its ancestors, from its leaf to
        the root and from left to right.  ``folded_root`` is what the row's
        ``claimed`` digest and that proof give; it equals the root only if
        the claimed row is the one that the manifest holds.
        """
        group_paths = (_by_piece(self.top_leaves.select("tree", "place"), _log_paths(self.top, None))
                       .applyInArrow(_extract, f"tree string, place long, path {_PATH}")
                       .join(self.top_leaves.select("place", "source"), "place")
                       .select(F.col("source").alias("tree"), "path"))
        roots = tree_roots(self.groups).toDF("_tree", "subroot")
        logs = _log_paths(self.groups, group_paths).join(roots, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        return _by_piece(self.leaves, logs).applyInArrow(
            _prove, "id long, leaf string, subroot string, proof_sha256 string, folded_root string")


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows``: ``tree, id, digest`` and ``claimed``, the digest to be checked.

    Leaves stand in the order of their ids, null first; rows with equal ids in
    that of their digests, so repeated rows are leaves side by side.  Groups
    stand in the order of their names, null first.  A table without rows has
    no root.
    """
    leaves = written(number_leaves(rows.select("tree", "id", "digest", "claimed"), "tree", "id", "digest"),
                     "manifest-places")
    groups = build_trees(leaves)
    named = tree_roots(groups).select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("source"),
                                      F.col("root").alias("digest"))
    top_leaves = written(number_leaves(named, "tree", "source"), "manifest-groups")
    top = build_trees(top_leaves)
    last = tree_roots(top).first()
    return Manifest(leaves, groups, top_leaves, top, last and last["root"])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof, and whether a copy that may be altered still verifies.

    In the copy, one document of five has its capital letters A to Z lowered.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    digests = written(docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), row_digest(*columns, F.col("text")).alias("digest"),
        F.when(altered, row_digest(*columns, lowered)).alias("altered")), "manifest-digests")
    manifest = build_manifest(digests.withColumn("claimed", F.coalesce("altered", "digest")))
    root = F.lit(manifest.root)
    return manifest.prove().select(
        F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
