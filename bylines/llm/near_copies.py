"""Near copies: a Jaccard join of word shingles through a MinHash LSH forest.

Every text has a label in each tree of the forest: the bytes of its MinHashes,
one after the other.  Sorted labels are a prefix trie, and texts meet where
their labels begin alike.  The join starts with whole labels and shortens the
prefix step by step.  The similarities of the links found so far tell how many
others a prefix of that length must have missed; the join ends when that leaves
the target recall, at the latest with the length at which even the least similar
pairs reach it.

Texts that meet are verified exactly, each pair only where it meets first, and
without ever writing out pairs: blocks of texts yield link counts and the groups
that the links form.  Texts with equal shingle sets are one node throughout, so
thousands of copies cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.components import connected_components
from bylines.llm.shingles import SIMILARITY, hash_functions, mix, text_shingles
from bylines.llm.tables import written
from bylines.session import materialize

#: Trees of the forest, MinHashes in a label (one byte each), and the share of
#: the similar pairs that must meet in some tree.
TREES = 24
LABEL_LENGTH = 8
RECALL = 0.999

#: Texts, and shingles of texts, compared in one block.
BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 1_000_000
#: Columns of the shingle matrix that are multiplied at a time.
_COLUMNS = 2_048
#: Steps in which the similarities of links are counted.
_STEPS = 100


def meeting_chance(similarity: float | np.ndarray, length: int) -> float | np.ndarray:
    """Chance that two texts have the same prefix of that length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of just ``similarity`` still reach ``recall``."""
    return next((length for length in range(LABEL_LENGTH, 1, -1) if meeting_chance(similarity, length) >= recall), 1)


def estimated_recall(links: np.ndarray, length: int) -> float:
    """Share of all links that prefixes of ``length`` find, judged by those they found.

    ``links`` counts the links found by similarity, in equal steps from 0 to 1.
    A link that had one chance in two to be found stands for two.
    """
    found = np.flatnonzero(links)
    expected = (links[found] / meeting_chance(found / (len(links) - 1), length)).sum()
    return float(links.sum() / expected) if expected else 0.0


def forest_labels(shingles: np.ndarray) -> np.ndarray:
    """The label of a text in each tree, with the first MinHash in the highest byte.

    MinHashes have 32 bits here: only a byte of each is kept, and they are
    worked out several times faster than those of 64 bits.
    """
    least = np.full((TREES * LABEL_LENGTH, 1), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 512):
        values = _FACTORS * shingles[start:start + 512].astype(np.uint32)
        values += _OFFSETS
        np.minimum(least, values.min(1, keepdims=True), out=least)
    places = (mix(least[:, 0].astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    return places.view(">u8").astype(np.uint64)


_SIGNED = T.StructType([T.StructField("node", T.LongType()), T.StructField("shingles", T.LongType()),
                        T.StructField("labels", T.ArrayType(T.LongType()))])
_FACTORS, _OFFSETS = (part.astype(np.uint32)[:, None] for part in hash_functions(TREES * LABEL_LENGTH))


@F.arrow_udf(_SIGNED)
def _signed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        shingles = text_shingles(text.as_py())
        labels = forest_labels(shingles) if len(shingles) else shingles
        node = np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64)
        rows.append({"node": int(node), "shingles": len(shingles), "labels": labels.view(np.int64)})
    return pa.array(rows, pa.struct([("node", pa.int64()), ("shingles", pa.int64()), ("labels", pa.list_(pa.int64()))]))


def jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Similarity of each of ``left`` to each of ``right``, non-empty sets as sorted arrays.

    Intersections are counted exactly as a product of 0/1 matrices over the
    shingles that at least two of the sets hold.
    """
    sizes = [np.array([len(s) for s in side], np.float32) for side in (left, right)]
    values, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes).astype(np.int64))
    held = count[column] > 1
    row, column = row[held], shared[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared[-1]) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        held = np.zeros((len(left) + len(right), _COLUMNS), np.float32)
        held[row[part], column[part] - start] = 1
        common += held[:len(left)] @ held[len(left):].T
    return common / (sizes[0][:, None] + sizes[1][None, :] - common)


def first_meetings(left: np.ndarray, right: np.ndarray, tree: int, length: int) -> np.ndarray:
    """Which pairs share no longer prefix in any tree, and none of ``length`` in a tree before ``tree``."""
    new = np.ones((len(left), len(right)), bool)
    for other in range(TREES):
        shared = length if other < tree else length + 1
        if shared <= LABEL_LENGTH:
            rest = np.uint64(8 * (LABEL_LENGTH - shared))
            new &= (left[:, other] >> rest)[:, None] != (right[:, other] >> rest)[None, :]
    return new


def _rectangles(wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of two rectangles that hold every wanted pair, and few others.

    Most texts of a dense bucket have met before; the new ones are compared
    with all, the others with the new ones only.
    """
    mostly = wanted.mean(1) > 0.5
    for rows in (mostly, ~mostly):
        rows = np.flatnonzero(rows & wanted.any(1))
        if len(rows):
            yield rows, np.flatnonzero(wanted[rows].any(0))


def _verify(least: float, length: int):
    def verify(table: pa.Table) -> pa.Table:
        """Links and groups among one block, or between two blocks of a bucket."""
        nodes, copies = (table.column(name).to_numpy() for name in ("node", "copies"))
        labels = table.column("labels").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, TREES)
        first = table.column("block").to_numpy() == table.column("low")[0].as_py()
        own = table.column("low")[0] == table.column("high")[0]
        left = np.flatnonzero(first)
        right = left if own else np.flatnonzero(~first)
        new = first_meetings(labels[left], labels[right], table.column("tree")[0].as_py(), length)
        if own:
            np.fill_diagonal(new, False)
        similar, sets = np.zeros(new.shape, np.float32), {}
        for rows, columns in _rectangles(new):
            for i in {*left[rows].tolist(), *right[columns].tolist()} - sets.keys():
                sets[i] = text_shingles(table.column("text")[i].as_py())
            similar[np.ix_(rows, columns)] = jaccard([sets[i] for i in left[rows].tolist()],
                                                     [sets[i] for i in right[columns].tolist()])
        linked = new & (similar >= np.float32(least - 1e-6))
        links = np.zeros(len(nodes), np.int64)
        links[left] = linked @ copies[right]
        if not own:
            links[right] = linked.T @ copies[left]
        group, before, top = nodes.copy(), None, np.iinfo(np.int64).max
        while before is None or (group != before).any():
            before = group.copy()
            group[left] = np.minimum(group[left], np.where(linked, group[right], top).min(1, initial=top))
            group[right] = np.minimum(group[right], np.where(linked, group[left][:, None], top).min(0, initial=top))
        # The pairs within a block stand on both sides of its diagonal.
        counted = np.triu(linked) if own else linked
        steps = np.bincount((similar[counted] * _STEPS).astype(np.int64), minlength=_STEPS + 1)
        return pa.table({"node": nodes, "links": links, "linked": group,
                         "steps": pa.array([steps, *[None] * (len(nodes) - 1)], pa.list_(pa.int64()))})
    return verify


def _prefix(length: int) -> Column:
    return F.shiftrightunsigned("label", 8 * (LABEL_LENGTH - length))


def _forest(nodes: DataFrame, length: int) -> DataFrame:
    """``tree, label, node, shingles``, sorted, of the nodes that share a prefix of ``length``."""
    leaves = nodes.select("node", "shingles", F.posexplode("labels").alias("tree", "label")).withColumn(
        "prefix", _prefix(length))
    shared = leaves.groupBy("tree", "prefix").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    order = ["tree", "label", "node"]
    met = written(leaves.join(shared, ["tree", "prefix"]).select(*order, "shingles"), "shared-prefixes")
    return written(met.repartitionByRange(*order).sortWithinPartitions(*order), "prefix-tries")


def _links(nodes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``node, links, linked``: links of each node, and a node of its group, where it was compared.

    ``docs`` has the texts by ``row_key``.
    """
    shortest = shortest_prefix(similarity)
    forest = _forest(nodes, shortest)
    texts = written(nodes.join(forest.select("node").distinct(), "node").join(docs, "row_key")
                    .dropDuplicates(["row_key"]).select("node", "copies", "labels", "text"), "compared-texts")
    compared, found, steps = None, None, np.zeros(_STEPS + 1)
    for length in range(LABEL_LENGTH, shortest - 1, -1):
        tries = forest.withColumn("prefix", _prefix(length))
        # Sorted labels: the texts of a bucket stand together and are added up before the shuffle.
        buckets = (tries.groupBy("tree", "prefix")
                   .agg(F.count("*").alias("n"), F.sum("shingles").alias("shingles"),
                        F.expr("bit_xor(xxhash64(node))").alias("members")).where("n > 1")
                   # Buckets with the same members are compared once.
                   .groupBy("members", "n", "shingles").agg(F.min(F.struct("tree", "prefix")).alias("at")))
        if compared is not None:
            buckets = buckets.join(compared, ["members", "n", "shingles"], "left_anti")
        buckets = materialize(buckets)
        done = buckets.select("members", "n", "shingles")
        compared = done if compared is None else compared.union(done)

        blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
        placed = (tries.select("tree", "prefix", "node")
                  .join(buckets.select("at.*", blocks.alias("blocks")), ["tree", "prefix"])
                  .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                  .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("tree", "prefix", F.least("block", "with").alias("low"),
                          F.greatest("block", "with").alias("high"), "block", "node")
                  .join(texts, "node"))
        links = written(placed.groupBy("tree", "prefix", "low", "high").applyInArrow(
            _verify(similarity, length), "node long, links long, linked long, steps array<long>"), "links")
        found = links if found is None else found.union(links)
        for step, n in (links.select(F.posexplode("steps").alias("step", "n")).groupBy("step")
                        .agg(F.sum("n").alias("n")).collect()):
            steps[step] += n
        if estimated_recall(steps, length) >= RECALL:
            break
    return found.select("node", "links", "linked")


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id, text_key, group_id, n_links`` for every row of ``docs``.

    Rows are in one group when a chain of links joins them; a link joins two
    rows whose shingle sets have at least that Jaccard ``similarity``.
    ``group_id`` is the smallest id of the group, ``n_links`` the number of
    other rows linked directly.  Texts without words are copies of each other.
    ``text_key`` is the 64-bit hash of the text, which tells rows with equal or
    missing ids apart.
    """
    keyed = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    row_key = F.xxhash64("doc_id", "text_key").alias("row_key")
    signed = written(keyed.select("doc_id", "text_key", _signed("text").alias("signed"))
                     .select("doc_id", "text_key", "signed.*"), "signed-texts")
    nodes = written(signed.groupBy("node", "shingles", "labels")
                    .agg(F.count("*").alias("copies"), F.min(row_key).alias("row_key")), "different-texts")
    verified = _links(nodes, keyed.select(row_key, "text"), similarity)
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(verified.where("node != linked").select("node", "linked").distinct())

    own = (signed.select("doc_id", "text_key", "node").join(nodes.select("node", "copies"), "node")
           .join(links, "node", "left").join(groups, "node", "left")
           .select("doc_id", "text_key", F.coalesce("component", "node").alias("component"),
                   (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = own.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return own.join(names, "component").select("doc_id", "text_key", "group_id", "n_links")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, columns unchanged.

    The row with the smallest id stays; of several texts with that id one
    stays, and of repeated rows one.  Rows without an id stay.
    """
    rows = (near_copy_groups(docs).where("doc_id IS NOT NULL").groupBy("group_id", "doc_id", "text_key")
            .agg(F.count("*").alias("n")))
    first = F.min("text_key").over(Window.partitionBy("group_id", "doc_id"))
    stays = (F.col("doc_id") == F.col("group_id")) & (F.col("text_key") == first)
    others = materialize(rows.withColumn("stays", stays).where("NOT stays OR n > 1").select("doc_id", "text_key", "stays"))
    repeated = others.where("stays")

    def among(found: DataFrame):
        return ((docs["doc_id"] == found["doc_id"])
                & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["text_key"]))

    # Rows that occur several times are few: only they are looked at together.
    return docs.join(others, among(others), "left_anti").union(
        docs.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group and the number of links of every document."""
    groups = near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "group_id", "n_links")
