"""Exact top-k search by inner product, one term at a time.

A vector is a row of integer weights, one for each term.  Every block of
candidates keeps a posting list for each term: the candidates with a weight
there, and the weights.  A query scatters the postings of its own terms, times
its weights, into one dense array of scores, from which a partition takes the
best.  The best of all blocks are then merged.

Every query meets every candidate, so the work grows with their product; both
sides travel in blocks of bounded size, and no task holds more than one block
of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Neighbours returned for each query, and steps of a unit that components are rounded down to.
NEIGHBOURS = 5
STEPS = 256
#: Every vector whose id this number divides is a query.
QUERY_EVERY = 50

#: Weights in a block of vectors: 4 MB of integers.
BLOCK_WEIGHTS = 1 << 19
#: From this share of candidates on, a posting list is kept as a full column.
FULL_COLUMN = 0.25


def integer_weights(components: Column) -> Column:
    """``floor(256 * x)`` of each component; null for a vector with a null or non-finite one."""
    finite = F.forall(components, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(components, lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double"))))


class Postings:
    """Posting lists of a block of candidates, given as ids and weight rows of any lengths."""

    def __init__(self, ids: np.ndarray, rows: pa.ListArray):
        lengths = np.diff(rows.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), lengths)
        term = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        weight = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        held = weight != 0
        owner, term, weight = owner[held], term[held], weight[held]
        order = np.argsort(term, kind="stable")
        ends = np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))
        self.ids = ids
        self._lists = []
        for start, end in zip(ends[:-1], ends[1:]):
            where, weights = owner[order[start:end]], weight[order[start:end]]
            if len(where) >= FULL_COLUMN * len(ids):
                column = np.zeros(len(ids), np.int64)
                column[where] = weights
                where, weights = slice(None), column
            self._lists.append((where, weights))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The inner product of ``query`` with every candidate."""
        scores = np.zeros(len(self.ids), np.int64)
        for term in np.flatnonzero(query[:len(self._lists)]):
            where, weights = self._lists[term]
            scores[where] += query[term] * weights
        return scores


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids; all if there are fewer."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        missing = k - len(above)
        if len(equal) > missing:
            equal = equal[np.argpartition(ids[equal], missing - 1)[:missing]]
        return np.concatenate([above, equal])
    return np.arange(len(scores))


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best of one block of candidates for each query of one block."""
        found = []
        if len(queries) and len(candidates):
            postings = Postings(candidates["id"].to_numpy(), candidates["weights"].combine_chunks())
            for query_id, weights in zip(queries["id"].to_numpy(), queries["weights"]):
                own = postings.ids == query_id
                scores = postings.scores(np.array(weights.as_py(), np.int64))
                others = np.flatnonzero(~own) if own.any() else slice(None)
                ids, scores = postings.ids[others], scores[others]
                top = best(ids, scores, k)
                found.append((np.full(len(top), query_id), ids[top], scores[top]))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of every query, rank 1 first.

    Both tables have ``id`` (a whole number) and ``weights`` (an array of whole
    numbers); further columns are ignored.  Rows without an id or weights take
    no part, vectors of different lengths are compared as if the shorter one
    ended in zeros, and scores are 64-bit sums.  Rows with the id of a query
    are the query itself and never its neighbours.  A repeated query is asked
    once, a repeated candidate is found each time.  Ties go to the smaller id.
    """
    sides = []
    for rows in (queries.select("id", "weights").distinct(), candidates):
        rows = (rows.select(F.col("id").cast("long").alias("id"), "weights")
                .where("id IS NOT NULL AND weights IS NOT NULL"))
        weights = rows.agg(F.sum(F.greatest(F.size("weights"), F.lit(1)))).first()[0] or 0
        sides.append((rows, max(-(-weights // BLOCK_WEIGHTS), 1)))
    (queries, query_blocks), (candidates, candidate_blocks) = sides

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in one block of its side, once for each block of the other side."""
        # The task's number spreads rows that share an id.
        block = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.lit(blocks)).cast("int")
        return (rows.withColumn(own, block)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    cell = ["query_block", "candidate_block"]
    left = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    rank = "CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank"
    return found.selectExpr("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding, over all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), integer_weights(F.col("embedding")).alias("weights"))
    return exact_top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
