"""Exact search against every inner product worked out one by one."""

import random

from pyspark.sql import functions as F

from bylines.llm import exact_search
from bylines.llm.exact_search import exact_top_k, integer_weights

SCHEMA = "id long, weights array<long>"


def brute_force(queries, candidates, k):
    found = set()
    for query_id, query in queries:
        scored = sorted((-sum(a * b for a, b in zip(query, row)), i) for i, row in candidates if i != query_id)
        found |= {(query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


def test_best_candidates_with_ties_sparse_and_ragged_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_WEIGHTS", 400)
    pick = random.Random(4)
    rows = [(i, [pick.choice((0, 0, 0, 1, -1, 2)) for _ in range(pick.choice((0, 5, 8)))]) for i in range(300)]
    rows += [(1000 + i, [0, 0, pick.randrange(-10**6, 10**6)]) for i in range(50)]
    queries = rows[::7]
    got = exact_top_k(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), 4)
    assert {tuple(row) for row in got.collect()} == brute_force(queries, rows, 4)


def test_rows_without_vectors_take_no_part(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.5]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (None, [1.0, 1.0]),
                                  (5, [-0.001, float("inf")]), (6, [-0.001, 1.0])], "id long, v array<double>")
    weighted = rows.select("id", integer_weights(F.col("v")).alias("weights"), F.lit(0).alias("query_block"))
    assert {tuple(row) for row in exact_top_k(weighted, weighted).collect()} == {(1, 1, 6, -256 + 128 * 256), (6, 1, 1, -256 + 128 * 256)}


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1]), (1, [1]), (2, [3]), (2, [3])], SCHEMA)
    assert sorted(tuple(row) for row in exact_top_k(rows, rows, 3).collect()) == [
        (1, 1, 2, 3), (1, 2, 2, 3), (2, 1, 1, 3), (2, 2, 1, 3)]
    assert exact_top_k(rows.limit(0), rows).count() == exact_top_k(rows, rows.limit(0)).count() == 0
