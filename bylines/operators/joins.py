"""Joining per-author tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on_id(*frames: DataFrame, key: str = "_id") -> DataFrame:
    """Inner equi-join of any number of tables on ``key``, keeping one key column.

    Rows whose key is missing from any table are dropped.  The inputs are
    per-author tables, so each side has one row per key; adaptive execution
    turns a join against a small side into a broadcast join after measuring it.
    """
    if not frames:
        raise ValueError("join_on_id needs at least one table")
    return reduce(lambda left, right: left.join(right, key, "inner"), frames)
