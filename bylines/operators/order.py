"""Exact order statistics of a distributed column."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.session import materialize


def order_statistics(values: DataFrame, positions: list[int]) -> list[float]:
    """The values at the 1-based ``positions`` of a one-column table in ascending order.

    The distinct values are dealt to tasks by range, with their number of
    rows.  The rows of each range tell which one holds a position, and only
    that range is sorted.  Positions must lie within the table; nulls are not
    counted.
    """
    column = values.columns[0]
    counts = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    dealt = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    parts = sorted(map(tuple, dealt.groupBy("part").agg(F.sum("n")).collect()))
    ends = list(accumulate(n for _, n in parts))
    found = []
    for position in positions:
        if not 1 <= position <= (ends[-1] if ends else 0):
            raise IndexError(f"position {position} of {ends[-1] if ends else 0} values")
        part = bisect_left(ends, position)
        reached = F.expr("sum(n) OVER (ORDER BY value)")
        inside = position - (ends[part - 1] if part else 0)
        own = dealt.where(F.col("part") == parts[part][0]).select("value", reached.alias("reached"))
        found.append(own.where(F.col("reached") >= inside).agg(F.min("value")).first()[0])
    return found
