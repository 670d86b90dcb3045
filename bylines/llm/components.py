"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is its smallest node.

    ``edges`` has two columns of one ordered type, in any direction, repeats
    and self-links allowed.  Each round hangs nodes on ever smaller
    neighbours; the number of rounds grows with the logarithm of the longest
    path.  No step gathers the neighbours of a node in one place.
    """
    a, b = (F.col(name) for name in edges.columns)
    nodes = edges.select(a.alias("node")).union(edges.select(b.alias("node"))).distinct()
    links = materialize(edges.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                        .distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low != least")
                 .select(F.col("least"), F.col("low")).union(least.select("least", "high")))
        links = materialize(small.toDF("low", "high").distinct())
    return (nodes.join(links, nodes["node"] == links["high"], "left")
            .select("node", F.coalesce("low", "node").alias("component")))
