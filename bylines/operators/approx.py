"""Approximate summaries with bounded memory per task.

Both use mergeable sketches and merge them in two levels.  Each map task
summarises its rows into one sketch per group; the sketches are merged first
within ``MERGE_FAN_IN`` groups of tasks (chosen by ``spark_partition_id()``),
then across those groups.  A byline holding a third of all facts therefore
never has one task merge a sketch from every map task: the first level
splits its merge ``MERGE_FAN_IN`` ways, and ordinary bylines pay nothing
extra, since every row of a task carries the same salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Heavy hitters: every byline with at least ``support`` of all facts is
#: reported, none with less than half of it; counts are frequent-item sketch
#: estimates.  ``SKETCH_ITEMS`` bounds the sketch size (its error is about
#: 3.5 / (0.75 * SKETCH_ITEMS) of all facts, well under 0.001).
HEAVY_SUPPORT = 0.01
SKETCH_ITEMS = 10_000

#: KLL sketch size for quantiles: rank error well under 1% of a group; groups
#: of up to QUANTILE_SKETCH_K values are kept whole, so small groups are exact.
QUANTILE_SKETCH_K = 1_000

#: Number of first-level merge groups of map tasks.
MERGE_FAN_IN = 64

_SALT = f"pmod(spark_partition_id(), {MERGE_FAN_IN}) AS salt"


def approx_heavy_bylines(facts: DataFrame, support: float = HEAVY_SUPPORT,
                         sketch_items: int = SKETCH_ITEMS) -> DataFrame:
    """``author, facts`` for bylines holding a large share of all facts.

    The report cut-off sits midway between ``support`` and half of it, so the
    sketch error cannot push a byline across either bound.  At most
    ``1 / (0.75 * support - error)`` bylines can pass it, which bounds the
    ``k`` asked from the sketch.  The sketch grows when ``support`` is small.
    No facts give no rows.
    """
    if facts.isEmpty():
        return facts.selectExpr("author", "CAST(0 AS BIGINT) AS facts")
    cutoff = 0.75 * support
    k = int(2 / support)
    items = max(int(sketch_items), 10 * k)
    partial = (facts.selectExpr("author", _SALT).groupBy("salt")
               .agg(F.expr(f"approx_top_k_accumulate(author, {items}) AS sketch"),
                    F.expr("count(1) AS n")))
    merged = partial.agg(F.expr(f"approx_top_k_combine(sketch, {items}) AS sketch"),
                         F.expr("sum(n) AS total"))
    return (merged.selectExpr("total", f"explode(approx_top_k_estimate(sketch, {k})) AS item")
            .where(f"item.count >= total * {cutoff}")
            .selectExpr("item.item AS author", "item.count AS facts"))


def approx_word_count_quantiles(facts: DataFrame, k: int = QUANTILE_SKETCH_K) -> DataFrame:
    """``author, p50, p90``: estimated median and 90th percentile word counts."""
    partial = (facts.selectExpr("author", "CAST(word_count AS BIGINT) AS words", _SALT)
               .groupBy("author", "salt")
               .agg(F.expr(f"kll_sketch_agg_bigint(words, {int(k)}) AS sketch")))
    merged = partial.groupBy("author").agg(F.expr("kll_merge_agg_bigint(sketch) AS sketch"))
    return merged.selectExpr(
        "author",
        "CAST(kll_sketch_get_quantile_bigint(sketch, 0.5) AS INT) AS p50",
        "CAST(kll_sketch_get_quantile_bigint(sketch, 0.9) AS INT) AS p90")
