"""Quality rules whose thresholds come from the corpus itself.

Word statistics of every document feed mergeable quantile sketches per
language and source.  A document goes when a statistic lies far outside what
is usual among its own kind, so a source of code or poetry is not judged by
the norms of news.  Two fixed rules catch what no corpus should keep: texts
of a few words, and texts made mostly of repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.session import materialize

#: Fewer words than this, or more than this percentage of words in repeated
#: three-word phrases, and a document goes whatever its source.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: A statistic is out of bounds beyond the quartile plus this many
#: interquartile ranges of its language and source ...
FENCE = 6.0
#: ... and beyond these margins from the quartile, so that groups whose values
#: hardly vary do not lose documents over trifles.
MARGINS = {"symbol_share": 0.05, "repeat_share": 0.3, "duplicate_lines": 0.5, "word_length": 3.0}

#: KLL sketch size, and the number of groups of tasks that merge sketches first.
SKETCH_K = 400
MERGE_FAN_IN = 64

#: Threshold rows (one per language and source) that may be broadcast.
BROADCAST_ROWS = 100_000

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"

STATISTICS = T.StructType([T.StructField(name, T.LongType(), False) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")])


def repeated_phrase_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words),
                      np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(windows)] |= twice
    return int(inside.sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of :data:`STATISTICS` for one text; words end at ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - len(raw) + len(raw.translate(None, _SPACES)),
            len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_phrase_words(words), len(lines))


@F.arrow_udf(STATISTICS)
def _count_statistics(texts: pa.Array) -> pa.Array:
    rows: Iterable = (text_statistics(text.as_py() or "") for text in texts)
    columns = np.array(list(rows), np.int64).reshape(-1, len(STATISTICS)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns],
                                      names=STATISTICS.names)


#: Not repeatable in the optimiser's eyes, so that a filter on the statistics
#: doesn't work them out once more below.
_statistics = _count_statistics.asNondeterministic()


def measures(stats: Column) -> dict[str, Column]:
    """The shares and means that the adaptive thresholds judge."""
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "symbol_share": stats["n_symbols"] / F.greatest(stats["word_chars"], F.lit(1)),
        "repeat_share": stats["n_repeat_words"] / words,
        "duplicate_lines": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        "word_length": stats["word_chars"] / words,
    }


def thresholds(scored: DataFrame, group: list[str]) -> DataFrame:
    """Upper bounds of each measure per group, from merged quantile sketches.

    ``scored`` has the columns ``group`` and ``stats``.  Sketches are merged
    within groups of tasks first, so the largest source never has one task
    merge a sketch from every other task.
    """
    named = measures(F.col("stats"))
    partial = (scored.where(~failed_base(F.col("stats")))
               .select(*group, *(c.cast("double").alias(n) for n, c in named.items()),
                       F.expr(f"pmod(spark_partition_id(), {MERGE_FAN_IN}) AS salt"))
               .groupBy(*group, "salt")
               .agg(*(F.kll_sketch_agg_double(n, SKETCH_K).alias(n) for n in named)))
    merged = partial.groupBy(*group).agg(*(F.kll_merge_agg_double(n).alias(n) for n in named))
    bounds = []
    for name in named:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        bounds.append((high + F.greatest(FENCE * (high - low), F.lit(MARGINS[name]))).alias(name))
    return merged.select(*group, F.struct(*bounds).alias("most"))


def failed_base(stats: Column) -> Column:
    """Whether the two fixed rules reject a document."""
    return ((stats["n_words"] < LEAST_WORDS)
            | (100 * stats["n_repeat_words"] > MOST_REPEATED_PERCENT * stats["n_words"]))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``stats`` and ``kept``.

    Null texts have no words.  Rows with a null language or source form groups
    of their own.  Columns of ``docs`` keep their names and values; a column
    named ``stats`` or ``kept`` is replaced.
    """
    group = ["_lang", "_source"]
    scored = docs.withColumn("stats", _statistics(F.coalesce("text", F.lit(""))))
    bounds = materialize(thresholds(
        scored.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "stats"),
        group))
    if bounds.count() <= BROADCAST_ROWS:
        bounds = F.broadcast(bounds)
    joined = scored.join(bounds, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for name, value in measures(F.col("stats")).items():
        usual &= F.coalesce(value <= F.col("most")[name], F.lit(True))
    return (joined.withColumn("kept", ~failed_base(F.col("stats")) & usual)
            .drop(*group, "most"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, columns unchanged."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("row"))
    return judge(rows).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict for every document."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet")
                   .select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", *(F.col("stats")[n].alias(n) for n in STATISTICS.names if n != "n_lines"),
        failed_base(F.col("stats")).alias("base_failed"), "kept")
