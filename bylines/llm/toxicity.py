"""Toxic passages as maximum-scoring segments of word log-odds.

Words are weighted by how much more often labelled toxic documents use them
than clean ones, with a Dirichlet prior from the word frequencies of the whole
corpus.  A linear scan over each text finds every segment whose summed weight
cannot be raised by making it longer or shorter.  Extreme-value statistics say
how many segments of that weight clean text of the same length would have; the
segments' evidence is combined and calibrated on labelled documents that took
no part in weighting the words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.shingles import find_words, fold, iterate_words

#: At most this many labelled documents are learned from, chosen by a hash of
#: their id; one in five of them serves for calibration only.
LABELLED_ROWS = 40_000
_CALIBRATION = 5

#: Weight of the corpus-wide word frequencies, in documents.
PRIOR_DOCUMENTS = 50.0
#: Standard errors taken off a word's log-odds, and documents a word must be in.
CAUTION = 1.5
LEAST_DOCUMENTS = 3
#: Taken off the score of every word, so that unmarked text ends a segment.
DRIFT = 0.15
#: Passages that clean text of that length would have less often are significant.
SIGNIFICANT = 0.05

_PASSAGES = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("weight", T.DoubleType())]))
_SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("passages", _PASSAGES)])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)`` in linear time.

    Only positive scores can begin or end a segment, so the scan visits those
    alone and takes the sums between them from running totals.
    """
    totals = np.cumsum(scores)
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, before, after, link
    for at in np.flatnonzero(scores > 0).tolist():
        start, after = at, float(totals[at])
        before = after - float(scores[at])
        link = len(stack) - 1
        while True:
            while link >= 0 and stack[link][2] >= before:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= after:
                break
            start, before = stack[link][0], stack[link][2]
            del stack[link:]
            link = link - 1
        stack.append((start, at + 1, before, after, link))
    return [(start, end, after - before) for start, end, before, after, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, how segment weights spread in clean text, and the calibration.

    In clean text of ``n`` words about ``rate * n * exp(-decay * w)`` segments
    weigh more than ``w``.
    """

    weights: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -1.0

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments by word position."""
        words = find_words(fold(text))
        if self.weights.keys().isdisjoint(words):
            return len(words), []
        get = self.weights.get
        return len(words), maximal_segments(np.array([get(word, 0.0) for word in words]) - DRIFT)

    def rarity(self, n_words: int, weights: list[float]) -> np.ndarray:
        """Minus the log of how many segments this heavy clean text would have."""
        return self.decay * np.array(weights, float) - math.log(self.rate * n_words + 1e-9)

    def evidence(self, n_words: int, weights: list[float]) -> float:
        """The segments' rarities as one value: the log of their summed inverse counts."""
        each = self.rarity(max(n_words, 1), [0.0, *weights])
        return float(each.max() + np.log(np.exp(each - each.max()).sum()))

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that ``text`` is toxic, and its significant passages by offsets."""
        n_words, segments = self.segments(text)
        weights = [weight for _, _, weight in segments]
        margin = self.slope * self.evidence(n_words, weights) + self.offset
        found = [segment for segment, rarity in zip(segments, self.rarity(n_words, weights), strict=True)
                 if rarity > -math.log(SIGNIFICANT)] if segments else []
        if found:
            spans = [word.span() for word in iterate_words(fold(text))]
            found = [(spans[start][0], spans[end - 1][1], weight) for start, end, weight in found]
        return 1 / (1 + math.exp(-min(max(margin, -700.0), 700.0))), found


def _count_words(label: bool, known: frozenset[str] | None = None):
    """A function over (text, toxic) batches that counts the documents with each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            marks = batch.column(1).to_pylist() if label else [0] * len(batch)
            for text, toxic in zip(batch.column(0), marks, strict=True):
                words = set(find_words(fold(text.as_py() or "")))
                counts[toxic].update(words if known is None else words & known)
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([counts[c][w] for w in words], pa.int64())
                                                 for c in (0, 1))], names=["word", "clean", "toxic"])
    return count


_COUNTS = "word string, clean long, toxic long"


def word_weights(learned: DataFrame, docs: DataFrame) -> dict[str, float]:
    """Cautious log-odds of the words that mark toxic documents.

    ``learned`` has the columns ``text`` and ``toxic``, ``docs`` the texts of
    the whole corpus for the prior.
    """
    sizes = {row["toxic"]: row["count"] for row in learned.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic:
        return {}
    share = n_toxic / max(n_clean, 1)
    counted = (learned.select("text", "toxic").mapInArrow(_count_words(True), _COUNTS)
               .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > share * F.col("clean")))
               .collect())
    seen = frozenset(row["word"] for row in counted)
    total = docs.count()
    corpus = {row["word"]: row["n"] for row in docs.select("text").mapInArrow(
        _count_words(False, seen), _COUNTS).groupBy("word").agg(F.sum("clean").alias("n")).collect()}
    weights = {}
    for word, clean, toxic in counted:
        prior = PRIOR_DOCUMENTS * corpus.get(word, 0) / max(total, 1) + 0.01
        odds = (math.log((toxic + prior) / (n_toxic + PRIOR_DOCUMENTS))
                - math.log((clean + prior) / (n_clean + PRIOR_DOCUMENTS)))
        weight = odds - CAUTION * math.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
        if weight > DRIFT:
            weights[word] = weight
    return weights


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little shrinkage."""
    design = np.stack([evidence, np.ones_like(evidence)], 1)
    fit = np.array([0.1, -1.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        fit += np.clip(np.linalg.solve(curve, design.T @ (toxic - p) - 0.01 * fit), -0.5, 0.5)
    return max(float(fit[0]), 1e-6), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) over ``docs`` (doc_id, text).

    At most ``most`` labels are used.  Rows without a usable label are left
    out; without any toxic example every text scores alike.
    """
    chosen = F.broadcast(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
                         .selectExpr("doc_id", "CAST(toxic AS INT) AS toxic", "xxhash64(doc_id) AS _hash")
                         .orderBy("_hash", "doc_id").limit(most))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    aside = F.pmod("_hash", F.lit(_CALIBRATION)) == 0
    weights = word_weights(labelled.where(~aside), docs)
    if not weights:
        return ToxicityModel({})
    model = ToxicityModel(weights)

    @F.arrow_udf("n_words long, weights array<double>")
    def segments(texts: pa.Array) -> pa.Array:
        found = [model.segments(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()),
             pa.array([[weight for _, _, weight in each] for _, each in found], pa.list_(pa.float64()))],
            names=["n_words", "weights"])

    rows = labelled.where(aside).select(segments("text").alias("found"), "toxic").collect()
    clean = [row["found"] for row in rows if not row["toxic"]]
    heavy = [weight for found in clean for weight in found["weights"]]
    # Weights of chance segments fall off exponentially: their mean gives the decay.
    model = replace(model, decay=(len(heavy) + 1) / (sum(heavy) + 1),
                    rate=(len(heavy) + 1) / (sum(found["n_words"] for found in clean) + 1))
    slope, offset = calibrate(
        np.array([model.evidence(r["found"]["n_words"], r["found"]["weights"]) for r in rows], float),
        np.array([r["toxic"] for r in rows], float))
    return replace(model, slope=slope, offset=offset)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Struct of ``score`` and ``passages`` (start, end, weight) for a text column.

    Null texts score as empty ones.
    """
    @F.arrow_udf(_SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            score, found = model.score(text.as_py() or "")
            rows.append({"score": score, "passages": [
                {"start": start, "end": end, "weight": weight} for start, end, weight in found]})
        return pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())])))]))

    return scored.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one label in five is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.passages")
