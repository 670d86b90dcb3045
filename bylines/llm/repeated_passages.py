"""Passages that several documents share, found by MinHash banding of paragraphs.

A shared passage can start anywhere in a text, so every run of
:data:`PARAGRAPH_WORDS` words counts as a paragraph.  Its band is the MinHash of
its runs of :data:`BAND_WORDS` words; neighbouring paragraphs mostly have the same
one, so a text has about one band for every seven words.  One band is enough to
meet: a passage that keeps a Jaccard similarity of 0.8 has too few edits to leave
no paragraph whole.

The first document with a band may hold no more than that of a passage that later
ones share.  So every run of :data:`LEAST_WORDS` words around a common band is looked
up as a whole too, and a document is compared with the first one that has the band
and with the first ones that have its runs.  Passages without such a run in common,
with one edit and fewer words than that on either side, meet through their bands
alone; they are missed if all of these stand in earlier documents.  Neighbouring matches are joined for as
long as the whole passage stays similar.  Connected components cluster the passages;
each cluster stays in the document with the smallest id and is marked for removal in
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.components import connected_components
from bylines.llm.shingles import SHINGLE_WORDS, SIMILARITY, fold, shingle_hashes, word_bounds, word_hashes
from bylines.llm.tables import written

#: Words of a paragraph, and of the runs whose least hash is its band.
PARAGRAPH_WORDS = 20
BAND_WORDS = 8
#: Shorter passages are not reported.
LEAST_WORDS = 25
#: Words on either side of a common band in which its passage can begin and end.
AROUND_WORDS = 40

#: Characters compared with one copy of a document's passages, and in one call.
PART_CHARACTERS = 1_000_000
CALL_CHARACTERS = 4_000_000

_BAND = T.StructType([T.StructField("band", T.LongType()), T.StructField("word", T.IntegerType())])
_PIECE = T.StructType([T.StructField("home", T.LongType()), T.StructField("offset", T.IntegerType()),
                       T.StructField("piece", T.StringType())])
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_LINK = "text_key long, start int, end int, home_key long, home_start int, home_end int"


def _band_places(runs: np.ndarray) -> np.ndarray:
    """The word at which the band of each paragraph stands, from the runs of a text."""
    if not len(runs):
        return np.zeros(0, np.int64)
    paragraphs = np.lib.stride_tricks.sliding_window_view(runs, min(PARAGRAPH_WORDS - BAND_WORDS + 1, len(runs)))
    return paragraphs.argmin(1) + np.arange(len(paragraphs))


def paragraph_bands(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different bands of a text's paragraphs, and the word at which each stands."""
    runs = shingle_hashes(words, BAND_WORDS)
    places = np.unique(_band_places(runs))
    return runs[places], places


def whole_runs(words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs of :data:`LEAST_WORDS` words that begin with a
    paragraph whose band stands at one of the ``shared`` words."""
    runs = shingle_hashes(words, LEAST_WORDS)
    first = np.flatnonzero(np.isin(_band_places(shingle_hashes(words, BAND_WORDS))[:len(runs)], shared))
    return runs[first], first


def _hash_lists(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """A list of :data:`_BAND` for each pair of hashes and words."""
    ends = np.cumsum([0, *(len(places) for _, places in found)])
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hashes, places = (np.concatenate(column) for column in zip(none, *found, strict=True))
    rows = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(places, pa.int32())], names=_BAND.names)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


@F.arrow_udf(T.ArrayType(_BAND))
def _bands(texts: pa.Array) -> pa.Array:
    return _hash_lists([paragraph_bands(word_hashes(text.as_py())) for text in texts])


@F.arrow_udf(T.ArrayType(_BAND))
def _whole_runs(texts: pa.Array, shared: pa.Array) -> pa.Array:
    return _hash_lists([whole_runs(word_hashes(text.as_py()), words.values.to_numpy())
                        for text, words in zip(texts, shared, strict=True)])


@F.arrow_udf(T.ArrayType(_PIECE))
def _pieces(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The parts of each text around the bands it shares, for each document that has them first."""
    rows = []
    for text, bands in zip(texts, shared, strict=True):
        text, own = text.as_py(), []
        first, last = word_bounds(fold(text))
        home, word = (bands.values.field(name).to_numpy() for name in ("home", "word"))
        order = np.lexsort([word, home])
        home, word = home[order], word[order]
        apart = (np.diff(home) != 0) | (np.diff(word) > 2 * AROUND_WORDS)
        starts = np.flatnonzero(np.append(True, apart))
        for a, b in zip(starts, np.append(starts[1:], len(word)) - 1, strict=True):
            start = int(first[max(word[a] - AROUND_WORDS, 0)])
            end = int(last[min(word[b] + BAND_WORDS + AROUND_WORDS, len(last)) - 1])
            own.append({"home": int(home[a]), "offset": start, "piece": text[start:end]})
        rows.append(own)
    return pa.array(rows, pa.list_(pa.struct([("home", pa.int64()), ("offset", pa.int32()), ("piece", pa.string())])))


@F.arrow_udf(_SPAN)
def _whole(texts: pa.Array) -> pa.Array:
    """From the first word of a text to its last; null if it has too few for a passage."""
    bounds = [word_bounds(fold(text.as_py())) for text in texts]
    return pa.array([{"start": int(first[0]), "end": int(last[-1])} if len(first) >= LEAST_WORDS else None
                     for first, last in bounds], pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def similar_passages(one: np.ndarray, other: np.ndarray, similarity: float = SIMILARITY,
                     index: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[int, int, int, int]]:
    """``start, end, other start, other end`` of the similar passages of two texts, in words.

    ``one`` and ``other`` are the shingles of the texts in order; ``index`` is
    ``np.unique(other, return_index=True)`` if that is known already.  Equal
    runs are joined with their neighbours while the shingles common to both
    passages are at least that share of all shingles in them.  Equal runs of
    :data:`LEAST_WORDS` words are found even if their shingles also stand
    elsewhere in ``other``.
    """
    values, places = index or np.unique(other, return_index=True)
    if not len(values):
        return
    at = np.minimum(np.searchsorted(values, one), len(values) - 1)
    here = np.flatnonzero(values[at] == one)
    there = places[at[here]]
    breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1
    passages: list[tuple[int, int, int, int, int]] = []
    for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(here)], strict=True):
        if a == b:
            continue
        new = (int(here[a]), int(here[b - 1]) + 1, int(there[a]), int(there[b - 1]) + 1, b - a)
        while passages:
            old = passages[-1]
            both = (old[0], new[1], min(old[2], new[2]), max(old[3], new[3]), old[4] + new[4])
            if both[4] < similarity * (both[1] - both[0] + both[3] - both[2] - both[4]):
                break
            new = both
            passages.pop()
        passages.append(new)
    least = LEAST_WORDS - SHINGLE_WORDS + 1
    # Words that repeat themselves all match the same few shingles, which are no passage.
    found = [passage[:4] for passage in passages if passage[1] - passage[0] >= least
             and passage[3] - passage[2] >= similarity * (passage[1] - passage[0])]
    if len(values) < len(other):
        found += _other_runs(one, other, least, found)
    for start, end, other_start, other_end in found:
        yield start, end + SHINGLE_WORDS - 1, other_start, other_end + SHINGLE_WORDS - 1


def _other_runs(one: np.ndarray, other: np.ndarray, least: int,
                found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Equal runs of ``least`` shingles or more that are not inside the passages ``found``."""
    runs, places = np.unique(shingle_hashes(other, least), return_index=True)
    own = shingle_hashes(one, least)
    if not len(runs) or not len(own):
        return []
    at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
    new = runs[at] == own
    for start, end, _, _ in found:
        new[start:end - least + 1] = False
    here = np.flatnonzero(new)
    there = places[at[here]]
    breaks = np.flatnonzero((np.diff(here) != 1) | (np.abs(np.diff(there)) > least)) + 1
    return [(int(a[0]), int(a[-1]) + least, int(b.min()), int(b.max()) + least)
            for a, b in zip(np.split(here, breaks), np.split(there, breaks), strict=True) if len(a)]


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links between the pieces of each document and those of the others that share its bands."""
        table = table.sort_by([("home", "ascending"), ("part", "ascending"), ("own", "descending")])
        links, kept, known = [], [], None
        for row in (row for batch in table.to_batches(max_chunksize=1_000) for row in batch.to_pylist()):
            if known != (row["home"], row["part"]):
                known, kept = (row["home"], row["part"]), []
            shingles = shingle_hashes(word_hashes(row["piece"]))
            if row["own"]:
                kept.append((row, shingles, np.unique(shingles, return_index=True), word_bounds(fold(row["piece"]))))
                continue
            bounds = None
            for home, others, index, (first, last) in kept:
                for a, b, c, d in similar_passages(shingles, others, similarity, index):
                    bounds = bounds or word_bounds(fold(row["piece"]))
                    links.append((row["text_key"], row["offset"] + int(bounds[0][a]), row["offset"] + int(bounds[1][b - 1]),
                                  home["text_key"], home["offset"] + int(first[c]), home["offset"] + int(last[d - 1])))
        columns = zip(*links, strict=True) if links else [[]] * 6
        kinds = [pa.int64(), pa.int32(), pa.int32()] * 2
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                        names=[field.split()[0] for field in _LINK.split(", ")])
    return compare


def _with_homes(bands: DataFrame) -> DataFrame:
    """``text_key, home, word, many`` of the hashes that several documents have.

    The first document is the home; ``many`` tells whether more than two places have the hash.
    """
    homes = (bands.groupBy("band").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("other"),
                                       (F.count("*") > 2).alias("many"))
             .where("home != other").select("band", "home", "many"))
    return bands.join(homes, "band").select("text_key", "home", "word", "many")


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """Similar passages of each text and of the first documents with the same bands and whole runs."""
    bands = written(texts.select("text_key", "doc_id", F.explode(_bands("text")).alias("one"))
                    .select("text_key", "doc_id", "one.*"), "paragraph-bands")
    common = written(_with_homes(bands), "common-bands")
    # Two documents that have a band alone are compared with each other already.
    places = common.where("many").groupBy("text_key").agg(F.collect_list("word").alias("words"))
    runs = written(texts.join(places, "text_key")
                   .select("text_key", "doc_id", F.explode(_whole_runs("text", "words")).alias("one"))
                   .select("text_key", "doc_id", "one.*"), "whole-runs")
    shared = (common.union(_with_homes(runs)).groupBy("text_key")
              .agg(F.collect_list(F.struct("home", "word")).alias("shared")))
    pieces = written(texts.join(shared, "text_key")
                     .select("text_key", "doc_id", F.explode(_pieces("text", "shared")).alias("one"))
                     .select("text_key", "one.*", (F.col("doc_id") == F.col("one.home")).alias("own")), "shared-pieces")

    # A document whose passages very many others share is compared with them in parts.
    size = F.sum(F.length("piece"))
    large = (pieces.where("NOT own").groupBy("home").agg(F.ceil(size / PART_CHARACTERS).cast("int").alias("parts"))
             .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("own"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("text_key", "offset"), parts).cast("int")))
    calls = (pieces.agg(size).first()[0] or 0) // CALL_CHARACTERS + 1
    return (pieces.join(large, "home", "left").withColumn("part", F.explode(part)).drop("parts")
            .groupBy(F.pmod(F.xxhash64("home", "part"), F.lit(calls)).alias("_call"))
            .applyInArrow(_compare(similarity), _LINK).distinct())


def _places(spans: DataFrame, similarity: float) -> DataFrame:
    """``spans`` with a ``node``: spans of a text that are nearly the same are one."""
    own = Window.partitionBy("text_key").orderBy("start", "end")
    start, end = F.lag("start").over(own), F.lag("end").over(own)
    common = F.least("end", end) - F.greatest("start", start)
    new = F.coalesce(common < similarity * (F.greatest("end", end) - F.least("start", start)), F.lit(True))
    return (spans.withColumn("_new", new.cast("int")).withColumn("_place", F.sum("_new").over(own))
            .select("text_key", "start", "end", F.xxhash64("text_key", "_place").alias("node")))


def _merged(found: DataFrame) -> DataFrame:
    """Overlapping passages of a text that are kept in the same document, as one."""
    own = Window.partitionBy("text_key", "kept_in").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("_new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("_passage", F.sum("_new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_key", "kept_in", "_passage")
            .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end")))


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, start, end, kept_in, removed`` for every passage that documents share.

    Offsets count code points, the end is exclusive.  ``kept_in`` is the id of
    the document that keeps the passage; it is marked ``removed`` in the
    others.  Ids are whole numbers; rows with equal ids are one document, and
    rows without an id take no part.  Null texts and texts of fewer than
    :data:`LEAST_WORDS` words share nothing; a passage that one document repeats
    only within itself is not reported.  Other columns are not read.
    """
    keyed = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
             .where("doc_id IS NOT NULL").withColumn("text_key", F.xxhash64("text")))
    owners = keyed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    texts = written(keyed.join(owners, ["text_key", "doc_id"]).dropDuplicates(["text_key", "doc_id"]), "distinct-texts")
    links = written(_links(texts, similarity), "passage-links")
    copied = texts.where("doc_id != last").select("text_key", _whole("text").alias("one")).where("one IS NOT NULL")
    ours = links.select("text_key", "start", "end")
    theirs = links.select("home_key", "home_start", "home_end")
    places = written(_places(ours.union(theirs).union(copied.select("text_key", "one.*")).distinct(), similarity),
                     "passage-places")

    home = places.toDF("home_key", "home_start", "home_end", "home_node")
    edges = (links.join(places, ["text_key", "start", "end"]).join(home, ["home_key", "home_start", "home_end"])
             .select("node", "home_node").distinct())
    clusters = written(connected_components(edges), "passage-clusters")
    clustered = places.join(clusters, "node", "left").select(
        "text_key", "start", "end", F.coalesce("component", "node").alias("component"))
    kept = (clustered.join(texts.select("text_key", "doc_id"), "text_key").groupBy("component")
            .agg(F.min("doc_id").alias("kept_in")))
    # A text has a passage for each text it is compared with; its copies meet only what is left of them.
    found = _merged(clustered.join(kept, "component").select("text_key", "start", "end", "kept_in").distinct())
    return (keyed.select("doc_id", "text_key").distinct().join(found, "text_key")
            .select("doc_id", "start", "end", "kept_in")
            .withColumn("removed", F.col("doc_id") != F.col("kept_in")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that documents share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
