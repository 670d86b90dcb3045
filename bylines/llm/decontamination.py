"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it.
Items are therefore partitioned by size, and for each size class documents are
seen as overlapping windows of twice that size: wherever an item stands, some
window holds all of it and resembles it enough for MinHash to meet it.
Containment is then verified exactly on shingles.

A bitmap of fixed size, filled from all items, tells each task which shingles
can matter at all.  Windows are hashed by these alone, so that they resemble an
item however much else they hold.  The bitmap lets nothing slip through; a
larger benchmark only makes it less selective.

The size of an item counts every shingle, and for one that repeats itself also
without the repeats, since a document may hold it either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.shingles import (SIMILARITY, hash_functions, minhash, mix, shingle_hashes,
                                  word_hashes)
from bylines.session import materialize

#: Share of an item's shingles that a document must hold.
CONTAINMENT = SIMILARITY

#: Hash functions per window.  The least similar pair that counts, an item just
#: above half its class that is four fifths there, has a Jaccard similarity of
#: 0.19 with its window and is missed with probability 0.81 ** 64, one in a million.
HASHES = 64

#: Bits of the bitmap, as a power of two.
BITMAP_BITS = 23

_FUNCTIONS = hash_functions(HASHES)
_ARRAY = T.ArrayType(T.LongType())
_WINDOW = T.StructType([T.StructField("hits", _ARRAY), T.StructField("keys", _ARRAY)])


def _bit(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def size_class(count: int) -> int:
    """Items of ``2 ** (c - 1) + 1`` to ``2 ** c`` shingles are in class ``c``."""
    return max(count - 1, 0).bit_length()


def window_keys(shingles: np.ndarray, size: int) -> np.ndarray:
    """One key for each hash function, comparable within a size class."""
    place = np.arange(HASHES, dtype=np.uint64) + np.uint64(size * HASHES)
    return mix(minhash(shingles, _FUNCTIONS) ^ mix(place))


@F.arrow_udf(T.StructType([T.StructField("shingles", _ARRAY), T.StructField("keys", _ARRAY),
                           T.StructField("sizes", T.ArrayType(T.IntegerType()))]))
def _item_index(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        every = shingle_hashes(word_hashes(text.as_py()))
        shingles = np.unique(every)
        sizes = range(size_class(len(shingles)), size_class(len(every)) + 1) if len(every) else ()
        keys = np.concatenate([window_keys(shingles, size) for size in sizes]) if sizes else shingles
        rows.append({"shingles": shingles.view(np.int64), "keys": keys.view(np.int64), "sizes": list(sizes)})
    return pa.array(rows, pa.struct([("shingles", pa.list_(pa.int64())),
                                     ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))]))


def _bitmap(values: DataFrame) -> np.ndarray:
    """Packed bits of all values of a one-column frame; at most ``2 ** BITMAP_BITS`` rows arrive."""
    bit = F.shiftrightunsigned(F.col(values.columns[0]), 64 - BITMAP_BITS).cast("int")
    set_bits = values.select(bit.alias("bit")).distinct().toArrow().column("bit").to_numpy()
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[set_bits] = True
    return np.packbits(bits)


def _matching_windows(shingles: np.ndarray, sizes: list[int], known: np.ndarray,
                      known_keys: np.ndarray) -> list[dict]:
    """The windows of a text that can hold an item, with the shingles and keys that items share."""
    hit = known[_bit(shingles)]
    before = np.concatenate([[0], np.cumsum(hit)])
    found = []
    for size in sizes:
        step = 1 << size
        least = max(CONTAINMENT * (step // 2 + 1), 1)
        starts = np.arange(0, max(len(shingles) - step, 0) + step, step)
        ends = np.minimum(starts + 2 * step, len(shingles))
        for at in np.flatnonzero(before[ends] - before[np.minimum(starts, len(shingles))] >= least):
            window = slice(starts[at], ends[at])
            shared = np.unique(shingles[window][hit[window]])
            keys = window_keys(shared, size)
            keys = keys[known_keys[_bit(keys)]]
            if len(keys):
                found.append({"hits": shared.view(np.int64),
                              "keys": keys.view(np.int64)})
    return found


def find_items(docs: DataFrame, items: DataFrame, doc_id: Column | str = "doc_id",
               item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, containment`` for every item that a document holds.

    Texts compare by words, whatever their case and punctuation.  Items of
    fewer than five words have no shingle and are never found; null and empty
    texts hold nothing.  Repeated rows of either side give one row per pair of
    ids.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    indexed = materialize(items.select(F.col(item_id).alias("item_id"),
                                       _item_index(F.col(text)).alias("index"))
                          .select("item_id", "index.*").where("size(shingles) > 0")
                          .withColumn("_item", F.monotonically_increasing_id()))
    sizes = sorted(row["size"] for row in indexed.select(F.explode("sizes").alias("size")).distinct().collect())
    known = _bitmap(indexed.select(F.explode("shingles")))
    known_keys = _bitmap(indexed.select(F.explode("keys")))

    @F.arrow_udf(T.ArrayType(_WINDOW))
    def windows(texts: pa.Array) -> pa.Array:
        bits, key_bits = (np.unpackbits(packed).view(bool) for packed in (known, known_keys))
        return pa.array([_matching_windows(shingle_hashes(word_hashes(text.as_py())), sizes, bits, key_bits)
                         for text in texts],
                        pa.list_(pa.struct([("hits", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])))

    seen = materialize(docs.select(doc_id.alias("doc_id"), F.explode(windows(F.col(text))).alias("window"))
                       .select("doc_id", "window.*")
                       .withColumn("_window", F.monotonically_increasing_id()))
    pairs = (seen.select("_window", F.explode("keys").alias("key"))
             .join(indexed.select("_item", F.explode("keys").alias("key")), "key")
             .select("_window", "_item").distinct())
    share = F.size(F.array_intersect("hits", "shingles")) / F.size("shingles")
    return (pairs.join(seen.select("_window", "doc_id", "hits"), "_window")
            .join(indexed.select("_item", "item_id", "shingles"), "_item")
            .select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, columns unchanged."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = find_items(docs, items, doc_id=key).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, (docs["doc_id"].eqNullSafe(F.col("_found.id")))
                     & (F.xxhash64(docs["text"]) == F.col("_found.text")), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
