"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with equal texts form a group and stay in one shard, unless the
group would fill a large part of one; such a group is dealt out in pieces.
Small groups are packed as a fixed number of parcels.  Each parcel or piece,
largest first, goes to the shard where the dot product of its size vector with
the shard's remaining capacity is highest.  The packing sees a few thousand
vectors whatever the size of the corpus; documents never leave the executors.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.llm.byte_bpe import read_ranks
from bylines.llm.pretokens import RankEncoding, read_bytes, vocabulary_path
from bylines.session import materialize

SHARDS = 40

#: Parcels of small groups per shard: the finest step of the balance.
PARCELS_PER_SHARD = 256
#: A group with more than this share of a shard is dealt out in pieces of it.
LARGE_GROUP = 0.1
#: Bytes that each document takes beside its text.
OVERHEAD_BYTES = 16
#: Bytes matter most: shards are read and stored by size.
WEIGHTS = np.array([4.0, 1.0, 1.0])

#: Documents numbered together within a shard.
LANE_ROWS = 100_000

_SIZES = ("size", "tokens", "rows")


@functools.lru_cache(maxsize=4)
def _encoding(vocabulary: bytes) -> RankEncoding:
    return RankEncoding(read_ranks(vocabulary))


def _tokens(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text by the ranks of a vocabulary file."""
    data = read_bytes(vocabulary)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(data).encode
        return pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return count(text)


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``items``, a matrix of non-negative size vectors."""
    sizes = items / np.maximum(items.sum(0) / shards, 1e-9)
    left = np.ones((shards, items.shape[1]))
    placed = np.zeros(len(items), np.int64)
    for item in np.argsort(-sizes.max(1), kind="stable"):
        placed[item] = np.argmax((left * WEIGHTS) @ sizes[item])
        left[placed[item]] -= sizes[item]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
                  vocabulary: str | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``slot`` numbers the documents of a shard from 0 without gaps.  Null texts
    count as empty ones; repeated rows are placed each.  Tokens are those of
    the rank file ``vocabulary`` (default: a byte-level one of ``TOKENIZER_DIR``).
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    measured = materialize(docs.select(
        F.col(doc_id), (F.octet_length(body) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("_group"),
        _tokens(body, vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")).alias("tokens")))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = measured.agg(*sums).first()
    if not total["rows"]:
        return measured.select(F.col(doc_id), "size", "text_crc32", F.lit(0).alias("shard"),
                               F.lit(0).cast("long").alias("slot"))
    most = {name: max(total[name] * LARGE_GROUP / shards, 1) for name in _SIZES}

    # At most 3 * shards / LARGE_GROUP groups can be this large.
    groups = measured.groupBy("_group").agg(*sums)
    share = F.greatest(*(F.col(name) / most[name] for name in _SIZES))
    large = groups.where((share > 1) & (F.col("rows") > 1)).select(
        "_group", F.ceil(F.least(share, "rows")).cast("int").alias("pieces")).orderBy("_group").collect()
    parcels = shards * PARCELS_PER_SHARD
    firsts = parcels + np.cumsum([0, *(row["pieces"] for row in large)])
    dealt = F.broadcast(spark.createDataFrame(
        [(row["_group"], row["pieces"], int(first)) for row, first in zip(large, firsts, strict=False)],
        "_group long, pieces int, first int"))
    spread = F.xxhash64(F.col(doc_id), F.lit(1))
    parcelled = measured.join(dealt, "_group", "left").withColumn("_item", F.coalesce(
        F.col("first") + F.pmod(spread, F.col("pieces")), F.pmod("_group", F.lit(parcels))).cast("int"))

    items = parcelled.groupBy("_item").agg(*sums).orderBy("_item").collect()
    placed = pack(np.array([[row[name] for name in _SIZES] for row in items], float), shards)
    places = F.broadcast(spark.createDataFrame(
        [(row["_item"], int(shard)) for row, shard in zip(items, placed, strict=True)],
        "_item int, shard int"))

    lanes = max(1, total["rows"] // (shards * LANE_ROWS))
    located = (parcelled.join(places, "_item")
               .withColumn("_lane", F.pmod(F.xxhash64(F.col(doc_id), "text_crc32"), F.lit(lanes))))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(located.groupBy("shard", "_lane").agg(F.count("*").alias("n"))
                          .select("shard", "_lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    in_lane = F.row_number().over(Window.partitionBy("shard", "_lane").orderBy(doc_id, "text_crc32"))
    return (located.withColumn("_in_lane", in_lane).join(offsets, ["shard", "_lane"])
            .select(doc_id, "size", "text_crc32", "shard",
                    (F.col("_before") + F.col("_in_lane") - 1).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
