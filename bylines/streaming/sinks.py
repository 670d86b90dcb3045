"""The current table of a stream, kept by key and safe to replay.

A micro-batch can run twice (after a failure between writing its output and
committing it).  Batch N therefore reads the table that batch N-1 left in slot
(N-1) mod 2, replaces the rows of the keys it updated and writes slot N mod 2.
Spark starts batch N only after N-1 committed, and a replayed batch finds slot
(N-1) mod 2 untouched, so storage stays at two copies of the table.

The slots of a stream lie in a folder named after the stream's own id, which
its checkpoint keeps over restarts.  A stream with a new checkpoint starts a
table of its own beside the older one, and :func:`read_current` reads the
table of the stream that was started last.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.errors import StreamStateError


def _slot(table: str, batch_id: int) -> str:
    return f"{table}/slot-{batch_id % 2}"


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def keyed_table_writer(path: str, key: str, checkpoint: str,
                       build: Callable[[DataFrame], DataFrame] | None = None
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting each batch's rows by ``key``.

    ``build`` turns a batch into the rows to write; the batch is persisted
    while it runs, since it may read the batch more than once.  The table is
    bounded by the number of keys, not by the number of batches.  A missing
    previous table is an error: going on would lose all rows but the batch's.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = _stream_id(spark, checkpoint)
        table = f"{path}/stream-{stream}"
        if batch_id == 0:
            started = spark.range(1).select(F.lit(stream).alias("stream"),
                                            F.current_timestamp().alias("started"))
            started.write.mode("overwrite").parquet(f"{path}/streams/{stream}")
        batch = batch.persist()
        try:
            updates = (build(batch) if build else batch).withColumn("batch_id", F.lit(batch_id))
            if batch_id > 0:
                try:
                    previous = spark.read.parquet(_slot(table, batch_id - 1))
                except AnalysisException as err:
                    raise StreamStateError(_slot(table, batch_id - 1), batch_id - 1) from err
                kept = (previous.join(updates.select(key), key, "left_anti")
                        .withColumn("batch_id", F.lit(batch_id)))
                updates = updates.unionByName(kept)
            updates.write.mode("overwrite").parquet(_slot(table, batch_id))
        finally:
            batch.unpersist()
    return write


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The current table kept by :func:`keyed_table_writer` (one row per key).

    Reads what the latest batch of the latest stream wrote.  ``schema`` (DDL of
    the rows) gives an empty table when no batch has been written yet.
    """
    try:
        latest = (spark.read.parquet(f"{path}/streams/*").orderBy(F.desc("started")).first())
    except AnalysisException:
        latest = None
    slots = []
    for number in (0, 1) if latest else ():
        try:
            slots.append(spark.read.parquet(f"{path}/stream-{latest['stream']}/slot-{number}"))
        except AnalysisException:
            continue
    if not slots:
        if schema is None:
            raise FileNotFoundError(f"no table under {path}")
        return spark.createDataFrame([], schema)
    both = slots[0] if len(slots) == 1 else slots[0].unionByName(slots[1])
    newest = both.agg(F.max("batch_id")).scalar()
    return both.where(F.col("batch_id") == newest).drop("batch_id")
