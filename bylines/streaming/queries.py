"""Streaming versions of the profile metrics.

Each function takes a stream of canonical articles (see
:func:`bylines.streaming.sources.article_stream`), starts a streaming query
with its progress and state in ``checkpoint`` and returns the query.  Stopping
and restarting a query with the same checkpoint neither loses nor double
counts a row, and rows may arrive in any order and batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bylines.functions.time import epoch_micros_sql, iso_date_sql
from bylines.operators.facts import author_facts
from bylines.operators.metrics import latest_rows
from bylines.operators.scoring import scores_from_totals
from bylines.plans.profiles import merge_profile_cells, profile_cells, profiles_from_parts
from bylines.sources.sinks import upsert_merge_into
from bylines.sources.versions import merge_version
from bylines.streaming.sinks import keyed_table_writer

#: Week windows start on Mondays: the epoch (1970-01-01) was a Thursday.
WEEK_OFFSET = "4 days"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def articles_per_author_stream(articles: DataFrame, output: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Running fact counts per author, upserted by author after each batch.

    A streaming aggregation keeps one count per author in the state store
    (partial counts per task, then one shuffle).  Read the current table
    with :func:`bylines.streaming.sinks.read_current`.
    """
    counts = author_facts(articles).groupBy("author").agg(F.count(F.lit(1)).alias("articles"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        keyed_table_writer(output, "author", checkpoint))
    return _start(writer, checkpoint, trigger)


def trust_score_stream(articles: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Trust scores over all authors seen so far, upserted by author after each batch.

    The state store keeps each author's fact count and link sum; every
    batch rescoring uses the complete per-author table, because a new
    article can move the cohort mean and so every author's score.
    """
    totals = (author_facts(articles).groupBy("author")
              .agg(F.count(F.lit(1)).alias("articles"), F.sum("link_count").alias("links")))

    def score(batch: DataFrame) -> DataFrame:
        with_means = batch.select("author", "articles",
                                  (F.col("links") / F.col("articles")).alias("avg_links"))
        return scores_from_totals(with_means).select("author", "score")

    writer = totals.writeStream.outputMode("complete").foreachBatch(
        keyed_table_writer(output, "author", checkpoint, build=score))
    return _start(writer, checkpoint, trigger)


LATEST_STATE = T.StructType([
    T.StructField("micros", T.ArrayType(T.LongType())),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.IntegerType())),
])
LATEST_OUTPUT = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.IntegerType())),
])


def _keep_latest(n: int):
    """Group-state function keeping an author's N latest texts.

    The group's new rows arrive as an iterator of chunks; each chunk is
    trimmed to its N latest before merging, so memory stays at N rows plus
    one chunk however many rows the author has.
    """
    columns = ["micros", "ids", "dates", "words"]
    casts = {"micros": int, "ids": int, "dates": str, "words": int}

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = None
        if state.exists:
            kept = pd.DataFrame(dict(zip(columns, state.get)))
        for chunk in chunks:
            merged = chunk[columns] if kept is None else pd.concat([kept, chunk[columns]],
                                                                   ignore_index=True)
            kept = merged.sort_values(["micros", "ids"], kind="stable").tail(n)
        kept = kept.sort_values(["micros", "ids"], kind="stable")
        values = {c: [casts[c](v) for v in kept[c].tolist()] for c in columns}
        state.update(tuple(values[c] for c in columns))
        yield pd.DataFrame({"author": [key[0]], "dates": [values["dates"]],
                            "words": [values["words"]]})

    return update


LATEST_ROW = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("micros", T.LongType()),
    T.StructField("ids", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("words", T.IntegerType()),
])


def _trim_partition(n: int):
    """``mapInPandas`` function keeping each author's N latest rows of a partition.

    Stateless and applied before the shuffle by author, so a byline holding
    a third of a batch sends at most N rows per input partition to its
    stateful task.
    """
    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            merged = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            kept = (merged.sort_values(["author", "micros", "ids"], kind="stable")
                    .groupby("author", sort=False).tail(n))
        if kept is not None and len(kept):
            yield kept

    return trim


def last_n_texts_stream(articles: DataFrame, output: str, checkpoint: str, n: int = 5,
                        trigger: dict | None = None) -> StreamingQuery:
    """Each author's N latest texts, late rows included, upserted by author per batch.

    The per-author state holds at most N texts; a late row enters the list
    when its (effective time, article_id) is among the author's latest N.
    Each input partition is first trimmed to N rows per author.
    """
    rows = author_facts(articles).selectExpr(
        "author", f"{epoch_micros_sql('ts')} AS micros", "article_id AS ids",
        f"{iso_date_sql('ts')} AS dates", "word_count AS words")
    if n > 0:
        rows = rows.mapInPandas(_trim_partition(n), LATEST_ROW)
    latest = rows.groupBy("author").applyInPandasWithState(
        _keep_latest(n), LATEST_OUTPUT, LATEST_STATE, "update", GroupStateTimeout.NoTimeout)
    texts = latest.select("author", F.transform(
        F.arrays_zip("dates", "words"),
        lambda t: F.struct(t["dates"].alias("date"), t["words"].alias("words"))).alias("lastTexts"))
    writer = texts.writeStream.outputMode("update").foreachBatch(
        keyed_table_writer(output, "author", checkpoint))
    return _start(writer, checkpoint, trigger)


def _start_profile_stream(articles: DataFrame, checkpoint: str, n: int, trigger: dict | None,
                          deliver: Callable[[DataFrame, str, int], None]) -> StreamingQuery:
    """Keep the profiles of all articles seen so far and hand them to ``deliver`` after each batch.

    Each batch is reduced with the batch plans to mergeable parts (the
    profile cells and the N latest rows per author), merged with the
    previous state and written as the new state; the profiles are then rebuilt
    from that state.  State alternates between two slots under
    ``<checkpoint>/profile-state``: batch N reads slot (N-1) mod 2 and writes
    slot N mod 2.  Spark starts batch N only after batch N-1 committed, and a
    replayed batch N finds slot (N-1) mod 2 untouched, so replays neither
    lose nor double count rows, and storage stays at two state versions.  The
    state is bounded by authors times weekdays, sites, departments and N, not
    by the number of articles.

    ``deliver`` takes the written profiles, the slot's folder and the batch
    number.  It may run again for the same batch.
    """
    state_root = f"{checkpoint}/profile-state"
    facts = author_facts(articles)

    def slot(batch_id: int) -> str:
        return f"{state_root}/slot-{batch_id % 2}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            cells = profile_cells(batch)
            latest = latest_rows(batch, n) if n > 0 else None
            if batch_id > 0:
                previous = slot(batch_id - 1)
                try:
                    cells = cells.unionByName(spark.read.parquet(f"{previous}/cells"))
                    if latest is not None:
                        latest = latest.unionByName(spark.read.parquet(f"{previous}/latest"))
                except AnalysisException as err:
                    raise RuntimeError(f"profile state of batch {batch_id - 1} is missing "
                                       f"under {state_root}") from err
            current = slot(batch_id)
            merge_profile_cells(cells).write.mode("overwrite").parquet(f"{current}/cells")
            if latest is not None:
                latest_rows(latest, n).write.mode("overwrite").parquet(f"{current}/latest")
        finally:
            batch.unpersist()
        profiles = profiles_from_parts(
            spark.read.parquet(f"{current}/cells"),
            spark.read.parquet(f"{current}/latest") if latest is not None else None, n=n)
        profiles.write.mode("overwrite").parquet(f"{current}/profiles")
        deliver(spark.read.parquet(f"{current}/profiles"), current, batch_id)

    return _start(facts.writeStream.foreachBatch(merge), checkpoint, trigger)


def author_profiles_stream(articles: DataFrame, output: str, checkpoint: str, n: int = 5,
                           trigger: dict | None = None) -> StreamingQuery:
    """Whole profiles kept current in the table at ``output``, merged by ``_id`` per batch.

    Rows and columns that only the table has, such as editors' notes, stay.
    The table's files are replaced with each batch; where others read it
    meanwhile, use :func:`author_profiles_stream_into_store`.
    """
    def replace(profiles: DataFrame, folder: str, batch_id: int) -> None:
        upsert_merge_into(profiles, output, staged=f"{folder}/merged", batch_id=batch_id)

    return _start_profile_stream(articles, checkpoint, n, trigger, replace)


def author_profiles_stream_into_store(articles: DataFrame, store: str, checkpoint: str, n: int = 5,
                                      trigger: dict | None = None) -> StreamingQuery:
    """Whole profiles kept current in a profile store that others read and edit meanwhile.

    ``store`` is a table of :mod:`bylines.sources.versions`.  Each batch merges
    the profiles into its current version by ``_id`` and publishes the result
    in one step, so editors' changes made between batches stay and readers
    only ever meet the store as a finished batch left it.  A batch that runs
    again publishes the same profiles again.
    """
    def publish(profiles: DataFrame, folder: str, batch_id: int) -> None:
        merge_version(profiles, store)

    return _start_profile_stream(articles, checkpoint, n, trigger, publish)


def weekly_author_counts_watermark(articles: DataFrame, output: str, checkpoint: str,
                                   lateness: str = "3 days",
                                   trigger: dict | None = None) -> StreamingQuery:
    """Weekly fact counts per author over event time, closed after ``lateness``.

    Weeks run Monday to Sunday in UTC.  A week's row is appended once the
    watermark (latest event time seen minus ``lateness``) passes its end.
    Spark drops a row whose event time is behind the watermark of the
    previous micro-batch, so a row arriving after its week was closed is
    never counted.  Output: ``author, week_start, articles`` in a Parquet
    folder.
    """
    facts = author_facts(articles)
    weekly = (facts.selectExpr("author", f"timestamp_micros({epoch_micros_sql('ts')}) AS event_time")
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "7 days", "7 days", WEEK_OFFSET).alias("week"), "author")
              .agg(F.count(F.lit(1)).alias("articles")))
    start_day = F.floor(F.unix_seconds(F.col("week.start")) / F.lit(86400)).cast("int")
    rows = weekly.select("author", F.date_from_unix_date(start_day).alias("week_start"), "articles")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)
