"""A profile store that is read and edited while a stream writes into it."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from bylines.operators.facts import author_facts
from bylines.plans.profiles import author_profiles
from bylines.sources import sinks, versions
from bylines.sources.articles import normalize_articles
from bylines.sources.sinks import upsert_merge_frames
from bylines.sources.versions import merge_version, publish_version, read_version
from bylines.streaming import queries as streams
from tests.builders import articles
from tests.test_streaming import rows_of, stream_all, stream_rows, write_files

STORE = "_id string, articles long, editor_note string, desk_verified boolean"


def stored(spark):
    """Made-up store documents: one byline that the stream has, one that it hasn't."""
    return spark.createDataFrame([("hot", 1, "call back", True), ("retired", 7, "keep", None)], STORE)


def paths(scratch):
    return (os.path.join(scratch, name) for name in ("src", "store", "ckpt"))


def expected(spark, rows, store):
    facts = author_facts(normalize_articles(articles(spark, rows)))
    return rows_of(upsert_merge_frames(store, author_profiles(facts, n=5)))


def test_readers_keep_their_version_and_never_see_an_unpublished_one(spark, scratch):
    store = os.path.join(scratch, "store")
    with pytest.raises(FileNotFoundError):
        read_version(spark, store)
    publish_version(stored(spark), store)
    before = read_version(spark, store)
    spark.range(3).write.parquet(f"{store}/data/unpublished")
    os.makedirs(f"{store}/published/000000000001/_temporary")
    assert rows_of(read_version(spark, store)) == rows_of(stored(spark))
    os.rename(f"{store}/published/000000000001", os.path.join(scratch, "set-aside"))
    merge_version(spark.createDataFrame([("hot", "done")], "_id string, editor_note string"), store)
    assert rows_of(before) == rows_of(stored(spark))
    after = {row["_id"]: (row["articles"], row["editor_note"], row["desk_verified"]) for row in read_version(spark, store).collect()}
    assert after == {"hot": (1, "done", True), "retired": (7, "keep", None)}


def test_every_batch_leaves_a_whole_store_with_the_editors_changes(spark, scratch):
    src, store, ckpt = paths(scratch)
    publish_version(stored(spark), store)
    rows, edited = stream_rows(), stored(spark)
    for start in range(0, len(rows), 15):
        write_files(spark, src, rows[start:start + 15], start, per_file=15)
        stream_all(spark, src, store, ckpt, streams.author_profiles_stream_into_store)
        assert rows_of(read_version(spark, store)) == expected(spark, rows[:start + 15], edited)
        note = spark.createDataFrame([("hot", f"note {start}"), ("retired", None)], "_id string, editor_note string")
        merge_version(note, store)
        edited = upsert_merge_frames(edited, note).select(*edited.columns)


@pytest.mark.parametrize("where, step, after", [
    (streams, "merge_profile_cells", False), (streams, "profiles_from_parts", False), (versions, "upsert_merge_frames", False),
    (versions, "_latest", False), (versions, "publish_version", False), (streams, "merge_version", True)])
def test_a_stop_at_any_step_loses_nothing(spark, scratch, monkeypatch, where, step, after):
    src, store, ckpt = paths(scratch)
    publish_version(stored(spark), store)
    rows = stream_rows()
    write_files(spark, src, rows[:20], 0, per_file=20)
    stream_all(spark, src, store, ckpt, streams.author_profiles_stream_into_store)
    write_files(spark, src, rows[20:], 100, per_file=40)
    real = getattr(where, step)

    def stopped(*args, **kwargs):
        if after:
            real(*args, **kwargs)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(where, step, stopped)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            stream_all(spark, src, store, ckpt, streams.author_profiles_stream_into_store)
    assert rows_of(read_version(spark, store)) == expected(spark, rows if after else rows[:20], stored(spark))
    stream_all(spark, src, store, ckpt, streams.author_profiles_stream_into_store)
    assert rows_of(read_version(spark, store)) == expected(spark, rows, stored(spark))


@pytest.mark.parametrize("left", ["nothing", "a part", "all"])
def test_a_stop_while_a_plain_table_is_replaced_loses_nothing(spark, scratch, monkeypatch, left):
    src, out, ckpt = paths(scratch)
    sinks.write_overwrite(stored(spark), out)
    rows = stream_rows()
    write_files(spark, src, rows, 0, per_file=50)
    real = sinks.write_overwrite

    def stopped(df, path, *args, **kwargs):
        if path != out:
            return real(df, path, *args, **kwargs)
        os.rename(out, os.path.join(scratch, "before"))
        if left != "nothing":
            real(df.where("_id = 'hot'") if left == "a part" else df, path)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_overwrite", stopped)
        with pytest.raises(StreamingQueryException, match="merged rows are kept"):
            stream_all(spark, src, out, ckpt, streams.author_profiles_stream)
    stream_all(spark, src, out, ckpt, streams.author_profiles_stream)
    assert rows_of(spark.read.parquet(out)) == expected(spark, rows, stored(spark))
