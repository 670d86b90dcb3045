"""Streams give the batch result after any batching, stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from bylines.operators import metrics, scoring
from bylines.operators.facts import author_facts
from bylines.plans.profiles import author_profiles
from bylines.sources.articles import normalize_articles
from bylines.sources.sinks import write_overwrite
from bylines.streaming import queries as streams
from bylines.streaming.sinks import read_current
from bylines.streaming.sources import article_stream
from tests.builders import article, articles
from tests.reference import canon

AVAILABLE_NOW = {"availableNow": True}


def stream_rows():
    """Articles in arrival order: late rows, repeated rows, invalid rows."""
    rows = []
    for i in range(1, 41):
        authors = ["hot"] if i % 2 else ["hot", f"a{i % 5}"]
        rows.append(article(i, authors, text=" ".join(["w"] * (i % 7 + 1)),
                            published=f"2020-12-{1 + (i * 7) % 28:02d} {i % 24:02d}:00:00",
                            site=f"s{i % 3}", links=["l"] * (i % 4),
                            department=[["d1"], ["d2", "d1"], []][i % 3], sentiment=i / 4))
    rows.append(article(3, ["hot"], published="2020-12-22 03:00:00"))
    rows.append(article(3, ["hot"], published="2020-12-22 03:00:00"))
    rows.append(article(99, ["a1"], text=None))
    rows.append(article(100, ["late"], published="2019-01-01 00:00:00"))
    return rows


def write_files(spark, folder, rows, start, per_file=6):
    for k in range(0, len(rows), per_file):
        articles(spark, rows[k:k + per_file]).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + k:04d}"))


def run_twice(spark, scratch, start, **kwargs):
    """Stream the first half, stop, add the second half, restart; return output."""
    rows = stream_rows()
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    half = len(rows) // 2
    for first_file, part in ((0, rows[:half]), (1000, rows[half:])):
        write_files(spark, src, part, first_file)
        stream = article_stream(spark, src + "/*", max_files_per_trigger=1)
        query = start(stream, out, ckpt, trigger=AVAILABLE_NOW, **kwargs)
        query.awaitTermination()
    batch_facts = author_facts(normalize_articles(articles(spark, rows)))
    return out, batch_facts


def rows_of(df):
    return sorted(map(canon, df.collect()), key=repr)


def test_counts_stream_survives_restart(spark, scratch):
    out, facts = run_twice(spark, scratch, streams.articles_per_author_stream)
    assert rows_of(read_current(spark, out)) == rows_of(metrics.articles_per_author(facts))


def test_trust_score_stream_survives_restart(spark, scratch):
    out, facts = run_twice(spark, scratch, streams.trust_score_stream)
    assert rows_of(read_current(spark, out)) == rows_of(scoring.trust_score(facts))


def test_last_texts_stream_takes_late_rows(spark, scratch):
    out, facts = run_twice(spark, scratch, streams.last_n_texts_stream, n=5)
    assert rows_of(read_current(spark, out)) == rows_of(metrics.last_n_texts(facts, 5))


def test_profile_stream_survives_restart(spark, scratch):
    out, facts = run_twice(spark, scratch, streams.author_profiles_stream, n=5)
    assert rows_of(spark.read.parquet(out)) == rows_of(author_profiles(facts, n=5))


def test_weekly_counts_drop_rows_behind_the_watermark(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    first = [article(1, ["x"], published="2020-12-07 10:00:00"),
             article(2, ["x"], published="2020-12-08 10:00:00"),
             article(3, ["x"], published="2020-12-30 10:00:00")]
    later = [article(4, ["x"], published="2021-01-20 10:00:00")]
    too_late = [article(5, ["x"], published="2020-12-09 10:00:00")]
    write_files(spark, src, first, 0, per_file=3)
    write_files(spark, src, later, 10)
    write_files(spark, src, too_late, 20)
    stream = article_stream(spark, src + "/*", max_files_per_trigger=1)
    streams.weekly_author_counts_watermark(stream, out, ckpt, lateness="3 days",
                                           trigger=AVAILABLE_NOW).awaitTermination()
    got = sorted((str(r.week_start), r.articles) for r in spark.read.parquet(out).collect())
    assert got == [("2020-12-07", 2), ("2020-12-28", 1)]


@pytest.mark.parametrize("n", [0, 1])
def test_profile_stream_small_n(spark, scratch, n):
    out, facts = run_twice(spark, scratch, streams.author_profiles_stream, n=n)
    assert rows_of(spark.read.parquet(out)) == rows_of(author_profiles(facts, n=n))


def replay_last_batch(spark, scratch, start, **kwargs):
    """Run to the end, drop the last commit marker, restart: the batch runs again."""
    rows = stream_rows()
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    write_files(spark, src, rows, 0)
    for _ in range(2):
        stream = article_stream(spark, src + "/*", max_files_per_trigger=2)
        start(stream, out, ckpt, trigger=AVAILABLE_NOW, **kwargs).awaitTermination()
        commits = sorted(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
        for name in (str(commits[-1]), f".{commits[-1]}.crc"):
            marker = os.path.join(ckpt, "commits", name)
            if os.path.exists(marker):
                os.remove(marker)
    stream = article_stream(spark, src + "/*", max_files_per_trigger=2)
    start(stream, out, ckpt, trigger=AVAILABLE_NOW, **kwargs).awaitTermination()
    return out, author_facts(normalize_articles(articles(spark, rows)))


def test_counts_stream_replays_an_uncommitted_batch_once(spark, scratch):
    out, facts = replay_last_batch(spark, scratch, streams.articles_per_author_stream)
    assert rows_of(read_current(spark, out)) == rows_of(metrics.articles_per_author(facts))


def test_profile_stream_replays_an_uncommitted_batch_once(spark, scratch):
    out, facts = replay_last_batch(spark, scratch, streams.author_profiles_stream, n=5)
    assert rows_of(spark.read.parquet(out)) == rows_of(author_profiles(facts, n=5))


def stream_all(spark, src, out, ckpt, start, **kwargs):
    stream = article_stream(spark, src + "/*", max_files_per_trigger=2)
    start(stream, out, ckpt, trigger=AVAILABLE_NOW, **kwargs).awaitTermination()


@pytest.mark.parametrize("start", [streams.articles_per_author_stream, streams.last_n_texts_stream,
                                   streams.trust_score_stream])
def test_a_missing_previous_table_stops_the_stream(spark, scratch, start):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    write_files(spark, src, stream_rows()[:6], 0)
    stream_all(spark, src, out, ckpt, start)
    os.rename(out, out + "-lost")
    write_files(spark, src, stream_rows()[6:12], 100)
    with pytest.raises(StreamingQueryException, match="missing"):
        stream_all(spark, src, out, ckpt, start)


def test_a_new_checkpoint_never_shows_the_older_table(spark, scratch):
    src, less, out = (os.path.join(scratch, p) for p in ("src", "less", "out"))
    write_files(spark, src, stream_rows(), 0)
    stream_all(spark, src, out, os.path.join(scratch, "first"), streams.articles_per_author_stream)
    write_files(spark, less, [article(1, ["only"])], 0)
    stream_all(spark, less, out, os.path.join(scratch, "second"), streams.articles_per_author_stream)
    assert rows_of(read_current(spark, out)) == rows_of(spark.createDataFrame([("only", 1)], "author string, articles long"))


def test_profile_stream_keeps_what_only_the_store_has(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    write_overwrite(spark.createDataFrame(
        [("hot", 1, "call back"), ("retired", 7, "keep")], "_id string, articles long, editor_note string"), out)
    write_files(spark, src, stream_rows(), 0, per_file=20)
    stream_all(spark, src, out, ckpt, streams.author_profiles_stream, n=5)
    stored = {row["_id"]: row for row in spark.read.parquet(out).collect()}
    assert (stored["retired"]["articles"], stored["retired"]["editor_note"]) == (7, "keep")
    assert (stored["hot"]["articles"], stored["hot"]["editor_note"]) == (42, "call back")
    assert stored["late"]["editor_note"] is None
