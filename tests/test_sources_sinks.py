"""Schema checks, the empty-source guard, quarantine and the three writers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bylines.errors import (
    ArticleSchemaError,
    EmptySourceError,
    KeyedWriteError,
    UnknownMetricError,
)
from bylines.operators.facts import author_facts, quarantine_invalid_articles
from bylines.plans.checked import read_checked_facts, read_checked_quarantine, write_checked_articles
from bylines.plans.profiles import author_profiles
from bylines.sources.articles import (
    check_article_schema,
    normalize_articles,
    read_articles,
    require_non_empty,
)
from bylines.sources.sinks import (
    write_overwrite,
    write_upsert_merge,
    write_upsert_replace,
)
from tests.builders import RAW_ARTICLE_SCHEMA, article, articles


def test_schema_check_names_every_bad_column(spark):
    df = articles(spark, [article(1, ["x"])]).drop("links").withColumn("text", F.lit(1))
    with pytest.raises(ArticleSchemaError) as err:
        normalize_articles(df)
    assert set(err.value.problems) == {"links", "text"}


def test_schema_accepts_either_sentiment_spelling_and_zone_less_times(spark):
    df = (articles(spark, [article(1, ["x"], published="2020-12-07 00:30:00")])
          .withColumnRenamed("sentimens", "sentiments")
          .withColumn("published_time", F.col("published_time").cast("timestamp_ntz")))
    checks = {c.column: (c.found, c.ok) for c in check_article_schema(df.schema)}
    assert checks["sentiment"] == ("sentiments", True)
    both = df.withColumn("sentimens", F.lit(2.0))
    checks = {c.column: (c.found, c.ok) for c in check_article_schema(both.schema)}
    assert checks["sentiment"] == ("sentimens", True)


def test_zone_less_times_are_read_as_utc(spark):
    ntz = articles(spark, [article(1, ["x"], published="2020-12-07 00:30:00")]).select(
        "article_id", "authors", "text",
        F.lit("2020-12-07 00:30:00").cast("timestamp_ntz").alias("published_time"),
        F.lit(None).cast("timestamp_ntz").alias("crawl_time"),
        "news_site", "links", "department", F.col("sentimens").alias("sentiments"))
    ts = author_facts(normalize_articles(ntz)).collect()[0].ts
    assert str(ts) == "2020-12-07 00:30:00"


def test_empty_source_is_an_error(spark):
    with pytest.raises(EmptySourceError):
        require_non_empty(spark.createDataFrame([], RAW_ARTICLE_SCHEMA))


def test_json_source_is_read_with_the_declared_schema(spark, scratch):
    articles(spark, [article(1, ["x"]), article(2, ["y"])]).write.json(scratch + "/a")
    df = read_articles(spark, scratch + "/a", fmt="json")
    assert df.count() == 2 and df.schema["published_time"].dataType.simpleString() == "timestamp_ntz"


def test_quarantine_reasons_in_check_order(spark):
    rows = [article(1, None, text=None, published=None, crawled=None, site=None, links=None,
                    department=None, sentiment=None),
            article(2, ["x"], department=[]), article(3, ["x"], sentiment=None),
            article(3, ["x"], sentiment=None)]
    got = sorted((r.article_id, r.reasons) for r in
                 quarantine_invalid_articles(normalize_articles(articles(spark, rows))).collect())
    assert got == [(1, ["authors", "text", "time", "news_site", "links", "department",
                        "sentiment"]), (3, ["sentiment"]), (3, ["sentiment"])]


def test_checked_table_splits_valid_and_quarantined(spark, scratch):
    rows = [article(1, ["x"]), article(2, ["y"], text=None)]
    write_checked_articles(normalize_articles(articles(spark, rows)), scratch + "/c")
    assert [r.author for r in read_checked_facts(spark, scratch + "/c").collect()] == ["x"]
    bad = read_checked_quarantine(spark, scratch + "/c").collect()
    assert [(r.article_id, r.reasons) for r in bad] == [(2, ["text"])]


def test_unknown_metric_is_an_error(spark):
    facts = author_facts(normalize_articles(articles(spark, [article(1, ["x"])])))
    with pytest.raises(UnknownMetricError):
        author_profiles(facts, metrics=["articles", "nope"])


def test_selected_metrics_keep_profile_order(spark):
    facts = author_facts(normalize_articles(articles(spark, [article(1, ["x"])])))
    assert author_profiles(facts, metrics=["lastTexts", "articles"]).columns == [
        "_id", "articles", "lastTexts"]


TARGET = [("a", 1, "x"), ("b", 2, "y")]
INCOMING = [("b", 5), ("c", 7)]


def seeded(spark, path):
    spark.createDataFrame(TARGET, "_id string, articles bigint, note string").write.parquet(path)
    return spark.createDataFrame(INCOMING, "_id string, articles bigint")


def target_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_overwrite_replaces_everything(spark, scratch):
    incoming = seeded(spark, scratch + "/t")
    write_overwrite(incoming, scratch + "/t")
    assert target_rows(spark, scratch + "/t") == [("b", 5), ("c", 7)]


def test_upsert_merge_in_place_keeps_other_fields(spark, scratch):
    incoming = seeded(spark, scratch + "/t")
    write_upsert_merge(incoming, scratch + "/t")
    assert target_rows(spark, scratch + "/t") == [("a", 1, "x"), ("b", 5, "y"), ("c", 7, None)]


def test_upsert_merge_takes_incoming_nulls(spark, scratch):
    seeded(spark, scratch + "/t")
    incoming = spark.createDataFrame([("a", None)], "_id string, articles bigint")
    write_upsert_merge(incoming, scratch + "/t")
    assert target_rows(spark, scratch + "/t")[0] == ("a", None, "x")


def test_upsert_replace_in_place(spark, scratch):
    incoming = seeded(spark, scratch + "/t")
    write_upsert_replace(incoming, scratch + "/t")
    assert target_rows(spark, scratch + "/t") == [("a", 1, "x"), ("b", 5, None), ("c", 7, None)]


def test_upsert_into_new_version_leaves_source_untouched(spark, scratch):
    incoming = seeded(spark, scratch + "/t")
    write_upsert_merge(incoming, scratch + "/v2", source=scratch + "/t")
    assert target_rows(spark, scratch + "/t") == sorted(TARGET)
    assert target_rows(spark, scratch + "/v2") == [("a", 1, "x"), ("b", 5, "y"), ("c", 7, None)]


def test_upsert_into_missing_target_writes_incoming(spark, scratch):
    incoming = spark.createDataFrame(INCOMING, "_id string, articles bigint")
    write_upsert_replace(incoming, scratch + "/new")
    assert target_rows(spark, scratch + "/new") == [("b", 5), ("c", 7)]


def test_failed_keyed_write_keeps_the_merged_rows(spark, scratch):
    incoming = seeded(spark, scratch + "/t")
    with pytest.raises(KeyedWriteError) as err:
        write_upsert_merge(incoming, scratch + "/t", options={"parquet.block.size": "not-a-number"})
    staged = sorted(tuple(r) for r in spark.read.parquet(err.value.staged_path).collect())
    assert staged == [("a", 1, "x"), ("b", 5, "y"), ("c", 7, None)]


def test_declared_ddl_schema_reads_without_metadata(spark, scratch):
    articles(spark, [article(1, ["x"])]).write.parquet(scratch + "/a")
    ddl = ("article_id bigint, authors array<string>, text string, published_time timestamp, "
           "crawl_time timestamp, news_site string, links array<string>, "
           "department array<string>, sentimens double")
    df = read_articles(spark, scratch + "/a", schema=ddl)
    assert df.count() == 1 and df.columns[-1] == "sentiment"
