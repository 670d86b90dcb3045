"""Extreme ids, empty exports and sessions far from UTC."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bylines import jobs
from bylines.errors import EmptySourceError
from bylines.functions.time import iso_date_sql
from bylines.operators.approx import approx_heavy_bylines
from bylines.operators.facts import author_facts
from bylines.operators.quality import latest_crawl_per_url
from bylines.plans.profiles import author_profiles
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles, rule_articles


def test_the_latest_crawl_may_have_any_id_and_time(spark):
    top, low = 2**63 - 1, -2**63
    rows = spark.createDataFrame(
        [("a", 1, 10**15), ("a", top, 10**15), ("b", low, -10**15), ("b", top, -2 * 10**15), ("c", low, 5)],
        "long_url string, article_id long, micros long").selectExpr(
        "long_url", "article_id", "timestamp_micros(micros) AS crawl_time")
    found = latest_crawl_per_url(rows).select("long_url", "article_id", F.expr("unix_micros(crawl_time)"), "versions")
    assert sorted(map(tuple, found.collect())) == [
        ("a", top, 10**15, 2), ("b", low, -10**15, 2), ("c", low, 5, 1)]


def test_dates_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # it skipped 2011-12-30
    try:
        day = spark.sql("SELECT TIMESTAMP_NTZ '2011-12-30 10:00:00' AS ts").selectExpr(iso_date_sql("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2011-12-30"


@pytest.mark.parametrize("rows", [[], [article(1, ["a"], text=None)]])
def test_exports_without_usable_rows(spark, scratch, rows):
    articles(spark, rows).write.parquet(os.path.join(scratch, "news_articles.parquet"))
    assert jobs.author_facts(spark, scratch).count() == 0
    assert approx_heavy_bylines(jobs.author_facts(spark, scratch)).count() == 0
    if rows:
        assert jobs.author_profiles_selected(spark, scratch).count() == 0
    else:
        with pytest.raises(EmptySourceError):
            jobs.author_profiles_selected(spark, scratch)


def test_restricted_profiles_equal_those_of_everyone(spark):
    facts = author_facts(normalize_articles(rule_articles(spark)))
    only = spark.createDataFrame([("Ole Brandt",)], "author string")
    restricted = author_profiles(facts, authors=only).collect()
    assert restricted == author_profiles(facts).where("_id = 'Ole Brandt'").collect()


def test_stored_facts_carry_no_text(spark, scratch):
    rule_articles(spark).write.parquet(os.path.join(scratch, "news_articles.parquet"))
    facts = jobs.author_facts(spark, scratch)
    assert "text" not in facts.columns
    assert facts.groupBy("author").count().count() == 3
