"""Data-quality reports on small built tables."""

from __future__ import annotations

from datetime import datetime, timezone

from bylines.operators.quality import latest_crawl_per_url


def test_latest_crawl_breaks_ties_by_larger_id_and_counts_versions(spark):
    def at(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)

    rows = [("u1", 5, at("2020-01-01 00:00:00")),
            ("u1", -3, at("2020-02-01 00:00:00")),
            ("u1", 7, at("2020-02-01 00:00:00")),
            ("u1", 7, at("2020-02-01 00:00:00")),
            ("u2", -9_223_372_036_854_775_807, at("1960-05-05 05:05:05")),
            ("u2", 9_223_372_036_854_775_807, at("1960-05-05 05:05:04"))]
    df = spark.createDataFrame(rows, "long_url string, article_id bigint, crawl_time timestamp")
    got = {r.long_url: (r.article_id, r.crawl_time.astimezone(timezone.utc), r.versions)
           for r in latest_crawl_per_url(df).collect()}
    assert got["u1"] == (7, at("2020-02-01 00:00:00"), 3)
    assert got["u2"] == (-9_223_372_036_854_775_807, at("1960-05-05 05:05:05"), 2)
