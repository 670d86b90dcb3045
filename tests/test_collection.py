"""Collections, revisions, topics and article trust on cases worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import functions as F

from bylines.operators.collection import article_collection, article_revisions, united_articles
from bylines.operators.desk_reports import author_topics
from bylines.operators.facts import article_features
from bylines.operators.score_reports import article_trust_at_publication, trust_score_rule_fit
from bylines.plans.job import run_profile_job
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles


def crawled(spark, rows):
    """Articles with an address: ``rows`` hold it and an article each."""
    tables = [articles(spark, [row]).withColumn("long_url", F.lit(url)).withColumn("title", F.lit(title)) for url, title, row in rows]
    united = tables[0]
    for table in tables[1:]:
        united = united.union(table)
    return united


def test_latest_usable_version_of_each_address(spark, scratch):
    late, early = "2021-02-01 00:00:00", "2021-01-01 00:00:00"
    export = crawled(spark, [("u", "t", article(1, ["a"], crawled=early)), ("u", "t", article(1, ["a"], crawled=early)),
                             ("u", "t", article(2, ["a"], text=None, crawled=late)), ("v", None, article(3, [], crawled=early))])
    feed = crawled(spark, [("v", "t", article(3, ["b"], crawled=early)), ("V", "t", article(4, ["b", None], crawled=late)),
                           ("u", "t", article(0, ["c"], crawled=early))])
    archive = normalize_articles(crawled(spark, [("w", "t", article(5, ["d"], crawled=late))])).withColumnRenamed(
        "sentiment", "sentiments").withColumns({"long_url": F.lit("w"), "title": F.lit("t")})
    kept, unusable = article_collection(united_articles({"export": export, "feed": feed, "archive": archive}))
    got = {r.long_url: (r.source, r.article_id, r.authors, r.crawl_time.astimezone(timezone.utc).month) for r in kept.collect()}
    assert got == {"u": ("export", 1, ["a"], 1), "v": ("export", 3, [], 1), "V": ("feed", 4, ["b", None], 2), "w": ("archive", 5, ["d"], 2)}
    assert [(r.source, r.article_id, r.reasons) for r in unusable.collect()] == [("export", 2, ["text"])]
    kept.write.parquet(f"{scratch}/articles")
    run_profile_job(spark, f"{scratch}/articles", f"{scratch}/profiles")
    assert {r["_id"] for r in spark.read.parquet(f"{scratch}/profiles").collect()} == {"a", "b", "d"}


def test_revisions_compare_paragraphs_with_their_number(spark):
    def day(n):
        return f"2021-01-0{n} 00:00:00"

    rows = [("u", "t", article(5, ["a"], text="one\n\ntwo\n\n\ntwo", crawled=day(1))),
            ("u", "t", article(3, ["a"], text="two\n\none\n\n", crawled=day(2))),
            ("u", "T", article(4, ["a", "b"], text="two\n\none more\nline", crawled=day(2))),
            ("u", "T", article(4, ["a", "b"], text="two\n\none more\nline", crawled=day(2))),
            ("u", "T", article(9, ["a", "b"], text=None, crawled=day(3))), ("v", "t", article(6, ["a"], text="x"))]
    assert {tuple(r) for r in article_revisions(crawled(spark, rows)).collect()} == {
        (3, "u", 5, 0, 1, False, False), (4, "u", 3, 1, 1, True, True), (9, "u", 4, 0, 2, False, False)}


def test_topics_weigh_rare_keywords_more(spark):
    rows = [(["a"], ["x", "x", "y", None]), (["a"], ["x", "z"]), (["b", None], ["x"]), (["c"], None), (["b"], ["y"])]
    got = [tuple(r) for r in author_topics(spark.createDataFrame(rows, "authors array<string>, keywords array<string>"), top=2)
           .orderBy("author", "rank").collect()]
    assert [(a, rank, word, n) for a, rank, word, n, _ in got] == [
        ("a", 1, "z", 1), ("a", 2, "x", 2), ("b", 1, "x", 1), ("b", 2, "y", 1)]
    assert math.isclose(got[0][4], math.log(3)) and math.isclose(got[1][4], 2 * math.log(3 / 2))


def test_articles_carry_what_was_earned_in_earlier_months(spark):
    def published(i, authors, month, links):
        return article(i, authors, published=f"2020-{month:02d}-15 00:00:00", links=["l"] * links)

    rows = [published(1, ["a", "a"], 1, 0), published(2, ["a", "b"], 3, 9), published(3, ["b", "a", "new"], 5, 0),
            published(3, ["b", "a", "new"], 5, 0), published(4, [], 5, 0)]
    features = article_features(normalize_articles(articles(spark, rows)))
    # By March a has means 0, then 3; b has 9 by March.
    assert {tuple(r) for r in article_trust_at_publication(features).collect()} == {
        (1, 1, 0, None, None), (2, 2, 1, 70.0, 70.0), (3, 3, 2, 100.0, 100.0), (4, 0, 0, None, None)}


def test_fit_finds_every_combination_that_gives_the_scores(spark):
    bylines = {"a": (7, 0), "b": (9, 1), "c": (12, 3), "d": (14, 2)}
    given = {"a": 40.0, "b": 40.0, "c": 100.0, "d": 100.0}
    facts = spark.createDataFrame([(a, datetime(2020, 1, 1), links) for a, (n, links) in bylines.items() for _ in range(n)],
                                  "author string, ts timestamp_ntz, link_count int")
    scores = spark.createDataFrame([*given.items(), ("d", 100.0), ("unknown", 1.0), ("a", float("nan"))], "author string, score double")
    want = set()
    for low, high, more, less, minimum, step in product((1, 2), (2, 3, 4), (20, 30, 40, 50), (0, 15, 30), (5, 10, 20), (0, 5, 10, 20)):
        cohort = [n for n, _ in bylines.values() if minimum < n < 14]
        mean = sum(cohort) / len(cohort) if cohort else None
        found = {}
        for author, (n, links) in bylines.items():
            score = 100 - (more if links < low else less if links < high else 0)
            if mean is not None and n != mean:
                score = max(score - step, 0) if n < mean else min(score + step, 100)
            found[author] = score
        if low < high and less <= more and found == given:
            want.add((low, high, more, less, minimum, step))
    best = trust_score_rule_fit(facts, scores).where("best").collect()
    assert want == {tuple(row)[:6] for row in best} and {row["error"] for row in best} == {0.0}
    none = trust_score_rule_fit(facts, scores.limit(0)).select("error", "best").distinct().collect()
    assert [tuple(row) for row in none] == [(None, None)]
