"""Score arithmetic: bands, cohort, clamps and caller-supplied scores."""

from __future__ import annotations

from bylines.operators import scoring

TOTALS = [("a", 0.99, 10), ("b", 1.0, 11), ("c", 1.99, 15), ("d", 2.0, 19),
          ("e", 0.0, 40), ("f", 1.5, 40)]


def totals(spark):
    return spark.createDataFrame(TOTALS, "author string, avg_links double, articles bigint")


def test_trust_score_bands_and_cohort(spark):
    scored = scoring.scores_from_totals(totals(spark)).collect()
    assert {r.author: r.score for r in scored} == {
        "a": 60.0, "b": 75.0, "c": 85.0, "d": 100.0, "e": 80.0, "f": 95.0}


def test_cohort_members(spark):
    got = {r.author: (r.in_cohort, r.relation)
           for r in scoring.cohort_members(totals(spark)).collect()}
    assert got == {"a": (False, "below"), "b": (True, "below"), "c": (True, "equal"),
                   "d": (True, "above"), "e": (False, "above"), "f": (False, "above")}


def test_link_penalty_has_no_floor_and_drops_unknown_authors(spark):
    means = totals(spark).selectExpr("author", "avg_links AS avgAmountOfSources")
    scores = spark.createDataFrame([("a", 20.0), ("b", 50.0), ("b", 50.0), ("b", 60.0),
                                    ("z", 100.0)], "author string, score double")
    got = sorted((r.author, r.input_score, r.score)
                 for r in scoring.score_link_penalty(scores, means).collect())
    assert got == [("a", 20.0, -10.0), ("b", 50.0, 35.0), ("b", 60.0, 45.0)]


def test_volume_adjust_clamps_one_side(spark):
    counts = totals(spark).select("author", "articles")
    scores = spark.createDataFrame([("a", 5.0), ("b", 150.0), ("c", 150.0), ("d", 95.0),
                                    ("e", -30.0)], "author string, score double")
    got = {r.author: r.score for r in scoring.score_volume_adjust(scores, counts).collect()}
    assert got == {"a": 0.0, "b": 140.0, "c": 150.0, "d": 100.0, "e": -20.0}


def test_empty_cohort_leaves_scores_unchanged(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 12)], "author string, articles bigint")
    scores = spark.createDataFrame([("a", 50.0), ("b", 50.0)], "author string, score double")
    got = {r.author: r.score for r in scoring.score_volume_adjust(scores, counts).collect()}
    assert got == {"a": 50.0, "b": 50.0}


def test_supplied_chain(spark):
    scores = spark.createDataFrame([("a", 20.0), ("f", 90.0), ("f", 90.0), ("f", 50.0)],
                                   "author string, score double")
    got = sorted((r.author, r.input_score, r.score)
                 for r in scoring.supplied_score_chain(scores, totals(spark)).collect())
    assert got == [("a", 20.0, 0.0), ("f", 50.0, 45.0), ("f", 90.0, 85.0)]


def test_distinct_scores_merges_signed_zero(spark):
    scores = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", 1.0), (None, None),
                                    (None, None)], "author string, score double")
    assert scoring.distinct_scores(scores).count() == 3
