"""Score history and rule trials on cases worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime
from fractions import Fraction

import pytest

from bylines.operators.order import order_statistics
from bylines.operators.score_reports import RelativeBands, trust_score_history, trust_score_rule_trial
from bylines.operators.scoring import ScoreRules, trust_score

#: A small cohort: bylines with more than one article and fewer than the most.
SMALL = ScoreRules(cohort_minimum=1)


def facts(spark, counts, links=2):
    """``counts``: (author, year-month, articles), or with a link count as fourth value."""
    rows = [(author, datetime.strptime(month, "%Y-%m"), (*rest, links)[0])
            for author, month, n, *rest in counts for _ in range(n)]
    return spark.createDataFrame(rows, "author string, ts timestamp_ntz, link_count int")


def history(spark, counts, rules=SMALL):
    return {(r.author, r.month.strftime("%Y-%m")): (r.articles, r.score, r.change)
            for r in trust_score_history(facts(spark, counts), rules).collect()}


def test_cohort_of_each_month_comes_from_the_facts_until_then(spark):
    # January: a 3, b 2, c 1; only b is in the cohort, mean 2.
    # February: d joins with 5 and alone has the most; cohort a 3, b 2; mean 2.5.
    # March: b reaches 5 too; d and b are out, a stays alone with mean 3.
    got = history(spark, [("a", "2020-01", 3), ("b", "2020-01", 2), ("c", "2020-01", 1), ("d", "2020-02", 5),
                          ("b", "2020-03", 3), ("c", "2020-03", 1)])
    assert got == {("a", "2020-01"): (3, 100.0, None), ("b", "2020-01"): (2, 100.0, None), ("c", "2020-01"): (1, 90.0, None),
                   ("d", "2020-02"): (5, 100.0, None), ("b", "2020-03"): (5, 100.0, 0.0), ("c", "2020-03"): (2, 90.0, 0.0)}


def test_earlier_months_do_not_know_later_links(spark):
    got = history(spark, [("a", "2020-01", 1, 0), ("a", "2020-02", 1, 2), ("a", "2020-04", 2, 3)])
    assert got == {("a", "2020-01"): (1, 70.0, None), ("a", "2020-02"): (2, 85.0, 15.0), ("a", "2020-04"): (4, 100.0, 15.0)}


@pytest.mark.parametrize("seed", range(3))
def test_every_month_equals_the_score_over_its_facts(spark, seed):
    pick = random.Random(seed)
    counts = [(pick.choice("abcdefgh"), f"2020-{pick.randint(1, 6):02d}", pick.randint(1, 4), pick.randint(0, 3)) for _ in range(40)]
    got = history(spark, counts)
    for month in {month for _, month, *_ in counts}:
        known = [row for row in counts if row[1] <= month]
        want = {r.author: r.score for r in trust_score(facts(spark, known), SMALL).collect()}
        for author in {row[0] for row in known if row[1] == month}:
            assert got[author, month][:2] == (sum(row[2] for row in known if row[0] == author), want[author])


def test_rule_sets_of_a_caller(spark):
    # Mean links 0, 1, 2, 3; a quarter and a half of four bylines are the first and the second.
    rows = facts(spark, [("a", "2020-01", 2, 0), ("b", "2020-01", 3, 1), ("c", "2020-01", 4, 2), ("d", "2020-01", 5, 3)])
    sets = {"shares": RelativeBands(Fraction(1, 4), Fraction(1, 2), ScoreRules(low_penalty=50, high_penalty=7)),
            "volume": ScoreRules(cohort_minimum=2, step=200)}
    got = {(r.rule_set, r.author): (r.score, r.change) for r in trust_score_rule_trial(rows, sets).collect()}
    assert got == {
        ("current", "a"): (70.0, 0.0), ("current", "b"): (85.0, 0.0), ("current", "c"): (100.0, 0.0), ("current", "d"): (100.0, 0.0),
        ("shares", "a"): (93.0, 23.0), ("shares", "b"): (100.0, 15.0), ("shares", "c"): (100.0, 0.0), ("shares", "d"): (100.0, 0.0),
        ("volume", "a"): (0.0, -70.0), ("volume", "b"): (0.0, -85.0), ("volume", "c"): (100.0, 0.0), ("volume", "d"): (100.0, 0.0)}


def test_no_facts_give_no_scores(spark):
    none = facts(spark, [("a", "2020-01", 1)]).limit(0)
    assert trust_score_history(none).count() == 0
    assert trust_score_rule_trial(none, {"shares": RelativeBands(Fraction(1, 4), Fraction(1, 2))}).count() == 0


def test_order_statistics_with_ties_and_nulls(spark):
    pick = random.Random(1)
    values = [float(pick.randint(0, 60)) for _ in range(500)]
    column = spark.createDataFrame([(v,) for v in values] + [(None,)] * 9, "v double")
    positions = [1, 2, 125, 250, 499, 500]
    assert order_statistics(column, positions) == [sorted(values)[p - 1] for p in positions]
    with pytest.raises(IndexError):
        order_statistics(column, [501])
