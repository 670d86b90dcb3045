"""Rule-based trust score.

Start at 100.  Bylines citing few sources lose points by their mean link
count: below 1 loses 30, from 1 to below 2 loses 15 (no floor).  Then the
score moves by volume: with A a byline's fact count and T the largest A,
the cohort is every byline with ``10 < A < T`` (all bylines tied at T are
out) and M the mean of their A.  Below M the score drops by 10 (floor 0),
above M it rises by 10 (cap 100), at M or with an empty cohort it stays.

T and M are scalar subqueries over the per-author counts: the counts are
aggregated in parallel, the two values are computed by Spark as one-row
aggregates and inlined into the scoring projection, with no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.session import materialize

#: The starting score and the range of scores.
START_SCORE = 100.0
SCORE_FLOOR = 0.0
SCORE_CAP = 100.0


@dataclass(frozen=True)
class ScoreRules:
    """The values that the two scoring steps go by; every scoring function takes them.

    A mean link count below ``low_band`` loses ``low_penalty``, one from there
    to below ``high_band`` loses ``high_penalty``.  The cohort is every byline
    with more than ``cohort_minimum`` articles, but fewer than the largest
    count; ``step`` is what the comparison with its mean moves a score by.
    Values other than the minimum may be names of columns that hold them.
    """

    low_band: float = 1.0
    high_band: float = 2.0
    low_penalty: float = 30.0
    high_penalty: float = 15.0
    cohort_minimum: int = 10
    step: float = 10.0


RULES = ScoreRules()


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Distinct (author, score) pairs; -0.0 and 0.0 are one score."""
    return scores.select("author", "score").distinct()


def _double(value: float | str) -> str:
    return f"CAST({value if isinstance(value, str) else repr(float(value))} AS DOUBLE)"


def link_penalty_sql(avg_links: str, rules: ScoreRules = RULES) -> str:
    """SQL: points lost for a mean link count (by default 30, 15 or 0)."""
    return (f"CASE WHEN {avg_links} < {_double(rules.low_band)} THEN {_double(rules.low_penalty)} "
            f"WHEN {avg_links} < {_double(rules.high_band)} THEN {_double(rules.high_penalty)} ELSE 0.0D END")


def link_band_sql(avg_links: str) -> str:
    """SQL: name of the source band of a mean link count."""
    return (f"CASE WHEN {avg_links} < {RULES.low_band} THEN 'under_1' "
            f"WHEN {avg_links} < {RULES.high_band} THEN '1_to_2' ELSE '2_or_more' END")


def volume_adjusted_sql(score: str, articles: str, mean: str, rules: ScoreRules = RULES) -> str:
    """SQL: score after the volume step against the cohort mean ``mean``."""
    step = _double(rules.step)
    return (f"CASE WHEN {articles} < {mean} THEN greatest({score} - {step}, {SCORE_FLOOR}) "
            f"WHEN {articles} > {mean} THEN least({score} + {step}, {SCORE_CAP}) "
            f"ELSE {score} END")


def trust_score_sql(avg_links: str, articles: str, mean: str, rules: ScoreRules = RULES) -> str:
    """SQL: the trust score of a byline, from its mean link count and its articles."""
    after_links = f"({START_SCORE} - {link_penalty_sql(avg_links, rules)})"
    return f"CAST({volume_adjusted_sql(after_links, articles, mean, rules)} AS DOUBLE)"


def top_count(counts: DataFrame) -> Column:
    """Scalar subquery: the largest ``articles`` value (T)."""
    return counts.select(F.max("articles")).scalar()


def cohort_mean(counts: DataFrame, minimum: int = RULES.cohort_minimum) -> Column:
    """Scalar subquery: mean ``articles`` over the cohort ``minimum < A < T`` (M).

    Computed in one pass from the histogram of counts: with ``t`` the
    largest count and ``kt`` the number of authors holding it, the cohort is
    every author above the minimum minus those ``kt``.  Sums are integers, so
    the mean is exact.  Null when the cohort is empty, so every comparison
    with it is null and scores stay unchanged.
    """
    floor = int(minimum)
    stats = (counts.groupBy("articles").agg(F.expr("count(1) AS k"))
             .agg(F.expr("max(articles) AS t"), F.expr("max_by(k, articles) AS kt"),
                  F.expr(f"sum(CASE WHEN articles > {floor} THEN articles * k END) AS total"),
                  F.expr(f"sum(CASE WHEN articles > {floor} THEN k END) AS members")))
    mean = (f"CASE WHEN t > {floor} AND members - kt > 0 "
            "THEN CAST(total - t * kt AS DOUBLE) / (members - kt) END")
    return stats.select(F.expr(mean)).scalar()


def cohort_summary(counts: DataFrame) -> DataFrame:
    """One row: ``max_articles`` (T) and ``cohort_mean`` (M, null when empty)."""
    counts = materialize(counts)
    return (counts.agg(F.expr("max(articles) AS max_articles"))
            .withColumn("cohort_mean", cohort_mean(counts)))


def _with_mean(df: DataFrame, counts: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    return df.withColumn("_cohort_mean", cohort_mean(counts, rules.cohort_minimum))


def scores_from_totals(totals: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """Trust scores from per-author ``articles`` and ``avg_links`` columns.

    Returns ``totals`` with an added ``score`` column.  ``totals`` is
    materialised first: it feeds both the scores and the cohort subquery, and
    it is one row per author.
    """
    totals = materialize(totals)
    score = trust_score_sql("avg_links", "articles", "_cohort_mean", rules)
    return _with_mean(totals, totals, rules).selectExpr("*", f"{score} AS score").drop("_cohort_mean")


def author_totals(facts: DataFrame) -> DataFrame:
    """``author, articles, avg_links`` per author."""
    return facts.groupBy("author").agg(F.expr("count(1) AS articles"),
                                       F.expr("avg(link_count) AS avg_links"))


def trust_score(facts: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """``author, score``: the trust score of every author with facts."""
    return scores_from_totals(author_totals(facts), rules).select("author", "score")


def score_link_penalty(scores: DataFrame, avg_sources: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """Caller-supplied scores lowered by the source penalty.

    ``scores`` has ``author, score``; ``avg_sources`` has ``author,
    avgAmountOfSources``.  Distinct pairs whose author has a mean are kept:
    ``author, input_score, score``.
    """
    joined = distinct_scores(scores).join(avg_sources, "author")
    return joined.selectExpr(
        "author", "score AS input_score",
        f"score - {link_penalty_sql('avgAmountOfSources', rules)} AS score")


def score_volume_adjust(scores: DataFrame, counts: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """Caller-supplied scores moved by volume against the cohort mean.

    ``scores`` has ``author, score``; ``counts`` has ``author, articles`` for
    every author (the cohort is taken over all of them).  Returns ``author,
    input_score, score`` for distinct pairs whose author has a count.
    """
    counts = materialize(counts)
    joined = _with_mean(distinct_scores(scores).join(counts, "author"), counts, rules)
    return joined.selectExpr(
        "author", "score AS input_score",
        f"{volume_adjusted_sql('score', 'articles', '_cohort_mean', rules)} AS score")


def supplied_score_chain(scores: DataFrame, totals: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """Both scoring steps applied to caller-supplied scores.

    ``totals`` has ``author, articles, avg_links`` for every author.  The
    source penalty has no floor, so a supplied 20 may become -10 before the
    volume step.  Returns ``author, input_score, score``.
    """
    totals = materialize(totals)
    joined = _with_mean(distinct_scores(scores).join(totals, "author"), totals, rules)
    after_links = f"(score - {link_penalty_sql('avg_links', rules)})"
    return joined.selectExpr(
        "author", "score AS input_score",
        f"{volume_adjusted_sql(after_links, 'articles', '_cohort_mean', rules)} AS score")


def cohort_members(counts: DataFrame) -> DataFrame:
    """``author, articles, in_cohort, relation`` for every author.

    ``relation`` is ``below``, ``equal`` or ``above`` the cohort mean, null
    when the cohort is empty.
    """
    counts = materialize(counts)
    marked = (_with_mean(counts, counts).withColumn("_top", top_count(counts)))
    return marked.selectExpr(
        "author", "articles",
        f"articles > {RULES.cohort_minimum} AND articles < _top AS in_cohort",
        "CASE WHEN articles < _cohort_mean THEN 'below' WHEN articles > _cohort_mean "
        "THEN 'above' WHEN articles = _cohort_mean THEN 'equal' END AS relation")


def link_band_per_author(facts: DataFrame) -> DataFrame:
    """``author, avgAmountOfSources, band, penalty`` per author."""
    means = facts.groupBy("author").agg(F.expr("avg(link_count) AS avgAmountOfSources"))
    return means.selectExpr("author", "avgAmountOfSources",
                            f"{link_band_sql('avgAmountOfSources')} AS band",
                            f"CAST({link_penalty_sql('avgAmountOfSources')} AS DOUBLE) AS penalty")


# DuckDB CTEs (to follow ``FACTS_SQL``) stating the trust score: ``totals``
# (articles and mean links per author), ``cohort`` (its mean, M) and
# ``trust`` (the score).  Used by the tests as an independent reference.
SCORE_CTES_SQL = """,
totals AS (
    SELECT author, count(*) AS articles, avg(link_count) AS avg_links,
           avg(word_count) AS avg_words
    FROM facts GROUP BY author
),
cohort AS (
    SELECT avg(CAST(articles AS DOUBLE)) AS m FROM totals
    WHERE articles > 10 AND articles < (SELECT max(articles) FROM totals)
),
trust AS (
    SELECT author, articles, avg_links, avg_words,
           CAST(CASE WHEN articles < (SELECT m FROM cohort) THEN greatest(base - 10, 0)
                     WHEN articles > (SELECT m FROM cohort) THEN least(base + 10, 100)
                     ELSE base END AS DOUBLE) AS score
    FROM (SELECT *, 100.0 - CASE WHEN avg_links < 1 THEN 30.0 WHEN avg_links < 2 THEN 15.0
                                 ELSE 0.0 END AS base
          FROM totals)
)"""
