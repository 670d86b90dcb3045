"""The trust score over time and under other rules."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.facts import explode_authors
from bylines.operators.order import order_statistics
from bylines.operators.scoring import (
    RULES,
    ScoreRules,
    author_totals,
    cohort_mean,
    distinct_scores,
    trust_score_sql,
)
from bylines.session import materialize


def trust_score_history(facts: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """``author, month, articles, score, change`` for every byline and month with facts.

    A row holds the byline's article count and trust score as they stood at
    the end of that UTC month, when later facts didn't exist for any byline,
    and the change since its previous row.

    The cohort of a month follows from changes alone.  Each row moves one
    byline from its earlier count to the new one; running sums of these moves
    give the number of bylines above the minimum and their articles.  The
    largest count only grows, and the bylines that hold it are those that
    reached it since it last grew.  No byline is listed for months in which it
    wrote nothing.
    """
    monthly = (facts.groupBy("author", F.expr("trunc(CAST(ts AS DATE), 'MM') AS month"))
               .agg(F.count("*").alias("n"), F.sum("link_count").alias("links")))
    so_far = "OVER (PARTITION BY author ORDER BY month)"
    rows = materialize(monthly.selectExpr(
        "author", "month", f"sum(n) {so_far} AS articles", f"sum(n) {so_far} - n AS before", f"sum(links) {so_far} AS links"))

    above = f"CASE WHEN {{0}} > {int(rules.cohort_minimum)} THEN {{1}} ELSE 0 END"
    moves = (rows.groupBy("month", "articles")
             .agg(F.count("*").alias("k"),
                  F.expr(f"sum({above.format('articles', 'articles')} - {above.format('before', 'before')}) AS total"),
                  F.expr(f"sum({above.format('articles', '1')} - {above.format('before', '1')}) AS members"))
             .groupBy("month")
             .agg(F.max("articles").alias("largest"), F.expr("max_by(k, articles) AS k"),
                  F.sum("total").alias("total"), F.sum("members").alias("members")))
    cohort = (moves.selectExpr("month", "largest", "k", "max(largest) OVER (ORDER BY month) AS top",
                               "sum(total) OVER (ORDER BY month) AS total", "sum(members) OVER (ORDER BY month) AS members")
              .selectExpr("month", "top", "total", "members",
                          "sum(CASE WHEN largest = top THEN k END) OVER (PARTITION BY top ORDER BY month) AS k")
              .selectExpr("month", f"CASE WHEN top > {int(rules.cohort_minimum)} AND members > k "
                                   "THEN CAST(total - top * k AS DOUBLE) / (members - k) END AS mean"))
    # One row for each calendar month.
    scored = rows.join(F.broadcast(cohort), "month").selectExpr(
        "author", "month", "articles", f"{trust_score_sql('(links / articles)', 'articles', 'mean', rules)} AS score")
    return scored.selectExpr("*", "score - lag(score) OVER (PARTITION BY author ORDER BY month) AS change")


@dataclass(frozen=True)
class RelativeBands:
    """Rules whose bands are shares of the bylines, ordered by their mean link count.

    With ``low_share`` of a quarter, the low band is the mean of the byline at
    a quarter of that order, rounded up.
    """

    low_share: Fraction
    high_share: Fraction
    rules: ScoreRules = RULES


#: Rule sets to compare with the current ones: harder on few sources and on
#: small volume, and with bands that follow the bylines.
TRIAL_RULES: dict[str, ScoreRules | RelativeBands] = {
    "strict": ScoreRules(2, 4, 40, 20, 5, 20),
    "relative": RelativeBands(Fraction(1, 4), Fraction(1, 2)),
}


def _resolved(rule_sets: Mapping[str, ScoreRules | RelativeBands], totals: DataFrame) -> dict[str, ScoreRules]:
    """``rule_sets`` with every band as a number."""
    relative = {name: given for name, given in rule_sets.items() if isinstance(given, RelativeBands)}
    if not relative:
        return dict(rule_sets)
    count = totals.count()
    if not count:
        return {name: getattr(given, "rules", given) for name, given in rule_sets.items()}
    positions = [math.ceil(count * share) for given in relative.values() for share in (given.low_share, given.high_share)]
    bands = iter(order_statistics(totals.select("avg_links"), positions))
    return {name: replace(given.rules, low_band=next(bands), high_band=next(bands)) if name in relative else given
            for name, given in rule_sets.items()}


def trust_score_rule_trial(facts: DataFrame, rule_sets: Mapping[str, ScoreRules | RelativeBands],
                           current: ScoreRules = RULES) -> DataFrame:
    """``rule_set, author, score, change`` for every rule set and byline with facts.

    ``rule_sets`` may hold any number of rules by name; ``current`` is added
    under that name.  ``change`` is the difference from the score under it.
    All sets are applied in one pass over the totals of the bylines.
    """
    totals = materialize(author_totals(facts))
    resolved = _resolved({"current": current} | dict(rule_sets), totals)
    scored = totals
    for minimum in sorted({rules.cohort_minimum for rules in resolved.values()}):
        scored = scored.withColumn(f"mean_{minimum}", cohort_mean(totals, minimum))
    scores = [F.struct(F.lit(name).alias("rule_set"),
                       F.expr(trust_score_sql("avg_links", "articles", f"mean_{rules.cohort_minimum}", rules)).alias("score"))
              for name, rules in resolved.items()]
    listed = scored.select("author", F.array(*scores).alias("scores"))
    return (listed.select("author", F.col("scores")[0]["score"].alias("now"), F.explode("scores").alias("trial"))
            .selectExpr("trial.rule_set", "author", "trial.score", "trial.score - now AS change"))


#: Values to try for each rule when the rules are fitted to scores given by hand.
FIT_CANDIDATES = {"low_band": (1, 2), "high_band": (2, 3, 4), "low_penalty": (20, 30, 40, 50), "high_penalty": (0, 15, 30),
                  "cohort_minimum": (5, 10, 20), "step": (0, 5, 10, 20)}


def trust_score_rule_fit(facts: DataFrame, scores: DataFrame,
                         candidates: Mapping[str, Sequence[float]] = FIT_CANDIDATES) -> DataFrame:
    """How far the trust scores under every combination of rule values are from given scores.

    ``scores`` has ``author, score``.  Distinct finite scores of bylines with
    facts are compared; without any, ``error`` (the root of the mean squared
    difference) and ``best`` are null.  ``best`` combinations have the lowest
    error, ties included.  Combinations whose high band isn't above the low
    one, or whose high penalty exceeds the low one, are left out.

    A score depends only on which bands a mean link count lies between and on
    which side of each cohort's mean a count lies.  Pairs are first added up by
    these, so the combinations meet a few sums however many pairs there are.
    """
    totals = materialize(author_totals(facts))
    minimums = sorted(set(candidates["cohort_minimum"]))
    bands = sorted({float(band) for name in ("low_band", "high_band") for band in candidates[name]})
    pairs = distinct_scores(scores).where("abs(score) < double('Infinity')").join(totals, "author")
    for minimum in minimums:
        pairs = pairs.withColumn(f"mean_{minimum}", cohort_mean(totals, minimum))
    sides = F.array(*[F.signum(F.col("articles") - F.col(f"mean_{minimum}")) for minimum in minimums])
    between = " + ".join(f"int(avg_links >= {band!r}D)" for band in bands)
    sums = (pairs.groupBy(sides.alias("sides"), F.expr(between).alias("between"))
            .agg(F.min("avg_links").alias("avg_links"), F.count("*").alias("n"), F.sum("score").alias("s"),
                 F.sum(F.col("score") * F.col("score")).alias("squares")))

    names = [field.name for field in fields(ScoreRules)]
    tried = [values for values in product(*(candidates[name] for name in names))
             if values[1] > values[0] and values[3] <= values[2]]
    rows = [(i, minimums.index(values[4]), *map(float, values[:4]), int(values[4]), float(values[5])) for i, values in enumerate(tried)]
    combinations = facts.sparkSession.createDataFrame(
        rows, "i int, side int, low_band double, high_band double, low_penalty double, high_penalty double, "
              "cohort_minimum long, step double")
    score = trust_score_sql("avg_links", "sides[side]", "0", ScoreRules(*names[:4], step="step"))
    errors = (sums.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(len(tried) - 1)))).join(combinations, "i")
              .selectExpr("i", "n", "s", "squares", f"{score} AS score")
              .groupBy("i").agg(F.expr("sqrt(greatest(sum(squares - 2 * score * s + n * score * score), 0) / sum(n)) AS error")))
    return combinations.join(errors, "i", "left").selectExpr(
        *names, "error", "error <= min(error) OVER () * (1 + 1e-9D) AS best")


def article_trust_at_publication(features: DataFrame, rules: ScoreRules = RULES) -> DataFrame:
    """``article_id, bylines, rated, trust, lowest``: what an article's bylines had earned before its month.

    ``features`` are the narrow rows of valid articles; rows that share an
    ``article_id`` give one.  ``trust`` is the mean and ``lowest`` the smallest
    trust score of its distinct bylines at the end of their latest earlier
    month with articles; ``rated`` counts those that had one.

    Every byline of an article has a row in the score history for the
    article's own month, and the score it had earned is that of the row before.
    """
    earned = trust_score_history(explode_authors(features), rules).selectExpr(
        "author", "month", "score - change AS earned")
    named = (features.selectExpr("article_id", "trunc(CAST(ts AS DATE), 'MM') AS month",
                                 "array_distinct(filter(authors, a -> a IS NOT NULL)) AS authors")
             .dropDuplicates(["article_id"])
             .select("article_id", "month", F.explode_outer("authors").alias("author")))
    return named.join(earned, ["author", "month"], "left").groupBy("article_id").agg(
        F.count("author").alias("bylines"), F.count("earned").alias("rated"),
        F.avg("earned").alias("trust"), F.min("earned").alias("lowest"))
