"""Every metric on a few facts whose results were worked out by hand."""

from __future__ import annotations

import pytest

from bylines.operators import metrics, scoring
from bylines.operators.facts import author_facts
from bylines.sources.articles import normalize_articles
from tests.builders import rule_articles


@pytest.fixture(scope="module")
def facts(spark):
    return author_facts(normalize_articles(rule_articles(spark))).cache()


def values(df, column):
    """The column per author; structs as tuples."""
    def plain(value):
        return [tuple(item) for item in value] if isinstance(value, list) else value
    return {row["author"]: plain(row[column]) for row in df.collect()}


@pytest.mark.parametrize("metric, column, expected", [
    (metrics.articles_per_author, "articles", (6, 2, 1)),
    (metrics.avg_words_per_author, "averageWords", (7.0, 4.0, 7.0)),
    (metrics.avg_sources_per_author, "avgAmountOfSources", (1.0, 1.5, 0.0)),
    (metrics.articles_per_weekday, "daysPublished",
     ([("Monday", 3), ("Wednesday", 1), ("Sunday", 2)], [("Friday", 2)], [("Thursday", 1)])),
    (metrics.articles_per_site, "perWebsite",
     ({"netzpuls": 4.0, "tagesblick": 2.0}, {"netzpuls": 1.0, "tagesblick": 1.0}, {"netzpuls": 1.0})),
    (metrics.articles_per_department, "perDepartment",
     ([("Kultur", 3), ("Sport", 2), ("Lokales", 1)], [], [("Sport", 1)])),
    (metrics.sentiment_per_weekday, "sentimentPerDay",
     ([("Monday", 0.0), ("Wednesday", 0.5), ("Sunday", 0.75)], [("Friday", 0.5)], [("Thursday", 0.4)])),
    (scoring.trust_score, "score", (85.0, 85.0, 70.0)),
])
def test_metric(facts, metric, column, expected):
    assert values(metric(facts), column) == dict(zip(("Mara Quell", "Ole Brandt", "Ida Falk"), expected))


def test_sentiment_per_department(facts):
    found = values(metrics.sentiment_per_department(facts), "sentimentPerDepartment")
    assert {author: dict(pairs) for author, pairs in found.items()} == {
        "Mara Quell": {"Kultur": 0.0, "Sport": -0.25, "Lokales": -0.5}, "Ole Brandt": {},
        "Ida Falk": {"Sport": 0.4}}


@pytest.mark.parametrize("n, mara, ole", [
    (5, [("2021-03-01", 4), ("2021-03-01", 8), ("2021-03-03", 6), ("2021-03-07", 10), ("2021-03-08", 2)],
     [("2021-03-05", 3), ("2021-03-05", 5)]),
    (1, [("2021-03-08", 2)], [("2021-03-05", 5)]),
    (0, [], []),
])
def test_last_texts(facts, n, mara, ole):
    found = values(metrics.last_n_texts(facts, n), "lastTexts")
    assert (found["Mara Quell"], found["Ole Brandt"]) == (mara, ole)
