"""From articles to authorship facts.

A row of the canonical article schema is *valid* when ``authors``, ``text``,
``news_site``, ``links``, ``department`` and ``sentiment`` are non-null and it
has an effective time (publication or crawl time).  Invalid rows are set aside
with their reasons; empty lists, empty strings and null list entries are not
failures.

A *fact* is one non-null entry of ``authors`` in a valid row.  Co-authors each
get full credit, a name listed twice gives two facts and repeated rows count
each time; names compare exactly (case, spaces and Unicode form matter).

Every per-article value (word count, link count, effective time) is computed
once per article, before ``authors`` is exploded, and the text is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bylines.functions.text import word_count_sql
from bylines.functions.time import effective_time_sql

#: Quarantine checks in the order they run: reason string and the SQL test
#: that fails a canonical article row.
CHECKS = (
    ("authors", "authors IS NULL"),
    ("text", "text IS NULL"),
    ("time", "published_time IS NULL AND crawl_time IS NULL"),
    ("news_site", "news_site IS NULL"),
    ("links", "links IS NULL"),
    ("department", "department IS NULL"),
    ("sentiment", "sentiment IS NULL"),
)
REASONS = tuple(reason for reason, _ in CHECKS)

#: Columns of the narrow fact table.
FACT_COLUMNS = ("author", "article_id", "ts", "news_site", "word_count", "link_count",
                "department", "sentiment")

#: SQL: the failed checks of a canonical article row, in check order.
INVALID_REASONS_SQL = "filter(array({}), r -> r IS NOT NULL)".format(
    ", ".join(f"CASE WHEN {test} THEN '{reason}' END" for reason, test in CHECKS))

#: SQL: true when a canonical row passes every check.  A conjunction of
#: ``IS NOT NULL`` tests, so the tests reach the scan as pushed filters.
VALID_SQL = " AND ".join([
    "authors IS NOT NULL", "text IS NOT NULL",
    "(published_time IS NOT NULL OR crawl_time IS NOT NULL)",
    "news_site IS NOT NULL", "links IS NOT NULL", "department IS NOT NULL",
    "sentiment IS NOT NULL"])

#: SQL projections of a valid canonical row onto its narrow per-article values.
FEATURE_SQL = (
    "article_id",
    "authors",
    f"{effective_time_sql()} AS ts",
    "news_site",
    f"{word_count_sql('text')} AS word_count",
    "CAST(size(links) AS INT) AS link_count",
    "department",
    "sentiment",
)


def quarantine_invalid_articles(articles: DataFrame) -> DataFrame:
    """Rows that fail a check, whole, with an added ``reasons`` array.

    ``articles`` may be canonical or raw: the checks only test for nulls, so
    they run on the source columns (``sentimens`` or ``sentiments`` for the
    sentiment) and every other column of the row is kept as it is.
    """
    names = set(articles.columns)
    reasons = INVALID_REASONS_SQL
    if "sentiment" not in names:
        source = "sentimens" if "sentimens" in names else "sentiments"
        reasons = reasons.replace("sentiment IS NULL", f"`{source}` IS NULL")
    return (articles.selectExpr("*", f"{reasons} AS reasons")
            .where("size(reasons) > 0"))


def valid_articles(articles: DataFrame) -> DataFrame:
    """Rows that pass every check."""
    return articles.where(VALID_SQL)


def article_features(articles: DataFrame) -> DataFrame:
    """One narrow row per valid article: its authors and per-article values.

    Columns: ``article_id, authors, ts, news_site, word_count, link_count,
    department, sentiment``; ``ts`` is the effective UTC wall-clock time.
    """
    return valid_articles(articles).selectExpr(*FEATURE_SQL)


def explode_authors(features: DataFrame) -> DataFrame:
    """Facts from article features: one row per non-null author entry."""
    rest = [c for c in FACT_COLUMNS if c != "author"]
    return (features.selectExpr("explode(authors) AS author", *rest)
            .where("author IS NOT NULL"))


def author_facts(articles: DataFrame) -> DataFrame:
    """The narrow authorship fact table that every profile metric reads.

    Columns: ``author string, article_id bigint, ts timestamp_ntz,
    news_site string, word_count int, link_count int,
    department array<string>, sentiment double``.
    """
    return explode_authors(article_features(articles))


def explode_departments(facts: DataFrame) -> DataFrame:
    """One row per (fact, entry of its department list), null entries kept.

    Columns: ``author, article_id, position`` (0-based), ``department,
    sentiment``.  Empty lists give no rows.
    """
    return facts.selectExpr("author", "article_id",
                            "posexplode(department) AS (position, department)",
                            "sentiment")


def default_score(facts: DataFrame, start: float = 100.0) -> DataFrame:
    """Every fact's author with the starting trust score, duplicates kept."""
    return facts.selectExpr("author", f"CAST({float(start)!r} AS DOUBLE) AS score")


# DuckDB statement of the fact table over the raw ``news_articles`` table, used
# by the tests as an independent reference.  It defines the CTEs ``articles``
# (canonical rows, times as UTC wall clock), ``valid``, ``features`` and
# ``facts``.  ``ARTICLES_SOURCE_SQL`` is the part that names the raw table.
ARTICLES_SOURCE_SQL = """
    SELECT article_id, authors, text,
           timezone('UTC', published_time) AS published_time,
           timezone('UTC', crawl_time) AS crawl_time,
           news_site, links, department, sentimens AS sentiment
    FROM news_articles"""

WORD_COUNT_SQL = """CAST(CASE WHEN replace(text, ',', '') <> ''
                      AND rtrim(replace(text, ',', ''), ' ') = '' THEN 0
                 ELSE len(string_split(rtrim(replace(text, ',', ''), ' '), ' ')) END AS INTEGER)"""

FACTS_SQL = """
WITH articles AS (""" + ARTICLES_SOURCE_SQL + """
),
valid AS (
    SELECT * FROM articles
    WHERE authors IS NOT NULL AND text IS NOT NULL AND news_site IS NOT NULL
      AND links IS NOT NULL AND department IS NOT NULL AND sentiment IS NOT NULL
      AND coalesce(published_time, crawl_time) IS NOT NULL
),
features AS (
    SELECT article_id, authors, coalesce(published_time, crawl_time) AS ts, news_site,
           """ + WORD_COUNT_SQL + """ AS word_count,
           CAST(len(links) AS INTEGER) AS link_count, department, sentiment
    FROM valid
),
facts AS (
    SELECT * FROM (
        SELECT unnest(authors) AS author, article_id, ts, news_site, word_count,
               link_count, department, sentiment
        FROM features)
    WHERE author IS NOT NULL
)"""
