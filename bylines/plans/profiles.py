"""One trust-scored profile per byline.

The profile is computed from the narrow fact table in two branches:

* one grouping-sets aggregation over (author, weekday), (author, site) and
  (author, department entry) gives every count, sum and first position, from
  which the scalar metrics, the weekday, site and department arrays and the
  score roll up (:func:`profile_cells`, then one small per-author
  aggregation);
* a per-author top-N (planned as ``WindowGroupLimit``, which trims each map
  task to N rows per author before the shuffle, in two salted levels) gives
  the last texts.

The two per-author results are joined on the author; the score's cohort mean
is one scalar subquery over the per-author counts.  Each author's state
is bounded by weekdays, sites, departments and N, never by its article count,
so a byline holding a third of all articles is as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.errors import UnknownMetricError
from bylines.functions.time import weekday_number_sql
from bylines.operators.metrics import (
    DAYS_PUBLISHED_SQL,
    LAST_TEXTS_TYPE,
    PER_DEPARTMENT_SQL,
    SENTIMENT_PER_DAY_SQL,
    SENTIMENT_PER_DEPARTMENT_SQL,
    SITE_MAP_SQL,
    collect_last_texts,
    first_position_sql,
    latest_rows,
)
from bylines.operators.scoring import RULES, ScoreRules, scores_from_totals

#: Profile columns after ``_id``, in the order the profile table has them.
PROFILE_METRICS = (
    "articles", "averageWords", "score", "daysPublished", "perWebsite", "perDepartment",
    "avgAmountOfSources", "lastTexts", "sentimentPerDepartment", "sentimentPerDay",
)

_DEPARTMENT_METRICS = {"perDepartment", "sentimentPerDepartment"}

#: Spark type of every profile column.
PROFILE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("articles", T.LongType()),
    T.StructField("averageWords", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("daysPublished", T.ArrayType(T.StructType([
        T.StructField("weekday", T.StringType()), T.StructField("articles", T.LongType())]))),
    T.StructField("perWebsite", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("perDepartment", T.ArrayType(T.StructType([
        T.StructField("department", T.StringType()), T.StructField("articles", T.LongType())]))),
    T.StructField("avgAmountOfSources", T.DoubleType()),
    T.StructField("lastTexts", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()), T.StructField("words", T.IntegerType())]))),
    T.StructField("sentimentPerDepartment", T.ArrayType(T.StructType([
        T.StructField("department", T.StringType()), T.StructField("sentiment", T.DoubleType())]))),
    T.StructField("sentimentPerDay", T.ArrayType(T.StructType([
        T.StructField("weekday", T.StringType()), T.StructField("sentiment", T.DoubleType())]))),
])


def choose_metrics(metrics: Iterable[str] | None) -> list[str]:
    """Validate a metric selection and return it in profile order."""
    if metrics is None:
        return list(PROFILE_METRICS)
    chosen = list(metrics)
    unknown = [m for m in chosen if m not in PROFILE_METRICS]
    if unknown:
        raise UnknownMetricError(f"unknown profile metrics: {', '.join(unknown)}; "
                                 f"known: {', '.join(PROFILE_METRICS)}")
    return [m for m in PROFILE_METRICS if m in chosen]


#: Grouping sets of :func:`profile_cells`, identified by ``grouping_id()``
#: over the grouping columns (author, wd, news_site, department, listed).
DAY_SET = 0b0111
SITE_SET = 0b1011
DEPARTMENT_SET = 0b1100
CELL_KEYS = ("author", "wd", "news_site", "department", "listed", "gid")


def profile_cells(facts: DataFrame, departments: bool = True) -> DataFrame:
    """Per author: weekday cells, site cells and department groups, in one pass.

    One grouping-sets aggregation over the facts (with partial aggregation in
    every map task) yields three kinds of rows, told apart by ``gid``:
    (author, weekday), (author, site) and (author, department entry, listed).
    Fact-level sums (``n, words, links, s``) are carried by one row per fact
    (its first department entry, or its marker row when the list is empty);
    entry-level sums (``entries, entry_s``) and ``first`` (the smallest
    ``(article_id, pos)``, as one number) count every department entry.  All
    values merge by sum and min, which is what a streaming job keeps as state.
    """
    explode = ("posexplode_outer(department) AS (pos, department)" if departments
               else "CAST(NULL AS INT) AS pos")
    rows = facts.selectExpr("author", "article_id", "news_site", "word_count", "link_count",
                            "sentiment", f"{weekday_number_sql('ts')} AS wd", explode)
    if not departments:
        rows = rows.selectExpr("*", "CAST(NULL AS STRING) AS department")
    sets = [["author", "wd"], ["author", "news_site"]]
    if departments:
        sets.append(["author", "department", "listed"])
    carrier = "pos IS NULL OR pos = 0"
    return (rows.selectExpr("*", "pos IS NOT NULL AS listed")
            .groupingSets(sets, "author", "wd", "news_site", "department", "listed")
            .agg(F.expr(f"count(CASE WHEN {carrier} THEN 1 END) AS n"),
                 F.expr(f"CAST(sum(CASE WHEN {carrier} THEN word_count END) AS BIGINT) AS words"),
                 F.expr(f"CAST(sum(CASE WHEN {carrier} THEN link_count END) AS BIGINT) AS links"),
                 F.expr(f"sum(CASE WHEN {carrier} THEN sentiment END) AS s"),
                 F.expr("count(1) AS entries"),
                 F.expr("sum(sentiment) AS entry_s"),
                 F.expr(f"min({first_position_sql(facts)}) AS first"),
                 F.expr("grouping_id() AS gid")))


def merge_profile_cells(cells: DataFrame) -> DataFrame:
    """Merge cells that share their keys (sums add, ``first`` takes the smallest)."""
    return (cells.groupBy(*CELL_KEYS)
            .agg(F.expr("sum(n) AS n"), F.expr("sum(words) AS words"),
                 F.expr("sum(links) AS links"), F.expr("sum(s) AS s"),
                 F.expr("sum(entries) AS entries"), F.expr("sum(entry_s) AS entry_s"),
                 F.expr("min(first) AS first")))


def summarize_cells(cells: DataFrame) -> DataFrame:
    """Per author: ``articles, words, links, days, sites, departments``.

    ``days`` holds ``(wd, n, s)`` sorted by weekday, ``sites`` holds
    ``(news_site, n)`` and ``departments`` holds ``(first, department, n, s)``
    sorted by first occurrence (empty for authors without departments).
    """
    day = f"gid = {DAY_SET}"
    return cells.groupBy("author").agg(
        F.expr(f"sum(CASE WHEN {day} THEN n END) AS articles"),
        F.expr(f"CAST(sum(CASE WHEN {day} THEN words END) AS BIGINT) AS words"),
        F.expr(f"CAST(sum(CASE WHEN {day} THEN links END) AS BIGINT) AS links"),
        F.expr(f"array_sort(collect_list(CASE WHEN {day} THEN struct(wd, n, s) END)) AS days"),
        F.expr(f"collect_list(CASE WHEN gid = {SITE_SET} THEN struct(news_site, n) END) AS sites"),
        F.expr(f"array_sort(collect_list(CASE WHEN gid = {DEPARTMENT_SET} AND listed "
               "THEN struct(first, department, entries AS n, entry_s AS s) END)) AS departments"))


#: SQL of every profile column over a summarised, scored and joined row.
PROFILE_COLUMN_SQL = {
    "articles": "articles",
    "averageWords": "words / articles",
    "score": "score",
    "daysPublished": DAYS_PUBLISHED_SQL,
    "perWebsite": SITE_MAP_SQL,
    "perDepartment": PER_DEPARTMENT_SQL,
    "avgAmountOfSources": "links / articles",
    "lastTexts": "lastTexts",
    "sentimentPerDepartment": SENTIMENT_PER_DEPARTMENT_SQL,
    "sentimentPerDay": SENTIMENT_PER_DAY_SQL,
}


def profiles_from_parts(cells: DataFrame, latest: DataFrame | None, n: int = 5,
                        metrics: Iterable[str] | None = None,
                        authors: DataFrame | None = None, rules: ScoreRules = RULES) -> DataFrame:
    """Assemble profiles from mergeable parts.

    ``cells`` come from :func:`profile_cells` (or merged streaming state);
    ``latest`` holds the rows kept by ``latest_rows`` (ignored when
    ``n <= 0``).  ``authors`` (one row per ``author``) restricts the output;
    the score's cohort is taken over the cells of every author all the same.
    """
    chosen = choose_metrics(metrics)
    wanted = set(chosen)
    base = summarize_cells(cells).selectExpr("*", "links / articles AS avg_links")
    if "score" in wanted:
        base = scores_from_totals(base, rules)
    if authors is not None:
        base = base.join(authors, "author", "left_semi")
    if "lastTexts" in wanted:
        if n <= 0 or latest is None:
            base = base.withColumn("lastTexts", F.array().cast(LAST_TEXTS_TYPE))
        else:
            base = base.join(collect_last_texts(latest), "author", "inner")
    return base.selectExpr("author AS _id",
                           *[f"{PROFILE_COLUMN_SQL[name]} AS {name}" for name in chosen])


def author_profiles(facts: DataFrame, n: int = 5, metrics: Iterable[str] | None = None,
                    authors: DataFrame | None = None, rules: ScoreRules = RULES) -> DataFrame:
    """Profiles of every author with facts: ``_id`` and the chosen metrics.

    ``metrics`` picks profile columns (default: all); the department and
    latest-text work is skipped when no chosen column needs it.  ``authors``
    (a table with an ``author`` column) restricts the output to those
    authors.  Facts are aggregated before they are restricted, so no join
    reads them one by one and one pass serves the profiles and the cohort.
    """
    wanted = set(choose_metrics(metrics))
    cells = profile_cells(facts, departments=bool(wanted & _DEPARTMENT_METRICS))
    latest = latest_rows(facts, n) if ("lastTexts" in wanted and n > 0) else None
    only = None if authors is None else authors.select("author").distinct()
    return profiles_from_parts(cells, latest, n=n, metrics=metrics, authors=only, rules=rules)


# DuckDB statement of the profile table (to follow ``FACTS_SQL``,
# ``METRIC_CTES_SQL`` and ``SCORE_CTES_SQL``).  Used by the tests as an
# independent reference.
PROFILES_SELECT_SQL = """,
profiles AS (
    SELECT t.author AS _id, t.articles, t.avg_words AS averageWords, t.score,
           d.daysPublished, s.perWebsite, p.perDepartment, t.avg_links AS avgAmountOfSources,
           l.lastTexts, p.sentimentPerDepartment, d.sentimentPerDay
    FROM trust t
    JOIN day_lists d USING (author)
    JOIN site_maps s USING (author)
    JOIN dept_lists p USING (author)
    JOIN last_texts l USING (author)
)"""
