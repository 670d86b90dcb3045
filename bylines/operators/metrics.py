"""Per-author metrics over the fact table.

Every metric is a partial (map-side) aggregation followed by one shuffle of
per-partition partial results, so an author holding a third of all facts costs
no more shuffle than any other.  Nested results are built from bounded groups:
an author's weekday cells (at most 7), sites and departments, and the N kept
texts; nothing collects an author's raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.functions.time import iso_date_sql, weekday_name_sql, weekday_number_sql

LAST_TEXTS_TYPE = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("words", T.IntegerType()),
]))


def first_position_sql(facts: DataFrame) -> str:
    """SQL: the position of a department entry, ordered by (article_id, pos).

    For whole-number ids this is one fixed-width number, ``article_id * 2^32 +
    pos``, which keeps the aggregation hash based.  Text ids need a struct,
    whose minimum sorts.
    """
    if isinstance(facts.schema["article_id"].dataType, T.StringType):
        return "struct(article_id, pos)"
    return "CAST(article_id AS DECIMAL(38, 0)) * 4294967296 + pos"


#: SQL over sorted weekday cells ``days`` of ``(wd, n, s)`` structs.
DAYS_PUBLISHED_SQL = ("transform(days, c -> named_struct('weekday', "
                      + weekday_name_sql("c.wd") + ", 'articles', c.n))")
SENTIMENT_PER_DAY_SQL = ("transform(days, c -> named_struct('weekday', "
                         + weekday_name_sql("c.wd") + ", 'sentiment', c.s / c.n))")
#: SQL over ``sites`` of ``(news_site, n)`` structs: the site-to-count map.
SITE_MAP_SQL = ("map_from_entries(transform(array_sort(sites), "
                "c -> struct(c.news_site, CAST(c.n AS DOUBLE))))")
#: SQL over sorted department cells ``departments`` of ``(first, department, n, s)``.
PER_DEPARTMENT_SQL = ("transform(departments, c -> named_struct("
                      "'department', c.department, 'articles', c.n))")
SENTIMENT_PER_DEPARTMENT_SQL = ("transform(departments, c -> named_struct("
                                "'department', c.department, 'sentiment', c.s / c.n))")


def articles_per_author(facts: DataFrame) -> DataFrame:
    """``author, articles``: the number of facts of each author."""
    return facts.groupBy("author").agg(F.count(F.lit(1)).alias("articles"))


def avg_words_per_author(facts: DataFrame) -> DataFrame:
    """``author, averageWords``: unrounded mean word count."""
    return facts.groupBy("author").agg(F.avg("word_count").alias("averageWords"))


def avg_sources_per_author(facts: DataFrame) -> DataFrame:
    """``author, avgAmountOfSources``: mean number of links entries."""
    return facts.groupBy("author").agg(F.avg("link_count").alias("avgAmountOfSources"))


def author_weekday_site_rollup(facts: DataFrame) -> DataFrame:
    """Per (author, UTC weekday number, site): fact count and value sums.

    Columns: ``author, weekday_number, news_site, facts, words, links,
    sentiment_sum``.  Most scalar metrics roll up from this table.
    """
    return (facts
            .groupBy("author", F.expr(weekday_number_sql("ts")).alias("weekday_number"),
                     "news_site")
            .agg(F.expr("count(1) AS facts"),
                 F.expr("CAST(sum(word_count) AS BIGINT) AS words"),
                 F.expr("CAST(sum(link_count) AS BIGINT) AS links"),
                 F.expr("sum(sentiment) AS sentiment_sum")))


def _weekday_cells(facts: DataFrame) -> DataFrame:
    """``author, days``: per author, the sorted (weekday, count, sentiment sum)."""
    return (facts
            .groupBy("author", F.expr(weekday_number_sql("ts")).alias("wd"))
            .agg(F.expr("count(1) AS n"), F.expr("sum(sentiment) AS s"))
            .groupBy("author")
            .agg(F.expr("array_sort(collect_list(struct(wd, n, s))) AS days")))


def articles_per_weekday(facts: DataFrame) -> DataFrame:
    """``author, daysPublished``: counts per UTC weekday, Monday to Sunday."""
    return _weekday_cells(facts).selectExpr("author", f"{DAYS_PUBLISHED_SQL} AS daysPublished")


def sentiment_per_weekday(facts: DataFrame) -> DataFrame:
    """``author, sentimentPerDay``: mean sentiment per UTC weekday, Monday first."""
    return _weekday_cells(facts).selectExpr("author", f"{SENTIMENT_PER_DAY_SQL} AS sentimentPerDay")


def articles_per_site(facts: DataFrame) -> DataFrame:
    """``author, perWebsite``: map from news site to the author's fact count."""
    return (facts.groupBy("author", "news_site").agg(F.expr("count(1) AS n"))
            .groupBy("author").agg(F.expr("collect_list(struct(news_site, n)) AS sites"))
            .selectExpr("author", f"{SITE_MAP_SQL} AS perWebsite"))


def department_groups(facts: DataFrame) -> DataFrame:
    """Per (author, department entry, listed): count, sentiment sum, first position.

    Columns ``author, department, listed, n, s, first`` where ``first`` is the
    group's smallest ``(article_id, pos)``, encoded as by
    :func:`first_position_sql`.  An entry listed twice in an
    article counts twice; a null entry is its own group.  Facts with an empty
    department list give one unlisted marker group per author, so authors
    without departments are kept.
    """
    exploded = facts.selectExpr("author", "article_id", "sentiment",
                                "posexplode_outer(department) AS (pos, department)")
    return (exploded
            .groupBy("author", "department", F.expr("pos IS NOT NULL").alias("listed"))
            .agg(F.expr("count(1) AS n"), F.expr("sum(sentiment) AS s"),
                 F.expr(f"min({first_position_sql(facts)}) AS first")))


def department_cells(facts: DataFrame) -> DataFrame:
    """``author, departments``: per author, its listed groups by first occurrence.

    A cell is ``(first, department, n, s)``; authors whose facts have no
    departments get an empty array.
    """
    return department_groups(facts).groupBy("author").agg(F.expr(
        "array_sort(collect_list(CASE WHEN listed THEN struct(first, department, n, s) END))"
        " AS departments"))


def articles_per_department(facts: DataFrame) -> DataFrame:
    """``author, perDepartment``: entry counts per department, first-seen order."""
    return department_cells(facts).selectExpr("author", f"{PER_DEPARTMENT_SQL} AS perDepartment")


def sentiment_per_department(facts: DataFrame) -> DataFrame:
    """``author, sentimentPerDepartment``: mean sentiment per department entry."""
    return department_cells(facts).selectExpr(
        "author", f"{SENTIMENT_PER_DEPARTMENT_SQL} AS sentimentPerDepartment")


#: First-level groups of map tasks for the salted top-N (see :func:`latest_rows`).
TOP_N_FAN_IN = 64


def latest_rows(rows: DataFrame, n: int, fan_in: int = TOP_N_FAN_IN) -> DataFrame:
    """The N latest of each author's rows by (ts, article_id), for ``n > 0``.

    ``row_number() <= n`` lets Spark plan a ``WindowGroupLimit``: each map
    task keeps only its N latest rows per author before the shuffle.  The
    limit runs in two levels: first per (author, group of map tasks), the
    group being ``spark_partition_id()`` modulo ``fan_in``, then per author.
    A byline holding a third of all rows thus reaches its last task as N rows
    per group, not N rows per map task; for other bylines every row of a task
    falls in one group, so the first level costs nothing extra.  The kept
    rows are mergeable: the latest N of a union of kept rows are the latest N
    overall.
    """
    order = "ORDER BY ts DESC, article_id DESC"
    salted = rows.selectExpr("author", "ts", "article_id", "word_count",
                             f"pmod(spark_partition_id(), {int(fan_in)}) AS salt")
    first = (salted.selectExpr("*", f"row_number() OVER (PARTITION BY author, salt {order}) AS rank")
             .where(f"rank <= {int(n)}"))
    return (first.selectExpr("author", "ts", "article_id", "word_count",
                             f"row_number() OVER (PARTITION BY author {order}) AS rank")
            .where(f"rank <= {int(n)}")
            .drop("rank"))


def collect_last_texts(kept: DataFrame) -> DataFrame:
    """``author, lastTexts``: kept rows as (date, words), oldest first."""
    texts = ("transform(array_sort(collect_list(struct(ts, article_id, "
             + iso_date_sql("ts") + " AS date, word_count))), "
             "t -> named_struct('date', t.date, 'words', t.word_count)) AS lastTexts")
    return kept.groupBy("author").agg(F.expr(texts))


def last_n_texts(facts: DataFrame, n: int = 5) -> DataFrame:
    """``author, lastTexts``: (date, words) of the author's N latest facts.

    Facts are ordered by (effective time at microsecond precision,
    article_id); the last N are kept and listed oldest first.  Authors with
    fewer facts keep them all; N <= 0 keeps every author with an empty array.
    """
    if n <= 0:
        return (facts.select("author").distinct()
                .select("author", F.array().cast(LAST_TEXTS_TYPE).alias("lastTexts")))
    return collect_last_texts(latest_rows(facts, n))


# DuckDB CTEs (to follow ``FACTS_SQL``) stating the nested per-author metrics:
# weekday cells, site cells, department groups in first-seen order and the
# latest five texts.  Used by the tests as an independent reference.
METRIC_CTES_SQL = """,
day_cells AS (
    SELECT author, isodow(ts) AS wd, dayname(ts) AS weekday, count(*) AS n,
           sum(sentiment) AS s
    FROM facts GROUP BY author, isodow(ts), dayname(ts)
),
day_lists AS (
    SELECT author,
           list({'weekday': weekday, 'articles': n} ORDER BY wd) AS daysPublished,
           list({'weekday': weekday, 'sentiment': s / n} ORDER BY wd) AS sentimentPerDay
    FROM day_cells GROUP BY author
),
site_maps AS (
    SELECT author,
           map_from_entries(list({'k': news_site, 'v': CAST(n AS DOUBLE)} ORDER BY news_site))
               AS perWebsite
    FROM (SELECT author, news_site, count(*) AS n FROM facts GROUP BY author, news_site)
    GROUP BY author
),
dept_entries AS (
    SELECT author, article_id, sentiment, unnest(department) AS department,
           generate_subscripts(department, 1) - 1 AS pos
    FROM facts
),
dept_cells AS (
    SELECT author, department, count(*) AS n, sum(sentiment) AS s,
           min({'a': article_id, 'p': pos}) AS first
    FROM dept_entries GROUP BY author, department
),
dept_lists AS (
    SELECT a.author,
           coalesce(d.perDepartment,
                    CAST([] AS STRUCT(department VARCHAR, articles BIGINT)[])) AS perDepartment,
           coalesce(d.sentimentPerDepartment,
                    CAST([] AS STRUCT(department VARCHAR, sentiment DOUBLE)[]))
               AS sentimentPerDepartment
    FROM (SELECT DISTINCT author FROM facts) a
    LEFT JOIN (
        SELECT author,
               list({'department': department, 'articles': n} ORDER BY first.a, first.p)
                   AS perDepartment,
               list({'department': department, 'sentiment': s / n} ORDER BY first.a, first.p)
                   AS sentimentPerDepartment
        FROM dept_cells GROUP BY author) d USING (author)
),
last_texts AS (
    SELECT author,
           list({'date': strftime(ts, '%Y-%m-%d'), 'words': word_count} ORDER BY ts, article_id)
               AS lastTexts
    FROM (SELECT author, ts, article_id, word_count,
                 row_number() OVER (PARTITION BY author ORDER BY ts DESC, article_id DESC) AS rn
          FROM facts)
    WHERE rn <= 5 GROUP BY author
)"""
