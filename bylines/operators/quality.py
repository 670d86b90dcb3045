"""Data-quality reports on the article export and the profile store.

They find what would quietly distort profiles: documents written twice,
articles without a byline, variant spellings of bylines, departments and
sites, late crawls, stored profiles whose byline is gone.  All are
aggregations with map-side combining; the spelling key, the only Python in
the library, runs on distinct values after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.names import name_key
from bylines.functions.text import word_count_sql
from bylines.functions.time import effective_time_sql, week_start_sql


def export_duplicate_rows(articles: DataFrame) -> DataFrame:
    """``article_id, copies`` for every id that occurs in more than one row."""
    return (articles.groupBy("article_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unattributed_articles_per_site(articles: DataFrame) -> DataFrame:
    """``news_site, articles, unattributed`` counting distinct article ids.

    An article is unattributed when ``authors`` is null, empty or holds only
    nulls.  Rows sharing an ``article_id`` are copies, so the flag is the same
    for all of them and ids are de-duplicated per site first.
    """
    flag = F.coalesce(F.forall("authors", lambda a: a.isNull()), F.lit(True))
    per_article = articles.select("news_site", "article_id", flag.alias("unattributed")).distinct()
    return per_article.groupBy("news_site").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.col("unattributed"), F.lit(1))).alias("unattributed"))


#: SQL: (crawl time, article id) as one fixed-width number ordered like the
#: pair, ``(micros + 10^17) * 2^64 + (article_id + 2^63)``, so the latest version is
#: a plain ``max`` in a hash aggregation rather than a sort-based one.  The
#: added 10^17 keeps times before 1970 (back to year 1) above zero, where
#: integer division takes the pair apart exactly.
LATEST_KEY_SQL = ("CAST(unix_micros(crawl_time) + 100000000000000000 AS DECIMAL(38, 0)) * 18446744073709551616"
                  " + (CAST(article_id AS DECIMAL(38, 0)) + 9223372036854775808)")


def latest_crawl_per_url(articles: DataFrame) -> DataFrame:
    """``long_url, article_id, crawl_time, versions`` per distinct address.

    The latest ``crawl_time`` wins; ties go to the larger ``article_id``.
    ``versions`` counts distinct article ids; copies of one id are identical,
    so distinct (url, id, crawl time) rows are distinct versions.
    """
    versions = articles.select("long_url", "article_id", "crawl_time").distinct()
    latest = (versions.groupBy("long_url")
              .agg(F.expr(f"max({LATEST_KEY_SQL}) AS latest"), F.expr("count(1) AS versions")))
    shifted = "(latest div 18446744073709551616)"
    return latest.selectExpr(
        "long_url",
        f"CAST(latest - CAST({shifted} AS DECIMAL(38, 0)) * 18446744073709551616"
        " - 9223372036854775808 AS BIGINT) AS article_id",
        f"timestamp_micros({shifted} - 100000000000000000) AS crawl_time",
        "versions")


def crawl_lag_per_site(articles: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """``news_site, rows, late, early, max_lag_seconds`` per site (null is a group).

    ``articles`` is in the canonical schema (UTC wall-clock times).  The lag is
    crawl time minus publication time in whole seconds, rounded down; rows
    without both times are skipped.
    """
    both = articles.where(F.col("published_time").isNotNull() & F.col("crawl_time").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("published_time"), F.col("crawl_time"))
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (both.select("news_site", lag.alias("lag"))
            .groupBy("news_site")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > late_after_seconds, F.lit(1))).alias("late"),
                 F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("early"),
                 F.max("lag").alias("max_lag_seconds")))


def department_sentiment_overall(valid: DataFrame) -> DataFrame:
    """``department, entries, sentiment`` over valid articles, regardless of author.

    Each article counts once however many authors it has; a department
    listed twice counts twice; null entries form one group.
    """
    return (valid.select(F.explode("department").alias("department"), "sentiment")
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("entries"), F.avg("sentiment").alias("sentiment")))


def weekly_articles_per_author(facts: DataFrame) -> DataFrame:
    """``author, week_start, articles``: facts per author and UTC week (Monday)."""
    return (facts.groupBy("author", F.expr(week_start_sql("ts")).alias("week_start"))
            .agg(F.expr("count(1) AS articles")))


def profile_store_orphans(store: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored profiles whose ``_id`` is no fact's author: ``_id, articles, updated_at``."""
    authors = facts.select(F.col("author").alias("_id")).distinct()
    return store.join(authors, "_id", "left_anti").select("_id", "articles", "updated_at")


def _shared_keys(counts: DataFrame, value: str, key: str) -> DataFrame:
    """Rows of ``counts`` whose spelling key is shared by several values."""
    keyed = counts.withColumn(key, name_key(F.col(value)))
    spellings = F.count(F.lit(1)).over(Window.partitionBy(key))
    return keyed.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2).drop("_spellings")


def author_name_variants(facts: DataFrame) -> DataFrame:
    """``name_key, author, facts`` for bylines spelled in several ways."""
    counts = facts.groupBy("author").agg(F.count(F.lit(1)).alias("facts"))
    return _shared_keys(counts, "author", "name_key").select("name_key", "author", "facts")


def department_name_variants(articles: DataFrame) -> DataFrame:
    """``key, department, entries`` for departments spelled in several ways.

    Counts every non-null entry of every department list, whatever the rest
    of the row holds.
    """
    counts = (articles.select(F.explode("department").alias("department"))
              .where(F.col("department").isNotNull())
              .groupBy("department").agg(F.count(F.lit(1)).alias("entries")))
    return _shared_keys(counts, "department", "key").select("key", "department", "entries")


def site_name_variants(articles: DataFrame) -> DataFrame:
    """``key, news_site, rows`` for news sites spelled in several ways."""
    counts = (articles.where(F.col("news_site").isNotNull())
              .groupBy("news_site").agg(F.count(F.lit(1)).alias("rows")))
    return _shared_keys(counts, "news_site", "key").select("key", "news_site", "rows")


def stored_profile_variants(store: DataFrame) -> DataFrame:
    """``key, _id, articles, updated_at`` for stored keys that are variant spellings."""
    return _shared_keys(store.select("_id", "articles", "updated_at"), "_id", "key").select(
        "key", "_id", "articles", "updated_at")


def profile_changes_vs_store(new: DataFrame, store: DataFrame,
                             relative_tolerance: float = 1e-9) -> DataFrame:
    """Compare new flat profiles with stored ones, one row per ``_id`` in either.

    ``status`` is ``new``, ``gone``, ``changed`` (articles, averageWords,
    avgAmountOfSources or score differ; nulls equal each other; doubles equal
    within ``relative_tolerance``) or ``unchanged``.  Also carries articles and
    score from each side.
    """
    def same_double(a, b):
        close = F.abs(a - b) <= F.lit(relative_tolerance) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))

    n = new.select("_id", "articles", "averageWords", "avgAmountOfSources", "score",
                   F.lit(True).alias("_new")).alias("n")
    s = store.select("_id", "articles", "averageWords", "avgAmountOfSources", "score",
                     F.lit(True).alias("_stored")).alias("s")
    joined = n.join(s, F.col("n._id") == F.col("s._id"), "full_outer")
    unchanged = (F.col("n.articles").eqNullSafe(F.col("s.articles"))
                 & same_double(F.col("n.averageWords"), F.col("s.averageWords"))
                 & same_double(F.col("n.avgAmountOfSources"), F.col("s.avgAmountOfSources"))
                 & same_double(F.col("n.score"), F.col("s.score")))
    status = (F.when(F.col("s._stored").isNull(), F.lit("new"))
              .when(F.col("n._new").isNull(), F.lit("gone"))
              .when(unchanged, F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return joined.select(
        F.coalesce(F.col("n._id"), F.col("s._id")).alias("_id"),
        status.alias("status"),
        F.col("s.articles").alias("stored_articles"),
        F.col("n.articles").alias("new_articles"),
        F.col("s.score").alias("stored_score"),
        F.col("n.score").alias("new_score"))


def site_profiles(valid: DataFrame, facts: DataFrame) -> DataFrame:
    """Per news site: ``articles, bylines, averageWords, avgAmountOfSources, sentiment``.

    ``valid`` holds the valid canonical rows (each article counted once,
    repeated rows each time); ``bylines`` counts distinct authors among the
    site's facts.  Both parts are partial aggregations by site.
    """
    per_site = (article_site_values(valid).groupBy("news_site")
                .agg(F.expr("count(1) AS articles"), F.expr("avg(word_count) AS averageWords"),
                     F.expr("avg(link_count) AS avgAmountOfSources"),
                     F.expr("avg(sentiment) AS sentiment")))
    bylines = (facts.select("news_site", "author").distinct()
               .groupBy("news_site").agg(F.expr("count(1) AS bylines")))
    return (per_site.join(bylines, "news_site", "left")
            .selectExpr("news_site", "articles", "coalesce(bylines, 0) AS bylines",
                        "averageWords", "avgAmountOfSources", "sentiment"))


def article_site_values(valid: DataFrame) -> DataFrame:
    """``news_site, word_count, link_count, sentiment`` of valid canonical rows."""
    return valid.selectExpr("news_site", f"{word_count_sql('text')} AS word_count",
                            "CAST(size(links) AS INT) AS link_count", "sentiment")


def author_activity_span(facts: DataFrame) -> DataFrame:
    """Per author: ``first_date, last_date, active_weeks, articles``.

    Dates are UTC dates of the effective time; ``active_weeks`` counts the
    distinct Monday-to-Sunday weeks with at least one fact.
    """
    weekly = (facts.groupBy("author", F.expr(week_start_sql("ts")).alias("week"))
              .agg(F.expr("count(1) AS n"), F.expr("min(ts) AS first_ts"),
                   F.expr("max(ts) AS last_ts")))
    return (weekly.groupBy("author")
            .agg(F.expr("CAST(min(first_ts) AS DATE) AS first_date"),
                 F.expr("CAST(max(last_ts) AS DATE) AS last_date"),
                 F.expr("count(1) AS active_weeks"), F.expr("sum(n) AS articles")))


def articles_by_effective_time(articles: DataFrame) -> DataFrame:
    """``article_id, ts``: the effective UTC time of every row that has one."""
    return (articles.selectExpr("article_id", f"{effective_time_sql()} AS ts")
            .where("ts IS NOT NULL"))
