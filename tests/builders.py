"""Small article tables built inside tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_ARTICLE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("published_time", T.TimestampType()),
    T.StructField("crawl_time", T.TimestampType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("department", T.ArrayType(T.StringType())),
    T.StructField("sentimens", T.DoubleType()),
])


def utc(text: str | None) -> datetime | None:
    """An aware UTC datetime from ``YYYY-MM-DD HH:MM:SS``."""
    if text is None:
        return None
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def words(n: int) -> str:
    """Filler text of exactly ``n`` words."""
    return " ".join(["w"] * n)


def article(article_id, authors, text="one two", published="2020-12-07 10:00:00",
            crawled="2020-12-07 12:00:00", site="netzpuls", links=(), department=("d",),
            sentiment=0.0):
    return (article_id, None if authors is None else list(authors), text, utc(published),
            utc(crawled), site, None if links is None else list(links),
            None if department is None else list(department), sentiment)


def articles(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_ARTICLE_SCHEMA)


#: Nine facts that meet the rules at their edges: equal times, midnight, more
#: than five articles, several sites, an author without departments.  Columns:
#: article_id, author, words, UTC time, site, links, departments, sentiment.
RULE_FACTS = [
    (11, "Mara Quell", 4, "2021-03-01 08:00:00", "netzpuls", 2, ["Kultur"], 1.0),
    (12, "Mara Quell", 8, "2021-03-01 08:00:00", "tagesblick", 0, ["Sport", "Kultur"], -1.0),
    (13, "Mara Quell", 6, "2021-03-03 09:00:00", "netzpuls", 1, ["Sport"], 0.5),
    (14, "Mara Quell", 10, "2021-03-07 23:59:59", "netzpuls", 3, [], 2.0),
    (15, "Mara Quell", 2, "2021-03-08 00:00:00", "tagesblick", 0, ["Kultur"], 0.0),
    (16, "Mara Quell", 12, "2021-02-28 12:00:00", "netzpuls", 0, ["Lokales"], -0.5),
    (21, "Ole Brandt", 3, "2021-03-05 10:00:00", "tagesblick", 1, [], 1.5),
    (22, "Ole Brandt", 5, "2021-03-05 10:00:00", "netzpuls", 2, [], -0.5),
    (31, "Ida Falk", 7, "2021-03-04 06:30:00", "netzpuls", 0, ["Sport"], 0.4),
]


def rule_articles(spark: SparkSession) -> DataFrame:
    return articles(spark, [
        article(i, [author], words(n), published=ts, crawled=ts, site=site,
                links=[f"link{k}" for k in range(links)], department=depts, sentiment=s)
        for i, author, n, ts, site, links, depts, s in RULE_FACTS])
