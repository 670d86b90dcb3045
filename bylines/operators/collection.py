"""Articles from several deliveries as one collection, and what changes between their crawls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.time import epoch_micros_sql, utc_wall_clock_sql
from bylines.operators.facts import VALID_SQL, quarantine_invalid_articles
from bylines.session import materialize

#: Columns of a collection beside its ``source``, under the names that article tables use.
COLLECTION_COLUMNS = ("long_url", "article_id", "news_site", "title", "text", "authors", "published_time", "crawl_time",
                      "links", "department", "sentimens")


def united_articles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all ``tables`` with the name of their table as ``source``.

    Zone-less times are UTC and become instants, and either spelling of the
    sentiment is read.
    """
    united = None
    for name, table in tables.items():
        if "sentimens" not in table.columns:
            table = table.withColumnRenamed("sentiments", "sentimens")
        for time in ("published_time", "crawl_time"):
            wall_clock = utc_wall_clock_sql(time, table.schema[time].dataType)
            table = table.withColumn(time, F.expr(f"timestamp_micros({epoch_micros_sql(wall_clock)})"))
        rows = table.select(F.lit(name).alias("source"), *COLLECTION_COLUMNS)
        united = rows if united is None else united.union(rows)
    return united


def article_collection(united: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each address once, in its latest usable version; and the unusable rows with their reasons.

    The version crawled last wins, then the larger ``article_id``, then the
    table whose name comes first.  The winner is found on narrow keys with
    partial results in every task; texts are only fetched for it.
    """
    usable = united.where(VALID_SQL.replace("sentiment IS", "sentimens IS"))
    latest = (usable.groupBy("long_url", "crawl_time", "article_id").agg(F.min("source").alias("source"))
              .groupBy("long_url").agg(F.max(F.struct("crawl_time", "article_id", "source")).alias("latest"))
              .select("long_url", "latest.*"))
    version = latest.columns
    versions = usable.join(latest, version).dropDuplicates(version)
    return versions.select("source", *COLLECTION_COLUMNS), quarantine_invalid_articles(united)


def article_revisions(articles: DataFrame) -> DataFrame:
    """What each crawl of an address changed against the crawl before it.

    Columns: ``article_id, long_url, previous_id, added, removed,
    title_changed, bylines_changed``; the first crawl of an address has no row,
    and rows that share an ``article_id`` count once.  Paragraphs are the text
    between blank lines.  They compare with their number of occurrences, so a
    moved one counts as neither added nor removed.

    Texts are cut into paragraph digests where they are read, and only those
    of addresses with several versions are compared.
    """
    before = "lag(struct(article_id, title, authors)) OVER (PARTITION BY long_url ORDER BY crawl_time, article_id) AS before"
    steps = materialize(
        articles.select("article_id", "long_url", "crawl_time", "title", "authors").dropDuplicates(["article_id"])
        .selectExpr("*", before).where("before IS NOT NULL")
        .selectExpr("article_id", "long_url", "before.article_id AS previous_id", "NOT title <=> before.title AS title_changed",
                    "NOT authors <=> before.authors AS bylines_changed"))
    sides = (steps.select("article_id", F.col("article_id").alias("version"), F.lit(1).alias("side"))
             .union(steps.select("article_id", F.col("previous_id"), F.lit(-1))))
    digests = "transform(filter(split(text, '\\n{2,}'), p -> p <> ''), p -> sha2(p, 256)) AS paragraphs"
    texts = (articles.join(sides.select(F.col("version").alias("article_id")).distinct(), "article_id", "left_semi")
             .selectExpr("article_id AS version", digests).dropDuplicates(["version"]))
    changes = (sides.join(texts, "version").select("article_id", "side", F.explode("paragraphs").alias("paragraph"))
               .groupBy("article_id", "paragraph").agg(F.sum("side").alias("more"))
               .groupBy("article_id").agg(F.sum(F.greatest("more", F.lit(0))).alias("added"),
                                          F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed")))
    return steps.join(changes, "article_id", "left").fillna(0, ["added", "removed"]).select(
        "article_id", "long_url", "previous_id", "added", "removed", "title_changed", "bylines_changed")
