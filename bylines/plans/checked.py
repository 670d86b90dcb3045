"""The checked-article table: one pass over the raw articles for a whole job.

The raw export is read once.  Each row is checked; valid rows keep only the
narrow per-article values every metric needs (effective time, crawl time,
word and link counts, authors, site, departments, sentiment; no text), and
rows that fail a check keep their whole canonical row and the reasons.  The table is written
partitioned by ``status`` (``valid`` or ``quarantined``), so the profile
metrics read only the valid partition and the quarantine table reads only the
invalid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bylines.functions.text import word_count_sql
from bylines.functions.time import effective_time_sql
from bylines.operators.facts import INVALID_REASONS_SQL, explode_authors

FEATURE_COLUMNS = ("article_id", "authors", "ts", "news_site", "word_count", "link_count",
                   "department", "sentiment")
VALID = "valid"
QUARANTINED = "quarantined"
CANONICAL_COLUMNS = ("article_id", "authors", "text", "published_time", "crawl_time",
                     "news_site", "links", "department", "sentiment")


def checked_articles(articles: DataFrame) -> DataFrame:
    """Canonical articles with their checks applied (see the module docstring)."""
    bad = "size(reasons) > 0"
    return (articles
            .selectExpr("*", f"{INVALID_REASONS_SQL} AS reasons")
            .selectExpr(
                "article_id", "authors", "news_site", "department", "sentiment",
                f"{effective_time_sql()} AS ts",
                f"CASE WHEN NOT ({bad}) THEN {word_count_sql('text')} END AS word_count",
                f"CASE WHEN NOT ({bad}) THEN CAST(size(links) AS INT) END AS link_count",
                f"CASE WHEN {bad} THEN text END AS text",
                f"CASE WHEN {bad} THEN published_time END AS published_time",
                "crawl_time",
                f"CASE WHEN {bad} THEN links END AS links",
                "reasons",
                f"CASE WHEN {bad} THEN '{QUARANTINED}' ELSE '{VALID}' END AS status"))


def write_checked_articles(articles: DataFrame, path: str) -> None:
    """Write :func:`checked_articles` to ``path``, partitioned by ``status``."""
    (checked_articles(articles).write.mode("overwrite")
     .partitionBy("status").parquet(path))


def read_checked_facts(spark: SparkSession, path: str, one_row_per_id: bool = False,
                       crawled_since: str | None = None) -> DataFrame:
    """The fact table from the valid partition of a checked-article table.

    ``one_row_per_id`` collapses rows the export wrote more than once (rows
    sharing an ``article_id`` are identical copies).  The de-duplication runs
    on the narrow rows, after the text is gone, and combines copies inside
    each map task before the shuffle by id.  ``crawled_since`` (UTC,
    ``yyyy-MM-dd HH:mm:ss``) keeps only articles crawled at or after it.
    """
    valid = spark.read.parquet(path).where(f"status = '{VALID}'")
    if crawled_since is not None:
        valid = valid.where(f"crawl_time >= TIMESTAMP_NTZ '{crawled_since}'")
    valid = valid.select(*FEATURE_COLUMNS)
    if one_row_per_id:
        valid = valid.dropDuplicates(["article_id"])
    return explode_authors(valid)


def read_checked_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows, whole, with ``reasons``, from a checked-article table."""
    bad = spark.read.parquet(path).where(f"status = '{QUARANTINED}'")
    return bad.select(*CANONICAL_COLUMNS, "reasons")
