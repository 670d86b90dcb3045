"""Reports for desks: what bylines cite and write about, and who writes for a department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.time import effective_time_sql, week_start_sql
from bylines.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: SQL: the host of a link, null for entries that are no web address.  Only A to Z are lowered.
HOST_SQL = ("nullif(translate(regexp_extract({link}, '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1), "
            f"'{_UPPER}', '{_UPPER.lower()}'), '')")

#: Bylines listed for each department and week.
TOP_BYLINES = 5
#: Keywords listed for each byline.
TOP_KEYWORDS = 10


def source_hosts_per_author(valid: DataFrame) -> DataFrame:
    """``author, host, citations, articles, share`` over valid canonical articles.

    ``citations`` counts the links of the byline's articles to a host,
    ``articles`` the articles with at least one, and ``share`` is the part of
    all the byline's links.  Entries that are no web address have the host
    null.  The hosts of an article are sorted, so that each is known to occur
    there for the first time before articles are taken apart.
    """
    hosts = f"array_sort(transform(links, link -> {HOST_SQL.format(link='link')})) AS hosts"
    marked = "transform(hosts, (host, i) -> struct(host, i = 0 OR NOT host <=> hosts[greatest(i - 1, 0)] AS first))"
    entries = (valid.where("size(links) > 0").selectExpr("authors", hosts)
               .selectExpr("authors", f"explode({marked}) AS entry")
               .selectExpr("explode(authors) AS author", "entry.host", "entry.first").where("author IS NOT NULL"))
    counted = entries.groupBy("author", "host").agg(
        F.count("*").alias("citations"), F.count_if("first").alias("articles"))
    totals = counted.groupBy("author").agg(F.sum("citations").alias("all_citations"))
    return counted.join(totals, "author").select(
        "author", "host", "citations", "articles", (F.col("citations") / F.col("all_citations")).alias("share"))


def department_profiles(valid: DataFrame, top: int = TOP_BYLINES) -> DataFrame:
    """``department, week_start, articles, sentiment, top_bylines`` over valid canonical articles.

    Articles count for every entry of their department list, with or without
    bylines.  ``top_bylines`` are the ``top`` bylines with most articles in
    that department and UTC week, ties by name.  Articles are counted once by
    department, week and byline; the first byline of an entry carries what
    belongs to the entry as a whole.
    """
    entries = (valid.selectExpr("explode(department) AS department", f"{week_start_sql(effective_time_sql())} AS week_start",
                                "sentiment", "filter(authors, a -> a IS NOT NULL) AS authors")
               .selectExpr("department", "week_start", "sentiment", "posexplode_outer(authors) AS (place, author)"))
    carrier = "coalesce(place, 0) = 0"
    cells = entries.groupBy("department", "week_start", "author").agg(
        F.count("place").alias("n"), F.expr(f"count_if({carrier}) AS entries"),
        F.expr(f"sum(CASE WHEN {carrier} THEN sentiment END) AS sentiment"))
    rank = "row_number() OVER (PARTITION BY department, week_start ORDER BY author IS NULL, n DESC, author) AS rank"
    listed = f"CASE WHEN author IS NOT NULL AND rank <= {int(top)} THEN struct(rank, author, n) END"
    return (cells.selectExpr("*", rank).groupBy("department", "week_start")
            .agg(F.sum("entries").alias("articles"), F.sum("sentiment").alias("total"),
                 F.expr(f"array_sort(collect_list({listed})) AS bylines"))
            .selectExpr("department", "week_start", "articles", "total / articles AS sentiment",
                        "transform(bylines, b -> struct(b.author AS author, b.n AS articles)) AS top_bylines"))


def author_topics(articles: DataFrame, top: int = TOP_KEYWORDS) -> DataFrame:
    """``author, rank, keyword, articles, weight``: the keywords most characteristic of each byline.

    ``articles`` are valid rows with ``authors`` and ``keywords``.  ``weight`` is
    the number of the byline's articles with the keyword, times the logarithm
    of how many times more bylines there are than such with the keyword.
    Weights that agree to nine decimals are ties, and go by keyword.
    """
    keywords = "array_distinct(filter(keywords, k -> k IS NOT NULL)) AS keywords"
    facts = articles.selectExpr("explode(authors) AS author", keywords).where("author IS NOT NULL")
    used = materialize(facts.select("author", F.explode_outer("keywords").alias("keyword"))
                       .groupBy("author", "keyword").agg(F.count("*").alias("articles")))
    bylines = used.select(F.count_distinct("author")).scalar()
    used = used.where("keyword IS NOT NULL")
    spread = used.groupBy("keyword").agg(F.count("*").alias("users"))
    weighted = used.join(spread, "keyword").withColumn("weight", F.col("articles") * F.ln(bylines / F.col("users")))
    rank = "CAST(row_number() OVER (PARTITION BY author ORDER BY round(weight, 9) DESC, keyword) AS INT) AS rank"
    return weighted.selectExpr("author", rank, "keyword", "articles", "weight").where(F.col("rank") <= top)
