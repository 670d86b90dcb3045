"""Ready-to-run jobs over a folder of tables.

Each function takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` (a file or a folder of files):
``news_articles``, ``archive_articles``, ``profile_store`` and
``author_scores``.  It returns a DataFrame; jobs that write (profiles,
facts, keyed writes) write into fresh folders under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.functions.text import word_count_sql
from bylines.functions.time import iso_date_sql, weekday_name_sql, weekday_number_sql
from bylines.operators import approx, collection, desk_reports, facts as facts_ops, metrics, quality, score_reports, scoring
from bylines.operators.facts import ARTICLES_SOURCE_SQL, FACTS_SQL, VALID_SQL, WORD_COUNT_SQL
from bylines.operators.joins import join_on_id as join_tables
from bylines.operators.metrics import METRIC_CTES_SQL
from bylines.operators.score_reports import TRIAL_RULES, RelativeBands
from bylines.operators.scoring import SCORE_CTES_SQL, ScoreRules
from bylines.plans import merged_names, profiles as profile_plans
from bylines.plans.checked import read_checked_facts, write_checked_articles
from bylines.plans.job import run_profile_job
from bylines.plans.merged_names import MERGED_FACTS_SQL
from bylines.plans.profiles import PROFILES_SELECT_SQL
from bylines.session import new_output_dir
from bylines.sources.articles import (
    article_schema_report,
    read_article_source,
    read_articles,
    require_article_schema,
    require_non_empty,
)
from bylines.sources.sinks import write_overwrite, write_upsert_merge, write_upsert_replace
from bylines.sources.store import read_scores, read_table
from bylines.sources.versions import publish_version, read_version
from bylines.streaming import queries as streams
from bylines.streaming.sinks import read_current
from bylines.streaming.sources import article_stream

#: Default cut-off of the touched-profile refresh: crawls at or after it.
REFRESH_CUTOFF = datetime(2021, 6, 1, tzinfo=timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_articles(spark, table_path(data_dir, "news_articles"))


def _raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "news_articles"))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_ops.author_facts(_articles(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "profile_store"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, table_path(data_dir, "author_scores"))


def _staged_facts(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """Write the checked-article table once; return its facts and its path.

    Jobs that read the facts several times (profile branches, the touched
    authors) then scan the narrow table, not the raw export again.
    """
    articles = require_non_empty(_articles(spark, data_dir))
    checked = new_output_dir(spark, name)
    write_checked_articles(articles, checked)
    return read_checked_facts(spark, checked), checked


def _scalar_metrics(facts: DataFrame) -> DataFrame:
    chosen = ["articles", "averageWords", "avgAmountOfSources", "score"]
    return profile_plans.author_profiles(facts, metrics=chosen).select("_id", *chosen)


# --- the whole job and its variants -----------------------------------------

def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: replace a profile table with one profile per byline."""
    out = new_output_dir(spark, "author-profiles")
    run_profile_job(spark, table_path(data_dir, "news_articles"), out, mode="overwrite", n=5)
    return spark.read.parquet(out)


def author_profiles_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles after collapsing rows the export wrote more than once.

    Rows sharing an ``article_id`` are identical copies, so one row per id is
    kept.  The collapse runs on the narrow checked rows, not on the raw rows
    with their text, so the shuffle by id moves only the per-article values.
    Re-crawls have their own ids and stay.
    """
    articles = _articles(spark, data_dir)
    require_non_empty(articles)
    checked = new_output_dir(spark, "checked-articles-dedup")
    write_checked_articles(articles, checked)
    out = new_output_dir(spark, "author-profiles-dedup")
    facts = read_checked_facts(spark, checked, one_row_per_id=True)
    write_overwrite(profile_plans.author_profiles(facts, n=5), out)
    return spark.read.parquet(out)


def author_profiles_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with only article count, score and last texts computed.

    The department work is skipped entirely; the facts are staged once
    because the counts and the latest texts both read them.
    """
    facts, _ = _staged_facts(spark, data_dir, "checked-articles-selected")
    return profile_plans.author_profiles(facts, metrics=["articles", "score", "lastTexts"])


def author_profiles_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles over the current and the archive export together.

    The whole job with two inputs: each export is checked and normalised on
    its own (the archive has zone-less times and the other sentiment
    spelling), then their rows are combined without de-duplication.
    """
    out = new_output_dir(spark, "author-profiles-history")
    run_profile_job(spark, [table_path(data_dir, "news_articles"),
                            table_path(data_dir, "archive_articles")], out, mode="overwrite", n=5)
    return spark.read.parquet(out)


def author_profiles_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job merging new profiles into the profile store by ``_id``.

    The updated store is written as a new version in the work folder.
    """
    out = new_output_dir(spark, "profile-store-merged")
    run_profile_job(spark, table_path(data_dir, "news_articles"), out, mode="upsert_merge",
                    store_path=table_path(data_dir, "profile_store"))
    return spark.read.parquet(out)


def author_profiles_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job replacing matching stored documents by ``_id``."""
    out = new_output_dir(spark, "profile-store-replaced")
    run_profile_job(spark, table_path(data_dir, "news_articles"), out, mode="upsert_replace",
                    store_path=table_path(data_dir, "profile_store"))
    return spark.read.parquet(out)


def author_profiles_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles in which all spellings of a byline are merged, replacing a profile table."""
    facts, _ = _staged_facts(spark, data_dir, "checked-articles-merged-names")
    out = new_output_dir(spark, "author-profiles-merged-names")
    write_overwrite(merged_names.author_profiles_by_name_key(facts), out)
    return spark.read.parquet(out)


def profile_store_merge_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile store with one document per byline, written as a new version.

    The stored ids that disappear are written beside it, each with the id that
    replaces it.
    """
    documents, replaced = merged_names.merge_store_variants(
        author_profiles_by_name_key(spark, data_dir), _store(spark, data_dir))
    out = new_output_dir(spark, "profile-store-merged-names")
    write_overwrite(documents, f"{out}/documents")
    write_overwrite(replaced, f"{out}/replaced-ids")
    return spark.read.parquet(f"{out}/documents")


def refresh_touched_profiles(spark: SparkSession, data_dir: str,
                             cutoff: datetime = REFRESH_CUTOFF) -> DataFrame:
    """Recompute and upsert only the profiles of authors crawled since ``cutoff``.

    Profiles are computed over all articles (and the score over all
    authors), but the per-author work runs only for the touched authors.  The
    raw export is scanned once (the checked-article table); the rows are
    written once, merged into a new version of the profile store and returned
    from the written copy.
    """
    facts, checked = _staged_facts(spark, data_dir, "checked-articles-refresh")
    since = cutoff.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    touched = read_checked_facts(spark, checked, crawled_since=since).select("author").distinct()
    refreshed = new_output_dir(spark, "refreshed-profiles")
    write_overwrite(profile_plans.author_profiles(facts, n=5, authors=touched), refreshed)
    profiles = spark.read.parquet(refreshed)
    write_upsert_merge(profiles, new_output_dir(spark, "profile-store-refreshed"),
                       source=table_path(data_dir, "profile_store"))
    return profiles


# --- sources, sinks and checks ----------------------------------------------

def validate_article_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the required article columns; fail naming any that is unusable."""
    schema = spark.read.parquet(table_path(data_dir, "news_articles")).schema
    report = article_schema_report(spark, schema)
    require_article_schema(schema)
    return report


def require_non_empty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail on an empty article source; otherwise count its rows."""
    articles = read_article_source(spark, table_path(data_dir, "news_articles"))
    require_non_empty(articles)
    return articles.agg(F.count(F.lit(1)).alias("rows"))


def quarantine_invalid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows the profile job cannot use, whole with reasons; list them.

    The schema is checked first; the quarantined rows keep every column of
    the export.
    """
    raw = _raw_articles(spark, data_dir)
    require_article_schema(raw.schema)
    bad = facts_ops.quarantine_invalid_articles(raw)
    out = new_output_dir(spark, "quarantine")
    write_overwrite(bad, out)
    return spark.read.parquet(out).select("article_id", "reasons")


def scan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row in the canonical schema (checked, declared-schema read)."""
    return _articles(spark, data_dir)


def select_article_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The required article columns as stored, read with a declared schema."""
    return read_article_source(spark, table_path(data_dir, "news_articles"))


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, article_id``: one row per authorship fact of the valid rows."""
    return _facts(spark, data_dir).select("author", "article_id")


def cohort_mean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest article count and the scoring cohort's mean count."""
    return scoring.cohort_summary(metrics.articles_per_author(_facts(spark, data_dir)))


def author_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, without any text, and read it back.

    The metrics of :mod:`bylines.operators.metrics` take such a table as it
    is.  An export without usable rows gives a table without rows.
    """
    facts = _facts(spark, data_dir)
    out = new_output_dir(spark, "author-facts")
    write_overwrite(facts, out)
    return spark.read.schema(facts.schema).parquet(out)


def write_overwrite_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a target with the flat profiles; return the target afterwards."""
    out = new_output_dir(spark, "flat-profiles")
    write_overwrite(_scalar_metrics(_facts(spark, data_dir)), out)
    return spark.read.parquet(out)


def write_upsert_merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flat profiles into the profile store; return the new store version."""
    out = new_output_dir(spark, "flat-store-merged")
    write_upsert_merge(_scalar_metrics(_facts(spark, data_dir)), out,
                       source=table_path(data_dir, "profile_store"))
    return spark.read.parquet(out)


def write_upsert_replace_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace matching store documents with flat profiles; return the new version."""
    out = new_output_dir(spark, "flat-store-replaced")
    write_upsert_replace(_scalar_metrics(_facts(spark, data_dir)), out,
                         source=table_path(data_dir, "profile_store"))
    return spark.read.parquet(out)


# --- per-article values ---------------------------------------------------

def effective_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, ts``: publication time, else crawl time, as UTC wall clock."""
    return quality.articles_by_effective_time(_articles(spark, data_dir))


def article_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, weekday_number, weekday, date`` of each effective time."""
    timed = quality.articles_by_effective_time(_articles(spark, data_dir))
    return timed.selectExpr("article_id", f"{weekday_number_sql('ts')} AS weekday_number",
                            f"{weekday_name_sql(weekday_number_sql('ts'))} AS weekday",
                            f"{iso_date_sql('ts')} AS date")


def article_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, word_count`` of every row with text."""
    articles = _articles(spark, data_dir).where("text IS NOT NULL")
    return articles.selectExpr("article_id", f"{word_count_sql('text')} AS word_count")


def article_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, link_count`` of every row with a links list."""
    articles = _articles(spark, data_dir).where("links IS NOT NULL")
    return articles.selectExpr("article_id", "CAST(size(links) AS INT) AS link_count")


def explode_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per department entry of each authorship fact."""
    return facts_ops.explode_departments(_facts(spark, data_dir))


# --- metrics ----------------------------------------------------------------

def articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count per author, every co-author credited in full."""
    return metrics.articles_per_author(_facts(spark, data_dir))


def avg_words_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word count of each author's articles."""
    return metrics.avg_words_per_author(_facts(spark, data_dir))


def avg_sources_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of links (sources) in each author's articles."""
    return metrics.avg_sources_per_author(_facts(spark, data_dir))


def articles_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's articles per UTC weekday, Monday to Sunday."""
    return metrics.articles_per_weekday(_facts(spark, data_dir))


def articles_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's articles per department, in order of first appearance."""
    return metrics.articles_per_department(_facts(spark, data_dir))


def articles_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map from news site to each author's article count there."""
    return metrics.articles_per_site(_facts(spark, data_dir))


def sentiment_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's mean article sentiment per department."""
    return metrics.sentiment_per_department(_facts(spark, data_dir))


def sentiment_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's mean article sentiment per UTC weekday."""
    return metrics.sentiment_per_weekday(_facts(spark, data_dir))


def last_n_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and word count of each author's five latest articles, oldest first."""
    return metrics.last_n_texts(_facts(spark, data_dir), n=5)


def author_weekday_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact count and word, link and sentiment sums per author, weekday and site."""
    return metrics.author_weekday_site_rollup(_facts(spark, data_dir))


def author_scalar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_id, articles, averageWords, avgAmountOfSources, score`` per author."""
    return _scalar_metrics(_facts(spark, data_dir))


def join_on_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article counts and mean words joined on ``_id``."""
    facts = _facts(spark, data_dir)
    counts = metrics.articles_per_author(facts).withColumnRenamed("author", "_id")
    words = metrics.avg_words_per_author(facts).withColumnRenamed("author", "_id")
    return join_tables(counts, words)


# --- scoring ----------------------------------------------------------------

def default_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting trust score of 100 for every authorship fact."""
    return facts_ops.default_score(_facts(spark, data_dir))


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-supplied (author, score) pairs without repeats."""
    return scoring.distinct_scores(_scores(spark, data_dir))


def score_link_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-supplied scores lowered for authors who cite few sources."""
    means = metrics.avg_sources_per_author(_facts(spark, data_dir))
    return scoring.score_link_penalty(_scores(spark, data_dir), means)


def score_volume_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-supplied scores moved by article count against the cohort mean."""
    counts = metrics.articles_per_author(_facts(spark, data_dir))
    return scoring.score_volume_adjust(_scores(spark, data_dir), counts)


def supplied_score_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-supplied scores through the source penalty and the volume step."""
    totals = scoring.author_totals(_facts(spark, data_dir))
    return scoring.supplied_score_chain(_scores(spark, data_dir), totals)


def trust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-based trust score of every author."""
    return scoring.trust_score(_facts(spark, data_dir))


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's place relative to the scoring cohort and its mean."""
    return scoring.cohort_members(metrics.articles_per_author(_facts(spark, data_dir)))


def link_band_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's source band by mean link count and its penalty."""
    return scoring.link_band_per_author(_facts(spark, data_dir))


def trust_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every author's trust score developed month by month."""
    return score_reports.trust_score_history(_facts(spark, data_dir))


def trust_score_rule_trial(spark: SparkSession, data_dir: str,
                           rule_sets: Mapping[str, ScoreRules | RelativeBands] = TRIAL_RULES) -> DataFrame:
    """Every author's trust score under the current and under other rules."""
    return score_reports.trust_score_rule_trial(_facts(spark, data_dir), rule_sets)


def trust_score_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close the scores under many combinations of rule values come to scores given by hand."""
    return score_reports.trust_score_rule_fit(_facts(spark, data_dir), _scores(spark, data_dir))


def article_trust_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article with the trust scores that its authors had earned before its month."""
    features = facts_ops.article_features(_articles(spark, data_dir))
    return score_reports.article_trust_at_publication(features)


# --- desks ----------------------------------------------------------------------

def source_hosts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts each author cites, and how often."""
    return desk_reports.source_hosts_per_author(facts_ops.valid_articles(_articles(spark, data_dir)))


def department_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, mean sentiment and busiest bylines of each department and week."""
    return desk_reports.department_profiles(facts_ops.valid_articles(_articles(spark, data_dir)))


def author_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keywords most characteristic of each author."""
    raw = _raw_articles(spark, data_dir)
    return desk_reports.author_topics(raw.where(VALID_SQL.replace("sentiment IS", "sentimens IS")))


# --- article collections --------------------------------------------------------

def article_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, archive and feed as one collection with each address once.

    The collection is written as an article table that the profile job reads,
    and unusable rows with their reasons beside it.
    """
    tables = {name: spark.read.parquet(table_path(data_dir, name))
              for name in ("news_articles", "archive_articles", "article_feed")}
    articles, unusable = collection.article_collection(collection.united_articles(tables))
    out = new_output_dir(spark, "article-collection")
    write_overwrite(articles, f"{out}/articles")
    write_overwrite(unusable, f"{out}/unusable")
    return spark.read.parquet(f"{out}/articles").selectExpr(
        "long_url", "article_id", "source", "news_site", "title", "text", "authors AS bylines", "published_time",
        "crawl_time", "links", "department", "sentimens AS sentiment")


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between successive crawls of one article."""
    return collection.article_revisions(_raw_articles(spark, data_dir))


# --- data quality ---------------------------------------------------------------

def export_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids the export wrote more than once, with their copy counts."""
    return quality.export_duplicate_rows(_raw_articles(spark, data_dir))


def unattributed_articles_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, articles in total and articles without any byline."""
    return quality.unattributed_articles_per_site(_raw_articles(spark, data_dir))


def latest_crawl_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently crawled version of each article address."""
    return quality.latest_crawl_per_url(_raw_articles(spark, data_dir))


def crawl_lag_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how late articles are crawled after publication."""
    return quality.crawl_lag_per_site(_articles(spark, data_dir))


def department_sentiment_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry count and mean sentiment per department over all valid articles."""
    return quality.department_sentiment_overall(facts_ops.valid_articles(_articles(spark, data_dir)))


def weekly_articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's article count per UTC week (starting Monday)."""
    return quality.weekly_articles_per_author(_facts(spark, data_dir))


def site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news site: articles, distinct bylines, mean words, links and sentiment."""
    articles = _articles(spark, data_dir)
    return quality.site_profiles(facts_ops.valid_articles(articles),
                                 facts_ops.author_facts(articles))


def author_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: first and last UTC date, active weeks and article count."""
    return quality.author_activity_span(_facts(spark, data_dir))


def profile_store_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles whose byline no longer occurs in any article."""
    return quality.profile_store_orphans(_store(spark, data_dir), _facts(spark, data_dir))


def profile_changes_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged and gone bylines between new and stored flat profiles."""
    return quality.profile_changes_vs_store(_scalar_metrics(_facts(spark, data_dir)),
                                            _store(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bylines spelled in several ways, with each spelling's fact count."""
    return quality.author_name_variants(_facts(spark, data_dir))


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments spelled in several ways, with each spelling's entry count."""
    return quality.department_name_variants(_raw_articles(spark, data_dir))


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """News sites spelled in several ways, with each spelling's row count."""
    return quality.site_name_variants(_raw_articles(spark, data_dir))


def stored_profile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile keys that are variant spellings of one byline."""
    return quality.stored_profile_variants(_store(spark, data_dir))


# --- approximate --------------------------------------------------------------

def approx_heavy_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bylines holding a large share of all facts, with sketch-estimated counts."""
    return approx.approx_heavy_bylines(_facts(spark, data_dir))


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile word count per author."""
    return approx.approx_word_count_quantiles(_facts(spark, data_dir))


# --- streams ---------------------------------------------------------------------

def _run_stream(spark: SparkSession, data_dir: str, start, name: str, **kwargs) -> str:
    """Run a streaming query over the article table until it has read every row."""
    output = new_output_dir(spark, name)
    checkpoint = new_output_dir(spark, f"{name}-checkpoint")
    stream = article_stream(spark, table_path(data_dir, "news_articles"))
    query = start(stream, output, checkpoint, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    return output


def articles_per_author_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running article counts per author, streamed over the article table."""
    output = _run_stream(spark, data_dir, streams.articles_per_author_stream, "counts-stream")
    return read_current(spark, output, "author string, articles bigint")


def trust_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust scores kept current over the streamed article table."""
    output = _run_stream(spark, data_dir, streams.trust_score_stream, "scores-stream")
    return read_current(spark, output, "author string, score double")


def last_n_texts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's five latest texts, kept current over the streamed table."""
    output = _run_stream(spark, data_dir, streams.last_n_texts_stream, "last-texts-stream", n=5)
    return read_current(spark, output,
                        "author string, lastTexts array<struct<date:string,words:int>>")


def author_profiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiles kept current over the streamed article table."""
    output = _run_stream(spark, data_dir, streams.author_profiles_stream, "profiles-stream", n=5)
    return spark.read.parquet(output)


def author_profiles_stream_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiles streamed into a copy of the profile store that stays readable throughout."""
    store = new_output_dir(spark, "profile-store")
    publish_version(_store(spark, data_dir), store)
    stream = article_stream(spark, table_path(data_dir, "news_articles"))
    streams.author_profiles_stream_into_store(
        stream, store, new_output_dir(spark, "profile-store-checkpoint"), trigger={"availableNow": True}).awaitTermination()
    return read_version(spark, store)


def weekly_author_counts_watermark(spark: SparkSession, data_dir: str,
                                   lateness: str = "3 days") -> DataFrame:
    """Closed weekly counts per author from an event-time stream."""
    output = _run_stream(spark, data_dir, streams.weekly_author_counts_watermark,
                         "weekly-stream", lateness=lateness)
    return spark.read.schema("author string, week_start date, articles bigint").parquet(output)


# --- reference SQL --------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their names.  The tests run them next to the Spark
# jobs and compare the results; they are not used by the jobs themselves.

_ALL_CTES_SQL = FACTS_SQL + METRIC_CTES_SQL + SCORE_CTES_SQL + PROFILES_SELECT_SQL

ARTICLES_PER_AUTHOR_SQL = FACTS_SQL + """
SELECT author, count(*) AS articles FROM facts GROUP BY author"""

AVG_WORDS_PER_AUTHOR_SQL = FACTS_SQL + """
SELECT author, avg(word_count) AS averageWords FROM facts GROUP BY author"""

AVG_SOURCES_PER_AUTHOR_SQL = FACTS_SQL + """
SELECT author, avg(link_count) AS avgAmountOfSources FROM facts GROUP BY author"""

AUTHOR_WEEKDAY_SITE_ROLLUP_SQL = FACTS_SQL + """
SELECT author, CAST(isodow(ts) AS INTEGER) AS weekday_number, news_site,
       count(*) AS facts, CAST(sum(word_count) AS BIGINT) AS words,
       CAST(sum(link_count) AS BIGINT) AS links, sum(sentiment) AS sentiment_sum
FROM facts GROUP BY author, isodow(ts), news_site"""

ARTICLES_PER_WEEKDAY_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, daysPublished FROM day_lists"""

SENTIMENT_PER_WEEKDAY_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, sentimentPerDay FROM day_lists"""

ARTICLES_PER_SITE_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, perWebsite FROM site_maps"""

ARTICLES_PER_DEPARTMENT_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, perDepartment FROM dept_lists"""

SENTIMENT_PER_DEPARTMENT_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, sentimentPerDepartment FROM dept_lists"""

LAST_N_TEXTS_SQL = FACTS_SQL + METRIC_CTES_SQL + """
SELECT author, lastTexts FROM last_texts"""

AUTHOR_FACTS_SQL = FACTS_SQL + """
SELECT author, article_id, ts, news_site, word_count, link_count, department, sentiment
FROM facts"""

SCAN_ARTICLES_SQL = FACTS_SQL + """
SELECT article_id, authors, text, published_time, crawl_time, news_site, links, department,
       sentiment
FROM articles"""

SELECT_ARTICLE_COLUMNS_SQL = """
SELECT article_id, authors, text, published_time, crawl_time, news_site, links, department,
       sentimens
FROM news_articles"""

EXPLODE_AUTHORS_SQL = FACTS_SQL + """
SELECT author, article_id FROM facts"""

COHORT_MEAN_ARTICLES_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT (SELECT max(articles) FROM totals) AS max_articles, (SELECT m FROM cohort) AS cohort_mean"""

EXPLODE_DEPARTMENTS_SQL = FACTS_SQL + """
SELECT author, article_id, CAST(generate_subscripts(department, 1) - 1 AS INTEGER) AS position,
       unnest(department) AS department, sentiment
FROM facts"""

DEFAULT_SCORE_SQL = FACTS_SQL + """
SELECT author, CAST(100.0 AS DOUBLE) AS score FROM facts"""

TRUST_SCORE_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author, score FROM trust"""

TRUST_SCORE_HISTORY_SQL = FACTS_SQL + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS month FROM facts),
so_far AS (
    SELECT m.month, f.author, count(*) AS articles, avg(f.link_count) AS avg_links,
           CAST(max(date_trunc('month', f.ts)) AS DATE) = m.month AS wrote
    FROM months m JOIN facts f ON CAST(date_trunc('month', f.ts) AS DATE) <= m.month
    GROUP BY m.month, f.author
),
largest AS (SELECT month, max(articles) AS t FROM so_far GROUP BY month),
cohorts AS (
    SELECT month, avg(articles) AS m FROM so_far JOIN largest USING (month)
    WHERE articles > 10 AND articles < t GROUP BY month
),
scored AS (
    SELECT author, month, articles,
           CAST(CASE WHEN articles < m THEN base - 10 WHEN articles > m THEN least(base + 10, 100)
                     ELSE base END AS DOUBLE) AS score
    FROM (SELECT *, 100 - CASE WHEN avg_links < 1 THEN 30 WHEN avg_links < 2 THEN 15 ELSE 0 END AS base
          FROM so_far WHERE wrote) LEFT JOIN cohorts USING (month)
)
SELECT *, score - lag(score) OVER (PARTITION BY author ORDER BY month) AS change FROM scored"""

ARTICLE_TRUST_AT_PUBLICATION_SQL = "WITH history AS (" + TRUST_SCORE_HISTORY_SQL + "), " + FACTS_SQL.replace("\nWITH ", "", 1) + """,
named AS (
    SELECT DISTINCT v.article_id, date_trunc('month', coalesce(published_time, crawl_time)) AS month, f.author
    FROM valid v LEFT JOIN facts f USING (article_id)
)
SELECT article_id, count(author) AS bylines, count(score) AS rated, avg(score) AS trust, min(score) AS lowest
FROM (SELECT article_id, n.author, (SELECT arg_max(h.score, h.month) FROM history h
                                    WHERE h.author = n.author AND h.month < n.month) AS score
      FROM named n)
GROUP BY article_id"""

TRUST_SCORE_RULE_FIT_SQL = FACTS_SQL + SCORE_CTES_SQL + """,
pairs AS (
    SELECT s.score AS given, t.* FROM (SELECT DISTINCT author, CAST(score AS DOUBLE) AS score FROM author_scores) s
    JOIN totals t USING (author) WHERE isfinite(s.score)
),
rules AS (
    SELECT * FROM (SELECT unnest([1.0, 2.0]) AS low_band), (SELECT unnest([2.0, 3.0, 4.0]) AS high_band),
        (SELECT unnest([20.0, 30.0, 40.0, 50.0]) AS low_penalty), (SELECT unnest([0.0, 15.0, 30.0]) AS high_penalty),
        (SELECT unnest([5, 10, 20]) AS cohort_minimum), (SELECT unnest([0.0, 5.0, 10.0, 20.0]) AS step)
    WHERE high_band > low_band AND high_penalty <= low_penalty
),
means AS (
    SELECT minimum, avg(articles) AS m FROM (SELECT unnest([5, 10, 20]) AS minimum) JOIN totals ON articles > minimum
    WHERE articles < (SELECT max(articles) FROM totals) GROUP BY minimum
),
errors AS (
    SELECT r.*, (SELECT sqrt(avg((given - score) ** 2)) FROM (
        SELECT given, CASE WHEN articles < m THEN greatest(base - step, 0)
                           WHEN articles > m THEN least(base + step, 100) ELSE base END AS score
        FROM (SELECT given, articles, 100 - CASE WHEN avg_links < low_band THEN low_penalty
                                                 WHEN avg_links < high_band THEN high_penalty ELSE 0 END AS base
              FROM pairs))) AS error
    FROM (SELECT r.*, m FROM rules r LEFT JOIN means ON minimum = cohort_minimum) r
)
SELECT CAST(low_band AS DOUBLE) AS low_band, CAST(high_band AS DOUBLE) AS high_band,
       CAST(low_penalty AS DOUBLE) AS low_penalty, CAST(high_penalty AS DOUBLE) AS high_penalty,
       CAST(cohort_minimum AS BIGINT) AS cohort_minimum, CAST(step AS DOUBLE) AS step, error,
       error <= min(error) OVER () * (1 + 1e-9) AS best
FROM errors"""

AUTHOR_TOPICS_SQL = FACTS_SQL + """,
used AS (
    SELECT author, keyword, count(*) AS articles FROM (
        SELECT author, unnest(list_distinct(keywords)) AS keyword
        FROM (SELECT unnest(authors) AS author, keywords FROM news_articles
              WHERE authors IS NOT NULL AND text IS NOT NULL AND news_site IS NOT NULL AND links IS NOT NULL
                AND department IS NOT NULL AND sentimens IS NOT NULL AND coalesce(published_time, crawl_time) IS NOT NULL))
    WHERE author IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL
),
weighted AS (
    SELECT author, keyword, articles, articles * ln((SELECT count(DISTINCT author) FROM facts)
                                                    / count(*) OVER (PARTITION BY keyword)) AS weight
    FROM used
)
SELECT author, CAST(row_number() OVER (PARTITION BY author ORDER BY round(weight, 9) DESC, encode(keyword)) AS INTEGER) AS rank,
       keyword, articles, weight
FROM weighted QUALIFY rank <= 10"""

_COLLECTED_SQL = """
SELECT long_url, article_id, '{0}' AS source, news_site, title, text, authors AS bylines, {1} AS published_time,
       {2} AS crawl_time, links, department, {3} AS sentiment
FROM {0} WHERE authors IS NOT NULL AND text IS NOT NULL AND news_site IS NOT NULL AND links IS NOT NULL
    AND department IS NOT NULL AND {3} IS NOT NULL"""

ARTICLE_COLLECTION_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _COLLECTED_SQL.format("news_articles", "published_time", "crawl_time", "sentimens"),
    _COLLECTED_SQL.format("article_feed", "published_time", "crawl_time", "sentimens"),
    _COLLECTED_SQL.format("archive_articles", "timezone('UTC', published_time)", "timezone('UTC', crawl_time)", "sentiments"),
]) + """)
QUALIFY row_number() OVER (PARTITION BY long_url ORDER BY crawl_time DESC, article_id DESC, source) = 1"""

ARTICLE_REVISIONS_SQL = """
WITH versions AS (
    SELECT *, lag(article_id) OVER w AS previous_id, lag(title) OVER w AS old_title, lag(authors) OVER w AS old_authors
    FROM (SELECT article_id, long_url, crawl_time, title, authors FROM news_articles
          QUALIFY row_number() OVER (PARTITION BY article_id) = 1)
    WINDOW w AS (PARTITION BY long_url ORDER BY crawl_time, article_id)
),
paragraphs AS (
    SELECT article_id, paragraph, count(*) AS n FROM (
        SELECT article_id, unnest(regexp_split_to_array(text, '\\n{2,}')) AS paragraph FROM (
            SELECT article_id, text FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id) = 1))
    WHERE paragraph <> '' GROUP BY ALL
),
pairs AS (
    SELECT v.article_id, p.paragraph, p.n FROM versions v JOIN paragraphs p USING (article_id) WHERE previous_id IS NOT NULL
    UNION ALL
    SELECT v.article_id, p.paragraph, -p.n FROM versions v JOIN paragraphs p ON p.article_id = v.previous_id
),
changes AS (
    SELECT article_id, sum(greatest(more, 0)) AS added, sum(greatest(-more, 0)) AS removed
    FROM (SELECT article_id, paragraph, sum(n) AS more FROM pairs GROUP BY ALL) GROUP BY article_id
)
SELECT article_id, long_url, previous_id, CAST(coalesce(added, 0) AS BIGINT) AS added,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed, title IS DISTINCT FROM old_title AS title_changed,
       authors IS DISTINCT FROM old_authors AS bylines_changed
FROM versions LEFT JOIN changes USING (article_id) WHERE previous_id IS NOT NULL"""

TRUST_SCORE_RULE_TRIAL_SQL = FACTS_SQL + SCORE_CTES_SQL + """,
ranked AS (SELECT avg_links, row_number() OVER (ORDER BY avg_links) AS place, count(*) OVER () AS n FROM totals),
rules AS (
    SELECT * FROM (VALUES ('current', 1.0, 2.0, 30, 15, 10, 10), ('strict', 2.0, 4.0, 40, 20, 5, 20))
        r(rule_set, low, high, low_penalty, high_penalty, minimum, step)
    UNION ALL
    SELECT 'relative', max(avg_links) FILTER (place = ceil(n / 4)), max(avg_links) FILTER (place = ceil(n / 2)),
           30, 15, 10, 10 FROM ranked
),
means AS (
    SELECT rule_set, avg(articles) AS m FROM rules JOIN totals ON articles > minimum
    WHERE articles < (SELECT max(articles) FROM totals) GROUP BY rule_set
),
trial AS (
    SELECT rule_set, author, CAST(CASE WHEN articles < m THEN greatest(base - step, 0)
                                       WHEN articles > m THEN least(base + step, 100) ELSE base END AS DOUBLE) AS score
    FROM (SELECT *, 100 - CASE WHEN avg_links < low THEN low_penalty WHEN avg_links < high THEN high_penalty
                               ELSE 0 END AS base
          FROM rules CROSS JOIN totals) LEFT JOIN means USING (rule_set)
)
SELECT t.rule_set, t.author, t.score, t.score - c.score AS change
FROM trial t JOIN trial c ON c.rule_set = 'current' AND c.author = t.author"""

SOURCE_HOSTS_PER_AUTHOR_SQL = FACTS_SQL + """,
rows AS (SELECT row_number() OVER () AS id, authors, links FROM valid),
entries AS (
    SELECT id, author, CASE WHEN regexp_matches(link, '^[hH][tT][tT][pP][sS]?://[^/?#:]')
        THEN translate(regexp_extract(link, '^[^:]*://([^/?#:]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') END AS host, place
    FROM (SELECT id, author, place, unnest(links) AS link
          FROM (SELECT id, unnest(authors) AS author, generate_subscripts(authors, 1) AS place, links FROM rows))
    WHERE author IS NOT NULL
)
SELECT author, host, count(*) AS citations, count(DISTINCT (id, place)) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY author) AS share
FROM entries GROUP BY author, host"""

DEPARTMENT_PROFILES_SQL = FACTS_SQL + """,
entries AS (
    SELECT unnest(department) AS department,
           CAST(date_trunc('week', coalesce(published_time, crawl_time)) AS DATE) AS week_start, sentiment
    FROM valid
),
bylines AS (
    SELECT department, week_start, author, count(*) AS n FROM (
        SELECT unnest(department) AS department, CAST(date_trunc('week', ts) AS DATE) AS week_start, author FROM facts)
    GROUP BY ALL
),
top AS (
    SELECT department, week_start, list({'author': author, 'articles': n} ORDER BY n DESC, encode(author)) AS top_bylines
    FROM (SELECT * FROM bylines QUALIFY row_number() OVER (
              PARTITION BY department, week_start ORDER BY n DESC, encode(author)) <= 5)
    GROUP BY ALL
)
SELECT e.department, e.week_start, e.articles, e.sentiment,
       coalesce(t.top_bylines, CAST([] AS STRUCT(author VARCHAR, articles BIGINT)[])) AS top_bylines
FROM (SELECT department, week_start, count(*) AS articles, avg(sentiment) AS sentiment FROM entries GROUP BY ALL) e
LEFT JOIN top t ON e.department IS NOT DISTINCT FROM t.department AND e.week_start = t.week_start"""

COHORT_MEMBERS_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author, articles,
       articles > 10 AND articles < (SELECT max(articles) FROM totals) AS in_cohort,
       CASE WHEN articles < (SELECT m FROM cohort) THEN 'below'
            WHEN articles > (SELECT m FROM cohort) THEN 'above'
            WHEN articles = (SELECT m FROM cohort) THEN 'equal' END AS relation
FROM totals"""

LINK_BAND_PER_AUTHOR_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author, avg_links AS avgAmountOfSources,
       CASE WHEN avg_links < 1 THEN 'under_1' WHEN avg_links < 2 THEN '1_to_2'
            ELSE '2_or_more' END AS band,
       CAST(CASE WHEN avg_links < 1 THEN 30.0 WHEN avg_links < 2 THEN 15.0 ELSE 0.0 END
            AS DOUBLE) AS penalty
FROM totals"""

AUTHOR_SCALAR_METRICS_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author AS _id, articles, avg_words AS averageWords, avg_links AS avgAmountOfSources,
       score
FROM trust"""

JOIN_ON_ID_SQL = FACTS_SQL + """
SELECT author AS _id, count(*) AS articles, avg(word_count) AS averageWords
FROM facts GROUP BY author"""

DISTINCT_SCORES_SQL = """
SELECT DISTINCT author, CAST(score AS DOUBLE) AS score FROM author_scores"""

SCORE_LINK_PENALTY_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT s.author, s.score AS input_score,
       s.score - CASE WHEN t.avg_links < 1 THEN 30.0 WHEN t.avg_links < 2 THEN 15.0
                      ELSE 0.0 END AS score
FROM (SELECT DISTINCT author, CAST(score AS DOUBLE) AS score FROM author_scores) s
JOIN totals t USING (author)"""

SCORE_VOLUME_ADJUST_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT s.author, s.score AS input_score,
       CASE WHEN t.articles < (SELECT m FROM cohort) THEN greatest(s.score - 10, 0)
            WHEN t.articles > (SELECT m FROM cohort) THEN least(s.score + 10, 100)
            ELSE s.score END AS score
FROM (SELECT DISTINCT author, CAST(score AS DOUBLE) AS score FROM author_scores) s
JOIN totals t USING (author)"""

SUPPLIED_SCORE_CHAIN_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author, input_score,
       CASE WHEN articles < (SELECT m FROM cohort) THEN greatest(linked - 10, 0)
            WHEN articles > (SELECT m FROM cohort) THEN least(linked + 10, 100)
            ELSE linked END AS score
FROM (
    SELECT s.author, s.score AS input_score, t.articles,
           s.score - CASE WHEN t.avg_links < 1 THEN 30.0 WHEN t.avg_links < 2 THEN 15.0
                          ELSE 0.0 END AS linked
    FROM (SELECT DISTINCT author, CAST(score AS DOUBLE) AS score FROM author_scores) s
    JOIN totals t USING (author))"""

REQUIRE_NON_EMPTY_SQL = """
SELECT count(*) AS "rows" FROM news_articles"""

EFFECTIVE_TIME_SQL = """
SELECT article_id, ts FROM (
    SELECT article_id, coalesce(timezone('UTC', published_time), timezone('UTC', crawl_time)) AS ts
    FROM news_articles)
WHERE ts IS NOT NULL"""

ARTICLE_CALENDAR_SQL = """
SELECT article_id, CAST(isodow(ts) AS INTEGER) AS weekday_number, dayname(ts) AS weekday,
       strftime(ts, '%Y-%m-%d') AS date
FROM (""" + EFFECTIVE_TIME_SQL + """)"""

ARTICLE_WORD_COUNT_SQL = """
SELECT article_id, """ + WORD_COUNT_SQL + """ AS word_count
FROM news_articles WHERE text IS NOT NULL"""

ARTICLE_LINK_COUNT_SQL = """
SELECT article_id, CAST(len(links) AS INTEGER) AS link_count
FROM news_articles WHERE links IS NOT NULL"""

QUARANTINE_INVALID_ARTICLES_SQL = """
SELECT article_id, reasons FROM (
    SELECT article_id, list_filter([
        CASE WHEN authors IS NULL THEN 'authors' END,
        CASE WHEN text IS NULL THEN 'text' END,
        CASE WHEN published_time IS NULL AND crawl_time IS NULL THEN 'time' END,
        CASE WHEN news_site IS NULL THEN 'news_site' END,
        CASE WHEN links IS NULL THEN 'links' END,
        CASE WHEN department IS NULL THEN 'department' END,
        CASE WHEN sentimens IS NULL THEN 'sentiment' END], lambda r: r IS NOT NULL) AS reasons
    FROM news_articles)
WHERE len(reasons) > 0"""

VALIDATE_ARTICLE_SCHEMA_SQL = """
WITH cols AS (
    SELECT column_name AS name, data_type AS type
    FROM information_schema.columns WHERE table_name = 'news_articles'
),
required(ord, wanted, candidates) AS (VALUES
    (1, 'article_id', ['article_id']), (2, 'authors', ['authors']), (3, 'text', ['text']),
    (4, 'published_time', ['published_time']), (5, 'crawl_time', ['crawl_time']),
    (6, 'news_site', ['news_site']), (7, 'links', ['links']),
    (8, 'department', ['department']), (9, 'sentiment', ['sentimens', 'sentiments'])
),
matched AS (
    SELECT r.ord, r.wanted, c.name AS found, c.type,
           row_number() OVER (PARTITION BY r.ord
                              ORDER BY list_position(r.candidates, c.name)) AS rn
    FROM required r LEFT JOIN cols c ON list_contains(r.candidates, c.name)
)
SELECT wanted AS "column", found,
       found IS NOT NULL AND CASE
           WHEN wanted = 'article_id' THEN type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
           WHEN wanted IN ('authors', 'links', 'department') THEN type = 'VARCHAR[]'
           WHEN wanted IN ('text', 'news_site') THEN type = 'VARCHAR'
           WHEN wanted IN ('published_time', 'crawl_time')
               THEN type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
           ELSE type IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
                OR type LIKE 'DECIMAL%' END AS ok
FROM matched WHERE rn = 1"""

EXPORT_DUPLICATE_ROWS_SQL = """
SELECT article_id, count(*) AS copies FROM news_articles
GROUP BY article_id HAVING count(*) > 1"""

UNATTRIBUTED_ARTICLES_PER_SITE_SQL = """
SELECT news_site, count(DISTINCT article_id) AS articles,
       count(DISTINCT CASE WHEN authors IS NULL
                            OR len(list_filter(authors, lambda a: a IS NOT NULL)) = 0
                           THEN article_id END) AS unattributed
FROM news_articles GROUP BY news_site"""

LATEST_CRAWL_PER_URL_SQL = """
WITH ranked AS (
    SELECT long_url, article_id, crawl_time,
           row_number() OVER (PARTITION BY long_url ORDER BY crawl_time DESC, article_id DESC) AS rn
    FROM news_articles
)
SELECT r.long_url, r.article_id, r.crawl_time, v.versions
FROM ranked r
JOIN (SELECT long_url, count(DISTINCT article_id) AS versions
      FROM news_articles GROUP BY long_url) v USING (long_url)
WHERE r.rn = 1"""

CRAWL_LAG_PER_SITE_SQL = """
SELECT news_site, count(*) AS "rows", count(*) FILTER (WHERE lag > 86400) AS late,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_seconds
FROM (SELECT news_site,
             CAST(floor((epoch_us(crawl_time) - epoch_us(published_time)) / 1000000.0) AS BIGINT)
                 AS lag
      FROM news_articles
      WHERE published_time IS NOT NULL AND crawl_time IS NOT NULL)
GROUP BY news_site"""

DEPARTMENT_SENTIMENT_OVERALL_SQL = FACTS_SQL + """
SELECT department, count(*) AS entries, avg(sentiment) AS sentiment
FROM (SELECT unnest(department) AS department, sentiment FROM valid)
GROUP BY department"""

WEEKLY_ARTICLES_PER_AUTHOR_SQL = FACTS_SQL + """
SELECT author, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS articles
FROM facts GROUP BY author, CAST(date_trunc('week', ts) AS DATE)"""

SITE_PROFILES_SQL = FACTS_SQL + """,
per_site AS (
    SELECT news_site, count(*) AS articles,
           avg(""" + WORD_COUNT_SQL + """) AS averageWords,
           avg(len(links)) AS avgAmountOfSources, avg(sentiment) AS sentiment
    FROM valid GROUP BY news_site
),
bylines AS (SELECT news_site, count(DISTINCT author) AS bylines FROM facts GROUP BY news_site)
SELECT p.news_site, p.articles, coalesce(b.bylines, 0) AS bylines, p.averageWords,
       p.avgAmountOfSources, p.sentiment
FROM per_site p LEFT JOIN bylines b USING (news_site)"""

AUTHOR_ACTIVITY_SPAN_SQL = FACTS_SQL + """
SELECT author, CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       count(DISTINCT date_trunc('week', ts)) AS active_weeks, count(*) AS articles
FROM facts GROUP BY author"""

PROFILE_STORE_ORPHANS_SQL = FACTS_SQL + """
SELECT _id, articles, updated_at FROM profile_store s
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.author = s._id)"""

PROFILE_CHANGES_VS_STORE_SQL = FACTS_SQL + SCORE_CTES_SQL + """,
new AS (SELECT author AS _id, articles, avg_words AS averageWords,
               avg_links AS avgAmountOfSources, score FROM trust)
SELECT coalesce(n._id, s._id) AS _id,
       CASE WHEN s._id IS NULL THEN 'new' WHEN n._id IS NULL THEN 'gone'
            WHEN n.articles IS NOT DISTINCT FROM s.articles
             AND (n.averageWords IS NULL AND s.averageWords IS NULL OR coalesce(
                  abs(n.averageWords - s.averageWords)
                  <= 1e-9 * greatest(abs(n.averageWords), abs(s.averageWords)), false))
             AND (n.avgAmountOfSources IS NULL AND s.avgAmountOfSources IS NULL OR coalesce(
                  abs(n.avgAmountOfSources - s.avgAmountOfSources)
                  <= 1e-9 * greatest(abs(n.avgAmountOfSources), abs(s.avgAmountOfSources)), false))
             AND (n.score IS NULL AND s.score IS NULL OR coalesce(
                  abs(n.score - s.score) <= 1e-9 * greatest(abs(n.score), abs(s.score)), false))
            THEN 'unchanged' ELSE 'changed' END AS status,
       s.articles AS stored_articles, n.articles AS new_articles,
       s.score AS stored_score, n.score AS new_score
FROM new n FULL OUTER JOIN profile_store s ON n._id = s._id"""

_NAME_KEY_SQL = (
    "trim(regexp_replace(lower(nfc_normalize({})), "
    "'[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
    "\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' ')")

AUTHOR_NAME_VARIANTS_SQL = FACTS_SQL + """,
keyed AS (
    SELECT """ + _NAME_KEY_SQL.format("author") + """ AS name_key, author, count(*) AS facts
    FROM facts GROUP BY author
)
SELECT name_key, author, facts FROM keyed
WHERE name_key IN (SELECT name_key FROM keyed GROUP BY name_key HAVING count(*) >= 2)"""

DEPARTMENT_NAME_VARIANTS_SQL = """
WITH keyed AS (
    SELECT """ + _NAME_KEY_SQL.format("department") + """ AS key, department,
           count(*) AS entries
    FROM (SELECT unnest(department) AS department FROM news_articles WHERE department IS NOT NULL)
    WHERE department IS NOT NULL GROUP BY department
)
SELECT key, department, entries FROM keyed
WHERE key IN (SELECT key FROM keyed GROUP BY key HAVING count(*) >= 2)"""

SITE_NAME_VARIANTS_SQL = """
WITH keyed AS (
    SELECT """ + _NAME_KEY_SQL.format("news_site") + """ AS key, news_site, count(*) AS "rows"
    FROM news_articles WHERE news_site IS NOT NULL GROUP BY news_site
)
SELECT key, news_site, "rows" FROM keyed
WHERE key IN (SELECT key FROM keyed GROUP BY key HAVING count(*) >= 2)"""

STORED_PROFILE_VARIANTS_SQL = """
WITH keyed AS (
    SELECT """ + _NAME_KEY_SQL.format("_id") + """ AS key, _id, articles, updated_at
    FROM profile_store
)
SELECT key, _id, articles, updated_at FROM keyed
WHERE key IN (SELECT key FROM keyed GROUP BY key HAVING count(*) >= 2)"""

AUTHOR_PROFILES_SQL = _ALL_CTES_SQL + """
SELECT * FROM profiles"""

_MERGED_PROFILES_SQL = (FACTS_SQL.replace("\nfacts AS (", "\nprinted AS (")
                        + MERGED_FACTS_SQL.format(key=_NAME_KEY_SQL.format("author"))
                        + METRIC_CTES_SQL + SCORE_CTES_SQL + PROFILES_SELECT_SQL)

AUTHOR_PROFILES_BY_NAME_KEY_SQL = _MERGED_PROFILES_SQL + """
SELECT e.name_key, p.* FROM profiles p JOIN elected e ON p._id = e.author"""

PROFILE_STORE_MERGE_VARIANTS_SQL = _MERGED_PROFILES_SQL + """,
new AS (SELECT e.name_key, p.* FROM profiles p JOIN elected e ON p._id = e.author),
stored AS (
    SELECT *, """ + _NAME_KEY_SQL.format("_id") + """ AS name_key,
           row_number() OVER (ORDER BY updated_at DESC, encode(_id)) AS place
    FROM profile_store
),
kept AS (
    SELECT name_key, arg_min(_id, place) AS _id, arg_min(articles, place) AS articles,
           arg_min(averageWords, place) AS averageWords, arg_min(score, place) AS score,
           arg_min({'v': avgAmountOfSources}, place).v AS avgAmountOfSources,
           arg_min(editor_note, place) FILTER (editor_note IS NOT NULL) AS editor_note,
           arg_min(desk_verified, place) FILTER (desk_verified IS NOT NULL) AS desk_verified,
           max(updated_at) AS updated_at
    FROM stored GROUP BY name_key
)
SELECT coalesce(n._id, k._id) AS _id, coalesce(n.articles, k.articles) AS articles,
       coalesce(n.averageWords, k.averageWords) AS averageWords, coalesce(n.score, k.score) AS score,
       n.daysPublished, n.perWebsite, n.perDepartment,
       coalesce(n.avgAmountOfSources, k.avgAmountOfSources) AS avgAmountOfSources, n.lastTexts,
       n.sentimentPerDepartment, n.sentimentPerDay, k.editor_note, k.desk_verified, k.updated_at
FROM new n FULL OUTER JOIN kept k USING (name_key)"""

AUTHOR_PROFILES_STREAM_SQL = AUTHOR_PROFILES_SQL
ARTICLES_PER_AUTHOR_STREAM_SQL = ARTICLES_PER_AUTHOR_SQL
TRUST_SCORE_STREAM_SQL = TRUST_SCORE_SQL
LAST_N_TEXTS_STREAM_SQL = LAST_N_TEXTS_SQL

AUTHOR_PROFILES_SELECTED_SQL = _ALL_CTES_SQL + """
SELECT _id, articles, score, lastTexts FROM profiles"""

AUTHOR_PROFILES_DEDUPLICATED_SQL = AUTHOR_PROFILES_SQL.replace(
    "FROM news_articles", "FROM (SELECT * FROM news_articles "
    "QUALIFY row_number() OVER (PARTITION BY article_id) = 1)", 1)

AUTHOR_PROFILES_FULL_HISTORY_SQL = AUTHOR_PROFILES_SQL.replace(ARTICLES_SOURCE_SQL, """
    SELECT article_id, authors, text,
           timezone('UTC', published_time) AS published_time,
           timezone('UTC', crawl_time) AS crawl_time,
           news_site, links, department, sentimens AS sentiment
    FROM news_articles
    UNION ALL
    SELECT article_id, authors, text, published_time, crawl_time,
           news_site, links, department, sentiments AS sentiment
    FROM archive_articles""", 1)

_PROFILE_COLUMNS_SQL = ("_id, articles, averageWords, score, daysPublished, perWebsite, "
                        "perDepartment, avgAmountOfSources, lastTexts, sentimentPerDepartment, "
                        "sentimentPerDay")

AUTHOR_PROFILES_UPSERT_MERGE_SQL = _ALL_CTES_SQL + """
SELECT coalesce(p._id, s._id) AS _id,
       CASE WHEN p._id IS NOT NULL THEN p.articles ELSE s.articles END AS articles,
       CASE WHEN p._id IS NOT NULL THEN p.averageWords ELSE s.averageWords END AS averageWords,
       CASE WHEN p._id IS NOT NULL THEN p.score ELSE s.score END AS score,
       p.daysPublished, p.perWebsite, p.perDepartment,
       CASE WHEN p._id IS NOT NULL THEN p.avgAmountOfSources ELSE s.avgAmountOfSources END
           AS avgAmountOfSources,
       p.lastTexts, p.sentimentPerDepartment, p.sentimentPerDay,
       s.editor_note, s.desk_verified, s.updated_at
FROM profiles p FULL OUTER JOIN profile_store s ON p._id = s._id"""

AUTHOR_PROFILES_UPSERT_REPLACE_SQL = _ALL_CTES_SQL + """
SELECT """ + _PROFILE_COLUMNS_SQL + """, CAST(NULL AS VARCHAR) AS editor_note,
       CAST(NULL AS BOOLEAN) AS desk_verified, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM profiles
UNION ALL
SELECT _id, articles, averageWords, score, NULL, NULL, NULL, avgAmountOfSources, NULL, NULL,
       NULL, editor_note, desk_verified, updated_at
FROM profile_store s WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p._id = s._id)"""

AUTHOR_PROFILES_STREAM_INTO_STORE_SQL = AUTHOR_PROFILES_UPSERT_MERGE_SQL

REFRESH_TOUCHED_PROFILES_SQL = _ALL_CTES_SQL + """
SELECT * FROM profiles WHERE _id IN (
    SELECT f.author FROM facts f JOIN articles a USING (article_id)
    WHERE a.crawl_time >= TIMESTAMP '2021-06-01 00:00:00')"""

WRITE_UPSERT_MERGE_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT coalesce(t.author, s._id) AS _id,
       CASE WHEN t.author IS NOT NULL THEN t.articles ELSE s.articles END AS articles,
       CASE WHEN t.author IS NOT NULL THEN t.avg_words ELSE s.averageWords END AS averageWords,
       CASE WHEN t.author IS NOT NULL THEN t.avg_links ELSE s.avgAmountOfSources END
           AS avgAmountOfSources,
       CASE WHEN t.author IS NOT NULL THEN t.score ELSE s.score END AS score,
       s.editor_note, s.desk_verified, s.updated_at
FROM trust t FULL OUTER JOIN profile_store s ON t.author = s._id"""

WRITE_UPSERT_REPLACE_SQL = FACTS_SQL + SCORE_CTES_SQL + """
SELECT author AS _id, articles, avg_words AS averageWords, avg_links AS avgAmountOfSources,
       score, CAST(NULL AS VARCHAR) AS editor_note, CAST(NULL AS BOOLEAN) AS desk_verified,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM trust
UNION ALL
SELECT _id, articles, averageWords, avgAmountOfSources, score, editor_note, desk_verified,
       updated_at
FROM profile_store s WHERE NOT EXISTS (SELECT 1 FROM trust t WHERE t.author = s._id)"""
