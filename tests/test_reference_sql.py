"""Every job with a reference statement gives the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from bylines import jobs
from tests.reference import canon, same_result

CASES = {
    "articles_per_author": (jobs.articles_per_author, jobs.ARTICLES_PER_AUTHOR_SQL),
    "avg_words_per_author": (jobs.avg_words_per_author, jobs.AVG_WORDS_PER_AUTHOR_SQL),
    "avg_sources_per_author": (jobs.avg_sources_per_author, jobs.AVG_SOURCES_PER_AUTHOR_SQL),
    "author_weekday_site_rollup": (jobs.author_weekday_site_rollup,
                                   jobs.AUTHOR_WEEKDAY_SITE_ROLLUP_SQL),
    "articles_per_weekday": (jobs.articles_per_weekday, jobs.ARTICLES_PER_WEEKDAY_SQL),
    "sentiment_per_weekday": (jobs.sentiment_per_weekday, jobs.SENTIMENT_PER_WEEKDAY_SQL),
    "articles_per_site": (jobs.articles_per_site, jobs.ARTICLES_PER_SITE_SQL),
    "articles_per_department": (jobs.articles_per_department, jobs.ARTICLES_PER_DEPARTMENT_SQL),
    "sentiment_per_department": (jobs.sentiment_per_department,
                                 jobs.SENTIMENT_PER_DEPARTMENT_SQL),
    "last_n_texts": (jobs.last_n_texts, jobs.LAST_N_TEXTS_SQL),
    "author_facts": (jobs.author_facts, jobs.AUTHOR_FACTS_SQL),
    "scan_articles": (jobs.scan_articles, jobs.SCAN_ARTICLES_SQL),
    "select_article_columns": (jobs.select_article_columns, jobs.SELECT_ARTICLE_COLUMNS_SQL),
    "explode_authors": (jobs.explode_authors, jobs.EXPLODE_AUTHORS_SQL),
    "cohort_mean_articles": (jobs.cohort_mean_articles, jobs.COHORT_MEAN_ARTICLES_SQL),
    "explode_departments": (jobs.explode_departments, jobs.EXPLODE_DEPARTMENTS_SQL),
    "default_score": (jobs.default_score, jobs.DEFAULT_SCORE_SQL),
    "trust_score": (jobs.trust_score, jobs.TRUST_SCORE_SQL),
    "cohort_members": (jobs.cohort_members, jobs.COHORT_MEMBERS_SQL),
    "link_band_per_author": (jobs.link_band_per_author, jobs.LINK_BAND_PER_AUTHOR_SQL),
    "author_scalar_metrics": (jobs.author_scalar_metrics, jobs.AUTHOR_SCALAR_METRICS_SQL),
    "join_on_id": (jobs.join_on_id, jobs.JOIN_ON_ID_SQL),
    "trust_score_history": (jobs.trust_score_history, jobs.TRUST_SCORE_HISTORY_SQL),
    "trust_score_rule_trial": (jobs.trust_score_rule_trial, jobs.TRUST_SCORE_RULE_TRIAL_SQL),
    "source_hosts_per_author": (jobs.source_hosts_per_author, jobs.SOURCE_HOSTS_PER_AUTHOR_SQL),
    "department_profiles": (jobs.department_profiles, jobs.DEPARTMENT_PROFILES_SQL),
    "author_profiles_by_name_key": (jobs.author_profiles_by_name_key,
                                    jobs.AUTHOR_PROFILES_BY_NAME_KEY_SQL),
    "profile_store_merge_variants": (jobs.profile_store_merge_variants,
                                     jobs.PROFILE_STORE_MERGE_VARIANTS_SQL),
    "trust_score_rule_fit": (jobs.trust_score_rule_fit, jobs.TRUST_SCORE_RULE_FIT_SQL),
    "article_trust_at_publication": (jobs.article_trust_at_publication, jobs.ARTICLE_TRUST_AT_PUBLICATION_SQL),
    "author_topics": (jobs.author_topics, jobs.AUTHOR_TOPICS_SQL),
    "article_collection": (jobs.article_collection, jobs.ARTICLE_COLLECTION_SQL),
    "article_revisions": (jobs.article_revisions, jobs.ARTICLE_REVISIONS_SQL),
    "distinct_scores": (jobs.distinct_scores, jobs.DISTINCT_SCORES_SQL),
    "score_link_penalty": (jobs.score_link_penalty, jobs.SCORE_LINK_PENALTY_SQL),
    "score_volume_adjust": (jobs.score_volume_adjust, jobs.SCORE_VOLUME_ADJUST_SQL),
    "supplied_score_chain": (jobs.supplied_score_chain, jobs.SUPPLIED_SCORE_CHAIN_SQL),
    "require_non_empty": (jobs.require_non_empty_source, jobs.REQUIRE_NON_EMPTY_SQL),
    "effective_time": (jobs.effective_time, jobs.EFFECTIVE_TIME_SQL),
    "article_calendar": (jobs.article_calendar, jobs.ARTICLE_CALENDAR_SQL),
    "article_word_count": (jobs.article_word_count, jobs.ARTICLE_WORD_COUNT_SQL),
    "article_link_count": (jobs.article_link_count, jobs.ARTICLE_LINK_COUNT_SQL),
    "quarantine_invalid_articles": (jobs.quarantine_invalid_articles,
                                    jobs.QUARANTINE_INVALID_ARTICLES_SQL),
    "validate_article_schema": (jobs.validate_article_schema, jobs.VALIDATE_ARTICLE_SCHEMA_SQL),
    "export_duplicate_rows": (jobs.export_duplicate_rows, jobs.EXPORT_DUPLICATE_ROWS_SQL),
    "unattributed_articles_per_site": (jobs.unattributed_articles_per_site,
                                       jobs.UNATTRIBUTED_ARTICLES_PER_SITE_SQL),
    "latest_crawl_per_url": (jobs.latest_crawl_per_url, jobs.LATEST_CRAWL_PER_URL_SQL),
    "crawl_lag_per_site": (jobs.crawl_lag_per_site, jobs.CRAWL_LAG_PER_SITE_SQL),
    "department_sentiment_overall": (jobs.department_sentiment_overall,
                                     jobs.DEPARTMENT_SENTIMENT_OVERALL_SQL),
    "weekly_articles_per_author": (jobs.weekly_articles_per_author,
                                   jobs.WEEKLY_ARTICLES_PER_AUTHOR_SQL),
    "profile_store_orphans": (jobs.profile_store_orphans, jobs.PROFILE_STORE_ORPHANS_SQL),
    "site_profiles": (jobs.site_profiles, jobs.SITE_PROFILES_SQL),
    "author_activity_span": (jobs.author_activity_span, jobs.AUTHOR_ACTIVITY_SPAN_SQL),
    "profile_changes_vs_store": (jobs.profile_changes_vs_store,
                                 jobs.PROFILE_CHANGES_VS_STORE_SQL),
    "author_name_variants": (jobs.author_name_variants, jobs.AUTHOR_NAME_VARIANTS_SQL),
    "department_name_variants": (jobs.department_name_variants,
                                 jobs.DEPARTMENT_NAME_VARIANTS_SQL),
    "site_name_variants": (jobs.site_name_variants, jobs.SITE_NAME_VARIANTS_SQL),
    "stored_profile_variants": (jobs.stored_profile_variants, jobs.STORED_PROFILE_VARIANTS_SQL),
    "author_profiles": (jobs.author_profiles, jobs.AUTHOR_PROFILES_SQL),
    "author_profiles_selected": (jobs.author_profiles_selected,
                                 jobs.AUTHOR_PROFILES_SELECTED_SQL),
    "author_profiles_deduplicated": (jobs.author_profiles_deduplicated,
                                     jobs.AUTHOR_PROFILES_DEDUPLICATED_SQL),
    "author_profiles_full_history": (jobs.author_profiles_full_history,
                                     jobs.AUTHOR_PROFILES_FULL_HISTORY_SQL),
    "author_profiles_upsert_merge": (jobs.author_profiles_upsert_merge,
                                     jobs.AUTHOR_PROFILES_UPSERT_MERGE_SQL),
    "author_profiles_upsert_replace": (jobs.author_profiles_upsert_replace,
                                       jobs.AUTHOR_PROFILES_UPSERT_REPLACE_SQL),
    "refresh_touched_profiles": (jobs.refresh_touched_profiles,
                                 jobs.REFRESH_TOUCHED_PROFILES_SQL),
    "write_overwrite": (jobs.write_overwrite_profiles, jobs.AUTHOR_SCALAR_METRICS_SQL),
    "articles_per_author_stream": (jobs.articles_per_author_stream,
                                   jobs.ARTICLES_PER_AUTHOR_STREAM_SQL),
    "trust_score_stream": (jobs.trust_score_stream, jobs.TRUST_SCORE_STREAM_SQL),
    "last_n_texts_stream": (jobs.last_n_texts_stream, jobs.LAST_N_TEXTS_STREAM_SQL),
    "author_profiles_stream": (jobs.author_profiles_stream, jobs.AUTHOR_PROFILES_STREAM_SQL),
    "author_profiles_stream_into_store": (jobs.author_profiles_stream_into_store,
                                          jobs.AUTHOR_PROFILES_STREAM_INTO_STORE_SQL),
    "write_upsert_merge": (jobs.write_upsert_merge_profiles, jobs.WRITE_UPSERT_MERGE_SQL),
    "write_upsert_replace": (jobs.write_upsert_replace_profiles, jobs.WRITE_UPSERT_REPLACE_SQL),
}


def folders(root: str) -> list[str]:
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    same_result(job(spark, data_dir), data_dir, sql)


def test_profiles_do_not_depend_on_the_session_time_zone(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables")
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for name in ("UTC", "Asia/Kolkata", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = jobs.author_profiles(spark, data_dir).collect()
            results.append(sorted(map(canon, rows), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
