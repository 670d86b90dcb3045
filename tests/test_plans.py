"""Physical plans: pushed filters, pruned scans, bounded top-N, no cross joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from bylines import jobs
from bylines.operators.facts import author_facts
from bylines.plans.profiles import author_profiles, profile_cells
from bylines.sources.articles import read_articles


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def facts(spark, data_root):
    path = jobs.table_path(os.path.join(data_root, "sf0.001"), "news_articles")
    return author_facts(read_articles(spark, path))


def test_profile_plan_is_built_from_jvm_operators(facts):
    cells = plan_of(profile_cells(facts))
    assert "Expand" in cells and "HashAggregate" in cells
    plan = plan_of(author_profiles(facts))
    assert "WindowGroupLimit" in plan
    for text in (cells, plan):
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scores_read_materialised_totals(facts):
    plan = plan_of(author_profiles(facts, metrics=["score"]))
    assert "Scan ExistingRDD" in plan


def test_scan_reads_only_needed_columns_with_pushed_filters(facts):
    plan = plan_of(author_profiles(facts))
    assert "PushedFilters: [IsNotNull(authors), IsNotNull(text)" in plan
    for unused in ("title", "description", "intro", "keywords", "image_links", "short_url"):
        assert unused not in plan


def test_metric_only_reads_what_it_needs(spark, data_root):
    df = jobs.article_link_count(spark, os.path.join(data_root, "sf0.001"))
    read_schema = [line for line in plan_of(df).splitlines() if "ReadSchema" in line]
    assert read_schema and "text" not in read_schema[0]


BATCH_JOBS = [
    "articles_per_author", "avg_words_per_author", "avg_sources_per_author",
    "articles_per_weekday", "articles_per_department", "articles_per_site",
    "sentiment_per_department", "sentiment_per_weekday", "last_n_texts",
    "author_weekday_site_rollup", "author_scalar_metrics", "join_on_id", "default_score",
    "distinct_scores", "score_link_penalty", "score_volume_adjust", "supplied_score_chain",
    "trust_score", "cohort_members", "link_band_per_author", "export_duplicate_rows",
    "unattributed_articles_per_site", "latest_crawl_per_url", "crawl_lag_per_site",
    "department_sentiment_overall", "weekly_articles_per_author", "profile_store_orphans",
    "profile_changes_vs_store", "author_name_variants", "department_name_variants",
    "site_name_variants", "stored_profile_variants", "approx_heavy_bylines",
    "approx_word_count_quantiles", "author_profiles_selected", "explode_departments",
    "site_profiles", "author_activity_span", "cohort_mean_articles", "explode_authors",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_joins(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
