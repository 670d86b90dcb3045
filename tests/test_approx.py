"""Approximate summaries against exact counts and ranks computed here."""

from __future__ import annotations

import math
import os

from bylines import jobs
from bylines.operators.approx import approx_heavy_bylines, approx_word_count_quantiles
from bylines.operators.facts import author_facts
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles


def heavy_bylines_hold_their_bounds(facts):
    exact = {r.author: r["count"] for r in facts.groupBy("author").count().collect()}
    total = sum(exact.values())
    got = {r.author: r.facts for r in approx_heavy_bylines(facts).collect()}
    for author, count in exact.items():
        if count >= 0.01 * total:
            assert author in got, author
        if count < 0.005 * total:
            assert author not in got, author
    for author, estimate in got.items():
        assert abs(estimate - exact[author]) <= 0.001 * total, author


def test_heavy_bylines_on_the_export(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        if os.path.isdir(data_dir):
            heavy_bylines_hold_their_bounds(jobs._facts(spark, data_dir))


def test_heavy_bylines_with_one_dominant_byline(spark):
    rows = [article(i, ["hot"] if i % 3 == 0 else [f"a{i % 150}"]) for i in range(3000)]
    spread = articles(spark, rows).repartition(50)
    heavy_bylines_hold_their_bounds(author_facts(normalize_articles(spread)))


def quantiles_within_rank_error(facts):
    values = {}
    for r in facts.select("author", "word_count").collect():
        values.setdefault(r.author, []).append(r.word_count)
    for r in approx_word_count_quantiles(facts).collect():
        ordered = sorted(values[r.author])
        n = len(ordered)
        slack = math.ceil(0.01 * n)
        for got, q in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, (r.author, got)
            assert min(abs(rank - target) for rank in ranks) <= slack, (r.author, q)


def test_word_count_quantiles_on_the_export(spark, data_root):
    quantiles_within_rank_error(jobs._facts(spark, os.path.join(data_root, "sf0.01")))


def test_word_count_quantiles_with_a_large_group(spark):
    rows = [article(i, ["hot"], text=" ".join(["w"] * (1 + (i * 37) % 500))) for i in range(2000)]
    spread = articles(spark, rows).repartition(50)
    quantiles_within_rank_error(author_facts(normalize_articles(spread)))
