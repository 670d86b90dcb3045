"""Cited hosts and department reports on cases worked out by hand."""

from __future__ import annotations

from datetime import date

from bylines.operators.desk_reports import department_profiles, source_hosts_per_author
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles


def test_hosts_count_entries_and_articles(spark):
    links = ["https://A.example/x", "HTTP://a.example:80", "http://ä.Example?q", "https://", "ftp://a.example", "", None]
    rows = [article(1, ["mo", "mo", "li", None], links=links), article(2, ["mo"], links=["http://a.example#x"]),
            article(2, ["mo"], links=["http://a.example#x"]), article(3, ["no links"], links=[])]
    got = {(r.author, r.host): (r.citations, r.articles, round(r.share * 16)) for r in
           source_hosts_per_author(normalize_articles(articles(spark, rows))).collect()}
    assert got == {("mo", "a.example"): (6, 4, 6), ("mo", "ä.example"): (2, 2, 2), ("mo", None): (8, 2, 8),
                   ("li", "a.example"): (2, 1, 5), ("li", "ä.example"): (1, 1, 2), ("li", None): (4, 1, 9)}


def test_departments_by_week(spark):
    monday, sunday = "2020-12-07 00:00:00", "2020-12-13 23:59:59"
    rows = [article(1, ["b", "a"], published=monday, department=["x", "x", None], sentiment=1.0),
            article(2, ["c"], published=sunday, department=["x"], sentiment=4.0),
            article(3, [], published=sunday, department=["x", "y"], sentiment=6.0),
            article(4, ["Z"], published="2020-12-14 00:00:00", department=["x"], sentiment=0.0)]
    got = {(r.department, r.week_start): (r.articles, r.sentiment, [tuple(b) for b in r.top_bylines])
           for r in department_profiles(normalize_articles(articles(spark, rows)), top=2).collect()}
    week = date(2020, 12, 7)
    assert got == {("x", week): (4, 3.0, [("a", 2), ("b", 2)]), (None, week): (1, 1.0, [("a", 1), ("b", 1)]),
                   ("y", week): (1, 6.0, []), ("x", date(2020, 12, 14)): (1, 0.0, [("Z", 1)])}
