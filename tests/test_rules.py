"""Word counting, time handling, authorship and department rules."""

from __future__ import annotations

import pytest

from bylines.functions.names import name_key_python
from bylines.functions.text import word_count
from bylines.operators import metrics
from bylines.operators.facts import author_facts, explode_departments
from bylines.plans.profiles import author_profiles
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles

WORD_COUNTS = {
    0: [" ", " , "],
    1: ["", ",", "a", "a,b", "a\nb", "a\tb"],
    2: ["a b", "a b  ", " a", "a \n", "a \xa0"],
    3: ["a  b", "a , b", "( a )"],
}


def test_word_count_rule(spark):
    cases = [(text, n) for n, texts in WORD_COUNTS.items() for text in texts] + [(None, None)]
    df = spark.createDataFrame(cases, "text string, expected int")
    got = df.select("expected", word_count("text").alias("got")).collect()
    assert [(r.expected, r.got) for r in got] == [(r.expected, r.expected) for r in got]


def facts_of(spark, rows):
    return author_facts(normalize_articles(articles(spark, rows)))


def counts(df):
    return {r.author: r.articles for r in metrics.articles_per_author(df).collect()}


def test_authorship_credit(spark):
    rows = [article(1, ["x", "y"]), article(2, ["x", "x"]), article(3, [], text=None),
            article(4, ["z", None]), article(5, ["X", "x "])]
    assert counts(facts_of(spark, rows)) == {"x": 3, "y": 1, "z": 1, "X": 1, "x ": 1}


def test_repeated_rows_count_each_time(spark):
    rows = [article(1, ["x"]), article(1, ["x"])]
    assert counts(facts_of(spark, rows)) == {"x": 2}


def test_invalid_rows_are_skipped(spark):
    rows = [article(1, ["x"]), article(2, ["x"], text=None), article(3, ["x"], site=None),
            article(4, ["x"], links=None), article(5, ["x"], department=None),
            article(6, ["x"], sentiment=None), article(7, ["x"], published=None, crawled=None),
            article(8, None)]
    assert counts(facts_of(spark, rows)) == {"x": 1}


def test_crawl_time_replaces_missing_publication_time(spark):
    rows = [article(1, ["x"], published=None, crawled="2020-12-06 23:30:00")]
    days = metrics.articles_per_weekday(facts_of(spark, rows)).collect()[0].daysPublished
    assert [(d.weekday, d.articles) for d in days] == [("Sunday", 1)]


def test_weekday_and_date_are_utc(spark):
    rows = [article(1, ["x"], published="2020-12-07 00:30:00")]
    facts = facts_of(spark, rows)
    days = metrics.articles_per_weekday(facts).collect()[0].daysPublished
    texts = metrics.last_n_texts(facts).collect()[0].lastTexts
    assert days[0].weekday == "Monday" and texts[0].date == "2020-12-07"


def test_times_an_hour_apart_across_daylight_saving_stay_distinct(spark):
    rows = [article(1, ["x"], text="a", published="2020-11-01 08:30:00"),
            article(2, ["x"], text="a b", published="2020-11-01 09:30:00")]
    texts = metrics.last_n_texts(facts_of(spark, rows), 1).collect()[0].lastTexts
    assert [(t.date, t.words) for t in texts] == [("2020-11-01", 2)]


def test_monday_is_listed_before_sunday(spark):
    rows = [article(1, ["x"], published="2020-12-06 12:00:00"),
            article(2, ["x"], published="2020-12-07 12:00:00")]
    days = metrics.articles_per_weekday(facts_of(spark, rows)).collect()[0].daysPublished
    assert [d.weekday for d in days] == ["Monday", "Sunday"]


def test_department_listed_twice_counts_twice(spark):
    rows = [article(1, ["x"], department=["d", "d"], sentiment=1.0),
            article(2, ["x"], department=["e", None], sentiment=3.0)]
    facts = facts_of(spark, rows)
    per = metrics.articles_per_department(facts).collect()[0].perDepartment
    assert [(d.department, d.articles) for d in per] == [("d", 2), ("e", 1), (None, 1)]
    assert explode_departments(facts).count() == 4


def test_author_without_departments_keeps_profile(spark):
    rows = [article(1, ["x"], department=[]), article(2, ["y"], department=["d"])]
    profiles = {r._id: r for r in author_profiles(facts_of(spark, rows)).collect()}
    assert set(profiles) == {"x", "y"}
    assert profiles["x"].perDepartment == [] and profiles["x"].sentimentPerDepartment == []


def test_latest_five_of_seven_oldest_first(spark):
    rows = [article(i, ["x"], text=" ".join(["w"] * i), published=f"2020-12-0{i} 10:00:00")
            for i in range(1, 8)]
    texts = metrics.last_n_texts(facts_of(spark, rows), 5).collect()[0].lastTexts
    assert [t.words for t in texts] == [3, 4, 5, 6, 7]


def test_profile_laws(spark):
    rows = [article(i, ["x", "y"] if i % 3 else ["x"], site=f"s{i % 4}",
                    published=f"2020-12-{i:02d} 10:00:00") for i in range(1, 29)]
    for p in author_profiles(facts_of(spark, rows)).collect():
        assert sum(d.articles for d in p.daysPublished) == p.articles
        assert sum(p.perWebsite.values()) == p.articles


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [article(i, ["x"], published=f"2020-11-01 0{i}:30:00") for i in range(1, 10)]
    facts = facts_of(spark, rows)
    before = sorted(map(str, author_profiles(facts).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(map(str, author_profiles(facts_of(spark, rows)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_name_key():
    # Made-up spellings: decomposed accent, case, padding, tab and no-break space.
    assert name_key_python("Zoë  Feltenkamp ") == "zoë feltenkamp"
    assert name_key_python("\tZOË FELTENKAMP") == "zoë feltenkamp"
    assert name_key_python(None) is None


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [article(i, ["x", "y"][: 1 + i % 2], department=["a", "b"][i % 2:],
                    published=f"2020-12-{1 + i % 28:02d} 1{i % 10}:00:00", sentiment=i / 4)
            for i in range(60)]
    base = sorted(map(str, author_profiles(facts_of(spark, rows)).collect()))
    shuffled = articles(spark, rows).repartition(partitions)
    other = sorted(map(str, author_profiles(author_facts(normalize_articles(shuffled))).collect()))
    assert base == other


def test_latest_texts_of_a_dominant_byline_across_many_tasks(spark):
    rows = [article(i, ["hot"] if i % 3 else ["other"], text=" ".join(["w"] * (1 + i % 40)),
                    published=f"2020-{1 + i % 12:02d}-{1 + i % 28:02d} {i % 24:02d}:00:00")
            for i in range(600)]
    spread = normalize_articles(articles(spark, rows).repartition(40))
    got = {r.author: [(t.date, t.words) for t in r.lastTexts]
           for r in metrics.last_n_texts(author_facts(spread), 5).collect()}
    facts = sorted(((r[3], r[0], r[1], len(r[2].split(" "))) for r in rows),
                   key=lambda f: (f[0], f[1]))
    for author in ("hot", "other"):
        mine = [f for f in facts if author in f[2]][-5:]
        assert got[author] == [(ts.strftime("%Y-%m-%d"), words) for ts, _, _, words in mine]


def test_every_links_entry_is_a_source(spark):
    # Made-up link lists: repeats, an empty string and a non-address count too.
    rows = [article(1, ["x"], links=["https://a.example/1", "https://a.example/1", "",
                                     "siehe Pressemitteilung"]),
            article(2, ["x"], links=[])]
    means = metrics.avg_sources_per_author(facts_of(spark, rows)).collect()
    assert [(r.author, r.avgAmountOfSources) for r in means] == [("x", 2.0)]
