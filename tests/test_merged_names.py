"""Merged spellings on cases worked out by hand; names and notes are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from bylines.operators.facts import author_facts
from bylines.plans.merged_names import author_profiles_by_name_key, merge_store_variants
from bylines.plans.profiles import author_profiles
from bylines.sources.articles import normalize_articles
from tests.builders import article, articles
from tests.reference import canon


def facts_of(spark, rows):
    return author_facts(normalize_articles(articles(spark, rows)))


def test_spellings_count_as_one_byline(spark):
    rows = [article(1, ["Ana  Ruíz", "ANA RUÍZ"]), article(2, [" ana ruíz"]), article(3, ["ANA RUÍZ", "Bo"]),
            article(4, ["Anä"]), article(5, ["Anä"])]
    got = {r["_id"]: r for r in author_profiles_by_name_key(facts_of(spark, rows)).collect()}
    assert {name: (r["name_key"], r["articles"]) for name, r in got.items()} == {
        "ANA RUÍZ": ("ana ruíz", 4), "Bo": ("bo", 1), "Anä": ("anä", 2)}
    assert len(got["ANA RUÍZ"]["lastTexts"]) == 4


def test_profiles_equal_those_of_renamed_facts(spark):
    names = {"mo": "MO", " mo ": "MO", "MO": "MO", "li": "li", "Li ": "li"}
    rows = [article(i, [list(names)[i % 5], list(names)[i % 3]], text="w " * (i % 9 + 1), published=f"2020-12-{i % 28 + 1:02d} 10:00:00",
                    site=f"s{i % 3}", links=["l"] * (i % 4), department=[["d"], ["e", "d"], []][i % 3], sentiment=i / 4)
            for i in range(60)]
    rows += [article(100 + i, ["MO", "li"]) for i in range(30)]
    renamed = [(row[0], [names[name] for name in row[1]], *row[2:]) for row in rows]
    got = author_profiles_by_name_key(facts_of(spark, rows)).drop("name_key")
    want = author_profiles(facts_of(spark, renamed))
    assert sorted(map(canon, got.collect()), key=repr) == sorted(map(canon, want.collect()), key=repr)


def test_notes_of_all_spellings_survive(spark):
    def day(n):
        return datetime(2021, 1, n, tzinfo=timezone.utc)

    store = spark.createDataFrame([
        ("ana", 1, "old note", True, day(1)), ("Ana", 2, "new note", None, day(2)), ("ANA", 3, None, False, day(3)),
        ("gone", 4, None, None, day(1)), ("Gone", 5, "kept", None, day(1)), ("GONE", 6, "tie", True, day(1))],
        "_id string, articles long, editor_note string, desk_verified boolean, updated_at timestamp")
    documents, replaced = merge_store_variants(author_profiles_by_name_key(facts_of(spark, [article(1, ["Ana"]), article(2, ["new"])])), store)
    got = {r["_id"]: (r["articles"], r["editor_note"], r["desk_verified"], r["updated_at"] and r["updated_at"].astimezone(timezone.utc))
           for r in documents.collect()}
    assert got == {"Ana": (1, "new note", False, day(3)), "GONE": (6, "tie", True, day(1)), "new": (1, None, None, None)}
    assert {tuple(r) for r in replaced.collect()} == {("ana", "Ana"), ("ANA", "Ana"), ("gone", "GONE"), ("Gone", "GONE")}
