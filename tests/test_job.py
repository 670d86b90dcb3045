"""The whole profile job: its checks, its side tables and its write modes."""

from __future__ import annotations

import json
import os

import pytest

from bylines.errors import ArticleSchemaError, EmptySourceError
from bylines.plans.job import run_profile_job
from bylines.sources.articles import ARTICLE_DOCUMENT_SCHEMA
from tests.builders import RAW_ARTICLE_SCHEMA, article, articles


def write_input(spark, folder, rows):
    path = os.path.join(folder, "articles")
    articles(spark, rows).write.parquet(path)
    return path


ROWS = [article(1, ["x", "y"]), article(2, ["x"], published="2020-12-08 10:00:00"),
        article(3, ["y"], text=None), article(4, [])]


def test_job_writes_profiles_and_quarantine(spark, scratch):
    source = write_input(spark, scratch, ROWS)
    result = run_profile_job(spark, source, os.path.join(scratch, "out"), n=1)
    profiles = {r._id: r for r in spark.read.parquet(result.output_path).collect()}
    assert {k: v.articles for k, v in profiles.items()} == {"x": 2, "y": 1}
    assert len(profiles["x"].lastTexts) == 1
    bad = spark.read.parquet(result.quarantine_path).collect()
    assert [(r.article_id, r.reasons, r.text) for r in bad] == [(3, ["text"], None)]


def test_job_reads_a_source_addressed_by_options(spark, scratch):
    source = write_input(spark, scratch, ROWS)
    result = run_profile_job(spark, None, os.path.join(scratch, "out"), input_options={"path": source})
    assert sorted(r._id for r in spark.read.parquet(result.output_path).collect()) == ["x", "y"]


def test_job_replaces_the_target(spark, scratch):
    source = write_input(spark, scratch, ROWS)
    target = os.path.join(scratch, "out")
    spark.createDataFrame([("old", 1)], "_id string, articles bigint").write.parquet(target)
    run_profile_job(spark, source, target)
    assert sorted(r._id for r in spark.read.parquet(target).collect()) == ["x", "y"]
    assert "averageWords" in spark.read.parquet(target).columns


def test_job_merges_into_the_store_keeping_editor_fields(spark, scratch):
    source = write_input(spark, scratch, ROWS)
    target = os.path.join(scratch, "store")
    spark.createDataFrame([("x", 9, "keep me"), ("gone", 3, None)],
                          "_id string, articles bigint, editor_note string").write.parquet(target)
    run_profile_job(spark, source, target, mode="upsert_merge")
    rows = {r._id: r for r in spark.read.parquet(target).collect()}
    assert rows["x"].articles == 2 and rows["x"].editor_note == "keep me"
    assert rows["gone"].articles == 3 and rows["gone"].lastTexts is None
    assert rows["y"].editor_note is None


def test_job_replaces_matching_documents(spark, scratch):
    source = write_input(spark, scratch, ROWS)
    target = os.path.join(scratch, "store")
    spark.createDataFrame([("x", 9, "dropped"), ("gone", 3, "kept")],
                          "_id string, articles bigint, editor_note string").write.parquet(target)
    run_profile_job(spark, source, target, mode="upsert_replace")
    rows = {r._id: r for r in spark.read.parquet(target).collect()}
    assert rows["x"].articles == 2 and rows["x"].editor_note is None
    assert rows["gone"].editor_note == "kept"


def test_job_fails_on_an_empty_source(spark, scratch):
    source = os.path.join(scratch, "empty")
    spark.createDataFrame([], RAW_ARTICLE_SCHEMA).write.parquet(source)
    with pytest.raises(EmptySourceError):
        run_profile_job(spark, source, os.path.join(scratch, "out"))


def test_job_fails_naming_missing_columns(spark, scratch):
    source = os.path.join(scratch, "narrow")
    articles(spark, ROWS).drop("department", "links").write.parquet(source)
    with pytest.raises(ArticleSchemaError) as err:
        run_profile_job(spark, source, os.path.join(scratch, "out"))
    assert set(err.value.problems) == {"department", "links"}


def test_job_with_only_invalid_rows_writes_no_profiles(spark, scratch):
    source = write_input(spark, scratch, [article(1, ["x"], sentiment=None)])
    result = run_profile_job(spark, source, os.path.join(scratch, "out"))
    assert spark.read.parquet(result.output_path).count() == 0


def write_documents(scratch, documents):
    folder = os.path.join(scratch, "documents")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as file:
        file.writelines(json.dumps(document) + "\n" for document in documents)
    return folder


def document(key, **changes):
    return {"_id": key, "authors": ["mo"], "text": "one two", "published_time": "2020-12-07T23:30:00.000001Z",
            "crawl_time": "2020-12-08T00:00:00Z", "news_site": "s", "links": [], "department": [f"d{key}"],
            "sentiments": 0.5} | changes


def test_job_on_documents_with_text_ids_addressed_by_options(spark, scratch):
    source = write_documents(scratch, [document("9", text="w"), document("10"), document("é", authors=["mo", None]),
                                       document("bad", text=None)])
    target = os.path.join(scratch, "target")
    result = run_profile_job(spark, None, None, n=2, input_format="json", input_schema=ARTICLE_DOCUMENT_SCHEMA,
                             input_options={"path": source}, output_format="json", output_options={"path": target})
    profile = spark.read.json(target).first()
    assert profile["articles"] == 3
    # As text, "10" comes before "9" and "é" last.
    assert [d["department"] for d in profile["perDepartment"]] == ["d10", "d9", "dé"]
    assert [tuple(t) for t in profile["lastTexts"]] == [("2020-12-07", 1), ("2020-12-07", 2)]
    assert [(r.article_id, r.reasons) for r in spark.read.parquet(result.quarantine_path).collect()] == [("bad", ["text"])]


def test_job_names_fields_that_no_document_has(spark, scratch):
    lacking = [{k: v for k, v in document(str(i)).items() if k not in ("published_time", "department")} for i in range(3)]
    with pytest.raises(ArticleSchemaError, match="published_time: in no document; department: in no document"):
        run_profile_job(spark, None, os.path.join(scratch, "out"), input_format="json", input_schema=ARTICLE_DOCUMENT_SCHEMA,
                        input_options={"path": write_documents(scratch, lacking)})
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_keyed_write_into_a_target_addressed_by_options(spark, scratch):
    target = os.path.join(scratch, "target")
    spark.createDataFrame([("x", "note"), ("gone", "stays")], "_id string, editor_note string").write.parquet(target)
    run_profile_job(spark, write_input(spark, scratch, ROWS), None, mode="upsert_merge", output_options={"path": target})
    assert {r["_id"]: (r["articles"], r["editor_note"]) for r in spark.read.parquet(target).collect()} == {
        "x": (2, "note"), "y": (1, None), "gone": (None, "stays")}
