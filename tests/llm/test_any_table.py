"""Operators on tables with unusual columns, and items that repeat themselves."""

from pyspark.sql import functions as F

from bylines.llm.decontamination import find_items
from bylines.llm.line_dedup import drop_common_lines
from bylines.llm.quality_rules import keep_good_documents
from tests.llm.rows import documents, prose


def test_items_with_long_repeated_stretches_are_found(spark):
    items = []
    for i in range(12):
        start, middle, end = prose(10 * i, 12), prose(10 * i + 1, 3 + i), prose(10 * i + 2, 12)
        items.append(" ".join([start, *[middle] * (5 * i + 2), end]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [item for item in items] + [f"{prose(500 + i, 700)} {item} {prose(600 + i, 900)}" for i, item in enumerate(items)]
    once = [" ".join([prose(10 * i, 12), prose(10 * i + 1, 3 + i), prose(10 * i + 1, 3 + i), prose(10 * i + 2, 12)]) for i in range(12)]
    found = find_items(documents(spark, [*docs, *once, *[prose(900 + i, 300) for i in range(5)]]), benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(12 * part + i, i) for part in range(3) for i in range(12)}


def test_own_columns_stay_whatever_their_names(spark):
    names = ["_id", "_text", "_dropped", "__lines", "stats", "kept", "_lang", "most", "row"]
    docs = documents(spark, [f"shared line\n{prose(i, 80)}" for i in range(12)])
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for result in (drop_common_lines(docs), keep_good_documents(docs)):
        rows = result.collect()
        assert len(rows) == 12
        for row in rows:
            assert [row[name] for name in names] == [f"{name}{row['doc_id']}" for name in names]
