"""Run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

TABLES = ("news_articles", "archive_articles", "article_feed", "profile_store", "author_scores")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def canon(value):
    """A hashable, engine-neutral form of a result value."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((str(k), canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collected rows; ``timestamp`` values become UTC wall clock."""
    instants = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)]
    rows = []
    for row in df.collect():
        values = list(row)
        for i in instants:
            if values[i] is not None:
                values[i] = values[i].astimezone(timezone.utc).replace(tzinfo=None)
        rows.append(tuple(values))
    return df.columns, rows


def same_result(df: DataFrame, data_dir: str, sql: str) -> None:
    names, got = spark_rows(df)
    ref_names, expected = duckdb_rows(data_dir, sql)
    assert names == ref_names
    got_canon = sorted(map(canon, got), key=repr)
    expected_canon = sorted(map(canon, expected), key=repr)
    assert len(got_canon) == len(expected_canon)
    for g, e in zip(got_canon, expected_canon):
        assert g == e
