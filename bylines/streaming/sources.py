"""Article documents as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bylines.sources.articles import normalize_articles, read_article_source


def article_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """New article files under ``path`` as a stream in the canonical schema.

    The declared schema is taken from the files present when the stream is
    defined (a stream source needs one up front), after the same checks as a
    batch read.  ``path`` is a folder of files; a single local file is read
    through its folder with a file-name filter.
    """
    declared = read_article_source(spark, path, fmt, options=options).schema
    reader = spark.readStream.format(fmt).schema(declared).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return normalize_articles(reader.load(path))
