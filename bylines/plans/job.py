"""The profile job: articles in, one profile per byline out.

Steps, each a Spark job over the whole input:

1. read the articles with a declared schema, failing before any job if a
   required column is missing or unusable;
2. fail with :class:`~bylines.errors.EmptySourceError` if the source has no
   rows (one job that stops at the first row);
3. write the checked-article table (one scan of the raw articles);
   if the source has no schema of its own, fail when a required field is in
   none of its documents;
4. write the quarantined rows, whole and with reasons, to their own table;
5. build the profiles from the valid facts and write them with the chosen
   mode: replace the whole target, or upsert by ``_id``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bylines.errors import ArticleSchemaError
from bylines.operators.scoring import RULES, ScoreRules
from bylines.plans.checked import (
    read_checked_facts,
    read_checked_quarantine,
    write_checked_articles,
)
from bylines.plans.profiles import author_profiles
from bylines.session import new_output_dir
from bylines.sources.articles import (
    SELF_DESCRIBING,
    read_article_collection,
    read_articles,
    require_non_empty,
)
from bylines.sources.sinks import write_overwrite, write_profiles


@dataclass(frozen=True)
class ProfileJobResult:
    """Where a profile job left its outputs."""

    output_path: str | None
    checked_path: str
    quarantine_path: str


def run_profile_job(spark: SparkSession, input_path: str | list[str] | None, output_path: str | None,
                    mode: str = "overwrite", n: int = 5, *,
                    metrics: Iterable[str] | None = None,
                    rules: ScoreRules = RULES,
                    input_format: str = "parquet",
                    input_schema: T.StructType | str | None = None,
                    input_options: dict[str, str] | None = None,
                    output_format: str = "parquet",
                    output_options: dict[str, str] | None = None,
                    store_path: str | None = None,
                    checked_path: str | None = None,
                    quarantine_path: str | None = None) -> ProfileJobResult:
    """Run the whole profile job.

    ``input_path`` is one article table or a list of them (for example the
    current export and an older archive); each table is checked and
    normalised on its own, so they may differ in time type and sentiment
    spelling, and their rows are combined without de-duplication.  A source
    that its ``input_options`` address alone has the path ``None``, and so has
    a target that its ``output_options`` address.  ``mode``
    is ``overwrite`` (the default: the target is replaced), ``upsert_merge`` or
    ``upsert_replace``.  ``n`` is the number of latest
    texts kept per author, ``rules`` are the values of the trust score.  ``store_path`` names the current profile store
    when the keyed modes should write a new store version to ``output_path``
    instead of updating it in place.  Intermediate tables go to fresh folders
    under the shared work folder unless paths are given.  ``input_schema``
    (a schema or DDL of the stored article columns) declares a single input's schema up
    front, which saves reading file metadata on very large inputs.
    """
    if input_path is None or isinstance(input_path, str):
        articles = read_articles(spark, input_path, input_format, schema=input_schema,
                                 options=input_options)
    else:
        articles = read_article_collection(spark, list(input_path), input_format, input_options)
    require_non_empty(articles)

    checked_path = checked_path or new_output_dir(spark, "checked-articles")
    quarantine_path = quarantine_path or new_output_dir(spark, "quarantine")
    present = Observation("article fields")
    if input_format not in SELF_DESCRIBING:
        articles = articles.observe(present, *[F.count(name).alias(name) for name in articles.columns])
    write_checked_articles(articles, checked_path)
    if input_format not in SELF_DESCRIBING:
        missing = [name for name, documents in present.get.items() if not documents]
        if missing:
            raise ArticleSchemaError(dict.fromkeys(missing, "in no document"))
    write_overwrite(read_checked_quarantine(spark, checked_path), quarantine_path)

    facts = read_checked_facts(spark, checked_path)
    profiles = author_profiles(facts, n=n, metrics=metrics, rules=rules)
    write_profiles(profiles, output_path, mode, fmt=output_format, options=output_options,
                   source=store_path)
    return ProfileJobResult(output_path, checked_path, quarantine_path)
