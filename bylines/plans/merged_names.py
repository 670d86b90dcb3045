"""Profiles and a profile store in which all spellings of a byline are one.

Bylines with the same spelling key (see :mod:`bylines.functions.names`) are one
byline, named by the spelling with the most facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.names import name_key
from bylines.operators.metrics import latest_rows
from bylines.operators.scoring import RULES, ScoreRules
from bylines.plans.profiles import PROFILE_SCHEMA, merge_profile_cells, profile_cells, profiles_from_parts
from bylines.session import materialize


def elected_spellings(facts: DataFrame) -> DataFrame:
    """``author, name_key, elected`` for every spelling.

    The spelling with the most facts is elected, ties by code point order.
    """
    keyed = materialize(facts.groupBy("author").agg(F.count("*").alias("facts")).withColumn("name_key", name_key("author")))
    elected = keyed.groupBy("name_key").agg(F.min(F.struct(-F.col("facts"), "author"))["author"].alias("elected"))
    return materialize(keyed.join(elected, "name_key").select("author", "name_key", "elected"))


def author_profiles_by_name_key(facts: DataFrame, n: int = 5, rules: ScoreRules = RULES) -> DataFrame:
    """``name_key`` and the profile of every byline, its spellings merged.

    Equals the profiles of facts in which each name is replaced by its elected
    spelling.  Facts are first reduced to the cells and latest texts of each
    spelling, and only those are renamed and merged, so a very frequent
    byline costs no more than any other.
    """
    spellings = elected_spellings(facts)

    def renamed(parts: DataFrame) -> DataFrame:
        named = parts.join(spellings.select("author", "elected"), "author")
        return named.withColumn("author", F.col("elected")).drop("elected")

    cells = merge_profile_cells(renamed(profile_cells(facts)))
    latest = latest_rows(renamed(latest_rows(facts, n)), n) if n > 0 else None
    profiles = profiles_from_parts(cells, latest, n=n, rules=rules)
    keys = spellings.where("author = elected").select(F.col("elected").alias("_id"), "name_key")
    return profiles.join(keys, "_id").select("name_key", *profiles.columns)


def merge_store_variants(profiles: DataFrame, store: DataFrame, changed: str = "updated_at") -> tuple[DataFrame, DataFrame]:
    """The store with one document for each byline, and ``_id, replaced_by`` of those that go.

    ``profiles`` come from :func:`author_profiles_by_name_key`.  Their columns
    replace the stored ones; a byline without a new profile keeps the document
    that was ``changed`` last.  Every other column of the store, such as an
    editor's note, is chosen for itself: its latest value that isn't null
    among all documents of the byline.  Ties go to the ``_id`` first in code
    point order, and documents without a time of change come last.
    """
    own = [name for name in store.columns if name not in PROFILE_SCHEMA.names and name != changed]
    kept = [name for name in PROFILE_SCHEMA.names if name in store.columns]
    latest_first = F.struct(F.coalesce(-F.unix_micros(changed), F.lit((1 << 63) - 1)), F.col("_id"))
    keyed = store.withColumn("name_key", name_key("_id"))
    merged = keyed.groupBy("name_key").agg(
        F.min_by(F.struct(*kept), latest_first).alias("stored"), F.max(changed).alias(changed),
        *[F.min_by(F.struct(name), F.when(F.col(name).isNotNull(), latest_first))[name].alias(name) for name in own])
    known = F.col("_id").isNotNull()
    joined = profiles.join(merged, "name_key", "full_outer")
    columns = [F.when(known, F.col(name)).otherwise(F.col("stored")[name]).alias(name) if name in kept else F.col(name)
               for name in PROFILE_SCHEMA.names]
    documents = joined.select("name_key", *columns, *own, changed)
    named = documents.select("name_key", F.col("_id").alias("replaced_by"))
    replaced = keyed.select("name_key", "_id").join(named, "name_key").where("_id != replaced_by")
    return documents.drop("name_key"), replaced.select("_id", "replaced_by")


#: DuckDB CTE, to stand in place of ``facts``: ``printed`` facts under the
#: elected spelling of their byline.  ``{key}`` is the spelling key of ``author``.
MERGED_FACTS_SQL = """,
spellings AS (
    SELECT author, {key} AS name_key, count(*) AS n FROM printed GROUP BY author
),
elected AS (
    SELECT author, name_key, first_value(author) OVER (
        PARTITION BY name_key ORDER BY n DESC, encode(author)) AS elected
    FROM spellings
),
facts AS (
    SELECT e.elected AS author, p.* EXCLUDE (author) FROM printed p JOIN elected e USING (author)
)"""
