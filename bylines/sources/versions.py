"""Tables that are read while they are being replaced.

Every change writes a whole new version of the table into a folder of its own
and then publishes it with one small file that names the folder.  A reader
takes the version published last.  It therefore sees the table as it stood
before or after a change, never anything between, and keeps its version for as
long as it reads.  If a change is interrupted before it is published, readers
never learn of it.

Changes must take turns: each builds on the version before it, and two that
publish the same version number at once are refused.  No version is removed
here; delete folders of old ones under ``data`` when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.sources.sinks import upsert_merge_frames

_PUBLICATION = "version long, folder string"


def _latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the version published last."""
    try:
        published = spark.read.schema(_PUBLICATION).parquet(f"{path}/published/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    latest = published.agg(F.max(F.struct("version", "folder")).alias("latest")).first()["latest"]
    return None if latest is None else (latest["version"], latest["folder"])


def publish_version(table: DataFrame, path: str) -> None:
    """Make ``table`` the current version of the table at ``path``."""
    spark = table.sparkSession
    folder = uuid.uuid4().hex
    table.write.parquet(f"{path}/data/{folder}")
    latest = _latest(spark, path)
    version = latest[0] + 1 if latest else 0
    entry = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.parquet(f"{path}/published/{version:012d}")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    latest = _latest(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no version is published under {path}")
    return spark.read.parquet(f"{path}/data/{latest[1]}")


def merge_version(incoming: DataFrame, path: str, key: str = "_id") -> None:
    """Publish a version in which ``incoming`` is merged by ``key`` into the current one.

    Only the columns of ``incoming`` change, and only in its rows.  Editors use
    this for their fields as the profile jobs do for theirs.
    """
    publish_version(upsert_merge_frames(read_version(incoming.sparkSession, path), incoming, key), path)
