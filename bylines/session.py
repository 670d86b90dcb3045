"""Session settings and the shared work folder.

Intermediate tables, reliable checkpoints and streaming state live under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage (HDFS, S3, ...); a machine-local folder would be lost
with its executor.  Only a local-mode session without the setting gets a fresh
temporary folder, which is what unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from bylines.errors import WorkDirError

#: Settings the jobs are designed for.  AQE coalesces the small shuffles of the
#: per-author tables, turns joins against small per-author results into
#: broadcast joins only after measuring them at run time, and splits skewed
#: join partitions.  Checkpoint files of materialised per-author tables are
#: removed once their data is no longer referenced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "bylines", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, one temporary folder per application is
    created and registered as the checkpoint folder; on a cluster the setting
    is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise WorkDirError(
            "set spark.checkpoint.dir to a shared folder before running byline jobs")
    app = sc.applicationId
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="bylines-work-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[app])
    return _LOCAL_WORK_DIRS[app]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`work_dir` for one output."""
    return f"{work_dir(spark)}/bylines/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small per-author tables that several parts of one plan read
    (the scoring totals feed both the scores and the cohort subquery), so
    the fact table is not scanned again for each reader.  The checkpoint
    lives in the shared work folder and survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared work folder."""
    base = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
