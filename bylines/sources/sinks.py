"""Writing profiles into a target.

Three modes, for any Spark data source that supports batch writes:

* ``overwrite``: the target afterwards holds exactly the incoming rows and
  only their columns;
* ``upsert_merge``: rows are matched by key; an incoming key takes the
  incoming values of the incoming columns (even null ones) and keeps its other
  stored fields; stored keys without an incoming row stay as they are;
* ``upsert_replace``: rows are matched by key; an incoming key gets exactly
  its incoming row (other stored fields become null); stored keys without an
  incoming row stay as they are.

Keys match exactly (case, spaces and Unicode form matter).  The keyed modes
read the current target, so before it is overwritten the merged result is
written as a table in the shared work folder and the target is replaced from
that copy: the target is never overwritten while it is being read, and if
replacing it fails, :class:`~bylines.errors.KeyedWriteError` names the copy
holding the complete merged rows.  File targets are not transactional:
concurrent writers must be serialised by the caller.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.errors import KeyedWriteError
from bylines.session import new_output_dir

WRITE_MODES = ("overwrite", "upsert_merge", "upsert_replace")

_PRESENT = "__incoming_present"


def upsert_merge_frames(stored: DataFrame, incoming: DataFrame, key: str = "_id") -> DataFrame:
    """The target after a merge upsert, as a DataFrame (nothing is written).

    Columns: the incoming columns in incoming order, then the stored-only
    columns in stored order.  A presence marker, not ``coalesce``, decides
    which side wins, so an incoming null replaces a stored value.
    """
    inc = incoming.withColumn(_PRESENT, F.lit(True))
    joined = stored.alias("s").join(inc.alias("i"), F.col(f"s.`{key}`").eqNullSafe(F.col(f"i.`{key}`")),
                                    "full_outer")
    present = F.col(f"i.`{_PRESENT}`").isNotNull()
    stored_cols = set(stored.columns)
    out = []
    for name in incoming.columns:
        new = F.col(f"i.`{name}`")
        if name in stored_cols:
            out.append(F.when(present, new).otherwise(F.col(f"s.`{name}`")).alias(name))
        else:
            out.append(F.when(present, new).alias(name))
    out += [F.col(f"s.`{name}`").alias(name) for name in stored.columns
            if name not in set(incoming.columns)]
    return joined.select(*out)


def upsert_replace_frames(stored: DataFrame, incoming: DataFrame, key: str = "_id") -> DataFrame:
    """The target after a replace upsert, as a DataFrame (nothing is written)."""
    kept = stored.join(incoming.select(key), stored[key].eqNullSafe(incoming[key]), "left_anti")
    return incoming.unionByName(kept, allowMissingColumns=True)


def _read_if_exists(spark: SparkSession, path: str | None, fmt: str,
                    options: dict[str, str] | None) -> DataFrame | None:
    try:
        df = spark.read.format(fmt).options(**(options or {})).load(path)
        df.schema  # resolves the path; raises when it does not exist
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_overwrite(df: DataFrame, path: str | None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Replace the whole target with ``df`` (never appends).

    ``path`` is ``None`` for a target that ``options`` address, here and in the
    keyed modes.
    """
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def _write_keyed(incoming: DataFrame, path: str | None, merge, key: str, fmt: str,
                 options: dict[str, str] | None, source: str | None) -> None:
    spark = incoming.sparkSession
    stored = _read_if_exists(spark, source or path, fmt, options)
    if stored is None:
        write_overwrite(incoming, path, fmt, options)
        return
    result = merge(stored, incoming, key)
    if source is not None and source != path:
        write_overwrite(result, path, fmt, options)
        return
    staged = new_output_dir(spark, "keyed-write")
    result.write.parquet(staged)
    try:
        write_overwrite(spark.read.parquet(staged), path, fmt, options)
    except Exception as err:
        raise KeyedWriteError(path, staged) from err


def write_upsert_merge(incoming: DataFrame, path: str | None, key: str = "_id", fmt: str = "parquet",
                       options: dict[str, str] | None = None, source: str | None = None) -> None:
    """Merge ``incoming`` into the target at ``path`` by ``key``.

    ``source`` names the current store when it is not the target itself (for
    writing a new store version elsewhere); by default the target is updated
    in place.
    """
    _write_keyed(incoming, path, upsert_merge_frames, key, fmt, options, source)


def upsert_merge_into(incoming: DataFrame, path: str, staged: str, batch_id: int, key: str = "_id") -> None:
    """Merge batch ``batch_id`` into the Parquet table at ``path``, over a copy at ``staged``.

    For repeated merges: the copy is overwritten each time.  A batch that was
    stopped while it replaced the target must be merged again; what the target
    then lacks is first restored from the copy.  If replacing the target
    fails, the error names the copy.
    """
    spark = incoming.sparkSession
    _finish_replacement(spark, path, staged, batch_id, key)
    stored = _read_if_exists(spark, path, "parquet", None)
    merged = incoming if stored is None else upsert_merge_frames(stored, incoming, key)
    write_overwrite(merged, staged)
    write_overwrite(spark.range(1).select(F.lit(batch_id).alias("batch_id")), f"{staged}-complete")
    try:
        write_overwrite(spark.read.parquet(staged), path)
    except Exception as err:
        raise KeyedWriteError(path, staged) from err


def _finish_replacement(spark: SparkSession, path: str, staged: str, batch_id: int, key: str) -> None:
    """Replace the target from the copy if this batch was stopped while it did so."""
    complete = _read_if_exists(spark, f"{staged}-complete", "parquet", None)
    if complete is None or complete.where(F.col("batch_id") == batch_id).isEmpty():
        return
    merged, stored = spark.read.parquet(staged), _read_if_exists(spark, path, "parquet", None)
    if stored is None or not merged.join(stored, merged[key].eqNullSafe(stored[key]), "left_anti").isEmpty():
        write_overwrite(merged, path)


def write_upsert_replace(incoming: DataFrame, path: str | None, key: str = "_id", fmt: str = "parquet",
                         options: dict[str, str] | None = None, source: str | None = None) -> None:
    """Replace matching documents of the target at ``path`` by ``key``."""
    _write_keyed(incoming, path, upsert_replace_frames, key, fmt, options, source)


def write_profiles(df: DataFrame, path: str | None, mode: str = "overwrite", key: str = "_id",
                   fmt: str = "parquet", options: dict[str, str] | None = None,
                   source: str | None = None) -> None:
    """Write with one of :data:`WRITE_MODES`."""
    if mode == "overwrite":
        write_overwrite(df, path, fmt, options)
    elif mode == "upsert_merge":
        write_upsert_merge(df, path, key, fmt, options, source)
    elif mode == "upsert_replace":
        write_upsert_replace(df, path, key, fmt, options, source)
    else:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
