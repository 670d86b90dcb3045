"""Intermediate tables of the document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bylines.session import new_output_dir

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again.

    Cuts the lineage as a checkpoint does, but compressed and by column.  The
    shuffle files of the step are removed as soon as its table stands.
    """
    path = new_output_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, None)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_REMOVE_SHUFFLES)
        else:
            conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
