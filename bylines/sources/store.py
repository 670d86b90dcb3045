"""The profile store and caller-supplied score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read any table (profile store, score table) from a Spark data source."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Caller-supplied scores as ``author string, score double``."""
    df = read_table(spark, path, fmt, options)
    return df.select(F.col("author").cast("string"), F.col("score").cast("double"))
