"""Removal of lines that many documents share, with DataFrame functions only.

Line keys are counted in sorted runs that are kept in levels.  A new batch is
first anti-joined with the keys already known to be common, which need no more
counting, and what is left becomes a run of its own.  When a level is full its
runs are merged into one run of the next level, so the number of runs stays
logarithmic in the number of batches.  Lines whose key is in enough documents
are then taken out of every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.session import new_output_dir

#: A line in at least this many documents is boilerplate.
LEAST_DOCUMENTS = 10
#: Shorter keys are never common: empty lines structure a text.
LEAST_KEY_LENGTH = 1

#: Batches of one corpus, and runs that a level holds before they are merged.
BATCHES = 4
RUNS_PER_LEVEL = 2

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_KEY = ["key_high", "key_low"]


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space around it and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _key_hashes(line: Column) -> Column:
    """128 bits of hash, or null for keys that are too short."""
    key = line_key(line)
    # The constant comes first: each value is hashed with the hash of those before it as seed.
    return F.when(F.length(key) >= LEAST_KEY_LENGTH, F.struct(
        F.xxhash64(key).alias("key_high"), F.xxhash64(F.lit(1), key).alias("key_low")))


class LineRuns:
    """Counts of line keys over the batches seen so far, as runs in shared storage."""

    def __init__(self, spark: SparkSession, least: int = LEAST_DOCUMENTS,
                 runs_per_level: int = RUNS_PER_LEVEL):
        self._spark, self._least, self._full = spark, least, runs_per_level
        self._levels: list[list[DataFrame]] = [[]]
        self._common: list[DataFrame] = []

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(self._spark, name)
        rows.sortWithinPartitions(*_KEY).write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def add(self, counts: DataFrame) -> None:
        """Take in a batch: ``key_high, key_low, documents``, each key once."""
        for known in self._common:
            counts = counts.join(known, _KEY, "left_anti")
        self._levels[0].append(self._write(counts, "line-run"))
        level = 0
        while len(self._levels[level]) >= self._full:
            merged = self._write(self._merge(self._levels[level]), "line-run")
            self._levels[level] = []
            if level + 1 == len(self._levels):
                self._levels.append([])
            self._common.append(self._write(
                merged.where(F.col("documents") >= self._least).select(*_KEY), "common-lines"))
            self._levels[level + 1].append(merged.where(F.col("documents") < self._least))
            level += 1

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy(*_KEY).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """The keys found in enough documents over all batches."""
        runs = [run for level in self._levels for run in level]
        found = self._merge(runs).where(F.col("documents") >= self._least).select(*_KEY)
        for known in self._common:
            found = found.unionByName(known)
        return found.distinct()


def drop_common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, batches: int = BATCHES,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``least`` documents share.

    The text column holds the other lines, joined as before; ``n_lines`` and
    ``n_dropped`` are added (and replace columns of those names).  A text left
    without lines is empty.  Rows that agree in id and text count as one
    document; rows without an id are told apart by their text.
    """
    spark = docs.sparkSession
    key = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text")]
    lines = (docs.select(*key, F.posexplode(F.transform(split_lines(F.col(text)), _key_hashes))
                         .alias("_at", "_key"))
             .where("_key IS NOT NULL").select("_id", "_text", "_at", "_key.*"))
    path = new_output_dir(spark, "lines")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)

    runs = LineRuns(spark, least)
    batch = F.pmod(F.xxhash64("_id", "_text"), F.lit(batches))
    for number in range(batches):
        once = lines.where(batch == number).select(*_KEY, "_id", "_text").distinct()
        runs.add(once.groupBy(*_KEY).agg(F.count("*").alias("documents")))

    dropped = (lines.join(runs.common(), _KEY).groupBy("_id", "_text")
               .agg(F.collect_set("_at").alias("_dropped")))
    # Helper columns start with more underscores than any column of the documents.
    mark = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in docs.columns))
    own_id, own_text, its_id, its_text, gone, lines_of = helpers = [
        mark + name for name in ("own_id", "own_text", "id", "text", "dropped", "lines")]
    joined = docs.withColumns({own_id: F.col(doc_id), own_text: F.xxhash64(text)}).join(
        dropped.toDF(its_id, its_text, gone),
        F.col(own_id).eqNullSafe(F.col(its_id)) & (F.col(own_text) == F.col(its_text)), "left")
    # The lines are a column of their own, so that a text is split once and not once a line.
    split = joined.withColumn(lines_of, split_lines(F.col(text)))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), gone)
    kept = F.when(F.col(gone).isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(left, lambda at: F.get(lines_of, at)), "\n"))
    return (split.withColumns({
        "n_lines": F.size(lines_of).cast("long"),
        "n_dropped": F.coalesce(F.array_size(gone), F.lit(0)).cast("long"), text: kept})
        .drop(*helpers))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what stays of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
