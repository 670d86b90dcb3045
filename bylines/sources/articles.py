"""Reading article documents.

An article table may come from any Spark data source (Parquet, ORC, JSON, a
document store through its connector).  Reading it has three steps:

1. check the schema: every required column must be present with a usable
   type, otherwise :class:`~bylines.errors.ArticleSchemaError` names all the
   bad columns before any job runs;
2. read only the required columns with a declared schema, so nothing is
   inferred by scanning data and the scan reads nothing else;
3. normalise to the canonical article schema below.  Times become UTC
   wall-clock ``timestamp_ntz`` values whatever the session time zone, and the
   sentiment column may be spelled ``sentimens`` (preferred) or ``sentiments``.

Canonical article schema::

    article_id bigint or string, authors array<string>, text string,
    published_time timestamp_ntz, crawl_time timestamp_ntz, news_site string,
    links array<string>, department array<string>, sentiment double
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bylines.errors import ArticleSchemaError, EmptySourceError
from bylines.functions.time import utc_wall_clock_sql


def _is_string(t: T.DataType) -> bool:
    return isinstance(t, T.StringType)


def _is_string_array(t: T.DataType) -> bool:
    return isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StringType)


def _is_time(t: T.DataType) -> bool:
    return isinstance(t, (T.TimestampType, T.TimestampNTZType))


def _is_id(t: T.DataType) -> bool:
    return isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType))


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


@dataclass(frozen=True)
class RequiredColumn:
    """One column the profile jobs need."""

    name: str
    candidates: tuple[str, ...]
    accepts: Callable[[T.DataType], bool]
    expected: str


#: Required columns in canonical order.  A document store's own ``_id`` serves as
#: article id, which orders articles as a number or, as text, by code points.  The sentiment column is accepted under
#: both spellings found in article stores; ``sentimens`` wins when both exist.
REQUIRED_COLUMNS: tuple[RequiredColumn, ...] = (
    RequiredColumn("article_id", ("article_id", "_id"), _is_id, "an integral number or a string"),
    RequiredColumn("authors", ("authors",), _is_string_array, "array<string>"),
    RequiredColumn("text", ("text",), _is_string, "string"),
    RequiredColumn("published_time", ("published_time",), _is_time, "timestamp or timestamp_ntz"),
    RequiredColumn("crawl_time", ("crawl_time",), _is_time, "timestamp or timestamp_ntz"),
    RequiredColumn("news_site", ("news_site",), _is_string, "string"),
    RequiredColumn("links", ("links",), _is_string_array, "array<string>"),
    RequiredColumn("department", ("department",), _is_string_array, "array<string>"),
    RequiredColumn("sentiment", ("sentimens", "sentiments"), _is_numeric, "a number"),
)

#: Declared schema for sources that cannot describe themselves (JSON, document
#: stores): the columns as the article store writes them.
ARTICLE_SOURCE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("published_time", T.TimestampType()),
    T.StructField("crawl_time", T.TimestampType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("department", T.ArrayType(T.StringType())),
    T.StructField("sentimens", T.DoubleType()),
])

#: The same for a collection with text ids and the documented field names.
ARTICLE_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), *ARTICLE_SOURCE_SCHEMA.fields[1:-1],
    T.StructField("sentiments", T.DoubleType()),
])

#: The canonical schema that :func:`normalize_articles` produces (from text ids,
#: ``article_id`` is a string).
ARTICLE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("published_time", T.TimestampNTZType()),
    T.StructField("crawl_time", T.TimestampNTZType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("department", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.DoubleType()),
])

#: Formats whose tables have a schema of their own.  In others a field can be
#: missing from every document without the declared schema telling.
SELF_DESCRIBING = {"parquet", "orc", "delta", "iceberg"}


@dataclass(frozen=True)
class ColumnCheck:
    """Outcome of checking one required column."""

    column: str
    found: str | None
    ok: bool
    problem: str | None


def check_article_schema(schema: T.StructType) -> list[ColumnCheck]:
    """Check ``schema`` against :data:`REQUIRED_COLUMNS`; names match exactly."""
    fields = {f.name: f for f in schema.fields}
    checks = []
    for req in REQUIRED_COLUMNS:
        found = next((name for name in req.candidates if name in fields), None)
        if found is None:
            checks.append(ColumnCheck(req.name, None, False, "missing"))
        elif not req.accepts(fields[found].dataType):
            actual = fields[found].dataType.simpleString()
            checks.append(ColumnCheck(req.name, found, False,
                                      f"{found} is {actual}, expected {req.expected}"))
        else:
            checks.append(ColumnCheck(req.name, found, True, None))
    return checks


def require_article_schema(schema: T.StructType) -> list[ColumnCheck]:
    """Like :func:`check_article_schema`, but raise naming every bad column."""
    checks = check_article_schema(schema)
    problems = {c.column: c.problem for c in checks if not c.ok}
    if problems:
        raise ArticleSchemaError(problems)
    return checks


def article_schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per required column: ``column``, ``found`` and ``ok``."""
    rows = [(c.column, c.found, c.ok) for c in check_article_schema(schema)]
    return spark.createDataFrame(rows, "column string, found string, ok boolean")


def normalize_articles(df: DataFrame) -> DataFrame:
    """Project any article table onto the canonical article schema.

    Raises :class:`ArticleSchemaError` if a required column is unusable.
    Extra columns are dropped.
    """
    checks = {c.column: c for c in require_article_schema(df.schema)}
    types = {f.name: f.dataType for f in df.schema.fields}

    def src(name: str) -> str:
        return f"`{checks[name].found}`"

    def utc(name: str) -> str:
        return utc_wall_clock_sql(src(name), types[checks[name].found])

    return df.selectExpr(
        (src("article_id") if isinstance(types[checks["article_id"].found], T.StringType)
         else f"CAST({src('article_id')} AS BIGINT)") + " AS article_id",
        f"{src('authors')} AS authors",
        f"{src('text')} AS text",
        f"{utc('published_time')} AS published_time",
        f"{utc('crawl_time')} AS crawl_time",
        f"{src('news_site')} AS news_site",
        f"{src('links')} AS links",
        f"{src('department')} AS department",
        f"CAST({src('sentiment')} AS DOUBLE) AS sentiment",
    )


def read_article_source(spark: SparkSession, path: str | None, fmt: str = "parquet",
                        schema: T.StructType | str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Read the required article columns with a declared schema, unnormalised.

    ``schema`` (a ``StructType`` or DDL string) declares the stored columns;
    without it, self-describing formats take it from the file metadata (no
    data is scanned, but the files are listed once more) and other formats
    use :data:`ARTICLE_SOURCE_SCHEMA`.  The schema is checked first.  ``path``
    is ``None`` for a source that ``options`` address.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if isinstance(schema, str):
        schema = _ddl_schema(spark, schema)
    if schema is None:
        schema = reader.load(path).schema if fmt in SELF_DESCRIBING else ARTICLE_SOURCE_SCHEMA
    checks = require_article_schema(schema)
    by_name = {f.name: f for f in schema.fields}
    declared = T.StructType([by_name[c.found] for c in checks])
    return reader.schema(declared).load(path)


def _ddl_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """A ``StructType`` from a DDL string such as ``"article_id bigint, ..."``."""
    return spark.createDataFrame([], ddl).schema


def read_articles(spark: SparkSession, path: str | None, fmt: str = "parquet",
                  schema: T.StructType | str | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read an article table and normalise it (see the module docstring)."""
    return normalize_articles(read_article_source(spark, path, fmt, schema, options))


def read_article_collection(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                            options: dict[str, str] | None = None) -> DataFrame:
    """Read several article tables as one collection (no de-duplication).

    Each table is checked and normalised on its own, so tables may differ in
    sentiment spelling, time type and extra columns.
    """
    frames = [read_articles(spark, p, fmt, options=options) for p in paths]
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def require_non_empty(df: DataFrame, what: str = "article source") -> DataFrame:
    """Raise :class:`EmptySourceError` if ``df`` has no rows; return ``df``.

    Runs one small job that stops at the first row found.
    """
    if df.isEmpty():
        raise EmptySourceError(f"the {what} is empty")
    return df
