"""Sources and sinks: article tables, the profile store, caller scores, and
the three ways of writing profiles into a target."""

from bylines.sources.articles import (
    ARTICLE_SCHEMA,
    ARTICLE_SOURCE_SCHEMA,
    REQUIRED_COLUMNS,
    article_schema_report,
    check_article_schema,
    normalize_articles,
    read_article_collection,
    read_article_source,
    read_articles,
    require_article_schema,
    require_non_empty,
)

__all__ = [
    "ARTICLE_SCHEMA",
    "ARTICLE_SOURCE_SCHEMA",
    "REQUIRED_COLUMNS",
    "article_schema_report",
    "check_article_schema",
    "normalize_articles",
    "read_article_collection",
    "read_article_source",
    "read_articles",
    "require_article_schema",
    "require_non_empty",
]
