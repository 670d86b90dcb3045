"""Streaming jobs: the profile metrics kept current as articles arrive."""

from bylines.streaming.queries import (
    articles_per_author_stream,
    author_profiles_stream,
    author_profiles_stream_into_store,
    last_n_texts_stream,
    trust_score_stream,
    weekly_author_counts_watermark,
)
from bylines.streaming.sinks import keyed_table_writer, read_current
from bylines.streaming.sources import article_stream

__all__ = [
    "article_stream",
    "articles_per_author_stream",
    "author_profiles_stream",
    "author_profiles_stream_into_store",
    "keyed_table_writer",
    "last_n_texts_stream",
    "read_current",
    "trust_score_stream",
    "weekly_author_counts_watermark",
]
