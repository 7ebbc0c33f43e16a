"""Structured Streaming versions of the word statistics, with exactly-once result tables."""

from wordtally.streaming.queries import (
    current_top_k,
    postings_doc_frequency,
    recent_top_words,
    running_doc_frequency,
    running_word_counts,
    stream_doc_frequency,
    stream_late_rows_dropped,
    stream_recent_top_words,
    stream_records_upsert,
    stream_top_k,
    stream_windowed_word_count,
    stream_word_count,
    windowed_counts,
)

__all__ = [
    "current_top_k",
    "postings_doc_frequency",
    "recent_top_words",
    "running_doc_frequency",
    "running_word_counts",
    "stream_doc_frequency",
    "stream_late_rows_dropped",
    "stream_recent_top_words",
    "stream_records_upsert",
    "stream_top_k",
    "stream_windowed_word_count",
    "stream_word_count",
    "windowed_counts",
]
