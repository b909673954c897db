"""Text file ingestion and word count jobs."""

from panewise.plans.text.inbox import text_file_stream
from panewise.plans.text.words import word_frequencies, word_stats_by_source, word_total

__all__ = [
    "text_file_stream",
    "word_frequencies",
    "word_stats_by_source",
    "word_total",
]
