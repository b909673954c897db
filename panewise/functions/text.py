"""Word tokenization, line splitting and UTF-8 decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.functions.columns import ColumnOrName, as_column

# Default word pattern: one or more ASCII letters or apostrophes.
ASCII_WORD = "[a-zA-Z']+"

_LINE_END = r"(?:\r\n|\n|\r)"


def extract_words(text: ColumnOrName, pattern: str = ASCII_WORD) -> Column:
    """Extract words in order, preserving case. ``pattern`` is a regex matching a single word."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lines(text: ColumnOrName) -> Column:
    """Split text into lines without terminators (CRLF, LF or CR). Return null for empty text."""
    body = F.regexp_replace(text, _LINE_END + r"\z", "")
    return F.when(as_column(text) != "", F.split(body, _LINE_END))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def is_invalid_utf8(data: ColumnOrName) -> Column:
    """Check whether bytes contain invalid UTF-8. Return false for null input."""
    return F.is_valid_utf8(as_column(data).cast("string")).eqNullSafe(False)
