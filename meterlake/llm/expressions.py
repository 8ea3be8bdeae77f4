"""Column expressions that the text operators share."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """A text column with null read as empty and broken UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def tokenize_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """The text with A to Z, and nothing else, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    An expression that is merely named inside a lambda is computed anew for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text puts a row in this fold; a null id is in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
