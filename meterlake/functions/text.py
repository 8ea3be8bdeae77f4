"""Free-text matching helpers. Case-insensitive matching applies only to ASCII letters."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    collapsed = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.translate(collapsed, ascii_uppercase, ascii_lowercase)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the regular expression matches anywhere in the text; false for null text."""
    return F.coalesce(F.rlike(text, F.lit(f"(?i){pattern}")), F.lit(False))


def contains_term(text: Column | str, term: str) -> Column:
    """Return whether the text contains the literal term; false for null text."""
    return matches(text, re.escape(term))


def distinct_words(text: Column | str, word_pattern: str) -> Column:
    """Return the sorted, lowercased, distinct matches of a pattern; empty for null text."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word_pattern), 0)
    return F.sort_array(
        F.array_distinct(F.transform(words, lambda word: F.lower(word)))
    )
