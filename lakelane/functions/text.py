"""Tokens of text fields, as built-in regular-expression functions.

A token is a run of letters, marks, digits and underscores, optionally joined
by an apostrophe (straight or curly) or a period to the next run, after
lower-casing. There is no stemming and no stop-word list, so matching is
case-blind but accent-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, marks, digits and underscore, joined by ' or ’ or . inside a word.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*"


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in order; an empty list for text without tokens, NULL for NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column) -> Column:
    """The distinct tokens of ``text``, sorted, so equal queries compare equal."""
    return F.array_sort(F.array_distinct(tokens(text)))
