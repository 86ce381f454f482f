"""Text helpers: Unicode-aware trimming, match keys and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either edge (Java's \s is ASCII-only without (?U)).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def match_key(c: Column) -> Column:
    """Lower case (Unicode-aware) with the edge white space removed."""
    return strip(F.lower(c))


def collapse_spaces(c: Column) -> Column:
    """Trim and turn each run of white space into one space."""
    return strip(F.regexp_replace(c, r"(?U)\s+", " "))


def is_blank(c: Column) -> Column:
    return c.isNull() | (strip(c) == F.lit(""))


def tokens(c: Column) -> Column:
    """Lower-cased word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def first_sentence(overview: Column, min_chars: int = 5) -> Column:
    """The trimmed text before the first '.', plus '.'; a placeholder when short."""
    head = strip(F.substring_index(overview, ".", 1))
    return (F.when(overview.isNull() | (F.length(overview) <= min_chars), F.lit("No description."))
            .otherwise(F.concat(head, F.lit("."))))
