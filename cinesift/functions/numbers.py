"""Numeric parsing and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# A number as a lenient numeric parser accepts it (plain decimal or exponent form).
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_number(text: Column, pattern: str = NUMBER) -> Column:
    """Trimmed text as a double, NULL when it is not a number (NaN included)."""
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Trimmed text as a long when it is a whole number (``'12'`` or ``'12.0'``)."""
    value = parse_number(text)
    return F.when(value == F.floor(value), value.cast("long"))


def display_round(c: Column, places: int) -> Column:
    """Round the shortest decimal form of a double half away from zero."""
    return F.round(c, places)
