"""Parse Python-style list literals (``[{'name': 'Drama'}, ...]``) on the JVM.

The catalog side feeds print nested records as Python literals: single or
double quoted strings, ``\\xNN`` escapes and bare ``None``/``True``/``False``.
``from_json`` already accepts single quotes and ``\\'``; the rewrite below turns
the rest into JSON with quote-aware regular expressions, so the parse stays a
vectorised column expression.  A literal parses in full or not at all: any
leftover syntax makes ``from_json`` return NULL, which callers turn into an
empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to the next bare word, skipping whole quoted strings.  The \G
# anchor chains the matches, so each replacement only sees text outside quotes.
_OUTSIDE_QUOTES = (r"""\G((?:[^'"NTF]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|"""
                   r"""N(?!one\b)|T(?!rue\b)|F(?!alse\b))*+)""")

_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
# One list and nothing else, once quoted strings are taken out; it may hold lists itself.
_ONE_LIST = r"^\s*\[(?:[^\[\]]++|\[[^\[\]]*+\])*+\]\s*$"

_RECORD_SCHEMA = "array<struct<name:string,character:string,job:string>>"


def literal_to_json(text: Column) -> Column:
    """Rewrite a Python list literal as JSON text (strings keep their quotes)."""
    c = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    for word, json_word in (("None", "null"), ("True", "true"), ("False", "false")):
        c = F.regexp_replace(c, _OUTSIDE_QUOTES + word + r"\b", "$1" + json_word)
    return c


def is_one_list(text: Column) -> Column:
    """True when the text is a list from its first bracket to its last, with nothing around it."""
    return F.regexp_replace(text, _QUOTED, "").rlike(_ONE_LIST)


def parse_records(text: Column) -> Column:
    """Array of (name, character, job) records, NULL when the literal is bad."""
    return F.when(is_one_list(text), F.from_json(literal_to_json(text), _RECORD_SCHEMA))


def parse_string_list(text: Column) -> Column:
    """A literal list of strings (``['a', 'b']``), NULL when bad."""
    return F.from_json(literal_to_json(text), "array<string>")


def field_values(records: Column, field: str) -> Column:
    """The ``field`` values of the records, in order, skipping records without it."""
    values = F.transform(F.coalesce(records, F.array()), lambda r: r[field])
    return F.filter(values, lambda v: v.isNotNull())


def names_of(text: Column, field: str = "name", limit: int | None = None) -> Column:
    """Ordered ``field`` values of a record literal; bad or null text gives []."""
    values = field_values(parse_records(text), field)
    if limit is not None:
        values = F.slice(values, 1, limit)
    return F.coalesce(values, F.array().cast("array<string>"))
