"""Column expressions shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(column: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def sanitize_utf8(column: str | Column) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which avoids most copying."""
    return regexp_replace(text, rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))", " ")


def split_words(text: Column) -> Column:
    """Split text on whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")
