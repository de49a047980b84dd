"""Shared text expressions: white space, words and null texts.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, or an empty string for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without(text: Column, chars: str) -> Column:
    """The text with every character of ``chars`` deleted."""
    for ch in chars:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text


def without_white(text: Column) -> Column:
    """The text with every white-space character deleted."""
    return without(text, WHITE)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array when it has none.

    Splitting at one plain character is far cheaper than at a pattern.
    """
    for ch in WHITE[1:]:
        text = F.replace(text, F.lit(ch), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Expressions inside a lambda run once per element; binding an array to a
    lambda variable first keeps it from being rebuilt for every element.
    """
    return F.transform(F.array(value), body)[0]
