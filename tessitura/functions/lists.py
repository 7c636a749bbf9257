"""Column expressions for list values written as text, such as ``["rock", "pop"]``.

A list cell is cleaned by deleting every backslash, double quote and square
bracket (so nested lists flatten), then split on comma plus space. Numeric
items are read with ``try_cast``: surrounding white space is ignored, ``nan``
in any case becomes NaN and anything else that is not a decimal number becomes
null, number literals of programming languages (``1d``, ``0x1p3``) included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters deleted from a list cell before it is split.
MARKUP_CHARS = '\\"[]'
# Letters that a cast would accept in a number literal, but that no decimal number or nan has.
LITERAL_LETTERS = "dDfFxXpP"
# Separator between list items.
ITEM_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c: Column | str) -> Column:
    """Delete backslashes, double quotes and square brackets; single quotes stay."""
    return F.translate(_col(c), MARKUP_CHARS, "")


def parse_list(c: Column | str, element_type: T.DataType | str = "double") -> Column:
    """Parse a list cell into a typed array.

    ``[]`` gives an array holding one null (one empty item), and a list written
    without the space after each comma gives a single item that does not parse.
    A null cell stays null.
    """
    if isinstance(element_type, str):
        element_type = T._parse_datatype_string(element_type)
    if isinstance(element_type, T.StringType):
        return F.split(strip_markup(c), ITEM_SEPARATOR)
    numbers = F.translate(_col(c), LITERAL_LETTERS + MARKUP_CHARS, "?" * len(LITERAL_LETTERS))
    return F.split(numbers, ITEM_SEPARATOR).try_cast(T.ArrayType(element_type))


def parse_double_lists(df: DataFrame, columns) -> DataFrame:
    """Parse several list columns to ``array<double>`` in place, in one projection."""
    return df.withColumns({name: parse_list(name, "double") for name in columns})


def first_terms(c: Column | str, count: int) -> Column:
    """The text before the ``count``-th separator, as one string.

    ``count`` = 0 gives the empty string and a negative count takes items from
    the end, as ``substring_index`` does.
    """
    return F.substring_index(strip_markup(c), ITEM_SEPARATOR, count)


def first_term(c: Column | str) -> Column:
    """The first item of a list cell, case and spaces kept; ``[]`` gives ''."""
    return first_terms(c, 1)


def term_list(c: Column | str) -> Column:
    """Split a list cell into its items as strings."""
    return parse_list(c, T.StringType())
