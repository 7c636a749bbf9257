"""Word tokens of a text line.

Only the space character U+0020 separates words. Trailing spaces are removed
first, then the line is split on each single space, so leading or doubled
spaces give empty tokens. An empty line gives one empty token and a line of
only spaces gives none. Tabs, carriage returns and no-break spaces stay inside
tokens, and tokens keep their exact code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_tokens(line: Column | str) -> Column:
    """The tokens of a line as an array (see the module notes for the rules)."""
    value = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(value)
    return (F.when(value == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))
