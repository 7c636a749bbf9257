"""Words of a text, read in pieces so that a very long text never becomes one huge list.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Working on UTF-8 bytes keeps that definition exact, and ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20


def word_lists(text: str | None, lower: bool = True, drop: bytes = b"", piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, as lists of about ``piece`` bytes each; nothing for null.

    The ASCII characters in ``drop`` are left out of the words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    start = 0
    while start < len(data):
        gap = SPACE.search(data, start + piece)
        end = gap.start() if gap else len(data)
        part = data[start:end].translate(None, drop)
        yield (part.lower() if lower else part).split()
        start = end
