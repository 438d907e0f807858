"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

# Every code point with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680] + [
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip_whitespace(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))
