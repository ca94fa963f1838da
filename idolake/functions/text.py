"""Name keys: the normalised form used to join artists to group names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a key: Unicode white space plus the
# separator controls U+001C..U+001F (the set Python's str.strip() removes).
_SPACE = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
          r"\u2028\u2029\u202F\u205F\u3000")
OUTER_SPACE_PATTERN = rf"^[{_SPACE}]+|[{_SPACE}]+\z"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col, OUTER_SPACE_PATTERN, "")


def normalise_key(col: Column) -> Column:
    """Lower-case by the Unicode default mapping, then strip outer white space.

    Inner spaces, accents and other characters stay; NULL stays NULL and an
    all-space value becomes ''.  Idempotent.
    """
    return strip_space(F.lower(col))
