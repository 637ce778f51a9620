"""Text clean-up expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind: tabs, line ends and Unicode separators such as the no-break space.
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind. Trimming looks at the ends only, where a regular
    expression would search the whole text."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(_SPACES))


def norm(c: Column | str) -> Column:
    """Stripped and lower-cased text; a blank result is NULL."""
    return F.nullif(F.lower(strip_space(c)), F.lit(""))


def loose_missing(c: Column | str, sentinel: str = "unknown") -> Column:
    """True for text that is blank or the sentinel in any case or padding."""
    t = F.lower(strip_space(c))
    return (t == F.lit("")) | (t == F.lit(sentinel))


def missing_or_sentinel(c: Column | str, sentinel: str = "unknown") -> Column:
    """True when the value is NULL or exactly the sentinel."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(sentinel))
