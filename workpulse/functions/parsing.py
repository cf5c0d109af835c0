"""Strict text-to-number parsing and text trimming as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# DEL (U+007F): Spark's string-to-integer cast also strips it around the
# digits, which the parsing rule does not allow.
_DEL = "\u007f"


def strict_int(text: Column | str) -> Column:
    """Parse whole-number text into INT, or NULL when it is anything else.

    Surrounding ASCII control characters and spaces are ignored; the rest must
    be an optional sign followed by ASCII digits whose value fits 32 bits.
    ``34.0``, ``1e4``, ``12,500``, ``18%``, ``abc``, the empty string and values
    beyond 32 bits all give NULL; ``007`` gives 7.  Never raises, whatever ANSI
    mode says.
    """
    col = F.col(text) if isinstance(text, str) else text
    # Spark's cast strips code points up to U+0020 and DEL around the text and
    # accepts exactly an optional sign and ASCII digits within 32 bits; ruling
    # out DEL leaves precisely this rule, with no regular expression per value.
    return F.when(~col.contains(_DEL), col.try_cast("int"))


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(col.cast("string"))
