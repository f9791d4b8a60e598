"""Column expressions that read numbers out of text fields.

All of them run inside the JVM (regular expressions and casts), so they stay
in whole-stage code generation.  A field that does not have the expected shape
gives NULL rather than an error, which lets readers split valid lines from
malformed ones in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, since $ also matches before a final line break.
# An integer: optional sign, then ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number without exponent: 24, 24.0, -1, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A floating-point number: digits with an optional fraction and exponent.
# nan, inf, '?' and the empty string do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space at either end of a string (space, tab, newline, CR, FF, VT).
EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """``c`` without white space at either end."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def parse_int(c: Column) -> Column:
    """A 32-bit integer from text of the form ``[+-]digits``; NULL otherwise.

    Text that has the right shape but does not fit 32 bits is also NULL.
    """
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_number(c: Column) -> Column:
    """A double from a plain decimal or scientific number; NULL otherwise."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_decimal(c: Column) -> Column:
    """A double from a decimal number written as text, trimmed of white space.

    ``24``, ``24.0`` and `` 24`` all give 24.0; words, empty text and NULL give NULL.
    """
    trimmed = strip_whitespace(c)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
