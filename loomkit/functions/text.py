"""Column expressions over text: character codes, field splitting, documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_point_sum(c: Column) -> Column:
    """Sum of the Unicode code points of a string (``'H1'`` gives 121).

    The string is encoded as UTF-32 (big-endian, no byte-order mark), so each
    code point is exactly four bytes: eight hex digits, read back as one
    number.  No character is split or merged.
    """
    chunks = F.regexp_extract_all(F.hex(F.encode(c, "utf-32")), F.lit("[0-9A-F]{8}"), 0)
    codes = F.transform(chunks, lambda h: F.conv(h, 16, 10).cast("int"))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.aggregate(codes, F.lit(0), lambda acc, x: acc + x)
    )


def split_fields(c: Column, separator: str = ",") -> Column:
    """Split at every occurrence of a literal one-character separator, keeping empty fields."""
    return F.split(c, "\\" + separator if separator in ".[](){}*+?^$|\\" else separator, -1)


def trim_chars(c: Column, chars: str) -> Column:
    """``c`` without any of ``chars`` at either end."""
    return F.btrim(c, F.lit(chars))


def join_integers(*cols: Column) -> Column:
    """Integers written in base 10 and joined by one space, e.g. ``'121 15 175'``.

    Inputs are cast to bigint first, so a double never adds a decimal point.
    """
    return F.concat_ws(" ", *[c.cast("bigint").cast("string") for c in cols])


def folder_after(path: Column, prefix: str) -> Column:
    """The folder name that follows ``prefix`` in a file path, or NULL."""
    found = F.regexp_extract(path, f"(?:^|/){prefix}([^/]+)/", 1)
    return F.when(found != "", found)
