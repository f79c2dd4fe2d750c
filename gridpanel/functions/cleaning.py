"""Cleaning and parsing of string key columns."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    instr,
    length,
    lit,
    octet_length,
    trim,
    upper,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    character
    for character in map(chr, range(0x10000))
    if unicodedata.category(character) == "Zs"
)


def clean_text(column: str) -> Column:
    """Strip space separators from both ends; blank text becomes empty, not null."""
    # Fast path: plain spaces are the only separators in ASCII text, and trimming them is
    # several times faster than trimming by a character set.
    is_ascii = length(column) == octet_length(column)
    return when(is_ascii, trim(column)).otherwise(btrim(column, lit(SPACE_SEPARATORS)))


def clean_code(column: str) -> Column:
    """Trim and uppercase a country code."""
    return upper(clean_text(column))


def parse_day(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input.

    A cast alone would also accept ``2019-03``, ``2019-3-1`` and a trailing time. Nearly all
    dates are the first of a month, so these take a fast path that skips the regex.
    """
    text = col(column)
    first_of_month = (
        text.endswith("-01") & (octet_length(text) == 10) & (instr(text, "-") == 5)
    )
    well_formed = first_of_month | text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(well_formed & (text >= "0001"), text.try_cast("date"))
