"""String helpers. Only U+0020 counts as a space; tabs and non-breaking spaces are treated as content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, trim, upper


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or all spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def normalise_code(code: Column | str) -> Column:
    """Remove spaces from an employee code and uppercase it, so that manually entered variants compare equal."""
    return upper(replace(code, lit(" "), lit("")))
