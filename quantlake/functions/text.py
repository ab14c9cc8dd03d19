"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_symbol(c: Column) -> Column:
    """Ticker as stored canonically: outer white space removed, upper case."""
    return F.upper(strip_ws(c))


def json_object(c: Column) -> Column:
    """A text that is exactly one JSON object as a map to the text of its values, or else NULL.

    Read as the only element of an array, so that text after the object counts as an error.
    """
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))
