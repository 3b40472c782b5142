"""Parsing of ids, page names and hosts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    when,
)

# Spark's cast alone would also accept whitespace-padded ids.
ID_PATTERN = r"\A[+-]?[0-9]+\z"
HOST_PATTERN = r"\A(?i:https?)://([^ /:?#]*)"


def parse_id(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, or return null if invalid."""
    return when(text.rlike(ID_PATTERN), text.try_cast("long"))


def parse_page_name(text: Column) -> Column:
    """Parse the name that follows an id in a tagged file, normalized to one trailing space.

    Inner spaces are preserved. Blank or null input returns an empty string, never null.
    """
    trimmed = rtrim(text)
    return when(trimmed != "", concat(trimmed, lit(" "))).otherwise("")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of an http(s) URL without its port, or null for any other text."""
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))
