"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark allows both by default, although neither is valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_well_formed(document: Column) -> Column:
    """Check that the string is exactly one JSON value of any type. Never returns null.

    Spark's parser stops after the first value and ignores trailing text. To detect it, the document
    is wrapped in an array with its own hash as a sentinel, which must parse as the only other
    element.
    """
    sentinel = F.xxhash64(document).cast("string")
    wrapped = F.concat(F.lit("["), document, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def parse_json_array(document: Column, element_type: str) -> Column:
    """Parse a JSON array of ``element_type`` values, returning null for any other input.

    By default, Spark parses a single object, such as an error response, as a one-element array.
    """
    is_array = document.rlike(r"\A[ \t\r\n]*+\[")
    return F.from_json(
        F.when(is_array, document), f"array<{element_type}>", _STRICT_JSON_OPTIONS
    )


def has_no_nulls(array: Column) -> Column:
    """Check that the array and all its elements are non-null. Never returns null."""
    return F.forall(array, lambda element: element.isNotNull()).eqNullSafe(True)


def first_json_value(json_object: Column) -> Column:
    """Return the first value of a parsed JSON object regardless of key, or null if it is empty."""
    return F.get(F.map_values(json_object), 0)
