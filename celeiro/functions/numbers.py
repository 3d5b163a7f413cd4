"""Parse integers and decimal-comma numbers from string columns.

Every parser returns null for invalid input, regardless of the session's ANSI mode. Spark's casts
alone are too lenient: they also accept tabs, non-ASCII digits and ``NaN``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,10)"

# Placeholders used in official statistics for: zero, not applicable, unavailable, suppressed.
MISSING_VALUE_MARKERS = ("-", "..", "...", "X")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_MANTISSA_PATTERN = r"\A *+[+-]?(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
# Zeros that Spark's cast would reject (0e99) or take minutes to round (1e-999999999).
_EXTREME_ZERO_PATTERN = (
    rf"(?=\A[^1-9]*[eE]|\A.*[eE]-0*+[0-9]{{5}}){_MANTISSA_PATTERN}[eE][+-]?[0-9]++ *+\z"
)


def to_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, allowing an optional sign and surrounding spaces."""
    text = _to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_long(text: Column | str) -> Column:
    """Parse a 64-bit integer, using the same format as ``to_int``."""
    text = _to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column | str) -> Column:
    """Parse a decimal with a comma or point separator, rounding half away from zero to scale 10.

    Thousands separators are not supported: ``1.234`` parses as 1.234 and ``1.234,5`` is invalid.
    """
    text = _to_column(text)
    value = F.replace(text, F.lit(","), F.lit(".")).try_cast(DECIMAL_TYPE)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), value),
        F.when(text.rlike(_EXTREME_ZERO_PATTERN), 0),
    )


def to_double(text: Column | str) -> Column:
    """Parse a number as a double. Decimal commas are not accepted."""
    text = _to_column(text)
    return F.when(
        ~text.contains(",") & to_number(text).isNotNull(), text.try_cast("double")
    )


def is_simple_number(text: Column, fraction: bool) -> Column:
    """Check for 1 to 9 digits, plus optional decimals if ``fraction``. Such values always parse."""
    return text.rlike(
        r"\A[0-9]{1,9}(?:[.,][0-9]+)?\z" if fraction else r"\A[0-9]{1,9}\z"
    )


def blank_to_null(text: Column | str) -> Column:
    """Convert a single space to null. Some survey measures use it for missing values."""
    return F.nullif(_to_column(text), F.lit(" "))


def marker_of(text: Column | str) -> Column:
    """Return the value if it exactly matches one of ``MISSING_VALUE_MARKERS``, else null."""
    text = _to_column(text)
    return F.when(text.isin(*MISSING_VALUE_MARKERS), text)


def replace_markers(
    text: Column | str, replacement: Decimal | int | None = 0
) -> Column:
    """Replace values that exactly match a missing-value marker with ``replacement`` as a string."""
    text = _to_column(text)
    replacement_text = None if replacement is None else str(replacement)
    return F.when(text.isin(*MISSING_VALUE_MARKERS), replacement_text).otherwise(text)


def subtract_decimals(left: Column | str, right: Column | str) -> Column:
    """Compute ``left - right``, preserving scale 10.

    Spark rounds the difference of two maximum-precision decimals to scale 9 to allow for a carry.
    Reducing the precision by one digit avoids this for all values below 1e27.
    """
    left, right = _to_column(left), _to_column(right)
    exact = left.try_cast("decimal(37,10)") - right.try_cast("decimal(37,10)")
    return F.coalesce(exact, (left - right).try_cast(DECIMAL_TYPE))


def multiply_decimal(value: Column | str, factor: int) -> Column:
    """Compute ``value * factor``, preserving scale 10. See ``subtract_decimals`` for the reason."""
    value = _to_column(value)
    exact = value.try_cast("decimal(27,10)") * factor
    return F.coalesce(exact, (value * factor).try_cast(DECIMAL_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Decimal division would keep only six decimal places.
    """
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
