"""Typing of source text into numbers and instants, JVM-side and non-raising.

Spark's casts accept more than a GPS feed should: hexadecimal floats, a
trailing `d`, `Infinity` and `NaN`, date-only text and seven fraction digits.
Each parser first checks the text against the grammar the feed promises and
only then casts, so odd text becomes NULL instead of a surprising value, and
the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
# Patterns end in \z, since $ also matches before a final line feed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# An ISO-8601 date-time: 'T' or a space between date and time, seconds and up
# to six fraction digits optional, then an optional offset ('Z', '+02', '+0200', '+02:00').
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
TIME_WITH_OFFSET_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?" + OFFSET_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(text: Column, value: Column, what: str) -> Column:
    """Raise on non-NULL text that did not parse, instead of returning NULL."""
    message = F.concat(F.lit(f"not {what}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def parse_decimal(c: Column | str, strict: bool = False) -> Column:
    """Text to DOUBLE; anything but a decimal number gives NULL.

    `-0.0` becomes `0.0`, so the two spellings of zero form one key in batch
    and streaming alike. With `strict=True` unreadable text raises.
    """
    text = _col(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double") + F.lit(0.0))
    return _checked(text, value, "a decimal number") if strict else value


def parse_instant(c: Column | str, strict: bool = False) -> Column:
    """ISO-8601 text to TIMESTAMP (an instant); impossible or other text gives NULL.

    Text without an offset is read as UTC whatever the session zone is.
    With `strict=True` unreadable text raises.
    """
    text = _col(c)
    # Spark's cast needs seconds before an offset: '12:30Z' becomes '12:30:00Z'.
    with_seconds = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?![:0-9])", "$1:00")
    zoned = F.when(text.rlike(TIME_WITH_OFFSET_PATTERN), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    value = F.when(text.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))
    return _checked(text, value, "an ISO-8601 date-time") if strict else value
