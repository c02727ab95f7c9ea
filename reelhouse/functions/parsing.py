"""Lenient typing of raw text columns.

Raw exports hold every value as text. Loading turns ids into integers, star ratings into
floats and epoch seconds into UTC timestamps. A value that does not follow the rule
becomes NULL and its row is kept: typing never fails a load and never drops a row.

All rules are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text after trimming spaces: optional sign, digits with an optional fraction,
# or a point followed by digits.
INTEGER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Decimal text for ratings: the integer form plus an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(_col(c))


def integer_part(c: Column | str, type_name: str = "int") -> Column:
    """Integer rule: the integer part, truncated toward zero, of decimal text.

    ``' 42 '`` and ``'42.9'`` give 42, ``'-4.9'`` gives -4 and ``'.5'`` gives 0. Exponents,
    letters, commas and empty text give NULL, and so does a value outside ``type_name``.
    The text is validated by one pattern match; the integer part is the text before the
    point, which is only a sign or nothing for values such as ``'.5'``. Text that a number is
    written as itself needs no match.
    """
    t = trim_spaces(c)
    whole = F.substring_index(t, ".", 1)
    value = F.coalesce(whole.try_cast(type_name), F.when(whole.isin("", "+", "-"), F.lit(0).cast(type_name)))
    plain = _col(c).try_cast(type_name)
    return F.when(plain.cast("string") == _col(c), plain).otherwise(F.when(t.rlike(INTEGER_TEXT), value))


def to_int(c: Column | str) -> Column:
    """32-bit id by the integer rule."""
    return integer_part(c, "int")


def to_float(c: Column | str) -> Column:
    """FLOAT from trimmed, finite decimal text (an exponent is allowed), else NULL."""
    t = trim_spaces(c)
    v = t.try_cast("float")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    plain = _col(c).try_cast("float")
    written = (plain.cast("string") == _col(c)) & (F.abs(plain) < F.lit(float("inf")))
    return F.when(written, plain).otherwise(F.when(t.rlike(DECIMAL_TEXT) & finite, v))


def epoch_seconds(c: Column | str) -> Column:
    """64-bit whole epoch seconds by the integer rule, NULL outside years 1 to 9999."""
    secs = integer_part(c, "bigint")
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def epoch_to_timestamp(c: Column | str) -> Column:
    """UTC instant of epoch-seconds text; millisecond values fall outside and give NULL."""
    return F.timestamp_seconds(epoch_seconds(c))


def is_half_star(rating: Column | str) -> Column:
    """True for ratings 0.5 to 5.0 in steps of 0.5; NULL for a NULL rating."""
    r = _col(rating)
    return r.between(0.5, 5.0) & (F.floor(r * 2) == r * 2)
