"""Lenient casts from text and doubles to integers.

Spark runs with ANSI mode on by default, where ``CAST('36.6' AS INT)`` raises
and ``TRY_CAST('36.6' AS INT)`` quietly gives NULL.  The casts here read text
as a decimal number first and then keep its integer part, truncating toward
zero as a non-ANSI integer cast would, and give NULL for anything that is not
a finite number inside the 32-bit range.  They are plain Catalyst expressions,
so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding white space is allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer: optional sign and digits, with surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: Column | str) -> Column:
    """True when ``text`` is a decimal number (exponent forms count)."""
    return _col(text).rlike(DECIMAL_TEXT)


def decimal_text_to_double(text: Column | str) -> Column:
    """The value of a decimal-number text as a double, else NULL.

    'N/A', '', '28,1', 'NaN' and 'Infinity' are not decimal numbers and give
    NULL; ' 28.1 ' gives 28.1 and '1e2' gives 100.0.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))  # the cast ignores white space around the number


def truncate_to_int(value: Column | str) -> Column:
    """The integer part of a double, toward zero, as an int.

    NULL for NULL, NaN, infinities and values whose integer part is outside
    the 32-bit range, so the cast can never raise under ANSI mode.
    """
    v = _col(value).cast("double")
    return F.when((v > F.lit(_INT_LOW)) & (v < F.lit(_INT_HIGH)), v.cast("int"))


def text_to_int(text: Column | str) -> Column:
    """Integer part of a decimal-number text, NULL when it is not one.

    '36.6' -> 36, '-2.7' -> -2, ' 7 ' -> 7, '1e2' -> 100, and 'N/A', '',
    'NaN', '28,1' and '3000000000' -> NULL.  The text is matched and read once,
    while the bounds in :func:`truncate_to_int` would each do so again.
    """
    return decimal_text_to_double(text).try_cast("int")
