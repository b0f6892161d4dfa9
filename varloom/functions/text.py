"""Parsing of numeric attribute text.

Attribute values arrive as raw text. A value counts as a number only when the
text itself, with no surrounding spaces, is a literal of the wanted kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then digits: the accepted shape of an integer attribute.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal literal with optional fraction and exponent; NaN and Infinity are not accepted.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(text: Column | str) -> Column:
    """The text as an int when it is sign-and-digits within int range, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_int(text: Column | str) -> Column:
    """True when the text is an integer by :func:`int_or_null`; false for null."""
    return F.coalesce(int_or_null(text).isNotNull(), F.lit(False))


def double_or_null(text: Column | str) -> Column:
    """The text as a double when it is a decimal literal, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_double(text: Column | str) -> Column:
    """True when the text is a decimal literal; false for null."""
    return F.coalesce(double_or_null(text).isNotNull(), F.lit(False))


def non_empty(text: Column | str) -> Column:
    """True when the text is neither null nor zero-length."""
    t = _col(text)
    return F.coalesce(F.length(t) > 0, F.lit(False))


def or_empty(arr: Column | str) -> Column:
    """A null array as an empty one, so array functions never see null."""
    return F.coalesce(_col(arr), F.array())
