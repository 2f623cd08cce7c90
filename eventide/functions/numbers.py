"""Numeric parsing and arithmetic expressions with Java-compatible edges."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import col_of

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _unicode_decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_DIGITS = _unicode_decimal_digits()


def parse_int32(value: str | Column) -> Column:
    """Parse text like Java's ``Integer.parseInt``; null when it would throw.

    Accepts one optional ``+`` or ``-`` and one or more Unicode decimal digits,
    nothing else (no white space), within the signed 32-bit range.
    """
    v = col_of(value)
    ok = v.rlike("\\A[+-]?\\p{Nd}+\\z")
    ascii_v = F.translate(v, _NON_ASCII_DIGITS, _ASCII_DIGITS)
    sign = F.when(ascii_v.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(ascii_v, "\\A[+-]", "")
    trimmed = F.regexp_replace(digits, "\\A0+(?=[0-9])", "")
    magnitude = F.when(F.length(trimmed) <= 10, trimmed.try_cast("bigint"))
    n = sign.cast("bigint") * magnitude
    return F.when(ok & n.between(INT32_MIN, INT32_MAX), n.cast("int"))


def wrap_int32(x: Column) -> Column:
    """Reduce a 64-bit integer to 32-bit two's complement, as Java int math does."""
    return (F.pmod(x.cast("bigint") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def parse_ascii_long(value: str | Column) -> Column:
    """Text of ASCII digits only (no sign) as a bigint; null otherwise or on overflow."""
    v = col_of(value)
    return F.when(v.rlike("\\A[0-9]+\\z"), v.try_cast("bigint"))


def parse_decimal_text(value: str | Column, pattern: str, precision: int = 38, scale: int = 2) -> Column:
    """Cast to decimal only when the whole text matches ``pattern``."""
    v = col_of(value)
    return F.when(v.rlike(pattern), v.try_cast(f"decimal({precision},{scale})"))


def parse_double_text(value: str | Column) -> Column:
    """Readings such as ``-71.4``: optional '-', ASCII digits, optional fraction."""
    v = col_of(value)
    return F.when(v.rlike("\\A-?[0-9]+(?:\\.[0-9]+)?\\z"), v.try_cast("double"))
