"""String expressions used by the event operators.

Every helper returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on the JVM; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as matched by the ``\s`` class of Java regular expressions:
# space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Java's Character.isWhitespace: Unicode space, line and paragraph separators
# except the three no-break spaces, plus tab, LF, VT, FF, CR and U+001C..U+001F.
_JAVA_WHITESPACE_CLASS = "\\p{javaWhitespace}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: str | Column) -> Column:
    """True when the text is null, empty or holds only Java white space."""
    v = col_of(value)
    return v.isNull() | ~v.rlike(f"[^{_JAVA_WHITESPACE_CLASS}]")


def split_words(value: str | Column) -> Column:
    """Split at runs of ASCII white space like Java's ``split("\\\\s+")``.

    Trailing empty pieces are dropped and a leading empty piece is kept, so
    ``" a b "`` gives ``["", "a", "b"]``.
    """
    v = col_of(value)
    stripped = F.regexp_replace(v, f"{ASCII_SPACE_CLASS}+\\z", "")
    return F.split(stripped, f"{ASCII_SPACE_CLASS}+", -1)


def split_drop_trailing(value: str | Column, sep: str) -> Column:
    """Split at every literal ``sep``, dropping trailing empty pieces.

    This mirrors ``String.split(sep)``: ``"u9:"`` gives ``["u9"]`` and
    ``":x"`` gives ``["", "x"]``. An empty input gives ``[""]``.
    """
    v = col_of(value)
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(v, f"(?:{quoted})+\\z", "")
    return F.split(stripped, quoted, -1)


def upper_full(value: str | Column) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(col_of(value))


# One IPv4 octet: 1 to 3 ASCII digits whose value is at most 255.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# An IPv4 address that is not part of a longer dotted number: no digit or dot
# before it, and neither a digit nor a dot followed by a digit after it.
IPV4_PATTERN = f"(?<![0-9.]){_OCTET}(?:\\.{_OCTET}){{3}}(?![0-9])(?!\\.[0-9])"


def mask_ipv4(value: str | Column, mask: str = "[IP]") -> Column:
    return F.regexp_replace(col_of(value), IPV4_PATTERN, mask.replace("\\", "\\\\").replace("$", "\\$"))


def count_ipv4(value: str | Column) -> Column:
    return F.regexp_count(col_of(value), F.lit(IPV4_PATTERN)).cast("int")


def starts_with(value: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test at position 0; null input gives null."""
    return col_of(value).startswith(prefix)


def percent_decode(value: str | Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8 without turning ``+`` into a space.

    Text with a broken escape is returned as it came.
    """
    v = col_of(value)
    decoded = F.try_url_decode(F.replace(v, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, v)
