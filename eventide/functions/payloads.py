"""Payload codecs as column expressions: headers, JSON decode and encode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import col_of

_INTEGRAL_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def header_values(headers: str | Column, name: str) -> Column:
    """All values of headers called ``name`` (exact, case-sensitive), in list order."""
    h = col_of(headers)
    return F.filter(h, lambda e: e["key"] == F.lit(name))


def last_header(headers: str | Column, name: str) -> Column:
    """UTF-8 text of the last header called ``name``; null when there is none."""
    matches = header_values(headers, name)
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"].cast("string"))


def header_count(headers: str | Column, name: str) -> Column:
    """How many headers carry ``name``; 0 for a null or empty list."""
    return F.coalesce(F.size(header_values(headers, name)), F.lit(0))


def set_header(headers: str | Column, name: str, value: Column) -> Column:
    """Drop every header called ``name`` and append one with ``value`` (as UTF-8 bytes)."""
    h = F.coalesce(col_of(headers), F.array().cast("array<struct<key:string,value:binary>>"))
    kept = F.filter(h, lambda e: e["key"] != F.lit(name))
    entry = F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
    return F.concat(kept, F.array(entry))


def bind_once(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once per row.

    The optimizer may copy a costly expression into every place that uses it
    (for instance when pushing a filter below an aggregate). Passing it
    through a one-element ``transform`` binds it to a lambda variable, so the
    whole result is one expression that evaluates ``value`` once.
    """
    return F.transform(F.array(value), body)[0]


def json_object_fields(value: str | Column, fields: dict[str, str]) -> Column:
    """Decode a JSON object text with strict per-field types into one struct.

    ``fields`` maps a JSON member name to ``"string"`` or ``"int"``. The
    result struct holds ``ok`` and one typed field per member. ``ok`` is true
    when the text is exactly one JSON object (JSON white space around it
    allowed) whose listed members are absent, null or of the stated type
    (``int`` means an integer literal in the signed 32-bit range); other
    members are ignored and escapes are decoded. Typed fields are null when
    ``ok`` is false.
    """
    v = col_of(value)
    # The variant parser stops after the first value. Text after the object breaks
    # an array or an object around it, and no text fits into both but one value.
    framed = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), v, F.lit("}"))
    ).isNotNull()

    def decode(parsed: Column) -> Column:
        ok = parsed.isNotNull() & framed & F.schema_of_variant(parsed).startswith("OBJECT")
        outs = []
        for name, kind in fields.items():
            path = '$["' + name + '"]'
            member = F.try_variant_get(parsed, path, "variant")
            kind_name = F.schema_of_variant(member)
            absent = member.isNull() | F.is_variant_null(member)
            if kind == "string":
                good = absent | (kind_name == "STRING")
                out = F.try_variant_get(parsed, path, "string")
            elif kind == "int":
                # 1.0 parses as a decimal and 1e3 as a double: only integer literals pass.
                as_long = F.try_variant_get(parsed, path, "bigint")
                good = absent | (kind_name.isin(*_INTEGRAL_VARIANT_TYPES) & as_long.between(-(2**31), 2**31 - 1))
                out = as_long.cast("int")
            else:
                raise ValueError(f"unsupported JSON field kind: {kind}")
            ok = ok & F.coalesce(good, F.lit(False))
            outs.append((name, out))
        ok = F.coalesce(ok, F.lit(False))
        return F.struct(ok.alias("ok"), *[F.when(ok, out).alias(name) for name, out in outs])

    return bind_once(F.try_parse_json(v), decode)


def to_json_keep_nulls(cols: Sequence[Column]) -> Column:
    """JSON object text of ``cols`` with null members written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
