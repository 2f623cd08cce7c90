"""Column expressions against hand-checked values, odd inputs included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double_text, parse_int32, wrap_int32
from eventide.functions.payloads import header_count, json_object_fields, last_header, set_header
from eventide.functions.text import count_ipv4, is_blank, mask_ipv4, percent_decode, split_drop_trailing, split_words


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,blank",
    [
        (None, True),
        ("", True),
        ("\t", True),
        ("  \n\r\x0b\x0c", True),
        ("   \x1c", True),
        (" ", False),
        (" ", False),
        (" ", False),
        (" a ", False),
    ],
)
def test_is_blank_follows_java_whitespace(spark, text, blank):
    assert _one(spark, is_blank("v"), text) is blank


@pytest.mark.parametrize(
    "text,words",
    [
        (" a b ", ["", "a", "b"]),
        ("hello world", ["hello", "world"]),
        ("a\t\tb\n", ["a", "b"]),
        ("a b", ["a b"]),
    ],
)
def test_split_words_drops_trailing_keeps_leading(spark, text, words):
    assert _one(spark, split_words("v"), text) == words


@pytest.mark.parametrize(
    "text,pieces",
    [
        ("a:b:c", ["a", "b", "c"]),
        (":b", ["", "b"]),
        ("a::c", ["a", "", "c"]),
        ("a:", ["a"]),
        ("a", ["a"]),
        ("", [""]),
        ("u9::", ["u9"]),
    ],
)
def test_split_drop_trailing(spark, text, pieces):
    assert _one(spark, split_drop_trailing("v", ":"), text) == pieces


@pytest.mark.parametrize(
    "text,number",
    [
        ("0", 0),
        ("-2", -2),
        ("+2", 2),
        ("007", 7),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("١٢", 12),
        ("３", 3),
        (" 2", None),
        ("2.0", None),
        ("1e3", None),
        ("", None),
        ("+-1", None),
        (None, None),
        ("0000000000000000000000000000000000000000005", 5),
    ],
)
def test_parse_int32_like_java(spark, text, number):
    assert _one(spark, parse_int32("v"), text) == number


@pytest.mark.parametrize("n,wrapped", [(2147483647 * 3, 2147483645), (2147483647 * 2, -2), (-2147483648 * 2, 0), (21, 21)])
def test_wrap_int32(spark, n, wrapped):
    assert _one(spark, wrap_int32(F.col("v")), n, "v long") == wrapped


@pytest.mark.parametrize(
    "line,masked,count",
    [
        ("client=10.0.0.1 ok", "client=[IP] ok", 1),
        ("999.1.2.3", "999.1.2.3", 0),
        ("1.2.3.4.5", "1.2.3.4.5", 0),
        ("a 1.2.3.4, b 255.255.255.255.", "a [IP], b [IP].", 2),
        ("v1.2.3.4", "v[IP]", 1),
        ("01.002.3.4", "[IP]", 1),
        ("256.1.1.1", "256.1.1.1", 0),
        ("fe80::1", "fe80::1", 0),
    ],
)
def test_ipv4_masking(spark, line, masked, count):
    assert _one(spark, mask_ipv4("v"), line) == masked
    assert _one(spark, count_ipv4("v"), line) == count


@pytest.mark.parametrize(
    "text,number",
    [("-71.4", -71.4), ("12", 12.0), ("NaN", None), (" 1", None), ("1.", None), ("ERR:timeout", None), ("", None)],
)
def test_parse_double_text(spark, text, number):
    assert _one(spark, parse_double_text("v"), text) == number


def test_headers_last_and_count(spark):
    schema = "h array<struct<key:string,value:binary>>"
    rows = [([("a", b"1"), ("a", b"2"), ("b", b"x")],), ([],), (None,)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(last_header("h", "a").alias("a"), last_header("h", "z").alias("z"), header_count("h", "a").alias("n")).collect()
    assert [(r.a, r.z, r.n) for r in got] == [("2", None, 2), (None, None, 0), (None, None, 0)]
    replaced = df.select(set_header("h", "a", F.lit(3)).alias("h")).first()["h"]
    assert [(e.key, bytes(e.value)) for e in replaced] == [("b", b"x"), ("a", b"3")]


@pytest.mark.parametrize(
    "text,ok,fields",
    [
        ('{"purchaseId":"x-1","productId":"p1","qty":2}', True, ("x-1", "p1", 2)),
        ('  {"purchaseId":"x-6","productId":"p2","qty":2}  ', True, ("x-6", "p2", 2)),
        ('{"productId":"p\\u00e9","qty":1,"note":"z"}', True, (None, "pé", 1)),
        ('{"purchaseId":"x-3","productId":null,"qty":2}', True, ("x-3", None, 2)),
        ('{"purchaseId":"x-2","productId":"p5"}', True, ("x-2", "p5", None)),
        ('{"qty":-1,"coupon":{"code":"S"}}', True, (None, None, -1)),
        ('{"purchaseId":"x-1","productId":"p5","qty":"3"}', False, None),
        ('{"qty":2147483648}', False, None),
        ('{"qty":1.0}', False, None),
        ('{"qty":1e3}', False, None),
        ('{"productId":5}', False, None),
        ('{"purchaseId":"x-4","productId":"p7","qty":2', False, None),
        ('{"a":1} xx', False, None),
        ("[1,2]", False, None),
        ("not json", False, None),
        ('{"qty": 1}{"x":1}', False, None),
        ('{"qty": 1}}', False, None),
        ('{"qty": 1} junk }', False, None),
        ('{"qty": 1}],[1', False, None),
        ('{"qty": 1},"w":{}', False, None),
        ("", False, None),
        (None, False, None),
    ],
)
def test_json_purchase_decoding(spark, text, ok, fields):
    decoded = json_object_fields("v", {"purchaseId": "string", "productId": "string", "qty": "int"})
    p = spark.createDataFrame([(text,)], "v string").select(decoded.alias("p")).first().p
    assert p.ok is ok
    if ok:
        assert (p.purchaseId, p.productId, p.qty) == fields
    else:
        assert (p.purchaseId, p.productId, p.qty) == (None, None, None)


@pytest.mark.parametrize(
    "path,decoded",
    [("/count/%20", "/count/ "), ("/count/a+b", "/count/a+b"), ("/count/%C3%BC", "/count/ü"), ("/count/%zz", "/count/%zz")],
)
def test_percent_decode(spark, path, decoded):
    assert _one(spark, percent_decode("v"), path) == decoded
