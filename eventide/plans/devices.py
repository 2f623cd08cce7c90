"""Jobs over device status codes (the ``device_status`` export).

Status values are parsed like Java's ``Integer.parseInt``: an optional sign
and Unicode decimal digits within 32 bits. Anything else is not an integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_int32, wrap_int32
from eventide.operators.routing import first_match
from eventide.sources.topics import read_records

TABLE = "device_status"


def statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"])


def parity_route(value: str = "value") -> F.Column:
    n = parse_int32(value)
    return first_match([(F.pmod(n, F.lit(2)) == 0, "even")], "odd")


def route_device_parity(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Each status record routed to ``even`` or ``odd`` by the parity of its integer code."""
    return statuses(spark, base_dir).select("log_offset", "key", "value", parity_route().alias("route"), *also)


def fanout_fanin(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Even integers doubled, odd integers tripled (32-bit wrap), others unchanged; one output each.

    The parsed code is computed once into its own column; Spark does not
    inline a costly expression into the several places that use it.
    """
    df = df.withColumn("_code", parse_int32("value"))
    n = F.col("_code")
    even = F.coalesce(F.pmod(n, F.lit(2)) == 0, F.lit(False))
    doubled = wrap_int32(n.cast("bigint") * 2).cast("string")
    tripled = wrap_int32(n.cast("bigint") * 3).cast("string")
    value = F.when(even, doubled).when(n.isNotNull(), tripled).otherwise(F.col("value"))
    return df.select(
        "log_offset", "key", value.alias("value"), F.when(even, F.lit("even")).otherwise(F.lit("odd")).alias("branch"), *also
    )


def fanout_fanin_status_codes(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """The fan-out/fan-in job over device status codes."""
    return fanout_fanin(statuses(spark, base_dir), also)
