"""Routing records to named destinations.

Routing is one ``CASE WHEN`` column: the first matching rule wins and every
record gets exactly one destination. Writing each destination to its own
topic is then a single write partitioned by the destination column, instead
of one scan per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Destination of the first rule whose condition is true, else ``default``.

    A condition that evaluates to null counts as not matching.
    """
    out = None
    for cond, name in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(name)) if out is None else out.when(c, F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def retry_destination(value: str | Column = "value") -> Column:
    """Destination of the retry router: dead-letter, retry-2, retry-1 or output.

    Null or ``fail:`` goes to ``dlq``, then ``retry2:``, then ``retry1:``;
    prefixes are case-sensitive and checked at position 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    return first_match(
        [
            (v.isNull() | v.startswith("fail:"), "dlq"),
            (v.startswith("retry2:"), "retry-2"),
            (v.startswith("retry1:"), "retry-1"),
        ],
        "output",
    )
