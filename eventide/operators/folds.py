"""A caller's own reducers and aggregators over each key's values, in arrival order.

A :class:`Fold` says how one value becomes a partial result (``lift``) and how the
results of two neighbouring runs of values become one (``combine``). That is
enough to fold any run in pieces, as long as ``combine`` is associative; it need not
be commutative, so results may depend on the order. A key's values are folded per
block of the order, then block by block, and a busy key is spread over many tasks.
Everything stays in Spark expressions.

A function that only knows how to take one more value can't be folded in pieces.
:func:`fold_in_turn` runs it, in plain Python, over one key after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Fold:
    """One result for each key, from column expressions.

    A reducer needs ``combine`` alone. For an aggregator, ``lift`` makes the state for
    a single value, counted from the initial one, and ``finish`` the result.
    """

    combine: Callable[[Column, Column], Column]
    lift: Callable[[Column], Column] = lambda value: value
    finish: Callable[[Column], Column] = lambda state: state

    def _over(self, states: Column) -> Column:
        return F.aggregate(F.slice(states, 2, F.greatest(F.size(states) - 1, F.lit(0))), states[0], self.combine)


def fold_by_key(
    df: DataFrame, folds: dict[str, Fold], block: Column, key: str = "key", value: str = "value", order: Sequence[str] = ("log_offset",)
) -> DataFrame:
    """``key`` and one column for each fold, over the key's values in ``order``.

    ``block`` cuts the order into runs that fit a task; it must never decrease along it.
    """

    def listed(item: Column) -> Column:
        return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["item"])

    runs = df.withColumn("_block", block).groupBy(key, "_block").agg(listed(F.struct(*order, F.col(value).alias("item"))).alias("_values"))
    states = [fold._over(F.transform("_values", fold.lift)).alias(f"_{name}") for name, fold in folds.items()]
    runs = runs.select(key, "_block", *states)
    # Blocks differ, so sorting never compares states.
    joined = runs.groupBy(key).agg(listed(F.struct("_block", F.struct(*[f"_{name}" for name in folds]).alias("item"))).alias("_runs"))
    return joined.select(key, *[fold.finish(fold._over(F.col("_runs")[f"_{name}"])).alias(name) for name, fold in folds.items()])


def fold_in_turn(
    df: DataFrame, function: Callable[[Any, Any], Any], result: str, initial: Any = None, key: str = "key", value: str = "value", order: Sequence[str] = ("log_offset",)
) -> DataFrame:
    """``key`` and ``result``: ``function(state, value)`` applied to the key's values in ``order``.

    The first value is the first state if ``initial`` is None. ``result`` is the state's
    Spark type. Records stream through sorted partitions with one state in memory.
    """
    staged = df.repartition(key).sortWithinPartitions(key, *order).select(key, value)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, begun = None, None, False
        for frame in frames:
            done = []
            for k, v in zip(frame[key].tolist(), frame[value].tolist(), strict=True):
                if not begun or k != current:
                    if begun:
                        done.append((current, state))
                    current, begun = k, True
                    state = v if initial is None else function(initial, v)
                else:
                    state = function(state, v)
            yield pd.DataFrame(done, columns=[key, "result"])
        if begun:
            yield pd.DataFrame([(current, state)], columns=[key, "result"])

    return staged.mapInPandas(run, T.StructType([df.schema[key], T.StructField("result", T.StructType.fromDDL(f"r {result}")[0].dataType)]))
