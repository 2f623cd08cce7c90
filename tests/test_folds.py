"""Folds by block equal a loop over each key's values, for any operator that can be cut into pieces."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from eventide.operators.folds import Fold, fold_by_key, fold_in_turn
from eventide.operators.scan import offset_block
from eventide.plans.towers import SIGNAL_FOLDS


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b"]), float(rng.randrange(9))) for i in range(600)] + [(700, "one", 2.0)]
    return spark.createDataFrame(rng.sample(rows, len(rows)), "log_offset long, key string, value double"), rows


def _values(rows) -> dict[str, list[float]]:
    return {k: [v for _, key, v in rows if key == k] for k in {r[1] for r in rows}}


def _longest_decline(values: list[float]) -> int:
    best = run = 1
    for a, b in zip(values, values[1:], strict=False):
        run = run + 1 if b < a else 1
        best = max(best, run)
    return best


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_text_join_sum_and_signal_folds(spark, readings, size):
    frame, rows = readings
    folds = {
        "text": Fold(lambda a, b: F.concat_ws(",", a, b), lift=lambda v: v.cast("int").cast("string")),
        "total": Fold(lambda a, b: a + b, finish=lambda s: s + 100),
        **SIGNAL_FOLDS,
    }
    found = {r.key: r for r in fold_by_key(frame, folds, offset_block(size=size)).collect()}
    for key, values in _values(rows).items():
        r = found[key]
        assert r.text == ",".join(str(int(v)) for v in values) and r.total == sum(values) + 100
        assert (r.readings, r.lowest_reading) == (len(values), min(values))
        assert r.worst_drop == max(a - b for i, a in enumerate(values) for b in values[i:])
        assert r.longest_decline == _longest_decline(values)


def test_functions_of_one_more_value(spark, readings):
    """Neither function can be cut into pieces."""
    frame, rows = readings
    reduced = {r.key: r.result for r in fold_in_turn(frame, lambda s, v: 0.5 * s - v, "double").collect()}
    counted = {r.key: r.result for r in fold_in_turn(frame, lambda s, v: [s[0] + 1, int(v)], "array<int>", initial=[0, 0]).collect()}
    for key, values in _values(rows).items():
        assert reduced[key] == pytest.approx(reduce(lambda s, v: 0.5 * s - v, values))
        assert list(counted[key]) == [len(values), int(values[-1])]
