"""How document filters overlap, whatever order they run in.

Every document is reduced to the set of filters that it fails. For an order of
the filters, the step that removes a document is the smallest position among
the filters that it fails: the min-plus product of the matrix of failures (0
where a set has the filter, else infinite) and the matrix of each filter's
position in each order. One product gives the step for all sets and all orders;
counts of the sets, scattered by step, give what each step removes.

Documents are counted by set in Spark, so a source has at most two to the power
of the filters and counted marks many rows, however many documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import broadcast_if_small, join_groups, stored
from eventide.llm.text_bytes import EXACT_VALUES, NOT_SPACE, bytes_and_offsets, join_hashes, row_chunks, span_hashes, totals, word_bounds

CAPITALS = np.zeros(256, bool)
CAPITALS[0x41:0x5B] = True

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#$%&*|")] = True

#: First bytes of UTF-8 characters.
CHARACTERS = np.ones(256, bool)
CHARACTERS[0x80:0xC0] = False


def flag_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and whether each document fails: ``A`` under 50 words, ``B`` distinct words under 65 %,
    ``C`` capitals over 5 % of characters, ``D`` a symbol of ``#$%&*|``, ``E`` the text of a smaller ``doc_id``.

    ``docs`` has ``doc_id, text, source``; other columns are left out. Words lie
    between white space and differ by case. A null text counts as empty. Rows
    that repeat an id don't count as copies of each other. A row without an
    id is no copy and has none.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", "source", F.unhex(F.md5(text.cast("binary"))).alias("text_key"), text.alias("text"))

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                data, at = bytes_and_offsets(part.column("text"))
                begins, ends = word_bounds(data, at, NOT_SPACE)
                first = np.searchsorted(begins, at)
                words = np.diff(first)
                of = np.repeat(np.arange(len(part), dtype=np.uint64), words)
                kept = np.unique(join_hashes(span_hashes(data, begins, ends, EXACT_VALUES), of), return_index=True)[1]
                distinct = np.bincount(of[kept].astype(np.int64), minlength=len(part))
                fails = {
                    "A": words < 50,
                    "B": 100 * distinct < 65 * words,
                    "C": 100 * totals(CAPITALS[data], at) > 5 * totals(CHARACTERS[data], at),
                    "D": totals(SYMBOLS[data], at) > 0,
                }
                columns = [part.column(c) for c in ("doc_id", "source", "text_key")] + [pa.array(f) for f in fails.values()]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "text_key", *fails])

    ids = docs.schema["doc_id"].dataType.simpleString()
    flags = stored(keyed.mapInArrow(flag, f"doc_id {ids}, source string, text_key binary, A boolean, B boolean, C boolean, D boolean"), "filter-flags")
    copied = flags.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).filter("rows > 1").drop("rows")
    found = join_groups(flags, stored(copied, "copied-texts"), "text_key", "doc_id")
    return found.select("doc_id", "source", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("E"))


def audit_filters(flags: DataFrame, filters: Sequence[str], by: str, marks: Sequence[str] = ()) -> DataFrame:
    """What each step of each order of the filters removes, for each value of ``by``.

    ``flags`` has ``by`` (null counts as an empty string) and boolean columns: the
    ``filters``, true where a row fails, and ``marks``, whose removed rows are
    counted on their own. Null counts as false. The result has one row for each
    value, order and step, zeros included: ``by, filter_order, step, kept,
    removed, redundant, unique_fails, <mark>_lost, shapley``. There are as many
    orders as permutations, so this suits up to about eight filters.
    """
    filters, marks = list(filters), list(marks)
    sets = flags.groupBy(F.coalesce(by, F.lit("")).alias(by), *[F.coalesce(c, F.lit(False)).alias(c) for c in filters + marks]).count()
    longs = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]

    def audit(table: pa.Table) -> pa.Table:
        fails = np.stack([table.column(f).to_numpy() for f in filters], axis=1)
        rows = table.column("count").to_numpy()
        orders = np.array(list(permutations(range(len(filters)))))
        position = np.argsort(orders, axis=1)  # of each filter in each order
        never = len(filters)
        step = np.where(fails[:, None, :], position, never).min(axis=2)  # set x order

        def scatter(weights: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(orders), never + 1), np.int64)
            np.add.at(sums, (np.arange(len(orders)), step), weights[:, None])
            return sums[:, :never]

        removed = scatter(rows)
        each = np.zeros(never, np.int64)
        np.add.at(each, orders, removed)
        alone = fails.sum(axis=1) == 1
        counts = {
            "kept": rows.sum() - np.cumsum(removed, axis=1),
            "removed": removed,
            "redundant": (fails * rows[:, None]).sum(axis=0)[orders] - removed,
            "unique_fails": (fails * (rows * alone)[:, None]).sum(axis=0)[orders],
            **{f"{m}_lost": scatter(rows * table.column(m).to_numpy()) for m in marks},
            "shapley": each[orders],
        }
        names = np.repeat(["".join(filters[f] for f in o) for o in orders], never)
        steps = np.tile(np.arange(1, never + 1, dtype=np.int32), len(orders))
        value = table.column(by)[0].as_py()
        return pa.table({by: [value] * len(names), "filter_order": names, "step": steps, **{c: counts[c].ravel() for c in longs}})

    return sets.groupBy(by).applyInArrow(audit, f"`{by}` string, filter_order string, step int, {', '.join(f'`{c}` long' for c in longs)}")


def marked(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """``flags`` with ``good`` and ``toxic``: whether ``labels`` has a row with quality or toxic 1 for the document."""
    given = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return flags.join(broadcast_if_small(given, labels.count()), "doc_id", "left")
