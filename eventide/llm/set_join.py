"""Near duplicates: an exact Jaccard join of word-shingle sets by T-occurrence search.

Two documents link if their sets of shingles share enough. To link at all, a
document must have that share of its shingles in other documents, which the
corpus-wide counts tell; this alone settles most documents. For the counts, shingles
go by part of their hash: a few then seem to occur elsewhere, which costs a look
but no link, as whole hashes are compared later. Documents with equal
sets are one class from then on. Classes that share one of their rarest
shingles, few enough that any link shows among them, go to the same task.

There each class looks for others in inverted lists (shingle to classes): short
lists are merged, and classes that occur often enough there are looked up in the
long lists by binary search. Classes that are known to be connected are not
compared again, so a group of thousands of near copies costs about one search.
Only links that connect something new leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shared import broadcast_if_small, stored
from eventide.llm.text_bytes import join_hashes, mix
from eventide.llm.token_blocks import count_elsewhere, elsewhere, hash_bits, read_block, write_blocks

SHINGLE_WORDS = 5

#: Least similarity in hundredths.
LEAST_PERCENT = 80

#: Bits by which shingles are counted, beyond those that number all words of the corpus.
SPARE_BITS = 8

#: Shingles that one search task indexes, about.
SHINGLES_PER_SEARCH = 2_000_000


def shingle_sets(batch: pa.RecordBatch | pa.Table, i: int, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, by text and key: text numbers and keys.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    words, first, last = read_block(batch, i)
    keys = words.copy()
    sizes = np.minimum(last - first, width)
    text = np.repeat(np.arange(len(first)), last - first)
    for n in range(1, width):
        head = slice(0, max(0, len(words) - n))
        keys[head] = np.where(sizes[text[head]] > n, join_hashes(keys[head], words[n:]), keys[head])
    whole = np.arange(len(words)) <= (last - sizes)[text]
    text, keys = text[whole], keys[whole]
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[new], keys[new]


def _documents_with(batch: pa.RecordBatch | pa.Table, i: int, bits: np.uint64):
    """Distinct shingles of a block, by the given bits, and how often its texts have each."""
    _, keys = shingle_sets(batch, i)
    yield 1, *np.unique(keys & bits, return_counts=True)


def _needed(size: int) -> int:
    """Shingles that a set of this size shares at least with any set that it links to."""
    return -(-LEAST_PERCENT * size // 100)


def linked(shared: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    return 100 * shared >= LEAST_PERCENT * (size + other - shared)


def search_links(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect; ``sets`` lack shingles that no other set has."""
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, number, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    members = owner[np.argsort(number, kind="stable")]  # of all lists, one behind the other, each in order
    begins = np.concatenate([[0], np.cumsum(length)])
    at = np.concatenate([[0], np.cumsum(lengths)])
    group, found = np.arange(len(sets)), []
    for one in range(len(sets)):
        lists = number[at[one] : at[one + 1]]
        lists = lists[np.argsort(length[lists], kind="stable")]
        least = _needed(int(sizes[one]))
        n_long = min(least - 1, 9 * least // 10)  # a match is missing from the short lists this often at most
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        if len(lists) < least:
            continue
        near, count = np.unique(np.concatenate([members[begins[x] : begins[x + 1]] for x in short]), return_counts=True)
        fits = (count >= least - n_long) & (group[near] != group[one])
        fits &= 100 * np.minimum(sizes[near], sizes[one]) >= LEAST_PERCENT * np.maximum(sizes[near], sizes[one])
        near, count = near[fits], count[fits]
        if not len(near):
            continue
        for x in long:
            listed = members[begins[x] : begins[x + 1]]
            count += listed[np.minimum(np.searchsorted(listed, near), len(listed) - 1)] == near
        for other in near[linked(count, sizes[one], sizes[near])]:
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                found.append((one, int(other)))
        if (group == group[0]).all():
            break
    return found


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links of near duplicates reach, the
    document's own included. Documents without words link with nothing; so do
    null texts. Null ids are passed over when the smallest is sought.
    """
    blocks = write_blocks(docs.select("doc_id", "text"), "shingle-blocks")
    bits = hash_bits(blocks.agg(F.sum("words")).first()[0] or 0, SPARE_BITS)
    answers = count_elsewhere(blocks, lambda batch, i: _documents_with(batch, i, bits), "shingle-counts").filter("block is not null").select("kind", "part", "block", "counts")

    def select(block: pa.Table, found: pa.Table) -> pa.Table:
        text, keys = shingle_sets(block, 0)
        distinct, where, own = np.unique(keys & bits, return_inverse=True, return_counts=True)
        spread = (own + elsewhere(found, 1, len(distinct)))[where]
        rows = block.column("rows").combine_chunks().flatten()
        size = np.bincount(text, minlength=len(rows))
        repeated = np.bincount(text, spread > 1, len(rows)).astype(np.int64)
        ends = np.cumsum(size)
        same, shingles, rarest = [None] * len(rows), [None] * len(rows), [None] * len(rows)
        for i in np.flatnonzero((size > 0) & (100 * repeated >= LEAST_PERCENT * size)):
            mine, count = keys[ends[i] - size[i] : ends[i]], spread[ends[i] - size[i] : ends[i]]
            same[i] = f"{size[i]:x}-{mix(mine).sum():x}-{mix(mine ^ np.uint64(0x5DEECE66D)).sum():x}"
            some = mine[count > 1]
            shingles[i] = some.astype("<u8").tobytes()
            first = size[i] - _needed(int(size[i])) + 1 - (size[i] - len(some))
            rarest[i] = some[np.lexsort((some, count[count > 1]))[:first]].view(np.int64)
        return pa.table(
            [rows.field("doc_id"), pa.array(size, pa.int64()), pa.array(same, pa.string()), pa.array(shingles, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "same", "shingles", "rarest"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        select, f"doc_id {id_type}, n_shingles long, same string, shingles binary, rarest array<long>"
    )
    sets = stored(sets, "shingle-sets").withColumn("node", F.xxhash64("same"))
    repeated = sets.filter("same is not null")
    classes = repeated.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("shingles").alias("shingles"), F.first("rarest").alias("rarest"))
    classes = stored(classes, "shingle-classes")

    listed = classes.select("node", F.explode("rarest").alias("shingle"))
    lowest = listed.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    near = connected_components(listed.join(lowest, "shingle").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    links = connected_components(_search(classes.select("node", "size", "shingles"), near))

    smallest = repeated.join(links, "node", "left").select(F.coalesce("root", "node").alias("root"), "node", "doc_id")
    smallest = smallest.groupBy("root", "node").agg(F.min("doc_id").alias("low"))
    by_root = smallest.groupBy("root").agg(F.min("low").alias("component_id"))
    by_class = stored(smallest.join(by_root, "root").select("node", "component_id"), "near-copy-classes")
    joined = repeated.join(broadcast_if_small(by_class, by_class.count()), "node", "left").select("doc_id", "n_shingles", "component_id")
    return joined.union(sets.filter("same is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _search(classes: DataFrame, near: DataFrame) -> DataFrame:
    """Links ``a, b`` within each group of ``near`` (``node, root``).

    Small groups share a task. A group beyond the size of a task is cut into
    parts, and each two parts meet in a task of their own.
    """
    grouped = stored(classes.join(near, "node"), "search-groups")
    load = grouped.groupBy("root").agg(F.sum("size").alias("load"))
    total = load.agg(F.sum("load")).first()[0] or 0
    bins = int(total // SHINGLES_PER_SEARCH) + 1
    parts = F.ceil(F.col("load") / SHINGLES_PER_SEARCH).cast("int")
    load = load.select("root", parts.alias("parts"), F.when(parts > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins))).alias("task"))
    placed = grouped.join(load, "root").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    meet = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.withColumn("with", meet).select("task", (F.col("parts") > 1).alias("cut"), F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "node", "size", "shingles")

    def search(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_pylist()
        found = search_links([np.frombuffer(s, "<u8") for s in rows.column("shingles").to_pylist()], rows.column("size").to_numpy())
        return pa.table({"a": pa.array([nodes[x] for x, _ in found], pa.int64()), "b": pa.array([nodes[y] for _, y in found], pa.int64())})

    return placed.groupBy("task", "cut", "i", "j").applyInArrow(search, "a long, b long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows without an id, a text or words stay. Rows that share an id stay or go together.
    """
    found = find_near_duplicates(docs.select("doc_id", "text"))
    gone = stored(found.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(gone, gone.count()), "doc_id", "left_anti").select(docs.columns)
