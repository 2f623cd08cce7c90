"""A corpus as stored blocks of coded words, and counts of keys over all blocks.

A block holds some documents: a sorted vocabulary of 64-bit word hashes and
the words as numbers in it. Operators that need sequences of words compute their
keys (n-grams, shingles) from a block as often as they like.

``count_elsewhere`` tells each block how often its keys occur in the other
blocks. Blocks send their sorted distinct keys, cut into ranges of the key
space; a task adds up one range and answers with the counts alone, in the order of
the keys. A frequent key comes once from each block, so it can't flood a task,
and the number of ranges grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import stored
from eventide.llm.text_bytes import CHUNK_BYTES, NOT_SPACE, row_chunks, word_hashes

#: Keys that a task adds up at once, about.
KEYS_PER_RANGE = 1_000_000

ASKS = "kind int, part int, block string, keys binary, counts binary"
ANSWERS = "kind int, part int, block string, counts binary, totals array<bigint>"


def write_blocks(docs: DataFrame, name: str, limit: int = CHUNK_BYTES) -> DataFrame:
    """Store ``docs`` (``text`` and other columns) as blocks: ``block, words, ends, vocabulary, tokens, rows``.

    ``rows`` has the other columns of each document, ``ends`` the word behind
    its last one. A null text has no words. A block has ``limit`` bytes of text at most, or one document.
    """
    others = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in others]
    kinds = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in others)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text", limit):
                hashes, first = word_hashes(part.column("text"), NOT_SPACE)
                vocabulary, tokens = np.unique(hashes, return_inverse=True)
                rows = pa.StructArray.from_arrays([part.column(n) for n in names], names)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]),
                        pa.array([len(tokens)], pa.int64()),
                        pa.array([squeeze(first[1:].astype("<u4"))], pa.binary()),
                        pa.array([pack(vocabulary)], pa.binary()),
                        pa.array([squeeze(tokens.astype("<u4"))], pa.binary()),
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows),
                    ],
                    ["block", "words", "ends", "vocabulary", "tokens", "rows"],
                )

    coded = docs.mapInArrow(code, f"block string, words long, ends binary, vocabulary binary, tokens binary, rows array<struct<{kinds}>>")
    return stored(coded, name)


def read_block(batch: pa.RecordBatch | pa.Table, i: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block's texts in order, and the first and last bound of each text."""
    vocabulary = unpack(batch.column("vocabulary")[i].as_py())
    tokens = restore(batch.column("tokens")[i].as_py(), "<u4")
    ends = restore(batch.column("ends")[i].as_py(), "<u4").astype(np.int64)
    return vocabulary[tokens], np.concatenate([[0], ends[:-1]]).astype(np.int64), ends


def hash_bits(words: int, spare: int) -> np.uint64:
    """Mask of the upper bits of keys by which any one of this many is mistaken for another with a chance of ``2 ** -spare`` at most."""
    unused = max(0, 64 - spare - int(words).bit_length())
    return np.uint64((1 << 64) - (1 << unused))


def count_elsewhere(blocks: DataFrame, keys_of: Callable, name: str) -> DataFrame:
    """Stored answers ``kind, part, block, counts, totals``: how often the other blocks have a block's keys.

    ``keys_of(batch, i)`` yields ``kind, sorted distinct keys, counts`` of a
    block; counts may be 0, for keys that only ask. ``elsewhere`` reads a
    block's answers. Rows without a block sum up a range: ``totals`` has, by bit
    length of a key's total, the number of keys and the sum of their totals.
    """
    words = blocks.agg(F.sum("words")).first()[0] or 0
    parts = int(words // KEYS_PER_RANGE) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                for kind, keys, counts in keys_of(batch, i):
                    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                    if spans:
                        n = len(spans)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([kind] * n, pa.int32()),
                                pa.array([p for p, _, _ in spans], pa.int32()),
                                pa.array([batch.column("block")[i].as_py()] * n, pa.string()),
                                pa.array([pack(keys[a:b]) for _, a, b in spans], pa.binary()),
                                pa.array([squeeze(counts[a:b].astype("<u4")) for _, a, b in spans], pa.binary()),
                            ],
                            ["kind", "part", "block", "keys", "counts"],
                        )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [unpack(k) for k in asked.column("keys").to_pylist()]
        own = [restore(c, "<u4") for c in asked.column("counts").to_pylist()]
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(where, np.concatenate(own), len(distinct)).astype(np.int64)
        length = np.frexp(totals.astype(np.float64))[1]
        sums = [*np.bincount(length, minlength=48).tolist(), *map(int, np.bincount(length, totals, 48).tolist())]
        others, ends = totals[where] - np.concatenate(own), np.cumsum([len(k) for k in keys])
        counts = [squeeze(c.astype("<u4")) for c in np.split(others, ends[:-1])]
        n = len(keys) + 1
        return pa.table(
            {
                "kind": pa.array([asked.column("kind")[0].as_py()] * n, pa.int32()),
                "part": pa.array([asked.column("part")[0].as_py()] * n, pa.int32()),
                "block": pa.array([*asked.column("block").to_pylist(), None], pa.string()),
                "counts": pa.array([*counts, None], pa.binary()),
                "totals": pa.array([None] * len(keys) + [sums], pa.list_(pa.int64())),
            }
        )

    return stored(blocks.mapInArrow(ask, ASKS).groupBy("kind", "part").applyInArrow(answer, ANSWERS), name)


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next, and so on.

    Each of these rows of bytes is compressed by itself, since random and regular
    ones spoil each other's codes. It stays as it is where that saves nothing, and rows of zeros are left out.
    """
    there = plain = 0
    parts = []
    for i, row in enumerate(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)):
        if row.any():
            there |= 1 << i
            packed = pa.compress(row, "zstd", asbytes=True)
            if len(packed) + 4 < len(row):
                parts += [len(packed).to_bytes(4, "little"), packed]
            else:
                plain |= 1 << i
                parts.append(row.tobytes())
    return b"".join([len(numbers).to_bytes(4, "little"), bytes([there, plain]), *parts])


def restore(squeezed: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    size, there, plain = int.from_bytes(squeezed[:4], "little"), squeezed[4], squeezed[5]
    rows, at = np.zeros((width, size), np.uint8), 6
    for i in range(width):
        if plain >> i & 1:
            rows[i] = np.frombuffer(squeezed, np.uint8, size, at)
            at += size
        elif there >> i & 1:
            end = at + 4 + int.from_bytes(squeezed[at : at + 4], "little")
            rows[i] = np.frombuffer(pa.decompress(squeezed[at + 4 : end], size, "zstd"), np.uint8)
            at = end
    return np.ascontiguousarray(rows.T).view(kind).ravel()


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(restore(packed, "<u8"), dtype=np.uint64)


def elsewhere(answers: pa.Table, kind: int, size: int) -> np.ndarray:
    """Counts in other blocks of a block's ``size`` sorted distinct keys."""
    mine = answers.filter(pc.equal(answers.column("kind"), kind)).select(["part", "counts"]).sort_by("part")
    found = np.zeros(size, np.int64)
    at = 0
    for packed in mine.column("counts"):
        counts = restore(packed.as_py(), "<u4")
        found[at : at + len(counts)] = counts
        at += len(counts)
    return found
