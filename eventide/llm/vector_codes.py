"""Compressed vectors: each part of a vector as the number of the nearest of a few learned entries.

Entries are moved to the mean of the parts nearest to them, a few rounds over
all vectors. The nearest entry is found by Orchard's search: from an entry, try
the others in order of their distance to it; go on from the first that is nearer
to the vector; stop at entries more than twice as far from the current one as the
vector is, as these can't be nearer. All parts of a batch search together.

Everything is whole numbers, so results don't depend on how the rows are
partitioned. Only the entries and their sums pass through the Spark driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import join_groups, stored

#: Steps of a component of size 1; components become whole numbers of steps.
STEPS = 4096

#: Largest size of a component in steps, so that sums of squares stay within 64 bits.
LIMIT = 1 << 25


def whole_vectors(batch: pa.RecordBatch, parts: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows with a usable vector and their vectors as whole numbers.

    Unusable are null vectors, those with null or non-finite components, and
    those whose size isn't a multiple of ``parts`` or, if given, ``size``.
    """
    vectors = batch.column("embedding").cast(pa.large_list(pa.float64()))
    offsets, values = vectors.offsets.to_numpy(), vectors.values
    numbers = values.to_numpy(zero_copy_only=False)  # nulls become NaN
    sizes = np.diff(offsets)
    sizes[vectors.is_null().to_numpy(zero_copy_only=False)] = 0
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
    fits = (sizes > 0) & (sizes % parts == 0) & (bad[offsets[1:]] == bad[offsets[:-1]])
    rows = np.flatnonzero(fits)
    if size is None:
        return rows, np.array([])
    rows = rows[sizes[rows] == size]
    found = numbers[offsets[rows][:, None] + np.arange(size)]
    return rows, np.clip(np.floor(found * STEPS), -LIMIT, LIMIT).astype(np.int64)


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part of each vector, the first of equals, and the squared distance to it.

    ``vectors`` is rows x parts x components, ``entries`` parts x entries x components.
    """
    n_parts, n_entries, _ = entries.shape
    between = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=-1)
    lists = np.argsort(between, axis=2, kind="stable")
    reach = np.take_along_axis(between, lists, axis=2).reshape(-1, n_entries)
    # Entries are numbered over all parts; a list ends with a place that nothing reaches.
    lists = (lists + np.arange(n_parts)[:, None, None] * n_entries).reshape(-1, n_entries)
    lists = np.pad(lists, ((0, 0), (0, 1)))
    reach = np.pad(reach, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max)
    flat = entries.reshape(n_parts * n_entries, -1)

    points = vectors.reshape(-1, vectors.shape[-1])
    best = np.tile(np.arange(n_parts) * n_entries, len(vectors))
    distance = ((points - flat[best]) ** 2).sum(axis=-1)
    seen = np.zeros((len(points), n_entries), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    while len(active):
        active = active[reach[best[active], place[active]] <= 4 * distance[active]]
        tried = lists[best[active], place[active]]
        place[active] += 1
        fresh = ~seen[active, tried % n_entries]
        at, tried = active[fresh], tried[fresh]
        seen[at, tried % n_entries] = True
        found = ((points[at] - flat[tried]) ** 2).sum(axis=-1)
        better = (found < distance[at]) | ((found == distance[at]) & (tried < best[at]))
        at = at[better]
        best[at], distance[at], place[at] = tried[better], found[better], 0
    shape = (len(vectors), n_parts)
    return best.reshape(shape) % n_entries, distance.reshape(shape)


def learn_entries(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Entries for each part (parts x entries x components), from the vectors with the smallest ``vec_id`` on.

    An entry that is nearest to nothing stays as it is. Fewer vectors than
    ``entries`` give as many entries as vectors; none give none.
    """
    vectors = vectors.select("vec_id", "embedding")

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_vectors(batch, parts)[0]
            ids = batch.column("vec_id").take(pa.array(rows))
            yield batch.take(pa.array(rows[pc.sort_indices(ids).to_numpy()[:entries]]))

    first = vectors.mapInArrow(usable, vectors.schema).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].embedding)
    start = pa.RecordBatch.from_pydict({"embedding": [r.embedding for r in first]})
    book = whole_vectors(start, parts, size)[1].reshape(-1, parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        book = _moved(vectors.select("embedding"), book)
    return book


def _moved(vectors: DataFrame, book: np.ndarray) -> np.ndarray:
    """Entries at the mean, rounded down, of the parts nearest to them."""
    n_parts, n_entries, width = book.shape
    slots = n_parts * n_entries

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(slots * width, np.int64), np.zeros(slots, np.int64)
        for batch in batches:
            found = whole_vectors(batch, n_parts, n_parts * width)[1].reshape(-1, n_parts, width)
            slot = (nearest_entries(found, book)[0] + np.arange(n_parts) * n_entries).ravel()
            counts += np.bincount(slot, minlength=slots)
            cells = slot[:, None] * width + np.arange(width)
            sums += np.bincount(cells.ravel(), found.ravel(), slots * width).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(slots * (width + 1)), "total": np.concatenate([sums, counts])})

    added = vectors.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(slots * (width + 1), np.int64)
    totals[[r.cell for r in added]] = [r.total for r in added]
    sums, counts = totals[: slots * width].reshape(slots, width), totals[slots * width :, None]
    return np.where(counts > 0, sums // np.maximum(counts, 1), book.reshape(slots, width)).reshape(book.shape)


def encode_vectors(vectors: DataFrame, book: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error, label_error``: two hex digits for each part's entry, the squared distance
    to the entries, and the sum of these over equal labels (nulls together).

    Vectors that are null, hold null or non-finite components or have another
    size than the entries are left out; repeated ids keep their rows. Components
    beyond +-8192 count as that. Other columns are left out.
    """
    n_parts, n_entries, width = book.shape
    rows = vectors.select("vec_id", "label", "embedding")
    digits = np.array([f"{i:02x}" for i in range(max(n_entries, 1))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if n_entries else ():
            at, found = whole_vectors(batch, n_parts, n_parts * width)
            nearest, distance = nearest_entries(found.reshape(-1, n_parts, width), book)
            codes = digits[nearest]
            texts = codes[:, 0]
            for p in range(1, n_parts):
                texts = np.char.add(texts, codes[:, p])
            kept = batch.select(["vec_id", "label"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string()), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    coded = stored(rows.mapInArrow(encode, f"{', '.join(kinds)}, code string, error long"), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_groups(coded, errors, "label", "vec_id")


def entries_digest(book: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
