"""SentencePiece encoding and decoding by a batched Viterbi search in numpy.

A text is cut before each run of blanks, as no piece reaches across one. Each
distinct part is encoded once, and parts of equal length advance together, one
character at a time: the hashes of the substrings that end there probe the sorted
keys of the pieces, and the best way to each position is stored as a
backpointer.

In a unigram model the best way has the highest sum of piece scores. In a BPE
model it is the one that the merges take: a piece may follow another
only if merging their characters leaves both as they are, and exactly one way to
each position consists of such neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from eventide.llm.text_bytes import EXACT_VALUES, bytes_and_offsets, mix, ragged, row_chunks, span_hashes, word_bounds

BLANK = "▁"
_BASE = 0x9E3779B97F4A7C15
_NOT_BLANK = np.ones(256, bool)
_NOT_BLANK[0x20] = False

#: Distinct parts whose pieces a task remembers.
REMEMBERED = 1_000_000

#: Bytes of text encoded at once; a longer text is encoded by itself.
BYTES_AT_ONCE = 1_000_000

#: Cells of the table that tells most substrings from pieces at once.
CELLS = 1 << 20


def _hashes(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the first characters of each row, and the factor that moves a sum to its own start."""
    length = characters.shape[1]
    up, down = np.ones(length + 1, np.uint64), np.ones(length + 1, np.uint64)
    up[1:], down[1:] = _BASE, pow(_BASE, -1, 2**64)
    up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    sums = np.zeros((len(characters), length + 1), np.uint64)
    np.cumsum(mix(characters.astype(np.uint64) + np.uint64(1)) * up[:-1], axis=1, out=sums[:, 1:])
    return sums, down


def _characters(parts: list[str]) -> np.ndarray:
    """Code points of strings of one length, a row each."""
    return np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").reshape(len(parts), -1)


def merge(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge neighbours into the piece with the highest score, the first of equal ones, while any can be; and the last two merged."""
    parts, last = list(text), None
    while len(parts) > 1:
        best = max(range(len(parts) - 1), key=lambda i: (scores.get(parts[i] + parts[i + 1], -np.inf), -i))
        if parts[best] + parts[best + 1] not in scores:
            break
        last = parts[best], parts[best + 1]
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts, last


@dataclass
class Pieces:
    """A vocabulary. Arrays have an entry for each piece; ``left`` and ``right`` are what a BPE piece is merged from."""

    texts: list[str]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    left: np.ndarray
    right: np.ndarray
    hashes: np.ndarray
    shifts: np.ndarray
    unknown: int
    bytes_from: int | None
    unigram: bool
    longest: int
    cells: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each substring hash, or -1."""
        found = np.full(hashes.shape, -1, np.int32)
        maybe = np.nonzero(self.cells[(hashes >> np.uint64(44)).astype(np.int64)])
        some = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        found[maybe] = np.where(self.keys[at] == some, self.ids[at], -1)
        return found

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging the characters of two neighbours leaves both pieces.

        Goes back through the merges that made them, the latest first, and
        looks for a merge across the boundary that would have come earlier.
        """
        x, y, ok, rows = before.copy(), after.copy(), np.ones(len(before), bool), np.arange(len(before))
        limit, tie = np.full(len(before), -np.inf), np.zeros(len(before), bool)
        while len(rows):
            across = self.find(self.hashes[x] + self.hashes[y] * self.shifts[x])
            score = self.scores[across]
            wrong = (across >= 0) & ((score > limit) | (tie & (score == limit)))
            ok[rows[wrong]] = False
            # A character was there from the start; of two equal pieces the left one was merged first.
            made_x = np.where(self.left[x] >= 0, self.scores[x], np.inf)
            made_y = np.where(self.left[y] >= 0, self.scores[y], np.inf)
            split_x = made_x < made_y
            limit, tie = np.where(split_x, made_x, made_y), ~split_x
            x, y = np.where(split_x, self.right[x], x), np.where(split_x, y, self.left[y])
            on = ~wrong & np.isfinite(limit)
            x, y, rows, limit, tie = x[on], y[on], rows[on], limit[on], tie[on]
        return ok


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model that changes no characters but blanks."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    normal, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError("only models with the identity normalizer and a blank before the text are read")
    unigram = model.trainer_spec.model_type == 1
    return pieces_from([(p.piece, p.score, p.type) for p in model.pieces], kinds, unigram)


def pieces_from(listed: list[tuple[str, float, int]], kinds, unigram: bool) -> Pieces:
    texts, scores = [t for t, _, _ in listed], np.array([s for _, s, _ in listed] + [-np.inf])
    usable = {t: i for i, (t, _, kind) in enumerate(listed) if kind in (kinds.NORMAL, kinds.USER_DEFINED)}
    left, right = np.full(len(texts), -1), np.full(len(texts), -1)
    if not unigram:
        by_text = {t: float(scores[i]) for t, i in usable.items()}
        for text, i in list(usable.items()):
            parts, last = merge(text, by_text)
            if len(parts) > 1:
                del usable[text]  # merging never makes it
            elif last:
                left[i], right[i] = usable.get(last[0], -1), usable.get(last[1], -1)
    hashes, shifts = np.zeros(len(texts), np.uint64), np.array([pow(_BASE, len(t), 2**64) for t in texts], np.uint64)
    by_length = defaultdict(list)
    for text, i in usable.items():
        by_length[len(text)].append((text, i))
    for group in by_length.values():
        hashes[[i for _, i in group]] = _hashes(_characters([t for t, _ in group]))[0][:, -1]
    ids = np.array(list(usable.values()))
    ids = ids[np.argsort(hashes[ids])]
    cells = np.zeros(CELLS, bool)
    cells[(hashes[ids] >> np.uint64(44)).astype(np.int64)] = True
    byte = next((i for i, (_, _, kind) in enumerate(listed) if kind == kinds.BYTE), None)
    unknown = next(i for i, (_, _, kind) in enumerate(listed) if kind == kinds.UNKNOWN)
    return Pieces(texts, hashes[ids], ids, scores, left, right, hashes, shifts, unknown, byte, unigram, max(by_length), cells)


class Memory:
    """What a task has worked out: the pieces of parts, by the parts' hashes, and which pieces may follow each other."""

    def __init__(self) -> None:
        self.pairs, self.fits = np.full(CELLS, -1), np.zeros(CELLS, bool)
        self.keys, self.starts, self.counts, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def may_follow(self, before: np.ndarray, after: np.ndarray, pieces: Pieces) -> np.ndarray:
        """As of ``pieces``; a cell remembers the last pair that fell into it."""
        pair = before.astype(np.int64) << 32 | after
        cell = (mix(pair.view(np.uint64)) >> np.uint64(44)).astype(np.int64)
        fits, new = self.fits[cell], self.pairs[cell] != pair
        fits[new] = pieces.may_follow(before[new], after[new])
        self.pairs[cell[new]], self.fits[cell[new]] = pair[new], fits[new]
        return fits

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> None:
        starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(counts) - counts])
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.counts = keys[order], starts[order], counts[order]
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])


def encode_parts(characters: np.ndarray, pieces: Pieces, memory: Memory) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of strings of one length (a row of code points each), and how many each string has."""
    n, length = characters.shape
    sums, down = _hashes(characters)
    start, last = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -2)  # -2: the beginning, or after an unknown character
    best, rows = np.zeros((length + 1, n)), np.arange(n)
    lowest = pieces.scores[pieces.ids].min() - 10
    for end in range(1, length + 1):
        first = max(0, end - pieces.longest)
        found = pieces.find((sums[:, end, None] - sums[:, first:end]) * down[first:end])
        score = np.full(found.shape, -np.inf)
        row, at = np.nonzero(found >= 0)
        piece, before = found[row, at], last[at + first, row]
        if pieces.unigram:
            score[row, at] = best[at + first, row] + pieces.scores[piece]
        else:
            fits = before == -2
            fits[~fits] = memory.may_follow(before[~fits], piece[~fits], pieces)
            score[row[fits], at[fits]] = 0
        alone = found[:, -1] < 0
        score[alone, -1] = best[end - 1, alone] + lowest
        choice = score.argmax(1)
        start[end], best[end] = choice + first, score[rows, choice] if pieces.unigram else 0
        last[end] = np.where(found[rows, choice] >= 0, found[rows, choice], -2)
    steps, at = [], np.full(n, length)
    while at.any():
        code = last[at, rows]
        code = np.where(code == -2, -2 - characters[rows, at - 1].astype(np.int64), code)
        steps.append(np.where(at > 0, code, -1))
        at = np.where(at > 0, start[at, rows], 0)
    table = np.array(steps[::-1]).T
    flat, counts = table[table != -1], (table != -1).sum(1)
    return (flat, counts) if (flat >= 0).all() else _spell_unknown(flat, counts, pieces)


def _spell_unknown(flat: np.ndarray, counts: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown characters (-2 minus the code point) by the pieces of their bytes, or by the unknown piece."""
    characters, which = np.unique(flat[flat < 0], return_inverse=True)
    spelled = [[pieces.unknown] if pieces.bytes_from is None else [pieces.bytes_from + b for b in chr(-2 - c).encode()] for c in characters.tolist()]
    size = np.array([len(s) for s in spelled])
    starts, each = np.arange(len(flat)), np.ones(len(flat), np.int64)
    starts[flat < 0], each[flat < 0] = (len(flat) + np.cumsum(size) - size)[which], size[which]
    ends = np.concatenate([[0], np.cumsum(each)])[np.cumsum(counts)]
    return np.concatenate([flat, *spelled])[ragged(starts, each)], np.diff(ends, prepend=0)


def encode_texts(texts: pa.Array, pieces: Pieces, memory: Memory | None = None) -> pa.ListArray:
    """Piece numbers of whole texts; a null or empty text has none."""
    memory = memory or Memory()
    filled = texts.fill_null("")
    data, at = bytes_and_offsets(filled)
    if b"\xe2\x96\x81" in data.tobytes():  # the sign that stands for a blank counts as one
        data, at = bytes_and_offsets(pa.array([t.replace(BLANK, " ") for t in filled.to_pylist()], pa.large_string()))
    full = np.diff(at) > 0
    data = np.insert(data, at[:-1][full], 0x20)
    at = at + np.concatenate([[0], np.cumsum(full)])
    _, ends = word_bounds(data, at, _NOT_BLANK)
    ends = np.union1d(ends, at[1:][full]).astype(np.int64)  # blanks at the end of a text are a part of their own
    begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
    keys, one, each = np.unique(span_hashes(data, begins, ends, EXACT_VALUES), return_index=True, return_inverse=True)
    if len(memory.keys) + len(keys) > REMEMBERED:
        memory.__init__()
    new = memory.missing(keys)
    spans, fresh = one[new], keys[new]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = characters[ends[spans]] - characters[begins[spans]]
    found = []
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for some in np.array_split(same, len(same) * size // 400_000 + 1):
            a, b = begins[spans[some]], ends[spans[some]]
            text = data[ragged(a, b - a)].tobytes().decode().replace(" ", BLANK)
            found.append((fresh[some], *encode_parts(np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), -1), pieces, memory)))
    if found:
        memory.add(*(np.concatenate(x) for x in zip(*found, strict=True)))
    where = np.searchsorted(memory.keys, keys)[each]
    counts = memory.counts[where]
    flat = memory.flat[ragged(memory.starts[where], counts)]
    bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(ends, at, "right")]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def decode_ids(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """Texts of lists of piece numbers; bytes that are no UTF-8 become U+FFFD."""
    first = pieces.bytes_from
    raw = [bytes([i - first]) if first is not None and first <= i < first + 256 else t.replace(BLANK, " ").encode() for i, t in enumerate(pieces.texts)]
    size = np.array([len(r) for r in raw])
    flat, at = ids.flatten().to_numpy(), np.asarray(ids.offsets, np.int64)
    at = at - at[0]
    body = np.frombuffer(b"".join(raw), np.uint8)[ragged((np.cumsum(size) - size)[flat], size[flat])]
    at = np.concatenate([[0], np.cumsum(size[flat])])[at]
    blank = at[:-1][np.diff(at) > 0]
    blank = blank[body[blank] == 0x20]
    body = np.delete(body, blank)
    at = at - np.searchsorted(blank, at)
    try:
        body.tobytes().decode()
    except UnicodeDecodeError:
        return pa.array([body[a:b].tobytes().decode(errors="replace") for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(body))


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``piece_ids`` of ``text``, their number ``n_pieces``, and ``decoded``, the text they decode to.

    ``decoded`` equals the text, but for the sign U+2581, which becomes a blank.
    A null text has no pieces and decodes to an empty one. Columns of these
    names are replaced.
    """
    added = ("piece_ids", "n_pieces", "decoded")
    source = docs.drop(*added)
    schema = StructType([*source.schema.fields]).add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "integer").add("decoded", "string")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory()
        for batch in batches:
            for part in row_chunks(batch, "text", BYTES_AT_ONCE):
                ids = encode_texts(part.column("text"), pieces, memory)
                columns = [*part.columns, ids, pa.array(np.diff(ids.offsets), pa.int32()), decode_ids(ids, pieces)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *added])

    return source.mapInArrow(code, schema)
