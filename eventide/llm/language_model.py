"""Language-model scoring with a weighted backoff automaton.

All words, pairs and triples of words of the training texts are counted, without
a cutoff. A word ``w`` after ``g h`` has the smoothed probability

    P(w | g h) = (c(g h w) + k * P(w | h)) / (c(g h) + k)
    P(w | h) = (c(h w) + m * P(w)) / (c(h) + m),    P(w) = (c(w) + 1) / (N + V + 1)

with ``N`` words and ``V`` distinct ones in training and one unknown word. ``m``
is set so that the model expects new pairs as often as pairs occur only once, and
``k`` likewise for triples. The first word of a text has only the text's begin before it.

Words and pairs are the states of an automaton; each pair seen in training is an
arc from its first word, and each triple one from its first pair. Where a pair has
no arc for a word, its failure arc leads to its last word at the cost
``log(k / (c(g h) + k))``; that of a word leads to the root at the cost
``log(m / (c(h) + m))``, and the root has an arc for any word. A text's score is the sum of the weights on its way.
The counts are never in one place: each block of texts gets those of its own
words, pairs and triples, and builds the part of the automaton that it walks.

Pairs and triples are known by as many bits of a hash as the corpus needs: any
one is mistaken for another with a chance of ``2 ** -SPARE_BITS`` at most.
Words keep all 64 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text_bytes import join_hashes
from eventide.llm.token_blocks import count_elsewhere, elsewhere, hash_bits, read_block, write_blocks

#: Token behind each text; a text begins in the state that follows it.
END = np.uint64(0x456E642D6F662D31)

WORDS, PAIRS, TRIPLES = 1, 2, 3

#: Bits of a pair's or triple's hash beyond those that number all words of the corpus.
SPARE_BITS = 24

#: Bytes of text in a block. Larger blocks send fewer words, pairs and triples in all, but take more memory.
BLOCK_BYTES = 3_000_000


def _tokens(batch: pa.RecordBatch | pa.Table, i: int, bits: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of a block in order, the pair that each makes with the token before, and where texts end."""
    words, first, last = read_block(batch, i)
    ends = np.cumsum(last - first + 1)
    tokens = np.full(int(ends[-1]) if len(ends) else 0, END)
    inner = np.ones(len(tokens), bool)
    inner[ends - 1] = False
    tokens[inner] = words
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, join_hashes(before, tokens) & bits, ends


def _triples(tokens: np.ndarray, pairs: np.ndarray, ends: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens but the first of each text, and the triple that each makes with the pair before."""
    later = np.ones(len(tokens), bool)
    later[np.concatenate([[0], ends[:-1]])[: len(ends)]] = False
    places = np.flatnonzero(later)
    return places, join_hashes(pairs[places - 1], tokens[places]) & bits


def _training_counts(batch: pa.RecordBatch | pa.Table, i: int, bits: np.uint64):
    """Distinct words, pairs and triples of a block, with their counts in training texts."""
    tokens, pairs, ends = _tokens(batch, i, bits)
    train = np.repeat([r["train"] for r in batch.column("rows")[i].as_py()], np.diff(ends, prepend=0)).astype(np.float64)
    places, triples = _triples(tokens, pairs, ends, bits)
    for kind, keys, weights in ((WORDS, tokens, train), (PAIRS, pairs, train), (TRIPLES, triples, train[places])):
        distinct, where = np.unique(keys, return_inverse=True)
        yield kind, distinct, np.bincount(where, weights, len(distinct)).astype(np.int64)


def smoothing(words: np.ndarray, sums: np.ndarray, once: float) -> float:
    """The ``m`` with which words, or pairs (numbers and summed counts by size) are expected to be followed by ``once`` new words."""
    mean, total = sums[words > 0] / words[words > 0], sums[words > 0]
    low, high = 1e-3, 1e9
    for _ in range(60):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if (total * middle / (mean + middle)).sum() < once else (low, middle)
    return low


class States(NamedTuple):
    """Words or pairs as states: sorted arcs ``state * width + token`` with their weights, and the weights of the failure arcs."""

    arcs: np.ndarray
    weights: np.ndarray
    fail: np.ndarray


def states(arcs: np.ndarray, weights: np.ndarray, fail: np.ndarray) -> States:
    order = np.argsort(arcs)
    return States(arcs[order], weights[order], fail)


def walk(tokens: np.ndarray, width: int, met: list[tuple[States, np.ndarray]], root: np.ndarray) -> np.ndarray:
    """The weight that the automaton adds for each token, with all failure arcs on its way.

    ``met`` has the states in which the tokens are met, longest first (-1: none). Where a token
    leads doesn't depend on the arcs taken, so all tokens of a block go at once: those without
    an arc take the failure arc to the next shorter state, and in the end to the root.
    """
    added, left = np.zeros(len(tokens)), np.arange(len(tokens))
    for kind, state in met:
        here = state[left]
        arc = here * width + tokens[left]
        at = np.searchsorted(kind.arcs, arc)
        found = (here >= 0) & (np.append(kind.arcs, -1)[at] == arc)
        added[left[found]] += kind.weights[at[found]]
        left, here = left[~found], here[~found]
        added[left] += np.where(here >= 0, kind.fail[here], 0.0)
    added[left] += root[tokens[left]]
    return added


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under a model of the training texts.

    ``docs`` has ``text``, a boolean ``train`` (null: no) and other columns, which
    are kept. Adds ``n_tokens`` (words between ASCII white space, A-Z as a-z, and an
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (words by themselves) and ``score``. A null text counts as empty and
    has just its end. Without training texts every token is unknown.
    """
    blocks = write_blocks(docs.withColumn("train", F.coalesce("train", F.lit(False))), "text-blocks", BLOCK_BYTES)
    bits = hash_bits(blocks.agg(F.sum(F.col("words") + F.size("rows"))).first()[0] or 0, SPARE_BITS)
    answers = count_elsewhere(blocks, lambda batch, i: _training_counts(batch, i, bits), "ngram-counts")
    histogram = answers.filter("block is null").select("kind", F.posexplode("totals").alias("at", "n")).groupBy("kind", "at").agg(F.sum("n")).collect()
    sizes = {kind: np.zeros((2, 48)) for kind in (WORDS, PAIRS, TRIPLES)}
    for kind, at, n in histogram:
        sizes[kind][divmod(at, 48)] = n
    distinct, total = int(sizes[WORDS][0, 1:].sum()), int(sizes[WORDS][1].sum())
    m = smoothing(sizes[WORDS][0, 1:], sizes[WORDS][1, 1:], sizes[PAIRS][0, 1]) if total else 1.0
    k = smoothing(sizes[PAIRS][0, 1:], sizes[PAIRS][1, 1:], sizes[TRIPLES][0, 1]) if total else 1.0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        tokens, pairs, ends = _tokens(block, 0, bits)
        (_, words, own), (_, two, own_two), (_, three, own_three) = _training_counts(block, 0, bits)
        count, count_two = own + elsewhere(found, WORDS, len(words)), own_two + elsewhere(found, PAIRS, len(two))
        count_three = own_three + elsewhere(found, TRIPLES, len(three))
        token = np.searchsorted(words, tokens)
        before = np.concatenate([[np.searchsorted(words, END)], token[:-1]])
        chance = (count + 1) / (total + distinct + 1)
        _, one, pair = np.unique(pairs, return_index=True, return_inverse=True)
        likely, seen = (count_two + m * chance[token[one]]) / (count[before[one]] + m), count_two > 0
        root, width = np.log10(chance), len(words)
        after_word = states((before[one] * width + token[one])[seen], np.log10(likely[seen]), np.log10(m / (count + m)))
        places, triples = _triples(tokens, pairs, ends, bits)
        at = places[np.unique(triples, return_index=True)[1][count_three > 0]]
        weight = np.log10((count_three[count_three > 0] + k * likely[pair[at]]) / (count_two[pair[at - 1]] + k))
        after_pair = states(pair[at - 1] * width + token[at], weight, np.log10(k / (count_two + k)))
        pair_before = np.full(len(token), -1)
        pair_before[places] = pair[places - 1]
        starts = ends - np.diff(ends, prepend=0)
        scores = np.add.reduceat(walk(token, width, [(after_pair, pair_before), (after_word, before)], root), starts)
        rows = block.column("rows").combine_chunks().flatten()
        added = {
            "n_tokens": pa.array(ends - starts, pa.int64()),
            "n_known": pa.array(np.add.reduceat((count[token] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array([total] * len(ends), pa.int64()),
            "base_score": pa.array(np.add.reduceat(root[token], starts)),
            "score": pa.array(scores),
        }
        names = [f.name for f in rows.type]
        return pa.table([*rows.flatten(), *added.values()], [*names, *added])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema["rows"].dataType.elementType.fields)
    schema = f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    mine = answers.filter("block is not null").select("kind", "part", "block", "counts")
    return blocks.groupBy("block").cogroup(mine.groupBy("block")).applyInArrow(score, schema)
