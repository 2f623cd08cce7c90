"""Text quality by weak supervision: simple rules vote, and their accuracies are learned without labels.

Each rule looks at some measures of a text and votes for good, or for bad, or
abstains. Expectation-maximisation then finds how often each rule votes on good and
on bad documents, and how many documents are good; a document's score is the
probability of being good, given its votes. So one strict rule can't remove a
document on its own merits, as filters that all must pass would.

Only the numbers of documents with equal votes are needed for that, at most two to
the power of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import stored
from eventide.llm.text_bytes import EXACT_VALUES, NOT_SPACE, bytes_and_offsets, join_hashes, row_chunks, span_hashes, totals, word_bounds

#: What each rule votes (1 good, -1 bad), and when, in measures of ``measure_texts``; otherwise it abstains.
RULES = {
    "sentences": (1, "n_words >= 20 and n_stops between n_words / 50 and n_words / 3"),
    "varied": (1, "n_words >= 50 and n_distinct >= 0.4 * least(n_words, 1000)"),
    "odd_words": (-1, "word_chars < 2.5 * n_words or word_chars > 14 * n_words"),
    "symbols": (-1, "n_symbols > 0.1 * n_words"),
    "few_letters": (-1, "n_letters < 0.75 * word_chars"),
    "capitals": (-1, "n_capitals > 0.3 * n_letters"),
    "bare_symbols": (-1, "n_bare > 0.1 * n_words"),
    "digits": (-1, "n_digits > 0.2 * word_chars"),
    "shouting": (-1, "n_marks > 0.1 * n_words"),
    "repeated_lines": (-1, "n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": (-1, "n_repeat_words > 0.15 * n_words"),
    "stuttering": (-1, "n_stutters > 0.1 * n_words"),
    "monotony": (-1, "n_distinct < 0.15 * least(n_words, 1000)"),
}

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_digits", "n_marks", "n_stops",
    "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", "n_distinct", "n_bare",
]

#: Weight of the belief in the rules against that of the documents, and how much likelier a vote
#: against is believed to be where it is right.
TRUST = 1.0
BELIEF = 5

#: Words in a row that count as a phrase.
PHRASE = 5


def _bytes(*ranges: range | bytes) -> np.ndarray:
    member = np.zeros(256, bool)
    for r in ranges:
        member[list(r)] = True
    return member


_FIRST_BYTES = _bytes(range(0x80), range(0xC0, 0x100))  # of UTF-8 characters
_CAPITALS = _bytes(range(0x41, 0x5B))
_NOT_NEWLINE = ~_bytes(b"\n")
_CLASSES = {
    "word_chars": NOT_SPACE & _FIRST_BYTES,
    "n_symbols": _bytes(b"#*$%&|<>"),
    "n_letters": _CAPITALS | _bytes(range(0x61, 0x7B), range(0xC0, 0x100)),
    "n_capitals": _CAPITALS,
    "n_digits": _bytes(range(0x30, 0x3A)),
    "n_marks": _bytes(b"!?"),
    "n_stops": _bytes(b".!?"),
}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def measure_chunk(texts: pa.Array) -> dict[str, np.ndarray]:
    """All ``MEASURES`` of some texts; keys of words, lines and phrases are hashes of 64 bits."""
    data, at = bytes_and_offsets(texts)
    found = {name: totals(member[data], at) for name, member in _CLASSES.items()}

    begins, ends = word_bounds(data, at, _NOT_NEWLINE)
    spoken = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    said = spoken[ends] > spoken[begins]
    begins, ends = begins[said], ends[said]
    first = np.searchsorted(begins, at)
    of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    found["n_lines"] = np.diff(first)
    found["n_dup_lines"] = totals(_repeats(join_hashes(span_hashes(data, begins, ends, EXACT_VALUES), of)), first)

    begins, ends = word_bounds(data, at, NOT_SPACE)
    first = np.searchsorted(begins, at)
    of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    words = join_hashes(span_hashes(data, begins, ends, EXACT_VALUES), of)
    found["n_words"] = np.diff(first)
    found["n_distinct"] = found["n_words"] - totals(_repeats(words), first)
    found["n_stutters"] = totals(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)], first)

    spelled = np.concatenate([[0], np.cumsum((_CLASSES["n_letters"] | _CLASSES["n_digits"])[data])])
    found["n_bare"] = totals(spelled[ends] == spelled[begins], first)

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= PHRASE:
        n = len(words) - PHRASE + 1
        phrases = words[:n]
        for i in range(1, PHRASE):
            phrases = join_hashes(phrases, words[i : n + i])
        starts = np.flatnonzero(of[:n] == of[PHRASE - 1 :])
        _, which, times = np.unique(phrases[starts], return_inverse=True, return_counts=True)
        starts = starts[times[which] > 1]
        covered[starts] += 1
        covered[starts + PHRASE] -= 1
    found["n_repeat_words"] = totals(np.cumsum(covered[:-1]) > 0, first)
    return found


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of ``text``, stored. A null text has no words."""
    docs = docs.select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                found = measure_chunk(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[pa.array(found[m], pa.int64()) for m in MEASURES]], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.mapInArrow(measure, f"doc_id {kind}, {', '.join(f'{m} long' for m in MEASURES)}"), "text-measures")


def learn_accuracies(votes: np.ndarray, signs: np.ndarray, counts: np.ndarray, rounds: int = 200, tolerance: float = 1e-6) -> tuple[float, np.ndarray]:
    """Log-odds of a good document without any vote, and what each rule's vote adds to them.

    ``votes`` (true where a rule votes) has a row for each combination that
    occurs, ``counts`` its documents, ``signs`` the vote of each rule. First, each
    vote against a document halves its chance.

    Junk comes in kinds that have few rules in common, so the data alone may split
    documents by something else than quality. Each rule is therefore believed in
    from the start, as firmly as ``TRUST`` times the documents would prove it: a vote
    against is ``BELIEF`` times as common among bad documents as among all, and
    as much rarer among good ones; a vote in favour is half as common among bad ones. A
    vote never speaks for the opposite of what it says.
    """
    documents = counts.sum()
    overall = (counts @ votes + 1) / (documents + 2)  # how often each rule votes
    believed = np.stack([np.where(signs > 0, overall / 2, np.minimum(overall * BELIEF, 0.5)), np.where(signs > 0, np.maximum(overall, 0.5), overall / BELIEF)])
    chance = 0.5 ** (votes & (signs < 0)).sum(axis=1)
    prior, cast, silent = 0.0, np.zeros(len(signs)), np.zeros(len(signs))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - chance), counts * chance])  # of bad and good documents
        bad, good = (weight @ votes + believed * TRUST * documents + overall) / (weight.sum(axis=1, keepdims=True) + TRUST * documents + 1)
        fits = signs * (good - bad) > 0
        cast, silent = np.where(fits, np.log(good / bad), 0), np.where(fits, np.log((1 - good) / (1 - bad)), 0)
        prior = float(np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)))
        updated = 1 / (1 + np.exp(-np.clip(prior + np.where(votes, cast, silent).sum(axis=1), -500, 500)))
        change, chance = np.abs(updated - chance).max(initial=0), updated
        if change < tolerance:
            break
    return prior + float(silent.sum()), cast - silent


def judge_quality(docs: DataFrame, rules: dict[str, tuple[int, str]] = RULES) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``objections`` (names of the rules that vote against) and ``score``, the
    probability of a good text.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out, and repeated
    rows are judged alike. A text without words, or null, has measures of 0 and
    no votes.
    """
    names, signs = list(rules), np.array([vote for vote, _ in rules.values()])
    voted = measure_texts(docs).withColumn("votes", F.array(*[F.coalesce(F.expr(when), F.lit(False)) for _, when in rules.values()]))
    patterns = voted.groupBy("votes").count().collect()
    votes = np.array([row.votes for row in patterns], bool).reshape(-1, len(names))
    prior, odds = learn_accuracies(votes, signs, np.array([row["count"] for row in patterns], np.float64))

    total = F.lit(prior)
    for i, weight in enumerate(odds.tolist()):
        total = total + F.when(F.col("votes")[i], weight).otherwise(0.0)
    objections = F.array_compact(F.array(*[F.when(F.col("votes")[i], name) for i, name in enumerate(names) if signs[i] < 0]))
    return voted.select("doc_id", *MEASURES, objections.alias("objections"), (1 / (1 + F.exp(-total))).alias("score"))
