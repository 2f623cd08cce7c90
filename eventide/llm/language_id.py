"""Language identification: averaged hashed subword embeddings under a linear softmax.

Subwords are all runs of three bytes of the text, with A-Z as a-z and every
ASCII character that is no letter as a blank. They hash into buckets, each with
an embedding; a text is the average of its subwords' embeddings, and a softmax
over a linear layer gives the languages' probabilities. Both layers are trained
together by stochastic gradient descent in numpy, on a bounded sample of whole
labelled texts. A part of the sample that training doesn't see calibrates the
probabilities (temperature) and the confidence under which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.text_bytes import bytes_and_offsets, row_chunks

#: Buckets of the subword hash, a power of two.
BUCKETS = 1 << 13

#: Labelled texts of each language that training uses at most.
SAMPLE_PER_LANGUAGE = 600

#: Texts of all languages together that the model learns from; beyond that, each language has fewer.
SAMPLE = 12_000

#: Language of texts that are null or have no letter.
UNDETERMINED = "und"

_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    """``weights`` of each bucket and language, the layers already multiplied; ``threshold`` rejects below it."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return _softmax((scores + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes that begin at each byte, blanks added behind a text's end, and the texts' offsets."""
    data, at = bytes_and_offsets(texts)
    folded = np.full(len(data) + 2, 0x20, np.uint32)
    folded[:-2] = _FOLD[data]
    second, third = folded[1:-1].copy(), folded[2:].copy()
    ends = at[1:][np.diff(at) > 0]
    second[ends - 1] = third[ends - 1] = 0x20
    third[(ends - 2)[ends >= 2]] = 0x20
    key = (folded[:-2] << np.uint32(16)) | (second << np.uint32(8)) | third
    return (key * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1), at


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, at = bytes_and_offsets(texts)
    plain = np.concatenate([[0], np.cumsum((_FOLD[data] >= 0x61) & (_FOLD[data] < 0x7B))])
    found = plain[at[1:]] > plain[at[:-1]]
    for i in np.flatnonzero(~found & (np.diff(at) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its language, the buckets of its subwords and their shares."""
    for batch in batches:
        for part in row_chunks(batch, "text"):
            buckets, at = subwords(part.column("text"))
            rows = []
            for first, last in zip(at[:-1], at[1:], strict=True):
                kinds, counts = np.unique(buckets[first:last], return_counts=True)
                rows.append((kinds.astype("<u2").tobytes(), (counts / max(1, last - first)).astype("<f4").tobytes()))
            buckets_column, shares = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(buckets_column, pa.binary()), pa.array(shares, pa.binary())], ["lang", "buckets", "shares"])


def train(inputs: np.ndarray, labels: np.ndarray, languages: list[str], width: int = 16, epochs: int = 40, batch: int = 64, rate: float = 30.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and the linear layer; ``inputs`` has each text's subword shares in a row."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = order[: len(labels) // 5]
    fit = order[len(held) :]
    embeddings = rng.normal(0, 0.1, (inputs.shape[1], width)).astype(np.float32)
    layer = rng.normal(0, 0.3, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for some in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            hidden = inputs[some] @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= max(1, len(some))
            back = error @ layer.T
            layer -= step / 10 * (hidden.T @ error)
            bias -= step / 100 * error.sum(0)
            embeddings -= step * (inputs[some].T @ back)
    model = LanguageModel(languages, embeddings @ layer, bias)
    if len(held):
        scores = inputs[held] @ model.weights
        own = np.arange(len(held)), labels[held]
        losses = []
        for temperature in np.geomspace(0.1, 10, 41):
            model.temperature = float(temperature)
            losses.append((-np.log(model.probabilities(scores)[own] + 1e-12).mean(), model.temperature))
        model.temperature = min(losses)[1]
    return model


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, keep: float = 0.999) -> LanguageModel:
    """Train on ``doc_id, text, lang``; at most ``per_language`` whole texts of each language, and about ``SAMPLE``
    of all, reach the driver.

    Texts are picked by the hash of their id; null labels and texts are left
    out. The rejection threshold lets a share ``keep`` of the sample pass.
    Without labelled texts the model knows no language and answers ``und``.
    """
    labelled = docs.filter("lang is not null and text is not null and text != ''")
    kinds = labelled.agg(F.approx_count_distinct("lang")).first()[0]
    per_language = max(1, min(per_language, SAMPLE // max(1, kinds)))
    # Only the best rows of each task are shuffled: Spark applies the limit on the rank before the exchange.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = labelled.select("doc_id", "lang").withColumn("rank", rank).filter(F.col("rank") <= per_language).select("doc_id").distinct()
    sample = labelled.join(F.broadcast(picked), "doc_id", "left_semi").select("text", "lang")
    rows = sample.mapInArrow(_frequencies, "lang string, buckets binary, shares binary").collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    rows.sort(key=lambda r: (r.lang, r.buckets, r.shares))
    inputs = np.zeros((len(rows), BUCKETS), np.float32)
    for i, r in enumerate(rows):
        inputs[i, np.frombuffer(r.buckets, "<u2")] = np.frombuffer(r.shares, "<f4")
    labels = np.array([languages.index(r.lang) for r in rows])
    model = train(inputs, labels, languages)
    model.threshold = float(np.quantile(model.probabilities(inputs @ model.weights).max(1), 1 - keep)) * 0.9
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score`` and ``rejected``.

    Whole texts count. A text that is null or has no letter gets ``und``, score
    0 and is rejected; any other gets a learned language, and is rejected if
    its calibrated probability is under the model's threshold. Columns of these
    names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    source = docs.drop(*added)
    schema = StructType([*source.schema.fields]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                texts = part.column("text")
                buckets, at = subwords(texts)
                scores = np.zeros((len(part), len(model.languages)), np.float64)
                full = np.diff(at) > 0
                for k in range(len(model.languages) if len(buckets) else 0):
                    scores[full, k] = np.add.reduceat(model.weights[:, k][buckets], at[:-1][full], dtype=np.float64) / np.diff(at)[full]
                chances, ok = model.probabilities(scores), has_letter(texts)
                best = chances.argmax(1)
                score = np.where(ok, chances[np.arange(len(part)), best], 0.0)
                names = [model.languages[b] if o else UNDETERMINED for b, o in zip(best, ok, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score), pa.array(~ok | (score < model.threshold))], [*part.schema.names, *added])

    return source.mapInArrow(predict, schema)
