"""Clean a corpus for training: five steps, each over all that the one before kept.

``run`` applies the steps to ``documents`` in a corpus folder; each result is
stored as Parquet and read again, so a lost executor never costs more than the
current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import jobs, language_id, line_dedup, phrase_index, piece_codec, set_join
from eventide.llm.shared import stored, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from their own ``lang`` labels."""
    model = language_id.learn_languages(docs.select("doc_id", "text", "lang"))
    return language_id.predict_languages(docs, model).filter("not rejected").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those that say nothing else go."""
    return line_dedup.remove_repeated_lines(docs, drop_emptied=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return set_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't made of benchmark passages to a twentieth or more."""
    return phrase_index.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece numbers and the text that these decode to."""
    return piece_codec.encode_documents(docs, piece_codec.load_pieces(jobs.piece_model()))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), "corpus-steps")
    return docs
