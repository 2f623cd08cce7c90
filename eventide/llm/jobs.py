"""The operators applied to the tables of a corpus folder, one function ``(spark, base_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    filter_audit,
    hash_ring,
    language_id,
    language_model,
    license_rules,
    line_dedup,
    link_trust,
    phrase_index,
    piece_codec,
    quality_rules,
    set_join,
    spot_signatures,
    vector_codes,
)
from eventide.llm.shared import broadcast_if_small, stored, table


#: SentencePiece model in the folder of tokenizer files that the environment names.
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model() -> str:
    """Path of the SentencePiece model, below ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _remainder(key: str, by: int) -> Column:
    """crc32 of the key as text modulo ``by``; null keys count as -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % by, F.lit(-1))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    placed = hash_ring.assign_shards(docs, [F.col("doc_id")], shards=8)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's url, by rule or by the trust of its host."""
    return link_trust.judge_urls(table(spark, base_dir, "pages"))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages."""
    found = phrase_index.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and licenses that each document names."""
    found = license_rules.scan_licenses(table(spark, base_dir, "documents"))
    return found.withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")})


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from training."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang", (_remainder("doc_id", 4) == 2).alias("held_out"))
    model = language_id.learn_languages(docs.filter("not held_out").select("doc_id", "text", "lang"))
    return language_id.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of documents and of their edited texts, with the likeness of each to its edit and to the next document.

    ``class_id`` is the smallest ``doc_id`` among a document and all that are like it.
    """
    docs = table(spark, base_dir, "documents")
    classes = stored(spot_signatures.find_classes(docs), "spot-classes")
    found = spot_signatures.fingerprint_edits(docs).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("signatures")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures"), least=0).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures"), least=0).alias("near_next"),
    )
    return found.join(broadcast_if_small(classes, classes.count()), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without lines that repeat, or nearly repeat, an earlier line."""
    return line_dedup.remove_repeated_lines(table(spark, base_dir, "documents"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of the documents is held out from training."""
    held_out = _remainder("doc_id", 7) == 2
    docs = table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return language_model.score_texts(docs).drop("train")


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are alike to 0.8 or more."""
    return set_join.find_near_duplicates(table(spark, base_dir, "documents"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as SentencePiece numbers, with the text that these decode to."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return piece_codec.encode_documents(docs, piece_codec.load_pieces(piece_model())).drop("text")


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is worth keeping.

    Documents of less than ten words, and those of which over a fifth are repeated
    phrases, go in any case; the learned score decides on the others.
    """
    judged = quality_rules.judge_quality(table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*columns, failed.alias("base_failed"), (~failed & (F.col("score") >= 0.5)).alias("kept"), "score", "objections")


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of each label."""
    vectors = table(spark, base_dir, "embeddings")
    book = vector_codes.learn_entries(vectors)
    return vector_codes.encode_vectors(vectors, book).withColumn("codebooks_sha256", F.lit(vector_codes.entries_digest(book)))


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove from each source, at each step of each order that they can run in."""
    flags = filter_audit.flag_documents(table(spark, base_dir, "documents"))
    marked = filter_audit.marked(flags, table(spark, base_dir, "labels"))
    return filter_audit.audit_filters(marked.withColumnRenamed("source", "part"), "ABCDE", "part", ["good", "toxic"])
