"""Benchmark decontamination with a positional inverted index.

``build_index`` stores where each test term stands in the training documents.
``find_phrases`` starts from the rarest term of each phrase: each of its
postings, moved back by the term's offset, is a possible start of the phrase,
and the postings of the other terms, moved back in the same way, must meet it.
With ``slop`` the other terms may stand some words off (proximity matches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import ascii_lower, broadcast_if_small, stored

#: Runs of ASCII letters and digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW_WORDS = 13


def words(text: Column) -> Column:
    """The words of a text, A-Z as a-z; none for null."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_phrases(items: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``size`` consecutive words (all words of a shorter item): ``phrase, terms, items``."""
    listed = items.select(F.col(id_column).cast("string").alias("item"), words(F.col(text_column)).alias("w")).filter(F.size("w") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    windows = listed.select("item", "w", start.alias("start")).select("item", F.slice("w", F.col("start"), F.lit(size)).alias("terms"))
    found = windows.groupBy("terms").agg(F.collect_set("item").alias("items"))
    return found.select(F.xxhash64("terms").alias("phrase"), "terms", "items")


def build_index(docs: DataFrame, terms: DataFrame, n_terms: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stored postings ``row, term, position, doc_id`` of the given terms (``word, term``) in all documents.

    ``row`` numbers the documents, so null or repeated ids do no harm. Each
    document also gets one posting of term 0 behind its last word, which holds
    its id and, as position, its number of words.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), words(F.col(text_column)).alias("w"))
    spread = numbered.select("row", "doc_id", F.posexplode(F.concat("w", F.array(F.lit("")))).alias("position", "word"))
    known = terms.union(terms.sparkSession.createDataFrame([("", 0)], "word string, term int"))
    postings = spread.join(broadcast_if_small(known, n_terms), "word")
    return stored(postings.select("row", "term", "position", F.when(F.col("term") == 0, F.col("doc_id")).alias("doc_id")), "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """``row, start, length, phrase`` of all places where a phrase (``phrase, terms`` as term numbers) stands.

    The phrase's rarest term fixes ``start``; each other term must stand within
    ``slop`` words of its own place.
    """
    counts = index.filter("term > 0").groupBy("term").agg(F.count("*").alias("n"))
    places = phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    places = stored(places.join(counts, "term"), "phrase-terms")
    whole = Window.partitionBy("phrase")
    order = whole.orderBy("n", "offset")
    ranked = places.withColumn("place", F.row_number().over(order)).withColumn("known", F.count("*").over(whole)).filter("known = length")
    anchors = ranked.filter("place = 1").select("term", "phrase", "offset", "length")
    starts = index.join(broadcast_if_small(anchors, anchors.count()), "term").select(
        "row", (F.col("position") - F.col("offset")).alias("start"), "phrase", "length"
    )
    starts = stored(starts.filter("start >= 0"), "phrase-starts")
    rows = starts.filter("length > 1").select("row").distinct()
    near = index.filter("term > 0").join(broadcast_if_small(rows, rows.count()), "row", "left_semi").select("row", "term", "position")
    others = ranked.filter("place > 1").select("phrase", "offset", "term")
    expected = starts.join(broadcast_if_small(others, others.count()), "phrase").select("row", "start", "phrase", "length", "offset", "term")
    at = F.col("start") + F.col("offset")
    expected = expected.withColumn("position", F.explode(F.sequence(at - slop, at + slop)) if slop else at)
    met = expected.join(near, ["row", "term", "position"]).groupBy("row", "start", "phrase", "length")
    met = met.agg(F.count_distinct("offset").alias("met") if slop else F.count("*").alias("met"))
    return met.filter("met = length - 1").drop("met").union(starts.filter("length = 1").select("row", "start", "phrase", "length")).select(
        "row", "start", "length", "phrase"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, size: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_hit, items, contaminated``.

    A document word inside any occurrence of a benchmark window is hit;
    ``items`` are the ids of the items with such windows, sorted as strings,
    without null ids. A document is contaminated if at least one in ``one_in`` of its
    words, and one or more, are hit. Null and empty texts have no words. With
    an empty benchmark nothing is hit.
    """
    phrases = stored(benchmark_phrases(benchmark, size=size), "benchmark-windows")
    vocabulary = phrases.select(F.explode("terms").alias("word")).distinct()
    numbered = stored(vocabulary.select("word", F.row_number().over(Window.orderBy("word")).alias("term")), "benchmark-terms")
    index = build_index(docs, numbered, numbered.count())
    places = phrases.select("phrase", F.posexplode("terms").alias("offset", "word")).join(numbered, "word")
    coded = places.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("offset", "term"))).alias("t")).select("phrase", F.col("t.term").alias("terms"))
    found = stored(find_phrases(index, coded), "phrase-places")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("row", "start").agg(F.max("length").alias("length"))
    fresh = F.greatest(end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hits = spans.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("row", "phrase").distinct().join(phrases.select("phrase", F.explode("items").alias("item")), "phrase")
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    lengths = index.filter("term = 0").select("row", "doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return lengths.join(hits.join(named, "row", "left"), "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """``docs`` without contaminated documents; those without an id stay."""
    bad = stored(find_contamination(docs, benchmark, one_in).filter("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(bad, bad.count()), "doc_id", "left_anti").select(docs.columns)
