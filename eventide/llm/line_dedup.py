"""Line deduplication by an exact set-similarity join.

A line is the set of its words. A line goes if an earlier one, in the same or
another document, is as similar as ``threshold`` (Jaccard); the order is that
of document ids, then of lines.

Words are ordered by rarity. Two similar sets of ``n`` and ``m`` words share
``s >= t / (1 + t) * (n + m)`` words, and the ``n + m - 2 * s`` others separate
as many of the pairs of neighbours among the shared words at most. So at least
one pair of neighbours is common to both, and the first such pair lies within
the first ``2 * (1 - t) * n + 1`` pairs of either (t: the threshold, 0.5 or
more). Only these pairs are joined on; lengths and positions rule out most
candidates, and the rest are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import broadcast_if_small, stored

#: Cells of the word counts; words that share a cell share a rarity.
RARITY_CELLS = 1 << 14

#: Lines of a group that all its later lines are compared with before the rest of the group is.
LEADERS = 16

#: Lines, with copies, that share a pair of words and are all compared with each other at once.
CROWD = 64

#: Rows of a table of hashes up to which it is sent to every executor.
BROADCAST_HASHES = 1_000_000


def _words(line: Column) -> Column:
    """Distinct words between blanks, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(line), " ")), "")


def _cell(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(RARITY_CELLS)).cast("int")


def word_rarity(lines: DataFrame) -> Column:
    """Counts of all words of ``line`` by cell, as a constant array of bounded size."""
    counted = lines.select(F.explode(F.split(F.lower("line"), " ")).alias("w")).groupBy(_cell(F.xxhash64("w")).alias("cell")).count()
    counts = [0] * RARITY_CELLS
    for cell, n in counted.collect():
        counts[cell] = min(n, (1 << 22) - 1)
    return F.split(F.lit(",".join(map(str, counts))), ",").cast("array<bigint>")


def rare_first(words: Column, rarity: Column) -> Column:
    """The words' 64-bit codes, rarest first: the count in the upper 23 bits, a hash below."""
    low = F.lit((1 << 41) - 1)

    def code(word: Column) -> Column:
        hashed = F.xxhash64(word)
        return F.coalesce(F.shiftleft(F.get(rarity, _cell(hashed)), 41).bitwiseOR(hashed.bitwiseAND(low)), F.lit(0))

    return F.sort_array(F.transform(words, code))  # no nulls: sorted as plain numbers


def similar(left: Column, right: Column, threshold: float) -> Column:
    """Whether the Jaccard similarity of two word sets is at least ``threshold``."""
    shared = F.size(F.array_intersect(left, right))
    return shared * (1 + threshold) >= (F.size(left) + F.size(right)) * threshold - 1e-9


def parity_sketch(codes: Column, half: int) -> Column:
    """64 of 128 bits: bit ``i`` tells whether an odd number of the codes fall on ``i``."""

    def flip(bits: Column, code: Column) -> Column:
        here = code.bitwiseAND(F.lit(64)) == 64 * half
        return F.when(here, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int")))).otherwise(bits)

    return F.aggregate(codes, F.lit(0).cast("long"), flip)


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether two lines' sketches differ in no more bits than the words that only one of two similar lines has."""
    differ = sum((F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high")), F.lit(0))
    return differ <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``document, numbers``: the numbers (from 0) of the lines to remove from each document that has any.

    ``docs`` has ``doc_id`` and ``text``. ``document`` is the hash of both, so
    repeated rows count as one document and lose the same lines. Blank lines
    never go. Null texts have no lines.
    """
    split = docs.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    split = split.filter("trim(line) != ''").withColumn("key", F.xxhash64(F.lower("line")))
    places = stored(split.select("key", F.struct("doc_id", "document", "number").alias("place")), "line-places")
    firsts = stored(places.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("copies")), "line-firsts")

    rarity = word_rarity(split)
    codes, n_pairs = F.col("codes"), F.floor(2 * (1 - threshold) * F.size("codes") + 1e-9) + 1
    coded = split.select("key", rare_first(_words(F.col("line")), rarity).alias("codes"))
    # A line's sketch travels as one more row, at -1.
    sketch = F.struct(F.lit(-1).alias("at"), parity_sketch(codes, 0).alias("pair"), parity_sketch(codes, 1).alias("high"))
    heads = F.transform(
        F.slice(codes, F.lit(1), n_pairs.cast("int")), lambda c, i: F.struct(i.alias("at"), F.xxhash64(c, F.get(codes, i + 1)).alias("pair"), F.lit(0).cast("long").alias("high"))
    )
    signed = coded.select("key", F.size(codes).alias("size"), F.explode(F.concat(heads, F.array(sketch))).alias("s")).select("s.pair", "key", "size", "s.at", "s.high")
    # A line and its copies count once; pairs that no other line has end here.
    group = Window.partitionBy("pair")
    signed = signed.select("*", F.min("key").over(group).alias("least"), F.max("key").over(group).alias("most"), (F.count("*").over(group) > CROWD).alias("crowded"))
    signed = signed.filter("least != most or at < 0").drop("least", "most").distinct()
    signed = stored(signed.join(firsts.select("key", "first"), "key"), "line-pairs")
    sketches = signed.filter("at < 0").select("key", "size", F.col("pair").alias("low"), "high")
    signed = signed.filter("at >= 0").drop("high")

    def candidates(later: DataFrame, earlier: DataFrame, also: Column | bool = True) -> DataFrame:
        """Pairs ``key, other`` of a line and an earlier one that share a pair of words and may be similar; ``also`` is one more condition."""
        a, b = later.alias("a"), earlier.alias("b")
        need = (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-9
        reach = F.least("a.at", "b.at") + F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
        fits = (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-9) & (reach >= need) & also
        found = a.join(b, (F.col("a.pair") == F.col("b.pair")) & (F.col("b.first") < F.col("a.first")) & fits)
        return found.select(F.col("a.key").alias("key"), F.col("b.key").alias("other")).distinct()

    # Most lines of a large group match one of a few early lines, the first of each part of the
    # group; only the others meet those that lead no part.
    crowded = signed.filter("crowded")
    leaders = crowded.groupBy("pair", F.pmod("key", F.lit(LEADERS)).alias("part")).agg(F.min(F.struct("first", "key", "size", "at")).alias("e")).select("pair", "e.*")
    leaders = stored(leaders, "line-leaders")
    few = signed.filter("not crowded")
    pairs = candidates(few, few).union(candidates(crowded, leaders)).distinct()
    a, b = sketches.alias("a"), sketches.withColumnRenamed("key", "other").alias("b")
    close = stored(pairs.join(a, "key").join(b, "other").filter(may_be_similar("a", "b", threshold)).select("key", "other"), "line-candidates")

    asked = stored(close.select("key").union(close.select("other")).union(crowded.select("key")).distinct(), "compared-lines")
    lines = split.join(broadcast_if_small(asked, asked.count(), BROADCAST_HASHES), "key", "left_semi").groupBy("key").agg(F.first("line").alias("line"))
    words = stored(lines.select("key", F.transform(_words(F.col("line")), lambda w: F.xxhash64(w)).alias("words")), "line-words")

    def matched(pairs: DataFrame) -> DataFrame:
        """Keys of the lines that are similar to their other one, by all words."""
        both = pairs.join(words, "key").join(words.select(F.col("key").alias("other"), F.col("words").alias("words_before")), "other")
        return both.filter(similar(F.col("words"), F.col("words_before"), threshold)).select("key").distinct()

    found = stored(matched(close), "first-matches")
    followers = crowded.join(leaders.select("pair", "key"), ["pair", "key"], "left_anti")
    left = crowded.join(found, "key", "left_anti").join(followers.select("pair").distinct(), "pair", "left_semi")
    bits = sketches.drop("size")
    found = stored(found.union(matched(candidates(left.join(bits, "key"), followers.join(bits, "key"), may_be_similar("a", "b", threshold)))).distinct(), "line-matches")

    removed = firsts.join(found.withColumn("similar", F.lit(True)), "key", "left").filter("copies > 1 or similar")
    gone = places.join(removed.select("key", "first", "similar"), "key").filter("similar or place > first")
    return gone.groupBy("place.document").agg(F.collect_set("place.number").alias("numbers"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; other columns are unchanged.

    A document that loses all that it says stays with a blank text, or goes with
    ``drop_emptied``. Null texts stay null.
    """
    gone = stored(find_repeated_lines(docs.select("doc_id", "text"), threshold), "removed-lines")
    keyed = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    gone = gone.select(F.col("document").alias("_document"), F.col("numbers").alias("_numbers"))
    joined = keyed.join(broadcast_if_small(gone, gone.count()), "_document", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_numbers", i)), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_numbers").isNull(), F.col("text")).otherwise(left))
    return (cleaned.filter("_numbers is null or trim(text) != ''") if drop_emptied else cleaned).select(docs.columns)
