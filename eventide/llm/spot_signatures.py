"""Document fingerprints from spots: content words that follow common words.

Wherever a common word (an anchor) stands, it and the next content words form a
chain, and the set of all chains is the document's fingerprint. Where common words
are missing, as in other languages or source code, each word begins a chain. Sets are
partitioned by their length, and pairs are compared by Jaccard only if their
partitions and lengths let them reach the likeness asked for. ``find_classes``
finds all documents that are alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.line_dedup import may_be_similar, parity_sketch
from eventide.llm.shared import broadcast_if_small, stored

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an of and to in is was that it for on with as be at by this "
    "der die das und ist ein eine zu den von mit für auf "
    "le la les un une de du des et est dans pour que qui "
    "el los las una y en es por con del"
).split()

#: Cells of the signature counts.
RARITY_CELLS = 1 << 16

#: Content words in a row from which on each of them begins a chain.
STRETCH = 12

#: 64-bit parts of the bitmaps that tell apart sets too large for a sketch, one comparison after the other.
BITMAP_PARTS = (16, 64)

WORD = r"[\p{L}\p{M}\p{N}]+"


def signatures(text: Column, chain: int = 2) -> Column:
    """The sorted distinct chains of a text as 32-bit numbers in ``array<bigint>``.

    In a stretch of ``STRETCH`` or more content words, and in a text without any
    anchor, each word begins a chain. A text without a whole chain has one signature of all its words, or of its
    characters if it has no words; an empty or null text has none.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))

    def of(parts: Column) -> Column:
        content, spots = parts["content"], parts["spots"]
        # Before the j-th anchor (from 0) at word i stand i - j content words.
        whole = F.filter(spots, lambda s, j: s["at"] - j + chain <= F.size(content))
        chains = F.transform(whole, lambda s, j: _short(F.xxhash64(s["word"], F.slice(content, s["at"] - j + 1, chain))))
        bounds = F.concat(F.array(F.lit(0)), F.transform(spots, lambda s, j: s["at"] - j), F.array(F.size(content)))
        stretches = F.filter(F.arrays_zip(bounds.alias("a"), F.slice(bounds, 2, F.size(spots) + 1).alias("b")), lambda s: (s["b"] - s["a"] >= STRETCH) | (F.size(spots) == 0))
        # The last word that begins a chain has as many words behind it as a chain asks for.
        begins = F.transform(stretches, lambda s: F.struct(s["a"].alias("a"), F.least(s["b"], F.size(content) - chain).alias("b")))
        begins = F.flatten(F.transform(F.filter(begins, lambda s: s["b"] > s["a"]), lambda s: F.sequence(s["a"] + 1, s["b"])))
        bare = F.transform(begins, lambda i: _short(F.xxhash64(F.slice(content, i, chain + 1))))
        return F.array_sort(F.array_distinct(F.concat(chains, bare)))

    # One-element arrays hold intermediate results, so that each is worked out once.
    parts = F.transform(
        F.array(words),
        lambda w: F.struct(
            F.filter(w, lambda x: ~x.isin(ANCHORS)).alias("content"),
            F.filter(F.transform(w, lambda x, i: F.struct(i.alias("at"), x.alias("word"))), lambda s: s["word"].isin(ANCHORS)).alias("spots"),
            F.when(F.size(w) > 0, _short(F.xxhash64(w))).when(F.length(text) > 0, _short(F.xxhash64(text))).alias("all"),
        ),
    )
    sets = F.transform(parts, lambda p: F.struct(of(p).alias("chains"), p["all"].alias("all")))
    filled = F.transform(sets, lambda s: F.when(F.size(s["chains"]) > 0, s["chains"]).when(s["all"].isNotNull(), F.array(s["all"])).otherwise(F.array().cast("array<bigint>")))
    return F.coalesce(filled[0], F.array().cast("array<bigint>"))


def _short(key: Column) -> Column:
    return F.shiftrightunsigned(key, 32)


def fingerprint(sets: Column) -> Column:
    """A signature set as text: hexadecimal numbers, separated by blanks."""
    return F.array_join(F.transform(sets, F.hex), " ")


def length_partition(size: Column, least: float) -> Column:
    """Number of the partition of a set's size; sets two partitions apart are less alike than ``least``."""
    return F.floor(F.log(F.greatest(size, F.lit(1)).cast("double")) / -math.log(least) + 1e-9).cast("int")


def likeness(left: Column, right: Column, least: float = 0.01) -> Column:
    """Jaccard likeness of two signature sets; 0 if it can't reach ``least``, 1 for two empty sets."""
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    apart = F.abs(length_partition(F.size(left), least) - length_partition(F.size(right), least)) > 1 if least else F.lit(False)
    shared = F.size(F.array_intersect(left, right))
    exact = F.transform(F.array(shared), lambda s: s / (small + large - s))[0]
    return F.when(large == 0, 1.0).when(apart | (small < large * least), 0.0).otherwise(exact)


def signature_rarity(sets: DataFrame) -> Column:
    """How often signatures occur in a sixteenth of the sets, by cell, as a constant array; signatures of a cell share a rarity."""
    counted = sets.filter("pmod(set, 16) = 0").select(F.explode("signatures").alias("s")).groupBy(_cell(F.col("s")).alias("cell")).count()
    counts = [0] * RARITY_CELLS
    for cell, n in counted.collect():
        counts[cell] = min(n, (1 << 30) - 1)
    return F.split(F.lit(",".join(map(str, counts))), ",").cast("array<bigint>")


def _cell(signature: Column) -> Column:
    return signature.bitwiseAND(F.lit(RARITY_CELLS - 1)).cast("int")


def meeting_keys(signatures: Column, least: float, rarity: Column) -> Column:
    """Keys of a set of 32-bit signatures; sets with a likeness of ``least`` or more share one at least.

    A key stands for two neighbours in the order of rarity. Alike sets share more signatures than they differ in,
    so some neighbours are common to both, and the first such lie among the first ``2 * (1 - least) * n + 1``
    of either. Strangers seldom share any. If ``least`` is 0.5 or less, keys stand for single signatures.
    """
    size = F.size(signatures)
    ordered = F.sort_array(F.transform(signatures, lambda s: F.shiftleft(F.get(rarity, _cell(s)), 32).bitwiseOR(s.cast("bigint").bitwiseAND(F.lit(2**32 - 1)))))
    if least <= 0.5:
        return F.slice(ordered, F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)
    first = (F.floor(2 * (1 - least) * size + 1e-9) + 1).cast("int")
    # A one-element array holds the order, so that it is worked out once.
    return F.transform(F.array(ordered), lambda o: F.transform(F.slice(o, F.lit(1), first), lambda s, i: F.shiftrightunsigned(F.xxhash64(s, F.get(o, i + 1)), 20)))[0]


def _first_signatures(sets: DataFrame, least: float) -> DataFrame:
    """``s, set, n, part, own, lower``: the keys by which alike sets find each other.

    ``n`` and ``part`` are a set's size and length partition; ``own`` and ``lower`` lead the sets with this key in this
    partition and the next lower one. Keys that only one set has are left out.
    """
    size = F.size("signatures")
    spots = sets.filter(size > 0).select(F.explode(meeting_keys(F.col("signatures"), least, signature_rarity(sets))).alias("s"), "set", size.alias("n"))
    spots = spots.repartition("s").distinct().withColumn("part", length_partition(F.col("n"), least))
    by_part, all_sets = Window.partitionBy("s").orderBy("part"), Window.partitionBy("s")
    leaders = {name: F.min("set").over(by_part.rangeBetween(at, at)) for name, at in (("own", 0), ("lower", -1))}
    shared = spots.select("*", F.min("set").over(all_sets).alias("low"), F.max("set").over(all_sets).alias("high"), *[c.alias(n) for n, c in leaders.items()])
    return stored(shared.filter("low != high").drop("low", "high"), "first-signatures")


def bitmaps(sets: DataFrame, parts: int) -> DataFrame:
    """``set, bits``: as ``parts`` 64-bit numbers, which of ``64 * parts`` places the signatures of each set fall on.

    Two sets differ in at least as many signatures as their bitmaps do in places. Copies of a set change nothing.
    """
    part, bit = F.shiftright("s", 6).bitwiseAND(F.lit(parts - 1)), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("s").bitwiseAND(F.lit(63)).cast("int"))
    bits = F.array(*[F.coalesce(F.bit_or(F.when(part == i, bit)), F.lit(0).cast("long")) for i in range(parts)])
    return sets.select("set", F.explode("signatures").alias("s")).groupBy("set").agg(bits.alias("bits"))


def close_bitmaps(pairs: DataFrame, sets: DataFrame, least: float, parts: int) -> DataFrame:
    """``pairs`` (``a, b, size``: of both sets together) without those whose bitmaps differ in more places than alike sets may."""
    bits = bitmaps(_asked(pairs, sets), parts)
    both = pairs.join(bits.select(F.col("set").alias("a"), F.col("bits").alias("x")), "a").join(bits.select(F.col("set").alias("b"), F.col("bits").alias("y")), "b")
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    return stored(both.filter(differ <= F.col("size") * ((1 - least) / (1 + least)) + 1e-9).select("a", "b", "size"), "close-bitmaps")


def _asked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of all sets that occur in ``pairs``."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    return sets.join(broadcast_if_small(asked, asked.count()), "set", "left_semi")


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the distinct ``pairs`` (``a, b``) whose signature sets have a likeness of ``least`` or more."""
    # Sketches of 128 bits rule out most small strangers, and bitmaps the larger ones, before whole sets are sent.
    bits = sets.select("set", F.size("signatures").alias("size"), "low", "high").distinct()
    a, b = bits.withColumnRenamed("set", "a").alias("x"), bits.withColumnRenamed("set", "b").alias("y")
    pairs = stored(pairs.join(a, "a").join(b, "b").filter(may_be_similar("x", "y", least)).select("a", "b", (F.col("x.size") + F.col("y.size")).alias("size")), "spot-pairs")
    for parts in BITMAP_PARTS:
        pairs = close_bitmaps(pairs, sets, least, parts)
    whole = _asked(pairs, sets).groupBy("set").agg(F.first("signatures").alias("signatures"))
    both = pairs.join(whole.select(F.col("set").alias("a"), F.col("signatures").alias("left")), "a")
    both = both.join(whole.select(F.col("set").alias("b"), F.col("signatures").alias("right")), "b")
    return stored(both.filter(likeness(F.col("left"), F.col("right"), least) >= least).select("a", "b"), "alike-sets")


def connect_sets(sets: DataFrame, least: float) -> DataFrame:
    """``node, root`` of all sets that chains of sets with a likeness of ``least`` or more connect to others.

    ``sets`` has ``set`` (a number that equal sets share), ``signatures``, sorted, and their sketch, ``low`` and ``high``. Sets that share a first
    signature are compared with one leader of each length partition at first. That connects most of a large group of near copies;
    from then on, only sets of different components meet.
    """
    spots = _first_signatures(sets, least)
    led = spots.select(F.explode(F.array("own", "lower")).alias("a"), F.col("set").alias("b")).filter("a != b")
    links = _alike(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, least)
    roots = connected_components(links)
    known = spots.join(broadcast_if_small(roots, roots.count()), spots["set"] == roots["node"], "left")
    group = Window.partitionBy("s")
    known = known.select("s", "set", F.col("n").alias("size"), "part", F.coalesce("root", "set").alias("root"))
    known = known.select("*", F.min("root").over(group).alias("first"), F.max("root").over(group).alias("last")).filter("first != last").drop("last")
    # With their sketches, most strangers part where they meet.
    known = stored(known.join(sets.select("set", "low", "high").distinct(), "set"), "unconnected-signatures")
    # Of two sets in different components, one at least isn't in the first component of the group.
    x, y = known.alias("x"), known.filter("root != first").alias("y")
    fits = (F.abs(F.col("x.part") - F.col("y.part")) <= 1) & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * least - 1e-9)
    met = x.join(y, (F.col("x.s") == F.col("y.s")) & (F.col("x.root") != F.col("y.root")) & fits & may_be_similar("x", "y", least))
    met = met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
    return connected_components(links.union(_alike(met, sets, least)))


def find_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of all documents that others are like: the smallest ``doc_id`` that a chain of similar documents reaches.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty. Two documents are similar if the likeness
    of their signature sets is ``least`` or more.
    """
    # Signatures are below 2^32; shifted by half of that, they fit into four bytes.
    small = F.transform(signatures(F.coalesce("text", F.lit(""))), lambda s: (s - 2**31).cast("int"))
    signed = docs.select("doc_id", small.alias("signatures")).withColumn("set", F.xxhash64("signatures"))
    sets = stored(signed.withColumns({name: parity_sketch(F.col("signatures"), half) for half, name in enumerate(("low", "high"))}), "spot-signatures")
    roots = connect_sets(sets, least).withColumnRenamed("node", "set")
    placed = sets.select("doc_id", "set").join(roots, "set", "left").select("doc_id", F.coalesce("root", "set").alias("root"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).filter("n > 1")
    return placed.join(classes, "root").select("doc_id", "class_id")


def _block(key: Column, bounds: list) -> Column:
    """How many of the sorted bounds are below the key; looks at about twice the square root of them."""
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    group = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b < key))
    inside = F.element_at(F.array(*[F.lit(g) for g in groups]), F.greatest(group, F.lit(1)))
    return F.greatest(group - 1, F.lit(0)) * width + F.size(F.filter(inside, lambda b: b < key))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", blocks: int | None = None, derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the document with the next lower key; the last is followed by the first.

    Keys are cut into blocks of about equal size and each block is sorted by
    itself. The first row of a block also goes, as a copy, to the end of the
    block before it. ``derived`` columns are added, with their ``next_`` ones, once rows are in
    their blocks, so that they needn't be sent there.
    """
    derived = derived or {}
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile(key, [i / blocks for i in range(1, blocks)], 1 / (4 * blocks)) if blocks > 1 else []
    block = _block(F.col(key), sorted({int(c) for c in cuts}))
    heads = docs.groupBy(block.alias("b")).agg(F.max(key).alias("head")).orderBy(F.desc("b")).collect()
    if not heads:
        docs, columns = docs.withColumns(derived), [*columns, *derived]
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = [(h.head, heads[i - 1].b) for i, h in enumerate(heads)]  # for the first block, the last one
    copies = spark.createDataFrame(before, f"head {docs.schema[key].dataType.simpleString()}, block_before int")
    placed = docs.withColumn("block", block).join(F.broadcast(copies), F.col(key).eqNullSafe(F.col("head")), "left")
    own, copy = F.struct(F.col("block"), F.lit(False).alias("copy")), F.struct(F.col("block_before").alias("block"), F.lit(True).alias("copy"))
    spots = F.when(F.col("block_before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    placed = placed.select(*docs.columns, F.explode(spots).alias("spot")).select(*docs.columns, "spot.block", "spot.copy")
    if derived:
        placed, columns = placed.repartition("block").withColumns(derived), [*columns, *derived]
    order = Window.partitionBy("block").orderBy("copy", F.desc(key))
    led = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return led.filter("not copy").drop("block", "copy")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last third (rounded down) replaced by as many first characters of ``following``, or all."""
    cut = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(following, F.lit(1), cut))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    ``docs`` has ``doc_id`` (an integer) and ``text``; null texts count as empty. Returns ``doc_id, n_chars,
    edited_text, signatures, edited_signatures, next_signatures``.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = with_next(read, ["text"], derived={"signatures": signatures(F.col("text"))})
    edited = signed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited_text(F.col("text"), F.col("next_text")).alias("edited_text"), "signatures", "next_signatures"
    )
    return edited.withColumn("edited_signatures", signatures(F.col("edited_text")))
