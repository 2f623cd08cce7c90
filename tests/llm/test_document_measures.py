"""Quality rules, filter audits and vector codes, against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit, quality_rules, vector_codes
from eventide.llm.shared import join_groups

SPACE = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts with repeated phrases and lines, symbols and unusual white space.
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "a b c d e a b c d e",
    "a b c d e f a b c d e g",
    "a a a a a a a",
    "A b c d e\nA b c d e\n\nA b c d e \nother line here\r\nother line here",
    "café naïve 日本語 \U0001f600 # $ < > & | * %",
    "BUY NOW!! " * 30,
    "plain words follow each other here . " * 3,
    "x y z w\x0bv\x0cu",
    "1 2 3 4 5 6 7 8 9 10 11 12",
    "long " + " ".join(f"w{i}" for i in range(3000)),
    "one",
]


def _measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = SPACE.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 1000 else set()
    lines = [line for line in text.split("\n") if SPACE.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_lines": len(lines),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:], strict=False)),
        "n_distinct": len(set(words)),
    }


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("score", F.lit("not a score"))
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(found) == len(TEXTS)
    for key, text in enumerate(TEXTS):
        expected = _measures(text)
        assert {m: found[key][m] for m in expected} == expected, text
        assert 0 <= found[key].score <= 1


def test_accuracies_are_recovered():
    """Votes drawn with known rates: the score tells good from bad documents better than any rule, or all together, do."""
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    signs = np.array([1, -1, -1, -1, -1])
    rates = np.array([[0.2, 0.7, 0.6, 0.7, 0.5], [0.7, 0.02, 0.05, 0.01, 0.03]])
    votes = rng.random((len(good), 5)) < rates[good.astype(int)]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, odds = quality_rules.learn_accuracies(patterns, signs, counts.astype(float))
    assert odds[0] > 0 and (odds[1:] < 0).all()
    right = ((prior + votes @ odds > 0) == good).mean()
    assert right > 0.95 > (~votes[:, 1:].any(axis=1) == good).mean()
    assert right > max((~votes[:, i] == good).mean() for i in range(1, 5))


def test_clean_texts_stay_whatever_the_rest(spark):
    rng = random.Random(4)

    def sentence() -> str:
        return " ".join(f"{rng.choice('abcdefgh')}{rng.choice(['lorem', 'ipsum', 'dolor', 'amet'])}{rng.randrange(9)}" for _ in range(12)).capitalize() + "."

    clean = [(i, " ".join(sentence() for _ in range(9))) for i in range(60)]
    junk = [(100 + i, "*** buy | now | !!! $$$ " * 20) for i in range(6)]
    for rows in (clean, clean + junk):
        scores = {r.doc_id: r.score for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert all(scores[i] >= 0.5 for i, _ in clean)
    assert all(scores[i] < 0.5 for i, _ in junk)


def test_no_documents_no_scores(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judge_quality(empty).count() == 0


# ---------------------------------------------------------------- filter audit


def test_many_labels_are_not_sent_whole_to_every_executor(spark, capsys):
    flags = spark.range(10).select(F.col("id").alias("doc_id"))
    labels = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    filter_audit.marked(flags, labels).select("doc_id", "good").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_many_copied_texts_are_not_sent_whole_to_every_executor(spark, capsys):
    groups = spark.range(300_000).withColumnRenamed("id", "text_key")
    join_groups(spark.range(10).withColumn("text_key", F.col("id")), groups, "text_key", "id").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def _fails(docs: list[tuple]) -> list[str]:
    out = []
    for key, text, _source in docs:
        text = text or ""
        words = SPACE.findall(text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        fails += "E" * any(other < key and (t or "") == text for other, t, _ in docs if None not in (other, key))
        out.append(fails)
    return out


def _documents() -> list[tuple]:
    rng = random.Random(11)
    texts = [*TEXTS, "", "one", None, " ".join(f"Word{i}" for i in range(60)), " ".join(f"w{i % 30}" for i in range(60))]
    texts += [rng.choice(texts) for _ in range(20)]
    return [(rng.randrange(10**6), t, rng.choice(["web", "books", None, ""])) for t in texts]


def test_audit_equals_filters_run_in_every_order(spark):
    docs = _documents()
    marks = {key: (rng := random.Random(key)).choice([(1, 0), (0, 1), (1, 1), (None, 0)]) for key, _, _ in docs[::2]}
    labels = spark.createDataFrame([(k, *m) for k, m in marks.items()], "doc_id long, quality int, toxic int")
    flags = filter_audit.flag_documents(spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("A", F.lit(1)))
    found = filter_audit.audit_filters(filter_audit.marked(flags, labels), "ABCDE", "source", ["good", "toxic"]).collect()
    failed = _fails(docs)
    expected = {}
    for part in {s or "" for _, _, s in docs}:
        own = [(f, *marks.get(k, (0, 0))) for (k, _, s), f in zip(docs, failed, strict=True) if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                missed = sum(name in d[0] for d in own) - len(gone)
                expected[part, order, step] = [len(left), len(gone), missed, sum(d[0] == name for d in own), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.source, r.filter_order, r.step): [r[n] for n in names] for r in found} == expected


def test_copies_are_found_by_many_tasks(spark, monkeypatch):
    """With more groups of copies than are sent to every executor, and for repeated and missing ids."""
    monkeypatch.setattr("eventide.llm.shared.BROADCAST_ROWS", 0)
    docs = [(i, f"text {i % 7}", "web") for i in range(100)] + [(3, "text 3", "web"), (None, "text 3", "web"), (0, "text 0", "web")]
    found = filter_audit.flag_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert sorted((r.doc_id is None, r.doc_id, r.E) for r in found.collect() if r.doc_id is not None) == sorted((False, k, k >= 7) for k, _, _ in docs if k is not None)
    assert [r.E for r in found.collect() if r.doc_id is None] == [False]


# ---------------------------------------------------------------- vector codes


def _codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    kept = [(k, label, v) for k, label, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept = sorted(((k, label, [math.floor(4096 * x) for x in v]) for k, label, v in kept), key=lambda r: r[0])
    width = len(kept[0][2]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, _, v in kept]
    book = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), i) for i, e in enumerate(book[p]))

    for _ in range(rounds):
        for p in range(parts):
            placed = [nearest(p, c[p])[1] for c in cut]
            for i in range(len(book[p])):
                own = [c[p] for c, at in zip(cut, placed, strict=True) if at == i]
                if own:
                    book[p] = [*book[p][:i], [sum(x) // len(own) for x in zip(*own, strict=True)], *book[p][i + 1 :]]
    result = {}
    for (key, label, _), c in zip(kept, cut, strict=True):
        found = [nearest(p, c[p]) for p in range(parts)]
        result[key] = ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label)
    return book, result


def test_codes_equal_a_full_search(spark):
    rng = random.Random(8)
    rows = [(k, rng.choice([1, 2, None]), [rng.choice([-1.0, -0.25, 0.0, 0.1, rng.gauss(0, 0.3)]) for _ in range(16)]) for k in rng.sample(range(1000), 150)]
    rows += [(2000, 1, None), (2001, 1, [math.nan] * 16), (2002, None, [0.0] * 15 + [None]), (-1, 2, [math.inf] * 16), (2003, 2, rows[0][2])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("error", F.lit("no number"))
    book, expected = _codes([(r.vec_id, r.label, r.embedding) for r in vectors.collect()], parts=8, entries=16, rounds=3)
    learned = vector_codes.learn_entries(vectors, rounds=3)
    assert learned.tolist() == book
    found = vector_codes.encode_vectors(vectors, learned).collect()
    assert {r.vec_id: (r.code, r.error, r.label) for r in found} == expected
    for r in found:
        assert r.label_error == sum(e for _, e, label in expected.values() if label == r.label)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_entries(spark, count):
    vectors = spark.createDataFrame([(k, 0, [float(k)] * 8) for k in range(count)], "vec_id long, label int, embedding array<float>")
    book = vector_codes.learn_entries(vectors)
    assert book.shape[1] == count
    assert [(r.code, r.error) for r in vector_codes.encode_vectors(vectors, book).orderBy("vec_id").collect()] == [(f"0{k}" * 8, 0) for k in range(count)]


def test_search_ends_at_the_first_of_equal_entries():
    rng = np.random.default_rng(2)
    entries = rng.integers(-3, 4, (4, 16, 3))
    vectors = rng.integers(-4, 5, (500, 4, 3))
    distance = ((vectors[:, :, None] - entries) ** 2).sum(axis=-1)
    best, found = vector_codes.nearest_entries(vectors, entries)
    assert (best == distance.argmin(axis=2)).all() and (found == distance.min(axis=2)).all()
