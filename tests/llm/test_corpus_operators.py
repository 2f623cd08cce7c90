"""Operators that compare texts with each other, against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import components, language_model, line_dedup, phrase_index, set_join, spot_signatures, text_bytes, token_blocks

SCHEMA = "doc_id long, text string"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _groups(nodes, links) -> dict:
    """Smallest node that links reach from each."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 60)] + [(100, 101), (102, 101)]])
def test_components(spark, edges):
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == _groups({n for e in real for n in e}, real)


def _edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(999)}"
    return out


def _near_copies() -> list[tuple]:
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        texts += [" ".join(_edited(rng, words, rng.randrange(4))) for _ in range(rng.randrange(1, 7))]
    texts += ["Same TEXT twice", "same text  twice", "", None, " \n", "one", "ONE", "one two three four five", "one two three four", texts[0], texts[0].upper()]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def test_similar_documents_equal_all_pairs(spark):
    rows = [(key, text and re.sub(r"(w\d*[05]) ", r"\1 the ", text)) for key, text in _near_copies()]
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", spot_signatures.signatures(docs.text).alias("s")).collect()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b])]
    groups = _groups(sets, links)
    alone = {k for k, n in Counter(groups.values()).items() if n == 1}
    found = {r.doc_id: r.class_id for r in spot_signatures.find_classes(docs, 0.7).collect()}
    assert found == {k: g for k, g in groups.items() if g not in alone}
    assert any(sets[a] != sets[b] for a, b in links)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rows = _near_copies()
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(sets, links)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for limit in (set_join.SHINGLES_PER_SEARCH, 300):  # with the small one, groups are cut into parts
        monkeypatch.setattr(set_join, "SHINGLES_PER_SEARCH", limit)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.find_near_duplicates(docs).collect()}
        assert found == {k: (len(s), want[k]) for k, s in sets.items()}
    assert {r.doc_id for r in set_join.keep_one_of_each(docs).collect()} == set(want.values())


def test_packed_keys_take_little_more_than_they_tell():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**52, 1800, np.uint64) << np.uint64(12))
    packed = token_blocks.pack(keys)
    assert (token_blocks.unpack(packed) == keys).all()
    assert len(packed) < len(keys) * (np.log2(2**52 / len(keys)) + 1.44 + 1) / 8 + 50
    for numbers in ([], [0, 0], [7], [2**32 - 1] * 300, range(1000)):
        assert token_blocks.restore(token_blocks.squeeze(np.array(numbers, "<u4")), "<u4").tolist() == [*numbers]


def test_shingles_are_counted_by_few_bits():
    words = np.random.default_rng(2).integers(0, 2**63, 20_000).astype(np.uint64)
    vocabulary, tokens = np.unique(words, return_inverse=True)
    columns = {"vocabulary": [token_blocks.pack(vocabulary)], "tokens": [token_blocks.squeeze(tokens.astype("<u4"))], "ends": [token_blocks.squeeze(np.array([len(words)], "<u4"))]}
    bits = token_blocks.hash_bits(len(words), set_join.SPARE_BITS)
    ((_, keys, counts),) = set_join._documents_with(pa.table(columns), 0, bits)
    assert counts.sum() == len(words) - 4 and len(keys) > 0.99 * len(words)
    assert len(token_blocks.pack(keys)) < 2 * len(keys)


def test_hashing_takes_little_memory(monkeypatch):
    texts = pa.array(["some words of different lengths " * 30_000, None, "", "x" * 400_000 + " y"])
    text_bytes.word_hashes(texts, text_bytes.NOT_SPACE)
    tracemalloc.start()
    hashes, first = text_bytes.word_hashes(texts, text_bytes.NOT_SPACE)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(len(t or "") for t in texts.to_pylist())
    monkeypatch.setattr(text_bytes, "HASHED_BYTES", 50)
    again, _ = text_bytes.word_hashes(texts, text_bytes.NOT_SPACE)
    assert (again == hashes).all() and len(set(hashes.tolist())) == 7 and first.tolist() == [0, 150_000, 150_000, 150_000, 150_002]


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert set_join.find_near_duplicates(docs).collect() == []
    found = set_join.find_near_duplicates(spark.createDataFrame([(None, None), (None, "a b")], SCHEMA)).collect()
    assert sorted(r.n_shingles for r in found) == [0, 1] and {r.component_id for r in found} == {None}


def test_scores_equal_the_formula(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("the a cat dog Sat ran far été".split()) for _ in range(rng.randrange(30))) for _ in range(60)] + ["", None, "unknown words only"]
    rows = [(i, t, i % 5 != 2 and i < 62) for i, t in enumerate(texts)]
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", _lower(t)), None] for i, t, _ in rows}
    words = Counter(w for i, _, train in rows if train for w in tokens[i])
    pairs = Counter(p for i, _, train in rows if train for p in zip([None, *tokens[i]], tokens[i], strict=False))
    triples = Counter(t for i, _, train in rows if train for t in zip([None, *tokens[i]], tokens[i], tokens[i][1:], strict=False))
    total = sum(words.values())
    sizes = np.zeros((2, 48))
    for n in words.values():
        sizes[:, n.bit_length()] += 1, n
    m = language_model.smoothing(sizes[0, 1:], sizes[1, 1:], sum(n == 1 for n in pairs.values()))
    by_pair = np.zeros((2, 48))
    for n in pairs.values():
        by_pair[:, n.bit_length()] += (1, n)
    k = language_model.smoothing(by_pair[0, 1:], by_pair[1, 1:], sum(n == 1 for n in triples.values()))
    for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string, train boolean").repartition(4)).collect():
        mine = tokens[r.doc_id]
        base = [(words[w] + 1) / (total + len(words) + 1) for w in mine]
        full = [(pairs[h, w] + m * p) / (words[h] + m) for h, w, p in zip([None, *mine], mine, base, strict=False)]
        full[1:] = [(triples[g, h, w] + k * p) / (pairs[g, h] + k) for g, h, w, p in zip([None, *mine], mine, mine[1:], full[1:], strict=False)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in words for w in mine), total)
        assert r.base_score == pytest.approx(sum(map(math.log10, base)))
        assert r.score == pytest.approx(sum(map(math.log10, full)))


def test_scores_without_training_texts(spark):
    rows = language_model.score_texts(spark.createDataFrame([(1, "a b", None)], "doc_id int, text string, train boolean")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows] == [(3, 0, 0, 0.0)]


def test_contamination_equals_a_scan(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "Ab", "cd", "ef", "été", "x9"]
    items = [(str(i), " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([30, 13, 14, 3, 1, 0, 40])] + [("1", "cd cd"), (None, "zz zz"), ("n", None)]
    items[4] = ("4", "rare")
    texts = ["", None, "zz, ZZ zz", "rare", "cd cd cd cd"]
    for _ in range(40):
        a, b = rng.choice(items[:7])[1].split(), [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        cut = rng.randrange(len(b) + 1)
        texts.append("; ".join(b[:cut] + a[rng.randrange(3) :] + b[cut:]))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for key, text in items:
        words = split(_lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(key)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for r in phrase_index.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect():
        words, hit, named = split(_lower(texts[r.doc_id])), set(), set()
        for window, keys in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= keys - {None}
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(named)), texts[r.doc_id]
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_matches(spark):
    terms = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, term int")
    docs = spark.createDataFrame([(0, "a b c"), (1, "a x b c"), (2, "a x x x b c"), (3, "c b a")], SCHEMA).coalesce(1)
    index = phrase_index.build_index(docs, terms, 3)
    phrase = spark.createDataFrame([(1, [1, 2, 3])], "phrase long, terms array<int>")
    assert {r.row for r in phrase_index.find_phrases(index, phrase).collect()} == {0}
    assert {r.row for r in phrase_index.find_phrases(index, phrase, slop=1).collect()} >= {0, 1}
    assert 2 not in {r.row for r in phrase_index.find_phrases(index, phrase, slop=1).collect()}


@pytest.mark.parametrize("crowd", [line_dedup.CROWD, 1])
def test_repeated_lines_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    monkeypatch.setattr(line_dedup, "LEADERS", 2)
    rng = random.Random(11)
    lines = [[f"w{rng.randrange(80)}" for _ in range(rng.randrange(1, 30))] for _ in range(25)]
    texts = ["\n".join(" ".join(_edited(rng, x, rng.randrange(3)) if len(x) > 3 else x) for x in rng.sample(lines, rng.randrange(1, 9))) for _ in range(40)]
    texts += ["", None, "\n\n", "Same\nsame\n\nSAME  same"]
    order, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split(" ")) - {""}
            if words and any(len(words & w) >= 0.8 * len(words | w) - 1e-9 for w in order):
                pass
            else:
                kept.append(line)
            order += [words] if words else []
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], SCHEMA + ", number int").repartition(5)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == want
    left = {r.doc_id for r in line_dedup.remove_repeated_lines(docs, drop_emptied=True).collect()}
    assert left == {i for i, t in enumerate(texts) if t == want[i] or want[i].strip()}


def test_group_of_near_copies_beside_strangers_equals_all_pairs(spark):
    """Made-up texts: many edits of one text, and others that share some of its phrases."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(_edited(rng, base, rng.randrange(12))) for _ in range(60)]
    texts += [" ".join(base[i : i + 40] + [f"x{i}y{j}" for j in range(rng.randrange(120))]) for i in range(0, 100, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", spot_signatures.signatures(docs.text).alias("s")).collect()}
    links = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    groups = _groups(sets, links)
    sizes = Counter(groups.values())
    assert max(sizes.values()) > 20 and 1 in sizes.values()
    found = {r.doc_id: r.class_id for r in spot_signatures.find_classes(docs).collect()}
    assert found == {k: g for k, g in groups.items() if sizes[g] > 1}


def test_strangers_with_common_phrases_are_not_compared(spark, monkeypatch):
    """Made-up texts: strangers, any two of which have some phrases in common, and one near copy of each tenth."""
    rng = random.Random(4)
    texts = [[f"the p{k} q{k}" for k in rng.sample(range(5000), 80)] for _ in range(200)]
    texts += [text[:-2] for text in texts[::10]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)
    compared, alike = [], spot_signatures._alike

    def counted(pairs, *others):
        compared.append(pairs.count())
        return alike(pairs, *others)

    monkeypatch.setattr(spot_signatures, "_alike", counted)
    found = {r.doc_id: r.class_id for r in spot_signatures.find_classes(docs).collect()}
    assert found == {k: i * 10 for i in range(20) for k in (i * 10, 200 + i)}
    assert sum(compared) < 2 * len(texts)


def test_bitmaps_tell_large_strangers_apart(spark):
    """Made-up signature sets, too large for sketches of 128 bits; each is followed by one that shares a part of it."""
    rng = random.Random(3)
    sets, pairs = {}, []
    for shared in [0, 10, 100] * 5 + [534, 540, 570, 600] * 5:
        first = rng.sample(range(-(2**31), 2**31), 600)
        at = len(sets)
        sets |= {at: first, at + 1: first[:shared] + rng.sample(range(-(2**31), 2**31), 600 - shared)}
        pairs.append((at, at + 1, 1200))
    rows = [(k, sorted(s)) for k, s in sets.items()]
    frame = spark.createDataFrame(rows + rows[::3], "set long, signatures array<int>")
    left = spot_signatures.close_bitmaps(spark.createDataFrame(pairs, "a long, b long, size int"), frame, 0.8, 16)
    alike = {(a, b) for a, b, _ in pairs if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert len(alike) == 20 and {(r.a, r.b) for r in left.collect()} == alike
