"""Operators that judge or code single texts, on small made-up rows and held-out documents."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import hash_ring, language_id, license_rules, link_trust, piece_codec, spot_signatures

TEXTS = ["", None, " ", "no license here", "CC  BY-NC and cc by", "All Rights\nReserved. General Public License", "xcc by; cc byte", "Straße 5 cc-by"]


def test_license_phrases_match_a_word_by_word_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = {r.doc_id: r for r in license_rules.scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(n, label) for phrase, label in license_rules.PHRASES.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert row.base_labels == sorted({label for _, label in places}) and set(row.base_labels) <= set(row.labels)


def test_higher_rules_suppress_what_they_contain():
    text = "licensed under the apache license, version 2.0. spdx-license-identifier: mit; the gnu lesser general public license v3"
    keywords = {k for _, k in license_rules._prefilter()[0].iter(text)}
    found = license_rules.scan(text, keywords)
    assert [d.label for d in found] == ["apache-2.0", "mit", "lgpl-3.0"]
    assert [d.priority for d in found] == [2, 3, 1]
    assert len(license_rules.license_rules()) > 200


def _matches(parsed, gap: str, last: bool) -> list[str]:
    """Texts that a parsed expression matches: all choices, each optional part left out and put in."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            literals = [chr(v) for k, v in value if str(k) == "LITERAL"]
            more = [literals[-last] if literals else gap]
        elif kind == "BRANCH":
            more = [t for choice in value[1] for t in _matches(choice, gap, last)]
        elif kind == "SUBPATTERN":
            more = _matches(value[3], gap, last)
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            once = _matches(value[2], gap, last)
            more = [t * value[0] for t in once] if value[0] else ["", *once]
        else:
            more = [""]
        texts = list(dict.fromkeys(a + b for a in texts for b in more))
    return texts


@pytest.mark.parametrize("gap, last", [(" ", False), ("\n", True), ("\n * ", True)])
def test_keywords_let_all_matches_through(gap, last):
    for line in [*license_rules.LICENSES.strip().splitlines(), *license_rules.WORDINGS.strip().splitlines()]:
        label, expression = line.lower().split(" | ", 1)
        pattern = re.compile(license_rules._spaced(expression))
        for text in _matches(re._parser.parse(expression), gap, last):
            text = text.replace(" ", gap)
            if pattern.fullmatch(text):
                keywords = license_rules.keywords_in(text)
                assert any(words <= keywords for words in license_rules.needed_keywords(expression)), (label, text)


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD_TEXT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice"""


@pytest.mark.parametrize(
    "text, labels",
    [
        (MIT_TEXT, ["mit"]),
        (BSD_TEXT, ["bsd-2-clause"]),
        (BSD_TEXT + "\n * 3. Neither the name of the owner nor", ["bsd-3-clause"]),
        (ISC_TEXT, ["isc"]),
        ("the GNU General Public License as published by\nthe Free Software Foundation, either version 3", ["gpl-3.0"]),
        ("GPLv3", ["gpl-3.0"]),
        ("Creative Commons Attribution 4.0", ["cc-by-4.0"]),
        ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa-3.0"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache-2.0"]),
        ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND Python-2.0", ["gpl-2.0", "python-2.0"]),
        ("SPDX-License-Identifier: see below", []),
        ("a simple example of the limits, according to the committee", []),
    ],
)
def test_texts_short_names_and_expressions(text, labels):
    lowered = text.lower()
    assert [d.label for d in license_rules.scan(lowered, license_rules.keywords_in(lowered))] == labels


def test_wrapped_notices_and_both_spellings(spark):
    texts = {
        "GNU General Public\nLicense, version 2": "gpl-2.0",
        "the MIT\nLicense": "mit",
        "Mozilla\nPublic License 2.0": "mpl-2.0",
        "MIT licence": "mit",
        "# under the Apache\n# License, Version 2.0": "apache-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.labels for r in license_rules.scan_licenses(docs).collect()}
    assert all(label in found[i] for i, label in enumerate(texts.values())), found


@pytest.mark.parametrize("rows", [0, 1, 7, 800])
def test_shards_are_even_and_slots_gapless(spark, rows):
    docs = spark.range(rows).withColumn("slot", F.lit("old"))
    placed = [(r.shard, r.slot) for r in hash_ring.assign_shards(docs, [F.col("id")], 8).collect()]
    sizes = [sum(s == shard for s, _ in placed) for shard in range(8)]
    assert len(placed) == rows and max(sizes) - min(sizes) <= 1
    assert sorted(placed) == [(shard, slot) for shard, size in enumerate(sizes) for slot in range(size)]


def test_few_rows_move_to_other_old_shards_when_one_is_added(spark):
    before = {r.id: r.shard for r in hash_ring.assign_shards(spark.range(4000), [F.col("id")], 8).collect()}
    after = {r.id: r.shard for r in hash_ring.assign_shards(spark.range(4000), [F.col("id")], 9).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 4000 * 0.5  # plain modulo would move eight ninths


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?y", "http://a.net", "http://a.net/", "http://www.example.com/de/1#x", "x://example.org/fr/", "x://notorg/fr/", "x://b.example.com?q=/de/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id int, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in link_trust.judge_urls(pages).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("a.net", "", None), ("a.net", "/", "net/"),
        ("www.example.com", "/de/1", "example.com/de/"), ("example.org", "/fr/", "org/fr/"), ("notorg", "/fr/", None), ("b.example.com", "", None),
    ]


def test_trust_follows_links_and_distrust_goes_back(spark):
    page = '<a href="http://{}/">x</a>'.format
    pages = spark.createDataFrame(
        [(1, "x://good.org/fr/", page("friend.com")), (2, "x://friend.com/", None), (3, "x://bad.net/", None), (4, "x://accomplice.com/", page("bad.net")), (5, "x://alone.com/", "")],
        "page_id int, url string, html string",
    )
    assert {r.page_id: r.verdict for r in link_trust.judge_urls(pages).collect()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_propagation_equals_power_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0)]
    frame = spark.createDataFrame([("k", *e) for e in edges], "kind string, source string, target string, weight double")
    seeds = spark.createDataFrame([("k", "a", 4.0)], "kind string, node string, start double")
    found = {r.node: r.score for r in link_trust.spread(frame, seeds).collect()}
    step = np.array([[0, 1, 0], [1 / 3, 0, 2 / 3], [1, 0, 0]])
    score = start = np.array([1.0, 0, 0])
    for _ in range(200):
        score = 0.85 * score @ step + 0.15 * start
    assert [found[n] for n in "abc"] == pytest.approx(score.tolist(), abs=2e-3)


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    """Made-up hosts that each link to the next; the last one is blocked, so all are."""
    pages = [(i, f"http://h{i}.example/", f'<a href="http://h{i + 1}.example/">next</a>') for i in range(20)]
    pages += [(20, "http://h20.example/bad/", ""), (21, "http://other.example/", "")]
    found = link_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules=(("block", "h20.example/bad/"),))
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == set(range(21))


@pytest.mark.parametrize(
    "text,labels",
    [
        ("under the BSD license", {"bsd"}),
        ("licensed under MIT", {"mit"}),
        ("the GNU GPL", {"gpl"}),
        ("GNU Lesser General Public License", {"lgpl"}),
        ("the Apache License", {"apache"}),
        ("Apache License, Version 2.0", {"apache-2.0"}),
        ("attribution-sharealike", {"cc-by-sa"}),
        ("CC BY-SA 4.0", {"cc-by-sa-4.0"}),
        ("a php license plate", set()),
    ],
)
def test_names_get_the_version_that_they_state(text, labels):
    assert {d.label for d in license_rules.scan(text.lower(), license_rules.keywords_in(text.lower()))} == labels


def test_fingerprints_of_edited_texts(spark):
    texts = ["the red fox is in a deep wood of old oak", "", None, "den Wald", "?!", "the red fox is in a deep wood of old oak", "été 😀 the big dog", "x" * 3000]
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in spot_signatures.fingerprint_edits(docs).collect()}
    filled = [t or "" for t in texts]
    for i, text in enumerate(filled):
        cut = len(text) // 3
        row = rows[7 * i]
        assert row.n_chars == len(text)
        assert row.edited_text == text[: len(text) - cut] + filled[i - 1][:cut]
        assert row.next_signatures == rows[7 * (i - 1) % (7 * len(texts))].signatures
        assert bool(row.signatures) == bool(text)
    assert rows[0].signatures == rows[35].signatures and len(rows[0].signatures) == 5


def test_edits_keep_most_signatures_without_common_words(spark):
    russian = "Мы долго шли через тёмный лес пока старый охотник рассказывал детям сказку про хитрую лису которая однажды украла большую рыбу у глупого медведя"
    code = "int main void char buffer size read file while count next print value return zero else break close handle free memory"
    # The second text ends in another language, so common words come in.
    pairs = [(t, t.rsplit(" ", 4)[0] + " the end of a tale") for t in (russian, code)] + [("шесть слов без общих слов тут", "шесть слов без общих слов там")]
    frame = spark.createDataFrame(pairs, "a string, b string").select(*[spot_signatures.signatures(F.col(c)).alias(c) for c in "ab"])
    assert all(r[0] > 0.5 for r in frame.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect())


def test_likeness_is_jaccard(spark):
    pairs = [([], []), ([1], []), ([1, 2, 3], [2, 3, 4]), ([5], [5]), ([1], list(range(500)))]
    frame = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    assert [r[0] for r in frame.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.5, 1.0, 0.0]
    exact = spot_signatures.likeness(F.col("a"), F.col("b"), least=0)
    assert [r[0] for r in frame.select(exact).collect()] == [1.0, 0.0, 0.5, 1.0, 1 / 500]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held", F.col("doc_id") % 4 == 0)
    model = language_id.learn_languages(docs.filter("not held"))
    found = language_id.predict_languages(docs.filter("held and length(text) > 100"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert np.mean([r.rejected for r in found]) < 0.02


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat", "en", 0.1), (2, "der Hund", "de", 0.2), (3, None, "en", None), (4, "123 !", None, 1.0), (5, "", "de", 1.0), (6, "Ж", None, 1.0)], "doc_id int, text string, lang string, score double")
    found = {r.doc_id: r for r in language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()}
    assert [found[i].lang_pred == "und" for i in range(1, 7)] == [False, False, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_languages(docs.filter("lang = 'xx'"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_to_the_text(piece_file, data_root):
    import pyarrow.parquet as pq
    import sentencepiece

    texts = pq.read_table(f"{data_root}/odd/documents.parquet", columns=["text"]).column(0).combine_chunks().slice(0, 300).cast(pa.string())
    odd = ["", " ", "  ", "a  b", "  x  ", "a\n\n b", "\u2581\u2581", "漢字かな hello", "a" * 99, "\x00", "\t\t", "😀😀", " " * 50 + "x", "hello" * 400, None]
    pieces, library = piece_codec.load_pieces(piece_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    for column in (texts, pa.array(odd)):
        ids = piece_codec.encode_texts(column, pieces)
        assert ids.to_pylist() == library.encode([t or "" for t in column.to_pylist()], num_threads=1)
        assert piece_codec.decode_ids(ids, pieces).to_pylist() == [(t or "").replace("\u2581", " ") for t in column.to_pylist()]


def test_unigram_pieces_have_the_highest_score(piece_file):
    """The same vocabulary as a unigram model, against the library's own Viterbi search."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(piece_file, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = -5 - len(piece.piece) % 3 - (hash(piece.score) % 1009) / 1009
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    pieces = piece_codec.pieces_from([(p.piece, p.score, p.type) for p in model.pieces], proto.ModelProto.SentencePiece, True)
    texts = ["The quick brown fox jumps over the lazy dog", "Geschwindigkeitsbegrenzung und Überraschung", "x漢y"]
    assert piece_codec.encode_texts(pa.array(texts), pieces).to_pylist() == library.encode(texts)


def test_encoded_documents_keep_their_columns(spark, piece_file):
    docs = spark.createDataFrame([(1, "two words", "a"), (None, None, "b")], "doc_id int, text string, decoded string")
    found = piece_codec.encode_documents(docs, piece_codec.load_pieces(piece_file)).collect()
    assert [(r.doc_id, r.n_pieces, r.decoded) for r in found] == [(1, 2, "two words"), (None, 0, "")]
