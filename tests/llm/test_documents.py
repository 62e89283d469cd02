"""Operators on documents, against brute-force versions, exact round trips and held-out rows."""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from riskloom.llm import decontaminate, queries
from riskloom.llm.decontaminate import find_leaks, split_answer
from riskloom.llm.language import fit_language_model
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.ngram_join import _meeting, ngram_components
from riskloom.llm.pieces import PieceEncoder, PieceVocabulary, encode_pieces
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.token_counts import SPLIT_PATTERN, encode_text, read_ranks, section_token_counts
from tests.conftest import data_dir

KIND = "doc_id long, text string, id string, size int, lang string"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def table(spark, texts):
    """Made-up documents with two more columns, whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], KIND)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, root = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def near_copies():
    """Made-up texts: one base with few and with many edits, a passage that all share, odd rows."""
    rng = random.Random(5)
    base, shared = [f"w{i}" for i in range(120)], " ".join(f"s{i}" for i in range(40))
    texts = ["", None, " \n", "one two", "ONE Two", "a b c d e", " ".join(base)]
    for n in range(40):
        words = list(base)
        for at in rng.sample(range(len(words)), n % 6):
            words[at] = f"e{n}x{at}"
        texts.append(" ".join(words))
    texts += [f"{shared} " + " ".join(f"u{n}x{i}" for i in range(n)) for n in range(30)]
    return list(enumerate(texts, 3))


def test_near_duplicates_match_brute_force(spark):
    texts = near_copies()
    rows = ngram_components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts)


def test_near_duplicates_keep_repeated_rows_and_null_ids(spark):
    rows = ngram_components(table(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert ngram_components(table(spark, [])).count() == 0


def test_sets_meet_only_where_enough_is_left_to_link(spark):
    # Sets of 100 n-grams, each a component of its own, that all have n-gram 7; two have it early in their order.
    rows = [(7, node, 100, 2 if node in (3, 5) else 20, 0, node) for node in range(300)]
    placed = spark.createDataFrame(rows, "shingle long, node long, size int, place int, main long, root long")
    assert [tuple(r) for r in _meeting(placed, 75).collect()] == [(3, 5, 100, 100)]


def test_copies_with_many_changes_are_joined_as_by_brute_force(spark):
    # Made-up copies of one text, changed so much that only some of them link.
    draw, words = random.Random(5), [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(f"x{draw.randrange(9)}" if draw.random() < 0.04 else w for w in words)) for i in range(120)]
    rows = ngram_components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = spark.createDataFrame(
        [(7, "Which alloy melts first in the old furnace? Pewter does."), (8, "Short item here now."), (9, None), (None, "x y")],
        "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(300))
    texts = [(1, f"{filler} which alloy MELTS first, in the old furnace pewter does {filler}"), (2, filler), (3, None),
             (4, "which alloy melts first in the old furnace"), (5, "short item here now"), (6, "")]
    found = table(spark, texts).select("doc_id", F.transform(find_leaks(F.col("text"), items), lambda x: x["item_id"]).alias("i"))
    assert {r.doc_id: r.i for r in found.collect()} == {1: [7], 2: [], 3: [], 4: [], 5: [8], 6: []}
    assert table(spark, texts).where(F.size(find_leaks(F.col("text"), items.limit(0))) > 0).count() == 0


def brute_force_leaks(texts, items, stretch=32):
    """Items by plain BM25 over every pair of adjacent stretches; for items of up to 32 words."""
    def split(t):
        return re.findall(r"[a-z0-9]+", t.lower())

    def pairs(x):
        return set(zip(x, x[1:])) if len(x) > 1 else set(x)

    parts = {i: [split(x) for x in split_answer(t)] for i, t in items}
    bags = {i: Counter(q + a) for i, (q, a) in parts.items()}
    mean = sum(map(Counter.total, bags.values())) / len(bags)
    found = set()
    for d, text in texts:
        words = split(text)
        for at in range(0, len(words), stretch):
            inside = words[at: at + 2 * stretch]
            for i, bag in bags.items():
                weight = {}
                for t, n in bag.items():
                    df = sum(t in b for b in bags.values())
                    weight[t] = math.log(1 + (len(bags) - df + 0.5) / (df + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * bag.total() / mean))
                held = sum(w for t, w in weight.items() if t in inside) / sum(weight.values())
                shares = [len(pairs(x) & (pairs(inside) | set(inside))) / len(pairs(x)) if x else 1 for x in parts[i]]
                if held >= 0.6 and min(shares) >= 0.6:
                    found.add((d, i))
    return found


def leak_pairs(spark, texts, items):
    items = spark.createDataFrame(items, "item_id long, text string")
    rows = table(spark, texts).select("doc_id", F.explode(find_leaks(F.col("text"), items)).alias("x"))
    return {(r.doc_id, r.x.item_id) for r in rows.collect()}


def test_leaks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(4, 20))) + "? " + " ".join(rng.choices(vocabulary, k=3)) + ".") for i in range(30)]
    texts = []
    for d in range(60):
        words = re.findall(r"\w+", rng.choice(items)[1])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "other"
        texts.append((d, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90)) + words + rng.choices(vocabulary, k=20))))
    expected = brute_force_leaks(texts, items)
    assert 20 < len(expected) and leak_pairs(spark, texts, items) == expected
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 7)  # the same from several indexes
    assert leak_pairs(spark, texts, items) == expected


def test_a_long_item_changes_no_other_match(spark):
    items = [(1, "Which alloy melts first in the old furnace? Pewter does."), (2, "Where do grey herons sleep? In tall trees.")]
    gap = " ".join(f"x{i}" for i in range(1500))
    texts = [(1, f"which alloy melts first in the old furnace {gap} pewter does"), (2, f"{gap} where do grey herons sleep in tall trees {gap}")]
    long = (3, " ".join(f"y{i}" for i in range(2000)))
    assert leak_pairs(spark, texts, items) == leak_pairs(spark, texts, [*items, long]) == {(2, 2)}


def test_section_tokens_add_up(spark):
    texts = [(1, "One line\n\n\nthree  lines é\n"), (2, None), (3, ""), (4, "no break"), (4, "no break")]
    rows = section_token_counts(table(spark, texts), RANKS).collect()
    assert sorted((r.char_start, r.char_end) for r in rows if r.doc_id == 1) == [(0, 9), (9, 10), (10, 11), (11, 26)]
    assert [(r.n_tokens, r.section) for r in rows if r.doc_id in (2, 3)] == [(0, 0), (0, 0)]
    assert len([r for r in rows if r.doc_id == 4]) == 2
    assert sum(r.n_crossing for r in rows if r.doc_id == 1) == 1


def test_section_tokens_equal_a_count_by_bytes(spark):
    coder = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    rng = random.Random(5)
    texts = [(i, "".join(rng.choice(["word", " ", "\n", "  ", "é", "don't ", "12", "\t", "。"]) for _ in range(60))) for i in range(40)]
    expected = {}
    for i, text in texts:
        homes = [k for k, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", text)) for _ in line.encode()]
        at = 0
        for token in coder.encode(text):
            own = homes[at: at + len(coder.decode_single_token_bytes(token))]
            at += len(own)
            home = max(sorted(set(own)), key=own.count)
            expected[i, home] = expected.get((i, home), 0) + 1
    found = {(r.doc_id, r.section): r.n_tokens for r in section_token_counts(table(spark, texts), RANKS).collect() if r.n_tokens}
    assert found == expected


def test_very_long_gaps_keep_their_tokens(spark):
    coder = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    for text in ("a" + " " * 20_000 + "b", "\n" * 15_000, "x" + "\t " * 9_000 + ".", " " * 12_000 + "\x1c" + " " * 12_000 + "é"):
        assert encode_text(coder, text).tolist() == coder.encode(text)
    rows = section_token_counts(table(spark, [(1, "a" + " " * 2_000_000 + "b")]), RANKS).collect()
    assert [r.char_end for r in rows] == [2_000_002]
    assert section_token_counts(table(spark, []), RANKS).count() == 0


def test_short_license_notices(spark):
    notices = {"Licensed under the MIT license.": "MIT", "SPDX-License-Identifier: MIT": "MIT", "licensed under the GPLv3": "GPL-3.0",
               "Licensed under CC0 1.0 Universal.": "CC0-1.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
               "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "It is licensed under the BSD 2-Clause license, as ever.": "BSD-2-Clause"}
    texts = [*enumerate(notices), (90, "Drivers are licensed under the new law."), (91, "The licence identifier: see the plate.")]
    assert sorted((r.doc_id, r.license) for r in scan_licenses(table(spark, texts)).collect()) == list(enumerate(notices.values()))
    assert scan_licenses(table(spark, [])).count() == 0


def test_license_notices(spark):
    texts = [(1, "Prose.\nReleased under the MIT License."), (2, "licensed under the APACHE license version 2.0"), (3, None),
             (4, "The license of a driver is renewed under the counter."),
             (5, "Intro\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
                 "provided that the following conditions are met:\n\nMore")]
    rows = scan_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(1, "MIT"), (2, "Apache-2.0"), (5, "BSD")]


def test_licenses_are_told_from_their_relatives(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} International License."
    texts = {"GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "AGPL-3.0": gnu.format("Affero General", 3),
             "LGPL-2.1": gnu.format("Lesser General", 2.1), "CC-BY-4.0": work.format("Attribution 4.0"),
             "CC-BY-SA-4.0": work.format("Attribution-ShareAlike 4.0"), "CC-BY-ND-4.0": work.format("Attribution-NoDerivatives 4.0"),
             "Unlicense": "This is free and unencumbered software released into the public domain.",
             "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                        "which is available at https://www.eclipse.org/legal/epl-2.0/"}
    rows = scan_licenses(table(spark, list(enumerate(texts.values())))).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate(texts))


def test_license_notices_inside_longer_passages(spark):
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "",
           "This program is distributed in the hope that it will be useful,", "but WITHOUT ANY WARRANTY; without even the implied warranty of",
           "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."]
    prose = "some words of prose " * 30
    texts = [(1, "\n".join(f"# {x}" for x in gpl)), (2, "Released under the MIT License. Copyright 2021 Jane Doe."),
             (3, f"{prose}released under the MIT License, {prose}"), (4, f"{prose}released under the counter, {prose}"), (5, None), (6, "")]
    rows = {(r.doc_id, r.license): r for r in scan_licenses(table(spark, texts)).collect()}
    assert sorted(rows) == [(1, "GPL-3.0"), (2, "MIT"), (3, "MIT")]
    assert rows[2, "MIT"].passage == "Released under the MIT License." and rows[3, "MIT"].dice == 1


ODD = ["", " ", "  a  b ", "\n\n x\n", "日本語 テキスト 🙂\x00", "▁a ▁", "ab" * 3000, "the the  the", "\t a\r\n", "The theory of merges."]


def test_pieces_equal_the_installed_encoder_without_dropout():
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = [t for t in ODD if "▁" not in t]
    assert [x.tolist() for x in PieceEncoder(PieceVocabulary(PIECES)).encode(pa.array(plain))] == model.encode(plain)


@pytest.mark.parametrize("dropout", [0.0, 0.3, 1.0])
def test_pieces_decode_to_the_same_text(spark, dropout):
    docs = table(spark, [*enumerate(ODD), (99, None)])
    rows = docs.select("doc_id", encode_pieces(spark, F.col("text"), PIECES, dropout, seed=4).alias("p")).collect()
    assert all(r.p.lossless for r in rows) and len(rows) == len(ODD) + 1


def test_dropout_varies_with_the_seed():
    vocabulary, text = PieceVocabulary(PIECES), pa.array(["international understanding of segmentation"])
    cuts = {tuple(next(iter(PieceEncoder(vocabulary, 0.3, seed).encode(text))).tolist()) for seed in range(6)}
    assert len(cuts) > 2


def test_dropout_is_drawn_for_every_occurrence(spark):
    """A word of a few merges is cut in many ways in one text, and copies of a text differ."""
    encoder = PieceEncoder(PieceVocabulary(PIECES), 0.1, 3)
    lines = pa.array(["understanding"] + ["understanding " * 3000] * 2)
    alone, ids, again = encoder.encode(lines)
    assert ids.tolist() == again.tolist() and encoder.decode(ids) == lines[1].as_py()
    spelt, cuts = [encoder.vocabulary.spelling[o: o + n].tobytes() for o, n in zip(encoder.vocabulary.offsets[ids], encoder.vocabulary.lengths[ids])], set()
    for piece in spelt:
        word = [piece] if piece.startswith(b" ") else [*word, piece]
        cuts.add(tuple(word))
    assert len({c for c in cuts if b"".join(c) == b" understanding"}) > 10
    docs = table(spark, [(i, "a text of some length for understanding " * 5) for i in range(8)])
    rows = docs.select(encode_pieces(spark, F.col("text"), PIECES, 0.1, owner=F.col("doc_id")).alias("p")).collect()
    assert len({tuple(r.p.ids) for r in rows}) == 8 and all(r.p.lossless for r in rows)


def test_share_of_merges_left_out():
    """Of the words that one merge makes, the dropout rate's share stays in two pieces."""
    ids = next(iter(PieceEncoder(PieceVocabulary(PIECES), 0.1, 1).encode(pa.array(["\n".join(["of"] + ["ab"] * 20000)]))))
    assert 0.09 < (ids.size - 2 - 20000 * 2) / 20000 < 0.11


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = queries.document_language(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and lang is not null and text is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "123 !!"), (4, "x")]).withColumn("lang", F.lit("en"))
    model = fit_language_model(docs)
    rows = docs.select("doc_id", model.predict(F.col("text")).alias("p")).collect()
    assert [r.p.lang for r in rows] == ["und", "und", "und", "en"] and not rows[0].p.accepted
    assert fit_language_model(docs.limit(0)).languages == ["und"]


def test_every_language_is_learned(spark):
    docs = spark.createDataFrame([(i, f"word{i} text", f"l{i}") for i in range(205)], "doc_id long, text string, lang string")
    assert len(fit_language_model(docs, epochs=1).languages) == 205


def test_held_out_quality(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    rows = queries.document_quality(spark, data_dir("sf0.01")).join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_without_labels(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "some text")])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == [0.5, 0.5, 0.5]
