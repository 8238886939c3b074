"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_identified
from widewright.llm import inner_products, languages, near_duplicates, personal_data, pieces, token_blocks
from widewright.llm.decontamination import passage_hits, remove_passages
from widewright.llm.licences import file_licences
from widewright.llm.preferences import preference_pairs

DOCS = "doc_id long, text string, lang string, extra string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


# Made-up identifiers, plain and disguised.
@pytest.mark.parametrize("text, kind, found", [
    ("mail a.b@c.example.org now", "email", "a.b@c.example.org"),
    ("write to jane dot doe at example dot com now", "email", "jane dot doe at example dot com"),
    ("jane [at] example (dot) org", "email", "jane [at] example (dot) org"),
    ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("card 4111​1111 1111 1111 ok", "card", "4111​1111 1111 1111"),
    ("call plus four nine one five one two three four five", "phone", "plus four nine one five one two three four five"),
    ("192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
])
def test_identifiers_are_placed_in_the_source(text, kind, found):
    spans = personal_data.find_spans(text)
    assert (kind, found) in [(s.kind, text[s.start:s.end]) for s in spans]


@pytest.mark.parametrize("text", [
    "Visit us at example.com", "You can buy it at amazon.com today", "Look at github.com", "We met at example.org and left at 10",
])
def test_places_on_the_web_are_no_addresses(text):
    assert personal_data.find_spans(text) == []


def test_disguises_with_cues_and_other_digits():
    assert [s.kind for s in personal_data.find_spans("E-mail me: jane at example.com")] == ["email"]
    text = "Tel. +٤٩ ١٥١ ٢٣٤٥٦٧٨"
    assert [text[s.start:s.end] for s in personal_data.find_spans(text)] == ["+٤٩ ١٥١ ٢٣٤٥٦٧٨"]


def test_many_identifiers_in_one_text():
    text = "\u00ad" + " ".join(f"a{i}@example.org" for i in range(100_000))
    assert len(personal_data.find_spans(text)) == 100_000


def test_plain_identifiers_equal_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {
            "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1123@@..+- ()%é") for _ in range(rng.randint(0, 60)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m[0])]
        assert [s[:3] for s in personal_data.plain_spans(text)] == want


def test_masking_keeps_nulls_order_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, "", None, None), (3, "to a@b.example", "en", "y"), (3, "plain", "en", "y")], DOCS)
    docs = docs.withColumn("personal_data", F.lit("clash"))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(r.text or "" for r in masked.collect()) == ["", "", "plain", "to [EMAIL]"]
    assert [r.personal_data for r in personal_data.find_personal_data(docs.where("doc_id < 3")).collect()] == [[], []]


def test_pieces_cover_the_text_and_decode(spark):
    encoder = pieces.load(pieces.default_model())
    texts = ["", "Hello  world\n", " é 漢字 \U0001f600", "a", "▁ b"]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, None])], DOCS)
    for r in pieces.encode_pieces(rows).collect():
        data = (r.text or "").encode()
        assert r.piece_ids == encoder.processor.encode(r.text or "")
        assert b"".join(data[a:b] for a, b in zip(r.piece_starts, r.piece_ends, strict=True)) == data


@pytest.mark.parametrize("trim", [True, False])
def test_character_map_aligns_like_the_library(trim):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=trim)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    encoder = object.__new__(pieces.Encoder)
    encoder.rules, encoder.map = model.normalizer_spec, pieces.CharacterMap(model.normalizer_spec.precompiled_charsmap)
    rng = random.Random(3)
    for _ in range(1000):
        text = "".join(rng.choice("ab ﬁ①２　é") for _ in range(rng.randint(1, 12)))
        normal, offsets = library.normalize(text, with_offsets=True)
        if normal:
            origins = encoder.origins(text)
            starts = np.cumsum([0, *(len(c.encode()) for c in normal)])
            assert [len(text.encode()[:o].decode()) for o in origins[starts]] == offsets


def test_language_of_unseen_and_mixed_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = languages.held_out_language_report(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None, None, None), (2, "12 !?", None, None), (3, "", None, None)], DOCS)
    field = languages.fit(pa.array(["the house and the garden"] * 3 + ["das haus und der garten"] * 3), ["en"] * 3 + ["de"] * 3)
    assert {(r.lang_pred, r.score) for r in languages.identify(odd, field).collect()} == {("und", 0.0)}
    words = languages.words_of(pa.array(["the garden and the house " * 4 + "und das haus der garten " * 4]))
    got, _ = field.marginals(field.scores(languages.features_of(words.distinct))[words.index], *languages.chains(words.row))
    assert [field.languages[i] for i in got.argmax(1)[[2, -2]]] == ["en", "de"]
    assert languages.train(docs.limit(0)) is None


def test_texts_of_several_languages_are_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    one = {r.lang: r.text.split()[:60] for r in docs.where("length(text) > 600").collect()}
    mixed = " ".join(w for start in range(0, 60, 15) for words in one.values() for w in words[start:start + 15])
    odd = [(-1, mixed), (-2, "Мы живём в большом городе и каждый день ходим на работу"), (-3, "12 !?"), (-4, None)]
    odd = spark.createDataFrame([(*r, None) for r in odd], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(spark, docs.unionByName(odd), sf01).where("doc_id < 0").collect()} == {-1}
    assert {r.doc_id for r in keep_identified(spark, odd, sf01).collect()} == {-1, -2}


def test_passages_equal_brute_force(spark):
    docs = [(1, "A b c. D e f g h i j K l m n"), (2, None), (3, ""), (4, "é ü x"), (5, "x y z x y z"), (6, "..b c d e f g h i j k l.. tail")]
    items = [(1, "b c d e f g h i j k l m"), (2, "x"), (3, "y z x"), (4, None), (5, "..."), (6, "É ü"), (2, "x")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    want = {}
    for i, text in docs:
        w, hits, found = words(text), set(), set()
        for key, item in items:
            v = words(item)
            for k in range(max(1, len(v) - 9) if v else 0):
                part = v[k:k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hits |= set(range(at + 1, at + len(part) + 1))
                        found.add(str(key))
        want[i] = (len(w), sorted(hits), sorted(found))
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in passage_hits(d, b).collect()} == want
    assert {r.doc_id for r in remove_passages(d, b).collect()} == {i for i, w in want.items() if not w[1]}
    assert {r.doc_id: r.text for r in remove_passages(d, b, whole_documents=False).collect()}[6] == "..tail"
    assert passage_hits(d, b.limit(0)).where("size(hits) > 0").isEmpty() and passage_hits(d.limit(0), b).isEmpty()


def test_preferences_share_the_common_turns(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "system", "s"), (1, 1, "user", "q"), (1, 1, "user", "q")]
    chosen = spark.createDataFrame([*start, (1, 2, "assistant", "good"), (2, 0, "user", "x"), (3, 0, "user", None)], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "assistant", "bad"), (2, 0, "user", "x"), (4, 0, "user", "y")], schema)
    (row,) = preference_pairs(chosen, rejected).collect()
    assert (row.conv_id, row.n_shared) == (1, 2) and row.prompt.count("<|im_end|>") == 2
    assert [tuple(s) for s in row.chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [s.text for s in row.rejected if s.counts] == ["bad<|im_end|>\n"]


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    gpl, mit = "This work is licensed under the GNU General Public License, version 3.", "This work is licensed under the MIT License."
    files = [("a/LICENSE", gpl), ("a/b/COPYING", mit), ("a/x.txt", "no notice"), ("a/b/c/y.txt", None), ("a/z.txt", f"Words.\n{mit}"), ("q/n.txt", ""), (None, "t")]
    got = {r.path: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("GPL-3.0", "file"), "a/b/COPYING": ("MIT", "file"), "a/x.txt": ("GPL-3.0", "a"),
        "a/b/c/y.txt": ("MIT", "a/b"), "a/z.txt": ("MIT", "file"), "q/n.txt": (None, None), None: (None, None),
    }


# Notices as files word them; the names around them are made up.
@pytest.mark.parametrize("licence, text", [
    ("MIT", "Tools of the Example group, written in Berlin. Released under the MIT License. Enjoy"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Pictures by J. Doe, licensed under CC BY 4.0"),
    ("GPL-3.0", "this tool is distributed under the GPLv3"),
    ("LGPL-2.1", "/* SPDX-License-Identifier: LGPL-2.1 */ int x;"),
    (None, "Licensed under the Example License, version 7."),
    (None, "You need permission to enter. The MIT was founded in 1861."),
])
def test_short_licence_notices(spark, licence, text):
    files = spark.createDataFrame([("a.txt", text), ("b.txt", "other words")], "path string, text string")
    assert {r.path: r.licence for r in file_licences(files).collect()} == {"a.txt": licence, "b.txt": None}


def test_standard_headers_in_comments(spark):
    gnu = """{} is free software; you can redistribute it and/or
modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""
    headers = {
        "Apache-2.0": """Copyright 2020 Example
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
        "GPL-2.0": gnu.format("This program", "", "2"), "GPL-3.0": gnu.format("Example", "", "3"),
        "LGPL-2.1": gnu.format("This library", "Lesser ", "2.1"), "LGPL-3.0": gnu.format("This library", "Lesser ", "3"),
        "AGPL-3.0": gnu.format("This program", "Affero ", "3"),
    }
    files = [
        (f"{mark.strip()[0]}-{name}", "\n".join(mark + line for line in text.split("\n")) + "\nimport os\nx = os.getcwd()\n" * 50)
        for name, text in headers.items() for mark in ("# ", " * ")
    ]
    got = {r.path: (r.licence, r.score > 0.9) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: (path[2:], True) for path, _ in files}


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for high in (1, 2, 300, 60_000, 2**32 - 1):
            ids = rng.integers(0, high, n).astype(np.uint32)
            ids[:1] = 2**32 - 1
            assert (token_blocks.unpack(token_blocks.pack(ids)) == ids).all()


def test_words_are_tokenized_like_whole_texts():
    ours = token_blocks.load(token_blocks.default_tokenizer())
    rng = random.Random(2)
    texts = ["".join(rng.choice("aB é1'st.,<|>\n\t\v\x1c\x85　İΣ́") for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    flat, counts = ours.encode(pa.array([*texts, "<|endoftext|> Hi <|ENDOFTEXT|>"]))
    want = [ours.tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, "<|endoftext|> Hi <|ENDOFTEXT|>"]]
    assert [x.tolist() for x in np.split(flat, np.cumsum(counts)[:-1])] == want


def test_tokenizers_with_other_rules_see_whole_texts(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  World. It's 12:30,\n\tok ", "", None, "Ünï Code <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_blocks.write_token_blocks(docs, f"{scratch}/tokens", tokenizer=path, end_id=50256)
    whole = token_blocks.Tokenizer.from_file(path)
    want = [[*whole.encode(text or "", add_special_tokens=False).ids, 50256] for text in texts]
    rows = spark.read.parquet(f"{scratch}/tokens").orderBy("range", "segment").collect()
    assert isinstance(token_blocks.load(token_blocks.default_tokenizer()), token_blocks.WordTokenizer)
    assert [int(i) for r in rows for i in token_blocks.unpack(r.payload)] == [i for ids in want for i in ids]


def test_stored_tokens_follow_the_key_order(spark, scratch):
    docs = spark.createDataFrame([(5, "b", None, None), (1, None, None, None), (3, "a b", None, None)], DOCS)
    token_blocks.write_token_blocks(docs, f"{scratch}/t")
    rows = token_blocks.read_token_blocks(spark, f"{scratch}/t").orderBy("first").collect()
    assert [k for r in rows for k in r["keys"]] == [1, 3, 5]
    assert [c for r in rows for c in r["counts"]] == [1, 3, 2]


@pytest.mark.parametrize("crowd", [1024, 0])
def test_near_duplicate_groups_equal_brute_force(spark, sf01, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "_CROWD", crowd)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(400)
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, " "), (-3, "One two"), (-4, "one\ttwo")], "doc_id long, text string"))
    sets = {}
    for i, text in sorted(map(tuple, docs.collect())):
        w = spaced_words(text)
        sets[i] = set(zip(w, w[1:], w[2:], strict=False)) if len(w) >= 3 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, words=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_family_just_below_the_threshold(spark, monkeypatch):
    """Pages of one template, each with a few of many blocks: nearly all pairs are alike, but few alike enough."""
    rng, rows = random.Random(5), []
    for i in range(300):
        blocks = rng.sample(range(150), 3)
        rows.append((i, " ".join([*(f"t{n}" for n in range(62)), *(f"b{b}x{n}" for b in sorted(blocks) for n in range(6))])))
    sets = [set(zip(w, w[1:], w[2:], strict=False)) for w in (text.split() for _, text in rows)]
    links = [(i, j) for j in range(300) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group = list(range(300))
    for i, j in links:
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    compared, confirmed = [], near_duplicates.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    monkeypatch.setattr(near_duplicates, "_CROWD", 16)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=80).collect()
    assert [r.component_id for r in sorted(got)] == group and 1 < len(set(group)) < 300
    assert sum(compared) < 300 * 299 / 2 / 10


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "something else"), (3, "something else"), (None, text), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, text), (3, "something else"), (None, text), (None, None)])


@pytest.mark.parametrize("block", [4096, 8])
def test_inner_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "_BLOCK", block)
    rows = [(i, [((i * j * 7) % 13 - 6) / 7.0 * (1 + i % 3) for j in range(5)]) for i in range(60)]
    rows += [(60, None), (61, []), (62, [1.0, None, 1.0, 1.0, 1.0]), (63, [math.nan] * 5), (80, [math.inf] * 5), (100, [1.0, 2.0]), (101, [3.0, -1.0]), (120, [0.0] * 5), (140, [-0.01] * 5)]
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q, v in usable.items():
        scores = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in usable.items() if i != q and len(w) == len(v))
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:20])} if q % 20 == 0 else set()
    got = inner_products.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), queries=F.col("vec_id") % 20 == 0)
    assert set(map(tuple, got.collect())) == want


