"""The text corpus operators against plain Python on small rows, odd ones included.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import re
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from dispersa.llm import (bpe, decontamination, language, licenses, near_duplicates, near_vectors, personal_data,
                          quality, sharding, token_files, word_pieces)
from dispersa.llm.queries import tokenizer_path

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCUMENTS = "doc_id long, text string, part string, list int, component string, n long"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(n)]


PASSAGE = " ".join(prose(1, 25))
TEXTS = {
    0: None, 1: "", 2: "!?.", 3: "Word", 4: " ".join(prose(2, 60)), 5: " ".join(prose(2, 60)),
    6: " ".join([*prose(2, 58), "other", "end"]), 7: f"{' '.join(prose(3, 30))} {PASSAGE.upper()} tail",
    8: " ".join(prose(4, 20_000)), 9: "Σίσυφος ΣΑΣ café <|endoftext|> don't 12 x", 10: "same " * 300,
    11: "Released under the MIT License. Mail a.b@mail.example.com or +1 (017) 555-7713, 10.0.0.255",
    12: "Licensed under the Apache License, Version 2.0. token = \"" + "ab12" * 10 + "\"",
}


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, with other columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, None, 5) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, DOCUMENTS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def twice(spark):
    """Rows that repeat an id or have none."""
    text = " ".join(prose(5, 40))
    return spark.createDataFrame([(1, text), (1, text), (1, None), (None, text), (None, None)], "doc_id long, text string")


def test_bpe_equals_the_library(documents, nothing, twice):
    library = Tokenizer.from_file(tokenizer_path())
    for row in bpe.encode_documents(documents, tokenizer_path()).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(nothing, tokenizer_path()).count() == 0
    assert bpe.encode_documents(twice, tokenizer_path()).count() == 5


def test_token_files_return_what_was_written(spark, documents, nothing, twice, scratch):
    library, start = Tokenizer.from_file(tokenizer_path()), 0
    token_files.write_token_files(documents, tokenizer_path(), f"{scratch}/tokens")
    for row in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(nothing, tokenizer_path(), f"{scratch}/none")
    assert token_files.token_positions(spark, f"{scratch}/none").count() == 0
    token_files.write_token_files(twice, tokenizer_path(), f"{scratch}/twice")
    assert token_files.token_positions(spark, f"{scratch}/twice").count() == 5


def test_known_pieces_are_not_encoded_again():
    with open(tokenizer_path(), encoding="utf-8") as f:
        spec = f.read()
    library, encoded = Tokenizer.from_str(spec), []
    encode = token_files._library_encoder(library)
    table = word_pieces.PieceTable(word_pieces.WordTable(json.loads(spec), lambda words: encoded.extend(words) or encode(words)))
    texts = ["The cat's 12 caf\u00e9s, \u03a3\u03af\u03c3\u03c5\u03c6\u03bf\u03a3!\n\nthe\tcat <|endoftext|>cat", "", " \x01\u6771\u4eac the...", "e\u0301 <|no|> \u0130"]
    for _ in range(2):
        ids, borders = table.ids(texts)
        for text, found in zip(texts, np.split(ids, borders[1:-1])):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(set(encoded)) > 0


def test_near_duplicates(documents, nothing, twice):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in rows.items() if i != r.component_id} == {5: 4, 6: 4}
    assert [i for i, r in rows.items() if not r.kept] == [5, 6]
    assert [rows[i].n_shingles for i in (0, 1, 2, 3, 4, 10)] == [0, 0, 1, 1, 56, 1]
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert near_duplicates.near_duplicates(twice).count() == 5
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(TEXTS) - 2


def test_a_large_group_of_near_copies_is_one_component(spark):
    """Copies that each lack other words: many are linked only through others."""
    rng, base = random.Random(6), prose(7, 120)
    rows = [(i, " ".join(w for k, w in enumerate(base) if k not in set(rng.sample(range(120), 3)))) for i in range(300)]
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    component = {i: i for i in sets}
    while True:
        lower = {a: min(component[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
                 for a in sets}
        if lower == component:
            break
        component = lower
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == component


def test_a_large_group_of_near_copies_is_held_by_few_links(spark, monkeypatch):
    """Each member is compared with several others, but few links for each are enough to find the group."""
    base, links, find = prose(8, 200), [], near_duplicates.components
    rows = [(i, " ".join([*base[:i % 200], f"other{i}", *base[i % 200 + 1:]])) for i in range(400)]
    monkeypatch.setattr(near_duplicates, "components", lambda df, a, b: links.append(df.count()) or find(df, a, b))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert len(rows) - 1 <= max(links) < 2 * len(rows)


def test_benchmark_passages(spark, documents, nothing, twice):
    items = {1: PASSAGE, 2: "word", 3: None, 4: "not there at all", 5: "same same"}
    benchmark = spark.createDataFrame([*items.items(), (1, PASSAGE), (None, "café")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents, benchmark).collect()}
    assert {i: r.n_words for i, r in rows.items()} == {i: len(words(t)) for i, t in TEXTS.items()}
    found = {i: (r.n_hit, r.item_ids) for i, r in rows.items() if r.contaminated}
    assert found == {3: (1, ["2"]), 7: (25, ["1"]), 9: (1, []), 10: (300, ["5"])}
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(documents, benchmark.limit(0)).count() == len(TEXTS)
    assert decontamination.find_benchmark_passages(twice, benchmark).count() == 4


def test_altered_benchmark_passages_are_proximity_matches(spark):
    """A copy with a word put in after every eighth holds no window, but nearly agrees with the item."""
    item = prose(21, 60)
    altered = [w for k, word in enumerate(item) for w in ([word, "extra"] if k % 8 == 7 else [word])]
    backwards, other = list(reversed(item)), prose(22, 60)
    documents = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate([altered, item, other, backwards])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "few words")], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [r.near_item_ids for r in rows] == [["7"], ["7"], [], []]
    assert [r.contaminated for r in rows] == [False, True, False, False]


def test_copies_with_replaced_words_are_proximity_matches(spark):
    """Every eighth word is replaced, so no window is whole and the corpus lacks the words replaced."""
    items = {1: [f"{w}{k}" for k, w in enumerate(prose(23, 60))], 2: [f"{w}x{k}" for k, w in enumerate(prose(24, 10))]}
    copies = [(i, " ".join("other" if k % 8 == 7 else w for k, w in enumerate(t))) for i, t in items.items()]
    documents = spark.createDataFrame([*copies, (3, " ".join(prose(25, 60)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r.near_item_ids, r.contaminated) for r in rows] == [(["1"], False), (["2"], False), ([], False)]


def test_license_scan(documents, nothing, twice):
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents).collect()}
    assert {i: (r.labels, r.n_base, r.first_word) for i, r in rows.items() if r.labels} == {
        11: ("mit", 1, 1), 12: ("apache-2", 1, 3)}
    assert all(r.n_words == len(words(TEXTS[i])) for i, r in rows.items())
    assert licenses.scan_licenses(nothing).count() == 0
    assert licenses.scan_licenses(twice).count() == 5


def test_every_license_of_a_text_is_found(spark):
    """Long notices do not keep the others in the same text from being found."""
    notices = {t.label: t.text for t in licenses.TEMPLATES if t.label in ("mit", "bsd", "gpl-3")}
    texts = [f"{notices['mit']}. {notices['gpl-3']}", f"{notices['bsd']}. {notices['gpl-3']}",
             f"{' '.join(prose(31, 40))} {'. '.join(notices.values())}", " ".join(prose(32, 40))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(documents).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["gpl-3,mit", "bsd,gpl-3", "bsd,gpl-3,mit", ""]


@pytest.fixture(scope="module")
def notices():
    """The usual notices and openings of common licences; names and years in them are made up."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    return [
        ("gpl-3", gnu.format("", 3)), ("gpl-2", gnu.format("", 2).replace(", either", "; either")),
        ("lgpl-2.1", gnu.format("Lesser ", 2.1)), ("agpl-3", gnu.format("Affero ", 3)),
        ("gpl-3", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation"),
        ("gpl-2", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"),
        ("mpl-2", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
                  "MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"),
        ("mpl-2", "Mozilla Public License Version 2.0\n=====\n\n1. Definitions"),
        ("isc", "Copyright (c) 2001 A. Nobody\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
                "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this "
                "permission notice appear in all copies."),
        ("mit", "MIT License\n\nCopyright (c) 2001 A. Nobody"),
        ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("apache-2", "# SPDX-License-Identifier: Apache-2.0"),
        # Another licence's definitions name these without applying them.
        ("", "means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1"),
        ("", "The general public may license software, version 3 of the plan says."),
    ]


def test_common_notices_are_found(spark, notices):
    documents = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    rows = licenses.scan_licenses(documents).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [label for label, _ in notices]


def test_shards(documents, nothing, twice, spark):
    many = spark.range(5000).select("id", "id").toDF("doc_id", "text")
    rows = sharding.assign_shards(many, 16).collect()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 230 < len(slots) < 400
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 200 < len(moved) < 400
    sizes = {r.doc_id: r["size"] for r in sharding.assign_shards(documents, 3).collect()}
    assert sizes == {i: len((t or "").encode()) + 1 for i, t in TEXTS.items()}
    assert sharding.assign_shards(nothing, 3).count() == 0
    assert sharding.assign_shards(twice, 3).count() == 5


def test_personal_data(documents, nothing, twice):
    field = personal_data.learn_field(documents)
    found = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.start:s.stop]) for s in r.spans if s.base]
             for r in personal_data.find_personal_data(documents, field).collect()}
    assert found.pop(11) == [("email", "a.b@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.255")]
    assert not any(found.values())
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert "Mail <email> or <phone>, <ip>" in masked[11] and masked[4] == TEXTS[4]
    assert personal_data.mask_personal_data(nothing).count() == 0
    assert personal_data.mask_personal_data(twice).count() == 5


def test_a_rare_kind_is_learned(spark):
    """One made-up key among thousands of numbers, many of them in copies, is learned, found and masked."""
    key = random.Random(9).randbytes(20).hex()
    texts = [f"{' '.join(prose(k % 4000, 3))} {k % 4000} {' '.join(prose(k % 4000 + 1, 3))}" for k in range(6000)]
    texts.append(f"{' '.join(prose(41, 3))} token = \"{key}\" {' '.join(prose(42, 3))}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.learn_field(documents)
    assert [(kind, texts[-1][a:b]) for a, kind, b in field.best(texts[-1])] == [(4, key)]
    found = personal_data.find_personal_data(documents, field).where("size(spans) > 0").collect()
    assert [(r.doc_id, s.kind, texts[r.doc_id][s.start:s.stop]) for r in found for s in r.spans] == [(6000, "secret", key)]


def test_quoted_keys_are_found_without_learning():
    text = f'key="{"0a1b" * 10}" and "{"7f" * 16}"'  # Made-up keys.
    spans = personal_data._all_spans(text, personal_data.SemiMarkovField())
    assert [(k, text[a:b], base) for a, k, b, base in spans] == [(4, "0a1b" * 10, False), (4, "7f" * 16, False)]


def test_stretches_begin_at_the_start_of_a_text():
    assert list(personal_data.stretches("call 12 now")) == [(0, "call 12 now")]


def test_field_learns_spans_beyond_the_patterns():
    rng = random.Random(8)
    parts = [f"{' '.join(prose(i, 3))} key = \"{rng.getrandbits(160):040x}\" {' '.join(prose(i + 1, 3))}" for i in range(60)]
    parts += [f"{' '.join(prose(i, 4))} {rng.randint(2, 99)} {' '.join(prose(i + 2, 3))}" for i in range(60)]
    field = personal_data.train_field(parts)
    text = "some words key = 0123456789abcdef0123456789abcdef01234567 and 12 more"
    assert [text[a:b] for a, kind, b in field.best(text) if kind == 4] == ["0123456789abcdef0123456789abcdef01234567"]


@pytest.mark.parametrize("leaf, sample", [(1000, 20_000), (100, 150)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, leaf, sample):
    """The second forest is deeper than its sample reaches, and compares in small steps."""
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(near_vectors, "SAMPLE_VECTORS", sample)
    monkeypatch.setattr(near_vectors, "COSINES_AT_ONCE", 100 * leaf)
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.standard_normal((300, 16)), 10, axis=0) + 0.15 * rng.standard_normal((3000, 16))
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(3000 + i, v, "b") for i, v in enumerate(odd)] + [(3010, rows[5][1], "c"), (None, rows[5][1], "c")]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string"))
    found = found.collect()
    links = {r.vec_id: r.n_links for r in found}
    unit = np.vstack([vectors, vectors[5]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(links[i] for i in range(3000)) >= 0.99 * wanted[:3000].sum()
    assert all(links[i] <= wanted[i] for i in range(3000))
    roots, near = np.arange(len(unit)), unit @ unit.T >= 0.95
    for _ in range(50):
        roots = np.where(near, roots, len(unit)).min(axis=1)
    reached = {r.vec_id: r.component_id for r in found}
    assert sum(reached[i] == roots[i] for i in range(3000)) >= 0.99 * 3000
    assert links[3010] == wanted[5] and not any(links[3000 + i] for i in range(7)) and links[None] == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_language_on_held_out_texts(spark, small_dir, nothing, twice):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    prototypes = language.learn_prototypes(documents.where("doc_id % 3 > 0"))
    found = language.identify_language(documents.where("doc_id % 3 = 0"), prototypes).join(documents, "doc_id")
    right = [r.lang_pred == r.lang for r in found.where("length(text) > 100").collect()]
    assert sum(right) >= 0.97 * len(right)
    rows = language.identify_language(twice, prototypes).collect()
    assert [r.lang_pred for r in rows].count("und") == 2
    assert language.identify_language(nothing, prototypes).count() == 0
    assert {r.lang_pred for r in language.identify_language(twice, {}).collect()} == {"und"}


def test_quality_agrees_with_labels(spark, data_dir, nothing, twice):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality.score_quality(documents, quality.learn_quality(documents)).select("doc_id", "kept")
    rows = scored.join(labels, "doc_id").collect()
    good, bad = [r.kept for r in rows if r["quality"] == 1], [r.kept for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)
    assert quality.drop_low_quality(nothing).count() == 0
    assert quality.drop_low_quality(twice).columns == ["doc_id", "text"]
