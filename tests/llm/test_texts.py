import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from linkgraph.llm import chosen_path_join, language_mixture, license_notices, license_scan, personal_data
from linkgraph.llm.order_minhash import edit_fingerprints, fingerprint, likeness
from linkgraph.llm.shingles import shingle_hashes
from tests.llm.conftest import ODD_TEXTS


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


def test_edited_texts_and_neighbours(docs):
    rows = [(9, "one two three four"), (7, "xyz"), (4, None), (1, "é" * 7)]
    got = {r.doc_id: r for r in edit_fingerprints(docs(rows)).collect()}
    texts = [t or "" for _, t in rows]
    for (doc_id, _), text, following in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == docs([(1, edited)]).select(F.sha2("text", 256)).first()[0]
    assert got[4].near_edited == 1.0  # an empty text has nothing to replace
    assert edit_fingerprints(docs([])).count() == 0
    assert edit_fingerprints(docs([(None, "a b"), (None, "a b"), (3, "c"), (3, "c")])).count() == 4


def test_fingerprints_of_text_without_spaces(spark):
    rng = random.Random(21)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    letters = "".join(rng.choice("abcdefghijklmnop") for _ in range(2000))
    rows = [(t[:900] + "x" + t[900:], t, t[::-1]) for t in (chinese, letters)]
    near = spark.createDataFrame(rows, "edited string, text string, other string").select(
        likeness(fingerprint("text"), fingerprint("edited")), likeness(fingerprint("text"), fingerprint("other")))
    for edited, other in near.collect():
        assert edited >= 0.8 and other <= 0.2


def test_neighbours_across_many_blocks(docs):
    texts = {i * 3 - 500: " ".join(words(i, 6)) for i in range(700)}
    got = {r.doc_id: r.edited_sha256 for r in edit_fingerprints(docs(list(texts.items())).repartition(5)).collect()}
    ids = sorted(texts, reverse=True)
    for doc_id, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, third = texts[doc_id], len(texts[doc_id]) // 3
        assert got[doc_id] == hashlib.sha256((text[: len(text) - third] + texts[following][:third]).encode()).hexdigest()


def test_fingerprints_see_order_and_repeats(spark):
    text, block = words(1, 400), words(2, 40)
    cases = {
        "same": text,
        "one word": [*text[:200], "new", *text[201:]],
        "swapped": text[200:] + text[:200],
        "reversed": text[::-1],
    }
    made = spark.createDataFrame([(k, " ".join(text), " ".join(v)) for k, v in cases.items()], "k string, a string, b string")
    near = {r.k: r.near for r in made.select("k", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    assert near["same"] == 1 and near["one word"] > 0.8
    assert near["swapped"] < near["one word"] and near["reversed"] < 0.1
    repeated = spark.createDataFrame([(" ".join(block), " ".join(block * 50))], "a string, b string")
    assert repeated.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0] < 0.6


def test_join_finds_exactly_the_similar_texts(docs):
    base, rng, rows = words(3, 120), random.Random(4), []
    for i in range(160):
        own = list(base) if i % 2 else words(100 + i // 4, 60)
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = f"new{i}"
        rows.append((i, " ".join(own)))
    rows += [(500, "Two words"), (501, "two, WORDS!"), (502, None), (503, ""), (None, rows[1][1]), (504, "...")]
    sets = [set(s.tolist()) for s in shingle_hashes([t or "" for _, t in rows])]
    known = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[i]]
    want = {i: sum(i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for j in known) for i in known}
    chosen_path_join_rows = chosen_path_join.similar_texts(docs(rows)).collect()
    got = {r.doc_id: r for r in chosen_path_join_rows}
    assert len(chosen_path_join_rows) == len(rows)
    assert {rows[i][0]: n for i, n in want.items()} == {rows[i][0]: got[rows[i][0]].n_links for i in known}
    assert got[501].class_id == 500 and got[503].class_id == 503 and got[None].class_id is None
    assert all(got[r].class_id <= r for r in got if r is not None)
    assert chosen_path_join.similar_texts(docs([])).count() == 0


def test_blocks_of_a_large_group_lose_no_link(docs, monkeypatch):
    monkeypatch.setattr(chosen_path_join, "BLOCK_SETS", 7)
    base = words(5, 200)
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(40)]
    got = chosen_path_join.similar_texts(docs(rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_pairs_just_similar_are_found_after_the_last_split(docs, monkeypatch):
    monkeypatch.setattr(chosen_path_join, "BLOCK_SETS", 1)
    rows = []
    for i in range(1500):
        text = words(1000 + i, 104)  # 80 of 100 shingles are shared
        rows += [(2 * i, " ".join(text[:94])), (2 * i + 1, " ".join(text[10:]))]
    got = chosen_path_join.similar_texts(docs(rows)).where("n_links = 1").count()
    assert got >= len(rows) - 2


def test_languages_of_held_out_and_mixed_texts(spark, docs):
    one, other = words(6, 60), ["".join(random.Random(i).choice("stuvwxyz") for _ in range(5)) for i in range(60)]
    rng = random.Random(7)
    text = lambda pool: " ".join(rng.choice(pool) for _ in range(80))
    known = [(i, text(one if i % 2 else other), "aa" if i % 2 else "bb") for i in range(60)] + [(90, None, "aa"), (91, "x", None)]
    labelled = spark.createDataFrame(known, "doc_id bigint, text string, lang string")
    asked = [(1, text(one)), (2, text(other)), (3, f"{text(one)} {text(other)} {text(other)}"), (4, "12 !"), (5, None)]
    got = {r.doc_id: r for r in language_mixture.identify(docs(asked), labelled).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "bb", "und", "und"]
    assert got[1].score == 1.0 and 0.55 < got[3].score < 0.75 and got[4].score == 0
    assert {r.lang_pred for r in language_mixture.identify(docs(asked), labelled.where("false")).collect()} == {"und"}


def test_notices_are_found_whole_and_told_apart(docs):
    long_notice = license_notices.NOTICES["MIT"][2].replace(" ", "\n")
    around = " ".join(words(8, 300))
    rows = [
        (1, f"{around} {long_notice} {around}"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "licensed under"),
        (4, "LICENSED UNDER CC BY-NC 4.0!"),
        (5, around),
        *((i, t) for i, t in ODD_TEXTS if not t or i == -7),
    ]
    got = [(r.doc_id, r.license, r.containment) for r in license_scan.find_licenses(docs(rows)).collect()]
    assert sorted(got) == [(1, "MIT", 1.0), (2, "GPL-3.0", 1.0), (4, "CC-BY-NC-4.0", 1.0)]


def test_versions_and_whole_license_texts_are_told_apart():
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = [
        (header.format("program", "General Public License", "2"), "GPL-2.0"),
        (header.format("program", "General Public License", "3"), "GPL-3.0"),
        (header.format("library", "Lesser General Public License", "2.1"), "LGPL-2.1"),
        (header.format("program", "Lesser General Public License", "3"), "LGPL-3.0"),
        (header.format("program", "Affero General Public License", "3"), "AGPL-3.0"),
        ("licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("The code is available under the MIT license", "MIT"),
        ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", "BSL-1.0"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies", "EPL-1.0"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is", "EPL-2.0"),
    ]
    known = license_notices.all_notices()
    cases += [(texts[-1], name) for name, texts in known.items()]
    around = " ".join(words(10, 40))
    found = license_scan.Scanner(known).scan([f"{around} {text} {around}" for text, _ in cases])
    assert [(text, name) for text, name, *_ in found] == [(i, name) for i, (_, name) in enumerate(cases)]


def test_declared_licenses():
    text = "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT. */\nSPDX-License-Identifier:Apache-2.0"
    assert license_scan.declared_licenses(text) == [("GPL-2.0", 0, 15), ("MIT", 0, 15), ("Apache-2.0", 15, 21)]
    assert license_scan.declared_licenses("SPDX-License-Identifier: " + "(" * 300_000 + " " * 300_000) == []


def test_declarations_and_repeated_rows(docs):
    rows = [(1, "// SPDX-License-Identifier: MIT"), (1, "// SPDX-License-Identifier: MIT"), (2, "Available under the MIT license. SPDX-License-Identifier: MIT"), (3, None)]
    got = [(r.doc_id, r.license, r.first_word, r.end_word) for r in license_scan.find_licenses(docs(rows)).collect()]
    assert sorted(got) == [(1, "MIT", 0, 4), (1, "MIT", 0, 4), (2, "MIT", 0, 5)]


# All personal data below is made up for the tests.
def test_standard_personal_data():
    text = "a@b.co, 10.0.0.255; 10.0.0.256; 4111 1111 1111 1112; +1 (555) 010-9999; +12 34"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.standard_spans(text)]
    assert found == [("email", "a@b.co"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert [s[0] for s in personal_data.standard_spans("x 4111 1111-1111 1111, y")] == ["card"]
    assert personal_data.standard_spans("1" * 200_000 + "@" * 1000) == []


def test_model_adds_other_forms_and_masks_them(docs):
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"{words(i, 1)[0]} phone +1 ({number(3)}) 555-{number(4)} or user{i}@mail.example soon") for i in range(400)]
    model = personal_data.train(docs(rows))
    asked = docs([(1, "phone (212) 555-0147 on 2024-05-06"), (2, "mail me@mail.example"), (3, None), (4, "plain words")])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(asked, model).collect()}
    assert masked == {1: "phone <PHONE> on 2024-05-06", 2: "mail <EMAIL>", 3: None, 4: "plain words"}
    assert personal_data.find_personal_data(docs([])).count() == 0


def test_forms_that_a_corpus_never_writes_in_standard_are_found():
    rng = random.Random(12)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"{' '.join(words(i, 9))} phone ({number(3)}) 555-{number(4)} {' '.join(words(-i, 9))}" for i in range(400)]
    found = [example for text in texts for example in personal_data.examples(text)]
    model = personal_data.fitted(np.array([x for x, _ in found], dtype=float), np.array([y for _, y in found], dtype=float))
    missed = [text for text in texts if [s[0] for s in model.added(text, [])] != ["phone"]]
    assert len(missed) <= 4
    assert model.added("released on 2024-05-06", []) == []
