"""Quality rules, language, licenses and tokens against plain Python versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescast.llm import language, licenses, packing, quality
from salescast.llm.tokens import WordTokenizer, read_tokenizer

BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted: 1. Redistributions of source code must retain the notice."
DOCS = "doc_id long, text string, lang string, source string, n_words string, hashes int"


def documents(spark, texts, langs=None):
    """Rows with extra columns whose names the operators use for themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, la, "s", "own", 1) for i, (t, la) in enumerate(zip(texts, langs))], DOCS)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_a_plain_version(spark):
    rng = random.Random(3)
    passage = " ".join(f"w{i}" for i in range(11))
    texts = [None, "", " \t\n", "one", "a\x1cb   c|d <é>", f"{passage} x {passage}", "b " * 40, "l 1\nl 1\n\n \nl 1"]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = documents(spark, texts)
    rows = quality.judge_documents(docs, docs.limit(0).select("doc_id")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert r.score == 0


def test_quality_tells_junk_from_trusted_text(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choice(words) for _ in range(120))
    good, junk = "the of and a to in is was for on".split(), "BUY!! NOW!! $$$ CLICK!! HERE!! WIN!! FREE!! CASH!! BIG!! HOT!!".split()
    docs = documents(spark, [text(good) for _ in range(40)] + [text(junk) for _ in range(20)])
    kept = quality.keep_good_documents(docs, docs.where("doc_id < 20").select("doc_id"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert quality.keep_good_documents(docs.limit(0), docs.select("doc_id")).count() == 0


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    odd = documents(spark, [None, "", "123 ... 456"]).selectExpr("-1 - doc_id as doc_id", "text", "lang", "source", "0L as n_chars")
    rows = language.predict_languages(docs.unionByName(odd)).join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 0
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in rows if r.doc_id < 0)
    assert language.predict_languages(docs.limit(0)).count() == 0


def test_a_mixed_text_has_two_languages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("length(text) > 800")
    names, model = language.learn_languages(docs)
    pick = {r.lang: r.text[:800] for r in docs.where("lang in ('en', 'de')").collect()}
    shares = language.language_shares(pick["en"] + " " + pick["de"], model)
    assert {names[i] for i in shares} == {"en", "de"} and min(shares.values()) > 0.3
    assert len(language.language_shares(pick["en"], model)) == 1


def test_identified_documents_keep_their_columns(spark):
    docs = documents(spark, ["the house and the garden " * 5, "das haus und der garten " * 5, None, "42"], ["en", "de", "en", None]).repartition(2)
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} <= {0, 1}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]),
        ("SPDX-License-Identifier: MIT License", ["mit"]),
        ("the GNU Affero General Public License v3", ["agpl-3.0"]),
        ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc-4.0"]),
        ("AFL 3.0 or, at your choice, OSL 3.0", ["afl-3.0", "osl-3.0"]),
        ("SPDX-License-Identifier: MIT", ["mit"]),
        ("SPDX-License-Identifier: (ISC OR Apache-2.0) AND Zlib", ["isc", "apache-2.0", "zlib"]),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note OR BSD-3-Clause */", ["gpl-2.0", "bsd-3-clause"]),
        ("// SPDX-License-Identifier: PostgreSQL", ["postgresql"]),
        ("SPDX-License-Identifier: OFL-1.1", ["ofl-1.1"]),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", ["cc-by-sa-4.0"]),
        ("released under the MIT.", ["mit"]),
        ("dual licensed under MIT or Apache-2.0", ["mit", "apache-2.0"]),
        ("License: MIT", ["mit"]),
        ('{"license": "MIT"}', ["mit"]),
        ("It is MIT licensed.", ["mit"]),
        ("BSD-3-Clause-licensed code", ["bsd-3-clause"]),
        ("the GNU GPL", ["gpl"]),
        ("under the terms of the GPL", ["gpl"]),
        ("a license for software that parses JSON, and a licensed driver", []),
        ("The Software shall be used for Good, not Evil.", ["json"]),
        ("available under Python, published by MIT, permitted", []),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", ["ofl-1.1"]),
        ("Redistribution and use in source and binary forms", ["bsd"]),
        (f"{BSD_START} 2. Redistributions in binary form must reproduce it. THIS SOFTWARE IS PROVIDED BY", ["bsd-2-clause"]),
        (f"{BSD_START} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", ["bsd-3-clause"]),
        ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ["gpl-3.0"]),
        ("GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", ["lgpl-2.1"]),
        ("mit Haus", []),
        (None, []),
    ],
)
def test_license_rules(text, labels):
    assert [d.label for d in licenses.find_licenses(licenses._words(text)[1])] == labels


def test_plain_license_phrases(spark):
    texts = [None, "", "MIT license, mit-license; Mit\nLicense", "General Public License and the apache  license", "permit license"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    found = {i: [(p.label, p.first) for p in r.phrases] for i, r in rows.items()}
    assert found == {0: [], 1: [], 2: [("mit", 0), ("mit", 2), ("mit", 4)], 3: [("apache", 5), ("gpl", 0)], 4: []}
    assert rows[3].n_words == 7
    assert len(licenses.rules()) > 200


def test_word_cache_gives_the_tokenizers_ids():
    spec = read_tokenizer(packing.tokenizer_file())
    cached, plain = WordTokenizer(spec), Tokenizer.from_str(spec)
    rng = random.Random(1)
    letters = "ab,.'sté ÉßΣςİ½²\x1c\x85́ é<|>_-\n\t \x0b中!?&"
    texts = ["", "it's Don't x's,", "<|endoftext|>", "a<|ENDOFTEXT|>b", "ÿŸ"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert cached.encode(None) == b"" and os.path.exists(packing.tokenizer_file())


def test_rows_stay_where_no_language_is_named(spark):
    docs = documents(spark, ["some words here", None, "andere Wörter"])
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and [r.lang for r in kept.collect()] == ["und"] * 3
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_long_texts_are_weighed_in_slices(monkeypatch):
    rng = np.random.default_rng(4)
    model = np.log(rng.dirichlet(np.ones(language.GRAMS), 5)).astype(np.float32)
    text = " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(900))
    whole = language.language_shares(text, model)
    monkeypatch.setattr(language, "_SLICE_WORDS", 100)
    assert language.language_shares(text, model) == pytest.approx(whole, abs=1e-5)


def test_detections_and_phrases_match_brute_force():
    """Every rule tried everywhere, and every pair of detections compared."""
    rng = random.Random(12)
    pieces = ["mit", "license", "licensed", "under", "the", "apache", "version", "2 0", "gnu", "general public license", "gpl", "or", "bsd", "3 clause", "spdx license identifier", "all rights reserved", "x"]
    for _ in range(400):
        words = f" {' '.join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))} "
        split = words.split()
        found = [(r.label, r.priority, r.certainty, *m.span()) for r in licenses.rules() for m in r.pattern.finditer(words)]
        found += [*licenses._declared(words), *licenses._named_before(words)]
        place = lambda at: words[:at].count(" ") - 1
        every = sorted(
            (licenses.Detection(label, place(start), place(start) + len(words[start:end].split()), priority, certainty) for label, priority, certainty, start, end in found),
            key=lambda d: (d.first, -d.end, -d.priority),
        )
        left = [d for i, d in enumerate(every) if not any(o.first <= d.first and d.end <= o.end and o.priority >= d.priority for o in every[:i])]
        assert licenses.find_licenses(words) == left
        phrases = [(label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(split)) if split[i : i + phrase.count(" ") + 1] == phrase.split()]
        assert licenses.find_phrases(words) == phrases
