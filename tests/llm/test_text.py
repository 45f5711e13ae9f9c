import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from courtbase.llm import licenses, outliers, piece_offsets, resampling
from tests.llm.rows import ODD, prose, table

TEXTS = ["", " ", "  a", "a  ", "\n", "a\n\n  b\tc", "é▁x ▁", "🙂▁▁ z", "x\r\ny", "\x00a", "中文 字\n", prose(1), "ﬁne  ①② ｶﾞ", "Ａｂ　é"]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_and_decoding_match_the_library(spark):
    rows = table(spark, [*ODD, *((10 + i, t) for i, t in enumerate(TEXTS))])
    encoded = piece_offsets.encode_documents(rows, model_path())
    library = SentencePieceProcessor(model_file=model_path())
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in piece_offsets.decode_documents(encoded, model_path()).collect():
        ids = library.encode(texts[r.doc_id])
        assert r.ids == ids and r.text == (library.decode(ids) if ids else "")
    for r in encoded.collect():
        data, at = texts[r.doc_id].encode(), 0
        for start, end in zip(r.starts, r.ends, strict=True):
            assert start <= at <= end or start == at
            at = max(at, end)
        assert at == len(data)


def test_spans_through_a_compiled_character_map(tmp_path):
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path(), "rb") as f:
        model.ParseFromString(f.read())
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    encoder = piece_offsets.OffsetEncoder(str(path))
    library = SentencePieceProcessor(model_file=str(path))
    for text, (ids, _, _) in zip(TEXTS, encoder.encode([t.encode() for t in TEXTS]), strict=True):
        assert ids.tolist() == library.encode(text)
    ((ids, starts, ends),) = encoder.encode(["ﬁne Ａｂ".encode()])
    spans = ["ﬁne Ａｂ".encode()[s:e].decode() for s, e in zip(starts, ends, strict=True)]
    assert "".join(dict.fromkeys(spans)) == "ﬁne Ａｂ"


def test_ids_and_spans_of_random_signs(monkeypatch):
    monkeypatch.setattr(piece_offsets, "CACHED_WORDS", 500)
    draw = random.Random(4)
    signs = ["▁", " ", "▂", "a", "b", "the", "\n", "  ", "é", "İ", "\t", "<s>", ".", "\x00", "𝒳", "\u3000", "字"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 8))) for _ in range(20_000)]
    encoder = piece_offsets.OffsetEncoder(model_path())
    for text, found in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert found[0].tolist() == encoder.model.encode(text)
        assert [x.tolist() for x in found] == [x.tolist() for x in encoder.spans(text.encode())]


def test_licence_phrases_and_rules(spark):
    texts = [
        *ODD[:6],
        (10, "Code UNDER the MIT-License. Then under the mit license under the mit license!"),
        (11, "Licensed under the Apache License, Version 2.0."),
        (12, "cc by nc, ccc by nc, cc by ncé; CC-BY-NC"),
        (13, "SPDX-License-Identifier: GPL-3.0 and all rights reserved"),
        (14, "released under the BSD 3"),
        (15, "Released under the terms of the GNU General Public License, version 2"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    first = got[10]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (14, 3, 1, 10)
    assert first.base_labels == first.labels == "mit"
    assert (got[11].base_labels, got[11].labels, got[11].score) == ("apache-2", "apache-2", 0.95)
    assert (got[12].n_base, got[12].first_word, got[12].last_word) == (2, 0, 9)
    assert (got[13].base_labels, got[13].labels, got[13].score) == ("", "gpl-3,proprietary", 1.0)
    assert got[14].labels == "" and got[15].labels == "gpl-2"
    assert (got[1].n_words, got[1].labels, got[1].score, got[1].first_word) == (0, "", 0.0, None)
    assert len(licenses.signature_rules()) > 200
    assert licenses.scan_licenses(table(spark, [])).count() == 0


#: How the licences' publishers word the notice to put on a work.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "apache-1.1": "This software is published under the terms of the Apache Software License version 1.1, a copy of which",
    "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "bsd-2-clause": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions",
    "bsd-3-clause": "its contributors may be used to endorse or promote products derived from this software",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib": "Altered source versions must be plainly marked as such, and must not be\nmisrepresented as being the original software.",
    "gpl-2": "under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License",
    "gpl-3": "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License",
    "lgpl-2.1": "the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License",
    "lgpl-3": "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "agpl-3": "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
    "epl-1": "are made available under the terms of the Eclipse Public License v1.0",
    "epl-2": "are made available under the terms of the Eclipse Public License 2.0",
    "cddl-1": "subject to the terms of the\nCommon Development and Distribution License",
    "artistic-2": "This is free software, licensed under: The Artistic License 2.0",
    "bsl-1": "Distributed under the Boost Software License, Version 1.0.",
    "cc0-1": "has waived all copyright and related or neighboring rights to this work",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "wtfpl": "the terms of the Do What The Fuck You Want To Public License, Version 2",
    "ofl-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
} | {
    label: f"This work is licensed under a Creative Commons {name} 4.0 International License."
    for label, name in {
        "cc-by": "Attribution",
        "cc-by-sa": "Attribution-ShareAlike",
        "cc-by-nc": "Attribution-NonCommercial",
        "cc-by-nd": "Attribution-NoDerivatives",
        "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
        "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}


def test_published_notices(spark):
    assert set(NOTICES) == {label for label, _, _ in licenses.NAMES}
    got = licenses.scan_licenses(table(spark, list(NOTICES.values()) + ["released under an MIT license"])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate([*NOTICES, "mit"]))


def test_licence_identifiers(spark):
    names = "MIT Apache-2.0 BSD-2-Clause BSD-3-Clause ISC Zlib GPL-2.0-only GPL-3.0-or-later LGPL-2.1+ AGPL-3.0 MPL-2.0 EPL-2.0 CC0-1.0 CC-BY-4.0 CC-BY-NC-ND-4.0 OFL-1.1"
    labels = "mit apache-2 bsd-2-clause bsd-3-clause isc zlib gpl-2 gpl-3 lgpl-2.1 agpl-3 mpl-2 epl-2 cc0-1 cc-by cc-by-nc,cc-by-nc-nd ofl-1.1"
    texts = [f"// SPDX-License-Identifier: {name}\nint main() {{}}" for name in names.split()]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, [*texts, "Under the BSD license."])).collect()}
    found = [(got[i].labels, got[i].score) for i in range(len(texts))]
    assert found == [(label, 1.0) for label in labels.split()]
    assert got[len(texts)].labels == "bsd"


def test_whole_conditions_give_one_label(spark):
    start = """Copyright (c) 2020, Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions.
"""
    advertising = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: x.\n"
    names = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."
    got = licenses.scan_licenses(table(spark, [start, start + names, start + advertising + names])).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "bsd-2-clause", 1: "bsd-3-clause", 2: "bsd-4-clause"}


def written(parsed, most):
    """A text that a parsed expression matches, with every optional part or none, and line breaks for white space."""
    out = ""
    for kind, arg in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(arg)
        elif kind == "IN":
            first, value = arg[-1 if most else 0]
            out += {"LITERAL": lambda: chr(value), "RANGE": lambda: chr(value[0]), "CATEGORY": lambda: "\n"}[str(first)]()
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            out += written(arg[2], most) * max(arg[0], int(most))
        elif kind == "SUBPATTERN":
            out += written(arg[-1], most)
        elif kind == "BRANCH":
            out += written(arg[1][-1 if most else 0], most)
        else:
            assert kind == "ASSERT_NOT"
    return out


def test_every_licence_rule_runs_where_it_matches(spark, monkeypatch):
    rules = licenses.signature_rules()
    texts = [written(re._parser.parse(rule[4]), most) for rule in rules for most in (False, True)]
    assert all(re.search(rule[4], texts[2 * i + k]) for i, rule in enumerate(rules) for k in (0, 1))
    texts += ["licensed under the GNU General\nPublic License, version 3", "licensed under Creative Commons Attribution Non-Commercial 4.0"]
    docs = table(spark, texts).repartition(4)
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert all(labels for labels, _ in found.values())
    assert [found[len(texts) - 2][0], found[len(texts) - 1][0]] == ["gpl-3", "cc-by-nc"]
    monkeypatch.setattr(licenses, "signature_rules", lambda: [(i, label, "", "", e, score) for i, label, _, _, e, score in rules])
    assert {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()} == found


def test_statistics_by_hand():
    text = "a b# c\na b# c\n\na b# c \né|é"
    assert outliers.statistics(text.encode()) == (10, 15, 4, 1, 9)
    assert outliers.statistics(b"") == (0, 0, 0, 0, 0)


def test_estimate_ignores_far_points():
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.normal(0, 1, (700, 4)), draw.normal(30, 1, (300, 4))])
    mean, _ = outliers.least_determinant(points)
    assert abs(mean).max() < 0.5


def test_junk_goes_and_ordinary_text_stays(spark):
    junk = [(1000 + i, " ".join(f"{w}$%" for w in prose(i).split())) for i in range(30)]
    texts = [*ODD, *((100 + i, prose(i, 80 + i)) for i in range(150)), *junk]
    got = {r.doc_id: r for r in outliers.judge(table(spark, texts)).collect()}
    assert all(got[100 + i].kept for i in range(150))
    assert not any(got[i].kept or got[i].base_failed for i, _ in junk)
    assert all(got[i].base_failed for i, _ in ODD)
    assert outliers.judge(table(spark, [])).count() == 0
    left = outliers.drop_outliers(table(spark, texts, lang=None))
    assert left.count() == 150 and left.columns == table(spark, []).columns


def test_statistics_of_random_texts():
    draw = random.Random(9)
    signs = ["a", "b", "ab", "é", "字", "#", "$%", "\n", "\n\n", " ", "\t", "\x0b", "\u00a0", "\u2028"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
        )
        assert outliers.statistics(text.encode()) == expected


@pytest.mark.parametrize("rows", [3, 49, 51])
def test_small_sources_are_judged_like_large_ones(spark, rows):
    """Junk goes and ordinary text stays however few documents their source has."""
    junk = " ".join(f"{w}$%" for w in prose(1).split())
    few = [(i, prose(i, 80 + i), "en", "few") for i in range(rows)] + [(900, junk, "en", "few")]
    many = [(1000 + i, prose(i, 90 + i), "en", "many") for i in range(300)]
    docs = spark.createDataFrame(few + many, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge(docs).where("NOT kept").collect()} == {900}


def test_only_the_rejected_rows_go(spark):
    junk = [" ".join(f"{w}$%" for w in prose(i).split()) for i in (1, 2)]
    clean = [(100 + i, prose(i, 80 + i)) for i in range(100)] + [(None, prose(200)), (7, prose(201))]
    left = outliers.drop_outliers(table(spark, [*clean, (None, junk[0]), (None, None), (7, junk[1]), (7, "short")]))
    assert {(r.doc_id, r.text) for r in left.collect()} == set(clean)


def test_resampling_prefers_the_target(spark):
    """Held-out documents of the target's kind are drawn, others are not."""
    fruit = [(i, "apple pear plum fig " * (5 + i % 3)) for i in range(60)]
    tools = [(100 + i, "hammer saw drill nail " * (5 + i % 3)) for i in range(60)]
    docs = table(spark, [*fruit, *tools])
    target = docs.where("doc_id < 30").select("doc_id")
    got = resampling.resample(docs, target, 0.5).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in fruit}
    assert {r.doc_id for r in resampling.resample(docs, target, 0.5).where("kept").collect()} == {i for i, _ in fruit}
    odd = resampling.resample(table(spark, ODD), target, 1.0).collect()
    assert len(odd) == len(ODD) and all(r.kept for r in odd)
    assert resampling.resample(table(spark, []), target, 0.5).count() == 0


@pytest.mark.parametrize("k", [1, 7, 50, 100])
def test_largest_by_counting(spark, k):
    values = sorted((float((i * 37) % 101) ** 3 for i in range(100)), reverse=True)
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert resampling.largest(rows, "x", k, bins=4) == values[k - 1]
