"""Text operators against brute force on small tables, odd rows included; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicstar.llm import (
    decontamination,
    fixity,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    token_counts,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, first=0):
    """Documents with extra columns whose names clash with the operators' own."""
    rows = [(first + i, t, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_words STRING, row BIGINT")


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = _prose(1, 3000)
    texts = [None, "", " \n\t ", "one", "ééé ß 漢字 😀", long, long, _prose(2, 80), _prose(2, 80) + " end", "x" * 5000]
    repeated = spark.createDataFrame([(5, long, None, 5), (None, "no id", None, 1)], "doc_id BIGINT, text STRING, n_words STRING, row BIGINT")
    return _docs(spark, texts).union(repeated).cache()


def test_repeated_strings_are_removed_byte_for_byte(spark):
    shared, edge = _prose(3, 120), _prose(4, 75)
    texts = [_prose(i, 60) + shared + _prose(i + 50, 60) for i in range(10, 14)]
    texts += [edge[:400] + "q" + _prose(20, 30), "z" + edge[:400], edge[:399] + "!", "é" * 450, "ab" * 300]
    data = [t.encode() for t in texts]
    counts = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    expected = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if counts[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected.append(np.frombuffer(b, np.uint8)[~gone].tobytes())
    found = repeated_passages.remove_repeats(_docs(spark, texts)).select("doc.doc_id", "kept").collect()
    assert [bytes(kept) for _, kept in sorted(found)] == expected


def test_near_duplicates_equal_all_pairs(spark):
    base, texts = _prose(5, 200).split(), []
    for i in range(60):
        words, draw = list(base), random.Random(i)
        for _ in range(draw.choice([0, 1, 2, 4, 8])):
            words[draw.randrange(200)] = f"w{draw.random()}".replace(".", "")
        texts.append(" ".join(words))
    texts += [_prose(100 + i, 50) for i in range(20)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_classes(_docs(spark, texts)).select("doc_id", "class_id").collect()
    assert [c for _, c in sorted(map(tuple, found))] == group


def test_blocks_link_what_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    base, texts = _prose(5, 100).split(), []
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(100), i % 4):
            words[at] = f"w{i}x{at}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")
    members = table.select(F.lit(1).alias("bucket"), "id", F.col("id").alias("component"))
    links = near_duplicates._linked_in_blocks(members, table, 0.8, False)
    found = {r["id"]: r["component"] for r in near_duplicates.connected_components(links).collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(96)} for t in texts]
    group = list(range(40))
    for a in range(40):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [found.get(i, i) for i in range(40)] == group
    assert 1 < len(set(group)) < 40


def test_weights_by_count_tell_repetition_apart(spark):
    once, often = _prose(6, 30), " ".join([_prose(6, 30)] * 6)
    classes = lambda by_count: near_duplicates.near_duplicate_classes(_docs(spark, [often, often + " x"]), by_count=by_count)
    assert classes(True).select("class_id").distinct().count() == 1
    mixed = near_duplicates.near_duplicate_classes(_docs(spark, [once, often]), by_count=True)
    assert mixed.select("class_id").distinct().count() == 2


def test_items_are_found_inside_long_documents_only_when_whole(spark):
    item = _prose(7, 40)
    texts = [_prose(8, 2000) + " " + item.upper() + ", " + _prose(9, 2000), _prose(8, 2000), " ".join(item.split()[:20])]
    items = spark.createDataFrame([(4, item), (3, item), (9, _prose(10, 12))], "item_id BIGINT, text STRING")
    found = decontamination.find_leaks(_docs(spark, texts), items).select("doc_id", "item_id", "containment").collect()
    assert [tuple(r) for r in found] == [(0, 3, 1.0)]


def test_items_that_repeat_themselves_are_found_at_every_offset(spark):
    line = _prose(31, 6)
    item = " ".join([_prose(32, 14), *[line] * 12, _prose(33, 14)])
    loop = " ".join([_prose(34, 6)] * 150)
    items = spark.createDataFrame([(1, item), (2, loop)], "item_id BIGINT, text STRING")
    texts = [" ".join([_prose(40, 300 + i), found, _prose(41, 300)]) for i in range(128) for found in (item, loop)]
    found = decontamination.find_leaks(_docs(spark, texts), items).select("doc_id", "item_id", "containment").collect()
    assert sorted(map(tuple, found)) == [(i, 1 + i % 2, 1.0) for i in range(256)]


def test_packing_restores_every_document(spark):
    from tokenizers import Tokenizer

    texts = [_prose(i, n) for i, n in enumerate([3, 900, 40, 2500, 0, 300, 300])] + ["tabs\t\n  and  漢字 don't 12345", None]
    texts += ["one <|endoftext|>two<|endoftext|> <|endoftext|", "x²½ ªº \u00a0é\u0301 ßΣσς İi ǅ\u2028", " a b ª ²"]
    pieces = packing.pack(packing.tokenize(_docs(spark, texts), TOKENIZER), 1).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() <= 1024


def test_pieces_of_one_long_document_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 5)
    found = packing.pack_documents(_docs(spark, [_prose(60, 20_000)]), TOKENIZER).select("sequence_id").collect()
    assert len(found) > 20 and len({sequence >> 40 for (sequence,) in found}) > 1


def test_trie_counts_equal_a_search_over_all_segmentations():
    pieces = {"▁a": -1.0, "b": -2.0, "ab": -2.5, "▁": -1.5, "bab": -3.1, "a": -1.2, "▁aba": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(pieces[word[:n]] + best(word[n:])[0], 1 + best(word[n:])[1]) for n in range(1, len(word) + 1) if word[:n] in pieces]
        return max(options)

    counter = token_counts.TrieCounter(pieces)
    words = ["".join(random.Random(i).choice("ab") for _ in range(i % 7 + 1)) for i in range(60)]
    assert counter.count([[w] for w in words]) == [best("▁" + w)[1] for w in words]
    assert counter.count([["é"]]) == [3]


def test_license_notices_are_told_apart(spark):
    texts = [
        _prose(11, 500) + "\nThis work is licensed under the GNU General Public License, version 3.\n" + _prose(12, 90),
        "Released under the MIT License.",
        "The license of this text is unknown to the authors of this text.",
    ]
    found = license_scan.scan_licenses(_docs(spark, texts)).select("doc_id", "license").collect()
    assert sorted(map(tuple, found)) == [(0, "GPL-3.0"), (1, "MIT")]


def test_licence_texts_have_their_own_names(spark):
    kept = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    copied = (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    )
    names = "Neither the name of the {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    closing = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
    texts = {
        f"{opening} {kept} {copied} {closing}": "BSD-2-Clause",
        f"{opening}\n\n1. {kept}\n\n2. {copied}\n\n{closing}": "BSD-2-Clause",
        f"{opening} {kept} {copied} {names.format('copyright holder')} {closing}": "BSD-3-Clause",
        f"{opening}\n1. {kept}\n2. {copied}\n3. {names.format('copyright holder')}\n{closing}": "BSD-3-Clause",
        f"{opening}\n* {kept}\n* {copied}\n* {names.format('Example University')}\n{closing}": "BSD-3-Clause",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n" + _prose(3, 40): "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n" + _prose(3, 40): "LGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n" + _prose(3, 40): "GPL-2.0",
        "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n" + _prose(3, 40): "Apache-2.0",
    }
    found = license_scan.scan_licenses(_docs(spark, [_prose(4, 50) + "\n" + text for text in texts])).select("doc_id", "license")
    assert sorted(map(tuple, found.collect())) == list(enumerate(texts.values()))


def test_licence_scan_equals_a_comparison_with_every_template(spark):
    templates = [(f"L{i}", _prose(300 + i, n)) for i, n in enumerate((9, 15, 16, 17, 40, 64, 90, 200))]
    draw, texts = random.Random(8), []
    for i in range(160):
        words = templates[i % len(templates)][1].split()
        for at in draw.sample(range(len(words)), draw.randint(0, max(1, len(words) // 20))):
            words[at] = "changed"
        texts.append(" ".join([_prose(i, draw.randint(1, 300)), *words, _prose(i + 1, draw.randint(1, 300))]))

    def runs(text: str) -> set[tuple[str, ...]]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    held = {(i, name): len(runs(template) & runs(text)) / len(runs(template)) for i, text in enumerate(texts) for name, template in templates}
    expected = {key: share for key, share in held.items() if share >= 0.8}
    found = {(r["doc_id"], r["license"]): r["containment"] for r in license_scan.scan_licenses(_docs(spark, texts), templates).collect()}
    assert found == pytest.approx(expected) and 60 < len(expected) < 160


def test_notices_that_share_wording_are_reported_under_their_own_name(spark):
    free = "is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-3.0": "This program " + free.format(":", "General Public License", ",", "3"),
        "AGPL-3.0": "This program " + free.format(":", "Affero General Public License", ",", "3"),
        "LGPL-3.0": "This program " + free.format(":", "Lesser General Public License", ",", "3"),
        "GPL-2.0": "This program " + free.format(";", "General Public License", ";", "2"),
        "LGPL-2.1": "This library " + free.format(";", "Lesser General Public License", ";", "2.1"),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "CC-BY-4.0": "Licensed under CC BY 4.0",
    }
    texts = [f"{_prose(50, 90)}\n{notice}\n{_prose(51, 90)}" for notice in notices.values()]
    found = license_scan.scan_licenses(_docs(spark, texts)).select("doc_id", "license").collect()
    assert sorted(map(tuple, found)) == list(enumerate(notices))


def test_audit_names_exactly_the_damaged_records(spark):
    records = [("a", i * 100, bytes([i % 251]) * 100) for i in range(3000)] + [("b", 0, b"same"), ("b", 4, None)]
    damaged = [(a, o, b"#" + r[1:] if (a, o) == ("a", 50_000) else r) for a, o, r in records if (a, o) != ("a", 299_900)]
    damaged.append(("c", 0, b"new"))
    table = lambda rows: spark.createDataFrame(rows, "archive STRING, offset BIGINT, record BINARY")
    found = fixity.audit(table(records), table(damaged), leaf_bytes=1000).select("archive", "offset", "status").collect()
    assert sorted(map(tuple, found)) == [("a", 50_000, "changed"), ("a", 299_900, "missing"), ("c", 0, "extra")]
    assert fixity.audit(table(records), table(records), leaf_bytes=1000).count() == 0


def test_quality_votes_agree_with_planted_noise(spark):
    clean = [_prose(i, 120).capitalize() + "." for i in range(60)]
    noisy = [" ".join(w + "$$$" for w in _prose(i, 120).split()) for i in range(100, 110)]
    verdicts = quality_rules.judge(_docs(spark, clean + noisy)).orderBy("doc_id").select("kept").collect()
    assert [k for (k,) in verdicts] == [True] * 60 + [False] * 10


def test_rules_learn_a_conjunction_and_hold_on_new_rows():
    draw = np.random.default_rng(0)
    x = draw.random((1200, len(rule_ensemble.FEATURES)))
    y = ((x[:, 3] > 0.4) & (x[:, 5] <= 0.7)).astype(float)
    model = rule_ensemble.fit(x[:800], y[:800])
    odds = model.intercept + sum(w * rule_ensemble._holds(rule, x[800:]) for rule, w in model.rules)
    assert ((odds > 0) == y[800:]).mean() > 0.97


def test_shingles_do_not_cross_texts():
    from civicstar.llm.shingling import shingle_hashes

    one, n = shingle_hashes(pa.array(["a b c d e f", None, "B, c; d e F"]))
    assert n.tolist() == [2, 1, 1]
    assert one[1] == one[3]
