"""Language identification: sums over all ways to cut a word, and texts held out; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstar.llm import language_id

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
LIKELY = {"da": "og det er ikke for til med som har den", "it": "che non per una sono con della questo come anche", "tr": "bir ve bu için ile çok daha gibi olan değil"}


def _text(lang: str, seed: int, n: int = 30) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(LIKELY[lang].split()) for _ in range(n)).capitalize() + ", 12."


def _cuts(word: str, pieces: dict[str, int], spelt_out: int):
    """Every way to cut ``word``, as lists of piece numbers."""
    if not word:
        return [[]]
    first = [(1, spelt_out), *[(n, pieces[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in pieces]]
    return [[i, *rest] for n, i in first for rest in _cuts(word[n:], pieces, spelt_out)]


def test_forward_pass_sums_over_all_cuts():
    from ahocorasick import Automaton

    pieces = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "bab", "▁ab"])}
    finder = Automaton()
    for piece, i in pieces.items():
        finder.add_word(piece, i << 8 | len(piece))
    finder.make_automaton()
    words = ["a", "abba", "babab", "éa", "b"]
    p = np.random.default_rng(1).random((9, 3)) / 9
    lattice = language_id.Lattice(words, finder, 8)
    found = np.exp(lattice.forward(np.log(p)[lattice.piece])[lattice.last])
    taken = lattice.expected(np.log(p)[lattice.piece, 0])
    for i, word in enumerate(words):
        cuts = _cuts("▁" + word, pieces, 8)
        assert np.allclose(found[i], sum(np.prod(p[cut], 0) for cut in cuts))
        expected = sum(np.prod(p[cut, 0]) * np.bincount(cut, minlength=9) for cut in cuts) / sum(np.prod(p[cut, 0]) for cut in cuts)
        assert np.allclose(np.bincount(lattice.piece[lattice.word == i], taken[lattice.word == i], 9), expected)


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, _text(lang, i), lang, "clash") for i, lang in enumerate(["da", "it", "tr"] * 40)]
    odd = [None, "", "12 ½² _", "漢字", "x" * 5000, _text("it", 999, 20_000), "È", "ve"]
    rows += [(1000 + i, text, None, None) for i, text in enumerate(odd)] + [(1005, odd[5], None, None), (None, _text("da", 5), "it", None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, score STRING")
    return docs, language_id.identify(docs, F.col("doc_id") % 4 != 2, MODEL).collect()


def test_held_out_texts_get_their_language(found):
    docs, rows = found
    held_out = {r["doc_id"]: r for r in rows if not r["learnt"] and r["doc_id"] is not None and r["doc_id"] < 1000}
    assert len(held_out) == 30
    assert all(r["lang_pred"] == ["da", "it", "tr"][i % 3] and r["score"] > 0.9 for i, r in held_out.items())


def test_odd_texts_have_a_defined_language(spark, found):
    docs, rows = found
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [by_id[1000 + i]["lang_pred"] for i in (0, 1, 2, 5, 7)] == ["und", "und", "und", "it", "tr"]
    assert {by_id[1000 + i]["lang_pred"] for i in (3, 4, 6)} <= {"da", "it", "tr"}
    assert by_id[None]["lang_pred"] == "da" and not by_id[None]["learnt"]
    assert language_id.identify(docs.limit(0), F.lit(True), MODEL).count() == 0
    assert {r["lang_pred"] for r in language_id.identify(docs, F.lit(False), MODEL).collect()} == {"und"}
