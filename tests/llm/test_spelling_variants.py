"""Spelling variants against a search over all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from civicstar.llm import spelling_variants as variants


def _apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(words: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in words if _apart(a, b)] for a in words}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-words[b], b), default=None)
        form[a] = best if best is not None and words[best] >= 2 * words[a] else None

    def root(a):
        return root(form[a]) if form[a] is not None else a

    return {(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}


def _made_up_words(seed: int, letters: str, n: int, longest: int) -> dict[str, int]:
    draw = random.Random(seed)
    return {"".join(draw.choice(letters) for _ in range(draw.randint(1, longest))): 2 ** draw.randint(0, 9) for _ in range(n)}


@pytest.mark.parametrize("letters,longest", [("ab", 9), ("aeéñ漢", 5), ("abcdefghijklmnopqrstuvwxyz", 3)])
def test_variants_equal_a_search_over_all_pairs(spark, monkeypatch, letters, longest):
    monkeypatch.setattr(variants, "WORDS_PER_TRIE", 20)
    words = {**_made_up_words(len(letters), letters, 400, longest), "x" * 3000: 3, "x" * 3001: 9, "x" * 2999 + "y": 1}
    table = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    assert {tuple(r) for r in variants.spelling_variants(table).collect()} == _expected(words)
    assert variants.spelling_variants(table.limit(0)).count() == 0


def test_large_tries_equal_a_search_over_all_pairs(monkeypatch):
    monkeypatch.setattr(variants, "FEW", 5)
    monkeypatch.setattr(variants, "COMPARED", 50)
    words = list(_made_up_words(7, "aeno", 500, 7))
    rows, members = (trie := variants.FrequencyTrie(words, [1] * len(words))).near(words)
    found = [(words[i], trie.words[j]) for i, j in zip(rows, members)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if _apart(a, b)}


def test_words_of_texts_are_counted_with_their_typing_errors(spark):
    texts = [None, "", "Ab aB É× é÷ don't naïve 漢字x_y1z", "ŁÓDŹ Łódź À", "one " * 3000 + "two", "ab"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(2, texts[2], None), (None, "Null id", None)]
    expected: Counter[str] = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 3 == 0 else run] += 1
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, word STRING")
    assert dict(map(tuple, variants.count_words(docs, typo_share=3).collect())) == expected
    assert variants.count_words(docs.limit(0)).count() == 0
