"""Ranked search against plain scoring of every pair; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np

from civicstar.llm import ranked_search
from civicstar.llm.ranked_search_sql import BENCHMARK_MATCHES_SQL


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def _expected(docs, items, k=10):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for _, text in items for t in _terms(text)}
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            scores.append((-score, math.inf if doc_id is None else doc_id))
        rows += [(item_id, i, None if d == math.inf else d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(rows, key=str)


def test_ranking_equals_scoring_every_pair(spark, monkeypatch):
    for name, size in (("QUERIES", 3), ("TERMS", 7), ("DOCUMENTS", 16), ("REPEATS", 2), ("BLOCK_BYTES", 2000)):
        monkeypatch.setattr(ranked_search, name, size)
    draw = random.Random(1)
    words = ["Ähre", "été", "X9", "漢字", "naïve", "don", *["".join(draw.choice("abcdeÉ") for _ in range(3)) for _ in range(40)]]
    text = lambda n: " ,-_".join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.randint(0, 60))) for i in range(90)]
    docs += [(100 + i, docs[7][1]) for i in range(25)] + [(7, docs[7][1]), (None, docs[7][1]), (200, None), (201, " \n_"), (202, "a" * 9000)]
    items = [(i, text(draw.randint(1, 12))) for i in range(11)] + [(3, docs[7][1]), (4, None), (None, "Ähre ähre X9x9 X9"), (5, "?"), (6, "a" * 9000)]
    tables = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id INT, text STRING, terms STRING"), spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = ranked_search.best_documents(tables[0].repartition(5), tables[1])
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, items)
    assert ranked_search.best_documents(tables[0].limit(0), tables[1]).count() == 0
    assert ranked_search.best_documents(tables[0], tables[1].limit(0)).count() == 0


def test_sums_of_a_tile_stay_exact():
    queries = [Counter({t: 90_000 for t in range(5000)}), Counter({1: 350_000})]
    found = ranked_search.tiles(queries, np.array([40_000] * 5000))
    assert all(t.dense().sum(1).max() * ranked_search.MOST_IMPACT < ranked_search.EXACT for t in found)
    assert sum(t.values.sum() for t in found) == 40_000 * (5000 * 90_000 + 350_000)


def test_benchmark_matches_equal_their_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    expected = con.execute(BENCHMARK_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, ranked_search.benchmark_matches(spark, sf001).collect())) == sorted(expected)
