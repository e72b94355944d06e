"""The whole pipeline, and passages that repeat across chunks, on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from civicstar.llm import repeated_passages


def _sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(10 * n)]
    return " ".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, len(words), 10))


def test_pipeline_packs_clean_documents_once(spark, tmp_path):
    item = _sentences(100, 3)
    texts = [_sentences(i, 12) for i in range(12)]
    # A copy, a document with a benchmark item, one that is too short, an empty and a NULL one.
    texts += [texts[0], f"{_sentences(50, 8)} {item} {_sentences(51, 8)}", "too short", "", None]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id STRING, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({row["doc_id"] for row in packed}) == list(range(12))


def test_chunks_do_not_change_what_repeats(spark, monkeypatch):
    shared = _sentences(1, 12)
    texts = [_sentences(i, 5) + shared + _sentences(i + 50, 5) for i in range(10, 14)] + [_sentences(20, 12)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")

    def remains():
        return sorted((r[0], bytes(r[1])) for r in repeated_passages.remove_repeats(docs).select("doc.doc_id", "kept").collect())

    together = remains()
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", (500, 500))
    assert remains() == together
    assert [kept for _, kept in together[4:]] == [b""] * 3


def test_long_texts_are_named_piece_by_piece(monkeypatch):
    data = np.random.default_rng(1).integers(0, 255, 5000).astype(np.uint8)
    starts = np.arange(0, 4601, 3)
    whole = repeated_passages.string_names(data, starts, 400)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 700)
    assert (repeated_passages.string_names(data, starts, 400) == whole).all()
