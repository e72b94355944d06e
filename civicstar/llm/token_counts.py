"""Token counts of documents under a unigram vocabulary.

A word's tokens are the segmentation into vocabulary pieces with the highest
total log probability.  The best score and token count of every prefix follow
from those of shorter prefixes, so they belong to a node of a trie: distinct
words are visited in sorted order, which walks the trie depth first, and each
shared prefix is scored once.  Only the counts at the words' ends are kept.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicstar.llm.shingling import slices
from civicstar.session import share_package

WORD_START = "▁"
#: Distinct words whose counts a worker remembers between batches.
REMEMBERED = 1_000_000

_find_words = re.compile(r"[^\x20\x09-\x0D]+").findall


class TrieCounter:
    """Counts the pieces of words; ``pieces`` maps each piece to its log probability.

    A character that no piece covers is spelt in UTF-8 bytes, each a token as
    likely as the least likely piece.  Of equally likely segmentations the one
    whose last piece is longest counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min(pieces.values(), default=-1.0)
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the token count of every word that is not known yet."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        last, scores, tokens = "", [0.0], [0]
        for word in sorted(WORD_START + w for w in words if w not in self.counts):
            shared = len(commonprefix((last, word)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                best, count = scores[end - 1] + size * self.byte_score, tokens[end - 1] + size
                found = False
                for start in range(max(0, end - self.longest), end):
                    score = self.pieces.get(word[start:end])
                    if score is not None and (scores[start] + score > best or (not found and end - start == 1)):
                        best, count, found = scores[start] + score, tokens[start] + 1, True
                scores.append(best)
                tokens.append(count)
            self.counts[word[1:]] = tokens[-1]
            last = word

    def count(self, texts: list[list[str]]) -> list[int]:
        """Number of tokens per list of words."""
        self.learn({w for words in texts for w in words})
        return [sum(map(self.counts.__getitem__, words)) for words in texts]


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law: the n-th piece is n times rarer than the first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ranked = sorted(usable, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / n for n in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(n) - total for n, i in enumerate(ranked, 1)}


_counters: dict[str, TrieCounter] = {}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs`` (doc_id, text); zero for NULL and empty texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _counters:
            _counters[model_file] = TrieCounter(load_pieces(model_file))
        counter = _counters[model_file]
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                words = [_find_words(text or "") for text in part["text"].to_pylist()]
                columns = [part["doc_id"], pa.array(map(len, words), pa.int64()), pa.array(counter.count(words), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
