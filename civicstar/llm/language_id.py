"""Tell the language of a text by how likely each language is to spell it.

Every language has its own probability for each piece of a fixed vocabulary.  A
word is cut into pieces in many ways, and its probability in a language is the
sum over all of them, which a forward pass over the word's characters adds up.
The piece probabilities are learnt by expectation-maximisation: pieces are
counted as often as they are expected in the words of a language's texts, over
all ways to cut these.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shingling import slices
from civicstar.session import share_package, written

WORD_START = "▁"
#: Texts that a language is learnt from, on average; drawn by a hash from all labelled ones.
TRAINING_TEXTS = 5_000
ROUNDS = 3
#: Count that every piece has in every language beyond what was seen.
SMOOTHING = 0.1
#: Probability of a certain character when it is spelt out instead of being part of a piece.
ONE_CHARACTER = 1e-4
#: Distinct words whose probabilities a worker remembers between batches.
REMEMBERED = 700_000
UNDETERMINED = "und"

_find_words = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, which may hold signs such as ² that count as word characters."""
    return _find_words((text or "").lower())


class Lattice:
    """All ways to cut some words into pieces: nodes between characters, and an edge for each piece that fits.

    ``piece`` and ``word`` belong to the edges, which are sorted by how far into
    their word they end.
    """

    def __init__(self, words: list[str], finder, spelt_out: int):
        text = "".join(f"{WORD_START}{word}\n" for word in words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.first = np.cumsum(lengths + 1) - lengths - 1
        self.last = self.first + lengths
        self.n_nodes = len(text)
        found = np.fromiter(finder.iter(text), np.dtype([("end", np.int64), ("value", np.int64)]))
        characters = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)), lengths)
        end = np.append(found["end"], characters) + 1
        start = end - np.append(found["value"] & 255, np.ones(len(characters), np.int64))
        word = np.searchsorted(self.first, start, "right") - 1
        order = np.lexsort((end, end - self.first[word]))
        self.start, self.end, self.word = start[order], end[order], word[order]
        self.piece = np.append(found["value"] >> 8, np.full(len(characters), spelt_out))[order]

    def _pass(self, log_p: np.ndarray, source: np.ndarray, target: np.ndarray, step: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log sum over all paths from ``begin`` to each node; edges are sorted by step and target."""
        total = np.full((self.n_nodes, *log_p.shape[1:]), -np.inf)
        total[begin] = 0
        cuts = np.searchsorted(step, np.arange(1, step.max(initial=0) + 2))
        for a, b in zip(cuts, cuts[1:]):
            groups = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            total[target[a:b][groups]] = np.logaddexp.reduceat(total[source[a:b]] + log_p[a:b], groups, axis=0)
        return total

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Log probability of each word's beginning up to each node; ``log_p`` belongs to the edges."""
        return self._pass(log_p, self.start, self.end, self.end - self.first[self.word], self.first)

    def expected(self, log_p: np.ndarray) -> np.ndarray:
        """How often each edge is taken if its word is cut at random by the pieces' probabilities."""
        ahead = self.last[self.word] - self.start
        order = np.lexsort((self.start, ahead))
        backward = self._pass(log_p[order], self.end[order], self.start[order], ahead[order], self.last)
        forward = self.forward(log_p)
        return np.exp(forward[self.start] + log_p + backward[self.end] - forward[self.last][self.word])


@dataclass
class Vocabulary:
    """The pieces of a sentencepiece file, and a last one that stands for any character spelt out."""

    finder: object
    size: int

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model, finder = SentencePieceProcessor(model_file=model_file), Automaton()
        n = model.get_piece_size()
        for i in range(n):
            piece = model.id_to_piece(i)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and piece == piece.lower() and len(piece) < 256:
                finder.add_word(piece, i << 8 | len(piece))
        finder.make_automaton()
        return cls(finder, n + 1)

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(words, self.finder, self.size - 1)


_vocabularies: dict[str, Vocabulary] = {}


def vocabulary(model_file: str) -> Vocabulary:
    """The worker's pieces of a vocabulary file, loaded once and kept between tasks."""
    if model_file not in _vocabularies:
        _vocabularies[model_file] = Vocabulary.load(model_file)
    return _vocabularies[model_file]


@dataclass
class LanguageModel:
    """Languages in order, the log of their shares, and log probabilities by piece (rows) and language."""

    languages: list[str]
    prior: np.ndarray
    log_p: np.ndarray


class Speller:
    """Log probabilities of words in every language, remembered from one batch to the next."""

    def __init__(self, pieces: Vocabulary, model: LanguageModel):
        self.pieces, self.model = pieces, model
        self.known: dict[str, int] = {}
        self.rows = np.zeros((1, len(model.languages)))

    def look_up(self, words: set[str]) -> None:
        """Work out the words not known yet; those without a letter share row 0, which says nothing."""
        if len(self.known) > REMEMBERED:
            self.known, self.rows = {}, self.rows[:1]
        new = [w for w in words if w not in self.known]
        self.known.update((w, 0) for w in new if not any(map(str.isalpha, w)))
        new = [w for w in new if w not in self.known]
        lattice = self.pieces.lattice(new)
        found = lattice.forward(self.model.log_p[lattice.piece])[lattice.last]
        self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.rows = np.concatenate([self.rows, found])

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language, -1 for texts without a letter, and its probability."""
        words = [words_of(text) for text in texts]
        self.look_up(set(chain.from_iterable(words)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        language, score = np.full(len(texts), -1), np.zeros(len(texts))
        if len(rows) and self.model.languages:
            some = np.flatnonzero(lengths)
            starts = (np.cumsum(lengths) - lengths)[some]
            total = np.add.reduceat(self.rows[rows], starts) + self.model.prior
            share = np.exp(total - total.max(1, keepdims=True))
            lettered = np.maximum.reduceat(rows, starts) > 0
            language[some[lettered]] = share.argmax(1)[lettered]
            score[some[lettered]] = (1 / share.sum(1))[lettered]
        return language, score


def count_words(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, its occurrences in all texts of that language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part, found = batch.slice(start, stop - start), Counter()
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    found.update((lang, word) for word in words_of(text))
                langs, words = zip(*found) if found else ((), ())
                columns = [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    share_package(labelled.sparkSession)
    found = labelled.select("lang", "text").mapInArrow(counted, "lang string, word string, n bigint")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def expected_pieces(counts: DataFrame, model: LanguageModel, model_file: str) -> DataFrame:
    """``language``, ``piece`` and ``n``: how often each piece is expected in the words of ``counts``."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, number = vocabulary(model_file), {lang: i for i, lang in enumerate(model.languages)}
        total = np.zeros(len(number) * pieces.size)
        for batch in batches:
            lattice = pieces.lattice(batch["word"].to_pylist())
            language = np.array([number[lang] for lang in batch["lang"].to_pylist()], np.int64)[lattice.word]
            taken = lattice.expected(model.log_p[lattice.piece, language]) * batch["n"].to_numpy()[lattice.word]
            total += np.bincount(language * pieces.size + lattice.piece, taken, len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen // pieces.size, seen % pieces.size, total[seen])], ["language", "piece", "n"])

    found = counts.mapInArrow(expected, "language bigint, piece bigint, n double")
    return found.groupBy("language", "piece").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, model_file: str, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``labelled`` (lang, text): from about ``training_texts`` texts a language, drawn by a hash of the text."""
    sizes = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    languages = sorted(sizes)
    n = np.array([sizes[lang] for lang in languages], float)
    size = vocabulary(model_file).size
    flat = np.full((size, len(languages)), -np.log(size))
    flat[-1] += np.log(ONE_CHARACTER)
    model = LanguageModel(languages, np.log(n / n.sum()), flat)
    if not languages:
        return model
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, training_texts / sizes[lang])])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * rates[F.col("lang")]
    counts = written(count_words(labelled.where(drawn)))
    for _ in range(ROUNDS):
        found = np.full((size, len(languages)), SMOOTHING)
        for language, piece, expected in expected_pieces(counts, model, model_file).collect():
            found[piece, language] += expected
        log_p = np.log(found / found.sum(0))
        log_p[-1] += np.log(ONE_CHARACTER)
        model = LanguageModel(languages, model.prior, log_p)
    return model


def identify(docs: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """``doc_id``, ``learnt``, ``lang_pred`` and ``score`` of every row of ``docs`` (doc_id, text, lang).

    Languages are learnt from rows where ``learn`` holds and neither text nor
    ``lang`` is NULL.  ``score`` is the probability of the predicted one; the first in order wins a
    tie.  A text that is NULL or has no letter gets ``und`` and 0, and so does every text if there is nothing to learn from.
    """
    labelled = docs.where(learn & F.col("text").isNotNull() & F.col("lang").isNotNull())
    model = fit(labelled.select(F.col("lang").cast("string"), "text"), model_file)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(vocabulary(model_file), model)
        names = [*model.languages, UNDETERMINED]
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                language, score = speller.judge(part["text"].to_pylist())
                columns = [part["doc_id"], part["learnt"], pa.array([names[i] for i in language], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learnt", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    return rows.mapInArrow(judged, f"doc_id {id_type}, learnt boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify(spark.read.parquet(f"{data_dir}/documents.parquet"), learn, model_file)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "lang_pred", "score")
