"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with an end id and, only when longer than a
sequence, cut into pieces.  Pieces are placed by the sum-of-squares rule: for
every possible remaining gap, count the open sequences that have it, and put
the next piece where the sum of those squared counts becomes smallest.  No gap
size then piles up, so later pieces find a sequence they fill exactly.

Pieces are dealt to tasks of about ``PIECES_PER_TASK`` each, enough for the
rule to work well; every task packs its own sequences, longest pieces first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.session import share_package, written

SEQUENCE_LENGTH = 1024
END_ID = 2
PIECES_PER_TASK = 20_000
#: Distinct chunks of text whose ids a worker remembers.
REMEMBERED = 1_500_000

# How the byte-level vocabulary splits text before merging bytes.
CHUNKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The letters and numbers up to U+00FF, and the texts that hold nothing else but signs and common white space.
LATIN_LETTERS = r"A-Za-zªµºÀ-ÖØ-öø-ÿ"
LATIN_NUMBERS = r"0-9²³¹¼½¾"
_LATIN_TEXT = re.compile(r"[\t-\r -~¡-ÿ]*+")


def _is_latin(text: str) -> bool:
    return _LATIN_TEXT.fullmatch(text) is not None


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    Merges never cross the chunks a text is split into, and chunks repeat a
    lot, so each distinct one is encoded once and remembered.  A text that holds
    the name of a special token, which has an id of its own, is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.split_any = regex.compile(CHUNKS).findall
        self.split_latin = re.compile(CHUNKS.replace(r"\p{L}+", f"[{LATIN_LETTERS}]+").replace(r"\p{N}+", f"[{LATIN_NUMBERS}]+").replace(r"\p{L}\p{N}", LATIN_LETTERS + LATIN_NUMBERS)).findall
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the number of the chunk that each belongs to."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, "<u4"), np.array(found.word_ids, float)

    def learn(self, chunks: list[str]) -> None:
        # Words with a space in front stay apart when joined, so that many are encoded in one call.
        words = [c for c in chunks if c[0] == " " and c[1:].isalpha()]
        for start in range(0, len(words), 1000):
            part = words[start : start + 1000]
            ids, chunk = self.ids("".join(part))
            cuts = np.searchsorted(chunk, np.arange(len(part) + 1)) * 4
            data = ids.tobytes()
            self.known.update((word, data[a:b]) for word, a, b in zip(part, cuts.tolist(), cuts[1:].tolist()))
        for chunk in chunks:
            if chunk not in self.known:
                self.known[chunk] = self.ids(chunk)[0].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [any(name in text for name in self.special) for text in texts]
        chunks = [[] if special else self.split(text) for text, special in zip(texts, whole)]
        distinct = set(chain.from_iterable(chunks))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([c for c in distinct if c not in self.known])
        # Looking up every chunk in a table of this batch alone is faster than in all that is known.
        here = {c: self.known[c] for c in distinct}
        return [
            self.ids(text)[0].tobytes() if special else b"".join(map(here.__getitem__, of_text))
            for text, special, of_text in zip(texts, whole, chunks)
        ]

    def split(self, text: str) -> list[str]:
        """The chunks of a text; the plain pattern is faster and holds for common characters."""
        return self.split_latin(text) if _is_latin(text) else self.split_any(text)


_encoders: dict[str, ChunkEncoder] = {}


def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file, loaded once and kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = ChunkEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def cut(ids: bytes, length: int = SEQUENCE_LENGTH) -> list[tuple[int, bytes]]:
    """(start, ids) of each piece; all but the first are full, and a document that fits stays whole."""
    n = len(ids) // 4
    starts = [0, *range((n - 1) % length + 1, n, length)]
    return [(a, ids[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], n])]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length and ids (little-endian 32-bit integers).

    A NULL or empty text is just the end id.  Repeated rows give repeated pieces.
    """
    share_package(docs.sparkSession)
    closing = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = encoder(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = [
                    (doc_id, piece, first, len(ids) // 4, ids)
                    for doc_id, encoded in zip(part["doc_id"], of.encode(part["text"].tolist()))
                    for piece, (first, ids) in enumerate(cut(encoded + closing, length))
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # Ids travel as text so that NULL ones and any id type pass through pandas unchanged.
    id_type = docs.schema["doc_id"].dataType
    return (
        docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, by the sum-of-squares rule in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum of squares, halved and less the constant: the chosen gap loses one sequence, and
        # the gap left over gains one.  A filled sequence is no longer open.
        change = counts[: capacity - size + 1] - counts[size:] + 1.0
        change[0] = 0.5 - counts[size]
        change[counts[size:] == 0] = np.inf
        change[-1] = counts[capacity - size] + 0.5 if size < capacity else 0.0
        gap = size + int(change.argmin())
        if gap == capacity:
            chosen, used = used, used + 1
        else:
            chosen = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(chosen)
            counts[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, n_tasks: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies, without gaps, in sequences of ``capacity``.

    ``pieces`` needs doc_id, piece and length; its other columns are kept.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if found:
            rows = pd.concat(found).sort_values(["length", "_order", "piece"], ascending=[False, True, True])
            sequence, offset = place(rows["length"].to_numpy(), capacity)
            yield rows.drop(columns="_order").assign(
                sequence_id=sequence + (TaskContext.get().partitionId() << 40), offset=offset
            )

    share_package(pieces.sparkSession)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return (
        pieces.withColumn("_order", F.xxhash64(*pieces.columns))
        .repartition(n_tasks, "_order")
        .mapInPandas(packed, schema)
    )


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each piece of every document with its place in a packed sequence and a checksum of its ids."""
    pieces = tokenize(docs, tokenizer_file).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    pieces = written(pieces)
    return pack(pieces, 1 + pieces.count() // PIECES_PER_TASK)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
