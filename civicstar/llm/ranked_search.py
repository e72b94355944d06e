"""Find the documents that rank highest for each of a set of query texts.

A document scores a weight for every term of the query that it holds: more for
rare terms, and less the more often it repeats them and the longer it is.  All
documents are scored for all queries as a product of dense matrices, tile by
tile: queries by their terms, times those terms by documents.  All weights are
whole numbers, and a tile has no more terms than keep its sums below 2^53, so
that they are exact in floating point and equal scores are truly equal.

Query texts are held by every task, in blocks of a bounded size; each block
takes one pass over the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.llm.shingling import slices
from civicstar.session import share_package, written

#: Bytes of query text in a block.
BLOCK_BYTES = 8_000_000
#: Size of a tile in queries, terms and documents.
QUERIES, TERMS, DOCUMENTS = 256, 2048, 1024
#: Whole numbers up to here are exact in floating point.
EXACT = 2**53
#: A term adds less than this to a score for each unit of its weight.
MOST_IMPACT = 10**6
#: Occurrences of a term in a query that one tile counts; more go to further tiles.
REPEATS = 100_000

# Terms are runs of ASCII letters and digits and of any other character beyond ASCII.
_TERMS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case; none for NULL."""
    return (text or b"").translate(_TERMS_ONLY).split()


def query_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms``, and the ``terms`` of ``known`` that each row of ``docs`` holds with their occurrences ``tf``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                texts = [terms_of(text) for text in part["text"].cast(pa.binary()).to_pylist()]
                lengths = np.fromiter(map(len, texts), np.int64, len(texts))
                ids = np.fromiter((known.get(t, -1) for t in chain.from_iterable(texts)), np.int64, lengths.sum())
                keys, tf = np.unique((np.repeat(np.arange(len(texts)), lengths) * len(known) + ids)[ids >= 0], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
                terms = pa.array((keys % max(len(known), 1)).astype(np.int32))
                columns = [part["doc_id"], pa.array(lengths), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, pa.array(tf.astype(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "tf"])

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(found, "doc_id bigint, n_terms bigint, terms array<int>, tf array<bigint>")


class Tile(NamedTuple):
    """Weights of some terms in some queries, as (row, column, value); ``first`` is the first query."""

    first: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    terms: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros((QUERIES, len(self.terms)))
        weights[self.rows, self.columns] = self.values
        return weights


def tiles(queries: list[Counter[int]], weight: np.ndarray) -> list[Tile]:
    """Tiles that together hold ``weight`` times occurrences of every term of every query."""
    found = []
    for first in range(0, len(queries), QUERIES):
        part = queries[first : first + QUERIES]
        row = np.repeat(np.arange(len(part)), [len(q) for q in part])
        term = np.fromiter(chain.from_iterable(part), np.int64, len(row))
        left = np.fromiter(chain.from_iterable(q.values() for q in part), np.int64, len(row))
        while len(row):
            value = weight[term] * np.minimum(left, REPEATS)
            terms, column = np.unique(term, return_inverse=True)
            most = np.zeros(len(terms), np.int64)
            np.maximum.at(most, column, value)
            total, start = np.cumsum(most), 0
            while start < len(terms):
                room = EXACT // MOST_IMPACT + total[start] - most[start]
                end = min(start + TERMS, max(start + 1, int(np.searchsorted(total, room, "left"))))
                here = (column >= start) & (column < end)
                found.append(Tile(first, row[here], column[here] - start, value[here].astype(float), terms[start:end]))
                start = end
            row, term, left = (x[left > REPEATS] for x in (row, term, left - REPEATS))
    return found


class Best:
    """The ``k`` best documents of each query so far: the highest scores, smaller ids first among equals."""

    def __init__(self, k: int):
        self.k = k
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take up a row of ``scores`` for each query from ``first`` on and a column for each of ``docs``."""
        least = np.ones(len(scores), np.int64)
        if scores.shape[1] > self.k:
            # All documents as good as the k-th one stay, so that ids can decide among equals.
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        query, score, doc = (np.append(*x) for x in ((self.query, first + row), (self.score, scores[row, column]), (self.doc, docs[column])))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.score, self.doc = query[place < self.k], score[kept], doc[kept]


def best_of_partition(counted: DataFrame, tiled: list[Tile], n_known: int, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the best documents in each partition of ``counted``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        column_of = np.full(n_known, -1)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                size = np.array([100 - 75 + 75 * n * n_docs // max(n_terms, 1) for n in part["n_terms"].to_pylist()], np.int64)
                doc = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy(zero_copy_only=False))
                term, tf = part["terms"].flatten().to_numpy(), part["tf"].flatten().to_numpy()
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * size[doc])
                scores: dict[int, np.ndarray] = {}
                for tile in tiled:
                    column_of[tile.terms] = np.arange(len(tile.terms))
                    column = column_of[term]
                    here = column >= 0
                    impacts = np.zeros((len(tile.terms), part.num_rows))
                    impacts[column[here], doc[here]] = impact[here]
                    column_of[tile.terms] = -1
                    added = (tile.dense() @ impacts).astype(np.int64)
                    scores[tile.first] = scores[tile.first] + added if tile.first in scores else added
                docs = part["doc_id"].to_numpy()
                for first, found in scores.items():
                    best.add(first, found, docs)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: list[tuple], id_type: str, k: int) -> DataFrame:
    """The ranking for items (id, text) that fit in every task's memory."""
    spark = docs.sparkSession
    known: dict[bytes, int] = {}
    queries = [Counter(known.setdefault(t, len(known)) for t in terms_of(text and text.encode())) for _, text in items]
    counted = written(query_terms(docs, known))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = np.zeros(len(known), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    # NULL ids come last among equal scores.
    last = F.lit(2**63 - 1)
    found = best_of_partition(counted.withColumn("doc_id", F.coalesce("doc_id", last)), tiles(queries, weight), len(known), k, n_docs, n_terms)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query bigint, item_id {id_type}")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(ids, "query")
        .select("item_id", "rank", F.nullif("doc_id", last).alias("doc_id"), "score")
    )


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    ``doc_id`` is a whole number.  Documents without a common term have no rank,
    so that a NULL or empty text neither finds nor is found.  Repeated documents
    take a rank each, and repeated items are each answered.
    """
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    dealt = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block"))
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = ([(r["item_id"], r["text"]) for r in dealt.where(F.col("block") == i).collect()] for i in range(n_blocks))
    return reduce(DataFrame.union, [_search_block(docs, block, id_type, k) for block in blocks])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
