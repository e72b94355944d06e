"""Near-duplicate documents by DartMinHash signatures and banded joins.

Each document is a weighted set of five-word shingles.  Hashed darts are thrown
at every shingle's region of weight and time, the same ones in every document
that has the shingle; each dart lands on one of the signature's coordinates,
and a coordinate keeps its earliest dart.  Two documents agree on a coordinate
with a probability equal to their weighted Jaccard similarity, and the work per
shingle is one dart on average, however long the signature.

Signatures are cut into bands.  Documents that agree on a whole band meet in a
bucket and are candidates; at a similarity of 0.8, fewer than one pair in
10,000 never meets.  Every candidate is verified on the whole texts.  Members
of a bucket are first compared with one of them, in a few rounds with changing
centres; only members that then still belong to different classes are compared
with each other: pair by pair where few pairs are left, else block by block.  So
a group of thousands of copies costs a few comparisons per copy, and yet no link
between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.components import connected_components
from civicstar.llm.shingling import mix, shingle_hashes, slices
from civicstar.session import share_package, written

SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
#: Where a bucket has many pairs left per member, blocks of about so many texts and bytes are compared instead.
PAIRS_PER_MEMBER, BLOCK_TEXTS, BLOCK_BYTES = 2, 256, 4_000_000

# Chance of at most 0, 1, 2, ... darts in a region of unit weight and unit time.
_AT_MOST = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, n + 1)) for n in range(12)])


def occurrence_elements(elements: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Elements told apart by how often they came before in their set, which makes an element's count its weight."""
    order = np.lexsort((elements, owner))
    e, o = elements[order], owner[order]
    new = np.append(True, (e[1:] != e[:-1]) | (o[1:] != o[:-1])) if len(e) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(e)), 0)) if len(e) else np.zeros(0, np.int64)
    times = np.empty(len(e), np.uint64)
    times[order] = (np.arange(len(e)) - first).astype(np.uint64)
    return mix(elements + times * np.uint64(0xA0761D6478BD642F))


def dart_signatures(elements: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Signatures (sets x ``length``) of sets stored one after another, ``counts`` elements each, none empty.

    An element has weight 1 however often it is given; see ``occurrence_elements``
    for weights by count.  Time is searched in spans that double until every
    coordinate of every set has been hit.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    earliest = np.full((len(counts), length), np.iinfo(np.uint64).max, np.uint64)
    span, begin = 1, 0
    while len(elements):
        for unit in range(begin, begin + span):
            seed = mix(elements ^ np.uint64((unit + 1) * 0x9E3779B97F4A7C15 % 2**64))
            darts = np.searchsorted(_AT_MOST, (seed >> np.uint64(11)).astype(float) * 2.0**-53, side="right")
            for nth in range(int(darts.max())):
                hit = darts > nth
                dart = mix(seed[hit] + np.uint64((nth + 1) * 0xD1342543DE82EF95 % 2**64))
                # The unit of time leads, the dart's own bits say when within it and make it unique.
                when = (np.uint64(unit) << np.uint64(44)) | (dart >> np.uint64(20))
                coordinate = (dart & np.uint64(0xFFFFF)) % np.uint64(length)
                np.minimum.at(earliest, (owner[hit], coordinate.astype(np.int64)), when)
        begin, span = begin + span, span * 2
        open_sets = (earliest == np.iinfo(np.uint64).max).any(axis=1)
        elements, owner = elements[open_sets[owner]], owner[open_sets[owner]]
    return earliest


def band_hashes(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit bucket id per signature and band."""
    parts = signatures.reshape(len(signatures), bands, -1)
    found = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        found = mix(found * np.uint64(0xD1342543DE82EF95) + parts[:, :, k])
    return found


def _with_buckets(texts: DataFrame, by_count: bool) -> DataFrame:
    """``texts`` (doc_id, content, text) with the bucket ids of each text in place of the text."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                elements, counts = shingle_hashes(part["text"])
                if by_count:
                    elements = occurrence_elements(elements, np.repeat(np.arange(len(counts)), counts))
                found = band_hashes(dart_signatures(elements, counts, BANDS * BAND_ROWS)).astype(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, BANDS, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["content"], lists], ["doc_id", "content", "buckets"])

    share_package(texts.sparkSession)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(buckets, f"doc_id {kind}, content binary, buckets array<bigint>")


def similarity(elements: np.ndarray, others: np.ndarray, by_count: bool = False) -> float:
    """Jaccard similarity of two sets of shingles, weighted by count on demand."""
    a, n = np.unique(elements, return_counts=True)
    b, m = np.unique(others, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if by_count:
        shared = np.minimum(n[i], m[j]).sum()
        return shared / (n.sum() + m.sum() - shared)
    return len(i) / (len(a) + len(b) - len(i))


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float, by_count: bool) -> DataFrame:
    """The ``pairs`` (a, b) whose texts (id, text) are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for start, stop in slices(batch["text_a"]):
                sides = []
                for side in ("text_a", "text_b"):
                    elements, counts = shingle_hashes(batch[side].slice(start, stop - start))
                    sides.append(np.split(elements, np.cumsum(counts)[:-1]))
                kept += [similarity(x, y, by_count) >= threshold for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return written(pairs.join(a, "a").join(b, "b").mapInArrow(similar, "a bigint, b bigint"))


def distinct_elements(texts: pa.Array, by_count: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles once, and the place of the text that has them; only the hashes of one slice are held whole."""
    elements, owners = [], []
    for start, stop in slices(texts):
        found, counts = shingle_hashes(texts.slice(start, stop - start))
        owner = np.repeat(np.arange(start, stop), counts)
        if by_count:
            found = occurrence_elements(found, owner)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))
        elements.append(found[new])
        owners.append(owner[new])
    return np.concatenate(elements), np.concatenate(owners)


def similar_sets(elements: np.ndarray, owner: np.ndarray, n_sets: int, threshold: float) -> np.ndarray:
    """Which sets are similar enough, as a symmetric matrix; each element is given once per set that has it."""
    sizes = np.bincount(owner, minlength=n_sets)
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    # Elements of one set alone are in no intersection.
    common = np.flatnonzero(times > 1)
    renamed = np.full(len(times), -1)
    renamed[common] = np.arange(len(common))
    column = renamed[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((n_sets, n_sets), np.float32)
    width = 4_000_000 // n_sets + 1
    for start in range(0, len(common), width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((n_sets, min(width, len(common) - start)), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        shared += present @ present.T
    shared = shared.astype(float)
    return shared / (sizes[:, None] + sizes - shared) >= threshold


def _linked_in_blocks(apart: DataFrame, texts: DataFrame, threshold: float, by_count: bool) -> DataFrame:
    """Links that join the similar members (bucket, id, component) of each bucket, found in every two blocks of it."""

    def compare(group: pa.Table) -> pa.Table:
        elements, owner = distinct_elements(group["text"].combine_chunks(), by_count)
        similar = similar_sets(elements, owner, group.num_rows, threshold)
        np.fill_diagonal(similar, True)
        # Every member takes the first member it is linked to, by any number of steps, as its partner.
        first = np.arange(group.num_rows)
        while True:
            reached = np.where(similar, first, len(first)).min(axis=1)
            if (reached == first).all():
                break
            first = reached
        ids = group["id"].to_numpy()
        joined = first != np.arange(len(first))
        return pa.table({"a": ids[first[joined]], "b": ids[joined]})

    with_size = apart.join(texts.select("id", F.octet_length("text").alias("size")), "id")
    blocks = with_size.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        apart.join(blocks, "bucket")
        .select("bucket", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("bucket", "id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    found = dealt.join(texts, "id").groupBy("bucket", "x", "y").applyInArrow(compare, "a bigint, b bigint")
    return written(found.distinct())


def _links(members: DataFrame, texts: DataFrame, threshold: float, by_count: bool) -> DataFrame:
    """Verified links that join all similar members (bucket, id) of the same buckets into classes."""
    links, classes, centre_rounds, settled = None, None, 0, False
    while True:
        if classes is None:
            apart = members.withColumn("component", F.col("id"))
        else:
            named = members.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
            mixed = named.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            apart = written(named.join(mixed.where("x != y").select("bucket"), "bucket"))
        in_class = apart.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        per_bucket = in_class.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
        rows, pairs_left = per_bucket.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("same")) / 2), F.lit(0.0))
        ).first()
        if not rows:
            return links
        last = pairs_left <= 4 * rows or settled
        if last:
            pairs_each = (F.col("n") - F.col("same") / F.col("n")) / 2
            many = F.greatest(F.lit(PAIRS_PER_MEMBER), F.col("n") / BLOCK_TEXTS)
            large = written(per_bucket.where(pairs_each > many).select("bucket"))
            in_blocks = _linked_in_blocks(apart.join(large, "bucket"), texts, threshold, by_count)
            small = apart.join(large, "bucket", "left_anti")
            x, y = small.alias("x"), small.alias("y")
            pairs = x.join(y, "bucket").where("x.id < y.id AND x.component != y.component").select(
                F.col("x.id").alias("a"), F.col("y.id").alias("b")
            )
        else:
            order = F.xxhash64("id", F.lit(centre_rounds))
            centre = apart.groupBy("bucket").agg(F.min(F.struct(order, "id", "component")).alias("centre"))
            pairs = apart.join(centre, "bucket").where(F.col("component") != F.col("centre.component")).select(
                F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")
            )
        found = _verified(pairs.distinct(), texts, threshold, by_count)
        links = found if links is None else links.union(found)
        if last:
            return links.union(in_blocks)
        # Centres have done their part once they link fewer than one member in ten.
        settled = found.count() < rows / 10
        classes, centre_rounds = written(connected_components(links)), centre_rounds + 1


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, by_count: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, content, component and ``class_id``, its class's smallest id.

    A class holds every document linked to another by a chain of pairs whose
    shingles have a Jaccard similarity of ``threshold`` or more; ``by_count``
    weighs shingles by how often they occur.  ``content`` is the text's MD5.
    Texts without words, NULL ones included, are copies of each other; texts of
    one to four words match only when all words do.  Rows that repeat an id are
    classed by their own texts.  NULL ids never name a class, so a class of
    NULL ids alone has a NULL ``class_id``; ``component`` still tells it from
    others.
    """
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("content"), "text")
    marked = written(_with_buckets(texts, by_count))
    contents = written(
        marked.groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    placed = contents.select("id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = written(placed.join(shared, "bucket"))
    candidates = contents.join(members.select("id").distinct(), "id").select("id", "content", F.col("doc_id").alias("first_id"))
    candidate_texts = written(
        texts.join(candidates, "content").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("id", "text")
    )
    links = _links(members, candidate_texts, threshold, by_count)
    named = contents.select("id", "content", "doc_id")
    if links is None:
        joined = named.withColumn("component", F.col("id"))
    else:
        joined = written(
            named.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        )
    classes = joined.join(joined.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component")
    return marked.join(classes.select("content", "class_id", "component"), "content").select(
        "doc_id", "content", "class_id", "component"
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, that of the smallest id, with all its columns."""
    classes = written(near_duplicate_classes(docs))
    order = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col("content"))
    winners = classes.groupBy("component").agg(F.min(order).alias("w")).select(
        F.col("w.doc_id").alias("winner_id"), F.col("w.content").alias("winner_content")
    )
    content = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    same_row = docs["doc_id"].eqNullSafe(winners["winner_id"]) & (content == winners["winner_content"])
    kept = docs.join(winners, same_row, "left_semi")
    repeated = classes.groupBy("doc_id", "content").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id")
