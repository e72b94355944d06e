"""Find benchmark items that leaked into documents.

An item counts as leaked when some passage of a document holds at least 80% of
the item's five-word shingles.  Items are short and documents long, so whole
documents would hardly resemble an item however exact the copy.  Instead:

1. Document shingles that no item has cannot change any containment and are
   dropped by a join with the items' shingles.
2. Items are partitioned by length, repeated wording included, into powers of
   two.  For each partition, documents are seen as overlapping passages twice the
   partition's longest item and half overlapping, so every item lies whole in one
   passage.
3. A passage that holds 80% of an item then has a Jaccard similarity of at
   least 0.18 with it.  MinHash with 64 one-row bands finds such a pair with a
   probability above 1 - 10^-5, for any size of item or document.
4. An item that repeats itself has few shingles for its length and may resemble
   its passage less.  Such a passage lacks at most a fifth of the item's
   shingles, so it holds one of any larger part of them and is found by those.
5. Candidates are verified by counting the shingles that both really hold.

Everything is a Spark expression, join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.text import plain_words, shingles
from civicstar.operators.sizing import broadcast_if_small
from civicstar.session import written

CONTAINMENT = 0.8
BANDS = 64


def _item_shingles(items: DataFrame, item_id: str, text: str, containment: float) -> DataFrame:
    """Distinct shingles of each distinct item: item_id, n_shingles, size_class, repetitive, probe, shingle.

    Items with the same words are one item, named by the smallest id.  Whatever
    holds ``containment`` of an item has one of its ``probe`` shingles.
    """
    power = lambda size: F.ceil(F.log2(size.cast("double"))).cast("int")
    found = (
        items.select(F.col(item_id).alias("item_id"), plain_words(F.col(text)).alias("w"))
        .groupBy("w")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", shingles(F.col("w")).alias("all"))
        .where((F.size("all") > 0) & F.col("item_id").isNotNull())
        .select("item_id", power(F.size("all")).alias("size_class"), F.array_distinct("all").alias("s"))
    )
    return found.select(
        "item_id",
        F.size("s").alias("n_shingles"),
        "size_class",
        (power(F.size("s")) < F.col("size_class")).alias("repetitive"),
        F.posexplode("s").alias("place", "shingle"),
    ).withColumn("probe", F.col("place") <= F.col("n_shingles") - F.ceil(containment * F.col("n_shingles"))).drop("place")


def _row_id(doc_id: str, text: str) -> list[Column]:
    """Names a document row by its id and text, as ids may be NULL or repeat."""
    return [F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash")]


def _passages(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Item shingles found in documents, by passage: doc_id, text_hash, size_class, passage, shingle."""
    per_word = docs.select(*_row_id(doc_id, text), F.posexplode(shingles(plain_words(F.col(text)))))
    vocabulary = wanted.select("size_class", F.col("shingle").alias("col")).distinct()
    stride = F.pow(F.lit(2.0), F.col("size_class"))
    block = F.floor(F.col("pos") / stride).cast("bigint")
    return (
        per_word.join(broadcast_if_small(vocabulary), "col")
        .select(
            "doc_id",
            "text_hash",
            "size_class",
            F.explode(F.array(block - 1, block)).alias("passage"),
            F.col("col").alias("shingle"),
        )
        .distinct()
    )


def _signatures(sets: DataFrame, keys: list[str]) -> DataFrame:
    """One row per set and band: the smallest hash of the set's shingles under that band's function."""
    smallest = sets.groupBy(*keys).agg(*[F.min(F.xxhash64("shingle", F.lit(b))).alias(f"b{b}") for b in range(BANDS)])
    return smallest.select(*keys, F.posexplode(F.array(*[f"b{b}" for b in range(BANDS)])).alias("band", "value"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document row and leaked item, with the share of the item's shingles found in its best passage.

    Texts are compared by their lower-case words.  NULL or empty texts, and items
    of fewer than five words, match nothing.  Items with equal words are reported
    once, under the smallest id, and items without an id are not searched for.
    Copies of a document are each reported; rows that repeat both id and text are
    reported once.
    """
    wanted = written(_item_shingles(items, item_id, item_text, containment))
    passages = written(_passages(docs, wanted, doc_id, text))
    place = ["doc_id", "text_hash", "size_class", "passage"]
    # Passages with the same item shingles behave alike: search once for each such set.
    sets = passages.groupBy(*place).agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
    sets = written(sets.withColumn("set_id", F.xxhash64("size_class", "shingles")))
    distinct_sets = sets.groupBy("set_id", "size_class").agg(F.first("shingles").alias("shingles"))
    set_shingles = written(distinct_sets.select("set_id", "size_class", F.explode("shingles").alias("shingle")))
    similar = (
        _signatures(set_shingles, ["set_id", "size_class"])
        .join(
            broadcast_if_small(_signatures(wanted.where(~F.col("repetitive")), ["item_id", "n_shingles", "size_class"])),
            ["size_class", "band", "value"],
        )
        .select("set_id", "item_id", "n_shingles")
    )
    probes = wanted.where(F.col("repetitive") & F.col("probe")).select("item_id", "n_shingles", "size_class", "shingle")
    sharing = set_shingles.join(broadcast_if_small(probes), ["size_class", "shingle"]).select("set_id", "item_id", "n_shingles")
    candidates = similar.union(sharing).distinct()
    verified = (
        candidates.join(broadcast_if_small(wanted.select("item_id", "shingle")), "item_id")
        .join(set_shingles.select("set_id", "shingle"), ["set_id", "shingle"])
        .groupBy("set_id", "item_id", "n_shingles")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") >= containment * F.col("n_shingles"))
    )
    return (
        sets.select("doc_id", "text_hash", "set_id")
        .join(verified, "set_id")
        .groupBy("doc_id", "text_hash", "item_id", "n_shingles")
        .agg(F.max("n_found").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) in which no benchmark item is found, with all their columns."""
    leaked = find_leaks(docs, items).select(F.col("doc_id").alias("leak_id"), "text_hash").distinct()
    return docs.join(
        leaked,
        docs["doc_id"].eqNullSafe(leaked["leak_id"]) & (F.xxhash64(docs["text"]) == leaked["text_hash"]),
        "left_anti",
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    found = find_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select("doc_id", "item_id", "n_shingles", "n_found", "containment")
