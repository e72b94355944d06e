"""Fixity audit of web archives with Merkle trees.

A replica's records are hashed, the hashes of one range of offsets make a leaf,
and every 16 nodes make a parent, up to one root per archive.  Two replicas are
intact where their roots agree.  Elsewhere the audit descends only into
children of nodes that differ, and compares single records only in the leaves
it ends at.  A leaf covers a fixed range of bytes, so no node is larger than
that range however large the archive is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.session import written

LEAF_BYTES = 1 << 18
FANOUT = 16
RECORDS_PER_ARCHIVE = 5_000


def warc_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records: archive, offset and record, the record's bytes.

    Pages are dealt to archives of about 5,000 records and laid out there in the
    order of their ids.  A NULL url or html is written as an empty one.
    """
    archives = 1 + pages.count() // RECORDS_PER_ARCHIVE
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = F.md5(F.concat_ws("|", F.col("page_id").cast("string"), "url", "html"))
    uuid = F.regexp_replace(named, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.format_string("pages-%05d.warc", F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(archives))).alias("archive"),
        "page_id",
        named.alias("name"),
        F.concat(F.encode(header, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", "name").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("record").cast("bigint")).over(before), F.lit(0).cast("bigint"))
    return records.select("archive", offset.alias("offset"), "record")


def _digest(parts: Column) -> Column:
    """SHA-256 over an array of (position, hash) pairs, taken in order."""
    return F.sha2(F.concat_ws(",", F.transform(F.array_sort(parts), lambda p: F.concat_ws(":", p["at"].cast("string"), p["hash"]))), 256)


def merkle_tree(records: DataFrame, leaf_bytes: int = LEAF_BYTES) -> tuple[DataFrame, list[DataFrame]]:
    """The records' hashes (archive, offset, node, hash), and the tree's levels (archive, node, hash) from the leaves up."""
    hashed = written(
        records.where(F.col("archive").isNotNull() & F.col("offset").isNotNull()).select(
            "archive", "offset", F.floor(F.col("offset") / leaf_bytes).alias("node"), F.coalesce(F.sha2("record", 256), F.lit("no record")).alias("hash")
        )
    )
    pair = F.struct(F.col("offset").alias("at"), F.col("hash"))
    levels = [written(hashed.groupBy("archive", "node").agg(_digest(F.collect_list(pair)).alias("hash")))]
    top = levels[0].agg(F.max("node")).first()[0] or 0
    while top:
        pair = F.struct(F.col("node").alias("at"), "hash")
        parent = F.floor(F.col("node") / FANOUT).alias("node")
        levels.append(written(levels[-1].groupBy("archive", parent).agg(_digest(F.collect_list(pair)).alias("hash"))))
        top //= FANOUT
    return hashed, levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hash is missing on one side or differs, with both hashes."""
    return (
        left.withColumnRenamed("hash", "left_hash")
        .join(right.withColumnRenamed("hash", "right_hash"), keys, "full")
        .where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))
    )


def audit(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Records (archive, offset, record) in which ``replica`` differs from ``original``.

    ``status`` is ``changed``, ``missing`` (from the replica) or ``extra`` (only
    there); both hashes are given.  Rows without an archive or offset have no
    place in an archive and are left out; a NULL record differs from an empty one.
    Repeated rows of one replica are compared as they are, each with its partner.
    """
    (left_records, left), (right_records, right) = merkle_tree(original, leaf_bytes), merkle_tree(replica, leaf_bytes)
    while len(left) < len(right):
        left.append(left[-1])
    while len(right) < len(left):
        right.append(right[-1])
    suspects = None
    for level in range(len(left) - 1, -1, -1):
        a, b = left[level], right[level]
        if suspects is not None:
            child = F.floor(F.col("node") / FANOUT).alias("parent")
            a = a.withColumn("parent", child).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            b = b.withColumn("parent", child).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
        suspects = written(_differing(a, b, ["archive", "node"]).select("archive", F.col("node").alias("parent")))
    leaf = suspects.withColumnRenamed("parent", "node")
    a = left_records.join(leaf, ["archive", "node"], "left_semi").drop("node")
    b = right_records.join(leaf, ["archive", "node"], "left_semi").drop("node")
    status = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra").otherwise("changed")
    return _differing(a, b, ["archive", "offset"]).withColumn("status", status)
