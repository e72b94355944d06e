"""Broadcast only what is proven small.

A side is broadcast when a bounded pass shows it has at most ``max_rows`` rows
and at most ``max_bytes`` of data (string lengths, the written-out length of
arrays, maps and structs, and eight bytes per other field); otherwise the join is left to a shuffle, where adaptive execution can
still convert it at run time or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The largest side shipped to every executor: a million short rows, and never
# more than 64 MB of field data whatever the row count.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _field_bytes(df: DataFrame) -> F.Column:
    """Data size of one row: lengths of strings, binaries and written-out nested fields, eight bytes for any other."""
    size = F.lit(0).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.length(F.col(field.name)), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.length(F.to_json(F.struct(F.col(field.name))))
        else:
            size = size + F.lit(8)
    return size


def fits(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of data.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a side that
    turns out to be large.
    """
    row = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_field_bytes(df)), F.lit(0)).alias("b")
    ).collect()[0]
    return row["n"] <= max_rows and row["b"] <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when its size is proven below the limits, else ``df``.

    The side is cached first so that the size check and the join read the same
    rows without computing them twice; a side that is too large is released.
    """
    cached = df.cache()
    if fits(cached, max_rows, max_bytes):
        return F.broadcast(cached)
    cached.unpersist()
    return df
