"""Positions in a sorted order, numbered without pulling a whole group into one task.

``row_number()`` over a window partitioned by the group alone moves every row of
the group into one task, and a global ranking is one group.  Here the rows are
range-partitioned on (group, order) instead, so every task holds a contiguous,
similarly sized slice of the order; rows are numbered inside each slice, and
each slice's row count per group (a table of at most partitions + groups rows)
gives the offset to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.operators.sizing import broadcast_if_small
from civicstar.session import reliable_checkpoint


def amount_before(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    amount: Column,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: the sum of the whole-number ``amount`` over all rows before each one in ``order`` within its ``group``.

    ``group`` columns must not be NULL.  ``order`` should break every tie, or
    tied rows come in an arbitrary order.  The rows tagged with their slice are
    checkpointed to the shared folder, so that sums within and across slices read
    the same slices even when a task is retried on another executor.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = reliable_checkpoint(
        df.withColumn("_amount", amount)
        .repartitionByRange(n, *[F.col(g) for g in group], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    earlier = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum("_amount").over(earlier), F.lit(0)))
    totals = tagged.groupBy("_slice", *group).agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(broadcast_if_small(offsets), ["_slice", *group])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_slice", "_local", "_offset", "_amount")
    )


def positions(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: the 1-based place of each row in ``order`` within its ``group``; see ``amount_before``."""
    return amount_before(df, group, order, F.lit(1), name, slices).withColumn(name, F.col(name) + 1)


def shared_ranks(scores: DataFrame, group: list[str], score: str, name: str) -> DataFrame:
    """One row per ``group`` and distinct ``score`` with its rank, 1 + the number of rows with a higher score.

    Rows are counted per score before anything is sorted, so that many equal scores are one row.
    """
    counts = scores.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_rows"))
    higher = amount_before(counts, group, [F.col(score).desc()], F.col("_rows"), name)
    return higher.select(*group, score, (F.col(name) + 1).alias(name))
