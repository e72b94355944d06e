"""Audits and counts over the star: sizes, key violations, coverage and volume."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.operators.sizing import broadcast_if_small
from civicstar.star import Star


def table_counts(star: Star) -> DataFrame:
    """Rows of the fact, place and indicator tables, with an empty-facts flag."""
    parts = [
        star.table(name).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name in ("fact_measurements", "dim_geo", "dim_indicator")
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.select("table_name", "n", (F.col("n") == 0).alias("is_empty"))


def null_count(facts: DataFrame) -> DataFrame:
    """Number of facts whose value is missing."""
    return facts.agg(F.count_if(F.col("value").isNull()).alias("n"))


def flag_share(facts: DataFrame) -> DataFrame:
    """Per indicator and year, the rows carrying each flag (NULL = no flag) and their share.

    Rows are counted per (indicator, year, flag) with a partial aggregation
    first; the window that adds the (indicator, year) total then runs over
    those counts, a handful of rows per key.
    """
    counts = facts.groupBy("indicator_code", "year", "flag").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("indicator_code", "year"))
    return counts.select("indicator_code", "year", "flag", "rows", (F.col("rows") / total).alias("share"))


def geo_volume(facts: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Fact count per place name; codes that share a name merge, NULL names form one group.

    Facts are counted per place code first (a partial aggregation that shrinks a
    hot code to one row per task), then those counts meet the places.
    """
    per_code = facts.where(F.col("geo_code").isNotNull()).groupBy("geo_code").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return (
        per_code.join(dim_geo.select("geo_code", "geo_name"), "geo_code")
        .groupBy("geo_name")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def top_volume(volume: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with most facts, ties by name ascending with NULL last."""
    return volume.orderBy(F.col("cnt").desc(), F.col("geo_name").asc_nulls_last()).limit(k)


def validation_report(star: Star, k: int = 5) -> DataFrame:
    """Quality report rows ``(check, subject, n)``: sizes, empty warning, top names, NULL values."""
    facts = star.fact_measurements
    counts = facts.agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    sizes = (
        counts.select(
            F.explode(
                F.array(
                    F.struct(F.lit("facts").alias("check"), F.col("facts").alias("n")),
                    F.struct(
                        F.lit("no_facts").alias("check"),
                        F.when(F.col("facts") == 0, 1).otherwise(0).cast("bigint").alias("n"),
                    ),
                    F.struct(F.lit("null_values").alias("check"), F.col("nulls").alias("n")),
                )
            ).alias("r")
        )
        .select(F.col("r.check").alias("check"), F.lit(None).cast("string").alias("subject"), F.col("r.n").alias("n"))
    )
    dims = [
        star.dim_geo.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("places").alias("check"), F.lit(None).cast("string").alias("subject"), "n"
        ),
        star.dim_indicator.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("indicators").alias("check"), F.lit(None).cast("string").alias("subject"), "n"
        ),
    ]
    top = top_volume(geo_volume(facts, star.dim_geo), k).select(
        F.lit("top_volume").alias("check"), F.col("geo_name").alias("subject"), F.col("cnt").alias("n")
    )
    return reduce(DataFrame.unionByName, [sizes, *dims, top])


def repeated_fact_keys(facts: DataFrame) -> DataFrame:
    """Keys (geo_code, year, indicator_code) with more than one row; NULL equals NULL."""
    return (
        facts.groupBy("geo_code", "year", "indicator_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("value").alias("values"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
        .where(F.col("n") > 1)
    )


def _pk_checks(df: DataFrame, table: str, column: str) -> DataFrame:
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_key.where(F.col(column).isNull() | (F.col("n") > 1)).select(
        F.when(F.col(column).isNull(), F.lit("pk_null")).otherwise(F.lit("pk_repeat")).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        F.col("n"),
    )


def _fk_checks(facts: DataFrame, column: str, dim: DataFrame, table: str) -> DataFrame:
    # fact keys counted first, so the anti-join sees one row per distinct key
    per_key = facts.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(column).where(F.col(column).isNotNull()).distinct()
    return per_key.join(known, column, "left_anti").select(
        F.lit("fk_missing").alias("check"),
        F.lit("fact_measurements").alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        F.col("n"),
    )


def key_violations(star: Star) -> DataFrame:
    """NULL or repeated dimension keys and fact keys missing from their dimension."""
    parts = [
        _pk_checks(star.dim_geo, "dim_geo", "geo_code"),
        _pk_checks(star.dim_time, "dim_time", "year"),
        _pk_checks(star.dim_indicator, "dim_indicator", "indicator_code"),
        _fk_checks(star.fact_measurements, "geo_code", star.dim_geo, "dim_geo"),
        _fk_checks(star.fact_measurements, "year", star.dim_time, "dim_time"),
        _fk_checks(star.fact_measurements, "indicator_code", star.dim_indicator, "dim_indicator"),
    ]
    return reduce(DataFrame.unionByName, parts)


def coverage_filter(facts: DataFrame, required: DataFrame, min_pct: int = 70) -> DataFrame:
    """Places reporting at least ``min_pct`` percent of the ``required`` codes.

    ``required`` has one column ``indicator_code``.  A code counts as present
    for a place when it has a non-NULL value in any year; the comparison
    ``100 * present >= min_pct * required`` is done in integers.
    """
    req = broadcast_if_small(required.select("indicator_code").where(F.col("indicator_code").isNotNull()).distinct())
    n_required = req.agg(F.count(F.lit(1))).scalar()
    # Places without any required code count zero, so they stay where nothing is asked of them.
    present = (
        facts.where(F.col("geo_code").isNotNull())
        .groupBy("geo_code", "indicator_code")
        .agg((F.count("value") > 0).alias("reported"))
        .join(req.withColumn("wanted", F.lit(True)), "indicator_code", "left")
        .groupBy("geo_code")
        .agg(F.count_if(F.col("wanted") & F.col("reported")).alias("present"))
    )
    return (
        present.withColumn("required", n_required)
        .where(F.lit(100) * F.col("present") >= F.lit(int(min_pct)) * F.col("required"))
        .select("geo_code", "present", "required")
    )


def approx_place_counts(facts: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct places per indicator, exact for small counts.

    A HyperLogLog++ estimate (relative standard deviation ``rsd``) is taken per
    indicator in one partial aggregation.  Indicators whose estimate is below
    ``exact_below`` are then counted exactly: their (indicator, place) pairs are
    few by construction, so the exact pass stays small whatever the table size.
    """
    valued = facts.where(F.col("indicator_code").isNotNull())
    est = valued.groupBy("indicator_code").agg(
        F.approx_count_distinct(F.when(F.col("value").isNotNull(), F.col("geo_code")), rsd).alias("places_est"),
        F.count(F.lit(1)).alias("rows"),
    )
    small = est.where(F.col("places_est") < exact_below).select("indicator_code")
    exact = (
        valued.where(F.col("value").isNotNull() & F.col("geo_code").isNotNull())
        .select("indicator_code", "geo_code")
        .join(small, "indicator_code", "left_semi")
        .distinct()
        .groupBy("indicator_code")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, "indicator_code", "left").select(
        "indicator_code",
        F.when(F.col("places_est") < exact_below, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("places_est"))
        .cast("bigint")
        .alias("places_est"),
        F.col("rows").cast("bigint").alias("rows"),
    )
