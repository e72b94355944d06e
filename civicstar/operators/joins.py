"""Joins of the star: place join, prefix indicator join, slices, merges, as-of years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.functions.text import like_prefix_pattern
from civicstar.operators.sizing import broadcast_if_small
from civicstar.star import FACT_COLUMNS


def prefix_bridge(fact_codes: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """Pairs (indicator_code, matched_code) where the fact code is LIKE matched_code || '%'.

    ``fact_codes`` holds the distinct codes found in the facts and ``dim_codes``
    the indicator codes to match against (column ``indicator_code``).  What comes
    before a pattern's first '%' has a shape: its length and where its '_' are.
    A fact code cut to that length, with '_' put in the same places, equals the
    pattern exactly when it matches, so codes meet in an equi-join once for each
    shape.  Only shapes of patterns that begin alike are tried, and LIKE decides
    on what follows a '%'.
    """
    head = F.substring_index("matched_code", "%", 1)
    dims = (
        dim_codes.select(F.col("indicator_code").alias("matched_code"))
        .dropna()
        .distinct()
        .withColumn("masked", head)
        .withColumn("shape", F.regexp_replace(head, "(?s)[^_]", "x"))
        .withColumn("literal", F.substring_index(head, "_", 1))
    )
    code = F.col("indicator_code")
    beginnings = F.transform(F.sequence(F.lit(0), F.length(code)), lambda n: F.substring(code, F.lit(1), n))
    masked = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length("shape")),
            lambda i: F.when(F.substring("shape", i, F.lit(1)) == "_", "_").otherwise(F.substring(code, i, F.lit(1))),
        ),
        "",
    )
    return (
        fact_codes.where(code.isNotNull())
        .select("indicator_code", F.explode(beginnings).alias("literal"))
        .join(dims.select("literal", "shape").distinct(), "literal")
        .where(F.length(code) >= F.length("shape"))
        .select("indicator_code", "shape", F.when(F.col("shape") == "", "").otherwise(masked).alias("masked"))
        .join(dims, ["shape", "masked"])
        .where(F.like(code, like_prefix_pattern(F.col("matched_code"))))
        .select("indicator_code", "matched_code")
    )


def prefix_match(facts: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Every (fact, indicator) pair whose fact code is LIKE the indicator code followed by '%'.

    A fact appears once per matching indicator row and carries that row's code
    as ``matched_code``; facts matching nothing, and NULL codes, drop.
    """
    codes = facts.select("indicator_code").dropna().distinct()
    bridge = broadcast_if_small(prefix_bridge(codes, dim_indicator))
    return facts.join(bridge, "indicator_code").select(*FACT_COLUMNS, "matched_code")


def geo_join(facts: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Facts with the name and country of their place (inner join on geo_code)."""
    geo = broadcast_if_small(dim_geo.select("geo_code", "geo_name", "country_code"))
    return facts.join(geo, "geo_code").select(*FACT_COLUMNS, "geo_name", "country_code")


def star_slice(
    facts: DataFrame,
    dim_indicator: DataFrame,
    dim_geo: DataFrame,
    codes: list[str] | DataFrame,
    year: int,
) -> DataFrame:
    """Facts of the listed codes in one year, with place name, domain and indicator name.

    ``codes`` is a list of codes or a DataFrame with an ``indicator_code`` column.
    """
    if isinstance(codes, DataFrame):
        wanted = broadcast_if_small(codes.select("indicator_code").distinct())
        ind = dim_indicator.join(wanted, "indicator_code", "left_semi")
    else:
        ind = dim_indicator.where(F.col("indicator_code").isin(list(codes)))
    ind = broadcast_if_small(ind.select("indicator_code", "domain", "indicator_name"))
    picked = facts.where(F.col("year") == year)
    geo = broadcast_if_small(dim_geo.select("geo_code", "geo_name"))
    return (
        picked.join(ind, "indicator_code")
        .join(geo, "geo_code")
        .select("geo_name", "year", "domain", "indicator_name", "value")
    )


def first_per_key(rows: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (first wins).

    Runs as a partial-plus-final aggregation, so a key holding a large share of
    the rows is reduced on the map side before any shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in rows.columns if c not in keys and c not in order]
    picked = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def dim_merge(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert-if-absent: incoming rows whose key is not yet stored (existing rows win).

    ``incoming`` must already hold one row per key.  Returns only the rows to
    add, so that callers can append them without rewriting the stored table.
    """
    stored_keys = existing.select(key).where(F.col(key).isNotNull()).distinct()
    return incoming.where(F.col(key).isNotNull()).join(stored_keys, key, "left_anti").select(
        *existing.columns
    )


def yearly_means(facts: DataFrame) -> DataFrame:
    """Mean value per (geo_code, indicator_code, year), complete keys and values only."""
    return (
        facts.where(
            F.col("geo_code").isNotNull()
            & F.col("indicator_code").isNotNull()
            & F.col("year").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy("geo_code", "indicator_code", "year")
        .agg(F.avg("value").alias("value"))
    )


def nearest_year(facts: DataFrame, targets: list[int], tolerance: int = 1) -> DataFrame:
    """Value of each series in target years, borrowing the closest year within ``tolerance``.

    An as-of lookup expressed as an equi-join: each yearly mean is offered to the
    targets it is close enough to (a small literal table of target years), and
    per (series, target) the closest year wins, the earlier year on a tie.
    """
    spark = facts.sparkSession
    # target years with each admissible source year: |targets| * (2 * tolerance + 1) rows
    pairs = sorted({(int(t), int(t) + d) for t in targets for d in range(-tolerance, tolerance + 1)})
    wanted = F.broadcast(spark.createDataFrame(pairs, "target_year INT, year INT"))
    cand = yearly_means(facts).join(wanted, "year")
    best = cand.groupBy("geo_code", "indicator_code", "target_year").agg(
        F.min_by(
            F.struct(F.col("year").alias("source_year"), "value"),
            F.struct(F.abs(F.col("year") - F.col("target_year")), F.col("year")),
        ).alias("b")
    )
    return best.select(
        "geo_code",
        "indicator_code",
        "target_year",
        F.col("b.source_year").alias("source_year"),
        F.col("b.value").alias("value"),
    )


def latest_value(facts: DataFrame) -> DataFrame:
    """Most recent yearly mean of each (geo_code, indicator_code)."""
    return (
        yearly_means(facts)
        .groupBy("geo_code", "indicator_code")
        .agg(F.max("year").alias("latest"), F.max_by("value", "year").alias("value"))
        .select("geo_code", "indicator_code", F.col("latest").alias("year"), "value")
    )


__all__ = [
    "prefix_bridge",
    "prefix_match",
    "geo_join",
    "star_slice",
    "first_per_key",
    "dim_merge",
    "yearly_means",
    "nearest_year",
    "latest_value",
]
