"""Per-series operators: gap filling along years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.operators.joins import yearly_means


def fill_forward_backward(facts: DataFrame, first: int = 2008, last: int = 2024) -> DataFrame:
    """One row per series and year of [first, last]; gaps carried forward, then backward.

    A series is a (geo_code, indicator_code) with a value in the range.  Its
    yearly means (at most ``last - first + 1`` of them, so the collection per
    series is bounded) are gathered into a map; every year of the range then
    takes its own mean, else the nearest earlier one, else the nearest later one.
    """
    means = yearly_means(facts).where(F.col("year").between(first, last))
    series = means.groupBy("geo_code", "indicator_code").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("m")
    )
    years = F.map_keys(F.col("m"))
    rows = series.select(
        "geo_code", "indicator_code", "m", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year")
    )
    earlier = F.array_max(F.filter(years, lambda k: k <= F.col("year")))
    later = F.array_min(F.filter(years, lambda k: k >= F.col("year")))
    return rows.select(
        "geo_code",
        "indicator_code",
        F.col("year").cast("int").alias("year"),
        F.element_at(F.col("m"), F.coalesce(earlier, later)).alias("value"),
        (~F.map_contains_key(F.col("m"), F.col("year"))).alias("filled"),
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Each series' yearly mean with its previous reported year, that year's mean and the change.

    The window is partitioned by series (place and indicator) after the facts
    are reduced to one row per series and year, so a partition holds at most
    one row per distinct year however many facts a hot place carries.
    """
    by_series = Window.partitionBy("geo_code", "indicator_code").orderBy("year")
    means = yearly_means(facts)
    prev_year = F.lag("year").over(by_series)
    prev_value = F.lag("value").over(by_series)
    return means.select(
        "geo_code",
        "indicator_code",
        "year",
        "value",
        prev_year.alias("prev_year"),
        prev_value.alias("prev_value"),
        (F.col("value") - prev_value).alias("change"),
    )


def country_rollup(facts: DataFrame) -> DataFrame:
    """Per country, indicator and year: the mean over its places next to its own national figure.

    Places are codes longer than two characters; their country is the first two.
    Each place counts once per year (its yearly mean), so a place reporting many
    rows does not outweigh the others.  The national figure is the yearly mean of
    the two-character country code itself, NULL where the country reports none;
    countries with only a national figure keep their row with no places.
    """
    means = yearly_means(facts)
    keys = ["country_code", "indicator_code", "year"]
    places = (
        means.where(F.length("geo_code") > 2)
        .groupBy(F.substring("geo_code", 1, 2).alias("country_code"), "indicator_code", "year")
        .agg(F.count(F.lit(1)).alias("places"), F.avg("value").alias("place_mean"))
    )
    national = means.where(F.length("geo_code") == 2).select(
        F.col("geo_code").alias("country_code"), "indicator_code", "year", F.col("value").alias("national_value")
    )
    return places.join(national, keys, "full").select(
        *keys,
        F.coalesce(F.col("places"), F.lit(0)).cast("long").alias("places"),
        "place_mean",
        "national_value",
    )
