"""Jobs that read the stored star: joins, lookups, audits, counts and series views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.categories import category_of, family_filter
from civicstar.functions.text import clean_name, country_of
from civicstar.operators import audit, joins, series
from civicstar.star import FACT_COLUMNS, STAR_TABLES, read_star


def _family_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_star(spark, data_dir).dim_indicator
    return dim.where(family_filter(F.col("indicator_code"))).select("indicator_code")


def geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements with the name and country of their place."""
    star = read_star(spark, data_dir)
    return joins.geo_join(star.fact_measurements, star.dim_geo)


def prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements paired with every indicator whose code LIKE-prefixes theirs."""
    star = read_star(spark, data_dir)
    return joins.prefix_match(star.fact_measurements, star.dim_indicator)


def family_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the four scored families, selected by LIKE pattern."""
    dim = read_star(spark, data_dir).dim_indicator
    return dim.where(family_filter(F.col("indicator_code")))


def recent_facts(spark: SparkSession, data_dir: str, since: int = 2018) -> DataFrame:
    """Measurements from ``since`` onwards (inclusive)."""
    return read_star(spark, data_dir).fact_measurements.where(F.col("year") >= since)


def fact_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring category of every indicator code."""
    dim = read_star(spark, data_dir).dim_indicator
    return dim.select("indicator_code", category_of(F.col("indicator_code")).alias("category"))


def star_slice(
    spark: SparkSession, data_dir: str, codes: list[str] | None = None, year: int = 2020
) -> DataFrame:
    """Facts of listed codes (default: the scored families' codes) in one year, named."""
    star = read_star(spark, data_dir)
    if codes is None:
        codes = _family_codes(spark, data_dir)
    return joins.star_slice(star.fact_measurements, star.dim_indicator, star.dim_geo, codes, year)


def indicator_pivot(
    spark: SparkSession, data_dir: str, codes: list[str] | None = None, year: int = 2020
) -> DataFrame:
    """Mean value per (place name, indicator name) for chosen codes in one year.

    The cells of an analyst's wide table, kept long so that the set of
    indicator names never has to be known in advance.
    """
    sliced = star_slice(spark, data_dir, codes, year)
    return (
        sliced.where(
            F.col("value").isNotNull() & F.col("geo_name").isNotNull() & F.col("indicator_name").isNotNull()
        )
        .groupBy("geo_name", "indicator_name")
        .agg(F.avg("value").alias("value"))
    )


def indicator_search(
    spark: SparkSession,
    data_dir: str,
    domains: list[str] = ["URB", "SDG", "ISOC"],
    terms: list[str] = ["internet", "transport"],
) -> DataFrame:
    """Indicators of the listed domains whose name contains any term (case-sensitive)."""
    dim = read_star(spark, data_dir).dim_indicator
    hit = F.lit(False)
    for t in terms:
        hit = hit | (F.instr(F.col("indicator_name"), t) > 0)
    return dim.where(F.col("domain").isin(domains) & hit).select("indicator_code", "indicator_name", "unit")


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent yearly mean of each place and indicator."""
    return joins.latest_value(read_star(spark, data_dir).fact_measurements)


def nearest_year(
    spark: SparkSession, data_dir: str, targets: list[int] = [2020], tolerance: int = 1
) -> DataFrame:
    """Yearly mean in each target year, borrowing the closest year within the tolerance."""
    return joins.nearest_year(read_star(spark, data_dir).fact_measurements, targets, tolerance)


def fill_forward_backward(spark: SparkSession, data_dir: str, first: int = 2008, last: int = 2024) -> DataFrame:
    """Every series over [first, last] with gaps carried forward, then backward."""
    return series.fill_forward_backward(read_star(spark, data_dir).fact_measurements, first, last)


def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of every place and indicator with its change since the previous reported year."""
    return series.year_over_year(read_star(spark, data_dir).fact_measurements)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over each country's places per indicator and year, beside the country's own figure."""
    return series.country_rollup(read_star(spark, data_dir).fact_measurements)


def coverage_filter(
    spark: SparkSession, data_dir: str, required: list[str] | None = None, min_pct: int = 70
) -> DataFrame:
    """Places reporting at least ``min_pct`` percent of the required codes."""
    star = read_star(spark, data_dir)
    req = (
        _family_codes(spark, data_dir)
        if required is None
        else spark.createDataFrame([(c,) for c in required], "indicator_code STRING")
    )
    return audit.coverage_filter(star.fact_measurements, req, min_pct)


def geo_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code of every place code, and whether it agrees with the stored one."""
    geo = read_star(spark, data_dir).dim_geo
    country = country_of(F.col("geo_code"))
    return geo.select(
        "geo_code",
        country.alias("country"),
        (country.eqNullSafe(F.col("country_code")) & country.eqNullSafe(F.col("iso_code"))).alias(
            "matches_stored"
        ),
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names cleaned for lookups."""
    geo = read_star(spark, data_dir).dim_geo
    return geo.select("geo_code", "geo_name", clean_name(F.col("geo_name")).alias("clean_name"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of facts, places and indicators, with an empty-facts flag."""
    return audit.table_counts(read_star(spark, data_dir))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of measurements whose value is missing."""
    return audit.null_count(read_star(spark, data_dir).fact_measurements)


def flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of measurements per indicator and year carrying each flag, as a quality signal."""
    return audit.flag_share(read_star(spark, data_dir).fact_measurements)


def geo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact count per place name."""
    star = read_star(spark, data_dir)
    return audit.geo_volume(star.fact_measurements, star.dim_geo)


def top_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five place names with most facts."""
    return audit.top_volume(geo_volume(spark, data_dir), k)


def facts_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A quick look at ``n`` stored measurements."""
    return read_star(spark, data_dir).fact_measurements.select(*FACT_COLUMNS).limit(n)


def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement keys occurring more than once, with row and distinct-value counts."""
    return audit.repeated_fact_keys(read_star(spark, data_dir).fact_measurements)


def approx_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct places per indicator (exact below 200)."""
    return audit.approx_place_counts(read_star(spark, data_dir).fact_measurements)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated dimension keys and fact keys their dimension lacks."""
    return audit.key_violations(read_star(spark, data_dir))


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report over the stored star."""
    return audit.validation_report(read_star(spark, data_dir))


DEFAULT_STAR_SQL = """
SELECT i.domain, COUNT(*) AS facts, COUNT(DISTINCT f.geo_code) AS places
FROM fact_measurements f JOIN dim_indicator i ON f.indicator_code = i.indicator_code
GROUP BY i.domain
"""


def star_sql(spark: SparkSession, data_dir: str, statement: str = DEFAULT_STAR_SQL) -> DataFrame:
    """Open the four star tables as temporary views and run a user's SQL statement."""
    star = read_star(spark, data_dir)
    for name in STAR_TABLES:
        star.table(name).createOrReplaceTempView(name)
    return spark.sql(statement)
