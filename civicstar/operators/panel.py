"""Wide category tables: pairs of facts and scored indicators, pivots, fills and scaling.

The long fact table is reduced to one row per place (or per place and year)
before anything else happens, so every later step moves a handful of rows per
place instead of facts.  Column-wide statistics (means, minima, maxima,
deviations) are one-row aggregates, computed once with partial aggregation on
every partition and used as constants in the per-row projection.  An
unpartitioned window would pull every row into one task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.functions.categories import (
    CATEGORY_COLUMNS,
    CATEGORY_NAMES,
    FAMILY_PATTERNS,
    category_of,
    family_filter,
)
from civicstar.operators.joins import prefix_bridge
from civicstar.operators.sizing import broadcast_if_small
from civicstar.star import Star

PLACE_KEYS = ["geo_name", "country_code"]


def scored_facts(facts: DataFrame, since: int | None) -> DataFrame:
    """Facts that can enter a score: complete keys, a value, and year >= since."""
    cond = (
        F.col("geo_code").isNotNull()
        & F.col("indicator_code").isNotNull()
        & F.col("value").isNotNull()
        & F.col("year").isNotNull()
    )
    if since is not None:
        cond = cond & (F.col("year") >= since)
    return facts.where(cond)


def category_sums(
    star: Star,
    since: int | None = 2018,
    match: str = "prefix",
    by_year: bool = False,
    patterns: list[str] = FAMILY_PATTERNS,
) -> DataFrame:
    """Sum and count of scored pair values per place, category (and year).

    Pairs: each fact with every family indicator whose code it matches (LIKE
    prefix, or equality with ``match="exact"``), joined to its named place.
    The LIKE matching runs once per distinct code (a small bridge table); the
    facts meet the bridge in a broadcast equi-join and are summed per place
    code and category before the place join.
    """
    year = ["year"] if by_year else []
    facts = scored_facts(star.fact_measurements, since).withColumns({"s": F.col("value"), "n": F.lit(1)})
    return categorised(facts, star.dim_indicator, star.dim_geo, year, match, patterns)


def categorised(
    sums: DataFrame,
    dim_indicator: DataFrame,
    dim_geo: DataFrame,
    year: list[str] = [],
    match: str = "prefix",
    patterns: list[str] = FAMILY_PATTERNS,
) -> DataFrame:
    """``category_sums`` from rows that hold a sum ``s`` of ``n`` values of one place code and indicator."""
    if match not in ("prefix", "exact"):
        raise ValueError("match must be 'prefix' or 'exact'")
    family = dim_indicator.select("indicator_code").where(family_filter(F.col("indicator_code"), patterns))
    if match == "prefix":
        # one cheap pass over the code column finds the codes to match
        bridge = prefix_bridge(sums.select("indicator_code").distinct(), family)
    else:
        bridge = family.distinct().select(
            "indicator_code", F.col("indicator_code").alias("matched_code")
        )
    bridge = broadcast_if_small(bridge.withColumn("category", category_of(F.col("matched_code"))))
    # map-side join to the bridge, then sums per place code: hot places shrink
    # in the partial aggregation before anything is shuffled
    per_code = (
        sums.join(bridge, "indicator_code")
        .groupBy("geo_code", "category", *year)
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    )
    geo = dim_geo.where(F.col("geo_name").isNotNull()).select("geo_code", *PLACE_KEYS)
    return per_code.join(geo, "geo_code").select(*PLACE_KEYS, *year, "category", "s", "n")


def pivot_categories(sums: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the mean of each category, NULL where it has none."""
    aggs = []
    for column, category in CATEGORY_COLUMNS:
        hit = F.col("category") == F.lit(category)
        aggs.append(
            (F.sum(F.when(hit, F.col("s"))) / F.sum(F.when(hit, F.col("n")))).alias(column)
        )
    return sums.groupBy(*keys).agg(*aggs)


def category_pivot(star: Star, since: int | None = 2018, match: str = "prefix") -> DataFrame:
    """Mean per (geo_name, country_code) and scoring category, before gap filling."""
    return pivot_categories(category_sums(star, since, match), PLACE_KEYS)


def country_year_panel(star: Star, since: int | None = 2018, match: str = "prefix") -> DataFrame:
    """Category means per (geo_name, country_code, year): the panel of the documented method."""
    return pivot_categories(
        category_sums(star, since, match, by_year=True), [*PLACE_KEYS, "year"]
    )


def window_pivot(
    star: Star, windows: dict[str, tuple[int, int]], match: str = "prefix"
) -> DataFrame:
    """Category means per (window, geo_name, country_code), one pass for all windows.

    ``windows`` maps a label to an inclusive (first, last) year range.  Yearly
    sums per place and category are labelled with the windows holding their
    year (ranges may overlap) and pivoted per window, so each window's table is
    the ranking's pivot restricted to its years.
    """
    sums = category_sums(star, None, match, by_year=True)
    labels = F.filter(
        F.array(
            *[
                F.when(F.col("year").between(lo, hi), F.lit(label))
                for label, (lo, hi) in windows.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    per_window = (
        sums.select(*PLACE_KEYS, "category", "s", "n", F.explode(labels).alias("window"))
        .groupBy("window", *PLACE_KEYS, "category")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    )
    return pivot_categories(per_window, ["window", *PLACE_KEYS])


def mean_within(c: Column) -> Column:
    """Mean of a column, kept between its minimum and maximum.

    The mean of equal numbers can round just past them, and filling gaps with it
    would make a constant column look varied.
    """
    return F.greatest(F.min(c), F.least(F.max(c), F.avg(c)))


def fill_group_mean(
    wide: DataFrame, cols: list[str] = CATEGORY_NAMES, group: list[str] = ["country_code"]
) -> DataFrame:
    """Fill each NULL cell with the mean of its column among rows of the same group.

    The group means are an aggregate (partial on the map side, so a group
    holding a third of the rows costs no more than any other) joined back on the
    group key.  There is one row per group, so adaptive execution turns the
    join into a broadcast once it sees that size; observed cells never change.
    """
    means = wide.groupBy(*group).agg(*[mean_within(F.col(c)).alias(f"_m_{c}") for c in cols])
    joined = wide.join(means, group, "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c)
            for c in wide.columns
        ]
    )


def column_stats(wide: DataFrame, cols: list[str], stats: dict[str, callable]) -> DataFrame:
    """One row holding ``stat(col)`` for every column and named statistic."""
    return wide.agg(*[fn(F.col(c)).alias(f"_{name}_{c}") for c in cols for name, fn in stats.items()])


def with_stats(wide: DataFrame, cols: list[str], stats: dict[str, callable]) -> DataFrame:
    """``wide`` with its column statistics attached to every row as constants.

    The statistics are one row of numbers, whatever the table size.  They are
    computed first (one aggregation, partial on every partition) and enter the
    per-row projection as literals, as Spark does with a scalar subquery; doing
    it once per step keeps chained steps (fill, clip, scale) from nesting each
    other's statistics inside their own.
    """
    agg = column_stats(wide, cols, stats)
    row = agg.first()
    return wide.select(
        "*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in agg.schema.fields]
    )


def _replace(wide: DataFrame, exprs: dict[str, Column]) -> list[Column]:
    return [exprs[c].alias(c) if c in exprs else F.col(c) for c in wide.columns]


def fill_global_mean(wide: DataFrame, cols: list[str] = CATEGORY_NAMES) -> DataFrame:
    """Fill remaining NULL cells with the column mean over all rows (filled cells count)."""
    joined = with_stats(wide, cols, {"avg": mean_within})
    return joined.select(
        *_replace(wide, {c: F.coalesce(F.col(c), F.col(f"_avg_{c}")) for c in cols})
    )


def scaled_minmax(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 for a constant column; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x - lo) / (hi - lo)
    )


def minmax_scale(wide: DataFrame, cols: list[str] = CATEGORY_NAMES) -> DataFrame:
    """Scale each column to [0, 1] over its own minimum and maximum."""
    joined = with_stats(wide, cols, {"min": F.min, "max": F.max})
    return joined.select(
        *_replace(
            wide,
            {c: scaled_minmax(F.col(c), F.col(f"_min_{c}"), F.col(f"_max_{c}")) for c in cols},
        )
    )


def zscore_scale(wide: DataFrame, cols: list[str] = CATEGORY_NAMES) -> DataFrame:
    """(x - mean) / population deviation per column; 0 when the deviation is 0."""
    joined = with_stats(wide, cols, {"avg": F.avg, "sd": F.stddev_pop})
    exprs = {}
    for c in cols:
        x, m, s = F.col(c), F.col(f"_avg_{c}"), F.col(f"_sd_{c}")
        exprs[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise(
            (x - m) / s
        )
    return joined.select(*_replace(wide, exprs))


def clip_outliers(wide: DataFrame, cols: list[str] = CATEGORY_NAMES, z: float = 3.0) -> DataFrame:
    """Clamp cells to mean ± z population deviations of their column; rows are kept."""
    joined = with_stats(wide, cols, {"avg": F.avg, "sd": F.stddev_pop})
    exprs = {}
    for c in cols:
        x, m, s = F.col(c), F.col(f"_avg_{c}"), F.col(f"_sd_{c}")
        lo, hi = m - F.lit(z) * s, m + F.lit(z) * s
        exprs[c] = F.when(x.isNotNull(), F.greatest(lo, F.least(hi, x)))
    return joined.select(*_replace(wide, exprs))


def invert_metrics(wide: DataFrame, cols: list[str] = ["Unemployment"], scale: str = "minmax") -> DataFrame:
    """Flip lower-is-better columns: 1 - x after min-max scaling, -x after z-scores."""
    if scale not in ("minmax", "z"):
        raise ValueError("scale must be 'minmax' or 'z'")
    flip = (lambda x: F.lit(1.0) - x) if scale == "minmax" else (lambda x: -x)
    return wide.select(*_replace(wide, {c: flip(F.col(c)) for c in cols}))


def mean_score(wide: DataFrame, cols: list[str], keys: list[str] = PLACE_KEYS) -> DataFrame:
    """Row mean of the non-NULL cells among ``cols``; NULL when all are NULL."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return wide.select(*keys, F.when(present > 0, total / present).alias("score"))


def smart_score_expr(
    internet: Column, egov: Column, unemployment: Column, gate: Column
) -> Column:
    """0.4 Internet + 0.4 E-Gov - 0.2 Unemployment, or 0 unless both lead columns exist."""
    value = F.lit(0.4) * internet + F.lit(0.4) * egov - F.lit(0.2) * F.coalesce(unemployment, F.lit(0.0))
    return F.when(gate, value).otherwise(F.lit(0.0))


def qol_score_expr(beds: Column) -> Column:
    """0.5 HospitalBeds, 0 when the category is absent."""
    return F.lit(0.5) * F.coalesce(beds, F.lit(0.0))


def smart_score(scaled: DataFrame) -> DataFrame:
    """Smart-economy score of each place from min-max scaled categories."""
    present = scaled.agg((F.count("Internet") > 0) & (F.count("E_Gov") > 0)).scalar()
    return scaled.select(
        *PLACE_KEYS,
        smart_score_expr(F.col("Internet"), F.col("E_Gov"), F.col("Unemployment"), present).alias(
            "Smart_Score"
        ),
    )


def qol_score(scaled: DataFrame) -> DataFrame:
    """Quality-of-life score of each place from the scaled hospital-beds category."""
    return scaled.select(*PLACE_KEYS, qol_score_expr(F.col("HospitalBeds")).alias("QoL_Score"))


def scores_from_filled(
    country_filled: DataFrame, group: list[str] = [], with_components: bool = False
) -> DataFrame:
    """Global fill, min-max scaling and both scores in one pass over the per-place table.

    One aggregate gives each column's mean, minimum and maximum.  The mean is kept
    between the minimum and maximum, so filling with it cannot move them.  With
    ``group`` (e.g. a year window) the statistics are taken per group: one row
    per group, joined back on it, and the group columns lead the output.
    ``with_components`` keeps each category's filled, scaled value before the scores.
    """
    cols = CATEGORY_NAMES
    stats = {"avg": mean_within, "min": F.min, "max": F.max}
    if group:
        per_group = country_filled.groupBy(*group).agg(
            *[fn(F.col(c)).alias(f"_{name}_{c}") for c in cols for name, fn in stats.items()]
        )
        joined = country_filled.join(broadcast_if_small(per_group), group)
    else:
        joined = with_stats(country_filled, cols, stats)
    scaled = {}
    for c in cols:
        x = F.coalesce(F.col(c), F.col(f"_avg_{c}"))
        scaled[c] = scaled_minmax(x, F.col(f"_min_{c}"), F.col(f"_max_{c}"))
    gate = F.col("_avg_Internet").isNotNull() & F.col("_avg_E_Gov").isNotNull()
    components = [scaled[c].alias(c) for c in cols] if with_components else []
    return joined.select(
        *group,
        *PLACE_KEYS,
        *components,
        smart_score_expr(scaled["Internet"], scaled["E_Gov"], scaled["Unemployment"], gate).alias(
            "Smart_Score"
        ),
        qol_score_expr(scaled["HospitalBeds"]).alias("QoL_Score"),
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Scores by QoL_Score descending, ties by geo_name then country_code."""
    return scores.orderBy(
        F.col("QoL_Score").desc(), F.col("geo_name").asc(), F.col("country_code").asc()
    )
