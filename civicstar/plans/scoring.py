"""The ranking: star schema in, smart-economy and quality-of-life scores out.

Plan: facts are summed per (place code, indicator code) since the start year;
the family indicators they match (LIKE prefix, or equality) become categories;
sums meet named places and are pivoted into one row per (name, country); gaps
take the country mean, then the overall mean; columns are min-max scaled and
weighted into two scores, sorted by quality of life.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import panel
from civicstar.operators.ranking import positions, shared_ranks
from civicstar.session import written
from civicstar.star import Star, read_star

SCORE_COLUMNS = ["geo_name", "Smart_Score", "QoL_Score"]


def rank_places(star: Star, since: int = 2018, match: str = "prefix") -> DataFrame:
    """Ranked scores with ``geo_name, country_code, Smart_Score, QoL_Score``.

    With no scored pair left the result is an empty, typed DataFrame.
    """
    # The pivot (one row per place) feeds the country fill, the overall means
    # and the scaling; kept once, it saves a fact scan per use.
    wide = written(panel.category_pivot(star, since, match))
    filled = panel.fill_group_mean(wide)
    return panel.rank_scores(panel.scores_from_filled(filled))


def window_ranks(
    star: Star, windows: dict[str, tuple[int, int]], match: str = "prefix"
) -> DataFrame:
    """Per window and place: both scores and the place's position in that window's ranking.

    Each window is scored exactly as the full ranking is (country fill, overall
    fill and scaling within the window); positions follow the ranking's order.
    """
    wide = written(panel.window_pivot(star, windows, match))
    filled = panel.fill_group_mean(wide, group=["window", "country_code"])
    scores = panel.scores_from_filled(filled, group=["window"])
    return positions(
        scores,
        ["window"],
        [F.col("QoL_Score").desc(), F.col("geo_name").asc(), F.col("country_code").asc()],
        name="rank",
    )


def rank_stability(
    star: Star,
    early: tuple[int, int] = (2018, 2020),
    late: tuple[int, int] = (2021, 2024),
    match: str = "prefix",
) -> DataFrame:
    """Each place's rank and quality-of-life score in an early and a late year window.

    ``rank_change`` is early rank minus late rank, so a place that climbed has a
    positive change.  A place scored in only one window keeps its row, with
    NULLs for the other.
    """
    ranks = window_ranks(star, {"early": early, "late": late}, match)

    def pick(column: str, label: str) -> Column:
        return F.max(F.when(F.col("window") == label, F.col(column)))

    # one row per place from both windows' rows: a grouping, so a place
    # without a country still meets itself, and only one shuffle
    return (
        ranks.groupBy(*panel.PLACE_KEYS)
        .agg(
            pick("rank", "early").alias("early_rank"),
            pick("rank", "late").alias("late_rank"),
            pick("QoL_Score", "early").alias("early_qol"),
            pick("QoL_Score", "late").alias("late_qol"),
        )
        .select(
            *panel.PLACE_KEYS,
            "early_rank",
            "late_rank",
            (F.col("early_rank") - F.col("late_rank")).alias("rank_change"),
            "early_qol",
            "late_qol",
        )
    )


def ranks_per_window(star: Star, windows: list[tuple[int, int]], match: str = "prefix") -> DataFrame:
    """Each place's quality-of-life score and rank in every year window, and the change since the window before.

    Scores that agree in nine decimals share a rank.  A place that a window does
    not score keeps its row there, with NULLs.
    """
    wide = written(panel.window_pivot(star, {str(i): w for i, w in enumerate(windows)}, match))
    filled = panel.fill_group_mean(wide, group=["window", "country_code"])
    scores = panel.scores_from_filled(filled, group=["window"]).withColumn("rounded", F.round("QoL_Score", 9))
    ranks = shared_ranks(scores, ["window"], "rounded", "qol_rank")
    found = F.struct(F.col("window").cast("int").alias("at"), F.struct("QoL_Score", "qol_rank").alias("score"))
    per_place = (
        scores.join(ranks, ["window", "rounded"])
        .groupBy(*panel.PLACE_KEYS)
        .agg(F.map_from_entries(F.collect_list(found)).alias("scores"))
    )
    years = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a, b in windows])
    here, before = F.try_element_at("scores", F.col("at")), F.try_element_at("scores", F.col("at") - 1)
    return per_place.select(*panel.PLACE_KEYS, "scores", F.posexplode(years).alias("at", "years")).select(
        *panel.PLACE_KEYS,
        "years.*",
        here["QoL_Score"].alias("QoL_Score"),
        here["qol_rank"].alias("qol_rank"),
        (before["qol_rank"] - here["qol_rank"]).alias("rank_change"),
    )


def score_table(star: Star, since: int = 2018, match: str = "prefix") -> DataFrame:
    """The exported ranking: ``geo_name, Smart_Score, QoL_Score`` in rank order."""
    return rank_places(star, since, match).select(*SCORE_COLUMNS)


# Jobs over a folder of star tables -------------------------------------------------


def _stored_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category table, one row per place, written once so that each later step reads it instead of the facts."""
    return written(panel.category_pivot(read_star(spark, data_dir)))


def score_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by smart-economy and quality-of-life scores (prefix code matching)."""
    return score_table(read_star(spark, data_dir))


def score_places_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with indicator codes matched by equality instead of by prefix."""
    return score_table(read_star(spark, data_dir), match="exact")


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each place's quality-of-life rank moved from 2018-2020 to 2021-2024."""
    return rank_stability(read_star(spark, data_dir))


def score_stability_windows(
    spark: SparkSession, data_dir: str, windows: list[tuple[int, int]] = [(y, y + 2) for y in range(2018, 2023)]
) -> DataFrame:
    """How each place's quality-of-life rank moves over year windows, by default three years rolling."""
    return ranks_per_window(read_star(spark, data_dir), windows)


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's filled, scaled category values beside both scores: what drives its rank."""
    wide = _stored_pivot(spark, data_dir)
    return panel.scores_from_filled(panel.fill_group_mean(wide), with_components=True)


def top_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best places by quality of life."""
    return score_table(read_star(spark, data_dir)).limit(k)


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per place and scoring category before gap filling."""
    return panel.category_pivot(read_star(spark, data_dir))


def fill_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category table with gaps filled by the mean of the same country's places."""
    return panel.fill_group_mean(_stored_pivot(spark, data_dir))


def fill_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-filled table with remaining gaps filled by the overall column mean."""
    return panel.fill_global_mean(
        panel.fill_group_mean(_stored_pivot(spark, data_dir))
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled category table scaled to [0, 1] per column."""
    return panel.minmax_scale(fill_global_mean(spark, data_dir))


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category table standardised per column (population deviation), gaps kept."""
    return panel.zscore_scale(_stored_pivot(spark, data_dir))


def clip_outliers(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Category table with cells clamped to mean ± z deviations of their column."""
    return panel.clip_outliers(_stored_pivot(spark, data_dir), z=z)


def invert_metrics(
    spark: SparkSession, data_dir: str, cols: list[str] = ["Unemployment"], scale: str = "minmax"
) -> DataFrame:
    """Scaled table with lower-is-better columns flipped."""
    scaled = minmax_scale(spark, data_dir) if scale == "minmax" else zscore_scale(spark, data_dir)
    return panel.invert_metrics(scaled, cols, scale)


def mean_score(
    spark: SparkSession, data_dir: str, cols: list[str] = ["Internet", "E_Gov", "Unemployment"]
) -> DataFrame:
    """Row mean of z-scored (and inverted) categories, skipping missing ones."""
    return panel.mean_score(invert_metrics(spark, data_dir, scale="z"), cols)


def smart_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smart-economy score of every place."""
    return panel.smart_score(minmax_scale(spark, data_dir))


def qol_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-of-life score of every place."""
    return panel.qol_score(minmax_scale(spark, data_dir))


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category means per place and year since 2018."""
    return panel.country_year_panel(read_star(spark, data_dir))


def fill_country_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel gaps filled with the mean of the same country in the same year."""
    return panel.fill_group_mean(
        written(panel.country_year_panel(read_star(spark, data_dir))), group=["country_code", "year"]
    )
