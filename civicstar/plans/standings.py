"""Keep the ranking current as exports are delivered, from stored sums instead of all facts.

A place's score depends on the sums and counts of its values per indicator and
year.  These are stored beside the facts: each load's facts are added up once, and
the log of loads tells which ones are in the sums.  Sums are kept by indicator
code, not by category, so that an indicator or place that arrives later also
counts the values that matched nothing before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import panel
from civicstar.operators.ranking import shared_ranks
from civicstar.plans.enrichment import additions
from civicstar.plans.ingest import load_exports_into
from civicstar.session import written
from civicstar.star import LOAD_ID, read_table
from civicstar.warehouse import StarStore

#: Stands in the log for the facts of the star that a store adds to.
BASE = "base"


def add_up_new_facts(store: StarStore) -> list[str]:
    """Add the facts of all loads that the stored sums lack to them; returns those loads."""
    log = store.log().select(LOAD_ID, "summed").collect()
    done = {load for r in log for load in r["summed"]}
    waiting = [r[LOAD_ID] for r in log if not r["summed"] and r[LOAD_ID] not in done]
    parts = [store.stored("fact_measurements").where(F.col(LOAD_ID).isin(waiting)).drop(LOAD_ID)] if waiting else []
    if store.base is not None and BASE not in done:
        waiting.append(BASE)
        parts.append(store.base.fact_measurements)
    if parts:
        sums = [
            panel.scored_facts(facts, None).groupBy("geo_code", "year", "indicator_code").agg(F.sum("value").alias("s"), F.count("value").alias("n"))
            for facts in parts
        ]
        with store.load(summed=waiting):
            for found in sums:
                store.append("fact_sums", found)
    return waiting


def scores_from_sums(store: StarStore, since: int = 2018) -> DataFrame:
    """Both scores of every place as the full ranking gives them, and ``qol_rank``, shared by scores equal in nine decimals."""
    sums = store.stored("fact_sums").where(F.col("year") >= since)
    wide = written(panel.pivot_categories(panel.categorised(sums, store.read("dim_indicator"), store.read("dim_geo")), panel.PLACE_KEYS))
    scores = panel.scores_from_filled(panel.fill_group_mean(wide)).withColumn("rounded", F.round("QoL_Score", 9))
    return scores.join(shared_ranks(scores, [], "rounded", "qol_rank"), "rounded").drop("rounded")


def rank_delivery(store: StarStore, sdmx_rows: DataFrame, since: int = 2018) -> DataFrame:
    """Load a delivery of exports into ``store`` and rank all places anew, with the rank each had before.

    Only the delivery's own facts are read, and once the facts that no earlier call has added up.
    ``rank_change`` is positive for a place that improved; it and ``old_rank`` are NULL for one not ranked before.
    """
    add_up_new_facts(store)
    before = written(scores_from_sums(store, since).select(*[F.col(c).alias(f"old_{c}") for c in panel.PLACE_KEYS], F.col("qol_rank").alias("old_rank")))
    load_exports_into(store, sdmx_rows)
    add_up_new_facts(store)
    after = scores_from_sums(store, since)
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in panel.PLACE_KEYS]
    return after.join(before, same, "left").select(
        *panel.PLACE_KEYS, "Smart_Score", "QoL_Score", "qol_rank", "old_rank", (F.col("old_rank") - F.col("qol_rank")).alias("rank_change")
    )


# Job over a folder of star and raw-input tables ---------------------------------


def ranking_after_delivery(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ranking once the exports in ``data_dir`` are added to its star, and how places moved.

    New rows and the sums are kept in ``target``, by default a new folder; the
    next delivery with the same one starts from there.
    """
    return rank_delivery(additions(spark, data_dir, "ranking_after_delivery", target), read_table(spark, data_dir, "sdmx_rows"))
