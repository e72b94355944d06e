"""Stored web responses into the star: air quality and map counts, plus warehouse upkeep.

Jobs that add to a star write only their new rows, into a folder of their own,
and read the given star and those rows together.  With the same ``target``, a
later run adds to what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import audit
from civicstar.plans import ingest, scoring
from civicstar.session import new_run_folder, written
from civicstar.sources import responses
from civicstar.star import DIM_INDICATOR_SCHEMA, read_star, read_table
from civicstar.warehouse import StarStore


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def additions(spark: SparkSession, data_dir: str, job: str, target: str | None = None) -> StarStore:
    """The star in ``data_dir`` with room for new rows in ``target``, by default a new run folder."""
    return StarStore(spark, target or new_run_folder(spark, job), base=read_star(spark, data_dir))


def aqi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality readings of ok responses, index kept as received."""
    return responses.aqi_readings(_responses(spark, data_dir))


def aqi_yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average air quality of each place and year, from all stored readings day by day."""
    return responses.aqi_yearly_average(read_table(spark, data_dir, "dim_geo"), _responses(spark, data_dir))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored response per (service, query_name)."""
    return responses.latest_per_key(_responses(spark, data_dir), ["service", "query_name"]).select(
        "service", "query_name", "response_id", "fetched_at", "body"
    )


def aqi_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored place matched by cleaned name to its latest air-quality response."""
    return responses.aqi_lookup(read_star(spark, data_dir).dim_geo, _responses(spark, data_dir))


def aqi_facts(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Air-quality facts for one reporting year."""
    return responses.aqi_facts(aqi_lookup(spark, data_dir), year)


def add_air_quality(store: StarStore, api_responses: DataFrame, year: int = 2025) -> DataFrame:
    """Append air-quality facts to a stored star and register their indicator and year.

    Dimensions first (insert-if-absent), then the facts; a rerun appends the
    facts again and adds no dimension row.  Returns the facts appended.
    """
    spark = store.spark
    facts = written(responses.aqi_facts(responses.aqi_lookup(store.read("dim_geo"), api_responses), year))
    with store.load():
        store.merge_dimension("dim_indicator", spark.createDataFrame([responses.AQI_INDICATOR], DIM_INDICATOR_SCHEMA))
        store.merge_dimension("dim_time", spark.createDataFrame([(int(year),)], "year INT"))
        store.append_facts(facts)
    return facts


def enrich_air_quality(
    spark: SparkSession, data_dir: str, year: int = 2025, target: str | None = None
) -> DataFrame:
    """Air-quality facts appended beside the stored star; returns those facts."""
    store = additions(spark, data_dir, "enrich_air_quality", target)
    return add_air_quality(store, _responses(spark, data_dir), year)


def amenity_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park count of each stored map response."""
    return responses.amenity_response_counts(_responses(spark, data_dir))


def amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped amenities per area and category."""
    return responses.amenity_counts(read_table(spark, data_dir, "map_elements"))


def add_amenities(store: StarStore, map_elements: DataFrame, year: int = 2025) -> DataFrame:
    """Append park and coworking counts of stored places; register both indicators."""
    spark = store.spark
    counts = responses.amenity_counts(map_elements)
    facts = written(responses.amenity_facts(store.read("dim_geo"), counts, year))
    with store.load():
        store.merge_dimension("dim_indicator", spark.createDataFrame(responses.AMENITY_INDICATORS, DIM_INDICATOR_SCHEMA))
        store.merge_dimension("dim_time", spark.createDataFrame([(int(year),)], "year INT"))
        store.append_facts(facts)
    return facts


def enrich_amenities(
    spark: SparkSession, data_dir: str, year: int = 2025, target: str | None = None
) -> DataFrame:
    """Park and coworking facts appended beside the stored star; returns those facts."""
    store = additions(spark, data_dir, "enrich_amenities", target)
    return add_amenities(store, read_table(spark, data_dir, "map_elements"), year)


def dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored places plus incoming places whose code is absent; only the latter are written."""
    incoming = ingest.build_dim_geo(spark, data_dir)
    store = additions(spark, data_dir, "dim_merge")
    store.merge_dimension("dim_geo", incoming)
    return store.read("dim_geo")


def star_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing star table of ``data_dir``; existing tables stay untouched."""
    return StarStore(spark, data_dir).ensure()


def star_incremental_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Exports appended beside the stored star, which is not rewritten; returns all facts afterwards."""
    store = additions(spark, data_dir, "star_incremental_load", target)
    ingest.load_exports_into(store, read_table(spark, data_dir, "sdmx_rows"))
    return store.read("fact_measurements")


def export_scores(scores: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a sorted ranking as CSV and return the rows as written, in the same order.

    The part files follow the ranking in name order, and each begins with the
    header, as Spark's own reader expects.  ``single_file`` passes all rows
    through one task to write one part.  Quotes inside a field are doubled.
    """
    at = "_at"
    kept = written(scores.withColumn(at, F.monotonically_increasing_id()))
    ordered = kept.orderBy(at).drop(at)
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    parts = kept.coalesce(1).sortWithinPartitions(at).drop(at) if single_file else ordered
    parts.write.mode("overwrite").options(**options).csv(path)
    return ordered


def scores_export(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """The full ranking written as CSV under a new run folder; returns the rows."""
    path = new_run_folder(spark, "scores_export") + "/qol_scores"
    return export_scores(scoring.score_places(spark, data_dir), path, single_file)


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    store: StarStore,
    enrich: bool = False,
    year: int = 2025,
) -> DataFrame:
    """Load, optionally enrich, score and export, then always validate.

    A failure while enriching or scoring is reported as a row of the
    validation report instead of stopping the run.
    """
    ingest.load_star_into(
        store, read_table(spark, data_dir, "sdmx_rows"), read_table(spark, data_dir, "sheet_rows")
    )
    problems = []
    if enrich:
        try:
            add_air_quality(store, _responses(spark, data_dir), year)
        except Exception as exc:
            problems.append(("enrichment_failed", str(exc)))
    try:
        export_scores(scoring.score_table(store.read_star()), store.root + "/qol_scores")
    except Exception as exc:
        problems.append(("scoring_failed", str(exc)))
    report = audit.validation_report(store.read_star())
    if problems:
        report = report.unionByName(
            spark.createDataFrame([(c, s, 1) for c, s in problems], "check STRING, subject STRING, n BIGINT")
        )
    return report


def full_run(spark: SparkSession, data_dir: str, enrich: bool = False) -> DataFrame:
    """End-to-end run into a new star; returns the validation report."""
    store = StarStore(spark, new_run_folder(spark, "full_run"))
    return run_pipeline(spark, data_dir, store, enrich=enrich)


__all__ = [
    "aqi_readings", "latest_responses", "aqi_lookup", "aqi_facts", "enrich_air_quality",
    "amenity_response_counts", "amenity_counts", "enrich_amenities", "dim_merge", "star_ensure",
    "star_incremental_load", "scores_export", "full_run",
]
