"""Jobs without reference SQL, checked by round trips, brute force and invariants on the odd tables."""

from __future__ import annotations


import duckdb
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from civicstar.plans import enrichment, ingest, scoring, star_queries
from civicstar.plans.ingest_sql import LOAD_SDMX_FILES_SQL
from civicstar.star import read_table
from civicstar.streaming import ingest as streaming


def _bag(df, cols):
    """Rows as a sorted list, NULLs ordered before values."""
    key = lambda row: tuple((v is not None, v if v is not None else 0) for v in row)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def test_union_sources_is_exports_then_sheets(spark, odd):
    union = ingest.union_sources(spark, odd)
    exports = ingest.load_sdmx_files(spark, odd)
    sheets = ingest.load_workbooks(spark, odd)
    assert union.where("source_rank = 0").count() == exports.count()
    assert union.where("source_rank = 1").count() == sheets.count()
    cols = ["geo_code", "year", "indicator_code", "value"]
    assert _bag(union.where("source_rank = 0"), cols) == _bag(exports, cols)


def test_load_star_round_trip(spark, odd):
    facts = ingest.load_star(spark, odd)
    union = ingest.union_sources(spark, odd)
    cols = ["geo_code", "year", "indicator_code", "value", "flag"]
    assert _bag(facts, cols) == _bag(union, cols)


def test_star_refresh_counts_match_the_load(spark, odd):
    counts = {r.table_name: r.rows for r in ingest.star_refresh(spark, odd).collect()}
    assert counts["fact_measurements"] == ingest.load_star(spark, odd).count()
    assert counts["dim_geo"] == ingest.build_dim_geo(spark, odd).count()
    indicators = ingest.build_dim_indicator(spark, odd).unionByName(ingest.sheet_indicators(spark, odd))
    assert counts["dim_indicator"] == indicators.select("indicator_code").distinct().count()
    assert counts["dim_time"] == ingest.build_dim_time(spark, odd).count()


def test_loaded_dimensions_have_unique_keys_covering_the_facts(spark, odd):
    star, _ = ingest.star_from_sources(read_table(spark, odd, "sdmx_rows"), read_table(spark, odd, "sheet_rows"))
    facts = star.fact_measurements
    for dim, key in [(star.dim_geo, "geo_code"), (star.dim_indicator, "indicator_code"), (star.dim_time, "year")]:
        assert dim.count() == dim.select(key).distinct().count()
        assert facts.join(dim, key, "left_anti").where(F.col(key).isNotNull()).count() == 0


def test_stream_load_equals_batch_load(spark, odd):
    cols = ["geo_code", "year", "indicator_code", "value", "flag"]
    assert _bag(streaming.sdmx_stream_load(spark, odd), cols) == _bag(ingest.load_sdmx_files(spark, odd), cols)


def test_incremental_load_appends_every_export_fact(spark, odd):
    after = enrichment.star_incremental_load(spark, odd)
    stored = read_table(spark, odd, "fact_measurements")
    assert after.count() == stored.count() + ingest.load_sdmx_files(spark, odd).count()


def test_dim_merge_keeps_stored_rows_and_adds_new_keys(spark, odd):
    merged = enrichment.dim_merge(spark, odd)
    stored = read_table(spark, odd, "dim_geo")
    incoming = ingest.build_dim_geo(spark, odd)
    cols = ["geo_code", "geo_name", "country_code", "iso_code"]
    kept = merged.join(stored.select("geo_code"), "geo_code", "left_semi")
    assert _bag(kept, cols) == _bag(stored, cols)
    new = incoming.join(stored, "geo_code", "left_anti")
    assert merged.count() == stored.count() + new.count()


def test_approx_place_counts_close_to_exact(spark, odd):
    got = {r.indicator_code: r for r in star_queries.approx_place_counts(spark, odd).collect()}
    exact = duck(
        "SELECT indicator_code, count(DISTINCT geo_code) FILTER (WHERE value IS NOT NULL) AS n "
        "FROM fact_measurements GROUP BY indicator_code",
        odd,
    )
    assert set(got) == set(exact.indicator_code)
    value_col = [c for c in got[exact.indicator_code[0]].asDict() if c not in ("indicator_code", "rows")][0]
    for code, n in zip(exact.indicator_code, exact.n):
        est = got[code][value_col]
        assert abs(est - n) <= max(2, 0.05 * n), (code, est, n)


def test_facts_preview_rows_are_stored_facts(spark, odd):
    preview = star_queries.facts_preview(spark, odd)
    rows = preview.collect()
    assert len(rows) == 10
    assert preview.exceptAll(read_table(spark, odd, "fact_measurements").select(*preview.columns)).count() == 0


def test_workbook_catalog_holds_at_most_five_rows_per_sheet(spark, odd):
    catalog = ingest.workbook_catalog(spark, odd).toPandas()
    assert len(catalog) > 0
    first_rows = [c for c in catalog.columns if "row" in c.lower()]
    for col in first_rows:
        for v in catalog[col]:
            if hasattr(v, "__len__") and not isinstance(v, str):
                assert len(v) <= 5


def test_scores_export_writes_the_ranking(spark, odd, tmp_path):
    scores = scoring.score_places(spark, odd)
    back = enrichment.export_scores(scores, str(tmp_path / "scores"))
    assert_same_rows(back, scores.toPandas(), ordered=True)


def test_a_loaded_star_can_be_scored_and_refreshed(spark, odd, tmp_path):
    target = str(tmp_path / "star")
    facts = ingest.load_star(spark, odd, target).count()
    assert read_table(spark, target, "fact_measurements").count() == facts
    assert scoring.score_places(spark, target).count() > 0
    ingest.star_refresh(spark, odd, target).collect()
    assert read_table(spark, target, "fact_measurements").count() == facts


def test_incremental_load_writes_only_new_rows_and_appends_again(spark, odd, tmp_path):
    target = str(tmp_path / "added")
    stored = read_table(spark, odd, "fact_measurements").count()
    new = ingest.load_sdmx_files(spark, odd).count()
    assert enrichment.star_incremental_load(spark, odd, target).count() == stored + new
    assert read_table(spark, target, "fact_measurements").count() == new
    assert enrichment.star_incremental_load(spark, odd, target).count() == stored + 2 * new


def test_stream_reads_a_folder_of_parts_and_goes_on_where_it_stopped(spark, odd, tmp_path):
    folder, target = tmp_path / "data", str(tmp_path / "facts")
    lines = read_table(spark, odd, "sdmx_rows")
    lines.repartition(3).write.parquet(str(folder / "sdmx_rows.parquet"))
    expected = ingest.load_sdmx_files(spark, odd).count()
    assert streaming.sdmx_stream_load(spark, str(folder), target).count() == expected
    lines.limit(50).write.mode("append").parquet(str(folder / "sdmx_rows.parquet"))
    assert streaming.sdmx_stream_load(spark, str(folder), target).count() == expected


def test_amenities_are_returned_as_appended(spark, odd, tmp_path):
    target = str(tmp_path / "added")
    facts = enrichment.enrich_amenities(spark, odd, target=target)
    assert facts.count() == read_table(spark, target, "fact_measurements").count() > 0


def test_full_run_reports_every_table(spark, odd):
    report = enrichment.full_run(spark, odd).toPandas()
    assert len(report) > 0
    assert "scoring_failed" not in set(report.iloc[:, 0])


def test_star_ensure_leaves_existing_tables(spark, odd):
    before = read_table(spark, odd, "fact_measurements").count()
    enrichment.star_ensure(spark, odd).collect()
    assert read_table(spark, odd, "fact_measurements").count() == before


def test_load_rejects_carry_a_reason(spark, odd):
    rejects = ingest.load_rejects(spark, odd)
    assert rejects.count() > 0
    assert rejects.where(F.col("reason").isNull()).count() == 0
    lines = duckdb.sql(f"SELECT count(*) FROM read_parquet('{odd}/sdmx_rows.parquet')").fetchall()[0][0]
    assert len(duck(LOAD_SDMX_FILES_SQL, odd)) <= lines
