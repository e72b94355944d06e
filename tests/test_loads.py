"""Loads that stop, folders of files, and a ranking that follows deliveries, on small tables."""

from __future__ import annotations

import csv
import os

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from civicstar.operators.joins import prefix_bridge
from civicstar.plans import enrichment, ingest, scoring, standings
from civicstar.star import STAR_TABLES, read_star, read_table
from civicstar.warehouse import StarStore

TABLES = [*STAR_TABLES, "rejects", "load_counts"]


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def few_exports(spark, odd):
    return read_table(spark, odd, "sdmx_rows").where("row_no <= 4").cache()


def test_a_load_stopped_at_any_step_leaves_nothing_that_counts(spark, few_exports, tmp_path, monkeypatch):
    clean = StarStore(spark, str(tmp_path / "clean"))
    clean.ensure()
    ingest.load_exports_into(clean, few_exports)
    store = StarStore(spark, str(tmp_path / "stopped"))
    store.ensure()
    write = StarStore._write
    for step in (1, 4, 6):  # after a dimension, after the rejects, and after the facts, just before the load is logged
        written = []

        def stop_after(self, name, df, mode):
            write(self, name, df, mode)
            written.append(name)
            if len(written) == step:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patched:
            patched.setattr(StarStore, "_write", stop_after)
            with pytest.raises(RuntimeError):
                ingest.load_exports_into(store, few_exports)
        assert store.read("fact_measurements").count() == store.read("dim_geo").count() == 0
    ingest.load_exports_into(store, few_exports)
    for name in TABLES:
        assert _rows(store.read(name)) == _rows(clean.read(name)), name
    assert _rows(read_star(spark, store.root).fact_measurements) == _rows(clean.read("fact_measurements"))


def test_lines_delivered_twice_load_once(spark, few_exports):
    rows = few_exports.union(few_exports.where("row_no % 3 = 0")).repartition(5)
    assert _rows(ingest.ExportLoad.of(rows).facts()) == _rows(ingest.exports.export_facts(ingest.exports.observations(few_exports)))


def test_ranking_after_deliveries_equals_a_full_run(spark, odd, few_exports, tmp_path):
    target = str(tmp_path / "star")
    store = enrichment.additions(spark, odd, "", target)
    for turn in range(2):
        old = {r[:2]: r[2] for r in map(tuple, standings.scores_from_sums(store).select("geo_name", "country_code", "qol_rank").collect())} if turn else None
        found = standings.rank_delivery(store, few_exports.where(F.col("row_no") % 2 == turn)).cache()
        expected = scoring.rank_places(store.read_star())
        columns = ["geo_name", "country_code", "Smart_Score", "QoL_Score"]
        assert_same_rows(found.select(columns), expected.select(columns).toPandas())
        rows = found.collect()
        scores = [round(r["QoL_Score"], 9) for r in rows]
        assert all(r["qol_rank"] == 1 + sum(s > round(r["QoL_Score"], 9) for s in scores) for r in rows)
        if turn:
            assert all(r["old_rank"] == old.get((r["geo_name"], r["country_code"])) for r in rows)
    # The facts of the star and of each delivery were added up once.
    assert sorted(len(r["summed"]) for r in store.log().collect()) == [0, 0, 1, 1, 1]


def test_prefix_pairs_equal_like(spark):
    facts = ["ab_c", "abxc", "abxcd", "ab", "a_b_c1", "a1b2c3", "x\\y", "x%y", "é_ü1", "", "a\nb", "ab\nc", None]
    dims = ["ab_c", "ab", "a_b_c", "_", "%c", "a%c_", "x\\", "x%", "é_ü", "", "__\n", "ab_c", None, "zz"]
    table = lambda codes: spark.createDataFrame([(c,) for c in codes], "indicator_code STRING")
    found = _rows(prefix_bridge(table(facts), table(dims)))
    pairs = table(facts).dropna().crossJoin(table(set(dims)).dropna().withColumnRenamed("indicator_code", "matched_code"))
    like = F.like("indicator_code", F.concat(F.replace("matched_code", F.lit("\\"), F.lit("\\\\")), F.lit("%")))
    assert found == _rows(pairs.where(like))


def test_codes_of_one_domain_match_without_trying_all_pairs(spark):
    codes = spark.range(100_000).select(F.format_string("URB_X%06d_A", "id").alias("indicator_code"))
    assert prefix_bridge(codes, codes).count() == 100_000


def test_exported_ranking_is_read_back_whole(spark, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    names = ['Old "Town"', "Bay, North", " spaced ", *[f"place {i:03d}" for i in range(40)]]
    ranked = spark.createDataFrame([(n, float(-i)) for i, n in enumerate(names)], "geo_name STRING, QoL_Score DOUBLE").repartitionByRange(4, F.desc("QoL_Score"))
    for single in (False, True):
        path = str(tmp_path / f"scores{single}")
        enrichment.export_scores(ranked.sortWithinPartitions(F.desc("QoL_Score")), path, single)
        back = spark.read.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        assert {r["geo_name"] for r in back.collect()} == set(names)
        parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
        assert (len(parts) == 1) == single
        assert [row[0] for p in parts for row in list(csv.reader(open(os.path.join(path, p))))[1:]] == names
    spark.conf.set(coalesce, "true")


def test_a_reading_keeps_its_own_written_number(spark):
    # Invented service responses.
    bodies = ['{"x": {"aqi": 42.0}, "status": "ok", "data": {"city": {"aqi": 42.00, "n": "a \\" 1 b"}, "aqi": 42}}', '{"status": "ok", "data": {"aqi": 4.20e1, "o": [-1, 2.50]}}']
    rows = [(i, "aqi", "Here", None, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "response_id BIGINT, service STRING, query_name STRING, fetched_at TIMESTAMP, body STRING")
    assert [r.aqi_text for r in enrichment.responses.aqi_readings(table).orderBy("response_id").collect()] == ["42", "4.20e1"]
