"""Edge cases on small tables built by the tests."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civicstar.functions.text import DIGITS_PATTERN, parse_decimal
from civicstar.operators import audit, panel, sizing
from civicstar.operators.joins import prefix_bridge
from civicstar.plans import ingest
from civicstar.session import is_default_on_cluster, warehouse_root
from civicstar.star import read_table
from civicstar.warehouse import StarStore


def _wide(spark, beds):
    rows = [(f"place {i}", "XA", value) for i, value in enumerate(beds)]
    table = spark.createDataFrame(rows, "geo_name STRING, country_code STRING, HospitalBeds DOUBLE")
    others = [c for c in panel.CATEGORY_NAMES if c != "HospitalBeds"]
    return table.select("*", *[F.lit(None).cast("double").alias(c) for c in others])


def test_a_constant_category_scores_zero(spark):
    for beds in ([0.1] * 10, [0.1] * 10 + [None] * 3):
        filled = panel.fill_group_mean(_wide(spark, beds))
        scores = panel.scores_from_filled(filled).select("QoL_Score").distinct().collect()
        assert [r[0] for r in scores] == [0.0]


def test_prefix_pairs_follow_wildcards(spark):
    facts = ["AB_1", "ABX1", "AB_12", "C%D", "CxxD", "Z", None]
    dims = ["AB_1", "AB", "C%", "%D", "_", "Q", None]
    as_table = lambda codes: spark.createDataFrame([(c,) for c in codes], "indicator_code STRING")
    bridge = prefix_bridge(as_table(facts), as_table(dims))
    expected = as_table(facts).alias("f").crossJoin(as_table(dims).alias("d")).where(
        "f.indicator_code LIKE concat(d.indicator_code, '%')"
    )
    assert sorted(map(tuple, bridge.collect())) == sorted(map(tuple, expected.collect()))
    assert "NestedLoop" not in bridge._jdf.queryExecution().executedPlan().toString()


def test_long_arrays_are_not_small(spark):
    table = spark.range(5).select(F.array(F.repeat(F.lit("x"), 100_000)).alias("header"))
    assert not sizing.fits(table, max_bytes=1000)


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("57\n",)], "c STRING").select(
        F.col("c").rlike(DIGITS_PATTERN), parse_decimal(F.col("c"))
    )
    assert tuple(row.first()) == (False, None)


def test_a_cluster_needs_a_shared_warehouse():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert is_default_on_cluster("spark://host:7077", default)
    assert not is_default_on_cluster("local[4]", default)
    assert not is_default_on_cluster("yarn", "hdfs://host/warehouse")


def test_a_cluster_with_the_default_warehouse_keeps_tables_in_its_checkpoint_folder():
    def session(**conf):
        context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
        default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
        return SimpleNamespace(conf=default | conf, sparkContext=context)

    assert warehouse_root(session(**{"spark.checkpoint.dir": "hdfs://host/shared/"})) == "hdfs://host/shared/civicstar"
    assert warehouse_root(session(**{"spark.sql.warehouse.dir": "hdfs://host/tables"})) == "hdfs://host/tables/civicstar"
    with pytest.raises(ValueError):
        warehouse_root(session())


def test_a_load_stopped_before_its_end_adds_no_facts(spark, odd, tmp_path, monkeypatch):
    rows = read_table(spark, odd, "sdmx_rows")
    store = StarStore(spark, str(tmp_path))
    store.ensure()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest.exports, "load_counts", stop)
        with pytest.raises(RuntimeError):
            ingest.load_exports_into(store, rows)
    facts = ingest.load_exports_into(store, rows)
    assert store.read("fact_measurements").count() == facts.count() > 0


def test_places_without_required_codes_stay_when_nothing_is_asked(spark):
    facts = spark.createDataFrame([("P", "a", 1.0), ("Q", "b", 1.0)], "geo_code STRING, indicator_code STRING, value DOUBLE")
    required = spark.createDataFrame([("a",)], "indicator_code STRING")
    kept = lambda pct: {tuple(r) for r in audit.coverage_filter(facts, required, pct).collect()}
    assert kept(0) == {("P", 1, 1), ("Q", 0, 1)}
    assert kept(70) == {("P", 1, 1)}
