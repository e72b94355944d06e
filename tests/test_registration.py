"""The stored star under table names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicstar.operators.joins import latest_value
from civicstar.plans import registration
from civicstar.star import STAR_SCHEMAS, STAR_TABLES, Star, empty, read_star, read_table


def files(folder) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_every_session_finds_the_rows_by_name(spark, odd, tmp_path):
    target = str(tmp_path / "star")
    for _ in range(2):
        found = dict(map(tuple, registration.register_star(spark, odd, "by_name", target).collect()))
        assert found == {name: read_table(spark, odd, name).count() for name in STAR_TABLES}
    stored = registration.registered_star(spark.newSession(), "by_name")
    for name in STAR_TABLES:
        given = read_table(spark, odd, name)
        assert [(f.name, f.dataType) for f in stored.table(name).schema] == [(f.name, f.dataType) for f in given.schema]
        assert sorted(map(repr, stored.table(name).collect())) == sorted(map(repr, given.collect()))


def test_names_come_back_without_writing_data_again(spark, odd, tmp_path):
    root = str(tmp_path / "star")
    registration.register_star(spark, odd, "lasting", root)
    rows = spark.table("lasting.fact_measurements").count()
    before = files(root)
    for name in STAR_TABLES:
        spark.sql(f"DROP TABLE lasting.{name}")
    registration.register_stored(spark, "lasting", root)
    assert spark.table("lasting.fact_measurements").count() == rows and files(root) == before


def test_new_content_replaces_the_old_and_may_be_empty(spark, odd, tmp_path):
    root = str(tmp_path / "star")
    registration.register_star(spark, odd, "reloaded", root)
    registration.store_star(Star(**{name: empty(spark, STAR_SCHEMAS[name]) for name in STAR_TABLES}), "reloaded", root)
    assert spark.table("reloaded.dim_geo").count() > 0
    registration.register_stored(spark, "reloaded", root)
    assert [spark.table(f"reloaded.{name}").count() for name in STAR_TABLES] == [0] * 4


def test_a_table_with_data_of_its_own_is_left_alone(spark, odd, tmp_path):
    registration.create_schema(spark, "taken", str(tmp_path / "star"))
    spark.range(3).write.saveAsTable("taken.dim_geo")
    with pytest.raises(ValueError, match="dim_geo"):
        registration.register_star(spark, odd, "taken", str(tmp_path / "star"))
    assert spark.table("taken.dim_geo").count() == 3


def test_series_are_joined_and_summed_without_a_shuffle(spark, sf001, tmp_path):
    registration.register_star(spark, sf001, "bucketed", str(tmp_path / "star"))
    facts = registration.registered_star(spark, "bucketed").fact_measurements
    latest = latest_value(facts)
    assert "hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()
    assert latest.count() == latest_value(read_star(spark, sf001).fact_measurements).count()
    series = facts.select("geo_code", "indicator_code").distinct().withColumn("chosen", F.lit(True))
    joined = facts.join(series.hint("merge"), ["geo_code", "indicator_code"])
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
