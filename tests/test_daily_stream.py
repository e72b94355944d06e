"""Daily air quality from responses that arrive in several batches."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from civicstar.star import read_star
from civicstar.streaming import ingest


def land(spark, folder, rows):
    """Invented service responses: name, time and index."""
    body = F.concat(F.lit('{"status": "ok", "data": {"aqi": '), F.col("aqi"), F.lit("}}"))
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "response_id BIGINT, query_name STRING, at STRING, aqi STRING")
    table.select("response_id", F.lit("aqi").alias("service"), "query_name", F.to_timestamp("at").alias("fetched_at"), body.alias("body")).coalesce(1).write.mode(
        "append"
    ).parquet(f"{folder}/api_responses.parquet")


def test_late_readings_count_and_are_listed(spark, tmp_path):
    data, target = str(tmp_path / "data"), str(tmp_path / "run")
    spark.createDataFrame([("XA", "Arland (x)", "XA", "")], "geo_code STRING, geo_name STRING, country_code STRING, iso_code STRING").write.parquet(f"{data}/dim_geo.parquet")
    for name, column in (("dim_time", "year INT"), ("dim_indicator", "indicator_code STRING, indicator_name STRING, dataset_name STRING, unit STRING, domain STRING"),
                         ("fact_measurements", "geo_code STRING, year INT, indicator_code STRING, value DOUBLE, flag STRING")):
        spark.createDataFrame([], column).write.parquet(f"{data}/{name}.parquet")
    land(spark, data, [("Arland", "2024-01-01 23:59:59", "10"), ("Arland", "2024-01-04 00:00:00", "30"), ("Arland", "2024-01-03 01:00:00", '"-"')])
    ingest.aqi_daily_stream(spark, data, target)
    # The first day ended exactly two days before the newest response, so it is still open.
    land(spark, data, [("Arland", "2024-01-01 08:00:00", "20"), ("Arland", "2024-01-05 00:00:01", "50")])
    ingest.aqi_daily_stream(spark, data, target)
    assert spark.read.parquet(f"{target}/late").count() == 0
    land(spark, data, [("Arland", "2024-01-01 09:00:00", "60"), ("Arland", "2024-01-04 09:00:00", "40")])
    for _ in range(2):
        found = sorted(map(tuple, ingest.aqi_daily_stream(spark, data, target).collect()))
        assert found == [("XA", date(2024, 1, 1), 30.0, 3), ("XA", date(2024, 1, 4), 35.0, 2), ("XA", date(2024, 1, 5), 50.0, 1)]
        assert [tuple(r) for r in spark.read.parquet(f"{target}/late").select("query_name", "day", "aqi_text").collect()] == [("Arland", date(2024, 1, 1), "60")]
