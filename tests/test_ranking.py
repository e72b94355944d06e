"""Positions numbered across range slices equal a plain sort's positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicstar.operators.ranking import positions


def test_positions_match_a_sort(spark):
    # groups of very different sizes, tied scores, a group of one, and NULL scores
    rows = [("a", i % 7 * 1.0, f"n{i:03d}") for i in range(120)]
    rows += [("b", 5.0, f"m{i}") for i in range(9)]
    rows += [("c", 1.0, "only")]
    rows += [("a", None, "z1"), ("b", None, "z2")]
    df = spark.createDataFrame(rows, "g STRING, score DOUBLE, name STRING")
    order = [F.col("score").desc(), F.col("name").asc()]
    for slices in (1, 3, 8, 50):
        got = {(r.g, r.name): r.position for r in positions(df, ["g"], order, slices=slices).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            members = sorted(
                (r for r in rows if r[0] == g),
                key=lambda r: (r[1] is None, -(r[1] or 0.0), r[2]),
            )
            want.update({(g, r[2]): i + 1 for i, r in enumerate(members)})
        assert got == want, slices


def test_positions_without_group(spark):
    df = spark.createDataFrame([(float(i % 5), i) for i in range(40)], "x DOUBLE, i INT")
    got = [r.i for r in positions(df, [], [F.col("x").asc(), F.col("i").asc()], slices=6).orderBy("position").collect()]
    assert got == [i for _, i in sorted((float(i % 5), i) for i in range(40))]


def test_rank_stability_on_a_hand_built_star(spark):
    from civicstar.plans.scoring import rank_stability
    from civicstar.star import DIM_GEO_SCHEMA, DIM_INDICATOR_SCHEMA, DIM_TIME_SCHEMA, FACT_SCHEMA, Star

    beds = "HLTH_RS_BDS1"
    star = Star(
        dim_geo=spark.createDataFrame(
            [("A1", "Alpha", "XA", None), ("B1", "Beta", "XA", None), ("C1", "Gamma", None, None),
             ("D1", "Delta", "XB", None)],
            DIM_GEO_SCHEMA,
        ),
        dim_time=spark.createDataFrame([(y,) for y in range(2017, 2024)], DIM_TIME_SCHEMA),
        dim_indicator=spark.createDataFrame([(beds, "beds", "health", "N/A", "HLTH")], DIM_INDICATOR_SCHEMA),
        fact_measurements=spark.createDataFrame(
            [
                ("A1", 2019, beds, 10.0, None),   # early window only
                ("B1", 2019, beds, 5.0, None),
                ("B1", 2022, beds, 8.0, None),
                ("C1", 2020, beds, 7.0, None),    # a place without a country, in both windows
                ("C1", 2023, beds, 2.0, None),
                ("D1", 2021, beds, 8.0, None),    # late window only; ties Beta and ranks after it by name
                ("D1", 2017, beds, 100.0, None),  # before both windows: ignored
            ],
            FACT_SCHEMA,
        ),
    )
    got = {
        (r.geo_name, r.country_code): (r.early_rank, r.late_rank, r.rank_change, r.early_qol, r.late_qol)
        for r in rank_stability(star).collect()
    }
    assert got.keys() == {("Alpha", "XA"), ("Beta", "XA"), ("Gamma", None), ("Delta", "XB")}
    assert got[("Alpha", "XA")] == (1, None, None, 0.5, None)
    assert got[("Beta", "XA")] == (3, 1, 2, 0.0, 0.5)
    assert got[("Gamma", None)][:3] == (2, 3, -1)
    assert abs(got[("Gamma", None)][3] - 0.2) < 1e-12 and got[("Gamma", None)][4] == 0.0
    assert got[("Delta", "XB")] == (None, 2, None, None, 0.5)


def test_rank_stability_is_empty_and_typed_without_window_facts(spark):
    from civicstar.plans.scoring import rank_stability
    from civicstar.star import DIM_GEO_SCHEMA, DIM_INDICATOR_SCHEMA, DIM_TIME_SCHEMA, FACT_SCHEMA, Star

    beds = "HLTH_RS_BDS1"
    star = Star(
        dim_geo=spark.createDataFrame([("A1", "Alpha", "XA", None)], DIM_GEO_SCHEMA),
        dim_time=spark.createDataFrame([(2010,)], DIM_TIME_SCHEMA),
        dim_indicator=spark.createDataFrame([(beds, "beds", "health", "N/A", "HLTH")], DIM_INDICATOR_SCHEMA),
        fact_measurements=spark.createDataFrame([("A1", 2010, beds, 1.0, None)], FACT_SCHEMA),
    )
    df = rank_stability(star)
    assert df.collect() == []
    assert df.columns == ["geo_name", "country_code", "early_rank", "late_rank", "rank_change", "early_qol", "late_qol"]
    assert dict(df.dtypes)["early_rank"] == "bigint" and dict(df.dtypes)["late_qol"] == "double"
