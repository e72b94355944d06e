"""Expressions and operators on small hand-built rows, odd cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicstar.functions.categories import category_of, family_filter
from civicstar.functions.text import clean_name, country_of, parse_decimal, year_of
from civicstar.operators import joins, series
from civicstar.operators.audit import approx_place_counts
from civicstar.star import FACT_SCHEMA


def _column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x STRING")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    got = _column(spark, ["1.5", "1,5", "12.3 e", "n.a.", "", None, "-2e3", ".5", "7."], parse_decimal)
    assert got == [1.5, None, None, None, None, None, -2000.0, 0.5, 7.0]


def test_year_of_periods(spark):
    got = _column(
        spark, ["2020", "2020-03", "2020-Q2", "2020.0", "2020-06-01T00:00:00", "total", "20X1", "later", "", None],
        year_of,
    )
    assert got == [2020] * 5 + [None] * 5


def test_clean_name_and_country(spark):
    names = ["  Lyon (greater city)", "Zürich ", "(none)", None, "Ba (x) (y)"]
    assert _column(spark, names, clean_name) == ["Lyon", "Zürich", "", None, "Ba"]
    assert _column(spark, ["XA0000123C", "xa", "Q", None], country_of) == ["XA", "xa", "Q", None]


def test_families_use_like_wildcards_and_categories_first_match(spark):
    codes = ["SDG_17_60_X", "SDG_17560_X", "ISOC_CIEGI_AC_T", "URB_CLMA1", "HLTH_RS_BDS1_HBEDT", "sdg_17_60", None]
    assert _column(spark, codes, family_filter) == [True, True, True, True, True, False, None]
    cats = _column(spark, ["SDG_17_60", "X_ISOC_CIEGI", "HLTH_RS_URB_CLMA", "SDG_17560", "other"], category_of)
    assert cats == ["Internet", "E-Gov", "Unemployment", "Other", "Other"]


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_prefix_match_pairs_every_prefix_code(spark):
    facts = _facts(
        spark,
        [
            ("A1", 2020, "HLTH_RS_BDS1_HBQT", 1.0, None),
            ("A1", 2020, "HLTH_RS_BDS1_HBQT_CUR", 2.0, None),
            ("A2", 2020, "SDG_17560_X", 3.0, None),
            ("A3", 2020, None, 4.0, None),
            ("A4", 2020, "NOPE", 5.0, None),
        ],
    )
    dims = spark.createDataFrame(
        [("HLTH_RS_BDS1_HBQT",), ("HLTH_RS_BDS1_HBQT_CUR",), ("SDG_17_60",)], "indicator_code STRING"
    )
    got = sorted((r.geo_code, r.indicator_code, r.matched_code) for r in joins.prefix_match(facts, dims).collect())
    assert got == [
        ("A1", "HLTH_RS_BDS1_HBQT", "HLTH_RS_BDS1_HBQT"),
        ("A1", "HLTH_RS_BDS1_HBQT_CUR", "HLTH_RS_BDS1_HBQT"),
        ("A1", "HLTH_RS_BDS1_HBQT_CUR", "HLTH_RS_BDS1_HBQT_CUR"),
        ("A2", "SDG_17560_X", "SDG_17_60"),
    ]


def test_fill_forward_backward_against_brute_force(spark):
    rows = [
        ("G", 2010, "I", 1.0, None),
        ("G", 2010, "I", 3.0, None),  # repeated key: the year's mean is 2.0
        ("G", 2013, "I", 5.0, None),
        ("G", 2014, "I", None, None),
        ("H", 2012, "I", 7.0, None),
        (None, 2012, "I", 9.0, None),
    ]
    got = {
        (r.geo_code, r.year): (r.value, r.filled)
        for r in series.fill_forward_backward(_facts(spark, rows), first=2009, last=2015).collect()
    }
    known = {"G": {2010: 2.0, 2013: 5.0}, "H": {2012: 7.0}}
    expected = {}
    for geo, means in known.items():
        for y in range(2009, 2016):
            before = [k for k in means if k <= y]
            after = [k for k in means if k >= y]
            pick = max(before) if before else min(after)
            expected[(geo, y)] = (means[pick], y not in means)
    assert got == expected


def test_nearest_year_borrows_within_tolerance(spark):
    rows = [("G", 2019, "I", 1.0, None), ("G", 2022, "I", 4.0, None), ("H", 2015, "I", 2.0, None)]
    got = sorted(
        (r.geo_code, r.asDict().get("target_year", r.asDict().get("year")), r.value)
        for r in joins.nearest_year(_facts(spark, rows), [2020, 2021], tolerance=1).collect()
    )
    assert ("G", 2020, 1.0) in got and ("G", 2021, 4.0) in got
    assert all(g != "H" for g, _, _ in got)


def test_dim_merge_returns_only_rows_with_absent_keys(spark):
    existing = spark.createDataFrame([("A", "old"), ("B", None)], "k STRING, name STRING")
    incoming = spark.createDataFrame([("A", "new"), ("B", "b"), ("C", "c"), (None, "n")], "k STRING, name STRING")
    got = [(r.k, r.name) for r in joins.dim_merge(existing, incoming, "k").collect()]
    assert got == [("C", "c")]


def test_approx_place_counts_exact_when_small(spark):
    rows = [(f"P{i % 30}", 2020, "I", float(i), None) for i in range(300)] + [("Q", 2020, "J", None, None)]
    got = {r.indicator_code: r for r in approx_place_counts(_facts(spark, rows)).collect()}
    values = {k: [v for c, v in r.asDict().items() if c not in ("indicator_code", "rows")] for k, r in got.items()}
    assert 30 in values["I"]
    assert 0 in values["J"] or None in values["J"]


def test_broadcast_only_below_both_limits(spark):
    from civicstar.operators.sizing import fits

    df = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "k INT, s STRING")
    assert fits(df, max_rows=100, max_bytes=100 * 18)
    assert not fits(df, max_rows=99)
    assert not fits(df, max_rows=100, max_bytes=100 * 18 - 1)


def test_export_roles_bound_per_header_keep_every_line(spark):
    from civicstar.sources.exports import with_roles

    # made-up export lines: two layouts, a line delivered twice and a line without a header
    a = ["freq", "na_item", "National accounts indicator", "geo", "Geopolitical entity (reporting)", "TIME_PERIOD",
         "OBS_VALUE", "OBS_FLAG"]
    b = ["indic", "Indicator name", "cities", "TIME_PERIOD", "OBS_VALUE"]
    path_a, path_b = "/x/ilc_a_page_linear_2_0.csv", "/x/urb_b_page_linear_2_0.csv"
    rows = [
        (path_a, 1, a, ["A", "B1G", "Value added", "AT", "Austria", "2020", "1.5", ""]),
        (path_a, 1, a, ["A", "B1G", "Value added", "AT", "Austria", "2020", "1.5", ""]),
        (path_a, 2, a, ["A", "B1G", "Value added", "BE", "Belgium", "2021", "2", "p"]),
        (path_b, 1, b, ["EC1", "Population", "AT001C", "2019", "7"]),
        (path_b, 2, None, ["EC1", "Population", "AT001C", "2019", "7"]),
    ]
    lines = spark.createDataFrame(rows, "file_path STRING, row_no BIGINT, header ARRAY<STRING>, cells ARRAY<STRING>")
    got = sorted(
        (r.file_path, r.row_no, r.place_pos, r.name_pos, r.time_pos, r.value_pos, r.flag_pos, tuple(r.dim_pos or []),
         tuple(r.label_pos or []), r.bindable, r.dataset_id)
        for r in with_roles(lines).collect()
    )
    assert len(got) == len(rows)
    # reserved headers never form the code; a spaced header after a dimension labels it
    assert got[0] == (path_a, 1, 4, 5, 6, 7, 8, (2,), (3,), True, "ILC_A")
    assert got[0] == got[1]
    assert got[2][2:10] == got[0][2:10]
    assert got[3] == (path_b, 1, 3, 0, 4, 5, 0, (1,), (2,), True, "URB_B")
    # a line without a header binds no role and is never a fact
    assert got[4][0:2] == (path_b, 2) and not got[4][9]


def test_export_lines_are_counted_once_without_sorting_them(spark):
    from civicstar.sources import exports

    # made up for the test: 200 export lines in one file, every third delivered twice, and two in another with the same header
    header = ["geo", "TIME_PERIOD", "OBS_VALUE", "STRUCTURE_NAME"]
    numbers = [*range(1, 201), *range(1, 201, 3)]
    rows = [("/x/a_page_linear_2_0.csv", n, header, ["AT", "2020", "" if n % 2 else "1", "Late" if n > 1 else "First"]) for n in numbers]
    rows += [("/x/b_page_linear_2_0.csv", n, header, ["AT", "2020", "1", "Other"]) for n in (64, 5_000_000_000)]
    lines = exports.parsed_lines(
        spark.createDataFrame(rows, "file_path STRING, row_no BIGINT, header ARRAY<STRING>, cells ARRAY<STRING>"), keep_header=True
    )
    found = exports.layouts(lines)
    assert [(r.header, r.files, r.lines, r.bindable) for r in found.collect()] == [(header, 2, 202, True)]
    assert {(r.file_path[3], r.lines, r.facts) for r in exports.load_counts(lines).collect()} == {("a", 200, 100), ("b", 2, 2)}
    assert {(r.file_path[3], r.dataset_name) for r in exports.file_roles(lines).collect()} == {("a", "First"), ("b", "Other")}
    # Aggregates by sorting would hold every line of a task in memory.
    plan = spark.sql("EXPLAIN SELECT * FROM {found}", found=found).first()[0]
    assert "HashAggregate" in plan and "SortAggregate" not in plan
