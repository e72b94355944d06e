"""Jobs on new deliveries, on small tables built here."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import pytest

from civicstar.plans import scoring
from civicstar.sources import exports
from civicstar.sources.csv_files import read_csv_lines
from civicstar.star import read_table


def test_csv_lines_keep_their_own_header_and_cells(spark):
    raw = ['﻿a,"b, c",d\r', "", " \t", '1,"say ""hi"", you",', ",", 'x"y,2\r', "1,,NA,01", "1,,NA,01"]
    lines = spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate(raw)], "file_path STRING, line_no BIGINT, line STRING")
    found = sorted(map(tuple, read_csv_lines(lines).select("row_no", "header", "cells").collect()))
    header = ["a", "b, c", "d"]
    cells = [["1", 'say "hi", you', ""], ["", ""], ['x"y', "2"], ["1", "", "NA", "01"], ["1", "", "NA", "01"]]
    assert found == [(i + 1, header, c) for i, c in enumerate(cells)]


def test_csv_reader_agrees_with_a_standard_one(spark, odd):
    table = read_table(spark, odd, "csv_lines")
    files = defaultdict(list)
    for path, number, line in table.select("file_path", "line_no", "line").collect():
        files[path].append((number, (line or "").removeprefix("﻿").removesuffix("\r")))
    expected = []
    for path, lines in files.items():
        header, *rows = [next(csv.reader([line])) for _, line in sorted(lines) if line.strip()]
        expected += [(path, i + 1, header, cells) for i, cells in enumerate(rows)]
    assert sorted(map(tuple, read_csv_lines(table).collect())) == sorted(expected)


def test_windows_agree_with_the_ranking_of_their_years(spark, odd):
    found = scoring.score_stability_windows(spark, odd, [(2018, 2020), (2021, 2024)])
    pairs = defaultdict(dict)
    for r in found.collect():
        pairs[r["geo_name"], r["country_code"]][r["first_year"]] = (r["QoL_Score"], r["qol_rank"], r["rank_change"])
    for r in scoring.score_stability(spark, odd).collect():
        early, late = (pairs[r["geo_name"], r["country_code"]][y] for y in (2018, 2021))
        assert (early[0], late[0]) == (pytest.approx(r["early_qol"]), pytest.approx(r["late_qol"]))
        assert early[2] is None and late[2] == (None if None in (early[1], late[1]) else early[1] - late[1])
    for year in (2018, 2021):
        scores = [round(p[year][0], 9) for p in pairs.values() if p[year][0] is not None]
        assert all(p[year][1] == 1 + sum(s > round(p[year][0], 9) for s in scores) for p in pairs.values() if p[year][0] is not None)
