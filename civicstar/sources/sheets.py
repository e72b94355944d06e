"""Workbook sheets, given as one row per data row of a sheet.

Input rows: ``file_path, sheet, sheet_no, row_no, header ARRAY<STRING>,
cells ARRAY<STRING>`` (a NULL cell is an empty one).  Roles come from the
lower-cased header by substring: the leftmost header containing 'city', 'geo'
or 'country' is the place, 'year' or 'time' the time, 'value' or 'score' the
value.  Without place or time a sheet is ignored; with a value column it is
long (one indicator per sheet), otherwise wide (one indicator per other
column).  Everything is bound per row, so no sheet's size matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.functions.text import base_name, is_blank, parse_decimal, year_of
from civicstar.operators.joins import first_per_key
from civicstar.operators.sizing import broadcast_if_small

PLACE_WORDS = ["city", "geo", "country"]
TIME_WORDS = ["year", "time"]
VALUE_WORDS = ["value", "score"]
LOCK_PREFIX = "~$"


def _leftmost(header: Column, words: list[str]) -> Column:
    """1-based position of the leftmost header containing any of ``words`` (lower-cased); 0 if none."""

    def hit(h: Column) -> Column:
        low = F.lower(h)
        cond = F.lit(False)
        for w in words:
            cond = cond | (F.instr(low, w) > 0)
        return F.coalesce(cond, F.lit(False))

    return F.array_position(F.transform(header, hit), True).cast("int")


def sheet_code(path: Column, sheet: Column, column: Column | None = None) -> Column:
    """Indicator code 'EXCEL_<file>_<sheet>[_<column>]': spaces to '_', '.xlsx' removed, upper-cased."""
    parts = [F.lit("EXCEL_"), base_name(path), F.lit("_"), sheet]
    if column is not None:
        parts += [F.lit("_"), F.coalesce(column, F.lit(""))]
    raw = F.concat(*parts)
    return F.upper(F.replace(F.replace(raw, F.lit(" "), F.lit("_")), F.lit(".xlsx"), F.lit("")))


def sheet_lines(rows: DataFrame) -> DataFrame:
    """Rows of real workbooks (lock-file copies, base names starting '~$', are dropped) with roles.

    The role positions depend on the header alone, which every row of a sheet
    repeats: they are found once per distinct header (broadcast after a size
    check) and joined back on it, NULL-safe.
    """
    h = F.col("header")
    real = rows.where(~base_name(F.col("file_path")).startswith(LOCK_PREFIX))
    roles = broadcast_if_small(
        real.select("header")
        .distinct()
        .select(
            h.alias("_header"),
            _leftmost(h, PLACE_WORDS).alias("place_pos"),
            _leftmost(h, TIME_WORDS).alias("time_pos"),
            _leftmost(h, VALUE_WORDS).alias("value_pos"),
        )
    )
    with_pos = real.join(roles, real["header"].eqNullSafe(roles["_header"]), "left").select(
        *real.columns, "place_pos", "time_pos", "value_pos"
    )
    place_pos, time_pos, value_pos = F.col("place_pos"), F.col("time_pos"), F.col("value_pos")
    kind = (
        F.when((place_pos == 0) | (time_pos == 0), F.lit("ignored"))
        .when(value_pos > 0, F.lit("long"))
        .otherwise(F.lit("wide"))
    )
    cell = lambda pos: F.get(F.col("cells"), pos - 1)  # 1-based; NULL when absent or empty
    place = cell(F.col("place_pos"))
    return with_pos.select(
        "*",
        kind.alias("kind"),
        F.when(~is_blank(place), place).alias("place"),
        year_of(cell(F.col("time_pos"))).alias("year"),
    )


def sheet_roles(lines: DataFrame) -> DataFrame:
    """Per (file_path, sheet): place, time and value header texts and the sheet kind."""
    h = F.col("r.header")

    def name_at(pos: Column) -> Column:
        return F.when(pos > 0, F.get(h, pos - 1))

    per_sheet = lines.groupBy("file_path", "sheet").agg(
        F.min_by(F.struct("sheet_no", "header", "place_pos", "time_pos", "value_pos", "kind"), F.col("row_no")).alias("r")
    )
    return per_sheet.select(
        "file_path",
        "sheet",
        F.col("r.sheet_no").alias("sheet_no"),
        name_at(F.col("r.place_pos")).alias("place_col"),
        name_at(F.col("r.time_pos")).alias("time_col"),
        name_at(F.col("r.value_pos")).alias("value_col"),
        F.col("r.kind").alias("kind"),
    )


def sheet_cells(lines: DataFrame) -> DataFrame:
    """One value cell per row of bound sheets: the value column of long sheets, every other column of wide ones.

    Columns: file_path, sheet, sheet_no, row_no, kind, place, year, col_pos,
    column_name, cell, value, indicator_code.
    """
    bound = lines.where(F.col("kind") != "ignored")
    n = F.size(F.col("header"))
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    value_cols = F.when(F.col("kind") == "long", F.array(F.col("value_pos"))).otherwise(
        F.filter(positions, lambda i: (i != F.col("place_pos")) & (i != F.col("time_pos")))
    )
    exploded = bound.select(
        "file_path", "sheet", "sheet_no", "row_no", "kind", "place", "year", "header", "cells",
        F.explode(value_cols).alias("col_pos"),
    )
    text = F.get(F.col("cells"), F.col("col_pos") - 1)
    column_name = F.get(F.col("header"), F.col("col_pos") - 1)
    code = F.when(F.col("kind") == "long", sheet_code(F.col("file_path"), F.col("sheet"))).otherwise(
        sheet_code(F.col("file_path"), F.col("sheet"), column_name)
    )
    return exploded.select(
        "file_path", "sheet", "sheet_no", "row_no", "kind", "place", "year", "col_pos",
        column_name.alias("column_name"),
        text.alias("cell"),
        parse_decimal(text).alias("value"),
        code.alias("indicator_code"),
    )


def sheet_facts(cells: DataFrame, kind: str | None = None) -> DataFrame:
    """Facts of bound sheets: a place, a valid year and an empty or numeric cell."""
    ok = F.col("place").isNotNull() & F.col("year").isNotNull() & (is_blank(F.col("cell")) | F.col("value").isNotNull())
    if kind is not None:
        ok = ok & (F.col("kind") == kind)
    return cells.where(ok).select(
        F.col("place").alias("geo_code"),
        "year",
        "indicator_code",
        "value",
        F.lit(None).cast("string").alias("flag"),
    )


def sheet_rejects(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of bound sheets that cannot become facts, and bad value cells, with the reason."""
    bound = lines.where(F.col("kind") != "ignored")
    row_level = bound.where(F.col("place").isNull() | F.col("year").isNull()).select(
        F.lit("sheet").alias("source"),
        "file_path",
        "sheet",
        F.col("row_no").cast("bigint").alias("row_no"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("place").isNull(), F.lit("blank_place")).otherwise(F.lit("bad_period")).alias("reason"),
    )
    bad_cells = cells.where(
        F.col("place").isNotNull() & F.col("year").isNotNull() & ~is_blank(F.col("cell")) & F.col("value").isNull()
    ).select(
        F.lit("sheet").alias("source"),
        "file_path",
        "sheet",
        F.col("row_no").cast("bigint").alias("row_no"),
        "column_name",
        F.lit("bad_value").alias("reason"),
    )
    return row_level.unionByName(bad_cells)


def sheet_indicators(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Indicator rows sheets add: one per long sheet, one per wide column with a valid-year row."""
    long_sheets = lines.where(F.col("kind") == "long").select(
        sheet_code(F.col("file_path"), F.col("sheet")).alias("indicator_code"),
        F.concat(F.col("sheet"), F.lit(" ("), F.col("file_path"), F.lit(")")).alias("indicator_name"),
        "file_path", "sheet", "sheet_no", F.col("value_pos").alias("col_pos"),
    )
    wide_cols = cells.where((F.col("kind") == "wide") & F.col("year").isNotNull()).select(
        "indicator_code",
        F.col("column_name").alias("indicator_name"),
        "file_path", "sheet", "sheet_no", "col_pos",
    )
    cand = long_sheets.unionByName(wide_cols).select(
        "indicator_code",
        "indicator_name",
        F.concat(F.col("file_path"), F.lit(" - "), F.col("sheet")).alias("dataset_name"),
        F.col("file_path").alias("o_file"),
        F.col("sheet_no").alias("o_sheet"),
        F.col("col_pos").alias("o_col"),
    )
    first = first_per_key(cand, "indicator_code", ["o_file", "o_sheet", "o_col"])
    return first.select(
        "indicator_code", "indicator_name", "dataset_name",
        F.lit("N/A").alias("unit"), F.lit("EXCEL").alias("domain"),
    )


def geo_candidates(lines: DataFrame) -> DataFrame:
    """Places of bound sheet rows with a valid year: code and name are the place text."""
    return lines.where((F.col("kind") != "ignored") & F.col("year").isNotNull() & F.col("place").isNotNull()).select(
        F.col("place").alias("geo_code"),
        F.col("place").alias("geo_name"),
        F.lit(1).alias("o_rank"),
        "file_path",
        F.col("sheet_no").alias("o_sheet"),
        F.col("row_no").alias("o_row"),
        F.lit(0).alias("o_col"),
    )


def year_candidates(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("kind") != "ignored") & F.col("year").isNotNull()).select("year")


def catalog(rows: DataFrame, n: int = 5) -> DataFrame:
    """Per (file_path, sheet): its header and the cells of its first ``n`` rows in order.

    Only rows 1..n are gathered, so each sheet's collection is bounded by ``n``.
    """
    real = rows.where(~base_name(F.col("file_path")).startswith(LOCK_PREFIX))
    first = real.where(F.col("row_no").between(1, n))
    gathered = first.groupBy("file_path", "sheet").agg(
        F.min("sheet_no").alias("sheet_no"),
        F.first("header").alias("header"),
        F.sort_array(F.collect_list(F.struct("row_no", "cells"))).alias("rows"),
    )
    # sheets whose first rows are missing still get a row, with no cells
    sheets = real.groupBy("file_path", "sheet").agg(
        F.min_by(F.struct("sheet_no", "header"), F.col("row_no")).alias("s")
    )
    return sheets.join(gathered.select("file_path", "sheet", "rows"), ["file_path", "sheet"], "left").select(
        "file_path",
        "sheet",
        F.col("s.sheet_no").alias("sheet_no"),
        F.col("s.header").alias("header"),
        F.coalesce(
            F.transform(F.col("rows"), lambda r: r["cells"]), F.array().cast("array<array<string>>")
        ).alias("first_rows"),
    )
