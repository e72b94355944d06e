"""Years-as-columns extracts: one row per series and place, one column per year."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.functions.text import country_of, parse_decimal

ID_COLUMNS = ["file_path", "series_code", "series_name", "country_code", "country_name"]
# A year column is named 'yr_' followed by the four-digit year.
YEAR_COLUMN = re.compile(r"^yr_([0-9]{4})$")
# Name of a downloaded extract, and its columns that describe a series.
FILE_SUFFIX = "_Data.csv"
FILE_COLUMNS = {"series_code": "Series Code", "series_name": "Series Name", "country_code": "Country Code", "country_name": "Country Name"}


def year_columns(df: DataFrame) -> list[str]:
    """The year columns of an extract, found from its schema."""
    return [c for c in df.columns if YEAR_COLUMN.match(c)]


def with_row_order(df: DataFrame) -> DataFrame:
    """Attach each row's place in its file, as the scan itself may read files in any order."""
    return df.withColumn("row_order", F.struct("_metadata.file_path", "_metadata.row_index"))


def unpivot_years(extract: DataFrame) -> DataFrame:
    """One row per series, place and year whose cell is a decimal number.

    Rows with a blank country code (footers, notes, empty lines) are dropped;
    '..' and blank cells are missing and give no row.  The melt is a per-row
    ``stack`` of the year columns: no shuffle.
    """
    cols = year_columns(extract)
    keep = [c for c in ["row_order"] if c in extract.columns]
    rows = extract.where(F.trim(F.coalesce(F.col("country_code"), F.lit(""))) != "")
    long = rows.unpivot([*ID_COLUMNS, *keep], cols, "year_column", "cell")
    year = F.regexp_extract(F.col("year_column"), YEAR_COLUMN.pattern, 1).cast("int")
    return long.select(
        *ID_COLUMNS, *keep, year.alias("year"), parse_decimal(F.col("cell")).alias("value")
    ).where(F.col("value").isNotNull())


def melt_rows(rows: DataFrame) -> DataFrame:
    """``unpivot_years`` for files whose columns are known only at run time, given as rows of ``read_csv_lines``.

    Each row is melted by its own file's header: a column whose name starts with
    four digits, such as '2015 [YR2015]', holds that year.  Files not named
    ``*_Data.csv`` give nothing.
    """

    def cell(name: str) -> Column:
        at = F.array_position("header", name).cast("int")
        return F.when(at > 0, F.get("cells", at - 1))

    columns = F.filter(F.arrays_zip("header", "cells"), lambda column: column["header"].rlike("^[0-9]{4}"))
    fields = [cell(name).alias(column) for column, name in FILE_COLUMNS.items()]
    return (
        rows.where(F.col("file_path").endswith(FILE_SUFFIX))
        .select("file_path", *fields, F.col("row_no").alias("row_order"), F.explode(columns).alias("column"))
        .where(F.trim("country_code") != "")
        .select(*ID_COLUMNS, "row_order", F.substring("column.header", 1, 4).cast("int").alias("year"), parse_decimal(F.col("column.cells")).alias("value"))
        .where(F.col("value").isNotNull())
    )


def years_facts(melted: DataFrame, *kept: str) -> DataFrame:
    """Facts of melted rows, after the columns in ``kept``."""
    return melted.select(
        *kept,
        F.col("country_code").alias("geo_code"),
        "year",
        F.col("series_code").alias("indicator_code"),
        "value",
        F.lit(None).cast("string").alias("flag"),
    )


def geo_candidates(melted: DataFrame) -> DataFrame:
    return melted.select(
        F.col("country_code").alias("geo_code"),
        F.col("country_name").alias("geo_name"),
        F.lit(2).alias("o_rank"),
        "file_path",
        F.lit(0).alias("o_sheet"),
        F.col("row_order").alias("o_row"),
        F.lit(0).alias("o_col"),
    )


def indicator_candidates(melted: DataFrame) -> DataFrame:
    return melted.select(
        F.col("series_code").alias("indicator_code"),
        F.col("series_name").alias("indicator_name"),
        F.col("file_path").alias("dataset_name"),
        F.lit("N/A").alias("unit"),
        F.substring_index(F.col("series_code"), ".", 1).alias("domain"),
        F.col("file_path").alias("o_file"),
        F.col("row_order").alias("o_row"),
    )


__all__ = ["unpivot_years", "melt_rows", "years_facts", "geo_candidates", "indicator_candidates", "country_of"]
