"""Raw CSV files, given line by line or as a folder, read into rows that keep their own file's header."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.ranking import positions
from civicstar.operators.sizing import broadcast_if_small
from civicstar.session import written

# A comma and the field after it; in double quotes a field may hold commas and doubled quotes.
QUOTED = r',"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf"{QUOTED}(?=,|\z)|,[^,]*"
BYTE_ORDER_MARK = "﻿"


def read_csv_lines(lines: DataFrame) -> DataFrame:
    """``file_path, row_no, header, cells`` of every data line of ``lines`` (file_path, line_no, line).

    A file's first line that is not blank is its header; later ones are numbered
    from 1.  Blank lines are skipped, NULL ones too.  Every field stays as written, an
    empty one is ''.  Lines are numbered across slices, so one file may hold most
    of all lines.
    """
    return _split_lines(lines, [F.col("line_no")], F.col("line_no") == 1)


def _split_lines(lines: DataFrame, order: list[Column], at_start: Column) -> DataFrame:
    """``read_csv_lines`` for lines in ``order``; a byte order mark is dropped where ``at_start`` holds."""
    text = F.coalesce("line", F.lit(""))
    text = F.when(at_start & text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(text, r"\r\z", "")), F.lit(FIELD), F.lit(0)),
        lambda field: F.when(
            field.rlike(rf"\A{QUOTED}\z"), F.replace(field.substr(F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"'))
        ).otherwise(F.substring(field, 2, 2**31 - 1)),
    )
    parsed = lines.where(~text.rlike(r"\A[\s\p{Z}]*\z")).select("file_path", F.struct(*order).alias("at"), fields.alias("cells"))
    numbered = positions(parsed, ["file_path"], [F.col("at")])
    headers = numbered.where("position = 1").select("file_path", F.col("cells").alias("header"))
    return (
        numbered.where("position > 1")
        .join(broadcast_if_small(headers), "file_path")
        .select("file_path", (F.col("position") - 1).alias("row_no"), "header", "cells")
    )


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows of all ``*.csv`` files in ``folder`` and its subfolders, and the files that could not be read.

    Rows are those of ``read_csv_lines``, with ``file_path`` counted from the
    folder.  A file counts as unreadable, and gives no row, if it cannot be read
    to its end or is not UTF-8 text; it is listed with its ``reason``.  One scan
    reads files of all layouts, and large files are read in parts.
    """
    files = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    below = f"/{re.sub('^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '', folder).strip('/')}/"

    def from_folder(path: Column) -> Column:
        return F.substring(path, F.instr(path, F.lit(below)) + len(below), F.length(path))

    # The scan names files as in a web address, where only a plus sign stands for itself.
    scanned = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.options(**files, lineSep="\n", ignoreCorruptFiles=True).text(folder)
    lines = text.select(
        from_folder(scanned).alias("file_path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line_in_part"),
        F.col("value").alias("line"),
    )
    read = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"), F.bool_and(F.is_valid_utf8("line")).alias("is_text")
    )
    there = spark.read.format("binaryFile").options(**files).load(folder).select(from_folder(F.col("path")).alias("file_path"), "length")
    # The scan leaves out a byte order mark, of three bytes.
    reason = F.when(F.coalesce("bytes", F.lit(0)) + 3 < F.col("length"), "cannot be read to its end").when(~F.col("is_text"), "not UTF-8 text")
    unreadable = there.join(read, "file_path", "left").select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())
    unreadable = written(unreadable)
    kept = lines.join(broadcast_if_small(unreadable.select("file_path")), "file_path", "left_anti")
    return _split_lines(kept, [F.col("part"), F.col("line_in_part")], F.lit(False)), unreadable
