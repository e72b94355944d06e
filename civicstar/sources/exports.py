"""Statistical CSV exports (linear SDMX layout), given as one row per data line.

Input rows: ``file_path, row_no, header ARRAY<STRING>, cells ARRAY<STRING>``;
every line carries its file's header.  Column roles are bound once per distinct
header and joined back on it, so files of any number of layouts are handled in
one pass; only the search for lines delivered twice shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.functions.text import base_name, country_of, is_blank, parse_decimal, year_of
from civicstar.operators.joins import first_per_key
from civicstar.operators.sizing import broadcast_if_small

# Base-name suffix of a linear export; '... (1).csv' copies do not match.
EXPORT_SUFFIX = "_page_linear_2_0.csv"
# Headers that never become part of an indicator code and never label one.
RESERVED_HEADERS = [
    "STRUCTURE",
    "STRUCTURE_ID",
    "STRUCTURE_NAME",
    "freq",
    "Time frequency",
    "unit",
    "Unit of measure",
    "geo",
    "Geopolitical entity (reporting)",
    "Geopolitical entity (declaring)",
    "cities",
    "TIME_PERIOD",
    "Time",
    "OBS_VALUE",
    "Observation value",
    "OBS_FLAG",
    "Observation status (Flag) V2 structure",
    "CONF_STATUS",
    "Confidentiality status (flag)",
    "dataflow",
    "Sex",
]
PLACE_HEADERS = ["geo", "cities"]
UNKNOWN_DATASET = "Unknown Dataset"


def _reserved() -> Column:
    return F.array(*[F.lit(h) for h in RESERVED_HEADERS])


def _position(header: Column, predicate) -> Column:
    """1-based position of the first header satisfying ``predicate``; 0 if none."""
    return F.array_position(F.transform(header, predicate), True).cast("int")


def cell(pos: Column) -> Column:
    """Cell at a 1-based position; a missing trailing cell reads as blank."""
    return F.coalesce(F.get(F.col("cells"), pos - 1), F.lit(""))


def export_lines(rows: DataFrame) -> DataFrame:
    """Lines of linear exports; a line delivered twice is still there twice."""
    return rows.where(base_name(F.col("file_path")).endswith(EXPORT_SUFFIX))


def header_roles(headers: DataFrame) -> DataFrame:
    """The column roles each distinct ``header`` binds (positions are 1-based, 0 = absent)."""
    h = F.col("header")
    n = F.size(h)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    def not_reserved(x: Column) -> Column:
        return ~F.array_contains(_reserved(), x)

    dims = F.filter(
        positions, lambda i: (F.instr(F.get(h, i - 1), " ") == 0) & not_reserved(F.get(h, i - 1))
    )
    labels = F.transform(
        dims,
        lambda i: F.when(
            (i < n) & (F.instr(F.get(h, i), " ") > 0) & not_reserved(F.get(h, i)), i + 1
        ).otherwise(i),
    )
    return headers.select(
        "header",
        _position(h, lambda x: x.isin(PLACE_HEADERS)).alias("place_pos"),
        _position(h, lambda x: F.instr(x, "Geopolitical") > 0).alias("name_pos"),
        F.array_position(h, "TIME_PERIOD").cast("int").alias("time_pos"),
        F.array_position(h, "OBS_VALUE").cast("int").alias("value_pos"),
        F.array_position(h, "OBS_FLAG").cast("int").alias("flag_pos"),
        F.array_position(h, "unit").cast("int").alias("unit_pos"),
        F.array_position(h, "STRUCTURE_NAME").cast("int").alias("sname_pos"),
        dims.alias("dim_pos"),
        labels.alias("label_pos"),
    ).withColumn(
        "bindable", (F.col("place_pos") > 0) & (F.col("time_pos") > 0) & (F.col("value_pos") > 0)
    )


def with_roles(lines: DataFrame) -> DataFrame:
    """Attach the column roles each line's header binds, and the dataset its file names.

    Roles depend on the header alone, and a header repeats on every line of its
    file, so they are bound once per distinct header (one row per layout,
    broadcast after a size check) and joined back on it, NULL-safe, instead of
    re-running the array functions on every line.
    """
    roles = broadcast_if_small(
        header_roles(lines.select("header").distinct()).withColumnRenamed("header", "_header")
    )
    dataset_id = F.upper(F.substring_index(base_name(F.col("file_path")), "_page_", 1))
    bound = lines.join(roles, lines["header"].eqNullSafe(roles["_header"]), "left").drop("_header")
    return bound.select(
        *lines.columns,
        dataset_id.alias("dataset_id"),
        F.substring_index(dataset_id, "_", 1).alias("domain"),
        *[c for c in roles.columns if c != "_header"],
    )


def _cells_at(positions: Column) -> Column:
    """Cells at the given positions, a blank one written as 'nan'."""
    return F.transform(
        positions, lambda i: F.coalesce(F.nullif(F.get(F.col("cells"), i - 1), F.lit("")), F.lit("nan"))
    )


def parsed_lines(rows: DataFrame, keep_header: bool = False) -> DataFrame:
    """One observation per delivered export line, with everything the star and its audits need.

    Columns: file_path, row_no, bindable, dataset_id, domain, geo_code, geo_name,
    year, period, indicator_code, label_text, unit, value, flag, reason (the reject
    reason, NULL for a line that is a fact or has a blank value), is_fact, and
    the header itself only with ``keep_header``.

    A line delivered twice is still there twice.
    """
    lines = with_roles(export_lines(rows))
    place = cell(F.col("place_pos"))
    value_text = cell(F.col("value_pos"))
    value = parse_decimal(value_text)
    year = year_of(cell(F.col("time_pos")))
    reason = (
        F.when(is_blank(place), F.lit("blank_place"))
        .when(year.isNull(), F.lit("bad_period"))
        .when(~is_blank(value_text) & value.isNull(), F.lit("bad_value"))
    )
    code = F.concat(
        F.col("dataset_id"),
        F.array_join(F.transform(_cells_at(F.col("dim_pos")), lambda c: F.concat(F.lit("_"), c)), ""),
    )
    return lines.select(
        "file_path",
        "row_no",
        *(["header"] if keep_header else []),
        "bindable",
        "dataset_id",
        "domain",
        F.when(~is_blank(place), place).alias("geo_code"),
        F.when(F.col("name_pos") > 0, cell(F.col("name_pos"))).otherwise(place).alias("geo_name"),
        year.alias("year"),
        cell(F.col("time_pos")).alias("period"),
        code.alias("indicator_code"),
        F.array_join(_cells_at(F.col("label_pos")), " - ").alias("label_text"),
        F.when(F.col("unit_pos") > 0, cell(F.col("unit_pos"))).otherwise(F.lit("N/A")).alias("unit"),
        value.alias("value"),
        F.when(F.col("flag_pos") > 0, F.nullif(cell(F.col("flag_pos")), F.lit(""))).alias("flag"),
        F.when(F.col("sname_pos") > 0, cell(F.col("sname_pos"))).alias("structure_name"),
        F.col("place_pos"),
        F.col("name_pos"),
        F.col("dim_pos"),
        F.col("label_pos"),
        F.col("flag_pos"),
        F.col("unit_pos"),
        reason.alias("reason"),
        (reason.isNull() & ~is_blank(value_text)).alias("is_fact"),
    )


def _block() -> Column:
    """Which 64 neighbouring row numbers a line belongs to."""
    return F.shiftright("row_no", 6)


def _bit() -> Column:
    """A line's place within its block, as one bit of a number."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.col("row_no").bitwiseAND(63), F.lit(0)).cast("int"))


def count_lines(parsed: DataFrame, keys: list[str], **conditions: Column) -> DataFrame:
    """Per ``keys``, which include the file, how many lines meet each condition; one delivered several times counts once.

    Neighbouring lines are noted as bits of one number, so neither memory nor
    shuffle holds single lines.
    """
    noted = [F.bit_or(F.when(met, _bit())).alias(name) for name, met in conditions.items()]
    total = [F.sum(F.coalesce(F.bit_count(name), F.lit(0))).alias(name) for name in conditions]
    return parsed.groupBy(*keys, _block().alias("_block")).agg(*noted).groupBy(*keys).agg(*total)


def observations(rows: DataFrame) -> DataFrame:
    """One observation per export line.

    Lines are parsed first and de-duplicated after: a line delivered twice is an
    exact copy, so both parse alike, and the shuffle that drops the copy moves
    the compact parsed row instead of the raw header and cells.  For many lines,
    storing them and using ``without_repeats`` takes less memory.
    """
    return parsed_lines(rows).dropDuplicates(["file_path", "row_no"])


def without_repeats(stored: DataFrame) -> DataFrame:
    """``stored`` observations, read from files, with one copy of each line delivered several times.

    Blocks of lines that hold more lines than row numbers are found first, and only
    their keys are shuffled to find the repeats.  Where a copy lies in the files
    tells it from the others, and the few that are too many are left out while reading.
    """
    at = F.struct("_metadata.file_path", "_metadata.row_index")
    keys = stored.select("file_path", "row_no", _block().alias("block"), at.alias("at"))
    blocks = stored.groupBy("file_path", _block().alias("block")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(_bit()).alias("seen"))
    crowded = broadcast_if_small(blocks.where(F.col("n") > F.bit_count("seen")).select("file_path", "block"))
    near = F.col("k.file_path").eqNullSafe(F.col("c.file_path")) & F.col("k.block").eqNullSafe(F.col("c.block"))
    keys = keys.alias("k").join(crowded.alias("c"), near, "left_semi")
    repeated = keys.groupBy("file_path", "row_no").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).where("n > 1")
    same = (F.col("k.file_path").eqNullSafe(F.col("r.file_path"))) & (F.col("k.row_no").eqNullSafe(F.col("r.row_no")))
    extra = keys.alias("k").join(broadcast_if_small(repeated).alias("r"), same).where(F.col("k.at") != F.col("r.first")).select("k.at")
    return stored.withColumn("at", at).join(broadcast_if_small(extra), "at", "left_anti").drop("at")


def export_facts(obs: DataFrame) -> DataFrame:
    """Facts of bindable lines with a valid place, year and value."""
    return obs.where(F.col("bindable") & F.col("is_fact")).select(
        "geo_code", "year", "indicator_code", "value", "flag"
    )


def export_rejects(obs: DataFrame) -> DataFrame:
    """Bindable lines that cannot become facts, with the reason."""
    return obs.where(F.col("bindable") & F.col("reason").isNotNull()).select(
        F.lit("csv").alias("source"),
        "file_path",
        F.lit(None).cast("string").alias("sheet"),
        F.col("row_no").cast("bigint").alias("row_no"),
        F.lit(None).cast("string").alias("column_name"),
        "reason",
    )


def dataset_names(obs: DataFrame) -> DataFrame:
    """Dataset name per file: STRUCTURE_NAME of its lowest line, or 'Unknown Dataset'."""
    return obs.groupBy("file_path").agg(
        F.coalesce(
            F.min_by(F.col("structure_name"), F.col("row_no")), F.lit(UNKNOWN_DATASET)
        ).alias("dataset_name")
    )


def file_roles(lines: DataFrame) -> DataFrame:
    """Per export file: the roles its header binds, whether it loads, and its dataset name.

    A file's lines share their header and mostly their dataset name, so they are
    brought down to the lowest line of each before a file's lowest line is taken.
    """
    h = F.col("r.header")

    def name_at(pos: Column) -> Column:
        return F.when(pos > 0, F.get(h, pos - 1))

    roles = ["header", "dataset_id", "domain", "place_pos", "name_pos", "dim_pos", "label_pos", "flag_pos", "unit_pos", "bindable"]
    lowest = lines.groupBy("file_path", *roles, "structure_name").agg(F.min("row_no").alias("row_no"))
    per_file = lowest.groupBy("file_path").agg(
        F.min_by(F.struct(*roles), F.col("row_no")).alias("r"),
        F.coalesce(F.min_by(F.col("structure_name"), F.col("row_no")), F.lit(UNKNOWN_DATASET)).alias(
            "dataset_name"
        ),
    )
    return per_file.select(
        "file_path",
        F.col("r.dataset_id").alias("dataset_id"),
        F.col("r.domain").alias("domain"),
        name_at(F.col("r.place_pos")).alias("place_column"),
        name_at(F.col("r.name_pos")).alias("name_column"),
        F.transform(F.col("r.dim_pos"), lambda i: F.get(h, i - 1)).alias("dimensions"),
        F.transform(F.col("r.label_pos"), lambda i: F.get(h, i - 1)).alias("labels"),
        (F.col("r.flag_pos") > 0).alias("has_flag"),
        (F.col("r.unit_pos") > 0).alias("has_unit"),
        F.col("r.bindable").alias("bindable"),
        "dataset_name",
    )


def layouts(lines: DataFrame) -> DataFrame:
    """Distinct header layouts with how many files and lines use each."""
    per_file = count_lines(lines, ["header", "bindable", "file_path"], lines=F.lit(True))
    return per_file.groupBy("header").agg(
        F.count("file_path").alias("files"),
        F.sum("lines").alias("lines"),
        F.first("bindable").alias("bindable"),
    )


def load_counts(lines: DataFrame) -> DataFrame:
    """Per bindable file: its lines and the facts they yield."""
    return count_lines(lines.where(F.col("bindable")), ["file_path"], lines=F.lit(True), facts=F.col("is_fact"))


# Candidate dimension rows, each with the order key that decides first-wins:
# (source rank, file_path, sheet_no, row_no, column position).


def geo_candidates(obs: DataFrame) -> DataFrame:
    """Places of bindable lines, before any period or value filter."""
    return obs.where(F.col("bindable") & F.col("geo_code").isNotNull()).select(
        "geo_code",
        "geo_name",
        F.lit(0).alias("o_rank"),
        "file_path",
        F.lit(0).alias("o_sheet"),
        F.col("row_no").alias("o_row"),
        F.lit(0).alias("o_col"),
    )


def year_candidates(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("bindable") & F.col("year").isNotNull()).select("year")


def indicator_dimension(obs: DataFrame) -> DataFrame:
    """Distinct indicators of bindable lines; the first line by file and row wins all fields."""
    cand = obs.where(F.col("bindable")).select(
        "indicator_code", "label_text", "unit", "domain", "file_path", "row_no"
    )
    first = first_per_key(
        cand.withColumn("o_file", F.col("file_path")).withColumn("o_row", F.col("row_no")),
        "indicator_code",
        ["o_file", "o_row"],
    )
    names = dataset_names(obs)
    label = F.btrim(F.col("label_text"), F.lit(" -"))
    return first.join(names, "file_path").select(
        "indicator_code",
        F.when(label == "", F.col("dataset_name"))
        .otherwise(F.concat(F.col("dataset_name"), F.lit(": "), label))
        .alias("indicator_name"),
        "dataset_name",
        "unit",
        "domain",
    )


def geo_rows(candidates: DataFrame) -> DataFrame:
    """dim_geo rows from place candidates: first wins per code, country from the code."""
    first = first_per_key(
        candidates.select("geo_code", "geo_name", "o_rank", F.col("file_path").alias("o_file"), "o_sheet", "o_row", "o_col"),
        "geo_code",
        ["o_rank", "o_file", "o_sheet", "o_row", "o_col"],
    )
    return first.select(
        "geo_code",
        "geo_name",
        country_of(F.col("geo_code")).alias("country_code"),
        country_of(F.col("geo_code")).alias("iso_code"),
    )
