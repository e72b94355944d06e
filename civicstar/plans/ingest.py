"""Loading raw inputs into the star: exports, workbook sheets and years-as-columns extracts.

Every source becomes observations; dimension rows, facts and rejects all
derive from them.  Observations feed several outputs, so they are written once
per load to the shared checkpoint folder instead of re-reading and
re-de-duplicating the raw rows per output; a lost executor then costs a
re-read of those rows only.  First-wins everywhere follows one explicit
order: exports before sheets before extracts, then file path, sheet number,
row number and column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.joins import first_per_key
from civicstar.session import new_run_folder, written
from civicstar.sources import exports, sheets, years
from civicstar.star import DIM_INDICATOR_SCHEMA, Star, conform, read_table
from civicstar.warehouse import StarStore


@dataclass
class ExportLoad:
    obs: DataFrame

    @classmethod
    def of(cls, sdmx_rows: DataFrame) -> "ExportLoad":
        return cls(exports.without_repeats(written(exports.parsed_lines(sdmx_rows))))

    def facts(self) -> DataFrame:
        return exports.export_facts(self.obs)

    def rejects(self) -> DataFrame:
        return exports.export_rejects(self.obs)

    def dim_indicator(self) -> DataFrame:
        return exports.indicator_dimension(self.obs)

    def geo_candidates(self) -> DataFrame:
        return exports.geo_candidates(self.obs)

    def years(self) -> DataFrame:
        return exports.year_candidates(self.obs)


@dataclass
class SheetLoad:
    lines: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, sheet_rows: DataFrame) -> "SheetLoad":
        lines = written(sheets.sheet_lines(sheet_rows))
        cells = written(sheets.sheet_cells(lines))
        return cls(lines, cells)

    def facts(self) -> DataFrame:
        return sheets.sheet_facts(self.cells, "long").unionByName(sheets.sheet_facts(self.cells, "wide"))

    def rejects(self) -> DataFrame:
        return sheets.sheet_rejects(self.lines, self.cells)

    def dim_indicator(self) -> DataFrame:
        return sheets.sheet_indicators(self.lines, self.cells)

    def geo_candidates(self) -> DataFrame:
        return sheets.geo_candidates(self.lines)

    def years(self) -> DataFrame:
        return sheets.year_candidates(self.lines)


def build_dim_geo_from(exp: ExportLoad | None, sh: SheetLoad | None) -> DataFrame:
    parts = [p.geo_candidates() for p in (exp, sh) if p is not None]
    cand = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return exports.geo_rows(cand)


def build_dim_time_from(exp: ExportLoad | None, sh: SheetLoad | None) -> DataFrame:
    parts = [p.years() for p in (exp, sh) if p is not None]
    cand = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return cand.distinct().select(F.col("year").cast("int").alias("year"))


def build_dim_indicator_from(exp: ExportLoad, sh: SheetLoad | None) -> DataFrame:
    """Export indicators, then sheet indicators whose code is still absent."""
    dim = exp.dim_indicator()
    if sh is None:
        return dim
    extra = sh.dim_indicator().join(dim.select("indicator_code"), "indicator_code", "left_anti")
    return conform(dim.unionByName(extra), DIM_INDICATOR_SCHEMA)


def star_from_sources(sdmx_rows: DataFrame, sheet_rows: DataFrame) -> tuple[Star, DataFrame]:
    """The star (and rejects) that a full load of exports and sheets produces."""
    exp, sh = ExportLoad.of(sdmx_rows), SheetLoad.of(sheet_rows)
    star = Star(
        dim_geo=build_dim_geo_from(exp, sh),
        dim_time=build_dim_time_from(exp, sh),
        dim_indicator=build_dim_indicator_from(exp, sh),
        fact_measurements=exp.facts().unionByName(sh.facts()),
    )
    return star, exp.rejects().unionByName(sh.rejects())


def load_star_into(store: StarStore, sdmx_rows: DataFrame, sheet_rows: DataFrame) -> Star:
    """Replace the stored star with a fresh load; returns the stored tables as written.

    Each table is computed deterministically (explicit first-wins order), so a
    rerun, also after a stop part-way, writes identical tables.
    """
    star, rejects = star_from_sources(sdmx_rows, sheet_rows)
    store.replace(star, rejects)
    return store.read_star()


def load_exports_into(store: StarStore, sdmx_rows: DataFrame) -> DataFrame:
    """Append one batch of exports as one load: new dimension rows, rejects, counts and facts.

    A load that stopped before its end leaves nothing that counts, so it can be
    run again and gives what one clean run gives.  Returns the facts of this batch.
    """
    exp = ExportLoad.of(sdmx_rows)
    append_exports(store, exp)
    return exp.facts()


def append_exports(store: StarStore, exp: ExportLoad) -> None:
    """Append parsed exports as one load."""
    with store.load():
        store.merge_dimension("dim_geo", build_dim_geo_from(exp, None))
        store.merge_dimension("dim_indicator", exp.dim_indicator())
        store.merge_dimension("dim_time", build_dim_time_from(exp, None))
        store.append("rejects", exp.rejects())
        store.append("load_counts", exports.load_counts(exp.obs))
        store.append_facts(exp.facts())


def load_sheets_into(store: StarStore, sheet_rows: DataFrame) -> DataFrame:
    """Append workbook sheets as one load: places, years and indicators insert-if-absent, rejects and facts."""
    sh = SheetLoad.of(sheet_rows)
    with store.load():
        store.merge_dimension("dim_geo", build_dim_geo_from(None, sh))
        store.merge_dimension("dim_indicator", sh.dim_indicator())
        store.merge_dimension("dim_time", build_dim_time_from(None, sh))
        store.append("rejects", sh.rejects())
        store.append_facts(sh.facts())
    return sh.facts()


def load_melted_into(store: StarStore, melted: DataFrame) -> DataFrame:
    """Append melted years-as-columns rows as one load: series become indicators, places and years insert-if-absent."""
    melted = written(melted)
    with store.load():
        store.merge_dimension("dim_geo", exports.geo_rows(years.geo_candidates(melted)))
        store.merge_dimension("dim_indicator", first_per_key(years.indicator_candidates(melted), "indicator_code", ["o_file", "o_row"]))
        store.merge_dimension("dim_time", melted.select("year").distinct())
        store.append_facts(years.years_facts(melted))
    return melted


def load_years_into(store: StarStore, extract: DataFrame) -> DataFrame:
    """Append years-as-columns extracts; returns their facts."""
    return years.years_facts(load_melted_into(store, years.unpivot_years(years.with_row_order(extract))))


def fresh_store(spark: SparkSession, job: str) -> StarStore:
    """An empty star in a new run folder of the warehouse."""
    store = StarStore(spark, new_run_folder(spark, job))
    store.ensure()
    return store


# Jobs over a folder of raw-input tables -----------------------------------------


def _sdmx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sdmx_rows")


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def sdmx_file_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: the column roles its header binds and its dataset name."""
    return exports.file_roles(exports.parsed_lines(_sdmx(spark, data_dir), keep_header=True))


def sdmx_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts of the exports with their file and line counts."""
    return exports.layouts(exports.parsed_lines(_sdmx(spark, data_dir), keep_header=True))


def load_sdmx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export into a fresh star; returns the facts loaded."""
    return load_exports_into(fresh_store(spark, "load_sdmx_files"), _sdmx(spark, data_dir))


def build_dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export indicators with composed names, as loaded into dim_indicator."""
    return ExportLoad.of(_sdmx(spark, data_dir)).dim_indicator()


def build_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places of exports and sheets, first wins, as loaded into dim_geo."""
    return build_dim_geo_from(ExportLoad.of(_sdmx(spark, data_dir)), SheetLoad.of(_sheets(spark, data_dir)))


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid years of exports and sheets, as loaded into dim_time."""
    return build_dim_time_from(ExportLoad.of(_sdmx(spark, data_dir)), SheetLoad.of(_sheets(spark, data_dir)))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines and sheet rows that cannot become facts, with the reason.

    The rejects are written beside the facts of a fresh load and returned as
    stored.
    """
    store = StarStore(spark, new_run_folder(spark, "load_rejects"))
    load_star_into(store, _sdmx(spark, data_dir), _sheets(spark, data_dir))
    return store.read("rejects")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and facts per bindable export file."""
    return exports.load_counts(exports.parsed_lines(_sdmx(spark, data_dir)))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of exports then sheets in one set, with source rank and source path."""
    exp = ExportLoad.of(_sdmx(spark, data_dir)).obs
    csv = exp.where(F.col("bindable") & F.col("is_fact")).select(
        "geo_code", "year", "indicator_code", "value", "flag",
        F.lit(0).alias("source_rank"), F.col("file_path").alias("src_path"),
    )
    cells = sheets.sheet_cells(sheets.sheet_lines(_sheets(spark, data_dir)))
    ok = F.col("place").isNotNull() & F.col("year").isNotNull() & (
        F.col("cell").isNull() | (F.col("cell") == "") | F.col("value").isNotNull()
    )
    sheet = cells.where(ok).select(
        F.col("place").alias("geo_code"), "year", "indicator_code", "value",
        F.lit(None).cast("string").alias("flag"),
        F.lit(1).alias("source_rank"), F.col("file_path").alias("src_path"),
    )
    return csv.unionByName(sheet)


def sheet_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet: place, time and value columns and the sheet kind."""
    return sheets.sheet_roles(sheets.sheet_lines(_sheets(spark, data_dir)))


def sheet_facts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of long sheets: one indicator per sheet, one fact per row."""
    return sheets.sheet_facts(sheets.sheet_cells(sheets.sheet_lines(_sheets(spark, data_dir))), "long")


def sheet_facts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of wide sheets: one indicator per column, blanks kept as NULL."""
    return sheets.sheet_facts(sheets.sheet_cells(sheets.sheet_lines(_sheets(spark, data_dir))), "wide")


def sheet_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows that workbook sheets add to dim_indicator."""
    return SheetLoad.of(_sheets(spark, data_dir)).dim_indicator()


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every workbook sheet into a fresh star; returns the facts loaded."""
    return load_sheets_into(fresh_store(spark, "load_workbooks"), _sheets(spark, data_dir))


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet of every workbook: header and first five data rows."""
    return sheets.catalog(_sheets(spark, data_dir))


def years_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series, place and year with a value."""
    melted = years.unpivot_years(read_table(spark, data_dir, "series_years"))
    return melted.select(
        "file_path", "series_code", "series_name", "country_code", "country_name", "year", "value"
    )


def load_years_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load years-as-columns extracts into a fresh star; returns the facts loaded."""
    return load_years_into(fresh_store(spark, "load_years_wide"), read_table(spark, data_dir, "series_years"))


def load_star(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load all exports and sheets into a star in ``target``, by default a new folder; returns its facts as stored."""
    store = StarStore(spark, target or new_run_folder(spark, "load_star"))
    return load_star_into(store, _sdmx(spark, data_dir), _sheets(spark, data_dir)).fact_measurements


def star_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace all four star tables with a fresh load; returns each table's row count."""
    store = StarStore(spark, target or new_run_folder(spark, "star_refresh"))
    star = load_star_into(store, _sdmx(spark, data_dir), _sheets(spark, data_dir))
    parts = [
        star.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in ("dim_geo", "dim_time", "dim_indicator", "fact_measurements")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
