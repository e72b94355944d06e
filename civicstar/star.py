"""The four-table star schema: places, years, indicators and measurements.

Facts are a bag: the same (place, year, indicator) may repeat and is never
deduplicated.  Cities, countries and blocs share ``dim_geo``; the only place
hierarchy is the first two characters of a code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Table that names the finished loads of a stored star, and the column that says which load a row came with.
LOG = "loads"
LOAD_ID = "load_id"

DIM_GEO_SCHEMA = T.StructType(
    [
        T.StructField("geo_code", T.StringType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("iso_code", T.StringType()),
    ]
)
DIM_TIME_SCHEMA = T.StructType([T.StructField("year", T.IntegerType())])
DIM_INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("domain", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("geo_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("flag", T.StringType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

LOAD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("facts", T.LongType()),
    ]
)
# Files of a folder that could not be read, with the reason.
UNREADABLE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("reason", T.StringType())])
# Sums of fact values, from which places can be ranked without reading the facts.
SUM_SCHEMA = T.StructType(
    [
        T.StructField("geo_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)
# One row per finished load; summed names the loads whose facts this one added up.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("summed", T.ArrayType(T.StringType())),
    ]
)

STAR_SCHEMAS = {
    "dim_geo": DIM_GEO_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "dim_indicator": DIM_INDICATOR_SCHEMA,
    "fact_measurements": FACT_SCHEMA,
}
# Dimensions are always written before facts, so a reader never sees a fact
# whose dimension rows are still missing.
STAR_TABLES = ["dim_geo", "dim_time", "dim_indicator", "fact_measurements"]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


@dataclass
class Star:
    """A star schema as four DataFrames."""

    dim_geo: DataFrame
    dim_time: DataFrame
    dim_indicator: DataFrame
    fact_measurements: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder of ``<name>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether there is a Parquet table at ``path``."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def finished_loads(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The log of finished loads of a stored star; None for a folder of tables that has none."""
    path = table_path(data_dir, LOG)
    return spark.read.schema(LOG_SCHEMA).parquet(path) if exists(spark, path, LOG_SCHEMA) else None


def read_stored(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, loads: list[str]) -> DataFrame:
    """Rows of a table that belong to the given loads, with their ``load_id``; rows without one always count."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())])).parquet(table_path(data_dir, name))
    return stored.where(F.col(LOAD_ID).isNull() | F.col(LOAD_ID).isin(loads)).select(*schema.names, LOAD_ID)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the four star tables stored as ``<name>.parquet`` in ``data_dir``, without the rows of unfinished loads."""
    log = finished_loads(spark, data_dir)
    if log is None:
        tables = {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    else:
        loads = [r[LOAD_ID] for r in log.select(LOAD_ID).collect()]
        tables = {name: read_stored(spark, data_dir, name, STAR_SCHEMAS[name], loads) for name in STAR_TABLES}
    return Star(**{name: conform(table, STAR_SCHEMAS[name]) for name, table in tables.items()})


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed empty DataFrame."""
    return spark.createDataFrame([], schema)
