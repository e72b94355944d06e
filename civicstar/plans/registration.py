"""The stored star under table names, for SQL in every session.

Each registration of new content writes its own folder and adds a line to a small
log when all four tables are complete.  The names then point to that folder, so
readers never see half a star.  A catalogue that ends with its application loses
only the names: ``register_stored`` sets them again from the log and writes no data.
Folders of earlier content are left where they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.session import warehouse_root
from civicstar.star import STAR_SCHEMAS, STAR_TABLES, Star, read_star

# A series (place and indicator) lies in one bucket, so joins and sums by series need no shuffle.
SERIES = ["geo_code", "indicator_code"]
ROWS_PER_BUCKET = 100_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
_LOG_SCHEMA = "folder STRING, finished_at TIMESTAMP, buckets INT"


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def store_star(star: Star, schema: str, root: str) -> None:
    """Write ``star`` to a new folder in ``root``, facts bucketed and sorted by series, and log it when complete."""
    spark = star.fact_measurements.sparkSession
    version = uuid.uuid4().hex
    folder = f"{root}/{version}"
    buckets = min(max(MIN_BUCKETS, star.fact_measurements.count() // ROWS_PER_BUCKET), MAX_BUCKETS)
    for name in STAR_TABLES:
        if name != "fact_measurements":
            star.table(name).write.parquet(f"{folder}/{name}")
    # Rows are dealt by series in parts of even size, so a large series does not end up in one task.
    # Spark writes buckets only through a table name; this one goes again, its files stay.
    passing = _quoted(schema, f"fact_measurements_{version}")
    facts = star.fact_measurements.hint("rebalance", *SERIES)
    facts.write.bucketBy(buckets, *SERIES).sortBy(*SERIES).option("path", f"{folder}/fact_measurements").saveAsTable(passing)
    spark.sql(f"DROP TABLE {passing}")
    done = spark.createDataFrame([(folder, datetime.now(timezone.utc), buckets)], _LOG_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{root}/registrations")


def register_stored(spark: SparkSession, schema: str, root: str) -> None:
    """Let the star's table names in ``schema`` stand for what ``store_star`` last completed in ``root``.

    A table of the same name that holds its own data is never replaced: that is an error.
    """
    last = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/registrations").orderBy(F.desc("finished_at"), "folder").first()
    names = {name: _quoted(schema, name) for name in STAR_TABLES}
    for table in names.values():
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and was not registered from stored files")
    for name, table in names.items():
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in STAR_SCHEMAS[name])
        keys = ", ".join(SERIES)
        bucketed = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {last['buckets']} BUCKETS" if name == "fact_measurements" else ""
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {bucketed} LOCATION {_literal(last['folder'] + '/' + name)}")


def create_schema(spark: SparkSession, schema: str, root: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)} LOCATION {_literal(root)}")


def registered_star(spark: SparkSession, schema: str) -> Star:
    """The star that is registered in ``schema``."""
    return Star(**{name: spark.table(_quoted(schema, name)) for name in STAR_TABLES})


def register_star(spark: SparkSession, data_dir: str, schema: str = "civicstar", target: str | None = None) -> DataFrame:
    """Store the star of ``data_dir`` in ``target`` and register it; returns what another session finds by name.

    Registering again replaces what the names stand for.  ``target`` is by default a folder of the warehouse.
    """
    root = (target or f"{warehouse_root(spark)}/registered/{schema}").rstrip("/")
    create_schema(spark, schema, root)
    store_star(read_star(spark, data_dir), schema, root)
    register_stored(spark, schema, root)
    found = registered_star(spark.newSession(), schema)
    return spark.createDataFrame([(name, table.count()) for name, table in found.tables().items()], "table_name STRING, rows BIGINT")
