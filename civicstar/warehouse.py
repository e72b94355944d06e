"""A star schema stored as Parquet tables under one folder.

Writes follow three rules: dimensions are written before facts, so a fact
never lands before its dimension rows; dimensions only ever gain the keys they
lack (insert-if-absent, appended as new files), so a path is never overwritten
while it is read; and facts are appended, never rewritten or de-duplicated.
A full refresh overwrites every table from inputs that live elsewhere.

Every row carries the id of the load that wrote it, and the last thing a load
does is to add its id to the log.  Readers take the rows of logged loads only, so
a load that stopped anywhere leaves nothing that counts, and can be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.joins import dim_merge
from civicstar.star import (
    LOAD_COUNT_SCHEMA,
    LOAD_ID,
    LOG,
    LOG_SCHEMA,
    REJECT_SCHEMA,
    STAR_SCHEMAS,
    STAR_TABLES,
    SUM_SCHEMA,
    UNREADABLE_SCHEMA,
    Star,
    conform,
    empty,
    exists,
    finished_loads,
    read_stored,
)

DIM_KEYS = {"dim_geo": "geo_code", "dim_time": "year", "dim_indicator": "indicator_code"}
SCHEMAS = {
    **STAR_SCHEMAS,
    "rejects": REJECT_SCHEMA,
    "load_counts": LOAD_COUNT_SCHEMA,
    "unreadable_files": UNREADABLE_SCHEMA,
    "fact_sums": SUM_SCHEMA,
}


class StarStore:
    """Star tables at ``<root>/<table>.parquet``, where ``read_star`` finds them.

    With ``base``, another star's rows come before the stored ones in every
    table; they are read where they are, and only new rows are written here.
    """

    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")
        self.load_id: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return exists(self.spark, self.path(name), SCHEMAS[name])

    def log(self) -> DataFrame:
        """The finished loads."""
        found = finished_loads(self.spark, self.root)
        return empty(self.spark, LOG_SCHEMA) if found is None else found

    @contextmanager
    def load(self, replaces: bool = False, summed: list[str] = []) -> Iterator[None]:
        """Everything written inside is one load, which counts once it has ended without an error.

        A load inside another is part of it.  One that ``replaces`` the star makes all earlier ones void.
        """
        if self.load_id:
            yield
            return
        self.load_id = uuid.uuid4().hex
        try:
            yield
            entry = self.spark.createDataFrame([(self.load_id, datetime.now(timezone.utc), summed)], LOG_SCHEMA)
            entry.coalesce(1).write.mode("overwrite" if replaces else "append").parquet(self.path(LOG))
        finally:
            self.load_id = None

    def stored(self, name: str) -> DataFrame:
        """Rows stored here by finished loads and by the one that is running, with their ``load_id``."""
        loads = [r[LOAD_ID] for r in self.log().select(LOAD_ID).collect()]
        return read_stored(self.spark, self.root, name, SCHEMAS[name], [*loads, *filter(None, [self.load_id])])

    def read(self, name: str) -> DataFrame:
        """All rows of a table: those of the base, then those stored here."""
        based = self.base is not None and name in STAR_TABLES
        if based and not self.exists(name):
            return self.base.table(name)
        stored = self.stored(name).drop(LOAD_ID)
        return self.base.table(name).unionByName(stored) if based else stored

    def read_star(self) -> Star:
        return Star(**{name: self.read(name) for name in STAR_TABLES})

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        rows = conform(df, SCHEMAS[name]).withColumn(LOAD_ID, F.lit(self.load_id).cast("string"))
        if name == "fact_measurements":
            # Year partitions let 'since' filters skip whole folders.  Rows are dealt by
            # year first, large years in several parts, so files follow the data's size.
            writer = rows.hint("rebalance", "year").write.mode(mode).partitionBy("year")
        else:
            writer = rows.write.mode(mode)
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        with self.load():
            self._write(name, df, "append")

    def ensure(self) -> DataFrame:
        """Create every missing star table empty with its schema; report (table_name, created, rows)."""
        report = []
        for name in STAR_TABLES:
            created = not self.exists(name)
            if created:
                self._write(name, empty(self.spark, SCHEMAS[name]), "ignore")
            report.append((name, created))
        parts = [
            self.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(created).alias("created"), "rows"
            )
            for name, created in report
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def replace(self, star: Star, rejects: DataFrame | None = None) -> None:
        """Overwrite all four tables (dimensions first, then facts) and the rejects.

        After a stop, tables not written yet are empty to readers until the next run.
        """
        with self.load(replaces=True):
            for name in STAR_TABLES:
                self._write(name, star.table(name), "overwrite")
            if rejects is not None:
                self._write("rejects", rejects, "overwrite")

    def merge_dimension(self, name: str, incoming: DataFrame) -> None:
        """Append the incoming rows whose key the stored dimension lacks.

        ``incoming`` holds one row per key (first-wins already applied).  The
        rows to add are computed against the stored keys and appended as new
        files; stored rows are never rewritten, and a rerun adds nothing.
        """
        if self.base is None and not self.exists(name):
            self._write(name, empty(self.spark, SCHEMAS[name]), "ignore")
        new_rows = dim_merge(self.read(name), conform(incoming, SCHEMAS[name]), DIM_KEYS[name])
        self.append(name, new_rows)

    def append_facts(self, facts: DataFrame) -> None:
        self.append("fact_measurements", facts)
