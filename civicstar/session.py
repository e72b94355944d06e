"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting) and
# Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "civicstar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (the context's checkpoint directory, else
    ``spark.checkpoint.dir``).  Where neither is set, a ``_checkpoints`` folder
    inside the warehouse root is used: the storage jobs already write their
    tables to, never a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Used after the expensive de-duplicating shuffle of a load: every later output
    reads the written rows, so a lost executor costs a re-read, not a re-parse
    and re-shuffle of the raw input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps read the file instead of computing ``df`` again, each only the
    columns it needs, and a lost executor costs no more than another read.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process found it.

    Needed when the package is neither installed nor on PYTHONPATH.  Workers on
    machines without that folder need it installed or passed with --py-files.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def is_default_on_cluster(master: str, folder: str) -> bool:
    """Whether ``folder`` is the ``spark-warehouse`` of the working directory although executors run elsewhere."""
    one_process = master == "local" or master.startswith("local[")
    return not one_process and folder.removeprefix("file:").replace("//", "") == f"{os.getcwd()}/spark-warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their star tables when no path is given.

    ``spark.civicstar.warehouse`` wins; otherwise a ``civicstar`` folder inside
    Spark's own warehouse directory (``spark.sql.warehouse.dir``) is used.  On a
    cluster Spark's default for the latter may lie on the driver's own disk, where
    executors cannot write, so the folder that ``spark.checkpoint.dir`` names for all
    of them is used in its place.  Without any of the three there is no shared folder.
    """
    root = spark.conf.get("spark.civicstar.warehouse", None)
    if not root:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if is_default_on_cluster(spark.sparkContext.master, folder):
            folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            if not folder:
                raise ValueError(
                    "set spark.civicstar.warehouse, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all executors share"
                )
        root = f"{folder.rstrip('/')}/civicstar"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the warehouse root."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
