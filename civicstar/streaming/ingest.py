"""Streaming loads of landed export lines and stored air-quality responses.

Both jobs read a landing folder as a file stream, keep their progress in a
checkpoint folder, and write each micro-batch to its own folder named after
the batch id.  A batch that is replayed after a restart rewrites the same
folder with the same rows, so nothing is lost or doubled; readers never see a
path being overwritten that they are reading, because finished batch folders
are never touched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.text import DIGITS_PATTERN, base_name
from civicstar.session import new_run_folder
from civicstar.sources import exports, responses
from civicstar.star import FACT_SCHEMA, conform, read_star, table_path


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream; ``path`` is one file or a folder of part files.

    All files that wait go into one batch unless ``max_files`` limits it.
    """
    table = spark.read.parquet(path)
    folder, name = path.rsplit("/", 1)
    stream = spark.readStream.schema(table.schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    if all(file.rsplit("/", 1)[1] == name for file in table.inputFiles()):
        # A stream reads folders: a single file is picked from its own by name.
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(path)


def _run(spark: SparkSession, query_writer, checkpoint: str) -> None:
    """Process what has landed; state is kept on disk by RocksDB, as it grows with all lines ever seen."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_exports(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Turn a stream of export lines into facts under ``target``/batch=<id>.

    A line delivered twice (same file_path and row_no) is kept once, also
    across batches and restarts: the de-duplication state lives in the
    checkpoint.  Roles are bound from the header every line carries.
    """
    exports_only = lines.where(base_name(F.col("file_path")).endswith(exports.EXPORT_SUFFIX))
    unique = exports_only.dropDuplicates(["file_path", "row_no"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        facts = exports.export_facts(exports.observations(batch))
        conform(facts, FACT_SCHEMA).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        batch.unpersist()

    _run(lines.sparkSession, unique.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def stream_latest_aqi(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the latest air-quality response per query name under ``target``/batch=<id>.

    Streaming aggregation in update mode: each batch writes only the query
    names whose latest response changed.  A late response with an older
    fetched_at never wins, whatever order rows arrive in.
    """
    latest = (
        stream.where(F.col("service") == "aqi")
        .groupBy("query_name")
        .agg(
            F.max_by(F.struct("response_id", "fetched_at", "body"), F.struct("fetched_at", "response_id")).alias("r")
        )
        .select("query_name", "r.response_id", "r.fetched_at", "r.body")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(stream.sparkSession, latest.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def stream_daily_aqi(stream: DataFrame, target: str, checkpoint: str, patience: str = "2 days") -> None:
    """Add up air-quality readings per query name and day as responses arrive.

    Each batch writes its own sums under ``target``/sums, and the newest stamp it
    saw under ``target``/newest; nothing is kept in memory from one batch to the next.  A day
    is closed once an earlier batch held a response stamped more than ``patience``
    after the day's end.  Readings of closed days count as well, and are also
    listed under ``target``/late.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        responses.daily_sums(batch).write.mode("overwrite").parquet(f"{target}/sums/batch={batch_id}")
        batch.agg(F.max("fetched_at").alias("newest")).write.mode("overwrite").parquet(f"{target}/newest/batch={batch_id}")
        # A batch that is run again after a stop sees the same earlier batches, so it finds the same readings late.
        earlier = spark.read.schema("newest TIMESTAMP, batch BIGINT").parquet(f"{target}/newest").where(F.col("batch") < batch_id)
        newest = earlier.agg(F.unix_micros(F.max("newest"))).first()[0]
        day = responses.utc_day(F.col("fetched_at"))
        end = (F.unix_date(day) + 1).cast("bigint") * 86_400_000_000
        closed = F.timestamp_micros(end) + F.expr(f"INTERVAL {patience}") < F.timestamp_micros(F.lit(newest).cast("bigint"))
        late = responses.aqi_readings(batch).where(F.col("aqi_text").rlike(DIGITS_PATTERN) & closed)
        late.withColumn("day", day).write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}")

    _run(spark, stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """All finished batch folders under ``target``."""
    return spark.read.schema(schema).parquet(target)


def sdmx_stream_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load landed export lines as a stream into facts; returns all facts written.

    Facts and progress are kept in ``target``, by default a new folder; a later
    call with the same one loads only what has landed since.
    """
    run = target or new_run_folder(spark, "sdmx_stream_load")
    stream = landing_stream(spark, table_path(data_dir, "sdmx_rows"))
    stream_exports(stream, f"{run}/fact_measurements", f"{run}/_checkpoint")
    return conform(read_batches(spark, f"{run}/fact_measurements", FACT_SCHEMA), FACT_SCHEMA)


def aqi_stream_ingest(
    spark: SparkSession, data_dir: str, year: int = 2025, target: str | None = None
) -> DataFrame:
    """Air-quality facts kept current from a stream of stored responses; returns the current facts.

    Readings and progress are kept in ``target``, by default a new folder.
    """
    run = target or new_run_folder(spark, "aqi_stream_ingest")
    stream = landing_stream(spark, table_path(data_dir, "api_responses"))
    stream_latest_aqi(stream, f"{run}/latest", f"{run}/_checkpoint")
    landed = spark.read.parquet(f"{run}/latest").withColumn("service", F.lit("aqi"))
    latest = responses.latest_per_key(landed.select("query_name", "response_id", "fetched_at", "body", "service"), ["query_name"])
    dim_geo = read_star(spark, data_dir).dim_geo
    return responses.aqi_facts(responses.aqi_lookup(dim_geo, latest), year)


def aqi_daily_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Mean air quality of each place and day from a stream of stored responses, late ones included.

    Sums, late readings and progress are kept in ``target``, by default a new
    folder; a later call with the same one reads only what has landed since.
    """
    run = target or new_run_folder(spark, "aqi_daily_stream")
    stream_daily_aqi(landing_stream(spark, table_path(data_dir, "api_responses")), run, f"{run}/_checkpoint")
    sums = read_batches(spark, f"{run}/sums", "query_name STRING, day DATE, s DOUBLE, n BIGINT")
    return responses.place_days(read_star(spark, data_dir).dim_geo, sums).select(
        "geo_code", "day", (F.col("s") / F.col("n")).alias("value"), F.col("n").alias("readings")
    )
