"""Streaming ingestion of call-log CSV files.

``ingest_prepared`` appends every arriving file's rows, prepared exactly as
the batch preparation does, to a Parquet table. The file sink commits each
micro-batch's files to a log in the table folder, and the source records the
files of each batch in the checkpoint, so after a restart neither a file nor
a batch is counted twice; readers of the table see committed batches only.

``type_counts`` and ``daily_counts`` keep running counts per call type and per
incident day. Counts live in the query's state store, checkpointed with it, and
a row counts however late it arrives. Every micro-batch writes all counts as one
file that replaces the oldest of a few snapshots, so a reader of the newest one
never sees it change or half written.

Files are read whatever their age. Spark remembers the path of every file read,
so the driver's memory grows with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.fire_calls import FIRE_CALLS_DDL, incident_date, prepare
from tessera.sources.readers import NULL_MARKER, read_parquet

# Files per micro-batch: a backlog is taken in bounded batches, so a restart
# repeats at most one batch of work.
DEFAULT_FILES_PER_BATCH = 1000

# Snapshots of running counts that are kept.
SNAPSHOTS = 3


def _arriving_calls(spark: SparkSession, incoming: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(FIRE_CALLS_DDL).option("header", True).option("nullValue", NULL_MARKER)
    # By default, files a week older than the newest one would be passed over.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(incoming)


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def ingest_prepared(
    spark: SparkSession,
    incoming: str,
    table_path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Start appending prepared rows of the CSV files arriving in ``incoming``
    to the Parquet table at ``table_path``.

    With ``once=True`` the query processes every file present and stops;
    otherwise it checks for new files every ``interval``. Progress is kept in
    ``checkpoint``; start again with the same folders to resume.
    """
    prepared = prepare(_arriving_calls(spark, incoming, max_files_per_trigger))
    writer = (
        prepared.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, interval).start(table_path)


def _keep_counts(counts: DataFrame, counts_path: str, checkpoint: str, once: bool, interval: str) -> StreamingQuery:
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # coalesce(1) would make one task update every partition of the state.
        rows = batch.withColumn("batch_id", F.lit(batch_id)).repartition(1)
        rows.write.mode("overwrite").parquet(f"{counts_path.rstrip('/')}/snapshot={batch_id % SNAPSHOTS}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
    )
    return _trigger(writer, once, interval).start()


def type_counts(
    spark: SparkSession,
    incoming: str,
    counts_path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Start keeping the number of rows per non-NULL call type of the CSV files
    arriving in ``incoming``; read it with :func:`stored_counts`."""
    calls = _arriving_calls(spark, incoming, max_files_per_trigger)
    counts = calls.where(F.col("CallType").isNotNull()).groupBy("CallType").agg(F.count(F.lit(1)).alias("count"))
    return _keep_counts(counts, counts_path, checkpoint, once, interval)


def daily_counts(
    spark: SparkSession,
    incoming: str,
    counts_path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Start keeping the number of rows per incident day of the CSV files
    arriving in ``incoming``; read it with :func:`stored_counts`. State is one
    number per day. Rows without a readable date belong to no day."""
    calls = _arriving_calls(spark, incoming, max_files_per_trigger)
    days = calls.select(incident_date().cast("date").alias("day")).where(F.col("day").isNotNull())
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("count"))
    return _keep_counts(counts, counts_path, checkpoint, once, interval)


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with ``once=True`` to finish, raising its
    error if it failed."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("streaming query did not catch up in time")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stored_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest snapshot of running counts."""
    snapshots = read_parquet(spark, counts_path)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id", "snapshot")
