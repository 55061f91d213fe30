"""Structured Streaming over landed trip files.

Landed files sit under ``<landing>/<folder>/year=YYYY/month=MM/<file>/``; a
file stream over ``<landing>/<folder>`` sees each new file once, with
``year``/``month`` from the path. Every run uses ``trigger(availableNow=True)``:
it processes all files that arrived since the last successful run and stops,
and the checkpoint records progress only after the batch's output is
committed. A run with no new file processes nothing; a restart resumes from
the checkpoint without rereading or skipping files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelane.functions import trips as TR
from lakelane.operators import trips as ops
from lakelane.plans import incremental, trip_etl
from lakelane.session import materialize
from lakelane.sources.lake import PARTITION_COLUMNS

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parts of the hourly state, one row per hour: each is loaded and stored in every run, however small it is.
STATE_PARTITIONS = 8


def landing_schema(data_schema: T.StructType) -> T.StructType:
    """A trip table's schema as read from landed files: data columns, then string ``year`` and ``month``."""
    fields = [f for f in data_schema.fields if f.name.lower() not in PARTITION_COLUMNS]
    return T.StructType(fields + [T.StructField(p, T.StringType(), True) for p in PARTITION_COLUMNS])


def trip_file_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Rows of files landed under ``landing``; ``schema`` gives the columns and their order.

    ``year`` and ``month`` come from the folder names and are returned where
    ``schema`` places them.
    """
    reader = spark.readStream.schema(landing_schema(schema)).option("basePath", landing)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing).select(*schema.fieldNames())


def _run(writer, checkpoint: str) -> None:
    _finish(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_incremental_scan(
    spark: SparkSession, landing: str, schema: T.StructType, sink: str, checkpoint: str
) -> None:
    """Copy rows of newly landed files to the Parquet ``sink`` (exactly once)."""
    stream = trip_file_stream(spark, landing, schema)
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def run_incremental_etl(
    spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str
) -> None:
    """Merge each increment of newly landed files into ``<target>/detailed`` and ``hourly_stats``.

    Increments are known by the checkpoint folder and their number, so a new
    checkpoint over files that were merged before needs a new target.
    """
    detail_path = f"{target.rstrip('/')}/detailed"
    hourly_path = f"{target.rstrip('/')}/hourly_stats"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            increment_id = f"{checkpoint}#{batch_id}"
            incremental.apply_increment(batch.sparkSession, batch, detail_path, hourly_path, increment_id)
        finally:
            batch.unpersist()

    stream = trip_file_stream(spark, landing, schema)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def streaming_hourly(stream: DataFrame) -> DataFrame:
    """Hourly roll-up of a trip stream, kept in state for every hour ever seen.

    No watermark: late rows still update their hours. State holds one row
    per pickup hour, so it grows with the covered time span, not with trips.
    """
    kept = ops.with_calendar(ops.clean(stream.select(*trip_etl.HOURLY_INPUT[:5], TR.PICKUP)))
    aggs = (
        TR.exact_sum_parts("trip_distance", "dist")
        + TR.exact_sum_parts("fare_amount", "fare")
        + TR.exact_sum_parts("total_amount", "rev")
        + [F.sum("passenger_count").alias("pax"), F.count("vendorid").alias("trip_count")]
    )
    return kept.groupBy(*TR.HOUR_KEYS).agg(*aggs).select(
        *TR.HOUR_KEYS,
        TR.exact_mean("dist").alias("avg_distance"),
        TR.exact_mean("fare").alias("avg_fare"),
        TR.exact_sum("rev").alias("total_revenue"),
        F.col("pax").try_cast("bigint").alias("total_passengers"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
    )


def merge_hours(spark: SparkSession, updated: DataFrame, hourly_path: str) -> None:
    """Write updated hour rows, rewriting only the months they fall in."""
    months = [tuple(r) for r in updated.select(*TR.MONTH_KEYS).distinct().collect()]
    if not months:
        return
    rows = updated
    if incremental.path_exists(spark, hourly_path):
        earlier = spark.read.parquet(hourly_path).filter(incremental.month_filter(months))
        cond = [earlier[k].eqNullSafe(updated[k]) for k in TR.HOUR_KEYS]
        kept = earlier.join(updated, cond, "left_anti").select(*ops.HOURLY_COLUMNS)
        rows = kept.unionByName(updated.select(*ops.HOURLY_COLUMNS))
    trip_etl.write_hourly(materialize(rows, "hourly-months"), hourly_path, replace="touched")


def run_streaming_hourly(
    spark: SparkSession, landing: str, schema: T.StructType, hourly_path: str, checkpoint: str
) -> None:
    """Keep ``hourly_path`` current with all landed files; state lives in the checkpoint.

    The first run of a checkpoint fixes the number of its state partitions.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # Written once, as every further read of the batch would load and store the state again.
        merge_hours(batch.sparkSession, materialize(batch, "updated-hours"), hourly_path)

    agg = streaming_hourly(trip_file_stream(spark, landing, schema))
    writer = agg.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    # A stream takes over the session's settings when it starts.
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), STATE_PARTITIONS)))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
    _finish(query)
