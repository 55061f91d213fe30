"""Loading movie landings as they arrive, with Structured Streaming.

Landings (``batch_id``, ``object_key``, ``landed_at``, ``body``) arrive as
Parquet files in a landing folder. Each micro-batch is one increment of a
:class:`lakelane.sources.live_index.LiveIndex`: for every object key and
position the element of the latest landing, by ``(landed_at, batch_id)``, wins,
and text postings, exact values and field statistics follow it. A replayed
landing or micro-batch changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakelane.sources.live_index import LiveIndex

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def run_incremental_document_load(spark: SparkSession, landing: str, target: str, checkpoint: str) -> LiveIndex:
    """Take all newly arrived landings under ``landing`` into the index under ``target``."""
    index = LiveIndex(spark, target)
    # Micro-batches are numbered per checkpoint.
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def take_in(batch: DataFrame, batch_id: int) -> None:
        LiveIndex(batch.sparkSession, target).apply(batch, f"{stream_name}-{batch_id:08d}")

    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return index
