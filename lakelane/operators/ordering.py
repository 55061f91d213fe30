"""Distributed running totals in a global order.

A running sum ordered by a key is usually written as a window with no
partitioning, which moves every row into one task. Here rows are
range-partitioned by the key, each partition sums locally, and only one
total per partition (bounded by the partition count) is combined into
partition offsets, which are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelane.session import materialize


def running_offsets(
    df: DataFrame,
    order_by: list[str],
    value: str,
    out: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come before each row.

    Rows are ordered by ``order_by``, which must be unique per row. The
    range-partitioned rows are written once to the shared folder so that
    partition ids and totals come from one and the same partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, n_parts), *order_by)
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = materialize(ranged, "ranges")
    before = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_part", F.coalesce(F.sum("_total").over(earlier_parts), F.lit(0)).alias("_base"))
    return (
        local.join(F.broadcast(bases), "_part")
        .withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_base")
    )
