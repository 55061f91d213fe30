"""The sample-data job: generate synthetic trips, write CSV and Parquet, report.

Generation runs on the executors; the CSV and Parquet copies are written
from the same generated rows, and the report (preview, row count, pickup
range) is computed from the written Parquet copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T

from lakelane.operators import synth as S
from lakelane.operators.trips import dataset_profile
from lakelane.sources import sinks


@dataclass(frozen=True)
class SampleDataReport:
    csv_path: str
    parquet_path: str
    preview: list[Row]
    row_count: int
    min_pickup: object
    max_pickup: object


def run_sample_data_job(
    spark: SparkSession,
    target: str,
    n: int = S.DEFAULT_ROWS,
    seed: int = S.DEFAULT_SEED,
    start: str = S.DEFAULT_START,
    schema: T.StructType | None = None,
) -> SampleDataReport:
    trips = S.generate_trips(spark, n, seed, start, schema)
    root = target.rstrip("/")
    parquet_path, csv_path = f"{root}/parquet", f"{root}/csv"
    sinks.write_parquet(trips, parquet_path)
    written = spark.read.parquet(parquet_path)
    sinks.write_csv(written, csv_path)
    profile = dataset_profile(written).first()
    return SampleDataReport(
        csv_path=csv_path,
        parquet_path=parquet_path,
        preview=S.preview(written).collect(),
        row_count=int(profile["row_count"]),
        min_pickup=profile["min_pickup"],
        max_pickup=profile["max_pickup"],
    )
