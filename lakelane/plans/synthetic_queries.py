"""Named synthetic-trip queries.

The generated table follows the names and types of the landed trip table's
first 19 columns (read from its schema only; its rows never change the
output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakelane.operators import synth as S
from lakelane.plans.sample_data import run_sample_data_job
from lakelane.session import fresh_dir
from lakelane.sources.tables import read_trips


def trip_schema(spark: SparkSession, folder: str) -> T.StructType:
    return T.StructType(read_trips(spark, folder).schema.fields[: len(S.TRIP_COLUMNS)])


def generate_trips(spark: SparkSession, folder: str) -> DataFrame:
    return S.generate_trips(spark, schema=trip_schema(spark, folder))


def generate_times(spark: SparkSession, folder: str) -> DataFrame:
    return S.generate_times(spark, schema=trip_schema(spark, folder))


def generate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return S.generate_categories(spark, schema=trip_schema(spark, folder))


def generate_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return S.generate_numbers(spark, schema=trip_schema(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return S.preview(generate_trips(spark, folder))


def sample_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job into a fresh folder; return the generated table read back from Parquet."""
    report = run_sample_data_job(spark, fresh_dir(spark, "sample_data"), schema=trip_schema(spark, folder))
    return spark.read.parquet(report.parquet_path)
