"""Synthetic taxi trips of any size, generated on the executors.

Rows are ``spark.range(n)`` ids; every column is a pure function of the seed,
the column name and the row id (see :mod:`lakelane.functions.randomness`), so
generation needs no shuffle and gives the same table for any split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelane.functions import randomness as R
from lakelane.functions import trips as TR

DEFAULT_ROWS = 10_000
DEFAULT_SEED = 42
DEFAULT_START = "2024-01-01 00:00:00"
ROWS_PER_PARTITION = 2_000_000

# Pickups fall on whole minutes within this many hours after the start.
PICKUP_HOURS = 720
# Trips last at least this many whole minutes and less than the upper bound.
DURATION_MINUTES = (5, 60)

# Categorical columns: (values, weights); None means evenly.
CATEGORIES = {
    "vendorid": ([1, 2], None),
    "passenger_count": ([1, 2, 3, 4, 5, 6], [0.5, 0.3, 0.1, 0.05, 0.03, 0.02]),
    "ratecodeid": ([1, 2, 3, 4, 5], [0.85, 0.05, 0.05, 0.03, 0.02]),
    "store_and_fwd_flag": (["N", "Y"], [0.95, 0.05]),
    "payment_type": ([1, 2, 3, 4], [0.7, 0.25, 0.03, 0.02]),
    "extra": ([0.0, 0.5, 1.0], [0.7, 0.2, 0.1]),
    "tolls_amount": ([0.0, 5.76, 8.5], [0.8, 0.1, 0.1]),
    "congestion_surcharge": ([0.0, 2.5], [0.3, 0.7]),
    "airport_fee": ([0.0, 1.25], [0.9, 0.1]),
}

# Fixed charges of every generated trip.
MTA_TAX = 0.5
IMPROVEMENT_SURCHARGE = 0.3

TRIP_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

CATEGORY_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "extra",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
NUMBER_COLUMNS = ("trip_distance", "pulocationid", "dolocationid", "fare_amount", "tip_amount")
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def row_ids(spark: SparkSession, n: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    parts = max(1, -(-int(n) // rows_per_partition))
    return spark.range(0, int(n), 1, parts).withColumnRenamed("id", "row_id")


def time_columns(seed: int, start: str) -> dict[str, Column]:
    hours = R.uniform_int(R.uniform(seed, "pickup_hour"), 0, PICKUP_HOURS)
    minutes = R.uniform_int(R.uniform(seed, "pickup_minute"), 0, 60)
    duration = R.uniform_int(R.uniform(seed, "duration_minute"), *DURATION_MINUTES)
    pickup = F.timestamp_add("MINUTE", minutes, F.timestamp_add("HOUR", hours, F.lit(start).cast("timestamp_ntz")))
    return {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": F.timestamp_add("MINUTE", duration, pickup)}


def category_columns(seed: int) -> dict[str, Column]:
    return {name: R.choice(R.uniform(seed, name), *CATEGORIES[name]) for name in CATEGORY_COLUMNS}


def number_columns(seed: int) -> dict[str, Column]:
    return {
        "trip_distance": F.bround(R.exponential(R.uniform(seed, "trip_distance"), 3.0), 2),
        "pulocationid": R.uniform_int(R.uniform(seed, "pulocationid"), 1, 265),
        "dolocationid": R.uniform_int(R.uniform(seed, "dolocationid"), 1, 265),
        "fare_amount": F.bround(R.uniform_real(R.uniform(seed, "fare_amount"), 5.0, 50.0), 2),
        "tip_amount": F.bround(R.uniform_real(R.uniform(seed, "tip_amount"), 0.0, 10.0), 2),
    }


def _typed(df: DataFrame, columns: tuple[str, ...], schema: T.StructType | None) -> DataFrame:
    types = {f.name.lower(): f.dataType for f in schema.fields} if schema is not None else {}
    return df.select(
        "row_id", *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns]
    )


def generate_times(spark, n=DEFAULT_ROWS, seed=DEFAULT_SEED, start=DEFAULT_START, schema=None) -> DataFrame:
    return _typed(row_ids(spark, n).withColumns(time_columns(seed, start)), TIME_COLUMNS, schema)


def generate_categories(spark, n=DEFAULT_ROWS, seed=DEFAULT_SEED, schema=None) -> DataFrame:
    return _typed(row_ids(spark, n).withColumns(category_columns(seed)), CATEGORY_COLUMNS, schema)


def generate_numbers(spark, n=DEFAULT_ROWS, seed=DEFAULT_SEED, schema=None) -> DataFrame:
    return _typed(row_ids(spark, n).withColumns(number_columns(seed)), NUMBER_COLUMNS, schema)


def generate_trips(spark, n=DEFAULT_ROWS, seed=DEFAULT_SEED, start=DEFAULT_START, schema=None) -> DataFrame:
    """The full 19-column trip table; ``total_amount`` is the exact sum of the charges."""
    cols = time_columns(seed, start) | category_columns(seed) | number_columns(seed)
    cols |= {"mta_tax": F.lit(MTA_TAX), "improvement_surcharge": F.lit(IMPROVEMENT_SURCHARGE)}
    df = row_ids(spark, n).withColumns(cols).withColumn("total_amount", TR.exact_total())
    return _typed(df, TRIP_COLUMNS, schema)


def preview(df: DataFrame, by: str = "row_id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``by`` (a per-partition top-n, then a merge)."""
    return df.orderBy(F.col(by).asc()).limit(n)
