"""Trip operators: cleaning, enrichment, hourly roll-up and audits.

Each function maps DataFrames to a DataFrame and composes with
``DataFrame.transform``. None collects rows; aggregates run as partial
(map-side) plus final hash aggregates, so a hot pickup zone or file only
grows the partial aggregate of the tasks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelane.functions import trips as T

HOURLY_COLUMNS = (
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "avg_distance",
    "avg_fare",
    "total_revenue",
    "total_passengers",
    "trip_count",
)
# Stored with an hour's statistics: what they were computed from, so that further trips can be added.
HOUR_SUMS = "_sums"
_MONEY_SUMS = ("dist", "fare", "rev")
# Whole rows that one task compares with each other.
ROWS_PER_PART = 250_000


def clean(df: DataFrame) -> DataFrame:
    """Rows whose tested columns are all above zero; every column kept."""
    return df.filter(T.keep_condition())


def quarantine(df: DataFrame) -> DataFrame:
    """Rows the cleaning rule drops, with the list of failed tested columns."""
    failed = T.failed_checks()
    return df.withColumn("failed", failed).filter(F.size("failed") > 0)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add pickup year, month, day of month and hour (ints, NULL for NULL time)."""
    return df.withColumns(T.calendar_parts())


def enrich(df: DataFrame) -> DataFrame:
    """The detailed table: kept rows plus calendar parts and the two ratios."""
    derived = dict(T.calendar_parts())
    derived["fare_per_mile"] = T.fare_per_mile()
    derived["tip_percentage"] = T.tip_percentage()
    return clean(df).withColumns(derived)


def hour_sums(detail: DataFrame) -> DataFrame:
    """Sums and counts of enriched trips by pickup hour; those of several sets of trips can be added up.

    NULL pickups form one group with NULL keys; sums are exact (see
    :func:`lakelane.functions.trips.exact_sum_parts`).
    """
    aggs = (
        T.exact_sum_parts("trip_distance", "dist")
        + T.exact_sum_parts("fare_amount", "fare")
        + T.exact_sum_parts("total_amount", "rev")
        + [
            F.sum("passenger_count").alias("pax"),
            F.count("vendorid").alias("trip_count"),
        ]
    )
    return detail.groupBy(*T.HOUR_KEYS).agg(*aggs)


def hourly_from_sums(sums: DataFrame, *keep: str) -> DataFrame:
    """The hourly table from its sums. ``trip_count`` counts non-NULL vendors and is not the denominator of the means."""
    return sums.select(
        *T.HOUR_KEYS,
        T.exact_mean("dist").alias("avg_distance"),
        T.exact_mean("fare").alias("avg_fare"),
        T.exact_sum("rev").alias("total_revenue"),
        F.col("pax").try_cast("bigint").alias("total_passengers"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
        *keep,
    )


def hourly_from_detail(detail: DataFrame) -> DataFrame:
    """Roll enriched trips up by pickup hour."""
    return hourly_from_sums(hour_sums(detail))


def extendable_hours(sums: DataFrame) -> DataFrame:
    """The hourly table with its sums in one more column; sums of the same hour are added up."""
    names = [c for c in sums.columns if c not in T.HOUR_KEYS]
    total = sums.groupBy(*T.HOUR_KEYS).agg(*[F.sum(c).alias(c) for c in names])
    # Sums of decimals gain digits, which files of one table must not differ in.
    total = total.withColumns({f"{p}_dec": F.col(f"{p}_dec").cast("decimal(38,2)") for p in _MONEY_SUMS})
    keyed = total.select(*T.HOUR_KEYS, F.struct(*names).alias(HOUR_SUMS))
    return hourly_from_sums(keyed.select(*T.HOUR_KEYS, f"{HOUR_SUMS}.*", HOUR_SUMS), HOUR_SUMS)


def hourly_stats(trips: DataFrame) -> DataFrame:
    """Clean raw trips and roll them up by pickup hour."""
    needed = ["vendorid", T.PICKUP, "passenger_count", "trip_distance", "fare_amount", "total_amount"]
    return hourly_from_detail(with_calendar(clean(trips.select(*needed))))


def row_audit(df: DataFrame) -> DataFrame:
    """One row: rows read and rows kept by the cleaning rule."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(T.is_kept()).cast("bigint").alias("rows_kept"),
    )


def dataset_profile(df: DataFrame, ts: str = T.PICKUP) -> DataFrame:
    """One row: row count and the earliest and latest non-NULL pickup."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(ts).alias("min_pickup"),
        F.max(ts).alias("max_pickup"),
    )


def with_total(df: DataFrame) -> DataFrame:
    """Add ``computed_total``: the exact sum of the eight charges."""
    return df.withColumn("computed_total", T.exact_total())


def total_mismatch_report(df: DataFrame) -> DataFrame:
    """Per source file: trips, trips with all eight charges, and mismatching totals."""
    computed = T.exact_total()
    parts_known = F.lit(True)
    for p in T.CHARGE_COLUMNS:
        parts_known = parts_known & F.col(p).isNotNull()
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(parts_known).cast("bigint").alias("with_parts"),
        F.count_if(T.total_mismatch(computed, F.col("total_amount"))).cast("bigint").alias("mismatches"),
    )


def misfiled(df: DataFrame) -> DataFrame:
    """Trips whose pickup month is not their landing folder's month, counted.

    A NULL pickup is always misfiled. Landing year and month are compared as
    integers and reported as the strings they are.
    """
    parts = T.calendar_parts()
    py, pm = parts["pickup_year"], parts["pickup_month"]
    same = (py == F.col("year").try_cast("int")) & (pm == F.col("month").try_cast("int"))
    return (
        df.select("year", "month", py.alias("pickup_year"), pm.alias("pickup_month"))
        .filter(~F.coalesce(same, F.lit(False)))
        .groupBy("year", "month", "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def touched_months(increment: DataFrame) -> DataFrame:
    """Pickup months holding kept rows of an increment, with their row counts."""
    parts = T.calendar_parts()
    return (
        clean(increment)
        .select(parts["pickup_year"].alias("pickup_year"), parts["pickup_month"].alias("pickup_month"))
        .groupBy("pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )


def file_row_audit(files: DataFrame, trips: DataFrame, dataset: str = "trip_records") -> DataFrame:
    """Per listed file of ``dataset``: arrival time, rows read and rows kept.

    Trips are aggregated per file first (map-side partial counts), so the
    join sees one row per file however large or skewed the files are.
    """
    per_file = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(T.is_kept()).cast("bigint").alias("rows_kept"),
    )
    listed = files.filter(F.col("dataset") == dataset).select("file_key", "landed_at")
    joined = listed.join(per_file, listed.file_key == per_file.source_file, "left")
    return joined.select(
        "file_key",
        "landed_at",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so only k rows reach one task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def busiest_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup hours with the highest revenue; ties go to the earlier hour."""
    keyed = hourly.filter(F.col("pickup_year").isNotNull())
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(c).asc() for c in T.HOUR_KEYS]
    return ranked_top(keyed, order, k)


def pickup_zone_stats(trips: DataFrame) -> DataFrame:
    """Per pickup zone, over kept trips: trips, revenue, mean fare and mean distance.

    A zone holding a large share of all trips only grows the map-side partial
    aggregates; the shuffle carries one row per zone and task.
    """
    kept = clean(trips.select("pulocationid", "vendorid", "passenger_count", "trip_distance", "fare_amount", "total_amount"))
    aggs = (
        T.exact_sum_parts("trip_distance", "dist")
        + T.exact_sum_parts("fare_amount", "fare")
        + T.exact_sum_parts("total_amount", "rev")
        + [F.count(F.lit(1)).alias("trips")]
    )
    return kept.groupBy("pulocationid").agg(*aggs).select(
        "pulocationid",
        "trips",
        T.exact_sum("rev").alias("total_revenue"),
        T.exact_mean("fare").alias("avg_fare"),
        T.exact_mean("dist").alias("avg_distance"),
    )


def duplicate_report(trips: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landed file: rows, distinct rows and rows that repeat an earlier identical row.

    Rows are compared on every column (NULLs and NaNs compare equal here).
    Nearly every row is a group of its own, so they are dealt out by a hash of the
    whole row into parts of bounded size, and each task counts within its part.
    """
    parts = -(-trips.count() // ROWS_PER_PART) or 1
    dealt = trips.withColumn("_part", F.pmod(F.xxhash64(*trips.columns), F.lit(parts)).cast("int"))
    per_row = dealt.repartitionById(parts, "_part").groupBy("_part", *trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(file_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )
