"""Named trip queries over a folder of landed tables.

Each function takes a session and the folder holding ``trip_records.parquet``
(and its companion tables) and returns a lazy DataFrame. Queries that write
output do so under a fresh folder of the session's shared folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelane.functions import trips as T
from lakelane.operators import trips as ops
from lakelane.plans import incremental, trip_etl
from lakelane.session import fresh_dir
from lakelane.sources import sinks
from lakelane.sources.tables import read_table, read_trips


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean(read_trips(spark, folder))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder).select(T.PICKUP)
    return ops.with_calendar(trips)


def fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    return trips.select("fare_amount", "trip_distance", T.fare_per_mile().alias("fare_per_mile"))


def tip_percentage(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    return trips.select("tip_amount", "fare_amount", T.tip_percentage().alias("tip_percentage"))


def total_amount(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    return trips.select("total_amount", T.exact_total().alias("computed_total"))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    return ops.enrich(read_trips(spark, folder))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_stats(read_trips(spark, folder))


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.row_audit(read_trips(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dataset_profile(read_trips(spark, folder))


def total_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.total_mismatch_report(read_trips(spark, folder))


def misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    return ops.misfiled(read_trips(spark, folder))


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    return ops.busiest_hours(hourly_stats(spark, folder), k=10)


def file_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.file_row_audit(read_table(spark, folder, "trip_files"), read_trips(spark, folder))


def pickup_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pickup_zone_stats(read_trips(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_report(read_trips(spark, folder))


def increment_rows(
    spark: SparkSession, folder: str, landed_from=None, landed_before=None, dataset: str = "trip_records"
) -> DataFrame:
    """Rows of the files of ``dataset`` that landed in ``[landed_from, landed_before)``.

    The file list is one row per landed file; the semi join keeps only trips
    of listed files without shuffling trips when the list is small.
    """
    files = read_table(spark, folder, "trip_files").filter(F.col("dataset") == dataset)
    if landed_from is not None:
        files = files.filter(F.col("landed_at") >= F.lit(landed_from).cast("timestamp_ntz"))
    if landed_before is not None:
        files = files.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    trips = read_trips(spark, folder, dataset)
    listed = trips.join(files.select(F.col("file_key").alias("source_file")), "source_file", "left_semi")
    return listed.select(*trips.columns)


def touched_months(spark: SparkSession, folder: str, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    return ops.touched_months(increment_rows(spark, folder, landed_from=cutoff))


def trip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dropped rows, with their failed checks, to their own table."""
    path = f"{fresh_dir(spark, 'trip_quarantine')}/quarantine"
    sinks.write_parquet(ops.quarantine(read_trips(spark, folder)), path)
    return spark.read.parquet(path)


def detail_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'detail_sink')}/detailed"
    trip_etl.write_detail(ops.enrich(read_trips(spark, folder)), path)
    return trip_etl.read_detail(spark, path)


def hourly_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'hourly_sink')}/hourly_stats"
    trip_etl.write_hourly(hourly_stats(spark, folder), path)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    path = f"{fresh_dir(spark, 'csv_sink')}/trips_csv"
    sinks.write_csv(trips, path)
    return sinks.read_csv(spark, path, trips.schema)


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder)
    path = f"{fresh_dir(spark, 'parquet_sink')}/trips_parquet"
    sinks.write_parquet(trips, path)
    return spark.read.parquet(path)


def trip_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job on the landed trips; return the hourly table it wrote."""
    target = fresh_dir(spark, "trip_etl")
    report = trip_etl.run_trip_etl(spark, f"{folder.rstrip('/')}/trip_records.parquet", target)
    hourly = spark.read.parquet(report.hourly_path)
    return hourly.select(*ops.HOURLY_COLUMNS)


# Result SQL (DuckDB dialect) stating what the trip queries return, used by
# the tests as an independent second implementation. Ratios round half up on
# the shortest decimal form (text, then decimal); money sums are exact
# decimal sums, with NaN carried through.

_KEPT = "passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0"


def _half_up_2(expr: str) -> str:
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE coalesce(CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE), "
        f"round({expr}, 2)) END"
    )


def _ratio_sql(num: str, den: str, scale: str = "") -> str:
    q = f"({num} / {den}){scale}"
    return f"CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL ELSE {_half_up_2(q)} END"


def _exact_total_sql() -> str:
    parts = " + ".join(f"CAST(CAST({p} AS VARCHAR) AS DECIMAL(28,10))" for p in T.CHARGE_COLUMNS)
    return f"CAST(round({parts}, 2) AS DOUBLE)"


def _exact_mean_sql(col: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({col})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(sum(TRY_CAST({col} AS DECIMAL(18,2))) AS DOUBLE) "
        f"/ count({col}) END"
    )


def _exact_sum_sql(col: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({col})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(sum(TRY_CAST({col} AS DECIMAL(18,2))) AS DOUBLE) END"
    )


_CALENDAR_SQL = """CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour"""


def hourly_sql(source: str = "trip_records") -> str:
    return f"""
SELECT {_CALENDAR_SQL},
       {_exact_mean_sql('trip_distance')} AS avg_distance,
       {_exact_mean_sql('fare_amount')} AS avg_fare,
       {_exact_sum_sql('total_amount')} AS total_revenue,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       count(vendorid) AS trip_count
FROM {source}
WHERE {_KEPT}
GROUP BY ALL"""


HOURLY_STATS_SQL = hourly_sql()

CLEAN_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {_KEPT}"

CALENDAR_PARTS_SQL = f"SELECT tpep_pickup_datetime, {_CALENDAR_SQL} FROM trip_records"

FARE_PER_MILE_SQL = (
    f"SELECT fare_amount, trip_distance, {_ratio_sql('fare_amount', 'trip_distance')} AS fare_per_mile "
    "FROM trip_records"
)

TIP_PERCENTAGE_SQL = (
    f"SELECT tip_amount, fare_amount, {_ratio_sql('tip_amount', 'fare_amount', ' * 100')} AS tip_percentage "
    "FROM trip_records"
)

TOTAL_AMOUNT_SQL = f"SELECT total_amount, {_exact_total_sql()} AS computed_total FROM trip_records"

ENRICH_TRIPS_SQL = f"""
SELECT *, {_CALENDAR_SQL},
       {_ratio_sql('fare_amount', 'trip_distance')} AS fare_per_mile,
       {_ratio_sql('tip_amount', 'fare_amount', ' * 100')} AS tip_percentage
FROM trip_records WHERE {_KEPT}"""

ROW_AUDIT_SQL = f"SELECT count(*) AS rows_read, count(*) FILTER (WHERE {_KEPT}) AS rows_kept FROM trip_records"

DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM trip_records"""

_PARTS_KNOWN = " AND ".join(f"{p} IS NOT NULL" for p in T.CHARGE_COLUMNS)

TOTAL_MISMATCH_REPORT_SQL = f"""
WITH t AS (SELECT source_file, total_amount, {_exact_total_sql()} AS computed_total,
                  {_PARTS_KNOWN} AS parts_known FROM trip_records)
SELECT source_file, count(*) AS trips, count(*) FILTER (WHERE parts_known) AS with_parts,
       count(*) FILTER (WHERE computed_total IS NOT NULL AND total_amount IS NOT NULL
                        AND abs(CAST(CAST(computed_total AS VARCHAR) AS DECIMAL(28,10))
                                - CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(28,10))) > 0.005) AS mismatches
FROM t GROUP BY source_file"""

MISFILED_TRIPS_SQL = """
SELECT year, month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips
FROM trip_records
WHERE NOT coalesce(year(tpep_pickup_datetime) = TRY_CAST(year AS INTEGER)
                   AND month(tpep_pickup_datetime) = TRY_CAST(month AS INTEGER), false)
GROUP BY ALL"""

BUSIEST_HOURS_SQL = f"""
WITH h AS ({HOURLY_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_year, pickup_month, pickup_day, pickup_hour)
            AS INTEGER) AS rank, *
FROM h WHERE pickup_year IS NOT NULL
QUALIFY rank <= 10"""

FILE_ROW_AUDIT_SQL = f"""
SELECT f.file_key, f.landed_at, count(t.source_file) AS rows_read,
       count(*) FILTER (WHERE t.source_file IS NOT NULL AND {_KEPT.replace('passenger_count', 't.passenger_count')}) AS rows_kept
FROM trip_files f LEFT JOIN trip_records t ON t.source_file = f.file_key
WHERE f.dataset = 'trip_records'
GROUP BY f.file_key, f.landed_at"""

TOUCHED_MONTHS_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS kept_rows
FROM trip_records
WHERE source_file IN (SELECT file_key FROM trip_files
                      WHERE dataset = 'trip_records' AND landed_at >= TIMESTAMP '2024-03-01 00:00:00')
  AND {_KEPT}
GROUP BY ALL"""

_FAILED_SQL = ", ".join(
    f"CASE WHEN coalesce({c} > 0, false) THEN NULL ELSE '{c}' END" for c in T.TESTED_COLUMNS
)

TRIP_QUARANTINE_SQL = f"""
SELECT *, list_filter([{_FAILED_SQL}], lambda x: x IS NOT NULL) AS failed
FROM trip_records WHERE NOT coalesce({_KEPT}, false)"""

DETAIL_SINK_SQL = f"""
SELECT * EXCLUDE (pickup_year, pickup_month), pickup_year, pickup_month FROM ({ENRICH_TRIPS_SQL})"""

HOURLY_SINK_SQL = f"""
SELECT * EXCLUDE (pickup_year, pickup_month), pickup_year, pickup_month FROM ({HOURLY_STATS_SQL})"""


CUTOFF = "2024-03-01 00:00:00"


def _split_at_cutoff(spark: SparkSession, folder: str, cutoff: str):
    """Detail and hourly tables built from files landed before ``cutoff``, and the later rows."""
    target = fresh_dir(spark, "increment")
    detail_path, hourly_path = f"{target}/detailed", f"{target}/hourly_stats"
    before = increment_rows(spark, folder, landed_before=cutoff)
    trip_etl.write_detail(ops.enrich(before), detail_path)
    trip_etl.write_hourly(trip_etl.hourly_from_written_detail(spark, detail_path), hourly_path)
    return detail_path, hourly_path, increment_rows(spark, folder, landed_from=cutoff)


def hourly_stats_upsert(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Merge files landed from ``cutoff`` on into an hourly table of the earlier files."""
    detail_path, hourly_path, later = _split_at_cutoff(spark, folder, cutoff)
    incremental.apply_increment(spark, later, detail_path, hourly_path)
    return spark.read.parquet(hourly_path).select(*ops.HOURLY_COLUMNS)


def detail_month_replace(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Rewrite the detail months touched by files landed from ``cutoff`` on."""
    detail_path, hourly_path, later = _split_at_cutoff(spark, folder, cutoff)
    incremental.apply_increment(spark, later, detail_path, hourly_path)
    return trip_etl.read_detail(spark, detail_path)


def listed_trips(spark: SparkSession, folder: str) -> DataFrame:
    return increment_rows(spark, folder)


HOURLY_STATS_UPSERT_SQL = hourly_sql(
    "(SELECT * FROM trip_records WHERE source_file IN "
    "(SELECT file_key FROM trip_files WHERE dataset = 'trip_records'))"
)

DETAIL_MONTH_REPLACE_SQL = f"""
SELECT * EXCLUDE (pickup_year, pickup_month), pickup_year, pickup_month FROM ({ENRICH_TRIPS_SQL.replace(
    "FROM trip_records WHERE",
    "FROM trip_records WHERE source_file IN (SELECT file_key FROM trip_files WHERE dataset = 'trip_records') AND",
)})"""

LISTED_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE source_file IN (SELECT file_key FROM trip_files WHERE dataset = 'trip_records')"""

PICKUP_ZONE_STATS_SQL = f"""
SELECT pulocationid, count(*) AS trips, {_exact_sum_sql('total_amount')} AS total_revenue,
       {_exact_mean_sql('fare_amount')} AS avg_fare, {_exact_mean_sql('trip_distance')} AS avg_distance
FROM trip_records WHERE {_KEPT} GROUP BY pulocationid"""

# Columns of the landed trip table, in file order.
TRIP_RECORD_COLUMNS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, year, month, source_file"
)

DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY {TRIP_RECORD_COLUMNS})
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM g GROUP BY source_file"""
