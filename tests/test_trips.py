"""Trip queries against DuckDB SQL, edge rows with known answers, and plan checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from compare import assert_same, duck
from lakelane.operators import trips as ops
from lakelane.plans import trip_queries as Q

WITH_SQL = [
    (Q.clean_trips, Q.CLEAN_TRIPS_SQL),
    (Q.calendar_parts, Q.CALENDAR_PARTS_SQL),
    (Q.fare_per_mile, Q.FARE_PER_MILE_SQL),
    (Q.tip_percentage, Q.TIP_PERCENTAGE_SQL),
    (Q.total_amount, Q.TOTAL_AMOUNT_SQL),
    (Q.enrich_trips, Q.ENRICH_TRIPS_SQL),
    (Q.hourly_stats, Q.HOURLY_STATS_SQL),
    (Q.row_audit, Q.ROW_AUDIT_SQL),
    (Q.dataset_profile, Q.DATASET_PROFILE_SQL),
    (Q.total_mismatch_report, Q.TOTAL_MISMATCH_REPORT_SQL),
    (Q.misfiled_trips, Q.MISFILED_TRIPS_SQL),
    (Q.busiest_hours, Q.BUSIEST_HOURS_SQL),
    (Q.file_row_audit, Q.FILE_ROW_AUDIT_SQL),
    (Q.touched_months, Q.TOUCHED_MONTHS_SQL),
    (Q.trip_quarantine, Q.TRIP_QUARANTINE_SQL),
    (Q.detail_sink, Q.DETAIL_SINK_SQL),
    (Q.hourly_sink, Q.HOURLY_SINK_SQL),
    (Q.trip_etl_job, Q.HOURLY_STATS_SQL),
    (Q.hourly_stats_upsert, Q.HOURLY_STATS_UPSERT_SQL),
    (Q.detail_month_replace, Q.DETAIL_MONTH_REPLACE_SQL),
    (Q.pickup_zone_stats, Q.PICKUP_ZONE_STATS_SQL),
    (Q.duplicate_report, Q.DUPLICATE_REPORT_SQL),
    (Q.csv_sink, "SELECT * FROM trip_records"),
    (Q.parquet_sink, "SELECT * FROM trip_records"),
]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder).sql(sql))


EDGE_SCHEMA = (
    "vendorid long, tpep_pickup_datetime timestamp_ntz, passenger_count long, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double"
)


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


# Made-up trips, one per rule of the cleaning, rounding and grouping logic.
EDGE_ROWS = [
    (1, "2024-01-05 08:00:00", 1, 2.0, 10.0, 2.0, 13.0),
    (None, "2024-01-05 08:59:59", 2, 4.0, 20.0, None, 21.0),
    (2, "2024-02-29 23:10:00", 1, 2.0, 2.01, 0.0, 3.0),
    (1, None, 3, 1.0, 5.0, -1.0, 4.0),
    (None, "2023-12-31 23:59:00", 1, 8.0, 1.0, 0.5, 2.0),
    (1, "2024-01-05 08:10:00", 0, 1.0, 5.0, 0.0, 6.0),
    (1, "2024-01-05 08:10:00", None, 1.0, 5.0, 0.0, 6.0),
    (1, "2024-01-05 08:10:00", 1, 0.0, 5.0, 0.0, 6.0),
    (1, "2024-01-05 08:10:00", 1, 1.0, -5.0, 0.0, 6.0),
    (1, "2024-01-05 08:10:00", 1, 1.0, 5.0, 0.0, 0.0),
    (2, "2024-02-29 23:10:00", 1, 2.0, 2.01, 0.0, 3.0),
]


@pytest.fixture()
def edge(spark):
    rows = [(r[0], _ts(r[1]), *r[2:]) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def test_edge_rows_hourly(edge):
    got = {tuple(r[:4]): tuple(r[4:]) for r in ops.hourly_stats(edge).collect()}
    assert got == {
        (None, None, None, None): (1.0, 5.0, 4.0, 3, 1),
        (2023, 12, 31, 23): (8.0, 1.0, 2.0, 1, 0),
        (2024, 1, 5, 8): (3.0, 15.0, 34.0, 3, 1),
        (2024, 2, 29, 23): (2.0, 2.01, 6.0, 2, 2),
    }


def test_edge_rows_ratios_and_quarantine(edge):
    kept = ops.enrich(edge).select("fare_per_mile", "tip_percentage").collect()
    assert sorted((r.fare_per_mile, r.tip_percentage) for r in kept if r.tip_percentage is not None) == sorted(
        [(5.0, 20.0), (1.01, 0.0), (5.0, -20.0), (0.13, 50.0), (1.01, 0.0)]
    )
    failed = sorted(tuple(r.failed) for r in ops.quarantine(edge).collect())
    assert failed == sorted(
        [("passenger_count",), ("passenger_count",), ("trip_distance",), ("fare_amount",), ("total_amount",)]
    )
    audit = ops.row_audit(edge).first()
    assert (audit.rows_read, audit.rows_kept) == (11, 6)


def test_nan_passes_and_propagates(spark):
    # Made-up rows: a NaN distance passes the rule and makes its hour's mean NaN.
    rows = [(1, dt.datetime(2024, 1, 1, 5), 1, float("nan"), 10.0, 1.0, 12.0),
            (1, dt.datetime(2024, 1, 1, 5), 1, 2.0, 10.0, 1.0, 12.0)]
    df = spark.createDataFrame(rows, EDGE_SCHEMA)
    r = ops.hourly_stats(df).first()
    assert math.isnan(r.avg_distance) and r.avg_fare == 10.0 and r.total_revenue == 24.0


def test_exact_total_rounding(spark):
    from lakelane.functions import trips as T

    parts = {c: 0.0 for c in T.CHARGE_COLUMNS}
    parts.update(fare_amount=0.1, extra=0.2)
    df = spark.createDataFrame([tuple(parts.values())], ", ".join(f"{c} double" for c in parts))
    assert df.select(T.exact_total().alias("t")).first().t == 0.3


def _formatted_plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_hourly_plan_prunes_and_pushes(spark, sf001):
    plan = _formatted_plan(spark, Q.hourly_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(passenger_count)" in plan
    assert "GreaterThan(passenger_count,0)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "source_file" not in read_schema and "airport_fee" not in read_schema
    assert read_schema.count(":") == 6


def test_hourly_plan_has_one_shuffle(spark, sf001):
    df = Q.hourly_stats(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_rows_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_PART", 3)
    nan = float("nan")
    rows = [("a", 0.0, 1), ("a", -0.0, 1), ("a", nan, None), ("a", nan, None), ("a", nan, 2), ("b", 0.0, 1), ("b", None, 1)]
    report = ops.duplicate_report(spark.createDataFrame(rows, "source_file string, fare double, vendor int"))
    assert sorted(map(tuple, report.collect())) == [("a", 5, 3, 2), ("b", 2, 2, 0)]
