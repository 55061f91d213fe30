"""Inputs at the edges of what landings may hold; all rows are made up for the tests."""

from __future__ import annotations

from lakelane.operators.documents import apply_mapping, json_array_scan, landing_counts
from lakelane.operators.trips import hourly_stats


def _landing(spark, *bodies):
    rows = [(i, f"k{i}", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch_id long, object_key string, body string")


def test_repeated_keys_and_other_bodies(spark):
    bodies = ['[{"title": "a", "title": "b"}, 3]', '{"title": "a"}', "[1, 2", " [null] ", "[]", "text", None]
    landings = _landing(spark, *bodies)
    found = [(r.batch_id, r.position, r.element) for r in json_array_scan(landings).collect()]
    assert sorted(found)[:2] == [(0, 1, '{"title":"b"}'), (0, 2, "3")]
    assert {r[0] for r in found} == {0, 3}
    arrays = {r.batch_id for r in landing_counts(landings).collect() if r.is_array}
    assert arrays == {0, 3, 4}


def test_bodies_larger_than_one_variant(spark):
    element = '{"title": "t", "description": "' + "x" * 10_000 + '"}'
    count = 14_000
    landings = spark.sql(
        "SELECT 1L AS batch_id, 'k' AS object_key, "
        f"concat('[', repeat('{element},', {count - 1}), '{element}', ']') AS body"
    )
    assert json_array_scan(landings).select("position").count() == count


def test_long_fractions_of_years_are_cut(spark):
    landings = _landing(spark, '[{"title": "t", "year": "1999.9999999999999999999"}]')
    assert [r.year for r in apply_mapping(landings).collect()] == [1999]


def test_nan_passengers_do_not_fail(spark):
    trips = spark.sql(
        "SELECT 1L vendorid, TIMESTAMP_NTZ '2024-01-01 10:00:00' tpep_pickup_datetime, "
        "double('NaN') passenger_count, 1.0D trip_distance, 5.0D fare_amount, 6.0D total_amount"
    )
    assert [r.trip_count for r in hourly_stats(trips).collect()] == [1]
