"""Synthetic trips: repeatability, split independence and distribution laws."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakelane.operators import synth as S

N = 20_000


def test_same_rows_for_any_split(spark):
    a = S.generate_trips(spark, N, 7)
    b = S.generate_trips(spark, N, 7).repartition(13)
    c = S.row_ids(spark, N, rows_per_partition=997).withColumns(
        S.time_columns(7, S.DEFAULT_START) | S.category_columns(7) | S.number_columns(7)
    )
    left = sorted(a.collect())
    assert left == sorted(b.collect())
    cols = ["row_id", "tpep_pickup_datetime", "vendorid", "trip_distance", "fare_amount"]
    assert sorted(a.select(cols).collect()) == sorted(c.select(cols).collect())


def test_seed_changes_rows(spark):
    a = S.generate_numbers(spark, 1000, 1).collect()
    b = S.generate_numbers(spark, 1000, 2).collect()
    assert a != b


def test_time_laws(spark):
    rows = S.generate_times(spark, N, 42).collect()
    days = Counter(r.tpep_pickup_datetime.day for r in rows)
    assert set(days) == set(range(1, 31))
    assert all(abs(v / N - 1 / 30) < 0.01 for v in days.values())
    mins = Counter(int((r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds() // 60) for r in rows)
    assert set(mins) <= set(range(5, 60)) and len(mins) == 55
    assert all(abs(v / N - 1 / 55) < 0.01 for v in mins.values())
    assert all(r.tpep_pickup_datetime.second == 0 for r in rows)


def test_category_laws(spark):
    df = S.generate_categories(spark, N, 42)
    for name, (values, weights) in S.CATEGORIES.items():
        weights = weights or [1 / len(values)] * len(values)
        got = {r[0]: r[1] / N for r in df.groupBy(name).count().collect()}
        assert set(got) <= set(values)
        for v, w in zip(values, weights):
            assert abs(got.get(v, 0.0) - w) < 0.02, (name, v)


def test_number_laws_and_total(spark):
    df = S.generate_trips(spark, N, 42)
    m = df.agg(*[F.mean(c).alias(c) for c in ("trip_distance", "fare_amount", "tip_amount", "pulocationid")]).first()
    for col, target in (("trip_distance", 3.0), ("fare_amount", 27.5), ("tip_amount", 5.0), ("pulocationid", 132.5)):
        assert abs(m[col] / target - 1) < 0.03, col
    bounds = df.agg(F.min("pulocationid"), F.max("pulocationid"), F.min("fare_amount"), F.max("fare_amount")).first()
    assert bounds[0] >= 1 and bounds[1] <= 264 and bounds[2] >= 5.0 and bounds[3] <= 50.0
    for r in df.limit(500).collect():
        parts = [r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.improvement_surcharge,
                 r.congestion_surcharge, r.airport_fee]
        cents = sum(round(p * 100) for p in parts)
        assert round(r.total_amount * 100) == cents


def test_preview_is_first_five(spark):
    rows = S.preview(S.generate_trips(spark, 50, 3)).collect()
    assert [r.row_id for r in rows] == [0, 1, 2, 3, 4]
