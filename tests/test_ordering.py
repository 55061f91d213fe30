"""Running totals in a global order: the distributed path equals the single window."""

from __future__ import annotations

import pytest

from lakelane.operators import ordering


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_offsets_do_not_depend_on_partitions(spark, partitions):
    # Made-up keys, including ones that differ only in byte order and empty counts.
    rows = [(f"k{i:04d}", (i * 7) % 5) for i in range(300)] + [("K", 2), ("a", 0), ("é", 4)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(4)
    spread = {r.key: r.offset for r in ordering.running_offsets(df, ["key"], "n", partitions=partitions).collect()}
    ordered = sorted(rows, key=lambda r: r[0].encode())
    total, want = 0, {}
    for key, n in ordered:
        want[key] = total
        total += n
    assert spread == want
