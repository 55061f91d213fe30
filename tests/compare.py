"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 12):
    """A comparable, hashable form of one value; floats keep ``digits`` significant digits."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if math.isinf(f):
            return ("inf", f > 0)
        return ("n", float(f"{f:.{digits}g}"))
    if isinstance(v, dt.datetime | dt.date):
        return ("t", v.isoformat())
    if isinstance(v, list | tuple):
        return ("l", tuple(norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x, digits)) for k, x in v.items())))
    return ("v", v)


def multiset(records, digits: int = 12) -> list[tuple]:
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)


def assert_same(spark_df, duck_rel, columns_in_order: bool = True, digits: int = 12) -> None:
    """``duck_rel`` is a DuckDB relation (``con.sql(...)``)."""
    expected_cols = list(duck_rel.columns)
    if columns_in_order:
        assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    else:
        spark_df = spark_df.select(*expected_cols)
    a = multiset(spark_df.collect(), digits)
    b = multiset(duck_rel.fetchall(), digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:2]}"
