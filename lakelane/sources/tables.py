"""Reading trip and landing tables by path or catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelane.session import table_path


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (the trip schema is case-blind)."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"columns differ only in letter case: {dupes}")
    if names == df.columns:
        return df
    return df.toDF(*names)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a table given as a catalog name (``db.table``) or a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return lower_case_columns(df)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_trips(spark: SparkSession, folder: str, name: str = "trip_records") -> DataFrame:
    """Read a landed trip table with lower-case column names."""
    return lower_case_columns(read_table(spark, folder, name))
