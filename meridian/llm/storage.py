"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meridian.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return it as a table read from the shared folder.

    Later steps then neither recompute it nor depend on the executors that
    made it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
