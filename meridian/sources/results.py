"""Store and reload per-scenario results as a Parquet dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian import schemas


def write_results(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` conformed to the declared result schema, replacing any
    earlier dataset at ``path``. Spark's writer creates missing parent
    folders; the write commits as one job, so a failed run leaves no partial
    dataset behind the final one."""
    writer = schemas.conform(df, schemas.SCENARIO_RESULTS).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Reload stored results with the declared schema: absent columns come
    out null, extra stored columns are not returned."""
    return spark.read.schema(schemas.SCENARIO_RESULTS).parquet(path)
