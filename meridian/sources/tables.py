"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meridian.session import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table; with ``schema`` the files are read with that declared
    schema instead of the one stored in them."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table of a data folder as a file stream. A table stored as a
    folder of part files is the stream's source itself; for a single file the
    source is the data folder, with a filter on the file's name."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
