"""Helpers that read the caller's session: shared folders and size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    On a local master with no such setting a fresh folder is created and set as
    the checkpoint folder, so single-machine runs and tests work; a cluster
    must name shared storage itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage"
        )
    folder = tempfile.mkdtemp(prefix="meridian-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Hadoop's path object, and the file system it lies in."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, in whichever file system it lies."""
    where, files = hadoop_path(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system; without one of its own it
    belongs to Spark's default file system."""
    where, files = hadoop_path(spark, path)
    found = files.makeQualified(where).toString()
    return found.replace("file:/", "file:///", 1) if not found.startswith("file://") else found


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is persisted while it is checkpointed: an eager checkpoint runs
    one job to compute the rows and another to write them, and the second
    then reads the persisted rows instead of computing them again."""
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, computed at planning
    time from file sizes and operator statistics (no job runs); None when the
    estimate is unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_limit(spark: SparkSession) -> int:
    """Byte bound for broadcasting: the session's autoBroadcastJoinThreshold
    (10 MB by default)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        return int(raw)
    except ValueError:
        units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
        raw = raw.strip().lower().rstrip("b")
        return int(float(raw[:-1]) * units[raw[-1]]) if raw[-1] in units else -1


# Row bound for broadcasting a materialized dimension table.
DIMENSION_ROWS = 500_000


def materialized_dimension(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """Compute a small derived table once, in the shared checkpoint folder,
    and hint it for broadcast when its exact row count is within
    ``max_rows`` (one cheap job over the stored rows). Larger tables are
    returned unhinted so joins against them shuffle instead."""
    stored = reliable_checkpoint(df)
    return broadcast_if_small(stored, max_rows=max_rows)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only when its estimated size is within the
    session's broadcast threshold.

    Beyond the threshold the frame is returned unhinted and the planner falls
    back to a shuffle join (or a distributed cartesian product). With
    ``max_rows``, the row count is checked exactly instead, at the cost of
    one small job."""
    if max_rows is not None:
        n = df.limit(max_rows + 1).count()
        return F.broadcast(df) if n <= max_rows else df
    size = estimated_bytes(df)
    limit = broadcast_limit(df.sparkSession)
    if size is not None and 0 <= size <= limit:
        return F.broadcast(df)
    return df
