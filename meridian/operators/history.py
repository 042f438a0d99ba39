"""Every state a shipment has been in, with the time it held.

Messages of one shipment are compared with the one before. A busy shipment may send a
large part of all messages, so none is worked through in one task: rows are sorted into
ranges over the whole table, compared within their range, and the first row of each range
is compared with what the range before ended on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.status import normalize_status
from meridian.session import reliable_checkpoint

STATE = (
    "shipment_id", "order_id", "carrier", "status", "origin", "destination", "weight_kg", "estimated_delivery",
)


def with_previous(rows: DataFrame, by: str, order: str, value: Column) -> DataFrame:
    """Add ``previous``, the ``value`` of the row before in the same group, null for the
    first. ``order`` must tell the rows of a group apart, and ``value`` be a struct."""
    ranged = reliable_checkpoint(rows.repartitionByRange(by, order).withColumn("_range", F.spark_partition_id()))
    ends = ranged.groupBy(by, "_range").agg(F.max_by(value, order).alias("_end"))
    before = ends.select(by, "_range", F.lag("_end").over(Window.partitionBy(by).orderBy("_range")).alias("_before"))
    within = F.lag(value).over(Window.partitionBy("_range", by).orderBy(order))
    return (
        ranged.withColumn("_within", within).join(before, [by, "_range"])
        .withColumn("previous", F.coalesce("_within", "_before")).drop("_range", "_within", "_before")
    )


def shipment_history(accepted: DataFrame) -> DataFrame:
    """One row per unbroken run of messages with the same state: the state's eight
    values, ``valid_from`` (its first message's broker time) and ``valid_to`` (the next
    run's start, null for the current one).

    ``accepted`` holds accepted messages; their status is normalized. Of messages with
    one broker time only the last by partition and offset counts, so
    repeated rows change nothing. A state that comes back gets a new row."""
    messages = accepted.withColumn("status", normalize_status("status"))
    state = F.struct(*STATE)
    moments = messages.groupBy("doc_key", F.col("timestamp").alias("valid_from")).agg(
        F.max_by(state, F.struct("partition", "offset")).alias("state")
    )
    compared = with_previous(moments, "doc_key", "valid_from", F.struct("state"))
    changed = F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(F.col("state"))
    starts = compared.filter(changed).drop("previous")

    # Each start ends the run before it; a document's last run is still open.
    run = F.struct("valid_from", "state")
    followed = reliable_checkpoint(with_previous(starts, "doc_key", "valid_from", run))
    ended = followed.filter("previous IS NOT NULL").select("doc_key", "previous.*", F.col("valid_from").alias("valid_to"))
    current = followed.groupBy("doc_key").agg(F.max_by(run, "valid_from").alias("run"))
    current = current.select("doc_key", "run.*", F.lit(None).cast("timestamp").alias("valid_to"))
    return ended.unionByName(current).select("doc_key", "valid_from", "valid_to", "state.*")
