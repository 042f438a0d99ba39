"""Latest accepted message per shipment document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.status import normalize_status

LATEST_COLUMNS = [
    "doc_key", "shipment_id", "order_id", "carrier", "status", "origin", "destination",
    "weight_kg", "estimated_delivery", "partition", "offset", "timestamp",
]

_PAYLOAD = [
    "shipment_id", "order_id", "carrier", "status", "origin", "destination", "weight_kg",
    "estimated_delivery", "partition", "offset", "timestamp",
]


def latest_shipments(accepted_messages: DataFrame) -> DataFrame:
    """One row per ``doc_key``: the message with the greatest (broker
    timestamp, partition, offset). ``max_by`` aggregates partially before
    the shuffle, so a hot shipment sends one row per map task, not all of
    its messages."""
    m = accepted_messages.withColumn("status", normalize_status("status"))
    order = F.struct("timestamp", "partition", "offset")
    win = m.groupBy("doc_key").agg(F.max_by(F.struct(*_PAYLOAD), order).alias("_w"))
    return win.select("doc_key", *[F.col(f"_w.{c}").alias(c) for c in _PAYLOAD]).select(*LATEST_COLUMNS)


def dwell_times(accepted_messages: DataFrame) -> DataFrame:
    """Per ``doc_key``: how many accepted messages it has (a message delivered
    again counts again), the broker time of
    its first and of its latest message (ordered by broker timestamp, then
    partition, then offset), the seconds between them, and the normalized
    status of the latest message. One grouped aggregation: ``min``,
    ``max_by`` and ``count`` all combine partially before the shuffle, so a
    hot shipment costs one row per map task."""
    m = accepted_messages.withColumn("status", normalize_status("status"))
    order = F.struct("timestamp", "partition", "offset")
    agg = m.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(order).alias("_first"),
        F.max_by(F.struct("shipment_id", "status", "timestamp"), order).alias("_last"),
    )
    first_seen = F.col("_first.timestamp")
    last_seen = F.col("_last.timestamp")
    return agg.select(
        "doc_key",
        F.col("_last.shipment_id").alias("shipment_id"),
        F.col("_last.status").alias("status"),
        "n_messages",
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        ((F.unix_micros(last_seen) - F.unix_micros(first_seen)) / F.lit(1_000_000.0)).alias("dwell_seconds"),
    )
