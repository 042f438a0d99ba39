"""Message validation, quarantine, status normalization and the tracking
feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.status import normalize_status as status_column
from meridian.functions.text import DEFAULT_NAMESPACE, mint_iri as iri, slug
from meridian.operators.messages import decode, valid_iso_timestamp

# Fields the graph needs, in the order they are checked.
REQUIRED_FIELDS = (
    "shipment_id", "weight_kg", "estimated_delivery", "order_id", "carrier", "origin",
    "destination",
)


def reject_reason():
    """The first failed check of a decoded message, or null when accepted."""
    reason = F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
    for f in REQUIRED_FIELDS:
        present = F.col("_weight_present") if f == "weight_kg" else F.col(f).isNotNull()
        reason = reason.when(~present, F.lit(f"missing_{f}"))
    reason = reason.when(~F.col("_weight_number"), F.lit("bad_weight_kg"))
    reason = reason.when(
        ~valid_iso_timestamp("estimated_delivery"), F.lit("bad_estimated_delivery")
    )
    return reason


def checked(envelope: DataFrame) -> DataFrame:
    """Decoded messages with ``reject_reason`` and ``doc_key``."""
    return decode(envelope).withColumn("reject_reason", reject_reason()).withColumn(
        "doc_key", F.when(F.col("reject_reason").isNull(), slug("shipment_id"))
    )


def validate_shipments(envelope: DataFrame) -> DataFrame:
    """Position, shipment id (when decodable) and ``reject_reason`` per
    message."""
    return checked(envelope).select("partition", "offset", "shipment_id", "reject_reason")


def accepted(checked_messages: DataFrame) -> DataFrame:
    return checked_messages.where(F.col("reject_reason").isNull())


def quarantine(checked_messages: DataFrame) -> DataFrame:
    """The reject table: raw key and value bytes, position, broker time and
    reason of every rejected message."""
    return checked_messages.where(F.col("reject_reason").isNotNull()).select(
        "key", "value", "partition", "offset", "timestamp", "reject_reason"
    )


def reject_counts(checked_messages: DataFrame) -> DataFrame:
    """Messages per reject reason and their share of all messages."""
    per = checked_messages.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.sum("messages").alias("_total"))
    return (
        per.crossJoin(F.broadcast(total))
        .where(F.col("reject_reason").isNotNull())
        .select(
            "reject_reason", "messages",
            (F.col("messages") / F.col("_total")).alias("share"),
        )
    )


def normalize_status(checked_messages: DataFrame) -> DataFrame:
    """Raw and normalized status of every message that decodes to an object."""
    return checked_messages.where(F.col("decode_error").isNull()).select(
        "partition", "offset", "status", status_column("status").alias("status_normalized")
    )


def mint_iris(accepted_messages: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Document key and the five entity identifiers of each accepted
    message."""
    return accepted_messages.select(
        "partition", "offset",
        slug("shipment_id").alias("doc_key"),
        iri("shipment_id", "shipment", namespace).alias("shipment_iri"),
        iri("order_id", "order", namespace).alias("order_iri"),
        iri("carrier", "carrier", namespace).alias("carrier_iri"),
        iri("origin", "location", namespace).alias("origin_iri"),
        iri("destination", "location", namespace).alias("destination_iri"),
    )


ROUTE_ARROW = " → "


def tracking_view(checked_messages: DataFrame) -> DataFrame:
    """Position, shipment, raw status, carrier and ``origin -> destination`` of every
    message, and whether it decodes to an object (``decoded``)."""
    return checked_messages.select(
        "partition", "offset", "shipment_id", "status", "carrier",
        F.concat(F.col("origin"), F.lit(ROUTE_ARROW), F.col("destination")).alias("route"),
        F.col("decode_error").isNull().alias("decoded"),
    )


def shipment_feed(checked_messages: DataFrame) -> DataFrame:
    """The tracking view of every message that decodes to an object."""
    return tracking_view(checked_messages).where("decoded").drop("decoded")
