"""How carriers keep the delivery times first promised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.status import normalize_status
from meridian.functions.text import slug
from meridian.operators.messages import valid_iso_timestamp

MICROS_PER_HOUR = 3_600_000_000


def iso_micros(col: str) -> Column:
    """Microseconds since 1970 of valid ISO-8601 text; without an offset it is UTC."""
    local = F.regexp_extract(col, r"^(.{19}(?:\.\d+)?)", 1)
    part = lambda i: F.coalesce(F.try_to_number(F.regexp_extract(col, r"([+-])(\d\d):(\d\d)$", i), F.lit("99")), F.lit(0))
    minutes = (part(2) * 60 + part(3)).cast("long")
    sign = F.when(F.regexp_extract(col, r"([+-])\d\d:\d\d$", 1) == "-", -1).otherwise(1)
    return F.unix_micros(F.try_to_timestamp(F.concat(local, F.lit("Z")))) - sign * minutes * 60_000_000


def carrier_punctuality(accepted_messages: DataFrame) -> DataFrame:
    """Per carrier: shipments delivered, how many of them after the time that their
    first message promised, that share, and the mean delay in hours (early ones
    count as negative).

    Messages are ordered by the time they were sent, or by broker time where that
    is missing or malformed. A shipment counts for the carrier named in its first
    delivering message. Repeated messages and their order of arrival change
    nothing, and a hot shipment sends one row per map task."""
    sent = F.when(valid_iso_timestamp("sent_at"), iso_micros("sent_at"))
    timed = accepted_messages.withColumn("_t", F.coalesce(sent, F.unix_micros("timestamp")))
    place = F.struct("_t", "partition", "offset")
    delivering = F.when(normalize_status("status") == "Delivered", F.struct("_t", "partition", "offset", "carrier"))
    shipments = timed.groupBy("doc_key").agg(
        F.min_by("estimated_delivery", place).alias("promised"), F.min(delivering).alias("delivery")
    ).filter("delivery IS NOT NULL")
    delay = F.col("delivery._t") - iso_micros("promised")
    return (
        shipments.select(slug("delivery.carrier").alias("carrier_key"), delay.alias("delay"))
        .groupBy("carrier_key")
        .agg(F.count("*").alias("n_delivered"), F.count_if(F.col("delay") > 0).alias("n_late"), F.avg("delay").alias("_mean"))
        .select(
            "carrier_key", "n_delivered", "n_late", (F.col("n_late") / F.col("n_delivered")).alias("late_share"),
            (F.col("_mean") / MICROS_PER_HOUR).alias("mean_delay_hours"),
        )
    )
