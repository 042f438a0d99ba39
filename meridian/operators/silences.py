"""Shipments that fall silent before their journey has ended.

Messages of a shipment that follow each other closely form a run; a silence is what lies
between two runs, or behind the last. Runs from different parts of a topic can be merged
in any order, so a stream only needs to keep a shipment's runs, not its messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.status import normalize_status

# Seconds without a message after which a shipment counts as silent.
MAX_SILENCE = 48 * 3600
# Raw statuses, in lower case, after which nothing more is expected.
JOURNEY_ENDS = ("delivered", "returned")

# The run's first broker time, and the position and status of its last message.
LAST = ("timestamp", "partition", "offset", "status")
RUN = ("doc_key", "started", *LAST)


def _after(moment: str, seconds: int) -> Column:
    return F.col(moment) + F.make_dt_interval(secs=F.lit(seconds))


def message_runs(accepted: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """The runs of accepted messages, one row each.

    Messages are first grouped by stretches of time no longer than a silence, so a busy
    shipment leaves every task as few rows."""
    moment = F.unix_micros("timestamp")
    stretch = moment - F.pmod(moment, F.lit(max_silence * 1_000_000))
    grouped = accepted.groupBy("doc_key", stretch.alias("_stretch")).agg(
        F.min("timestamp").alias("started"), F.max(F.struct(*LAST)).alias("_last")
    )
    return merge_runs(grouped.select("doc_key", "started", "_last.*"), max_silence)


def merge_runs(runs: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """Join runs of one shipment that overlap or have no silence between them."""
    in_order = Window.partitionBy("doc_key").orderBy("started", "timestamp")
    reached = F.max(_after("timestamp", max_silence)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("_new", F.coalesce(F.col("started") > reached, F.lit(True)).cast("int"))
    numbered = apart.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_key", "_run").agg(F.min("started").alias("started"), F.max(F.struct(*LAST)).alias("_last"))
    return merged.select("doc_key", "started", "_last.*")


def silences(runs: DataFrame, now: Column, max_silence: int = MAX_SILENCE) -> DataFrame:
    """One row per silence of more than ``max_silence`` seconds up to the moment ``now``:
    doc_key, ``silent_since`` (broker time of the message before it), that message's
    normalized ``status``, and ``resumed_at``, null while the shipment is silent.

    Nothing is expected after a message that ends the journey."""
    resumed = F.lead("started").over(Window.partitionBy("doc_key").orderBy("started"))
    ended = F.coalesce(F.lower("status").isin(*JOURNEY_ENDS), F.lit(False))
    return (
        runs.withColumn("resumed_at", resumed)
        .filter(~ended & (F.col("resumed_at").isNotNull() | (_after("timestamp", max_silence) < now)))
        .select("doc_key", F.col("timestamp").alias("silent_since"), normalize_status("status").alias("status"), "resumed_at")
    )
