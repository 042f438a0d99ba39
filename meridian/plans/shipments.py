"""Shipment jobs over a data folder holding ``shipment_topic``,
``tracking_updates`` and ``tracking_state``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import schemas
from meridian.functions import rdf
from meridian.functions.text import DEFAULT_NAMESPACE
from meridian.operators import graph, graph_pattern, history, latest as latest_ops, messages, punctuality, state as state_ops, turtle_reader, validation
from meridian.session import fresh_dir
from meridian.sources import topic, turtle
from meridian.sources.tables import read_table

NS = DEFAULT_NAMESPACE


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_topic", schemas.ENVELOPE)


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.checked(_topic(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ops.latest_shipments(validation.accepted(_checked(spark, data_dir)))


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Append rejected messages, with their reason, to the reject table."""
    validation.quarantine(checked).write.mode("append").parquet(path)


# ------------------------------------------------------------- messages ----

def decode_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_shipments(_topic(spark, data_dir))


def validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every message; rejected ones go to a reject table in the shared
    folder, and the check of every message is returned."""
    checked = _checked(spark, data_dir)
    write_quarantine(checked, fresh_dir(spark, "quarantine"))
    return checked.select("partition", "offset", "shipment_id", "reject_reason")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "quarantine")
    write_quarantine(_checked(spark, data_dir), path)
    return spark.read.parquet(path)


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.reject_counts(_checked(spark, data_dir))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.normalize_status(_checked(spark, data_dir))


def mint_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.mint_iris(validation.accepted(_checked(spark, data_dir)), NS)


def shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.shipment_feed(_checked(spark, data_dir))


def latest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def carrier_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments per carrier name (as sent) and normalized status,
    from the latest accepted message of each document: the tracking board's
    summary."""
    return _latest(spark, data_dir).groupBy("carrier", "status").agg(
        F.count(F.lit(1)).alias("n_shipments")
    )


def shipment_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipment document, the time from its first accepted message to its
    latest one, with its message count and current status: how long a
    shipment has been in the tracking system and where it stands now."""
    return latest_ops.dwell_times(validation.accepted(_checked(spark, data_dir)))


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much each carrier missed the delivery time first promised."""
    return punctuality.carrier_punctuality(validation.accepted(_checked(spark, data_dir)))


def rdf_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = validation.accepted(_checked(spark, data_dir))
    return acc.select(
        "partition", "offset",
        rdf.decimal_lexical("weight_kg").alias("weight_lexical"),
        F.lit(rdf.XSD_DECIMAL).alias("weight_datatype"),
        F.col("estimated_delivery").alias("delivery_lexical"),
        F.lit(rdf.XSD_DATETIME).alias("delivery_datatype"),
    )


def encode_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_shipments(read_table(spark, data_dir, "tracking_updates"))


def write_messages(spark: SparkSession, data_dir: str, key_by_id: bool = False) -> DataFrame:
    """Republish the topic to ``shipments_out`` in an envelope folder, each
    (partition, offset) once, and read the published records back."""
    path = fresh_dir(spark, "shipments_out")
    out = topic.keyed_messages(_topic(spark, data_dir), "shipments_out", key_by_id)
    topic.write_messages(out, path=path, by_key=key_by_id)
    return topic.read_published(spark, path)


def publish_updates(spark: SparkSession, updates: DataFrame, path: str, topic_name: str = topic.DEFAULT_TOPIC) -> int:
    """Encode updates, publish them unkeyed and return the number sent."""
    encoded = messages.encode_shipments(updates).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic_name).alias("topic")
    )
    topic.write_messages(encoded, path=path)
    return topic.read_published(spark, path).count()


def publish_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "shipments")
    publish_updates(spark, read_table(spark, data_dir, "tracking_updates"), path)
    return topic.read_published(spark, path)


def upsert_tracking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's latest accepted messages into the snapshot and write
    the result as the new state table."""
    current = read_table(spark, data_dir, "tracking_state", schemas.TRACKING_STATE)
    merged = state_ops.upsert_tracking_state(current, _latest(spark, data_dir))
    path = fresh_dir(spark, "tracking-state")
    merged.write.parquet(path)
    return spark.read.schema(schemas.TRACKING_STATE).parquet(path)


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table: every state of every shipment and when it held."""
    path = fresh_dir(spark, "shipment-history")
    accepted = validation.accepted(_checked(spark, data_dir))
    history.shipment_history(accepted).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- graph ----

def ontology_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.ontology_triples(_latest(spark, data_dir), NS)


def shipment_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.part_triples(_latest(spark, data_dir), "shipment", NS)


def order_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.part_triples(_latest(spark, data_dir), "order", NS)


def carrier_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.part_triples(_latest(spark, data_dir), "carrier", NS)


def location_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.part_triples(_latest(spark, data_dir), "location", NS)


def shipment_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.shipment_graph(_latest(spark, data_dir), NS)


def merged_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.merged_graph(_latest(spark, data_dir), NS)


def graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what brings a loaded copy of the state snapshot's graph up to date with the
    topic: the triples to remove and to add."""
    snapshot = read_table(spark, data_dir, "tracking_state", schemas.TRACKING_STATE)
    path = fresh_dir(spark, "graph-changes")
    graph.graph_changes(snapshot, upsert_tracking_state(spark, data_dir), NS).write.parquet(path)
    return spark.read.parquet(path)


def query_graph(spark: SparkSession, data_dir: str, pattern: graph_pattern.Pattern | None = None) -> DataFrame:
    """Ask the merged graph a question; by default which orders have arrived only in part.
    The graph is stored once, as every item of the pattern reads it."""
    path = fresh_dir(spark, "merged-graph")
    merged_graph(spark, data_dir).write.parquet(path)
    triples = spark.read.schema(schemas.TRIPLES).parquet(path)
    if pattern:
        return graph_pattern.query_graph(triples, pattern)
    found = graph_pattern.query_graph(triples, graph_pattern.partly_delivered_orders(NS))
    return found.select("order_iri", "order_id", "delivered_iri", "underway_iri")


def turtle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validation.checked(messages.spread(_topic(spark, data_dir)))
    latest = latest_ops.latest_shipments(validation.accepted(checked))
    return graph.turtle_documents(latest, NS).select("doc_key", "n_triples", "turtle")


def merged_turtle(spark: SparkSession, data_dir: str, max_triples: int = graph.MAX_TRIPLES) -> DataFrame:
    """Write the merged graph as Turtle to a folder, in self-contained parts of at most
    ``max_triples`` triples, and return the parts read back."""
    parts = graph.turtle_parts(graph.merged_graph(_latest(spark, data_dir), NS), NS, max_triples)
    path = fresh_dir(spark, "merged-turtle")
    parts.write.parquet(path)
    return spark.read.parquet(path)


def load_turtle_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of per-shipment Turtle files into one table. Files that can't be
    read or lack a value are listed, with the reason, in the shared folder."""
    loaded = fresh_dir(spark, "turtle-archive-loaded")
    turtle_reader.load_archive(turtle.read_turtle_files(spark, folder)).write.parquet(f"{loaded}/files")
    files = spark.read.parquet(f"{loaded}/files")
    files.filter("reason is not null").select("file_name", "reason").write.parquet(f"{loaded}/unreadable")
    return files.filter("reason is null").drop("file_name", "reason")


def write_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = graph.turtle_documents(_latest(spark, data_dir), NS)
    path = fresh_dir(spark, "turtle")
    turtle.write_turtle(docs, path)
    return turtle.read_turtle(spark, path)


def write_turtle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_dir(spark, "turtle-files")
    written = turtle.write_turtle_files(turtle_documents(spark, data_dir), folder)
    written.write.mode("overwrite").parquet(folder + "-written")
    names = spark.read.parquet(folder + "-written")
    return turtle.read_turtle_files(spark, folder, names)


def shipments_to_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch job: raw topic -> quarantine rejects -> latest accepted
    message per document -> one Turtle document per shipment, stored and
    read back."""
    checked = _checked(spark, data_dir)
    base = fresh_dir(spark, "shipments-to-turtle")
    write_quarantine(checked, f"{base}/quarantine")
    latest = latest_ops.latest_shipments(validation.accepted(checked))
    docs = graph.turtle_documents(latest, NS).select("doc_key", "shipment_id", "n_triples", "turtle")
    docs.write.parquet(f"{base}/documents")
    return spark.read.parquet(f"{base}/documents")
