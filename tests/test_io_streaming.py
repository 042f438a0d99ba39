"""Sources and sinks round trips, and streaming jobs across restarts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from meridian import schemas
from meridian.operators import graph, latest, messages, validation
from meridian.sources import results

T0 = datetime(2026, 10, 1, tzinfo=timezone.utc)


def result_rows(spark, n, shift=0.0):
    return spark.createDataFrame(
        [(i, 0.001, 0.01, -0.02, 0.03, 0.0, 0.015, 0.1 + shift + i / 100, 0.252, 0.16, 1.5) for i in range(n)],
        schemas.SCENARIO_RESULTS,
    )


def test_write_results_replaces_and_read_uses_declared_schema(spark, scratch_dir):
    path = f"{scratch_dir}/nested/results"
    results.write_results(result_rows(spark, 5, shift=1.0), path)
    results.write_results(result_rows(spark, 3), path)
    back = results.read_results(spark, path)
    assert back.schema == schemas.SCENARIO_RESULTS
    assert sorted(r.scenario_id for r in back.collect()) == [0, 1, 2]
    assert {round(r.cumulative_return, 6) for r in back.collect()} == {0.1, 0.11, 0.12}


def test_read_results_fills_missing_and_drops_extra(spark, scratch_dir):
    path = f"{scratch_dir}/partial"
    spark.createDataFrame([(1, 0.5, "x")], "scenario_id bigint, cumulative_return double, note string").write.parquet(path)
    back = results.read_results(spark, path).collect()[0]
    assert back.scenario_id == 1 and back.cumulative_return == 0.5 and back.sharpe_ratio is None
    assert "note" not in results.read_results(spark, path).columns


def message(i, shipment, status, partition=0, offset=None, ts=None):
    # A made-up topic message for the tests.
    body = {"shipment_id": shipment, "order_id": "ORD-1", "carrier": "Acme", "status": status,
            "origin": "A", "destination": "B", "weight_kg": 1.5,
            "estimated_delivery": "2026-10-05T10:00:00+00:00"}
    return (None, json.dumps(body).encode(), "shipments", partition, offset if offset is not None else i,
            ts or T0 + timedelta(minutes=i))


def land(spark, folder, batches):
    """Append each list of messages as its own file to an envelope folder."""
    for rows in batches:
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_a_larger_topic_is_dealt_into_more_parts(spark):
    rows = spark.createDataFrame([message(i, f"s{i}", "picked_up") for i in range(80)], schemas.ENVELOPE)
    assert [messages.spread(rows.repartition(n)).rdd.getNumPartitions() for n in (1, 5, 20)] == [8, 20, 80]


def batch_expected(spark, rows):
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    docs = graph.turtle_documents(latest.latest_shipments(validation.accepted(validation.checked(env))))
    return sorted(docs.select("doc_key", "shipment_id", "n_triples", "turtle").collect())
