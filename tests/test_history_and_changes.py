"""Shipment histories against a plain walk through the messages, and graph changes
against the two graphs they lead from and to."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from meridian import schemas
from meridian.functions.status import normalize_status
from meridian.operators import graph, history
from meridian.operators.latest import latest_shipments
from meridian.operators.validation import accepted, checked
from meridian.plans import shipments
from meridian.sources.tables import read_table


def test_history_equals_a_walk_through_the_messages(spark, data_root):
    folder = str(data_root / "odd")
    messages = accepted(checked(read_table(spark, folder, "shipment_topic", schemas.ENVELOPE)))
    found = {}
    for r in shipments.shipment_history(spark, folder).orderBy("doc_key", "valid_from").collect():
        found.setdefault(r.doc_key, []).append(tuple(r[1:]))

    rows = messages.withColumn("status", normalize_status("status")).select(
        "doc_key", "timestamp", "partition", "offset", *history.STATE
    ).collect()
    expected = {}
    for key, mine in groupby(sorted(rows, key=lambda r: r[:4]), key=lambda r: r.doc_key):
        moments = [list(same)[-1] for _, same in groupby(mine, key=lambda r: r.timestamp)]
        starts = [m for i, m in enumerate(moments) if not i or tuple(m[4:]) != tuple(moments[i - 1][4:])]
        ends = [m.timestamp for m in starts[1:]] + [None]
        expected[key] = [(m.timestamp, end, *m[4:]) for m, end in zip(starts, ends)]
    assert found == expected
    now = shipments.shipment_history(spark, folder).filter("valid_to IS NULL").select("doc_key", *history.STATE)
    latest = latest_shipments(messages).select("doc_key", *history.STATE)
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, latest.collect()))


def test_changes_lead_from_the_old_graph_to_the_new(spark, data_root):
    folder = str(data_root / "odd")
    old = read_table(spark, folder, "tracking_state", schemas.TRACKING_STATE)
    new = shipments.upsert_tracking_state(spark, folder)

    def triples(state):
        whole = graph.merged_graph(state).filter("subject IS NOT NULL AND object IS NOT NULL")
        return {tuple(r) for r in whole.collect()}

    changes = {"add": set(), "remove": set()}
    for r in shipments.graph_changes(spark, folder).collect():
        changes[r.change].add(tuple(r[1:]))
    before, after = triples(old), triples(new)
    assert changes == {"add": after - before, "remove": before - after}
    assert changes["add"] and changes["remove"]
    assert graph.graph_changes(new, new).isEmpty()


def test_busy_shipment_is_compared_across_ranges(spark):
    rows = spark.range(5000).select(F.lit("busy").alias("k"), "id").repartition(7)
    found = history.with_previous(rows, "k", "id", F.struct("id")).select("id", "previous.id").collect()
    assert sorted((i, -1 if p is None else p) for i, p in found) == [(i, i - 1) for i in range(5000)]
