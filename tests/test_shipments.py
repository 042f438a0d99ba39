"""Shipment messages: decoding, validation, status, identifiers, latest
state, graph and Turtle."""

from __future__ import annotations

import json
import re
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meridian import schemas
from meridian.functions.rdf import decimal_lexical
from meridian.functions.status import normalize_status
from meridian.functions.text import slug
from meridian.operators import graph, latest, messages, validation

T0 = datetime(2026, 10, 1, 12, 0, tzinfo=timezone.utc)


def payload(**over):
    # A made-up shipment message for the tests.
    body = {
        "shipment_id": "s-1", "order_id": "ORD-1", "carrier": "Acme Freight", "status": "in_transit",
        "origin": "New York, NY", "destination": "São Paulo, BR", "weight_kg": 12.5,
        "estimated_delivery": "2026-10-05T13:22:01.123456+00:00", "timestamp": "2026-10-01T00:00:00+00:00",
    }
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...}).encode()


def envelope(spark, values, start=1, partition=0, ts=T0):
    rows = [(None, v, "shipments", partition, start + i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


# Made-up broken payloads for the tests: unparsable, not an object, single
# quotes, invalid UTF-8, truncated, and a tombstone.
BROKEN = [
    b"{oops",
    b"[1]",
    b'"just a string"',
    b"null",
    b"",
    b"{'shipment_id': 'x'}",
    b"\xff\xfe{}",
    b'{"shipment_id": "s-2", "order_id": "ORD-2", "carrier"',
    None,
]


def test_decode_flags_what_is_not_an_object(spark):
    out = messages.decode_shipments(envelope(spark, BROKEN + [payload()])).orderBy("offset").collect()
    errors = [r.decode_error for r in out]
    assert errors == ["not_json_object"] * 6 + ["not_utf8", "not_json_object", "not_json_object", None]
    good = out[-1]
    assert (good.shipment_id, good.weight_kg, good.destination) == ("s-1", 12.5, "São Paulo, BR")
    assert good.sent_at == "2026-10-01T00:00:00+00:00"


def test_decode_escapes_and_unknown_keys(spark):
    raw = b'{"shipment_id": "s\\u00e9", "notes": "x", "schema_version": 2, "weight_kg": 1e-4}'
    r = messages.decode_shipments(envelope(spark, [raw])).collect()[0]
    assert r.decode_error is None and r.shipment_id == "sé" and r.weight_kg == 0.0001


@pytest.mark.parametrize(
    "over, reason",
    [
        ({}, None),
        ({"shipment_id": ...}, "missing_shipment_id"),
        ({"weight_kg": None}, "missing_weight_kg"),
        ({"weight_kg": ...}, "missing_weight_kg"),
        ({"estimated_delivery": ...}, "missing_estimated_delivery"),
        ({"order_id": None}, "missing_order_id"),
        ({"carrier": ...}, "missing_carrier"),
        ({"origin": ...}, "missing_origin"),
        ({"destination": None}, "missing_destination"),
        ({"weight_kg": "12.5"}, "bad_weight_kg"),
        ({"estimated_delivery": "TBD"}, "bad_estimated_delivery"),
        ({"estimated_delivery": ""}, "bad_estimated_delivery"),
        ({"estimated_delivery": "31/10/2026"}, "bad_estimated_delivery"),
        ({"estimated_delivery": "2026-13-40T99:00:00+00:00"}, "bad_estimated_delivery"),
        ({"estimated_delivery": "2026-02-30T10:00:00"}, "bad_estimated_delivery"),
        ({"estimated_delivery": "2026-11-01T10:00:00Z"}, None),
        ({"estimated_delivery": "2026-11-01T10:00:00"}, None),
        ({"estimated_delivery": "2026-11-01T10:00:00.5-03:30"}, None),
        ({"weight_kg": -2.0, "status": None, "carrier": ""}, None),
    ],
)
def test_validation_reason(spark, over, reason):
    r = validation.validate_shipments(envelope(spark, [payload(**over)])).collect()[0]
    assert r.reject_reason == reason


def test_payload_is_one_object_and_nothing_else(spark):
    # Made-up payloads: the first seven have something behind their first value.
    broken = [b'{"a":1},"x":{}', b'{"a":1} {"b":2}', b'{"a":1}]', b"[] }", b"5 }", b'{"a":1},', b'{"a":1} b']
    sound = [b' {"a":1}', b'{"a":{}}', b'{"a":1} ', b'{"a":"}"}', '{"é":"東"}'.encode(), b"{}"]
    found = validation.checked(envelope(spark, broken + sound)).orderBy("offset").collect()
    assert [r.decode_error for r in found] == ["not_json_object"] * len(broken) + [None] * len(sound)


def test_missing_field_is_checked_in_order(spark):
    r = validation.validate_shipments(envelope(spark, [payload(carrier=..., order_id=...)])).collect()[0]
    assert r.reject_reason == "missing_order_id"


def test_quarantine_and_accepted_partition_the_input(spark):
    values = BROKEN + [payload(), payload(carrier=...)]
    checked = validation.checked(envelope(spark, values))
    q = validation.quarantine(checked)
    assert q.count() + validation.accepted(checked).count() == len(values)
    assert q.where(F.col("value").isNull()).count() == 1


@pytest.mark.parametrize(
    "raw, expected",
    [("IN_TRANSIT", "Shipped"), ("returned", "Booked"), ("lost", "Booked"), (" delivered", "Booked"),
     (None, "Booked"), ("Delivered", "Delivered"), ("booked", "Booked"), ("Shipped", "Shipped")],
)
def test_normalize_status(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "status string")
    assert df.select(normalize_status("status")).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("New York, NY", "New_York_NY"), ("São Paulo, BR", "S_o_Paulo_BR"), ("__a--b__", "a_b"), ("東京", ""),
     ("d34245a2-a3c2-4631", "d34245a2_a3c2_4631")],
)
def test_slug(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(slug("x")).collect()[0][0] == expected


def test_slug_keeps_only_ascii_letters_and_digits(spark):
    chars = [chr(i) for i in range(1, 0x250)] + ["\u0660", "\u2028", "\uff21", "\U0001d400", "\U0001f6a2"]
    df = spark.createDataFrame([(c, f"a{c}b") for c in chars], "c string, x string")
    for c, made in df.select("c", slug("x")).collect():
        assert made == (f"a{c}b" if c.isascii() and c.isalnum() else "a_b"), hex(ord(c))


def test_slug_takes_about_as_long_as_a_plain_replacement(spark):
    names = spark.range(0, 800_000, 1, 8).select(F.concat("id", F.lit("-df9f-411b-a510-6a2a4927556f")).alias("x")).persist()
    names.count()

    def seconds(column):
        took = []
        for _ in range(3):
            began = time.perf_counter()
            names.select(column).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - began)
        return min(took)

    try:
        assert seconds(slug("x")) < 4 * seconds(F.regexp_replace("x", "-+", "_"))
    finally:
        names.unpersist()


@pytest.mark.parametrize(
    "value, text",
    [(12.5, "12.5"), (3.0, "3.0"), (0.0001, "0.0001"), (-2.5, "-2.5"), (1e7, "10000000.0"),
     (123456789.0, "123456789.0"), (1.2345e-5, "0.000012345"), (0.0, "0.0"), (28.99, "28.99")],
)
def test_decimal_lexical(spark, value, text):
    df = spark.createDataFrame([(value,)], "w double")
    assert df.select(decimal_lexical("w")).collect()[0][0] == text


def test_encode_then_decode_gives_the_row_back(spark):
    ts = datetime(2026, 10, 5, 13, 22, 1, 123456, tzinfo=timezone.utc)
    rows = [("s-1", "ORD-1", "Acme", "picked_up", "Ñandú, AR", "Oslo \"N\"", 1.25, ts, T0),
            ("s-2", None, "Acme", None, "A", "B", None, None, T0)]
    updates = spark.createDataFrame(rows, schemas.SHIPMENT_UPDATES)
    enc = messages.encode_shipments(updates)
    text = [json.loads(r.value.decode()) for r in enc.orderBy("shipment_id").collect()]
    assert text[0]["estimated_delivery"] == "2026-10-05T13:22:01.123456+00:00"
    assert text[0]["weight_kg"] == 1.25
    env = enc.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                     F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"))
    dec = {r.shipment_id: r for r in messages.decode_shipments(env).collect()}
    assert dec["s-1"].destination == 'Oslo "N"' and dec["s-1"].weight_kg == 1.25
    assert dec["s-2"].order_id is None and dec["s-2"].status is None


def test_latest_message_wins_by_arrival(spark):
    env = envelope(spark, [payload(status="delivered"), payload(status="picked_up")])
    docs = latest.latest_shipments(validation.accepted(validation.checked(env))).collect()
    assert len(docs) == 1 and docs[0].status == "Shipped" and docs[0].offset == 2


def test_later_rejected_message_does_not_replace(spark):
    env = envelope(spark, [payload(status="delivered"), payload(weight_kg="x", status="picked_up")])
    docs = latest.latest_shipments(validation.accepted(validation.checked(env))).collect()
    assert docs[0].status == "Delivered"


def test_dwell_times_span_first_to_latest_accepted_message(spark):
    from datetime import timedelta

    later = T0 + timedelta(hours=2)
    rows = [
        (None, payload(weight_kg="x"), "shipments", 0, 0, T0 - timedelta(hours=1)),
        (None, payload(status="label_created"), "shipments", 0, 1, T0),
        (None, payload(status="picked_up"), "shipments", 0, 5, later),
        (None, payload(status="delivered"), "shipments", 1, 0, later),
        (None, payload(shipment_id="s-2"), "shipments", 1, 1, T0),
    ]
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    got = {r.doc_key: r for r in latest.dwell_times(validation.accepted(validation.checked(env))).collect()}
    assert set(got) == {"s_1", "s_2"}
    one = got["s_1"]
    assert (one.n_messages, one.status, one.dwell_seconds) == (3, "Delivered", 7200.0)
    assert one.last_seen - one.first_seen == later - T0
    two = got["s_2"]
    assert (two.n_messages, two.status, two.dwell_seconds) == (1, "Shipped", 0.0)


def _docs(spark, *payloads):
    env = spark.createDataFrame(
        [(None, p, "shipments", 0, i, T0) for i, p in enumerate(payloads)], schemas.ENVELOPE
    )
    return latest.latest_shipments(validation.accepted(validation.checked(env)))


def test_document_triple_counts(spark):
    docs = _docs(
        spark,
        payload(shipment_id="a"),
        payload(shipment_id="b", origin="Oslo", destination="Oslo"),
        payload(shipment_id="c", origin="A.B", destination="A B"),
    )
    counts = {r.doc_key: r.n_triples for r in graph.turtle_documents(docs).collect()}
    assert counts == {"a": 28, "b": 26, "c": 27}
    g = graph.shipment_graph(docs)
    assert g.where(F.col("predicate").endswith("hasStatus")).groupBy("doc_key").count().where("count != 1").count() == 0


def test_merged_graph_keeps_vocabulary_once(spark):
    docs = _docs(spark, payload(shipment_id="a"), payload(shipment_id="b"))
    merged = graph.merged_graph(docs)
    vocab = merged.where(F.col("subject").isin(*[f"http://example.org/shipment#{c}" for c in graph.CLASSES]))
    assert vocab.count() == 5
    # Two shipments sharing order, carrier and both places: the vocabulary,
    # five triples per shipment, each shared entity's type and name once, and
    # each shipment's four links.
    vocabulary, per_shipment, shared_entities, links = 11, 2 * 5, 4 * 2, 2 * 4
    assert merged.count() == vocabulary + per_shipment + shared_entities + links


LINE = re.compile(r'^<([^>]*)> <([^>]*)> (<[^>]*>|"((?:[^"\\]|\\.)*)"(\^\^<[^>]*>)?) \.$')


def test_turtle_lines_round_trip(spark):
    # A made-up name with characters that need escaping.
    docs = _docs(spark, payload(shipment_id="q", carrier='Back\\slash "Quote"\nNew\rLine'))
    doc = graph.turtle_documents(docs).collect()[0]
    body = [l for l in doc.turtle.split("\n") if not l.startswith("@prefix")]
    assert len(body) == doc.n_triples
    names = []
    for line in body:
        m = LINE.match(line)
        assert m, line
        if m.group(2).endswith("carrierName"):
            names.append(m.group(4))
    unescaped = names[0].replace("\\n", "\n").replace("\\r", "\r").replace('\\"', '"').replace("\\\\", "\\")
    assert unescaped == 'Back\\slash "Quote"\nNew\rLine'
