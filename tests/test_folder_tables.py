"""Streams over tables stored as folders, odd JSON payloads, and exact ranks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from meridian import schemas
from meridian.operators.messages import decode_shipments
from meridian.operators.ranking import values_at_ranks


# Deliberately broken payloads, made up for this test.
@pytest.mark.parametrize(
    ("payload", "accepted"),
    [
        ('{"shipment_id":"a"}', True), ('{"shipment_id":"a"}\n', True), ('\t{"shipment_id":"a"}\t\r\n', True),
        ('{"shipment_id":"a"}}', False), ('{"shipment_id":"a"}]', False), ('{"shipment_id":"a"} {"x":1}', False),
        ('{"shipment_id":"a"},{"x":1}', False), ('{"shipment_id":"a"} junk}', False), ("[1]", False), ("", False),
    ],
)
def test_payload_is_one_json_object(spark, payload, accepted):
    row = (None, payload.encode(), "shipments", 0, 1, datetime.datetime(2026, 10, 1))
    got = decode_shipments(spark.createDataFrame([row], schemas.ENVELOPE)).first()
    assert (got["decode_error"], got["shipment_id"]) == ((None, "a") if accepted else ("not_json_object", None))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_with_a_hot_value(spark, reuse):
    values = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = dict(map(tuple, values_at_ranks(values, "v", (0.01, 0.5, 0.75)).collect()))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {0.01: 0.0, 0.5: 0.0, 0.75: 199_999.0}
