"""Shipment messages: decode raw topic envelopes, encode typed updates.

Decoding is two JSON passes of Spark's own parser over each payload, both in
generated JVM code: one reads every field as text and flags anything that is
not a JSON object; a second, narrow one reads only ``weight_kg`` as a number
to tell a JSON number from a string. Invalid UTF-8 is detected before parsing
so one bad payload never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian import schemas

TEXT_FIELDS = (
    "shipment_id", "order_id", "carrier", "status", "origin", "destination",
    "estimated_delivery",
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

_TEXT_SCHEMA = (
    ", ".join(f"`{f}` STRING" for f in TEXT_FIELDS)
    + ", `weight_kg` STRING, `timestamp` STRING, `_corrupt` STRING"
)
_NUMBER_SCHEMA = "`weight_kg` DOUBLE, `_corrupt` STRING"

NOT_UTF8 = "not_utf8"
NOT_JSON_OBJECT = "not_json_object"

# ISO-8601 timestamp text; the calendar date is checked separately.
_ISO_TS = (
    r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

ENCODE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


# Parts made of what one task reads of a topic (128 MB of a file, by Spark's default).
PARTS_PER_READ = 4


def even_parts(envelope: DataFrame) -> int:
    """Number of parts to deal a topic's messages into: more for a larger topic, so that
    a part stays small, and at least the session's shuffle partitions."""
    least = int(envelope.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, PARTS_PER_READ * envelope.rdd.getNumPartitions())


def spread(envelope: DataFrame) -> DataFrame:
    """Deal messages out evenly before they are decoded. A file is read by as few tasks as
    it has row groups, and decoding takes far longer than reading."""
    return envelope.repartition(even_parts(envelope))


def decode(envelope: DataFrame) -> DataFrame:
    """All envelope columns plus ``decode_error``, the decoded text fields,
    ``weight_kg`` (a JSON number, else null), ``sent_at`` (the payload's
    ``timestamp`` text) and two flags used by validation:
    ``_weight_present`` (key present and not JSON null) and
    ``_weight_number``."""
    text = F.col("value").cast("string")
    utf8_ok = F.col("value").isNull() | F.is_valid_utf8(text)
    readable = utf8_ok & F.col("value").isNotNull()
    # Spark's parser stops after the first complete value. The payload is one
    # object and nothing else if it is valid both as the only element of an
    # array and as the only member of an object: whatever follows the closing
    # brace breaks one of the two.
    # An object whose only closing brace is its last character needs no such parses.
    body = F.col("value").cast("string")
    flat = F.startswith(body, F.lit("{")) & (F.instr(body, "}") == F.length(body))
    alone = flat | (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit('[{"m":'), body, F.lit("}]"))) == 1
    )
    # The parses are emitted through a one-element generator: later filters
    # on the decoded fields then refer to its output instead of having the
    # optimizer copy the parse into every predicate.
    staged = envelope.select(
        *envelope.columns,
        F.inline(F.array(F.struct(
            utf8_ok.alias("_utf8"),
            F.when(readable, F.coalesce(alone, F.lit(False))).alias("_alone"),
            F.when(readable, F.from_json(text, _TEXT_SCHEMA, _JSON_OPTIONS)).alias("_p"),
            F.when(readable, F.from_json(text, _NUMBER_SCHEMA, _JSON_OPTIONS)).alias("_n"),
        ))),
    )
    is_object = (
        F.col("_p").isNotNull()
        & F.col("_p._corrupt").isNull()
        & F.col("_alone")
    )
    error = (
        F.when(~F.col("_utf8"), F.lit(NOT_UTF8))
        .when(~is_object, F.lit(NOT_JSON_OBJECT))
    )
    fields = {f: F.when(is_object, F.col(f"_p.{f}")) for f in TEXT_FIELDS}
    weight_present = is_object & F.col("_p.weight_kg").isNotNull()
    weight_number = weight_present & F.col("_n.weight_kg").isNotNull() & F.col("_n._corrupt").isNull()
    return staged.select(
        *envelope.columns,
        error.alias("decode_error"),
        *[e.alias(f) for f, e in fields.items()],
        F.when(weight_number, F.col("_n.weight_kg")).alias("weight_kg"),
        F.when(is_object, F.col("_p.timestamp")).alias("sent_at"),
        weight_present.alias("_weight_present"),
        weight_number.alias("_weight_number"),
    )


DECODED_COLUMNS = [
    "partition", "offset", "timestamp", "decode_error", "shipment_id", "order_id", "carrier",
    "status", "origin", "destination", "weight_kg", "estimated_delivery", "sent_at",
]


def decode_shipments(envelope: DataFrame) -> DataFrame:
    """One row per message: position, broker time, ``decode_error``
    (``not_utf8``, ``not_json_object`` or null) and the decoded record."""
    return decode(envelope).select(*DECODED_COLUMNS)


def valid_iso_timestamp(col: Column | str) -> Column:
    """True for ``YYYY-MM-DDThh:mm:ss`` with optional fraction and optional
    ``Z`` or ``+hh:mm`` offset that names a real calendar date and time."""
    c = F.col(col) if isinstance(col, str) else col
    shape = c.rlike(_ISO_TS)
    real_date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shape & real_date, F.lit(False))


def encode_shipments(updates: DataFrame) -> DataFrame:
    """``shipment_id`` and ``value``: the UTF-8 bytes of one JSON object per
    update, timestamps as UTC ISO-8601 text with six fraction digits and a
    ``+00:00`` offset. Null columns are omitted."""
    u = schemas.conform(updates, schemas.SHIPMENT_UPDATES)
    payload = F.to_json(
        F.struct(*[F.col(f.name) for f in schemas.SHIPMENT_UPDATES.fields]),
        {"timestampFormat": ENCODE_TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )
    return u.select("shipment_id", F.encode(payload, "UTF-8").alias("value"))
