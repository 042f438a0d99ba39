-- DuckDB statement of what the job of the same name returns.
WITH raw AS (
    SELECT key, value, topic, "partition", "offset", "timestamp", try(decode(value)) AS s
    FROM shipment_topic
),
flagged AS (
    SELECT *,
           CASE WHEN value IS NOT NULL AND s IS NULL THEN 'not_utf8'
                WHEN s IS NULL OR NOT coalesce(try(json_valid(s)), false)
                     OR try(json_type(s)) <> 'OBJECT' THEN 'not_json_object'
           END AS decode_error
    FROM raw
),
fields AS (
    SELECT *,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.shipment_id')) END AS shipment_id,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.order_id')) END AS order_id,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.carrier')) END AS carrier,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.status')) END AS status,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.origin')) END AS origin,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.destination')) END AS destination,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.estimated_delivery')) END AS estimated_delivery,
           CASE WHEN decode_error IS NULL THEN try(json_extract_string(s, '$.timestamp')) END AS sent_at,
           CASE WHEN decode_error IS NULL THEN try(json_type(s, '$.weight_kg')) END AS weight_type
    FROM flagged
),
decoded AS (
    SELECT *,
           CASE WHEN weight_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN try(CAST(json_extract(s, '$.weight_kg') AS DOUBLE)) END AS weight_kg
    FROM fields
)
SELECT "partition", "offset", "timestamp", decode_error, shipment_id, order_id, carrier, status,
       origin, destination, weight_kg, estimated_delivery, sent_at
FROM decoded
