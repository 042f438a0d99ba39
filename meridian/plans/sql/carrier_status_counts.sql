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
),
checked AS (
    SELECT *,
           CASE WHEN decode_error IS NOT NULL THEN decode_error
                WHEN shipment_id IS NULL THEN 'missing_shipment_id'
                WHEN weight_type IS NULL OR weight_type = 'NULL' THEN 'missing_weight_kg'
                WHEN estimated_delivery IS NULL THEN 'missing_estimated_delivery'
                WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN carrier IS NULL THEN 'missing_carrier'
                WHEN origin IS NULL THEN 'missing_origin'
                WHEN destination IS NULL THEN 'missing_destination'
                WHEN weight_kg IS NULL THEN 'bad_weight_kg'
                WHEN NOT (regexp_full_match(estimated_delivery, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                          AND try_strptime(substr(estimated_delivery, 1, 10), '%Y-%m-%d') IS NOT NULL)
                     THEN 'bad_estimated_delivery'
           END AS reject_reason
    FROM decoded
),
accepted AS (
    SELECT *, trim(regexp_replace(shipment_id, '[^A-Za-z0-9]+', '_', 'g'), '_') AS doc_key,
           row_number() OVER (PARTITION BY trim(regexp_replace(shipment_id, '[^A-Za-z0-9]+', '_', 'g'), '_')
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS pick
    FROM checked WHERE reject_reason IS NULL
),
latest AS (
    SELECT doc_key, shipment_id, order_id, carrier, CASE lower(status)
                WHEN 'label_created' THEN 'Booked' WHEN 'returned' THEN 'Booked'
                WHEN 'booked' THEN 'Booked' WHEN 'picked_up' THEN 'Shipped'
                WHEN 'in_transit' THEN 'Shipped' WHEN 'out_for_delivery' THEN 'Shipped'
                WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered'
                ELSE 'Booked' END AS status,
           origin, destination, weight_kg, estimated_delivery, "partition", "offset", "timestamp"
    FROM accepted WHERE pick = 1
)
SELECT carrier, status, count(*) AS n_shipments FROM latest GROUP BY carrier, status
