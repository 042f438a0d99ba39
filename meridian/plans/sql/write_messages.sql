-- DuckDB statement of what the job of the same name returns.
SELECT CAST(NULL AS BLOB) AS key, value, 'shipments_out' AS topic
FROM (SELECT DISTINCT "partition", "offset", value FROM shipment_topic) d
