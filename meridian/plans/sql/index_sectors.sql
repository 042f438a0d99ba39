-- DuckDB statement of what the job of the same name returns.
WITH inst AS (
    SELECT i.*, i.weight / t.total AS w
    FROM instruments i, (SELECT sum(weight) AS total FROM instruments) t
),
sectors AS (
    SELECT sector, CAST(row_number() OVER (ORDER BY sector) - 1 AS INTEGER) AS sector_idx
    FROM (SELECT DISTINCT sector FROM instruments WHERE sector IS NOT NULL) d
),
prepared AS (
    SELECT inst.*, sectors.sector_idx FROM inst LEFT JOIN sectors USING (sector)
)
SELECT instrument_id, sector, sector_idx FROM prepared
