-- DuckDB statement of what the job of the same name returns.
SELECT d.scenario_id, CAST(g.time_step AS BIGINT) AS time_step
FROM (SELECT DISTINCT scenario_id FROM scenarios WHERE scenario_id IS NOT NULL) d,
     range(0, 252) AS g(time_step)
