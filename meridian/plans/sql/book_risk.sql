-- DuckDB statement of what the job of the same name returns.
WITH known AS (SELECT DISTINCT * EXCLUDE (weight) FROM instruments),
sectors AS (
    SELECT sector, CAST(row_number() OVER (ORDER BY sector) - 1 AS INTEGER) AS sector_idx
    FROM (SELECT DISTINCT sector FROM instruments WHERE sector IS NOT NULL) d
),
-- Weights that sum to zero but for the rounding of doubles can't be normalized.
totals AS (
    SELECT portfolio_id, CASE WHEN abs(sum(weight)) > 1e-12 * sum(abs(weight)) THEN sum(weight) END AS total
    FROM holdings GROUP BY portfolio_id
),
held AS (
    SELECT h.portfolio_id, h.instrument_id, h.weight / t.total AS w, k.annual_return, k.annual_volatility,
           k.beta, k.credit_rating_score, s.sector_idx
    FROM holdings h JOIN totals t USING (portfolio_id)
    LEFT JOIN known k USING (instrument_id) LEFT JOIN sectors s USING (sector)
    WHERE t.total IS NOT NULL
),
cells AS (
    SELECT s.scenario_id, s.time_step, h.portfolio_id, h.instrument_id,
        h.w * (h.annual_return / 252.0::DOUBLE + h.beta * s.market_shock
        + CASE WHEN h.sector_idx = s.sector_shock_idx THEN s.vol_shock * h.annual_volatility ELSE 0.0::DOUBLE END
        + s.credit_spread_shock * (h.credit_rating_score / 10.0::DOUBLE)
        + s.momentum_factor * h.beta * 0.5::DOUBLE) AS weighted_return
    FROM scenarios s CROSS JOIN held h
),
daily AS (
    SELECT portfolio_id, scenario_id, time_step, sum(weighted_return) AS r
    FROM cells GROUP BY portfolio_id, scenario_id, time_step
),
results AS (
    SELECT portfolio_id, scenario_id,
           exp(sum(CASE WHEN r > -1 THEN ln(1 + r) END)) - 1 AS cumulative_return,
           CASE WHEN stddev_samp(r) > 0 THEN avg(r) * 252 / (stddev_samp(r) * sqrt(252)) ELSE 0.0 END AS sharpe_ratio
    FROM daily GROUP BY portfolio_id, scenario_id
),
ranked AS (
    SELECT portfolio_id, cumulative_return AS v,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY cumulative_return) AS rk,
           count(*) OVER (PARTITION BY portfolio_id) AS n
    FROM results WHERE cumulative_return IS NOT NULL
),
var AS (
    SELECT portfolio_id,
           max(v) FILTER (rk = greatest(1, CAST(ceil(0.05 * n) AS BIGINT))) AS var_95,
           max(v) FILTER (rk = greatest(1, CAST(ceil(0.01 * n) AS BIGINT))) AS var_99
    FROM ranked GROUP BY portfolio_id
),
counts AS (
    SELECT portfolio_id, count(*) AS n_holdings,
           count(*) FILTER (instrument_id NOT IN (SELECT instrument_id FROM instruments)) AS n_unknown
    FROM holdings GROUP BY portfolio_id
),
figures AS (
    SELECT portfolio_id, avg(cumulative_return) AS mean_cum_return,
           max(var_95) AS var_95, avg(cumulative_return) FILTER (cumulative_return <= var_95) AS cvar_95,
           max(var_99) AS var_99, avg(cumulative_return) FILTER (cumulative_return <= var_99) AS cvar_99,
           avg(sharpe_ratio) AS mean_sharpe,
           count(*) FILTER (cumulative_return < 0)::DOUBLE / count(*) AS p_loss
    FROM results LEFT JOIN var USING (portfolio_id) GROUP BY portfolio_id
)
SELECT * FROM counts LEFT JOIN figures USING (portfolio_id)
