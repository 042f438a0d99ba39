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
),
terms AS (
    SELECT s.scenario_id, s.time_step, s.tail_event_flag, p.instrument_id, p.w,
        p.annual_return / 252.0::DOUBLE AS drift,
        p.beta * s.market_shock AS systematic,
        CASE WHEN p.sector_idx = s.sector_shock_idx THEN s.vol_shock * p.annual_volatility
             ELSE 0.0::DOUBLE END AS sector_hit,
        s.credit_spread_shock * (p.credit_rating_score / 10.0::DOUBLE) AS credit_component,
        s.momentum_factor * p.beta * 0.5::DOUBLE AS momentum_component
    FROM scenarios s CROSS JOIN prepared p
),
cells AS (
    SELECT *, drift + systematic + sector_hit + credit_component + momentum_component AS daily_return
    FROM terms
),
weighted AS (SELECT *, daily_return * w AS weighted_return FROM cells),
daily AS (
    SELECT scenario_id, time_step,
           sum(weighted_return) AS portfolio_daily_return,
           avg(daily_return) AS avg_instrument_return,
           stddev_samp(daily_return) AS cross_section_vol,
           sum(CASE WHEN tail_event_flag THEN weighted_return ELSE 0.0::DOUBLE END) AS tail_event_pnl,
           count(*) AS n_instruments
    FROM weighted GROUP BY scenario_id, time_step
),
stats AS (
    SELECT scenario_id,
           avg(portfolio_daily_return) AS avg_daily_return,
           stddev_samp(portfolio_daily_return) AS daily_vol,
           min(portfolio_daily_return) AS worst_day,
           max(portfolio_daily_return) AS best_day,
           sum(tail_event_pnl) AS total_tail_pnl,
           avg(cross_section_vol) AS avg_cross_section_vol,
           exp(sum(CASE WHEN portfolio_daily_return > -1 THEN ln(1 + portfolio_daily_return) END)) - 1
               AS cumulative_return
    FROM daily GROUP BY scenario_id
),
annual AS (
    SELECT *, avg_daily_return * 252 AS annualized_return, daily_vol * sqrt(252) AS annualized_vol
    FROM stats
),
results AS (
    SELECT scenario_id, avg_daily_return, daily_vol, worst_day, best_day, total_tail_pnl,
           avg_cross_section_vol, cumulative_return, annualized_return, annualized_vol,
           CASE WHEN annualized_vol > 0 THEN annualized_return / annualized_vol ELSE 0.0 END
               AS sharpe_ratio
    FROM annual
)
SELECT scenario_id, annualized_return, annualized_vol FROM results
