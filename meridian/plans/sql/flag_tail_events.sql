-- DuckDB statement of what the job of the same name returns.
SELECT scenario_id, time_step, market_shock, rate_shock, vol_shock, sector_shock_idx,
       coalesce(abs(market_shock) > 0.04, false) AS tail_event_flag,
       credit_spread_shock, momentum_factor
FROM scenarios
