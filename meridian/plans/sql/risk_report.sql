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
),
one AS (
    SELECT count(*) AS n_scenarios, avg(cumulative_return) AS mean_cum_return,
           stddev_samp(cumulative_return) AS std_cum_return,
           min(cumulative_return) AS min_cum_return, max(cumulative_return) AS max_cum_return,
           avg(annualized_return) AS mean_ann_return, avg(annualized_vol) AS mean_ann_vol,
           avg(sharpe_ratio) AS mean_sharpe, avg(worst_day) AS mean_worst_day,
           avg(best_day) AS mean_best_day, avg(total_tail_pnl) AS mean_tail_pnl,
           count(*) FILTER (WHERE cumulative_return < 0) / count(*)::DOUBLE AS p_loss,
       count(*) FILTER (WHERE cumulative_return > 0.10) / count(*)::DOUBLE AS p_gain_10,
       count(*) FILTER (WHERE cumulative_return > 0.25) / count(*)::DOUBLE AS p_gain_25,
       count(*) FILTER (WHERE cumulative_return < -0.10) / count(*)::DOUBLE AS p_loss_10,
       count(*) FILTER (WHERE cumulative_return < -0.25) / count(*)::DOUBLE AS p_loss_25
    FROM results
),
counts AS (
    SELECT (SELECT count(DISTINCT instrument_id) FROM instruments) AS n_instruments,
           (SELECT count(DISTINCT time_step) FROM scenarios) AS n_steps
),
ranked AS (
    SELECT cumulative_return AS v, row_number() OVER (ORDER BY cumulative_return) AS rk
    FROM results WHERE cumulative_return IS NOT NULL
),
n AS (SELECT count(*) AS n FROM ranked),
levels(p) AS (VALUES (0.01), (0.05), (0.25), (0.5), (0.75), (0.95), (0.99)),
quantiles AS (
    SELECT CAST(l.p AS DOUBLE) AS prob, r.v AS value
    FROM levels l CROSS JOIN n
    LEFT JOIN ranked r ON r.rk = greatest(1, CAST(ceil(l.p * n.n) AS BIGINT))
),
ret_q AS (SELECT max(CASE WHEN prob = 0.01 THEN value END) AS cum_return_p01,
       max(CASE WHEN prob = 0.05 THEN value END) AS cum_return_p05,
       max(CASE WHEN prob = 0.25 THEN value END) AS cum_return_p25,
       max(CASE WHEN prob = 0.5 THEN value END) AS cum_return_p50,
       max(CASE WHEN prob = 0.75 THEN value END) AS cum_return_p75,
       max(CASE WHEN prob = 0.95 THEN value END) AS cum_return_p95,
       max(CASE WHEN prob = 0.99 THEN value END) AS cum_return_p99 FROM quantiles),
sranked AS (
    SELECT sharpe_ratio AS v, row_number() OVER (ORDER BY sharpe_ratio) AS rk
    FROM results WHERE sharpe_ratio IS NOT NULL
),
sn AS (SELECT count(*) AS n FROM sranked),
slevels(p) AS (VALUES (0.05), (0.50), (0.95)),
sq AS (
    SELECT CAST(l.p AS DOUBLE) AS prob, r.v AS value
    FROM slevels l CROSS JOIN sn
    LEFT JOIN sranked r ON r.rk = greatest(1, CAST(ceil(l.p * sn.n) AS BIGINT))
),
sharpe_q AS (
    SELECT max(CASE WHEN prob = 0.05 THEN value END) AS sharpe_p05,
           max(CASE WHEN prob = 0.50 THEN value END) AS sharpe_p50,
           max(CASE WHEN prob = 0.95 THEN value END) AS sharpe_p95
    FROM sq
),
var_q AS (
    SELECT max(CASE WHEN prob = 0.05 THEN value END) AS var_95,
           max(CASE WHEN prob = 0.01 THEN value END) AS var_99
    FROM quantiles
)
SELECT one.n_scenarios, counts.n_instruments, counts.n_steps,
       one.mean_cum_return, one.std_cum_return, one.min_cum_return, one.max_cum_return,
       ret_q.cum_return_p01, ret_q.cum_return_p05, ret_q.cum_return_p25, ret_q.cum_return_p50,
       ret_q.cum_return_p75, ret_q.cum_return_p95, ret_q.cum_return_p99,
       var_q.var_95,
       (SELECT avg(cumulative_return) FROM results WHERE cumulative_return <= var_q.var_95) AS cvar_95,
       var_q.var_99,
       (SELECT avg(cumulative_return) FROM results WHERE cumulative_return <= var_q.var_99) AS cvar_99,
       one.mean_ann_return, one.mean_ann_vol, one.mean_sharpe,
       one.mean_worst_day, one.mean_best_day, one.mean_tail_pnl,
       sharpe_q.sharpe_p05, sharpe_q.sharpe_p50, sharpe_q.sharpe_p95,
       one.p_loss, one.p_gain_10, one.p_gain_25, one.p_loss_10, one.p_loss_25
FROM one, counts, ret_q, sharpe_q, var_q
