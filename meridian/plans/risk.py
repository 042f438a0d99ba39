"""Scenario-risk jobs over a data folder holding ``instruments`` and
``scenarios``.

The per-scenario figures are computed with the factor method by default
(:mod:`meridian.operators.revalue`): it gives the cell method's results
without materializing the scenario x instrument cube. Cell-level jobs build
the cube itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import schemas
from meridian.operators import book, drawdown, hedging, metrics, portfolio, revalue, sampling_error, scenarios as scen_ops
from meridian.session import fresh_dir, reliable_checkpoint
from meridian.sources import results as results_io
from meridian.sources.tables import read_table

METHOD = "factor"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "instruments"), read_table(spark, data_dir, "scenarios")


def daily(spark: SparkSession, data_dir: str, method: str = METHOD) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return revalue.portfolio_daily(scen, inst, method=method)


def results(spark: SparkSession, data_dir: str, method: str = METHOD) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return revalue.scenario_results(inst, scen, method=method)


def _frozen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results materialized in the shared checkpoint folder, so that every
    ranking pass over them sees the same values."""
    return reliable_checkpoint(results(spark, data_dir))


def _stored_results(spark: SparkSession, data_dir: str, method: str = METHOD, noise: bool = False) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    res = revalue.scenario_results(inst, scen, method=method, noise=noise)
    path = fresh_dir(spark, "scenario-results")
    results_io.write_results(res, path)
    return results_io.read_results(spark, path)


# ------------------------------------------------------------ whole runs ----

def risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue with per-cell noise, store the per-scenario results, reload
    them and report the risk figures with the approximate quantile sketch."""
    inst, scen = _inputs(spark, data_dir)
    stored = _stored_results(spark, data_dir, method="cells", noise=True)
    return metrics.risk_report(stored, inst, scen, exact=False)


def scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results(spark, data_dir)


def portfolio_var_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% and 99% VaR and expected shortfall of the noise-free results."""
    return metrics.expected_shortfall(_frozen_results(spark, data_dir), metrics.VAR_ALPHAS, exact=True)


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return metrics.risk_report(_stored_results(spark, data_dir), inst, scen, exact=True)


def risk_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return metrics.risk_report(_stored_results(spark, data_dir), inst, scen, exact=False)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results twice at one path (the second write replaces the
    first) and return a fresh read of the path."""
    res = _frozen_results(spark, data_dir)
    path = fresh_dir(spark, "scenario-results")
    results_io.write_results(res, path)
    results_io.write_results(res, path)
    return spark.read.parquet(path)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_results(spark, data_dir)


# ------------------------------------------------------------ instruments ----

def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.load_instruments(read_table(spark, data_dir, "instruments"))


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.normalize_weights(load_instruments(spark, data_dir))


def index_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.index_sectors(load_instruments(spark, data_dir)).select(
        "instrument_id", "sector", "sector_idx"
    )


def portfolio_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_exposures(read_table(spark, data_dir, "instruments"))


def sector_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.sector_exposures(read_table(spark, data_dir, "instruments"))


# ------------------------------------------------------------------ cells ----

_CUBE_COLS = [
    "scenario_id", "time_step", "market_shock", "rate_shock", "vol_shock", "sector_shock_idx",
    "tail_event_flag", "credit_spread_shock", "momentum_factor", "instrument_id", "ticker",
    "sector", "sector_idx", "asset_class", "weight", "annual_return", "annual_volatility",
    "dividend_yield", "beta", "credit_rating_score",
]
_CELL_KEY = ["scenario_id", "time_step", "instrument_id"]


def _cube(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return revalue.expose_instruments(scen, inst)


def expose_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cube(spark, data_dir).select(*_CUBE_COLS)


def factor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.factor_components(_cube(spark, data_dir)).select(
        *_CELL_KEY, "drift", "systematic", "sector_hit", "credit_component", "momentum_component"
    )


def idiosyncratic_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.idiosyncratic_noise(_cube(spark, data_dir)).select(*_CELL_KEY, "idio_noise")


def instrument_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = revalue.instrument_returns(revalue.factor_components(_cube(spark, data_dir)))
    return cells.select(*_CELL_KEY, "tail_event_flag", "daily_return", "weighted_return")


# ------------------------------------------------------------------ daily ----

def portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-day figure of every scenario in one table: portfolio return,
    cross-section mean and spread, tail-event P&L and cell count, ready to be
    stored once and reused by every per-scenario statistic."""
    return daily(spark, data_dir).select(
        "scenario_id", "time_step", "portfolio_daily_return", "avg_instrument_return",
        "cross_section_vol", "tail_event_pnl", "n_instruments",
    )


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.portfolio_daily_returns(daily(spark, data_dir))


def cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.cross_section_stats(daily(spark, data_dir))


def tail_event_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.tail_event_pnl(daily(spark, data_dir))


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.compound_returns(daily(spark, data_dir))


def path_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.path_stats(daily(spark, data_dir))


def annualize(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.annualize(path_stats(spark, data_dir)).select(
        "scenario_id", "annualized_return", "annualized_vol"
    )


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return revalue.sharpe_ratio(revalue.annualize(path_stats(spark, data_dir))).select(
        "scenario_id", "sharpe_ratio"
    )


# ---------------------------------------------------------------- metrics ----

def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.return_distribution(results(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.return_quantiles(_frozen_results(spark, data_dir), exact=True)


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.return_quantiles(results(spark, data_dir), exact=False)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.value_at_risk(_frozen_results(spark, data_dir), exact=True)


def value_at_risk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.value_at_risk(results(spark, data_dir), exact=False)


def expected_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_var_es(spark, data_dir).select("alpha", "expected_shortfall")


def tail_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _frozen_results(spark, data_dir)
    return metrics.tail_scenarios(res, metrics.value_at_risk(res, exact=True))


def sector_var_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, the share of the 95% tail scenarios' average summed daily
    return carried by that sector's shocks: which sectors drive the loss tail
    behind the 95% expected shortfall."""
    inst, scen = _inputs(spark, data_dir)
    per_day = reliable_checkpoint(revalue.portfolio_daily(scen, inst, method=METHOD))
    res = reliable_checkpoint(revalue.results_from_daily(per_day))
    tail = metrics.tail_scenarios(res, metrics.value_at_risk(res, (0.05,), exact=True))
    return metrics.sector_shock_contribution(
        schemas.conform(scen, schemas.SCENARIOS), portfolio.sector_exposures(inst), per_day, tail
    )


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.performance_summary(results(spark, data_dir))


def extreme_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.extreme_day_summary(results(spark, data_dir))


def sharpe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sharpe_quantiles(_frozen_results(spark, data_dir), exact=True)


def sharpe_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sharpe_quantiles(results(spark, data_dir), exact=False)


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcome_probabilities(results(spark, data_dir))


# -------------------------------------------------------------- scenarios ----

def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return scen_ops.scenario_grid(read_table(spark, data_dir, "scenarios"))


def draw_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, scen = _inputs(spark, data_dir)
    return scen_ops.draw_shocks(scen_ops.scenario_grid(scen), scen_ops.sector_count(inst))


def correlate_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    return scen_ops.correlate_shock(read_table(spark, data_dir, "scenarios"))


def flag_tail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scen_ops.flag_tail_events(read_table(spark, data_dir, "scenarios"))


def generate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the simulated table and keep it as Parquet in the shared folder
    for repeated revaluation runs; return the stored table."""
    inst, scen = _inputs(spark, data_dir)
    built = scen_ops.generate_scenarios(scen, inst)
    path = fresh_dir(spark, "generated-scenarios")
    built.write.parquet(path)
    return spark.read.parquet(path)


def scenario_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall of the portfolio's value in each scenario."""
    return drawdown.scenario_drawdowns(portfolio_daily_returns(spark, data_dir))


def clean_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make a delivered scenario table fit for revaluation: store its complete
    steps, each once, beside the incomplete ones (``quarantine``) and a report of
    the scenarios with gaps (``gaps``); return the stored complete steps."""
    path = fresh_dir(spark, "clean-scenarios")
    scen_ops.check_steps(read_table(spark, data_dir, "scenarios")).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.filter(F.size("faults") > 0).write.parquet(f"{path}/quarantine")
    scen_ops.path_gaps(checked).write.parquet(f"{path}/gaps")
    scen_ops.complete_steps(checked).write.parquet(f"{path}/scenarios")
    return spark.read.parquet(f"{path}/scenarios")


def _book_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one result row per portfolio and scenario and read them back."""
    inst, scen = _inputs(spark, data_dir)
    path = fresh_dir(spark, "book-results")
    book.book_results(read_table(spark, data_dir, "holdings"), inst, scen).write.parquet(path)
    return spark.read.schema(schemas.BOOK_RESULTS).parquet(path)


def book_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk figures of every portfolio of the book, from one run over the scenarios."""
    inst, _ = _inputs(spark, data_dir)
    return book.book_risk(read_table(spark, data_dir, "holdings"), inst, _book_results(spark, data_dir))


def holding_tail_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each holding adds to its portfolio's return over the worst 5% of scenarios."""
    inst, scen = _inputs(spark, data_dir)
    return book.tail_contributions(read_table(spark, data_dir, "holdings"), inst, scen, _book_results(spark, data_dir))


def risk_std_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling error of 95% and 99% value-at-risk and expected shortfall."""
    return sampling_error.risk_std_errors(results(spark, data_dir))


def hedge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every instrument, what moving 1% of the portfolio into it does to the 95%
    expected shortfall."""
    inst, _ = _inputs(spark, data_dir)
    return hedging.hedge_candidates(inst, clean_scenarios(spark, data_dir))
