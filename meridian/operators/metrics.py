"""Risk figures over per-scenario results.

Quantile-based figures come in two forms. ``exact=True`` returns the value at
ascending rank ``max(1, ceil(p * n))`` through a distributed range sort
(:mod:`meridian.operators.ranking`). ``exact=False`` uses Spark's
``percentile_approx`` sketch, whose rank error is at most ``n / accuracy``;
with fewer values than ``accuracy`` it is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.ranking import values_at_ranks

RETURN_PROBS = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
SHARPE_PROBS = (0.05, 0.50, 0.95)
VAR_ALPHAS = (0.05, 0.01)
APPROX_ACCURACY = 10_000

# Outcome tests on cumulative return: name, comparison, threshold.
OUTCOMES = (
    ("p_loss", "<", 0.0),
    ("p_gain_10", ">", 0.10),
    ("p_gain_25", ">", 0.25),
    ("p_loss_10", "<", -0.10),
    ("p_loss_25", "<", -0.25),
)


def return_distribution(results: DataFrame) -> DataFrame:
    """Count of scenarios and mean, sample standard deviation, minimum and
    maximum of their cumulative returns."""
    c = F.col("cumulative_return")
    return results.agg(
        F.count(F.lit(1)).alias("n_scenarios"),
        F.avg(c).alias("mean_cum_return"),
        F.stddev_samp(c).alias("std_cum_return"),
        F.min(c).alias("min_cum_return"),
        F.max(c).alias("max_cum_return"),
    )


def _approx_quantiles(
    results: DataFrame, col: str, probs: Sequence[float], label: str, accuracy: int
) -> DataFrame:
    spark = results.sparkSession
    sketch = results.agg(
        F.percentile_approx(col, F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q")
    )
    rows = sketch.select(
        F.posexplode(F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("double"), len(probs))))
        .alias("_i", "value")
    )
    labels = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], f"_i int, {label} double")
    return labels.join(rows, "_i", "left").select(label, "value")


def quantiles(
    results: DataFrame,
    col: str,
    probs: Sequence[float],
    exact: bool = False,
    label: str = "prob",
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """One row per prob: the ``p``-quantile of the non-null values of
    ``col``, an observed value (no interpolation); null when there are none."""
    if exact:
        return values_at_ranks(results, col, probs, label)
    return _approx_quantiles(results, col, probs, label, accuracy)


def return_quantiles(
    results: DataFrame, probs: Sequence[float] = RETURN_PROBS, exact: bool = False
) -> DataFrame:
    return quantiles(results, "cumulative_return", probs, exact)


def sharpe_quantiles(
    results: DataFrame, probs: Sequence[float] = SHARPE_PROBS, exact: bool = False
) -> DataFrame:
    return quantiles(results, "sharpe_ratio", probs, exact)


def value_at_risk(
    results: DataFrame, alphas: Sequence[float] = VAR_ALPHAS, exact: bool = False
) -> DataFrame:
    """Per alpha: the alpha-quantile of cumulative return, a signed return
    (a loss is negative). Alpha is used directly."""
    q = quantiles(results, "cumulative_return", alphas, exact, label="alpha")
    return q.withColumnRenamed("value", "value_at_risk")


def tail_scenarios(
    results: DataFrame, var: DataFrame
) -> DataFrame:
    """Per alpha, every scenario whose cumulative return is at or below that
    alpha's VaR, ties included. ``var`` holds one row per alpha, so the
    theta join runs against a broadcast of a handful of rows."""
    r = results.select("scenario_id", "cumulative_return").where(
        F.col("cumulative_return").isNotNull()
    )
    return r.join(
        F.broadcast(var.select("alpha", "value_at_risk")),
        F.col("cumulative_return") <= F.col("value_at_risk"),
    ).select("alpha", "scenario_id", "cumulative_return")


def expected_shortfall_from(results: DataFrame, var: DataFrame) -> DataFrame:
    """Per alpha of ``var``: the plain mean of the cumulative returns at or
    below its VaR (null when there are none), next to the VaR itself."""
    r = results.select("cumulative_return").where(F.col("cumulative_return").isNotNull())
    tail = r.join(
        F.broadcast(var.select("alpha", "value_at_risk")),
        F.col("cumulative_return") <= F.col("value_at_risk"),
    )
    es = tail.groupBy("alpha").agg(F.avg("cumulative_return").alias("expected_shortfall"))
    return var.join(es, "alpha", "left").select("alpha", "value_at_risk", "expected_shortfall")


def expected_shortfall(
    results: DataFrame, alphas: Sequence[float] = VAR_ALPHAS, exact: bool = False
) -> DataFrame:
    """Per alpha: VaR and expected shortfall (conditional VaR)."""
    return expected_shortfall_from(results, value_at_risk(results, alphas, exact))


def performance_summary(results: DataFrame) -> DataFrame:
    """Means over scenarios of annualized return, annualized volatility and
    Sharpe ratio (a mean of ratios)."""
    return results.agg(
        F.avg("annualized_return").alias("mean_ann_return"),
        F.avg("annualized_vol").alias("mean_ann_vol"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
    )


def extreme_day_summary(results: DataFrame) -> DataFrame:
    """Means over scenarios of the worst day, best day and total tail P&L."""
    return results.agg(
        F.avg("worst_day").alias("mean_worst_day"),
        F.avg("best_day").alias("mean_best_day"),
        F.avg("total_tail_pnl").alias("mean_tail_pnl"),
    )


def _outcome(op: str, threshold: float) -> Column:
    c = F.col("cumulative_return")
    test = c < F.lit(threshold) if op == "<" else c > F.lit(threshold)
    return F.count_if(F.coalesce(test, F.lit(False)))


def outcome_probabilities(results: DataFrame, outcomes=OUTCOMES) -> DataFrame:
    """Share of all scenarios (null returns included in the denominator)
    whose cumulative return passes each strict test."""
    n = F.count(F.lit(1)).cast("double")
    return results.agg(
        *[F.try_divide(_outcome(op, t).cast("double"), n).alias(name) for name, op, t in outcomes]
    )


def _wide(q: DataFrame, label: str, names: dict[float, str], value: str = "value") -> DataFrame:
    """Turn one-row-per-level quantiles into one row with a column per level."""
    return q.agg(
        *[F.max(F.when(F.col(label) == F.lit(p), F.col(value))).alias(name) for p, name in names.items()]
    )


def risk_report(
    results: DataFrame,
    instruments: DataFrame,
    scenarios: DataFrame,
    exact: bool = True,
) -> DataFrame:
    """One row: counts, return distribution, return quantiles, VaR and
    expected shortfall at 5% and 1%, performance and extreme-day means,
    Sharpe quantiles and outcome probabilities."""
    counts = instruments.agg(F.count_distinct("instrument_id").alias("n_instruments")).crossJoin(
        scenarios.agg(F.count_distinct("time_step").alias("n_steps"))
    )
    c = F.col("cumulative_return")
    n = F.count(F.lit(1)).cast("double")
    one_pass = results.agg(
        F.count(F.lit(1)).alias("n_scenarios"),
        F.avg(c).alias("mean_cum_return"),
        F.stddev_samp(c).alias("std_cum_return"),
        F.min(c).alias("min_cum_return"),
        F.max(c).alias("max_cum_return"),
        F.avg("annualized_return").alias("mean_ann_return"),
        F.avg("annualized_vol").alias("mean_ann_vol"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.avg("worst_day").alias("mean_worst_day"),
        F.avg("best_day").alias("mean_best_day"),
        F.avg("total_tail_pnl").alias("mean_tail_pnl"),
        *[F.try_divide(_outcome(op, t).cast("double"), n).alias(name) for name, op, t in OUTCOMES],
    )
    returns = return_quantiles(results, RETURN_PROBS, exact)
    ret_q = _wide(
        returns, "prob",
        {p: f"cum_return_p{round(p * 100):02d}" for p in RETURN_PROBS},
    )
    sharpe_q = _wide(
        sharpe_quantiles(results, SHARPE_PROBS, exact), "prob",
        {p: f"sharpe_p{round(p * 100):02d}" for p in SHARPE_PROBS},
    )
    # Both VaR levels are among the return quantiles: the returns are ranked once.
    var = returns.filter(F.col("prob").isin(*VAR_ALPHAS)).select(
        F.col("prob").alias("alpha"), F.col("value").alias("value_at_risk")
    )
    shortfall = expected_shortfall_from(results, var)
    var_es = shortfall.agg(
        F.max(F.when(F.col("alpha") == 0.05, F.col("value_at_risk"))).alias("var_95"),
        F.max(F.when(F.col("alpha") == 0.05, F.col("expected_shortfall"))).alias("cvar_95"),
        F.max(F.when(F.col("alpha") == 0.01, F.col("value_at_risk"))).alias("var_99"),
        F.max(F.when(F.col("alpha") == 0.01, F.col("expected_shortfall"))).alias("cvar_99"),
    )
    row = one_pass.crossJoin(counts).crossJoin(ret_q).crossJoin(var_es).crossJoin(sharpe_q)
    return row.select(
        "n_scenarios",
        F.col("n_instruments").cast("long"),
        F.col("n_steps").cast("long"),
        "mean_cum_return", "std_cum_return", "min_cum_return", "max_cum_return",
        *[f"cum_return_p{round(p * 100):02d}" for p in RETURN_PROBS],
        "var_95", "cvar_95", "var_99", "cvar_99",
        "mean_ann_return", "mean_ann_vol", "mean_sharpe",
        "mean_worst_day", "mean_best_day", "mean_tail_pnl",
        *[f"sharpe_p{round(p * 100):02d}" for p in SHARPE_PROBS],
        *[name for name, _, _ in OUTCOMES],
    )


def sector_shock_contribution(
    scenarios: DataFrame, exposures: DataFrame, daily: DataFrame, tail: DataFrame
) -> DataFrame:
    """Per sector: how much of the tail scenarios' loss its sector shocks
    carry.

    A scenario row that shocks sector ``k`` moves the portfolio by
    ``vol_shock * vol_exposure[k]`` through the sector term, so the sector
    figures come from the scenario rows and the one-row-per-sector exposure
    table, without the instrument cube. Over the tail scenarios (``tail``:
    their ids) the summed sector term and the summed daily portfolio return
    are averaged per scenario; ``share`` is their ratio, the part of the
    average tail path explained by that sector's shocks. Every sector in
    ``exposures`` gets a row, zero when no tail scenario shocked it. Repeated
    scenario rows count as often as they are stored, as in the daily
    figures."""
    ids = tail.select("scenario_id").distinct()
    hits = (
        scenarios.select("scenario_id", "sector_shock_idx", "vol_shock")
        .join(ids, "scenario_id", "left_semi")
        .groupBy("sector_shock_idx")
        .agg(F.sum("vol_shock").alias("_shock_sum"), F.count(F.lit(1)).alias("_n_hits"))
    )
    path = (
        daily.select("scenario_id", "portfolio_daily_return")
        .join(ids, "scenario_id", "left_semi")
        .agg(F.sum("portfolio_daily_return").alias("_return_sum"))
    )
    n_tail = ids.agg(F.count(F.lit(1)).alias("n_tail_scenarios"))
    per_sector = exposures.select("sector", "sector_idx", "vol_exposure").join(
        hits, F.col("sector_idx") == F.col("sector_shock_idx"), "left"
    )
    # Without tail scenarios the means are null.
    mean_pnl = F.try_divide(
        F.coalesce(F.col("_shock_sum") * F.col("vol_exposure"), F.lit(0.0)), F.col("n_tail_scenarios")
    )
    mean_return = F.try_divide(F.col("_return_sum"), F.col("n_tail_scenarios"))
    return (
        per_sector.crossJoin(F.broadcast(n_tail)).crossJoin(F.broadcast(path))
        .select(
            "sector",
            "sector_idx",
            "n_tail_scenarios",
            F.coalesce(F.col("_n_hits"), F.lit(0)).alias("n_tail_shocks"),
            mean_pnl.alias("mean_sector_pnl"),
            mean_return.alias("mean_tail_return"),
            F.try_divide(mean_pnl, mean_return).alias("share"),
        )
    )
