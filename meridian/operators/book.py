"""Risk of every portfolio of a book under one scenario table.

The return model (:mod:`meridian.operators.revalue`) is linear in an instrument's
loadings, so each portfolio's holdings are summed first, into one row with its sums
in all and per sector. A scenario step then needs only that row. The work is
``rows(holdings) + rows(scenarios) * portfolios``, not times the instruments.

The same sums in the other direction say what each holding does to a portfolio's
tail: scenario factors are added up over the portfolio's tail scenarios, and one join
to its holdings multiplies them by each holding's loadings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian import schemas
from meridian.operators.portfolio import sector_index
from meridian.operators.ranking import values_at_ranks
from meridian.operators.revalue import STEPS_PER_YEAR, annualize, compounded, sharpe_ratio
from meridian.session import DIMENSION_ROWS, broadcast_if_small, materialized_dimension

# Weights that cancel out up to this share of their absolute sum have no total to
# normalize by; the order in which doubles are added leaves about this much.
CANCELLED = 1e-12
VAR_ALPHA, EXTREME_ALPHA = 0.05, 0.01


def positions(holdings: DataFrame, instruments: DataFrame, steps_per_year: int = STEPS_PER_YEAR) -> DataFrame:
    """One row per holdings row with its instrument's loadings.

    ``a`` is the daily drift, ``b`` beta, ``c`` a tenth of the credit score, ``h`` the
    volatility, all null without such an instrument. ``weight`` is divided by
    the portfolio's sum of weights, and null throughout a portfolio without weights or
    whose weights cancel out. Copies of an instrument count once."""
    found = schemas.conform(instruments, schemas.INSTRUMENTS).dropDuplicates(["instrument_id"])
    found = found.join(sector_index(found), "sector", "left").select(
        "instrument_id", "sector_idx",
        (F.col("annual_return") / F.lit(float(steps_per_year))).alias("a"), F.col("beta").alias("b"),
        (F.col("credit_rating_score") / F.lit(10.0)).alias("c"), F.col("annual_volatility").alias("h"),
    )
    totals = holdings.groupBy("portfolio_id").agg(F.sum("weight").alias("_net"), F.sum(F.abs("weight")).alias("_gross"))
    totals = totals.select("portfolio_id", F.when(F.abs("_net") > CANCELLED * F.col("_gross"), F.col("_net")).alias("_net"))
    return (
        holdings.select("portfolio_id", "instrument_id", "weight")
        .join(totals, "portfolio_id")
        .join(found, "instrument_id", "left")
        .withColumn("weight", F.col("weight") / F.col("_net"))
        .drop("_net")
    )


def _priced() -> Column:
    """Whether a position has a return on a day that doesn't hit its sector."""
    return F.col("weight").isNotNull() & F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull()


def _portfolio_loadings(held: DataFrame) -> DataFrame:
    """One row per portfolio: its weighted loadings ``a``, ``b``, ``c`` and the number
    ``n`` of its positions with a return, and the same for each of its sectors
    (``sectors``), there also for the positions without a volatility alone
    (``a_missing`` and so on), with the weighted volatility ``h``."""
    w = F.col("weight")
    values = {"a": w * F.col("a"), "b": w * F.col("b"), "c": w * F.col("c"), "n": F.lit(1.0)}
    missing = _priced() & F.col("h").isNull()
    by_sector = held.filter(w.isNotNull()).groupBy("portfolio_id", "sector_idx").agg(
        *[F.sum(F.when(_priced(), v).otherwise(F.lit(0.0))).alias(x) for x, v in values.items()],
        *[F.sum(F.when(missing, v).otherwise(F.lit(0.0))).alias(f"{x}_missing") for x, v in values.items()],
        F.sum(F.when(_priced() & F.col("h").isNotNull(), w * F.col("h")).otherwise(F.lit(0.0))).alias("h"),
    )
    entry = F.struct("sector_idx", F.struct(*values, *[f"{x}_missing" for x in values], "h"))
    return by_sector.groupBy("portfolio_id").agg(
        *[F.sum(x).alias(x) for x in values],
        F.map_from_entries(F.collect_list(F.when(F.col("sector_idx").isNotNull(), entry))).alias("sectors"),
    )


def book_results(holdings: DataFrame, instruments: DataFrame, scenarios: DataFrame, steps_per_year: int = STEPS_PER_YEAR) -> DataFrame:
    """One row per portfolio and scenario, with the figures of
    :func:`meridian.operators.revalue.scenario_results` that depend on the weights.

    Portfolios whose weights can't be normalized have no rows. Copies of a scenario
    row are counted first, so no scenario outgrows its number of steps, and all later
    steps keep the rows where one shuffle by scenario has put them."""
    book = materialized_dimension(_portfolio_loadings(positions(holdings, instruments, steps_per_year)))
    shocks = ["market_shock", "momentum_factor", "credit_spread_shock", "vol_shock", "sector_shock_idx", "tail_event_flag"]
    steps = schemas.conform(scenarios, schemas.SCENARIOS).groupBy("scenario_id", "time_step", *shocks)
    steps = steps.agg(F.count(F.lit(1)).alias("_copies")).repartition("scenario_id")

    # Without a volatility shock no position in the hit sector has a return, with one
    # those that have a volatility.
    gap = F.col("vol_shock").isNull()
    kept = {
        x: F.col(x) - F.coalesce(F.when(gap, F.col(f"_hit.{x}")).otherwise(F.col(f"_hit.{x}_missing")), F.lit(0.0))
        for x in ("a", "b", "c", "n")
    }
    g = F.col("market_shock") + F.lit(0.5) * F.col("momentum_factor")
    r = (
        kept["a"] + g * kept["b"] + F.col("credit_spread_shock") * kept["c"]
        + F.coalesce(F.col("vol_shock") * F.col("_hit.h"), F.lit(0.0))
    ) * F.col("_copies")
    days = (
        steps.crossJoin(book).withColumn("_hit", F.try_element_at("sectors", "sector_shock_idx"))
        .select("portfolio_id", "scenario_id", "time_step", "tail_event_flag", F.when(kept["n"] > 0, r).alias("_r"))
        .groupBy("scenario_id", "time_step", "portfolio_id")
        .agg(
            F.sum("_r").alias("portfolio_daily_return"),
            F.sum(F.when(F.col("tail_event_flag"), F.col("_r")).otherwise(F.lit(0.0))).alias("tail_event_pnl"),
        )
    )
    r = F.col("portfolio_daily_return")
    paths = days.groupBy("scenario_id", "portfolio_id").agg(
        compounded(r).alias("cumulative_return"), F.avg(r).alias("avg_daily_return"), F.stddev_samp(r).alias("daily_vol"),
        F.min(r).alias("worst_day"), F.max(r).alias("best_day"), F.sum("tail_event_pnl").alias("total_tail_pnl"),
    )
    return sharpe_ratio(annualize(paths, steps_per_year)).select(*[f.name for f in schemas.BOOK_RESULTS])


def _value_at_risk(results: DataFrame, alphas: tuple[float, ...]) -> DataFrame:
    """One row per portfolio, column ``var_<i>`` per alpha."""
    ranked = values_at_ranks(results, "cumulative_return", alphas, "alpha", by=("portfolio_id",))
    return ranked.groupBy("portfolio_id").agg(
        *[F.max(F.when(F.col("alpha") == alpha, F.col("value"))).alias(f"var_{i}") for i, alpha in enumerate(alphas)]
    )


def book_risk(holdings: DataFrame, instruments: DataFrame, results: DataFrame) -> DataFrame:
    """One row per portfolio of ``holdings``: its rows, those whose instrument doesn't
    exist, and the risk figures of its own ``results`` (:func:`book_results`), null for a
    portfolio without any. Value-at-risk is the exact rank within the portfolio."""
    known = instruments.select("instrument_id", F.lit(True).alias("known")).dropDuplicates(["instrument_id"])
    counts = holdings.select("portfolio_id", "instrument_id").join(known, "instrument_id", "left").groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n_holdings"), F.count_if(F.col("known").isNull()).alias("n_unknown")
    )
    var = broadcast_if_small(_value_at_risk(results, (VAR_ALPHA, EXTREME_ALPHA)), max_rows=DIMENSION_ROWS)
    value = F.col("cumulative_return")
    figures = results.join(var, "portfolio_id", "left").groupBy("portfolio_id").agg(
        F.avg(value).alias("mean_cum_return"),
        F.max("var_0").alias("var_95"), F.avg(F.when(value <= F.col("var_0"), value)).alias("cvar_95"),
        F.max("var_1").alias("var_99"), F.avg(F.when(value <= F.col("var_1"), value)).alias("cvar_99"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        (F.count_if(value < 0) / F.count(F.lit(1))).alias("p_loss"),
    )
    return counts.join(figures, "portfolio_id", "left")


def tail_contributions(
    holdings: DataFrame, instruments: DataFrame, scenarios: DataFrame, results: DataFrame,
    alpha: float = VAR_ALPHA, steps_per_year: int = STEPS_PER_YEAR,
) -> DataFrame:
    """Per portfolio and instrument held: its part in the portfolio's return over the
    portfolio's own tail scenarios, those at or below its value-at-risk.

    ``tail_contribution`` is the holding's summed weighted daily return divided by the
    number of tail scenarios (null if it has none on any day), ``tail_share`` its part of
    the portfolio's sum. Contributions add up to the portfolio's mean summed return."""
    var = broadcast_if_small(_value_at_risk(results, (alpha,)), max_rows=DIMENSION_ROWS)
    tail = results.select("portfolio_id", "scenario_id", "cumulative_return").join(var, "portfolio_id")
    tail = tail.filter(F.col("cumulative_return") <= F.col("var_0")).select("portfolio_id", "scenario_id")
    sizes = tail.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("_scenarios"))

    # What the shocks of a portfolio's tail add up to, by the sector they hit and
    # whether there is a volatility shock. A step lacking another shock has no returns.
    steps = schemas.conform(scenarios, schemas.SCENARIOS).select(
        "scenario_id", "sector_shock_idx", F.col("vol_shock").isNull().alias("_gap"), F.coalesce("vol_shock", F.lit(0.0)).alias("_v"),
        (F.col("market_shock") + F.lit(0.5) * F.col("momentum_factor")).alias("_g"), F.col("credit_spread_shock").alias("_s"),
    ).dropna(subset=["_g", "_s"])
    names = ("_n", "_g", "_s")
    hit = F.coalesce("sector_shock_idx", F.lit(-1))
    # First per scenario: a tail scenario of many portfolios is then a few rows for each.
    per_scenario = steps.groupBy("scenario_id", hit.alias("_hit"), "_gap").agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum("_g").alias("_g"), F.sum("_s").alias("_s"), F.sum("_v").alias("_v")
    )
    shocks = tail.join(per_scenario, "scenario_id").groupBy("portfolio_id", "_hit", "_gap").agg(*[F.sum(x).alias(x) for x in (*names, "_v")])
    whole = shocks.groupBy("portfolio_id").agg(*[F.sum(x).alias(f"{x}_all") for x in names])
    sectors = shocks.filter("_hit >= 0").groupBy("portfolio_id", F.col("_hit").alias("sector_idx")).agg(
        *[F.sum(x).alias(f"{x}_hit") for x in names], *[F.sum(F.when(F.col("_gap"), F.col(x))).alias(f"{x}_gap") for x in names], F.sum("_v").alias("_v")
    )

    held = positions(holdings, instruments, steps_per_year).join(sizes, "portfolio_id", "left").join(whole, "portfolio_id", "left")
    held = held.join(sectors, ["portfolio_id", "sector_idx"], "left")

    def total(name: str) -> Column:
        lost = F.when(F.col("h").isNull(), F.col(f"{name}_hit")).otherwise(F.col(f"{name}_gap"))
        return F.col(f"{name}_all") - F.coalesce(lost, F.lit(0.0))

    summed = (
        F.col("a") * total("_n") + F.col("b") * total("_g") + F.col("c") * total("_s")
        + F.coalesce(F.col("h") * F.col("_v"), F.lit(0.0))
    ) * F.col("weight")
    parts = held.groupBy("portfolio_id", "instrument_id").agg(
        (F.sum(F.when(_priced() & (total("_n") > 0), summed)) / F.max("_scenarios")).alias("tail_contribution")
    )
    sums = parts.groupBy("portfolio_id").agg(F.sum("tail_contribution").alias("_sum"))
    share = F.try_divide(F.col("tail_contribution"), F.col("_sum"))
    return parts.join(sums, "portfolio_id").select("portfolio_id", "instrument_id", "tail_contribution", share.alias("tail_share"))
