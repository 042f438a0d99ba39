"""What moving a little of the portfolio into another instrument does to its tail loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian import schemas
from meridian.operators import metrics, revalue
from meridian.operators.portfolio import prepared_instruments
from meridian.operators.ranking import rank_of, ranked_values
from meridian.session import materialized_dimension, reliable_checkpoint

SHARE, ALPHA = 0.01, 0.05


def _paths(scenarios: DataFrame, candidates: DataFrame, daily: DataFrame, share: float) -> DataFrame:
    """The portfolio's cumulative return per scenario and candidate, with the trade;
    ``missing`` tells whether the candidate lacks a return on one of the days.

    Steps are dealt out by scenario before they meet the candidates, so the paths are added
    up where they are."""
    steps = schemas.conform(scenarios, schemas.SCENARIOS).join(
        daily.select("scenario_id", "time_step", "portfolio_daily_return"), ["scenario_id", "time_step"]
    )
    cells = revalue.factor_components(steps.repartition("scenario_id").crossJoin(materialized_dimension(candidates)))
    own = F.col("daily_return")
    mixed = F.lit(1 - share) * F.col("portfolio_daily_return") + F.lit(share) * own
    return revalue.instrument_returns(cells).groupBy("scenario_id", "instrument_id").agg(
        revalue.compounded(mixed).alias("cumulative_return"), F.bool_or(own.isNull()).alias("missing")
    )


def _reach(paths: DataFrame, alpha: float) -> float | None:
    """A return that no candidate's value-at-risk exceeds, or None.

    In at least as many scenarios as a tail has, every candidate is at or below it: it is
    the value-at-risk of the highest return of each scenario."""
    value = F.col("cumulative_return")
    highest = paths.groupBy("scenario_id").agg(F.when(F.count(value) == F.count(F.lit(1)), F.max(value)).alias("highest"))
    rank = rank_of(F.lit(str(alpha)), F.count(F.lit(1)))
    ranked = ranked_values(highest, "highest")
    wanted = highest.agg(rank.alias("rank")).first()["rank"]
    found = ranked.filter((F.col("_before") < wanted) & (F.col("_last") >= wanted)).first()
    return found["_v"] if found else None


def hedge_candidates(
    instruments: DataFrame, scenarios: DataFrame, share: float = SHARE, alpha: float = ALPHA
) -> DataFrame:
    """One row per instrument: ``shortfall_after``, the expected shortfall at ``alpha``
    once ``share`` of the portfolio has moved into it, and ``shortfall_change`` against the
    portfolio as it is (positive: a smaller loss). Both are null for an instrument
    without a return on any one day.

    ``scenarios`` must hold each step once; copies of an instrument are one candidate. A
    trade that small hardly moves a scenario, so the paths that can be in anybody's
    tail are told first, and only they are ranked per candidate."""
    daily = reliable_checkpoint(revalue.portfolio_daily(scenarios, instruments, method="factor"))
    now = metrics.expected_shortfall(revalue.compound_returns(daily), (alpha,), exact=True).first()["expected_shortfall"]

    candidates = prepared_instruments(instruments).dropDuplicates(["instrument_id"])
    paths = reliable_checkpoint(_paths(scenarios, candidates, daily, share))
    known = paths.groupBy("instrument_id").agg(F.bool_or("missing").alias("missing"), F.count("cumulative_return").alias("n"))
    known = materialized_dimension(known.filter(~F.col("missing")).drop("missing"))
    paths = paths.join(known.select("instrument_id"), "instrument_id", "left_semi")

    reach = _reach(paths, alpha)
    near = paths if reach is None else paths.filter(F.col("cumulative_return") <= reach)
    ranked = ranked_values(near, "cumulative_return", by=("instrument_id",)).join(known, "instrument_id")
    # Values up to the one at the tail's rank, with their repeats.
    tail = ranked.filter(F.col("_before") < rank_of(F.lit(str(alpha)), F.col("n")))
    times = F.col("_last") - F.col("_before")
    after = tail.groupBy("instrument_id").agg((F.sum(F.col("_v") * times) / F.sum(times)).alias("shortfall_after"))
    return candidates.select("instrument_id").join(after, "instrument_id", "left").select(
        "instrument_id", "shortfall_after", (F.col("shortfall_after") - F.lit(now)).alias("shortfall_change")
    )
