"""Simulated scenario tables: grid, random shocks, correlated credit shock,
tail flags.

All draws are keyed by (scenario_id, time_step) through
:mod:`meridian.functions.draws`, so one seed gives one table however the
grid is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian import schemas
from meridian.functions import draws

SEED = 42
N_STEPS = 252
TAIL_THRESHOLD = 0.04

# Standard deviations of the drawn shocks.
SHOCK_SCALES = {
    "market_shock": 0.02,
    "rate_shock": 0.005,
    "vol_shock": 0.03,
    "momentum_factor": 0.01,
}
CREDIT_LOADING = -0.5
CREDIT_SCALE = 0.003


def scenario_grid(scenario_ids: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Every distinct scenario id paired with every step 0 .. n_steps - 1.

    The steps are generated per id with ``explode(sequence(...))`` rather
    than a join, so the grid keeps the partitioning of the distinct ids and
    needs no second shuffle."""
    ids = scenario_ids.select(F.col("scenario_id").cast("long")).where(
        F.col("scenario_id").isNotNull()
    ).distinct()
    return ids.select(
        "scenario_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_steps - 1).cast("long"))).alias("time_step"),
    )


def sector_count(instruments: DataFrame) -> DataFrame:
    """One row: ``n_sectors``, distinct sector names after trimming and case
    folding, nulls ignored."""
    return instruments.agg(
        F.count_distinct(F.lower(F.trim(F.col("sector")))).alias("n_sectors")
    )


def draw_shocks(
    grid: DataFrame,
    n_sectors: DataFrame | int = 10,
    scales: dict[str, float] | None = None,
    seed: int = SEED,
    rng: str = "xxhash",
) -> DataFrame:
    """Per grid row: market, rate, vol (absolute) and momentum shocks, each an
    independent scaled standard normal, and ``sector_shock_idx =
    floor(k * U)``. ``n_sectors`` is a count or a one-row frame holding
    ``n_sectors``."""
    sc = dict(SHOCK_SCALES, **(scales or {}))
    keys = ("scenario_id", "time_step")
    if isinstance(n_sectors, DataFrame):
        base = grid.crossJoin(F.broadcast(n_sectors.select("n_sectors")))
        k = F.col("n_sectors")
    else:
        base = grid
        k = F.lit(int(n_sectors))
    out = base.select(
        "scenario_id",
        "time_step",
        (F.lit(sc["market_shock"]) * draws.normal(seed, "market", *keys, rng=rng)).alias("market_shock"),
        (F.lit(sc["rate_shock"]) * draws.normal(seed, "rate", *keys, rng=rng)).alias("rate_shock"),
        (F.lit(sc["vol_shock"]) * F.abs(draws.normal(seed, "vol", *keys, rng=rng))).alias("vol_shock"),
        F.floor(k.cast("double") * draws.uniform(seed, "sector", *keys, rng=rng)).cast("int").alias("sector_shock_idx"),
        (F.lit(sc["momentum_factor"]) * draws.normal(seed, "momentum", *keys, rng=rng)).alias("momentum_factor"),
    )
    return out


def correlate_shock(
    scenarios: DataFrame,
    loading: float = CREDIT_LOADING,
    scale: float = CREDIT_SCALE,
    seed: int = SEED,
    rng: str = "xxhash",
) -> DataFrame:
    """Replace ``credit_spread_shock`` by ``loading * market_shock + scale * Z``
    with a fresh standard normal per row (null when market_shock is null).

    The draw is keyed by (scenario_id, time_step), so exact repeated rows get
    the same value."""
    z = draws.normal(seed, "credit", "scenario_id", "time_step", rng=rng)
    return scenarios.withColumn(
        "credit_spread_shock", F.lit(loading) * F.col("market_shock") + F.lit(scale) * z
    )


def flag_tail_events(scenarios: DataFrame, threshold: float = TAIL_THRESHOLD) -> DataFrame:
    """``tail_event_flag = abs(market_shock) > threshold``: strict, two-sided,
    false (never null) for a null shock."""
    return scenarios.withColumn(
        "tail_event_flag",
        F.coalesce(F.abs(F.col("market_shock")) > F.lit(threshold), F.lit(False)),
    )


def generate_scenarios(
    scenario_ids: DataFrame,
    instruments: DataFrame,
    n_steps: int = N_STEPS,
    seed: int = SEED,
    rng: str = "xxhash",
) -> DataFrame:
    """A complete scenario table in the nine-column scenario layout."""
    grid = scenario_grid(scenario_ids, n_steps)
    shocks = draw_shocks(grid, sector_count(instruments), seed=seed, rng=rng)
    out = flag_tail_events(correlate_shock(shocks, seed=seed, rng=rng))
    return out.select(*[f.name for f in schemas.SCENARIOS.fields])


# What the return model multiplies; a step that lacks one of them has no return.
MODEL_INPUTS = ("market_shock", "vol_shock", "sector_shock_idx", "credit_spread_shock", "momentum_factor")


def check_steps(scenarios: DataFrame) -> DataFrame:
    """Each (scenario_id, time_step) once, with ``faults``: the names of the model
    inputs that are null or NaN, empty for a complete step."""
    faulty = [F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(c)) for c in MODEL_INPUTS]
    return scenarios.dropDuplicates(["scenario_id", "time_step"]).withColumn("faults", F.array_compact(F.array(*faulty)))


def complete_steps(checked: DataFrame) -> DataFrame:
    """The complete steps of ``check_steps``, with the tail flag set anew."""
    return flag_tail_events(checked.filter(F.size("faults") == 0)).select(*[f.name for f in schemas.SCENARIOS.fields])


def path_gaps(checked: DataFrame) -> DataFrame:
    """Scenarios whose path from step 0 to their last one has gaps: ``n_absent``
    steps were never delivered, ``n_incomplete`` were set aside."""
    steps = checked.filter("time_step >= 0").groupBy("scenario_id").agg(
        (F.max("time_step") + 1 - F.count("*")).alias("n_absent"), F.count_if(F.size("faults") > 0).alias("n_incomplete")
    )
    return steps.filter("n_absent + n_incomplete > 0")
