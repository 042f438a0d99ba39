"""How far value-at-risk and expected shortfall would move with another set of
scenarios of the same number.

Scenarios are drawn anew with replacement, many times, and both figures worked out for
each draw. A draw's value-at-risk is the value at a fixed rank, which nearly always
falls close to that rank in the data. So a short table stands for all values: those
near the rank, at most ``GROUPS`` rows, and one row that sums up everything below them.
With fewer values than that the table holds each of them and nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.metrics import VAR_ALPHAS
from meridian.operators.ranking import rank_of, ranked_values

GROUPS = 4096
RESAMPLES = 4000
# Ranks looked at on either side, in standard deviations of a draw's rank.
REACH = 8.0


def _tail_table(results: DataFrame, alphas: Sequence[float]) -> pd.DataFrame:
    """Per alpha, the values near its rank in at most ``GROUPS`` groups of about as many
    ranks, and as group -1 what lies below: count, mean and variance of each. Values
    are taken relative to the value at the rank itself."""
    ranked = ranked_values(results, "cumulative_return")
    levels = results.sparkSession.createDataFrame([(float(a), str(a)) for a in alphas], "alpha double, _p string")
    rank, n = F.col("_rank"), F.col("_total")
    reach = F.ceil(REACH * (F.sqrt(rank * (1 - F.col("alpha"))) + 2))
    targets = levels.crossJoin(ranked.agg(F.max("_last").alias("_total"))).filter("_total is not null")
    targets = targets.withColumn("_rank", rank_of(F.col("_p"), n)).withColumns({
        "_from": F.when(n <= GROUPS, 0).otherwise(F.greatest(rank - reach, F.lit(0))),
        "_to": F.when(n <= GROUPS, n).otherwise(rank + reach),
    })
    at_rank = ranked.join(F.broadcast(targets), (rank > F.col("_before")) & (rank <= F.col("_last")))
    targets = at_rank.select("alpha", "_total", "_rank", "_from", "_to", F.col("_v").alias("_centre"))
    near = ranked.join(F.broadcast(targets), F.col("_before") < F.col("_to"))
    width = F.greatest(F.ceil((F.col("_to") - F.col("_from")) / GROUPS), F.lit(1))
    group = F.when(F.col("_last") <= F.col("_from"), -1).otherwise(F.floor(F.greatest(F.col("_before") - F.col("_from"), F.lit(0)) / width))
    count, value = F.col("_last") - F.col("_before"), F.col("_v") - F.col("_centre")
    groups = near.groupBy("alpha", "_total", "_rank", group.alias("_group")).agg(
        F.sum(count).alias("count"), F.sum(count * value).alias("sum"), F.sum(count * value * value).alias("squares")
    )
    return groups.toPandas().sort_values(["alpha", "_group"])


def _resample(table: pd.DataFrame, rng: np.random.Generator) -> tuple[float, float]:
    """Value-at-risk and expected shortfall of one draw, relative to the data's."""
    n, rank = int(table["_total"].iloc[0]), int(table["_rank"].iloc[0])
    count = table["count"].to_numpy()
    mean = table["sum"].to_numpy() / count
    drawn = rng.multinomial(n, np.append(count, n - count.sum()) / n)[:-1]
    at = min(int(np.searchsorted(drawn.cumsum(), rank)), len(count) - 1)
    total = drawn[: at + 1] @ mean[: at + 1]
    if table["_group"].iloc[0] < 0:
        # The sum of the many draws below is as good as normal.
        spread = max(table["squares"].iloc[0] / count[0] - mean[0] ** 2, 0.0)
        total += np.sqrt(spread * drawn[0]) * rng.standard_normal()
    return mean[at], total / drawn[: at + 1].sum()


def risk_std_errors(
    results: DataFrame, alphas: Sequence[float] = VAR_ALPHAS, seed: int = 42, resamples: int = RESAMPLES
) -> DataFrame:
    """Per alpha: ``var_std_error`` and ``es_std_error``, the standard deviations of
    value-at-risk and expected shortfall over draws of as many scenarios as there are.

    The draws are dealt over tasks and each has its own seed, so the same seed gives
    the same rows on any cluster. Null without any return, 0 when all are equal."""
    table = _tail_table(results, alphas)
    spark = results.sparkSession

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"].tolist():
                rng = np.random.default_rng([seed, number])
                found = [(alpha, *_resample(part, rng)) for alpha, part in table.groupby("alpha")]
                yield pd.DataFrame(found, columns=["alpha", "var", "es"])

    levels = spark.createDataFrame([(float(a),) for a in alphas], "alpha double")
    drawn = spark.range(resamples).mapInPandas(draw, "alpha double, var double, es double")
    # Rounded, so that the order in which tasks add up doesn't show.
    errors = drawn.groupBy("alpha").agg(
        F.round(F.stddev_pop("var"), 12).alias("var_std_error"), F.round(F.stddev_pop("es"), 12).alias("es_std_error")
    )
    return levels.join(errors, "alpha", "left")
