"""The deepest fall of each scenario's portfolio value below an earlier high."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STATE = (
    "struct<value:double,high:double,high_step:bigint,"
    "depth:double,peak_step:bigint,trough_step:bigint,lost_high:double,recovery_step:bigint>"
)


def _next_day(state: Column, day: Column) -> Column:
    value = state["value"] * (1 + day["r"])
    new_high = value > state["high"]
    high = F.when(new_high, value).otherwise(state["high"])
    high_step = F.when(new_high, day["step"]).otherwise(state["high_step"])
    drawdown = value / high - 1
    deeper = drawdown < state["depth"]
    recovered = state["trough_step"].isNotNull() & state["recovery_step"].isNull() & (value >= state["lost_high"])
    return F.struct(
        value.alias("value"),
        high.alias("high"),
        high_step.alias("high_step"),
        F.when(deeper, drawdown).otherwise(state["depth"]).alias("depth"),
        F.when(deeper, high_step).otherwise(state["peak_step"]).alias("peak_step"),
        F.when(deeper, day["step"]).otherwise(state["trough_step"]).alias("trough_step"),
        F.when(deeper, high).otherwise(state["lost_high"]).alias("lost_high"),
        F.when(deeper, F.lit(None)).when(recovered, day["step"]).otherwise(state["recovery_step"]).alias("recovery_step"),
    ).cast(_STATE)


def scenario_drawdowns(daily: DataFrame) -> DataFrame:
    """Per scenario of ``daily`` (scenario_id, time_step, portfolio_daily_return):
    the lowest drawdown, its day, the day of the high before it (null if that is
    the start) and the first day back at that high (null if none).

    Days without a return, or with one of -1 or less, are left out; a scenario
    without any other day has nulls only. A path has one value per step, so it
    is folded in one pass as an array."""
    r = F.col("portfolio_daily_return")
    day = F.when(r > -1, F.struct(F.col("time_step").cast("long").alias("step"), r.alias("r")))
    paths = daily.groupBy("scenario_id").agg(F.array_sort(F.collect_list(day)).alias("days"))
    start = F.from_json(F.lit('{"value": 1.0, "high": 1.0, "depth": 0.0}'), _STATE)
    folded = paths.select("scenario_id", F.size("days").alias("n"), F.aggregate("days", start, _next_day).alias("end"))
    return folded.select(
        "scenario_id",
        F.when(F.col("n") > 0, F.col("end.depth")).alias("max_drawdown"),
        "end.peak_step", "end.trough_step", "end.recovery_step",
    )
