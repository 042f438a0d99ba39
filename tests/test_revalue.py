"""Revaluation: hand-computed cases, null handling, and the factor method
against the cell method."""

from __future__ import annotations

import math

import pytest

from meridian import schemas

INSTRUMENT_COLS = "instrument_id bigint, ticker string, sector string, asset_class string, weight double, annual_return double, annual_volatility double, dividend_yield double, beta double, credit_rating_score int"
SCENARIO_COLS = "scenario_id bigint, time_step bigint, market_shock double, rate_shock double, vol_shock double, sector_shock_idx int, tail_event_flag boolean, credit_spread_shock double, momentum_factor double"


def two_instruments(spark):
    return spark.createDataFrame(
        [
            (0, "A", "Energy", "Equity", 1.0, 0.252, 0.2, 0.0, 1.0, 2),
            (1, "B", "Telecom", "Equity", 3.0, 0.504, 0.4, 0.0, 0.5, 10),
        ],
        INSTRUMENT_COLS,
    )


def two_steps(spark):
    return spark.createDataFrame(
        [
            (7, 0, 0.01, 0.0, 0.02, 0, False, -0.005, 0.002),
            (7, 1, -0.05, 0.0, 0.01, 1, True, 0.025, 0.0),
        ],
        SCENARIO_COLS,
    )


def test_conform_fills_and_drops(spark):
    df = spark.createDataFrame([(1, "x", 5)], "instrument_id int, ticker string, extra int")
    out = schemas.conform(df, schemas.INSTRUMENTS)
    assert out.columns == [f.name for f in schemas.INSTRUMENTS.fields]
    r = out.collect()[0]
    assert r.instrument_id == 1 and r.ticker == "x" and r.weight is None
