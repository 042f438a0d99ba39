"""Scenario generation: grid shape, keyed draws, statistical targets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meridian.operators import scenarios


def ids(spark, n):
    return spark.createDataFrame([(i,) for i in range(n)] + [(0,), (None,)], "scenario_id bigint")


def test_grid_has_every_step_once(spark):
    g = scenarios.scenario_grid(ids(spark, 7), n_steps=21)
    assert g.count() == 7 * 21
    assert g.distinct().count() == 7 * 21


def test_draws_ignore_partitioning(spark):
    g = scenarios.scenario_grid(ids(spark, 5), n_steps=10)
    a = scenarios.draw_shocks(g.coalesce(1), 10).collect()
    b = scenarios.draw_shocks(g.repartition(7), 10).collect()
    assert sorted(a) == sorted(b)


def test_shock_statistics(spark):
    inst = spark.createDataFrame([(s,) for s in ["A", "b", "B ", None, "c"]], "sector string")
    table = scenarios.generate_scenarios(ids(spark, 400), inst, n_steps=252)
    n = table.count()
    assert n == 400 * 252
    stats = table.agg(
        *[F.avg(c).alias(f"m_{c}") for c in ("market_shock", "rate_shock", "vol_shock", "momentum_factor")],
        *[F.stddev(c).alias(f"s_{c}") for c in ("market_shock", "rate_shock", "vol_shock", "momentum_factor")],
        F.avg(F.col("tail_event_flag").cast("double")).alias("tail"),
        F.max("sector_shock_idx").alias("max_idx"),
        F.corr("market_shock", "momentum_factor").alias("c1"),
        F.avg((F.col("credit_spread_shock") + 0.5 * F.col("market_shock")) / 0.003).alias("e_mean"),
        F.stddev((F.col("credit_spread_shock") + 0.5 * F.col("market_shock")) / 0.003).alias("e_sd"),
    ).collect()[0]
    half_normal_mean = 0.03 * math.sqrt(2 / math.pi)
    half_normal_sd = 0.03 * math.sqrt(1 - 2 / math.pi)
    for col, mean, sd in (("market_shock", 0, 0.02), ("rate_shock", 0, 0.005), ("momentum_factor", 0, 0.01)):
        assert abs(stats[f"m_{col}"] - mean) < 4 * sd / math.sqrt(n)
        assert stats[f"s_{col}"] == pytest.approx(sd, rel=0.02)
    assert abs(stats["m_vol_shock"] - half_normal_mean) < 4 * half_normal_sd / math.sqrt(n)
    assert stats["s_vol_shock"] == pytest.approx(half_normal_sd, rel=0.02)
    assert stats["max_idx"] == 2  # three sectors after trimming and case folding
    assert abs(stats["c1"]) < 0.01
    assert abs(stats["e_mean"]) < 4 / math.sqrt(n) and stats["e_sd"] == pytest.approx(1.0, rel=0.03)
    assert stats["tail"] == pytest.approx(0.0455, abs=0.004)
    exact = table.where(F.col("tail_event_flag") != (F.abs("market_shock") > 0.04)).count()
    assert exact == 0


def test_tail_flag_edges(spark):
    df = spark.createDataFrame([(0.04,), (-0.0401,), (None,), (-0.04,)], "market_shock double")
    flags = [r.tail_event_flag for r in scenarios.flag_tail_events(df).collect()]
    assert flags == [False, True, False, False]


def test_md5_uniforms_match_an_independent_computation(spark):
    import hashlib

    from meridian.functions import draws

    df = spark.createDataFrame([(i, j) for i in range(3) for j in range(4)], "scenario_id bigint, time_step bigint")
    got = df.select("scenario_id", "time_step", draws.uniform(42, "sector", "scenario_id", "time_step", rng="md5").alias("u")).collect()
    for r in got:
        digest = hashlib.md5(f"42|sector|{r.scenario_id}|{r.time_step}".encode()).hexdigest()
        assert r.u == int(digest[:13], 16) / 2**52


def test_md5_shocks_ignore_partitioning(spark):
    g = scenarios.scenario_grid(ids(spark, 4), n_steps=6)
    a = scenarios.draw_shocks(g.coalesce(1), 10, rng="md5").collect()
    b = scenarios.draw_shocks(g.repartition(5), 10, rng="md5").collect()
    assert sorted(a) == sorted(b)
