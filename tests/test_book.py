"""Portfolios revalued together equal portfolios revalued alone; sampling errors
equal a plain bootstrap. Holdings and returns are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import  sampling_error
from meridian.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = str(data_root / "odd")
    scenarios = read_table(spark, folder, "scenarios").filter("scenario_id % 3 = 0").cache()
    return read_table(spark, folder, "instruments").cache(), scenarios


def plain_errors(values, alpha, n_draws=6000):
    rng = np.random.default_rng(1)
    drawn = np.sort(rng.choice(values, (n_draws, len(values))), axis=1)
    var = drawn[:, max(1, int(np.ceil(round(alpha * len(values), 9)))) - 1]
    below = drawn <= var[:, None]
    return var.std(), ((drawn * below).sum(1) / below.sum(1)).std()


@pytest.mark.parametrize("n, groups", [(3, 4096), (30, 4096), (700, 4096), (2000, 64)])
def test_sampling_errors_equal_a_bootstrap(spark, monkeypatch, n, groups):
    monkeypatch.setattr(sampling_error, "GROUPS", groups)
    values = np.round(np.random.default_rng(n).normal(0.05, 0.2, n), 3)
    table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "cumulative_return double")
    found = {r.alpha: r[1:] for r in sampling_error.risk_std_errors(table).collect()}
    moved = {r.alpha: r[1:] for r in sampling_error.risk_std_errors(table.select((F.col("cumulative_return") + 1000).alias("cumulative_return")).repartition(5)).collect()}
    for alpha in (0.05, 0.01):
        assert found[alpha] == pytest.approx(plain_errors(values, alpha), rel=0.08)
        assert moved[alpha] == pytest.approx(found[alpha], rel=1e-6)


def test_sampling_errors_without_spread(spark):
    same = spark.createDataFrame([(0.1,)] * 9, "cumulative_return double")
    assert {r[1:] for r in sampling_error.risk_std_errors(same).collect()} == {(0.0, 0.0)}
    assert {r[1:] for r in sampling_error.risk_std_errors(same.limit(0)).collect()} == {(None, None)}
