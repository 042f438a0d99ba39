"""Risk metrics: known answers, exact ranks against a brute-force sort, and
the sketch's error bound."""

from __future__ import annotations

import math
import random

import pytest

from meridian.operators import metrics, portfolio
from meridian.operators.ranking import dense_index, values_at_ranks


def hundred_returns(spark):
    return spark.createDataFrame([((i - 50) / 100,) for i in range(100)], "cumulative_return double")


def test_var_and_shortfall_of_known_returns(spark):
    res = {r.alpha: r for r in metrics.expected_shortfall(hundred_returns(spark), exact=True).collect()}
    assert res[0.05].value_at_risk == pytest.approx(-0.46)
    assert res[0.05].expected_shortfall == pytest.approx(-0.48)
    assert res[0.01].value_at_risk == pytest.approx(-0.50)
    assert res[0.01].expected_shortfall == pytest.approx(-0.50)


def test_outcome_probabilities_of_known_returns(spark):
    r = metrics.outcome_probabilities(hundred_returns(spark)).collect()[0]
    assert (r.p_loss, r.p_gain_10, r.p_gain_25, r.p_loss_10, r.p_loss_25) == pytest.approx((0.50, 0.39, 0.24, 0.40, 0.25))


def brute_force(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    from fractions import Fraction

    rank = max(1, math.ceil(Fraction(str(p)) * len(v)))
    return v[rank - 1]


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1000])
def test_exact_ranks_match_a_sort(spark, n):
    rnd = random.Random(n)
    # duplicates and nulls on purpose
    values = [round(rnd.gauss(0, 1), 2) for _ in range(n)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    probs = (0.01, 0.05, 0.07, 0.25, 0.5, 0.75, 0.95, 0.99)
    got = {r.prob: r.value for r in values_at_ranks(df, "x", probs).collect()}
    for p in probs:
        assert got[p] == brute_force(values, p), p


def test_exact_rank_uses_exact_arithmetic(spark):
    # 0.07 * 100 is 7.000000000000001 as a double; the exact rank is 7.
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "x double")
    got = values_at_ranks(df, "x", (0.07,)).collect()[0]
    assert got.value == 7.0


def test_quantiles_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,)], "cumulative_return double")
    for exact in (True, False):
        rows = metrics.return_quantiles(df, exact=exact).collect()
        assert len(rows) == 7 and all(r.value is None for r in rows)


def test_approximate_quantiles_within_bound(spark):
    rnd = random.Random(3)
    values = [rnd.random() for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in values], "cumulative_return double")
    s = sorted(values)
    n = len(s)
    for r in metrics.return_quantiles(df, exact=False).collect():
        target = max(1, math.ceil(r.prob * n))
        rank = s.index(r.value) + 1
        assert abs(rank - target) <= math.ceil(n / 10000)


def test_dense_index_is_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Energy ",), ("Energy",), ("energy",), (None,), ("b",), ("É",)], "sector string")
    got = {r.sector: r.sector_idx for r in dense_index(df, "sector", "sector_idx").collect()}
    expected = {s: i for i, s in enumerate(sorted({"b", "Energy ", "Energy", "energy", "É"}))}
    assert got == expected


def test_normalize_weights_sums_to_one_and_fails_on_zero(spark):
    df = spark.createDataFrame([(1, 2.0), (2, -1.0), (3, None), (4, 3.0)], "instrument_id bigint, weight double")
    inst = portfolio.load_instruments(df)
    w = [r.weight for r in portfolio.normalize_weights(inst).collect()]
    assert sum(x for x in w if x is not None) == pytest.approx(1.0)
    assert None in w
    zero = portfolio.load_instruments(spark.createDataFrame([(1, 1.0), (2, -1.0)], "instrument_id bigint, weight double"))
    with pytest.raises(Exception):
        portfolio.normalize_weights(zero).collect()


def test_tail_contains_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-0.3, -0.3, -0.3, 0.1, 0.2])], "scenario_id bigint, cumulative_return double")
    var = metrics.value_at_risk(df, alphas=(0.2,), exact=True)
    tail = metrics.tail_scenarios(df, var)
    assert tail.count() == 3
