"""Drawdowns, scenario cleaning and carrier punctuality on small known inputs."""

from __future__ import annotations

import datetime
import random

import pytest

from meridian import schemas
from meridian.operators import drawdown, punctuality, scenarios


def by_brute_force(days):
    values, steps = [1.0], [None]
    for step, r in sorted((s, r) for s, r in days if r is not None and r > -1):
        values.append(values[-1] * (1 + r))
        steps.append(step)
    if len(values) == 1:
        return (None,) * 4
    falls = [v / max(values[: i + 1]) - 1 for i, v in enumerate(values)]
    worst = min(falls)
    if worst == 0:
        return 0.0, None, None, None
    trough = falls.index(worst)
    high = max(values[: trough + 1])
    back = [s for s, v in zip(steps[trough + 1 :], values[trough + 1 :]) if v >= high]
    return worst, steps[values.index(high)], steps[trough], back[0] if back else None


def test_drawdowns_equal_brute_force(spark):
    rng = random.Random(1)
    paths = {i: [(s, rng.choice([None, -1.5, rng.gauss(0, 0.1), 0.0])) for s in range(rng.randint(1, 40))] for i in range(60)}
    paths |= {100: [(0, None)], 101: [(0, 0.5), (1, 0.5)], 102: [(0, -0.5), (1, 1.0)], 103: [(3, -0.5), (5, -0.5)]}
    rows = [(i, s, r) for i, path in paths.items() for s, r in path]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "scenario_id long, time_step long, portfolio_daily_return double").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in drawdown.scenario_drawdowns(frame).collect()}
    assert got.keys() == paths.keys()
    for i, path in paths.items():
        want = by_brute_force(path)
        assert got[i][0] == pytest.approx(want[0]) and got[i][1:] == want[1:], i


def test_incomplete_steps_and_gaps(spark):
    good = (0.05, None, 0.1, 3, None, 0.0, 0.0)
    rows = [
        (1, 0, *good), (1, 0, *good), (1, 3, *good), (2, 0, *good),
        (2, 1, None, 0.1, 0.1, None, None, float("nan"), 0.0),
    ]
    checked = scenarios.check_steps(spark.createDataFrame(rows, schemas.SCENARIOS))
    kept = scenarios.complete_steps(checked)
    assert sorted((r.scenario_id, r.time_step, r.tail_event_flag) for r in kept.collect()) == [(1, 0, True), (1, 3, True), (2, 0, True)]
    faults = [r.faults for r in checked.filter("size(faults) > 0").collect()]
    assert faults == [["market_shock", "sector_shock_idx", "credit_spread_shock"]]
    assert sorted(map(tuple, scenarios.path_gaps(checked).collect())) == [(1, 2, 0), (2, 0, 1)]
    again = scenarios.complete_steps(scenarios.check_steps(kept))
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))


def test_deliveries_against_the_first_promise(spark):
    broker = datetime.datetime(2026, 10, 9, tzinfo=datetime.timezone.utc)
    rows = [
        # Promised for noon UTC, delivered two hours later; a later promise doesn't count.
        ("a", "2026-10-01T08:00:00Z", "picked_up", "X  Line", "2026-10-02T12:00:00", 0, 5),
        ("a", "2026-10-02T16:00:00.5+02:00", "delivered", "X Line ", "2026-10-05T12:00:00Z", 1, 1),
        ("a", "2026-10-02T16:00:00.5+02:00", "delivered", "X Line ", "2026-10-05T12:00:00Z", 1, 1),
        # An hour early, with an offset west of UTC.
        ("b", "2026-10-02T06:00:00-05:00", "Delivered", "X Line", "2026-10-02T12:00:00Z", 0, 6),
        # Sent at an unreadable time: the broker's counts.
        ("c", "soon", "delivered", "x line", "2026-10-08T00:00:00Z", 0, 7),
        ("d", None, "in_transit", "x line", "2026-10-08T00:00:00Z", 0, 8),
    ]
    frame = spark.createDataFrame(
        [(*r, broker) for r in rows],
        "doc_key string, sent_at string, status string, carrier string, estimated_delivery string, partition int, offset long, timestamp timestamp",
    )
    got = {r.carrier_key: tuple(r[1:]) for r in punctuality.carrier_punctuality(frame).collect()}
    assert got == {
        "X_Line": (2, 1, 0.5, pytest.approx((2 + 0.5 / 3600 - 1) / 2)),
        "x_line": (1, 1, 1.0, pytest.approx(24.0)),
    }
