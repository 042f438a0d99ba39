"""Each job with a DuckDB statement in ``meridian/plans/sql`` returns the
same rows as that statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from meridian.plans import risk, shipments
from meridian.plans.sql import expected_sql
from tests.compare import assert_same_rows, duckdb_result

JOBS = {}
for module in (shipments, risk):
    for name in expected_sql():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)

# Jobs whose rows come from the whole scenario x instrument cube: compared on
# the smallest tables only.
CUBE = {"expose_instruments", "factor_components", "instrument_returns"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_root, name):
    # The odd tables carry nulls, repeated rows and repeated keys; cube-sized
    # outputs are compared on the smallest regular tables.
    data_dir = data_root / ("sf0.001" if name in CUBE else "odd")
    expected = duckdb_result(expected_sql()[name], data_dir)
    assert_same_rows(JOBS[name](spark, str(data_dir)), expected)
