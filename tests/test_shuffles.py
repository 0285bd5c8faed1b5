"""Large trip tables are shuffled once, before equal rows are put together, or not at all."""

from __future__ import annotations

import pytest

from tripwright.operators.reconcile import tables_equal
from tripwright.sources.trips import TRIP_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def trips(spark):
    return spark.createDataFrame([], TRIP_SCHEMA)


def test_equality_shuffles_no_rows(trips):
    assert "hashpartitioning" not in plan(tables_equal(trips, trips))


def test_equality_follows_the_rules_of_a_group_by(spark):
    schema = "a int, b int, x double, s string"
    nan = float("nan")
    left = [(1, None, 0.0, "p"), (1, None, nan, None), (2, 2, 1.0, ""), (2, 2, 1.0, "")]

    def equal(right):
        return tables_equal(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).first()["equal"]

    assert equal([(2, 2, 1.0, ""), (1, None, nan, None), (2, 2, 1.0, ""), (1, None, -0.0, "p")])
    assert not equal([(None, 1, 0.0, "p"), *left[1:]])
    assert not equal([*left[:2], (2, 2, 1.0, None), (2, 2, 1.0, "")])
    assert not equal(left[:3])
    assert not equal([left[0], *left[:3]])
    assert not equal([])
