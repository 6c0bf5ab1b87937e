"""Physical-plan checks: the jobs stay in the JVM and plan the way they are designed."""

from __future__ import annotations

import re

import pytest

from amity.plans import classic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(classic.top_mutual_pairs(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_text(
        classic.top_users_by_youngest_friend(spark, sf0001))
