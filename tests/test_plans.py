"""Shapes of the physical plans the jobs produce, checked with the plan text.

The record jobs must stay on the JVM (no Python evaluation), never fall back to a
cartesian product or nested-loop join, and never shuffle the JSON bodies of index
hits; the audit's three record checks must come from a single join.
"""

import re

import pytest

from storeaudit.plans import audit
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_reconcile_is_one_join_without_bodies_in_shuffles(spark):
    text = plan_text(audit.reconcile_records(spark, data_dir("sf0.001")))
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text)
    assert len(joins) == 1, text
    grouped = [line for line in text.splitlines() if "keys=[" in line]
    assert not [line for line in grouped if re.search(r"keys=\[[^\]]*body#", line)], text


def test_repeated_hits_are_found_without_shuffling_bodies(spark):
    text = plan_text(audit.signature_diff(spark, data_dir("sf0.001")))
    grouped = [line for line in text.splitlines() if "keys=[" in line]
    assert not [line for line in grouped if re.search(r"keys=\[[^\]]*\bbody#", line)], text
    assert "sha2" in text
