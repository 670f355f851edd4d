"""Physical plan shapes: no Python outside the per-window function, pruned scans, hash aggregates."""

import os

import pytest

from roadgrid.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(spark, name, data_root):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n != "window_function_apply"))
def test_no_python_step_and_no_sort_aggregate(spark, data_root, name):
    plan = _plan(spark, name, data_root)
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "SortAggregate" not in plan, name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_per_window_function_is_the_python_step(spark, data_root):
    assert "MapInPandas" in _plan(spark, "window_function_apply", data_root)


@pytest.mark.parametrize("name", ["emissions_running_means", "traffic_final_counts", "lane_normalization"])
def test_message_scans_read_only_needed_columns(spark, data_root, name):
    plan = _plan(spark, name, data_root)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "msg_key" not in line and "topic" not in line, line


@pytest.mark.parametrize(
    "name,partial",
    [
        ("emissions_running_means", "partial_avg"),
        ("traffic_running_counts", "partial_count"),
        ("lane_normalization", "partial_count"),
        ("emission_grid_sweep", "partial_avg"),
    ],
)
def test_hot_keys_are_combined_before_the_shuffle(spark, data_root, name, partial):
    """A zone or lane holding a large share of rows is reduced on every task before it is shuffled."""
    plan = _plan(spark, name, data_root)
    lines = plan.splitlines()
    partial_at = [i for i, line in enumerate(lines) if partial in line]
    assert partial_at, plan
    # the partial aggregate sits under (after, in the printed tree) an exchange on its keys
    assert any("Exchange hashpartitioning" in line for line in lines[: partial_at[0]]), plan
