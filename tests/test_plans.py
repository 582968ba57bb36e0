"""Physical plans: no Python outside the limiter and the paged source, partial aggregation before
the shuffle of the last-row aggregate, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import tempfile

import pytest

from table_checks import sf_dir
from facility_analytics.operators import lookups
from facility_analytics.plans import jobs, replay

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [
    "state_summary", "measure_count", "quality_measures", "score_distribution", "top_by_measure_all",
    "clean_measures", "quarantine_report", "telemetry_rollup", "fold_run_log",
])
def test_no_python_in_jvm_jobs(spark, capsys, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_last_row_aggregate_combines_before_the_shuffle(spark, capsys):
    plan = plan_of(replay.current_hospitals(jobs.facility_feed(spark, sf_dir("sf0.001"))), capsys)
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange")  # the partial step sits below the exchange


def test_lookup_on_published_table_prunes_and_pushes_down(spark, capsys):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/h"
    replay.current_hospitals(jobs.facility_feed(spark, sf_dir("sf0.001"))).write.parquet(path)
    plan = plan_of(lookups.list_hospitals(spark.read.parquet(path), state="CA"), capsys)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in plan
    assert "updated_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
