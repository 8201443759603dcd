"""Plan checks: built-in expressions only, pruned scans, pushed filters, shared scans."""

import inspect
import re

import pytest

from rawlens.plans import bronze_jobs, drop_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
SKIP: set[str] = set()


def _jobs():
    for module in (bronze_jobs, drop_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in SKIP:
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "base_dir"]:
                    yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_jobs()))
def test_no_python_and_no_cross_join_in_plan(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name


def test_frequency_table_reads_one_column(spark, sf0001):
    plan = _plan(bronze_jobs.value_counts_rating(spark, sf0001))
    assert "ReadSchema: struct<rating:string>" in plan


def test_padding_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(bronze_jobs.untrimmed_title(spark, sf0001))
    assert re.search(r"PushedFilters: \[IsNotNull\(title\)", plan)
    assert "Exchange" not in plan


def test_profile_report_reads_the_table_three_times(spark, sf0001):
    plan = _optimized(bronze_jobs.profile_report(spark, sf0001))
    assert plan.count("Relation [") == 3


def test_duplicate_rows_combine_copies_before_one_shuffle(spark, sf0001):
    plan = _plan(bronze_jobs.duplicate_rows(spark, sf0001))
    assert plan.count("Exchange") == 1 and "partial_count" in plan and "Join" not in plan


def test_country_counts_combine_before_shuffle(spark, sf0001):
    plan = _plan(bronze_jobs.country_counts(spark, sf0001))
    assert "partial_count" in plan
