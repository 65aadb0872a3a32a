"""Plan shape: filters and columns reach the scan, Python runs only for page
extraction, and no window without a partition key sees more than a bounded
input."""

from __future__ import annotations

import json

import pytest

from sparkfolio.plans import flights, ingest, loans, reporting, revenue

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "PythonMapInArrow", "FlatMapGroupsInPandas")


def _jobs(*modules):
    return [pytest.param(getattr(m, n), id=n[4:]) for m in modules
            for n in sorted(dir(m)) if n.startswith("run_") and n not in _SIDE_EFFECT_JOBS | {"run_id"}]


# Jobs that write or publish before returning; their plans are covered by
# the same building blocks as the pure jobs.
_SIDE_EFFECT_JOBS = {"run_build_reporting", "run_load_flight_table", "run_load_reference_tables",
                     "run_monthly_flight_backfill", "run_airport_dimension", "run_expired_cards",
                     "run_flight_analysis_base", "run_flights_with_aircraft"}

JOBS = _jobs(flights, reporting, loans, revenue, ingest)


def _nodes(df):
    return json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())


@pytest.mark.parametrize("job", JOBS)
def test_no_python_and_no_unbounded_global_window(spark, sf001, job):
    df = job(spark, sf001)
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in physical for p in PYTHON_NODES)
    nodes = _nodes(df)
    for i, node in enumerate(nodes):
        if node["class"].endswith("logical.Window") and node.get("partitionSpec") in ([], "[]"):
            child = nodes[i + 1]
            bounded = child["class"].endswith("GlobalLimit") or (
                child["class"].endswith("Aggregate") and "_range" in json.dumps(child))
            assert bounded, f"window over all rows of {child['class']}"


def test_scan_gets_filters_and_only_needed_columns(spark, sf001):
    df = flights.run_delay_by_month(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<month:bigint,dep_delay_new:double,cancelled:double,year:bigint>" in scan
    assert "EqualTo(cancelled,0.0)" in scan and "Not(EqualTo(year,2020))" in scan


def test_rates_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = flights.run_route_statistics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(1)" in plan and "partial_sum(" in plan


def test_copies_aggregate_before_joining_back(spark, sf001):
    plan = flights.run_flight_redeliveries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(id" in plan and "xxhash64" in plan
    assert "Window" not in plan
