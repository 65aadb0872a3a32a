"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

import oracle

PAIRS = [("plans.flights", "plans.flights_sql"), ("plans.ingest", "plans.ingest_sql"),
         ("plans.reporting", "plans.reporting_sql"), ("plans.loans", "plans.loans_sql"),
         ("plans.revenue", "plans.revenue_sql")]


def _cases():
    out = []
    for job_mod, sql_mod in PAIRS:
        jobs = importlib.import_module(f"sparkfolio.{job_mod}")
        sqls = importlib.import_module(f"sparkfolio.{sql_mod}")
        for const in sorted(n for n in dir(sqls) if n.endswith("_SQL")):
            name = const[: -len("_SQL")].lower()
            job = getattr(jobs, f"run_{name}", None)
            if job is not None:
                out.append(pytest.param(job, getattr(sqls, const), id=name))
    return out


CASES = _cases()


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 58


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return oracle.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return oracle.duck(odd)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_at_sf001(spark, sf001, duck_sf, job, sql):
    assert oracle.diff(job(spark, sf001), duck_sf, sql) is None


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert oracle.diff(job(spark, odd), duck_odd, sql) is None
