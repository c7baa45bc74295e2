"""Every job with reference SQL returns exactly what DuckDB returns for it."""

import importlib

import pytest

from sparkwrangle.plans.oracle import oracle_queries
from tests.helpers import canon, duck

MODULES = ["reports", "profiles", "checks", "loads", "staging", "assignments", "streams", "history"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"sparkwrangle.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, scale, name):
    tables = request.getfixturevalue(scale)
    got = canon(map(tuple, job(name)(spark, tables).collect()))
    want = canon(duck(tables).execute(oracle_queries()[name]).fetchall())
    assert got == want
