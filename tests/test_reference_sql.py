"""Every job with an exact result agrees with its reference SQL run by DuckDB."""

import inspect

import pytest

from compare import data_root, differences, duck
from rostersync import jobs
from rostersync.operators import reference_sql as operators_sql
from rostersync.plans import reference_sql as plans_sql

# Jobs whose reference statement is the one of their batch counterpart.
SAME_AS = {"stream_eligible_persons": "ELIGIBLE_PERSONS", "stream_snapshot_users": "SNAPSHOT_USERS"}


def reference_pairs():
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        const = SAME_AS.get(name, name.upper())
        for module in (operators_sql, plans_sql):
            if isinstance(getattr(module, const, None), str):
                out[name] = getattr(module, const)
    return out


PAIRS = reference_pairs()


def test_most_jobs_have_reference_sql():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, folder, con, name):
    only_spark, only_sql = differences(getattr(jobs, name)(spark, folder), con, PAIRS[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)
