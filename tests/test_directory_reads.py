"""Steps over the whole directory read it, and move its rows, no more often than they must."""

import re

import pytest

from rostersync import schemas
from rostersync.operators import directory
from rostersync.plans import groups
from rostersync.sources import ldif
from rostersync.sources.tables import load_directory_export

ROWS = [("CN=g", "objectclass", 0, "group"), ("CN=g", "member", 0, "a"), ("CN=g", "member", 1, "b"), ("CN=g", "member", 1, "b"), (None, "ref", 0, "x")]
EDITS = [("CN=g", "member", "add", "c"), ("CN=g", "member", "delete", "a"), ("CN=none", "member", "add", "x")]


@pytest.fixture
def entries(spark, tmp_folder):
    spark.createDataFrame(ROWS, schemas.DIR_ENTRIES).write.parquet(f"{tmp_folder}/entries")
    return spark.read.schema(schemas.DIR_ENTRIES).parquet(f"{tmp_folder}/entries")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_without_repeats_builds_no_hash_table(entries):
    out = load_directory_export(entries)
    assert "HashAggregate" not in plan(out)
    assert sorted(map(tuple, out.collect())) == sorted({r for r in ROWS if r[0]})


def test_dump_builds_no_hash_table(entries, tmp_folder, monkeypatch):
    seen = []
    monkeypatch.setattr(ldif, "_write", lambda rows, folder: seen.append(plan(rows)))
    ldif.write_entries(entries, tmp_folder)
    assert "HashAggregate" not in seen[0] and seen[0].count("FileScan") == 1


def test_members_are_spread_before_repeats_go(entries):
    out = directory.member_rows(entries)
    text = plan(out)
    assert text.rindex("HashAggregate") < text.index("Exchange")
    assert sorted(map(tuple, out.collect())) == [("CN=g", "a"), ("CN=g", "b")]


def test_member_edits_read_members_once(spark, entries):
    desired = spark.createDataFrame([("CN=g", "b"), ("CN=g", "c"), ("CN=h", None)], "dn string, member string")
    out = groups.membership_changes(entries, desired)
    assert plan(out).count("FileScan") == 1
    assert sorted(map(tuple, out.collect())) == [("CN=g", "member", "add", "c"), ("CN=g", "member", "delete", "a")]
