"""Laws that hold whatever the data: brute-force rankings, unique logins, the
membership edit law, the headcount estimate bound, and streaming equals batch."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_root
from rostersync import jobs, schemas
from rostersync.config import SyncConfig
from rostersync.operators.directory import entry_table
from rostersync.operators.hr import headcount_by_department
from rostersync.operators.ranking import global_positions, positions_within
from rostersync.plans.users import plan_new_users_unique
from rostersync.streaming.jobs import run_eligible_stream, run_snapshot_stream
from rostersync.sources.tables import Inputs


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 50)), max_size=60))
def test_positions_match_a_sort(spark, rows):
    # Keys include a hot value and NULLs; ranks are compared with a plain sort.
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = positions_within(df, ["k"], [F.col("v").asc()], "r").collect()
    expected = {}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k)
        for i, v in enumerate(vals, 1):
            expected.setdefault((k, v), set()).add(i)
    seen = {}
    for r in got:
        seen.setdefault((r.k, r.v), set()).add(r.r)
    assert seen == expected
    pos = sorted(r.p for r in global_positions(df, [F.col("v").asc()], "p").collect())
    assert pos == list(range(1, len(rows) + 1))


def test_hot_key_is_split_over_partitions(spark):
    # One key holds most rows: ranks stay exact and no partition holds them all, not even without broadcasts.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(300)]
    random.Random(1).shuffle(rows)
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.createDataFrame(rows, "k string, v int").repartition(8)
        ranked = positions_within(df, ["k"], [F.col("v").asc()], "r").withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    hot = [r for r in ranked if r.k == "hot"]
    assert sorted((r.r, r.v) for r in hot) == [(i + 1, i) for i in range(3000)]
    assert all(r.r == 1 for r in ranked if r.k != "hot")
    assert max(Counter(r.part for r in hot).values()) < 1000


def test_unique_logins_never_clash(spark):
    folder = f"{data_root()}/sf0.01"
    plan = jobs.plan_new_users_unique(spark, folder)
    sans = [r.san.lower() for r in plan.select("san").collect()]
    assert len(sans) == len(set(sans))
    existing = {r[0].lower() for r in Inputs(spark, folder).dir_entries
                .where(F.col("attr") == "samaccountname").select("val").distinct().collect()}
    assert not set(sans) & existing


def test_numbered_names_get_free_logins(spark):
    # Made-up people whose names end in digits; the directory has a Kim2.
    people = spark.createDataFrame([("1", "Kim2"), ("2", "Lee"), ("3", "Lee"), ("4", "Lee2"), ("5", "77")], "id string, description string")
    rows = [("CN=Kim2,DC=x", a, 0, v) for a, v in (("objectclass", "user"), ("cn", "Kim2"), ("samaccountname", "Kim2"))]
    entries = spark.createDataFrame(rows, schemas.DIR_ENTRIES)
    plan = plan_new_users_unique(people, entries, entry_table(entries)).collect()
    logins = {r.san.lower() for r in plan}
    assert len(logins) == 5 and not logins & {"kim2", ""}


def test_small_departments_are_estimated_within_five_percent(spark):
    staff = spark.range(50_000).select(
        F.col("id").cast("string").alias("person_id"), (F.col("id") % 5000).cast("string").alias("current_department_id"),
        F.lit("p").alias("current_post_id"), F.lit("2020-01-01").cast("date").alias("recept_date"), F.lit(None).cast("date").alias("leave_date"))
    units = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("description"))
    found = headcount_by_department(units, staff, SyncConfig().as_of, approximate=True)
    assert found.count() == found.where("estimate = 10").count() == 5000


def test_member_counts_obey_the_edit_law(spark):
    report = jobs.member_count_report(spark, f"{data_root()}/odd")
    bad = report.where(F.col("current") + F.col("adds") - F.col("deletes") != F.col("desired"))
    assert report.count() > 0 and bad.count() == 0


def test_member_lists_sorted_and_empty_for_empty_groups(spark):
    lists = jobs.member_lists(spark, f"{data_root()}/sf0.01").collect()
    assert all(r.members == sorted(r.members) and r.n_members == len(r.members) for r in lists)
    assert any(r.n_members == 0 for r in lists)


def test_headcount_estimate_within_five_percent(spark):
    folder = f"{data_root()}/sf0.01"
    exact = {r.department_id: r.active_persons for r in jobs.headcount_by_department(spark, folder).collect()}
    est = {r.department_id: r.estimate for r in jobs.approx_headcount_by_department(spark, folder).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


def _split(path, out, parts, seed):
    """Write the rows of one Parquet file as several shuffled files."""
    table = pq.read_table(path)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(out)
    step = max(1, len(order) // parts + 1)
    for i in range(0, len(order), step):
        pq.write_table(table.take(order[i:i + step]), f"{out}/part-{i:08d}.parquet")
    return out


def test_streams_equal_batch(spark, tmp_folder):
    folder = f"{data_root()}/sf0.001"
    cfg = SyncConfig()
    inp = Inputs(spark, folder)
    employees = _split(f"{folder}/employees.parquet", f"{tmp_folder}/employees", 5, 7)
    ids = run_eligible_stream(spark, employees, inp.persons, inp.allowed_posts, inp.person_san, cfg,
                              f"{tmp_folder}/s1", max_files_per_trigger=1)
    batch = jobs.eligible_persons(spark, folder)
    assert sorted(r.id for r in ids.collect()) == sorted(r.id for r in batch.collect())

    entries = _split(f"{folder}/dir_entries.parquet", f"{tmp_folder}/dir", 4, 11)
    snap = run_snapshot_stream(spark, entries, cfg, f"{tmp_folder}/s2", max_files_per_trigger=1)
    assert spark.read.parquet(f"{tmp_folder}/s2/entries").select("batch_id").distinct().count() >= 4
    want = jobs.snapshot_users(spark, folder)
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, want.collect()))


def test_schema_mismatch_fails(spark, tmp_folder):
    import pytest
    from rostersync.sources.tables import SchemaMismatch, read_table
    spark.createDataFrame([(1, "x")], "id long, description string").write.parquet(
        f"{tmp_folder}/persons.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, tmp_folder, "persons")
    assert schemas.PERSONS["id"].dataType.simpleString() == "string"
