"""Jobs without a fixed result, checked by round trips and by agreement with the
jobs whose results are fixed."""

from collections import Counter

from pyspark.sql import functions as F

from compare import data_root
from rostersync import jobs


def folder():
    return f"{data_root()}/sf0.001"


def test_audit_file_reads_back_as_computed(spark):
    written = Counter(map(tuple, jobs.write_audit_csv(spark, folder()).select("month", "line").collect()))
    computed = Counter(map(tuple, jobs.audit_lines(spark, folder()).select("month", "line").collect()))
    assert written == computed and sum(written.values()) > 0


def test_reconcile_groups_is_changes_plus_new_groups(spark):
    out = jobs.reconcile_groups(spark, folder())
    created = out.where(F.col("op") == "create").select("dn", "attr", "val")
    edits = out.where(F.col("op").isin("add", "delete"))
    refused = jobs.run_rejects(spark, folder()).where("kind != 'user'")
    assert out.where("op = 'reject'").count() == refused.count()
    new_rows = jobs.new_group_entries(spark, folder()).select("dn", "attr", "val")
    changes = jobs.run_changes(spark, folder())
    assert Counter(map(tuple, created.collect())) == Counter(map(tuple, new_rows.collect()))
    assert Counter(map(tuple, edits.collect())) == Counter(map(tuple, changes.collect()))


def test_repeated_runs_reach_a_quiet_run(spark):
    summary = jobs.sync_until_stable(spark, folder())
    runs = summary.agg(F.max("run")).first()[0]
    last = {r.output: r.rows for r in summary.where(F.col("run") == runs).collect()}
    assert runs < 10
    assert last["admitted_users"] == 0 and last["new_groups"] == 0 and last["changes"] == 0


def test_command_line_writes_the_job_result(spark, tmp_folder):
    from rostersync.__main__ import main
    out = f"{tmp_folder}/headcount"
    assert main(["headcount_by_department", folder(), "--output", out]) == 0
    written = Counter(map(tuple, spark.read.parquet(out).collect()))
    assert written == Counter(map(tuple, jobs.headcount_by_department(spark, folder()).collect()))
