"""Physical plans: no Python in the hot path, no nested loops, filters at the scan."""

import contextlib
import io

import pytest

from compare import data_root
from rostersync import jobs
from rostersync.config import SyncConfig
from rostersync.operators import directory, hr
from rostersync.sources.tables import Inputs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "FlatMapGroupsInPandas", "MapInPandas")

# Jobs whose result is written and read back, or run as a stream: their final
# plan is a file scan; the writing plans are checked through their operators.
SKIP = {"stream_eligible_persons", "stream_snapshot_users", "sync_run", "resume_after_stop",
        "sync_until_stable", "provision_users", "write_audit_csv", "refresh_snapshots",
        "quarantine_employments"}
# Jobs that number rows in a total order: their only single-partition step is a
# window over one row per partition.
ORDERED = {"order_accounts", "order_memberships", "plan_new_users_unique", "plan_mailboxes"}
# Whole-table counts: the single partition receives one partial aggregate per partition.
GLOBAL_COUNTS = {"load_hr_export"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in SKIP)


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_shape(spark, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    for banned in BANNED:
        assert banned not in text, banned
    if name not in ORDERED | GLOBAL_COUNTS:
        assert "SinglePartition" not in text


def test_scans_prune_and_push_down(spark):
    inp = Inputs(spark, f"{data_root()}/sf0.001")
    text = plan_text(directory.entry_table(inp.dir_entries))
    assert "In(attr, [" in text and "IsNotNull(dn)" in text
    assert "ObjectHashAggregate" in text  # partial aggregation before the shuffle on dn
    text = plan_text(hr.eligible_persons(inp.persons, inp.employees, inp.allowed_posts,
                                         inp.person_san, SyncConfig().as_of))
    assert "Or(IsNull(leave_date),And(LessThanOrEqual(recept_date" in text
    assert "ReadSchema: struct<person_id:string,current_post_id:string,recept_date:date,leave_date:date>" in text


def test_snapshot_plan_has_no_python_or_nested_loop(spark):
    inp = Inputs(spark, f"{data_root()}/sf0.001")
    entries = directory.entry_table(inp.dir_entries)
    text = plan_text(directory.snapshot_users(entries, SyncConfig()))
    for banned in BANNED:
        assert banned not in text
    assert "Generate" in text and "explode" in text  # subtree test as an equality join on DN suffixes
