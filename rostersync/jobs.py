"""Ready-to-run jobs: each takes a Spark session and the folder of the exports.

The folder holds one ``<table>.parquet`` per input table (``persons``,
``employees``, ``departments``, ``posts``, ``allowed_posts``, ``person_san``,
``department_san``, ``post_san``, ``dir_entries``). Settings come from
:func:`rostersync.config.config_from_spark`: the defaults, with ``as_of`` and the
naming policy overridable through the Spark conf. Jobs that write (snapshots,
audit files, whole runs) write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.config import config_from_spark
from rostersync.functions import ldif as lf
from rostersync.operators import directory, hr
from rostersync.plans import accounts, forecast, history
from rostersync.plans import groups as gp
from rostersync.plans import sync as sp
from rostersync.plans import users as up
from rostersync.plans.context import RunContext
from rostersync.session import cut_lineage, new_folder
from rostersync.sources import ldif, sinks
from rostersync.sources.links import LinkStore, all_links, as_links, open_store
from rostersync.sources.tables import Inputs, table_path
from rostersync.sources.tables import load_directory_export as _load_directory
from rostersync.sources.tables import load_hr_export as _load_hr


def _ctx(spark: SparkSession, source: str) -> RunContext:
    return RunContext.open(spark, source)


def _view(spark: SparkSession, source: str, *attrs: str) -> tuple[RunContext, DataFrame]:
    """The context, and every entry's classes and ``attrs``; not stored, for jobs that read it once."""
    c = _ctx(spark, source)
    return c, directory.entry_table(c.inputs.dir_entries, attrs)


def _append_links(c: RunContext, source: str, *links: DataFrame) -> None:
    store = open_store(c.spark, source)
    if not store.parts():
        store.append(all_links(c.inputs))
    fresh = links[0]
    for more in links[1:]:
        fresh = fresh.unionByName(more)
    store.append(fresh)


# ---------------------------------------------------------------- sources
def load_hr_export(spark: SparkSession, source: str) -> DataFrame:
    """Rows read and distinct rows per HR table; a schema mismatch fails the job."""
    return _load_hr(Inputs(spark, source))


def load_directory_export(spark: SparkSession, source: str) -> DataFrame:
    """The directory export without referrals and exact repeats."""
    return _load_directory(Inputs(spark, source).dir_entries)


# ---------------------------------------------------------------- HR
def active_employments(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return hr.active_employments(c.inputs.employees, c.cfg.as_of)


def future_hires(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return hr.future_hires(c.inputs.employees, c.cfg.as_of)


def entitled_employments(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return hr.entitled_employments(c.inputs.employees, c.inputs.allowed_posts, c.cfg.as_of)


def eligible_persons(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    i = c.inputs
    return hr.eligible_persons(i.persons, i.employees, i.allowed_posts, i.person_san, c.cfg.as_of)


def unlinked_units(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return hr.unlinked_units(i.departments, i.posts, i.department_san, i.post_san)


def quarantine_employments(spark: SparkSession, source: str) -> DataFrame:
    """Employment rows that fail validation, with the first failed check.

    Writes both parts in one pass, partitioned by status, and returns the
    quarantined part read back.
    """
    i = Inputs(spark, source)
    passed, rejected = hr.quarantine_employments(i.employees, i.persons, i.departments, i.posts)
    checked = passed.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected)
    status = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    folder = new_folder(spark, "quarantine")
    written = sinks.write_step(checked.withColumn("status", status), folder, ["status"])
    return written.where(F.col("status") == "quarantined").drop("status")


def headcount_by_department(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return hr.headcount_by_department(c.inputs.departments, c.inputs.employees, c.cfg.as_of)


def approx_headcount_by_department(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return hr.headcount_by_department(c.inputs.departments, c.inputs.employees, c.cfg.as_of,
                                      approximate=True)


def person_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return hr.person_conflicts(Inputs(spark, source).persons)


def namesake_groups(spark: SparkSession, source: str) -> DataFrame:
    return hr.namesake_groups(Inputs(spark, source).persons)


# ---------------------------------------------------------------- names
def _persons_distinct(spark, source) -> DataFrame:
    return Inputs(spark, source).persons.select("id", "description").distinct()


def name_parts(spark: SparkSession, source: str) -> DataFrame:
    return _persons_distinct(spark, source).select("id", "description", *up.name_columns())


def login_stems(spark: SparkSession, source: str) -> DataFrame:
    from rostersync.functions.names import login_stem
    return _persons_distinct(spark, source).select("id", "description",
                                                   login_stem("description").alias("stem"))


def name_keys(spark: SparkSession, source: str) -> DataFrame:
    from rostersync.functions.names import name_key
    return _persons_distinct(spark, source).select("id", "description",
                                                   name_key("description").alias("name_key"))


# ---------------------------------------------------------------- directory
def flatten_entries(spark: SparkSession, source: str) -> DataFrame:
    c, entries = _view(spark, source, "cn", "name", "samaccountname", "displayname", "description")
    return directory.flatten_entries(c.inputs.dir_entries, entries)


def snapshot_users(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return directory.snapshot_users(c.entries, c.cfg)


def snapshot_groups(spark: SparkSession, source: str) -> DataFrame:
    c, entries = _view(spark, source, "cn", "samaccountname", "displayname")
    return directory.snapshot_groups(entries, c.cfg)


def top_level_ous(spark: SparkSession, source: str) -> DataFrame:
    c, entries = _view(spark, source)
    return directory.top_level_ous(entries, c.cfg)


def subtree_users(spark: SparkSession, source: str, base: str | None = None) -> DataFrame:
    """Users at or below ``base`` (default: the ``Staff`` OU under the domain)."""
    c, entries = _view(spark, source)
    return directory.subtree_users(entries, base or f"OU=Staff,{c.cfg.domain_dn}")


def users_outside_ous(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return directory.users_outside_ous(c.entries, c.cfg)


def current_group_members(spark: SparkSession, source: str) -> DataFrame:
    c, entries = _view(spark, source)
    return directory.current_group_members(c.inputs.dir_entries, entries, c.cfg)


def dangling_members(spark: SparkSession, source: str) -> DataFrame:
    return directory.dangling_members(Inputs(spark, source).dir_entries)


def dn_parents(spark: SparkSession, source: str) -> DataFrame:
    return directory.dn_parents(Inputs(spark, source).dir_entries)


def entry_ancestors(spark: SparkSession, source: str) -> DataFrame:
    return directory.entry_ancestors(Inputs(spark, source).dir_entries)


def duplicate_logins(spark: SparkSession, source: str) -> DataFrame:
    return directory.duplicate_logins(_view(spark, source, "samaccountname")[1])


def existing_login_ordinals(spark: SparkSession, source: str) -> DataFrame:
    return directory.existing_login_ordinals(Inputs(spark, source).dir_entries)


def account_flag_report(spark: SparkSession, source: str) -> DataFrame:
    return directory.account_flag_report(_view(spark, source, "useraccountcontrol")[1])


def group_attribute_gaps(spark: SparkSession, source: str) -> DataFrame:
    _, entries = _view(spark, source, "cn", "samaccountname", "displayname", "description")
    return directory.group_attribute_gaps(entries)


def principal_mismatches(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return directory.principal_mismatches(c.users, c.cfg)


def refresh_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Replace the current user and group snapshots, both at once; report their sizes."""
    c = _ctx(spark, source)
    tables = {"ad_users": c.users, "ad_groups": c.groups}
    sinks.replace_tables(spark, sinks.snapshot_folder(spark), tables)
    parts = [df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).cast("bigint").alias("rows"))
             for name, df in tables.items()]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- reports
def leavers_with_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Linked accounts of persons with no active employment (the run never disables them)."""
    c = _ctx(spark, source)
    i = c.inputs
    active = hr.active_employments(i.employees, c.cfg.as_of).select("person_id").distinct()
    links = i.person_san.select("person_id", "san").distinct().join(active, "person_id", "left_anti")
    return (links.join(c.users.select("san", "distinguished_name"), "san")
            .select("person_id", "san", "distinguished_name").distinct())


def orphan_person_links(spark: SparkSession, source: str) -> DataFrame:
    """Person links to no current person, or to no account in the user snapshot."""
    c = _ctx(spark, source)
    i = c.inputs
    known = i.persons.select(F.col("id").alias("person_id")).distinct().withColumn("__p", F.lit(True))
    accounts = c.users.select("san").distinct().withColumn("__a", F.lit(True))
    links = i.person_san.select("san", "person_id").distinct()
    x = links.join(known, "person_id", "left").join(accounts, "san", "left")
    reason = (F.when(F.col("__p").isNull(), F.lit("no_person"))
              .when(F.col("__a").isNull(), F.lit("no_account")))
    return x.select("san", "person_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unlinked_sync_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts in the user OU whose login no person link names."""
    c = _ctx(spark, source)
    tail = "," + c.cfg.user_ou.lower()
    users = c.users.where(F.lower("distinguished_name").endswith(tail))
    linked = c.inputs.person_san.select("san").distinct()
    return users.join(linked, "san", "left_anti").select("distinguished_name", "san")


def pending_renames(spark: SparkSession, source: str) -> DataFrame:
    """Linked accounts whose display name no longer matches the HR name."""
    c = _ctx(spark, source)
    return up.pending_renames(c.inputs.person_san, c.inputs.persons, c.users)


def second_logins(spark: SparkSession, source: str) -> DataFrame:
    """Persons with two or more live linked accounts."""
    c = _ctx(spark, source)
    return up.second_logins(c.inputs.person_san, c.users)


def group_label_clashes(spark: SparkSession, source: str) -> DataFrame:
    """Departments or posts whose labels coincide ignoring case and spaces."""
    c = _ctx(spark, source)
    return gp.group_label_clashes(c.inputs, c.cfg)


# ---------------------------------------------------------------- users
def collision_counts(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return up.collision_counts(c.named, c.users)


def plan_new_users(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return up.plan_new_users(c.named, c.users)


def plan_new_users_unique(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return up.plan_new_users_unique(c.named, c.inputs.dir_entries, c.entries)


def _admitted(spark, source) -> tuple[RunContext, DataFrame]:
    c = RunContext.open(spark, source, attrs=directory.RUN_ATTRS)
    plan = up.plan_users(c.inputs, c.cfg, c.users, c.entries)
    return c, up.admit_new_users(plan, c.inputs.dir_entries, c.cfg, dns=c.dns)


def admit_new_users(spark: SparkSession, source: str) -> DataFrame:
    _, admitted = _admitted(spark, source)
    return admitted.select("id", "san", "dn", "outcome")


def order_accounts(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return up.order_accounts(up.plan_new_users(c.named, c.users))


def user_entries(spark: SparkSession, source: str) -> DataFrame:
    c, admitted = _admitted(spark, source)
    return up.user_entries(admitted, c.cfg)


def audit_lines(spark: SparkSession, source: str) -> DataFrame:
    """The audit line of each new account, appended to its month's file."""
    c, admitted = _admitted(spark, source)
    lines = cut_lineage(up.audit_lines(admitted, c.cfg))
    written = sinks.append_audit_lines(lines, sinks.audit_folder(spark))
    kept = written.select("month", F.col("line").alias("__kept"))
    here = lines.withColumn("__kept", sinks.one_line("line"))
    return here.join(kept, ["month", "__kept"], "left_semi").select("dn", "month", "line")


def write_audit_csv(spark: SparkSession, source: str) -> DataFrame:
    """Append the audit lines of new accounts to the as_of month's file and return them as read back."""
    c, admitted = _admitted(spark, source)
    return sinks.append_audit_lines(cut_lineage(up.audit_lines(admitted, c.cfg)), sinks.audit_folder(spark))


def person_links_to_append(spark: SparkSession, source: str) -> DataFrame:
    """Links of new accounts, appended to the link store; a link that is there already is not added again."""
    c, admitted = _admitted(spark, source)
    links = cut_lineage(up.person_links_to_append(admitted, c.inputs.person_san))
    _append_links(c, source, as_links(links, "person"))
    return links


def provision_users(spark: SparkSession, source: str) -> DataFrame:
    """Create accounts for eligible employees, link and audit them; each planned account and its outcome."""
    c = _ctx(spark, source)
    users = sp.provision_users(c, new_folder(spark, "provision")).tables["users"]
    sinks.append_audit_lines(up.audit_lines(users, c.cfg), sinks.audit_folder(spark))
    return users.select("id", "san", "dn", "outcome")


# ---------------------------------------------------------------- groups
def linked_groups(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).linked


def plan_group_relabels(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).relabels


def relabel_changes(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).relabel_changes


def plan_department_groups(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).planned_groups["dept"]


def plan_post_groups(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).planned_groups["post"]


def new_group_entries(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    p = c.planned_groups
    return gp.new_group_entries(p["dept"].unionByName(p["post"]))


def group_links_to_append(spark: SparkSession, source: str) -> DataFrame:
    """Links of new groups, appended to the link store; a link that is there already is not added again."""
    c = _ctx(spark, source)
    links = cut_lineage(gp.group_links_to_append(c.planned_groups))
    _append_links(c, source, links.withColumnRenamed("unit_id", "source_id"))
    return links


def commit_links(spark: SparkSession, source: str) -> DataFrame:
    """Append a run's links to the three link tables as one version, and read back what the next run sees.

    The append is stopped once before it takes effect and repeated once when it is done; neither shows in the result.
    """
    c, admitted = _admitted(spark, source)
    store = LinkStore(spark, new_folder(spark, "links"))
    store.append(all_links(c.inputs))
    fresh = cut_lineage(as_links(up.person_links_to_append(admitted, c.inputs.person_san), "person").unionByName(
        gp.group_links_to_append(c.planned_groups).withColumnRenamed("unit_id", "source_id")))
    store.stage(fresh)
    store.append(fresh)
    store.append(fresh)
    return store.read()


def missing_link_groups(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return gp.missing_link_groups(c.inputs, c.cfg, c.groups)


def staff_accounts(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return gp.staff_accounts(c.inputs, c.cfg, c.users)


def department_membership(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).membership("dept")


def post_membership(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).membership("post")


def membership_changes(spark: SparkSession, source: str) -> DataFrame:
    return _ctx(spark, source).membership_changes


def member_lists(spark: SparkSession, source: str) -> DataFrame:
    return gp.member_lists(_ctx(spark, source).desired)


def order_memberships(spark: SparkSession, source: str) -> DataFrame:
    return gp.order_memberships(_ctx(spark, source).desired)


def member_count_report(spark: SparkSession, source: str) -> DataFrame:
    c = _ctx(spark, source)
    return gp.member_count_report(c.inputs.dir_entries, c.desired, c.membership_changes)


def reconcile_groups(spark: SparkSession, source: str) -> DataFrame:
    """Relabels, new groups, member replacements and rejected groups, as one change set."""
    return sp.reconcile_groups(_ctx(spark, source))


def membership_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Who enters or leaves which group on each of the next 90 days."""
    c = _ctx(spark, source)
    return forecast.membership_forecast(c.inputs, c.cfg, c.groups, c.users)


def members_outside_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Members of managed groups that no run can add again once they are removed."""
    c = _ctx(spark, source)
    members = directory.current_group_members(c.inputs.dir_entries, c.entries, c.cfg)
    return directory.members_outside_snapshot(c.inputs.dir_entries, members, c.entries, c.cfg)


# ---------------------------------------------------------------- accounts
def _staff(c: RunContext) -> DataFrame:
    return accounts.current_staff_accounts(c.users, c.inputs.person_san, c.inputs.employees, c.cfg.as_of)


def activate_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Disabled accounts of current staff and their flags once activated; the edits are written as changes."""
    c = _ctx(spark, source)
    planned = cut_lineage(accounts.activations(_staff(c), c.entries))
    sinks.write_step(accounts.activation_changes(planned, c.entries), new_folder(spark, "activations"))
    return planned


def plan_mailboxes(spark: SparkSession, source: str) -> DataFrame:
    """An unused address for every account of current staff that has none."""
    c = _ctx(spark, source)
    return accounts.planned_mailboxes(_staff(c), c.inputs.dir_entries, c.cfg.principal_suffix)


def relink_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Whose the accounts without a person link are; links of those that are certain are appended."""
    c = _ctx(spark, source)
    lost = unlinked_sync_accounts(spark, source).join(c.users.select("distinguished_name", "display_name"), "distinguished_name")
    found = cut_lineage(accounts.relinked_accounts(lost, c.inputs.persons, c.inputs.person_san))
    _append_links(c, source, as_links(found.where(F.col("person_id").isNotNull()), "person"))
    return found


def find_existing_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Hand-made accounts that probably belong to persons who are about to get one, however their names are spelled."""
    c = _ctx(spark, source)
    i = c.inputs
    named = hr.eligible_names(i.persons, hr.eligible_persons(i.persons, i.employees, i.allowed_posts, i.person_san, c.cfg.as_of))
    entries = directory.entry_table(i.dir_entries, ("samaccountname", "displayname"))
    return accounts.probable_owners(named, accounts.hand_made_accounts(entries, i.person_san, c.cfg))


# ---------------------------------------------------------------- streams
def stream_eligible_persons(spark: SparkSession, source: str) -> DataFrame:
    """Eligible persons maintained while employment rows arrive as a file stream."""
    from rostersync.streaming.jobs import run_eligible_stream
    c = _ctx(spark, source)
    i = c.inputs
    return run_eligible_stream(spark, table_path(source, "employees"), i.persons, i.allowed_posts,
                               i.person_san, c.cfg, new_folder(spark, "stream-eligible"))


def stream_snapshot_users(spark: SparkSession, source: str) -> DataFrame:
    """The user snapshot maintained while directory rows arrive as a file stream."""
    from rostersync.streaming.jobs import run_snapshot_stream
    c = _ctx(spark, source)
    return run_snapshot_stream(spark, table_path(source, "dir_entries"), c.cfg,
                               new_folder(spark, "stream-snapshot"))


# ---------------------------------------------------------------- whole runs
def run_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Users and groups that cannot be created, written and read back."""
    c, admitted = _admitted(spark, source)
    return sinks.write_step(sp.run_rejects(admitted, c.planned_groups), new_folder(spark, "rejects"))


def run_changes(spark: SparkSession, source: str) -> DataFrame:
    return RunContext.open(spark, source, attrs=directory.RUN_ATTRS).changes


def directory_after_adds(spark: SparkSession, source: str) -> DataFrame:
    c, admitted = _admitted(spark, source)
    p = c.planned_groups
    new_rows = up.user_entries(admitted, c.cfg).unionByName(
        gp.new_group_entries(p["dept"].unionByName(p["post"])))
    return sp.directory_after_adds(c.inputs.dir_entries, new_rows)


def directory_after_changes(spark: SparkSession, source: str) -> DataFrame:
    c = RunContext.open(spark, source, attrs=directory.RUN_ATTRS)
    return sp.directory_after_changes(c.inputs.dir_entries, c.changes)


def sync_run(spark: SparkSession, source: str) -> DataFrame:
    """One full run written to a new folder; returns the row count of each output."""
    c = _ctx(spark, source)
    result = sp.sync_run(c, new_folder(spark, "run"))
    sinks.append_audit_lines(result.tables["audit"], sinks.audit_folder(spark))
    return result.summary()


def resume_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """Stop a run after its links are written, resume it, and report its outputs.

    The resumed run skips the completed steps, so no link or audit line is
    written twice and the outputs equal those of an uninterrupted run.
    """
    c = _ctx(spark, source)
    folder = new_folder(spark, "run")
    sp.sync_run(c, folder, stop_after="links")
    return sp.sync_run(c, folder).summary()


def sync_until_stable(spark: SparkSession, source: str) -> DataFrame:
    """Repeat runs until one creates and edits nothing; one row per run and output."""
    cfg = config_from_spark(spark)
    return sp.sync_until_stable(spark, Inputs(spark, source), cfg, new_folder(spark, "runs"))


def directory_edit_log(spark: SparkSession, source: str, runs: int = 3) -> DataFrame:
    """What each of several monthly runs changes in the directory, as ``(run, dn, attr, op, val)``.

    Only edits are written. Each run starts from the directory and the links that the one before left.
    """
    c = _ctx(spark, source)
    log = history.EditLog(spark, new_folder(spark, "edit-log"), c.inputs.dir_entries)
    first = c.cfg.as_of
    for month in range(runs):
        years, months = divmod(first.month - 1 + month, 12)
        cfg = replace(c.cfg, as_of=dt.date(first.year + years, months + 1, min(first.day, 28)) if month else first)
        c = history.logged_run(RunContext(c.inputs, cfg), log)
    return log.edits().select("run", "dn", "attr", "op", "val")


def write_ldif_changes(spark: SparkSession, source: str) -> DataFrame:
    """Everything a run creates or edits as LDIF records, written to files in an order in which they can be applied."""
    c, admitted = _admitted(spark, source)
    p = c.planned_groups
    new_rows = up.user_entries(admitted, c.cfg).unionByName(gp.new_group_entries(p["dept"].unionByName(p["post"])))
    records = cut_lineage(lf.change_records(new_rows, c.changes))
    ldif.write_records(records, [F.col("dn"), F.col("attr").asc_nulls_first(), F.col("op").desc(), F.col("val")], new_folder(spark, "ldif-changes"))
    return records.select("dn", "changetype", "record")
