"""Plans that keep one directory group per department and per job title.

Three independent plans read the same opening snapshot: relabel drifted groups,
create groups for units that have none, and replace the member set of every
group under the two group OUs. Membership is computed on (group, member) edges;
a group's member list only ever exists as an export, never as the unit of work,
so the largest department is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.config import GROUP_CLASSES, SyncConfig
from rostersync.functions import dn as dnf
from rostersync.operators import hr
from rostersync.operators.directory import dns_below, entry_values, lookup_entries, member_rows
from rostersync.operators.ranking import global_positions
from rostersync.session import cut_lineage
from rostersync.sources.tables import Inputs


@dataclass(frozen=True)
class UnitSpec:
    """How one kind of HR unit (department or post) maps onto directory groups."""

    kind: str
    units: str          # HR table of the units
    links: str          # link table from group login to unit code
    link_key: str       # unit code column of the link table
    employee_col: str   # unit code column of employments
    ou: str
    prefix: str
    trim_label: bool
    excluded: tuple[str, ...]


def unit_specs(cfg: SyncConfig) -> tuple[UnitSpec, UnitSpec]:
    dept = UnitSpec("dept", "departments", "department_san", "department_id",
                    "current_department_id", cfg.department_ou, cfg.department_prefix,
                    trim_label=False, excluded=cfg.excluded_departments)
    post = UnitSpec("post", "posts", "post_san", "post_id", "current_post_id", cfg.post_ou,
                    cfg.post_prefix, trim_label=True, excluded=())
    return dept, post


def unit_links(inp: Inputs, spec: UnitSpec) -> DataFrame:
    """``(group_san, unit_id, unit_label)`` of links that name an existing unit."""
    links = getattr(inp, spec.links).select(F.col("san").alias("group_san"),
                                            F.col(spec.link_key).alias("unit_id"))
    units = getattr(inp, spec.units).select(F.col("id").alias("unit_id"),
                                            F.col("description").alias("unit_label"))
    return links.join(units, "unit_id")


def linked_groups(inp: Inputs, cfg: SyncConfig, groups: DataFrame) -> DataFrame:
    """Each snapshot group joined by exact login to its linked unit and the unit's label."""
    parts = []
    for spec in unit_specs(cfg):
        joined = groups.join(unit_links(inp, spec), groups["san"] == F.col("group_san"))
        parts.append(joined.select("dn", F.lit(spec.kind).alias("kind"), "unit_id", "gname",
                                   "unit_label"))
    return parts[0].unionByName(parts[1])


def _squeezed(c) -> F.Column:
    return F.lower(F.replace(F.col(c), F.lit(" "), F.lit("")))


def labels_differ(left: str, right: str) -> F.Column:
    """The two labels differ once lower-cased with spaces removed; NULL (drop) when either is NULL."""
    return _squeezed(left) != _squeezed(right)


def groups_under(groups: DataFrame, ou: str) -> DataFrame:
    """Groups whose DN ends with ``ou``, ignoring case, at any depth below it."""
    return groups.where(F.lower("dn").endswith(ou.lower()))


def plan_group_relabels(linked: DataFrame) -> DataFrame:
    """Linked groups whose display name differs from the HR label, ignoring case and spaces."""
    return (linked.where(labels_differ("gname", "unit_label"))
            .select("dn", "kind", F.col("unit_label").alias("label")))


def attribute_changes(dir_entries: DataFrame, targets: DataFrame, attrs: tuple[str, ...]) -> DataFrame:
    """Edits that give each targeted ``(dn, attr)`` the value ``label``.

    Current values that differ are deleted; the label is added unless already
    present. Values compare exactly; equal values give no edit. ``attrs`` lists
    the attributes the targets name, so only their rows are read.
    """
    current = lookup_entries(dir_entries, targets, attrs)
    deletes = (targets.join(current, ["dn", "attr"]).where(F.col("val") != F.col("label"))
               .select("dn", "attr", F.lit("delete").alias("op"), "val"))
    present = current.select("dn", "attr", F.col("val").alias("label"))
    adds = (targets.join(present, ["dn", "attr", "label"], "left_anti")
            .select("dn", "attr", F.lit("add").alias("op"), F.col("label").alias("val")))
    return deletes.unionByName(adds).distinct()


def relabel_changes(dir_entries: DataFrame, relabels: DataFrame) -> DataFrame:
    """Set both displayName and description of relabelled groups; the DN never changes."""
    attrs = ("displayname", "description")
    targets = relabels.select("dn", "label", F.explode(F.array(*[F.lit(a) for a in attrs])).alias("attr"))
    return attribute_changes(dir_entries, targets, attrs)


def _known_keys(dir_entries: DataFrame, dns: DataFrame, ou: str) -> tuple[DataFrame, DataFrame]:
    dns = dns_below(dns, ou).select(F.col("key").alias("__dk"), F.lit(True).alias("__dn_hit"))
    logins = (dir_entries.where(F.col("attr") == "samaccountname")
              .select(F.lower("val").alias("__sk")).distinct().withColumn("__login_hit", F.lit(True)))
    return dns, logins


def plan_unit_groups(inp: Inputs, spec: UnitSpec, dns: DataFrame | None = None) -> DataFrame:
    """A group for every unit without a link (less excluded codes), and whether it can be created.

    ``dns`` may give the DNs of the directory without repeats, which are quicker to compare.
    """
    units = hr.unlinked(getattr(inp, spec.units), "id", getattr(inp, spec.links), spec.link_key)
    if spec.excluded:
        units = hr.drop_listed(units, "id", spec.excluded)
    label = F.trim("description") if spec.trim_label else F.col("description")
    san = F.concat(F.lit(spec.prefix), F.col("id"))
    planned = units.select("id", san.alias("san"), dnf.make_dn(san, spec.ou).alias("dn"),
                           label.alias("label"))
    dns, logins = _known_keys(inp.dir_entries, inp.dir_entries if dns is None else dns, spec.ou)
    x = (planned.withColumn("__dk", F.lower("dn")).withColumn("__sk", F.lower("san"))
         .join(dns, "__dk", "left").join(logins, "__sk", "left"))
    outcome = (F.when(F.col("__dn_hit"), F.lit("dn_exists"))
               .when(F.col("__login_hit"), F.lit("login_exists"))
               .otherwise(F.lit("accepted")))
    return x.select("id", "san", "dn", "label", outcome.alias("outcome"))


def new_group_entries(planned: DataFrame) -> DataFrame:
    """Directory rows of admitted new groups; a NULL label leaves out displayName and description."""
    def row(attr, pos, val):
        return F.struct(F.lit(attr).alias("attr"), F.lit(pos).cast("int").alias("pos"),
                        val.cast("string").alias("val"))

    rows = [row("objectclass", i, F.lit(c)) for i, c in enumerate(GROUP_CLASSES)] + [
        row("cn", 0, F.col("san")), row("name", 0, F.col("san")), row("samaccountname", 0, F.col("san")),
        row("displayname", 0, F.col("label")), row("description", 0, F.col("label"))]
    return (planned.where(F.col("outcome") == "accepted")
            .select("dn", F.explode(F.array(*rows)).alias("r"))
            .select("dn", "r.attr", "r.pos", "r.val")
            .where(F.col("val").isNotNull())
            .dropDuplicates(["dn", "attr", "pos"]))


def group_links_to_append(planned: dict[str, DataFrame]) -> DataFrame:
    """``(kind, san, unit_id)`` of every admitted new group."""
    parts = [df.where(F.col("outcome") == "accepted")
             .select(F.lit(kind).alias("kind"), "san", F.col("id").alias("unit_id"))
             for kind, df in planned.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_link_groups(inp: Inputs, cfg: SyncConfig, groups: DataFrame) -> DataFrame:
    """Links whose group is not in the group snapshot (matched by exact login)."""
    sans = groups.select("san").distinct()
    parts = []
    for spec in unit_specs(cfg):
        links = getattr(inp, spec.links).select(F.lit(spec.kind).alias("kind"), "san",
                                                F.col(spec.link_key).alias("unit_id"))
        parts.append(links.join(sans, "san", "left_anti").select("kind", "san", "unit_id"))
    return parts[0].unionByName(parts[1])


def _staff_logins(inp: Inputs, spec: UnitSpec, as_of) -> DataFrame:
    """Distinct ``(group_san, unit_id, person_id, login)`` of active staff of linked units."""
    links = unit_links(inp, spec).select("group_san", "unit_id")
    active = hr.active_employments(inp.employees, as_of).select(
        F.col(spec.employee_col).alias("unit_id"), "person_id")
    # Reduce to distinct unit and person before the person-keyed shuffle: job
    # history and repeats of a large department collapse map-side.
    staff = active.join(links, "unit_id").select("group_san", "unit_id", "person_id").distinct()
    logins = inp.person_san.select("person_id", F.col("san").alias("login")).distinct()
    return staff.join(logins, "person_id")


def staff_accounts(inp: Inputs, cfg: SyncConfig, users: DataFrame) -> DataFrame:
    """Each linked department's active staff with their directory accounts."""
    dept = unit_specs(cfg)[0]
    staff = _staff_logins(inp, dept, cfg.as_of)
    accounts = users.select(F.col("san").alias("login"), "distinguished_name")
    return (staff.join(accounts, "login")
            .select(F.col("unit_id").alias("department_id"), "person_id", "distinguished_name")
            .distinct())


def unit_membership(inp: Inputs, cfg: SyncConfig, spec: UnitSpec, groups: DataFrame,
                    users: DataFrame, keep=None) -> DataFrame:
    """Desired ``(dn, member)`` of every group under the unit's OU.

    A group with no staff (unlinked, hand-made, or linked to an empty unit) gets
    one row with a NULL member, which is what empties it. Entitlement and the
    excluded departments do not apply here.

    The staff edges are read twice (to fill staffed groups and to find empty
    ones), so they are materialised once through ``keep`` (default: a
    checkpoint). Empty groups come from an anti join against the distinct
    staffed group logins, not from an outer join whose non-preserved side would
    carry the largest group in one task. Each snapshot group is one DN, so the
    result has no repeated pairs.
    """
    managed = groups_under(groups, spec.ou).select("dn", "san")
    accounts = users.select(F.col("san").alias("login"), F.col("distinguished_name").alias("member"))
    members = (_staff_logins(inp, spec, cfg.as_of).select("group_san", "login").distinct()
               .join(accounts, "login").select("group_san", "member").distinct())
    members = keep(f"members_{spec.kind}", members) if keep else cut_lineage(members)
    staffed = (managed.join(members, managed["san"] == members["group_san"])
               .select("dn", "member"))
    with_staff = members.select(F.col("group_san").alias("san")).distinct()
    empty = (managed.join(with_staff, "san", "left_anti")
             .select("dn", F.lit(None).cast("string").alias("member")))
    return staffed.unionByName(empty)


def membership_changes(dir_entries: DataFrame, desired: DataFrame) -> DataFrame:
    """Add and delete edits that replace each managed group's members with the desired set.

    Groups whose only desired row has a NULL member lose all their members;
    groups absent from ``desired`` are untouched. Members compare exactly.
    """
    # There are about as many groups as departments and posts, so their names fit into every task.
    groups = F.broadcast(desired.select("dn").distinct())
    current = (entry_values(dir_entries).where(F.col("attr") == "member")
               .select("dn", F.col("val").alias("member"), F.lit(False).alias("wanted")))
    want = desired.where(F.col("member").isNotNull()).select("dn", "member", F.lit(True).alias("wanted"))
    # A pair on one side only is an edit.
    pairs = current.unionByName(want).repartition("dn", "member").groupBy("dn", "member").agg(
        F.max("wanted").alias("wanted"), F.min("wanted").alias("new"))
    return pairs.where(F.col("wanted") == F.col("new")).join(groups, "dn", "left_semi").select(
        "dn", F.lit("member").alias("attr"), F.when(F.col("new"), F.lit("add")).otherwise(F.lit("delete")).alias("op"),
        F.col("member").alias("val"))


def member_lists(desired: DataFrame) -> DataFrame:
    """Each managed group's desired members as one sorted list ([] for no staff)."""
    return (desired.groupBy("dn").agg(F.array_sort(F.collect_set("member")).alias("members"))
            .select("dn", "members", F.size("members").cast("bigint").alias("n_members")))


def order_memberships(desired: DataFrame) -> DataFrame:
    """Export order of desired memberships: by group DN, then member DN (NULL last)."""
    return global_positions(desired.select("dn", "member"),
                            [F.col("dn").asc(), F.col("member").asc_nulls_last()], "position")


def member_count_report(dir_entries: DataFrame, desired: DataFrame, changes: DataFrame) -> DataFrame:
    """Per managed group: current and desired member counts, adds and deletes."""
    groups = desired.select("dn").distinct()
    current = (member_rows(dir_entries).join(groups, "dn", "left_semi")
               .groupBy("dn").agg(F.count(F.lit(1)).alias("current")))
    want = desired.groupBy("dn").agg(F.count("member").alias("desired"))
    edits = changes.groupBy("dn").agg(
        F.count(F.when(F.col("op") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"))
    out = want.join(current, "dn", "left").join(edits, "dn", "left")
    return out.select("dn", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("current", "desired", "adds", "deletes")])


def group_label_clashes(inp: Inputs, cfg: SyncConfig) -> DataFrame:
    """Departments or posts whose labels coincide once case and spaces are ignored.

    Their groups would carry display names that relabelling treats as equal,
    so users cannot tell the groups apart. One row per kind and label key with
    the number of units sharing it.
    """
    parts = []
    for spec in unit_specs(cfg):
        units = getattr(inp, spec.units).where(F.col("description").isNotNull())
        keyed = units.select(F.lit(spec.kind).alias("kind"), "id",
                             _squeezed("description").alias("label_key")).distinct()
        parts.append(keyed.groupBy("kind", "label_key").agg(F.count(F.lit(1)).alias("units"))
                     .where(F.col("units") >= 2))
    return parts[0].unionByName(parts[1])
