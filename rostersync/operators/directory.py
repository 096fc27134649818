"""Operators over the long-form directory export ``dir_entries(dn, attr, pos, val)``.

One row per attribute value keeps a large group's member list spread over many
rows. Per-entry views are built with one aggregation keyed on ``dn`` over the
naming attributes only; ``member`` rows never enter it, so the largest group
cannot skew that shuffle. Subtree tests against many bases become equality joins
on exploded DN suffixes instead of nested-loop ``endswith`` joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.config import SyncConfig
from rostersync.functions import dn as dnf
from rostersync.functions.flags import has_flag, parse_flags

# Attributes the per-entry table carries, by the name of the output column.
ENTRY_ATTRS = ("name", "samaccountname", "mail", "cn", "displayname", "givenname", "sn",
               "userprincipalname", "description", "useraccountcontrol")
# Those that a run decides by.
RUN_ATTRS = ("name", "samaccountname", "displayname")


def entry_values(dir_entries: DataFrame) -> DataFrame:
    """Rows that belong to an entry (referrals without a DN are dropped)."""
    return dir_entries.where(F.col("dn").isNotNull())


# A group's members are dealt out in so many parts.
MEMBER_PARTS = 512


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` of a long-form directory, dealt by ``dn`` and the new column ``part``.

    Equal values of an entry meet in one task, and so do all of its rows but members, which are spread. What is grouped
    by ``dn``, ``part`` and more afterwards moves no more rows, and no task has to hold what one input file has.
    """
    part = F.when(F.col("attr") == "member", F.pmod(F.hash("val"), F.lit(MEMBER_PARTS))).otherwise(F.lit(-1))
    return rows.withColumn("part", part).repartition("dn", "part")


def first_value(attr: str) -> Column:
    """Aggregate: the value with the smallest ``pos`` of one attribute (ties: smallest value)."""
    return F.min(F.when(F.col("attr") == attr, F.struct("pos", "val"))).getField("val")


def entry_table(dir_entries: DataFrame, attrs=ENTRY_ATTRS) -> DataFrame:
    """One row per DN: sorted object classes and the first value of each attribute.

    A missing attribute is NULL here; snapshots turn it into ''. Exact repeats do
    not matter: a set and a minimum are the same with or without them.
    """
    wanted = ["objectclass", *attrs]
    rows = entry_values(dir_entries).where(F.col("attr").isin(wanted))
    return rows.groupBy("dn").agg(
        F.array_sort(F.collect_set(F.when(F.col("attr") == "objectclass", F.col("val")))).alias("classes"),
        *[first_value(a).alias(a) for a in attrs],
    )


def has_class(name: str) -> Column:
    return F.array_contains(F.col("classes"), name)


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _snapshot(entries: DataFrame, **attrs: str) -> DataFrame:
    """The DN and the named attributes, '' for missing values; without attributes that ``entries`` doesn't carry."""
    return entries.select(*[_blank(a).alias(c) if a != "dn" else F.col(a).alias(c)
                            for c, a in attrs.items() if a in entries.columns])


def child_entries(entries: DataFrame, base: str, object_class: str | None = None) -> DataFrame:
    """Entries one level below ``base`` (their parent DN equals it, ignoring case).

    Parents are found by separator, so an escaped comma inside the leaf
    component does not make an entry look deeper than it is.
    """
    out = entries.where((F.lower(dnf.parent_dn("dn")) == base.lower()) & (dnf.rdn("dn") != ""))
    return out.where(has_class(object_class)) if object_class else out


def top_level_ous(entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Organizational units one component below the domain root, DN as spelled."""
    return child_entries(entries, cfg.domain_dn, "organizationalUnit").select("dn")


def subtree_entries(entries: DataFrame, bases: DataFrame, object_class: str | None = None) -> DataFrame:
    """Entries at or below any DN in ``bases`` (column ``dn``), ignoring case; one row per entry.

    Each entry's DN is exploded into itself and its comma suffixes, so the test
    against many bases is an equality join rather than a nested loop.
    """
    if object_class:
        entries = entries.where(has_class(object_class))
    keys = bases.select(F.lower("dn").alias("base_key")).distinct()
    matched = (entries.select("dn", F.explode(dnf.under_key("dn")).alias("base_key"))
               .join(keys, "base_key", "left_semi")
               .select("dn").distinct())
    return entries.join(matched, "dn", "left_semi")


def lookup_entries(dir_entries: DataFrame, targets: DataFrame, attrs: tuple[str, ...]) -> DataFrame:
    """Distinct ``(dn, attr, val)`` of the targeted ``(dn, attr)`` pairs, DNs matched exactly.

    ``attrs`` lists the attributes the targets name, so only their rows are read.
    """
    return (entry_values(dir_entries).where(F.col("attr").isin(list(attrs)))
            .join(targets.select("dn", "attr").distinct(), ["dn", "attr"], "left_semi")
            .select("dn", "attr", "val").distinct())


def snapshot_users(entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Users under a top-level OU as the nine-column user snapshot; '' for missing values.

    It has fewer columns if ``entries`` carries fewer attributes.
    """
    users = entries.where(has_class("user"))
    return _snapshot(subtree_entries(users, top_level_ous(entries, cfg)), uname="name", san="samaccountname", mail="mail", cn="cn",
                     display_name="displayname", given_name="givenname", sn="sn", upn="userprincipalname", distinguished_name="dn")


def users_outside_ous(entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Users that no top-level OU contains, so the user snapshot cannot see them."""
    users = entries.where(has_class("user"))
    under = subtree_entries(users, top_level_ous(entries, cfg)).select("dn")
    return users.join(under, "dn", "left_anti").select("dn", _blank("samaccountname").alias("san"))


def snapshot_groups(entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Groups at or below the synchronised group OU as the four-column group snapshot.

    It has fewer columns if ``entries`` carries fewer attributes.
    """
    groups = entries.where(has_class("group") & dnf.at_or_below("dn", cfg.group_ou))
    return _snapshot(groups, gname="displayname", san="samaccountname", dn="dn", cn="cn")


def subtree_users(entries: DataFrame, base: str) -> DataFrame:
    """Users at or below ``base``, with a flag for workstation accounts."""
    return (entries.where(has_class("user") & dnf.at_or_below("dn", base))
            .select("dn", has_class("computer").alias("is_computer")))


def managed_group_filter(cfg: SyncConfig) -> Column:
    d = F.lower(F.col("dn"))
    return d.endswith("," + cfg.department_ou.lower()) | d.endswith("," + cfg.post_ou.lower())


def member_rows(dir_entries: DataFrame) -> DataFrame:
    """Distinct ``(dn, member)`` pairs of every entry."""
    return (entry_values(dir_entries).where(F.col("attr") == "member")
            .select("dn", F.col("val").alias("member")).repartition("dn", "member").distinct())


def current_group_members(dir_entries: DataFrame, entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Member values of the groups under the department and post OUs."""
    groups = entries.where(has_class("group") & managed_group_filter(cfg)).select("dn")
    return member_rows(dir_entries).join(groups, "dn", "left_semi")


def dangling_members(dir_entries: DataFrame) -> DataFrame:
    """Member values that name no entry of the export, ignoring case."""
    known = entry_values(dir_entries).select(F.lower("dn").alias("key")).distinct()
    members = member_rows(dir_entries).withColumn("key", F.lower("member"))
    return members.join(known, "key", "left_anti").select("dn", "member")


def distinct_dns(dir_entries: DataFrame) -> DataFrame:
    return entry_values(dir_entries).select("dn").distinct()


def dns_below(dir_entries: DataFrame, base: str) -> DataFrame:
    """Distinct DNs that end with ``base``, lower-cased, as ``key``: all that a new entry there can clash with."""
    key = F.lower("dn")
    return entry_values(dir_entries).where(key.endswith(F.lower(F.lit("," + base)))).select(key.alias("key")).distinct()


def dn_parents(dir_entries: DataFrame) -> DataFrame:
    """Leaf component, parent DN and depth of every DN as spelled."""
    return distinct_dns(dir_entries).select(
        "dn", dnf.rdn("dn").alias("rdn"), dnf.parent_dn("dn").alias("parent"),
        dnf.depth("dn").alias("depth"))


def entry_ancestors(dir_entries: DataFrame) -> DataFrame:
    """One row per DN and proper ancestor, parent at level 1."""
    return (distinct_dns(dir_entries)
            .select("dn", F.posexplode(dnf.ancestors("dn")).alias("i", "ancestor"))
            .select("dn", "ancestor", F.lower("ancestor").alias("ancestor_key"),
                    (F.col("i") + 1).cast("int").alias("level")))


def duplicate_logins(entries: DataFrame) -> DataFrame:
    """Logins that several entries hold when case is ignored."""
    logins = entries.where(F.col("samaccountname").isNotNull()).select(F.lower("samaccountname").alias("key"), "dn")
    repeated = logins.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("key")
    return (logins.join(repeated, "key", "left_semi").groupBy("key")
            .agg(F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_list("dn")).alias("dns")))


def existing_login_ordinals(dir_entries: DataFrame) -> DataFrame:
    """Per login stem: distinct logins holding it and the highest number appended."""
    from rostersync.functions.names import strip_trailing_digits, trailing_ordinal

    logins = (entry_values(dir_entries).where(F.col("attr") == "samaccountname")
              .select(F.col("val").alias("login")).distinct())
    return (logins.groupBy(F.lower(strip_trailing_digits("login")).alias("key"))
            .agg(F.count(F.lit(1)).alias("taken"),
                 F.max(trailing_ordinal("login")).alias("max_ordinal")))


def account_flag_report(entries: DataFrame) -> DataFrame:
    """Disabled, normal-account and password-never-expires bits of every user."""
    users = entries.where(has_class("user")).select("dn", parse_flags("useraccountcontrol").alias("flags"))
    return users.select(
        "dn", "flags",
        has_flag("flags", "account_disable").alias("disabled"),
        has_flag("flags", "normal_account").alias("normal_account"),
        has_flag("flags", "dont_expire_password").alias("password_never_expires"))


def group_attribute_gaps(entries: DataFrame) -> DataFrame:
    """Groups lacking any naming attribute the snapshot and relabelling read."""
    names = ("cn", "samaccountname", "displayname", "description")
    missing = F.filter(F.array(*[F.when(F.col(a).isNull(), F.lit(a)) for a in names]),
                       lambda x: x.isNotNull())
    return (entries.where(has_class("group")).select("dn", missing.alias("missing"))
            .where(F.size("missing") > 0))


def principal_mismatches(users: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Snapshot users whose principal name is not ``<login>@<suffix>``."""
    expected = dnf.principal_name("san", cfg.principal_suffix)
    return (users.where((F.col("san") != "") & (F.col("upn") != expected))
            .select("distinguished_name", "san", "upn", expected.alias("expected_upn")))


def flatten_entries(dir_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Every DN with its classes, first naming values ('' when missing) and value count."""
    counts = (entry_values(dir_entries).select("dn", "attr", "pos", "val").distinct()
              .groupBy("dn").agg(F.count(F.lit(1)).alias("n_values")))
    out = counts.join(entries, "dn", "left")
    return out.select(
        "dn",
        F.coalesce(F.col("classes"), F.array().cast("array<string>")).alias("classes"),
        *[_blank(a).alias(a) for a in ("cn", "name", "samaccountname", "displayname", "description")],
        "n_values")


def members_outside_snapshot(dir_entries: DataFrame, members: DataFrame, entries: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Those ``(dn, member)`` whose member is an entry that no top-level OU contains.

    The user snapshot doesn't cover them, so a run that removes such a member can't add it again.
    """
    known = distinct_dns(dir_entries).select(F.lower("dn").alias("key")).distinct()
    real = members.withColumn("key", F.lower("member")).join(known, "key", "left_semi")
    tops = top_level_ous(entries, cfg).select(F.lower("dn").alias("base")).distinct()
    inside = (real.select("member").distinct().select("member", F.explode(dnf.under_key("member")).alias("base"))
              .join(tops, "base", "left_semi").select("member").distinct())
    return real.join(inside, "member", "left_anti").select("dn", "member")
