"""Plans that create directory accounts for eligible employees.

The whole batch is decided at once: names and logins are planned from the
opening snapshot, each row is admitted or rejected with the first reason that
applies, and links, directory rows and audit lines all derive from the one
admitted set. Batch-wide "first wins" rules use a per-key minimum instead of a
window, so a popular surname does not pile onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.config import USER_CLASSES, SyncConfig
from rostersync.functions import dn as dnf
from rostersync.functions import names
from rostersync.functions.flags import combine_flags
from rostersync.operators import hr
from rostersync.operators.directory import dns_below, has_class
from rostersync.operators.ranking import global_positions, positions_within
from rostersync.session import cut_lineage
from rostersync.sources.tables import Inputs


def eligible_named(inp: Inputs, cfg: SyncConfig) -> DataFrame:
    """Distinct ``(id, description)`` of every eligible person."""
    eligible = hr.eligible_persons(inp.persons, inp.employees, inp.allowed_posts, inp.person_san,
                                   cfg.as_of)
    return hr.eligible_names(inp.persons, eligible)


def collision_counts(named: DataFrame, users: DataFrame) -> DataFrame:
    """Snapshot accounts whose name matches the name key, and whose login matches the stem.

    Existing names and logins are compared whole and lower-cased, so a numbered
    login (``IvanovIP2``) does not count against its stem.
    """
    by_name = users.groupBy(F.lower("uname").alias("__nk")).agg(F.count(F.lit(1)).alias("__nc"))
    by_login = users.groupBy(F.lower("san").alias("__lk")).agg(F.count(F.lit(1)).alias("__lc"))
    keyed = named.select("id", "description",
                         names.name_key("description").alias("__nk"),
                         F.lower(names.login_stem("description")).alias("__lk"))
    out = keyed.join(by_name, "__nk", "left").join(by_login, "__lk", "left")
    return out.select("id", "description",
                      F.coalesce("__nc", F.lit(0)).cast("bigint").alias("name_count"),
                      F.coalesce("__lc", F.lit(0)).cast("bigint").alias("login_count"))


def name_columns(description: str = "description") -> list[Column]:
    return [names.display_name(description).alias("display_name"),
            names.surname(description).alias("sn"),
            names.given_name(description).alias("given_name")]


def plan_new_users(named: DataFrame, users: DataFrame) -> DataFrame:
    """Name attributes, ``cn`` and login of each eligible person (collision-suffix rule).

    Namesakes in one batch are not told apart here; admission lets the lowest
    id win and the others wait for a later run.
    """
    counts = collision_counts(named, users)
    return counts.select(
        "id", *name_columns(),
        F.concat(names.display_name("description"), names.collision_suffix("name_count")).alias("cn"),
        F.concat(names.login_stem("description"), names.collision_suffix("login_count")).alias("san"))


# Holds any number a login may end in, and the next ones. Longer numbers can't clash with those given here.
ORDINAL = "decimal(37,0)"


def numbered(people: DataFrame, base: str, taken: DataFrame, out: str, order: str = "id") -> DataFrame:
    """Number ``base``, without its trailing digits, after the highest ordinal already taken.

    Digits at the end would be read as a number given earlier, so ``Lee2`` counts as a ``Lee``. A
    name of digits alone gets an underscore to number after.
    """
    bare = names.strip_trailing_digits(base)
    people = people.withColumn("__b", F.when(bare == "", F.concat(F.col(base), F.lit("_"))).otherwise(bare))
    ranked = positions_within(people.withColumn("__k", F.lower("__b")), ["__k"], [F.col(order).asc()], "__r")
    maxes = taken.groupBy("__k").agg(F.max("__ord").alias("__max"))
    joined = ranked.join(maxes, "__k", "left")
    ordinal = F.coalesce(F.col("__max"), F.lit(0)) + F.col("__r")
    return joined.withColumn(out, names.numbered("__b", ordinal)).drop("__k", "__r", "__max", "__b")


def taken_ordinals(values: DataFrame) -> DataFrame:
    """Existing values as (lower-cased value without trailing digits, ordinal)."""
    return values.select(F.lower(names.strip_trailing_digits("v")).alias("__k"),
                         names.trailing_ordinal("v", ORDINAL).alias("__ord"))


def plan_new_users_unique(named: DataFrame, dir_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Logins and common names that never clash: stem, stem2, stem3, ...

    Numbering continues after the highest number the directory already uses for
    the stem (any entry's login) or the name (any user's ``cn`` value).
    """
    first = (named.where(names.display_name("description") != "")
             .groupBy("id").agg(F.min("description").alias("description")))
    people = first.select("id", *name_columns(), names.login_stem("description").alias("stem"))
    logins = taken_ordinals(dir_entries.where(F.col("attr") == "samaccountname").select(F.col("val").alias("v")))
    user_dns = entries.where(has_class("user")).select("dn")
    cns = taken_ordinals(dir_entries.where(F.col("attr") == "cn").join(user_dns, "dn", "left_semi")
                 .select(F.col("val").alias("v")))
    with_san = numbered(people, "stem", logins, "san")
    with_cn = numbered(with_san, "display_name", cns, "cn")
    return with_cn.select("id", "display_name", "sn", "given_name", "cn", "san")


def admit_new_users(plan: DataFrame, dir_entries: DataFrame, cfg: SyncConfig,
                    keep=None, dns: DataFrame | None = None) -> DataFrame:
    """Decide per planned user: accepted, or the first of null_name, dn_exists,
    login_exists, duplicate_in_batch.

    A duplicate is a row that passed the first three checks while another
    passing row with a smaller id, or the same id and a smaller name, has the
    same login or DN, ignoring case. Repeated planned rows count once. The
    result keeps the planned columns for the steps that create the account.
    The checked candidates are read three times (rows and two minimums), so
    they are materialised once through ``keep`` (default: a checkpoint).
    ``dns`` may give the DNs of ``dir_entries`` without repeats, which are quicker to compare.
    """
    known_dn = dns_below(dir_entries if dns is None else dns, cfg.user_ou).select(F.col("key").alias("__dk"), F.lit(True).alias("__dn_hit"))
    known_login = (dir_entries.where(F.col("attr") == "samaccountname")
                   .select(F.lower("val").alias("__sk")).distinct().withColumn("__login_hit", F.lit(True)))
    x = (plan.distinct().withColumn("dn", dnf.make_dn("cn", cfg.user_ou))
         .withColumn("__dk", F.lower("dn")).withColumn("__sk", F.lower("san"))
         .join(known_dn, "__dk", "left").join(known_login, "__sk", "left"))
    first_checks = (F.when(F.col("display_name").isNull() | (F.col("display_name") == ""), F.lit("null_name"))
                    .when(F.col("__dn_hit"), F.lit("dn_exists"))
                    .when(F.col("__login_hit"), F.lit("login_exists")))
    x = x.withColumn("__pre", first_checks)
    x = keep("candidates", x) if keep else cut_lineage(x)
    passing = x.where(F.col("__pre").isNull())
    row = F.struct("id", "display_name")
    min_by_login = passing.groupBy("__sk").agg(F.min(row).alias("__first_sk"))
    min_by_dn = passing.groupBy("__dk").agg(F.min(row).alias("__first_dk"))
    x = x.join(min_by_login, "__sk", "left").join(min_by_dn, "__dk", "left")
    dup = (row > F.col("__first_sk")) | (row > F.col("__first_dk"))
    outcome = F.coalesce(F.col("__pre"), F.when(dup, F.lit("duplicate_in_batch")), F.lit("accepted"))
    return x.select(*plan.columns, "dn", outcome.alias("outcome"))


def one_account_per_person(admitted: DataFrame) -> DataFrame:
    """Admissions in which a person code listed with several names gets one account.

    The name with the smallest DN stays accepted; the others become ``duplicate_person``.
    """
    first = accepted(admitted).groupBy("id").agg(F.min("dn").alias("__first"))
    again = (F.col("outcome") == "accepted") & (F.col("dn") != F.col("__first"))
    return admitted.join(first, "id", "left").select(
        *[F.when(again, F.lit("duplicate_person")).otherwise(F.col(c)).alias(c) if c == "outcome" else F.col(c)
          for c in admitted.columns])


def accepted(admitted: DataFrame) -> DataFrame:
    return admitted.where(F.col("outcome") == "accepted")


def user_entries(admitted: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Directory rows of every admitted account, created disabled."""
    def row(attr, pos, val):
        return F.struct(F.lit(attr).alias("attr"), F.lit(pos).cast("int").alias("pos"),
                        val.cast("string").alias("val"))

    rows = [row("objectclass", i, F.lit(c)) for i, c in enumerate(USER_CLASSES)] + [
        row("cn", 0, F.col("cn")),
        row("name", 0, F.col("cn")),
        row("samaccountname", 0, F.col("san")),
        row("displayname", 0, F.col("display_name")),
        row("sn", 0, F.col("sn")),
        row("givenname", 0, F.col("given_name")),
        row("userprincipalname", 0, dnf.principal_name("san", cfg.principal_suffix)),
        row("useraccountcontrol", 0, combine_flags(cfg.new_user_flags)),
    ]
    return (accepted(admitted).select("dn", F.explode(F.array(*rows)).alias("r"))
            .select("dn", "r.attr", "r.pos", "r.val"))


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def audit_lines(admitted: DataFrame, cfg: SyncConfig) -> DataFrame:
    """One audit line per admitted user, fields in a fixed order, quoted and ';'-joined."""
    fields = [F.col("dn"), F.col("display_name"), F.col("sn"), F.col("given_name"), F.col("cn"),
              F.col("san"), F.lit(",".join(USER_CLASSES)),
              dnf.principal_name("san", cfg.principal_suffix),
              combine_flags(cfg.new_user_flags)]
    return accepted(admitted).select(
        "dn", F.lit(cfg.audit_month).alias("month"),
        F.concat_ws(";", *[_quoted(f) for f in fields]).alias("line"))


def person_links_to_append(admitted: DataFrame, person_san: DataFrame) -> DataFrame:
    """Links of admitted users; persons already linked are never linked again."""
    links = accepted(admitted).select("san", F.col("id").alias("person_id"))
    return hr.unlinked(links, "person_id", person_san, "person_id")


def order_accounts(plan: DataFrame) -> DataFrame:
    """Creation order of planned users: by login (NULL last), then person id."""
    return global_positions(plan.select("id", "san"),
                            [F.col("san").asc_nulls_last(), F.col("id").asc()], "position")


def plan_users(inp: Inputs, cfg: SyncConfig, users: DataFrame, entries: DataFrame) -> DataFrame:
    """The planned new users under the configured naming policy."""
    named = eligible_named(inp, cfg)
    if cfg.naming == "unique":
        return plan_new_users_unique(named, inp.dir_entries, entries)
    if cfg.naming != "compat":
        raise ValueError(f"unknown naming policy {cfg.naming!r}")
    return plan_new_users(named, users)


def pending_renames(person_san: DataFrame, persons: DataFrame, users: DataFrame) -> DataFrame:
    """Linked accounts whose display name differs from the person's current HR name.

    Runs create accounts but never rename them, so a changed surname stays on
    the account until someone acts on this list. Blank or missing HR names are
    left out; names compare exactly, case included. A person listed with
    several names is reported only if the account has none of them.
    """
    links = person_san.select("san", "person_id").distinct()
    hr_names = (persons.select(F.col("id").alias("person_id"),
                               names.display_name("description").alias("hr_display_name"))
                .where(F.col("hr_display_name") != "").distinct())
    accounts = users.select("san", "distinguished_name", "display_name")
    fits = hr_names.withColumnRenamed("hr_display_name", "display_name")
    return (links.join(accounts, "san").join(fits, ["person_id", "display_name"], "left_anti").join(hr_names, "person_id")
            .select("person_id", "san", "distinguished_name", "display_name", "hr_display_name"))


def second_logins(person_san: DataFrame, users: DataFrame) -> DataFrame:
    """Persons linked to two or more logins that are all live accounts in the user snapshot.

    Every live account of a person receives the person's group memberships, so
    a forgotten older account keeps its access; this lists them for review.
    """
    live = (person_san.select("person_id", "san").distinct()
            .join(users.select("san").distinct(), "san", "left_semi"))
    return (live.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("accounts"), F.min("san").alias("first_login"),
                 F.max("san").alias("last_login"))
            .where(F.col("accounts") >= 2))
