"""Group memberships over time: who will join or leave, and what a newer HR export changes.

Both plans follow employments to groups and accounts only once, with what they need to know about time carried along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.config import SyncConfig
from rostersync.operators import hr
from rostersync.plans import groups as gp
from rostersync.session import cut_lineage
from rostersync.sources.tables import Inputs


def member_pairs(inp: Inputs, spec: gp.UnitSpec, groups: DataFrame, users: DataFrame, staff: DataFrame) -> DataFrame:
    """``staff`` (``unit_id``, ``person_id`` and more) as group ``dn`` and ``member``, with its other columns."""
    more = [c for c in staff.columns if c not in ("unit_id", "person_id")]
    managed = gp.groups_under(groups, spec.ou).select("dn", F.col("san").alias("group_san"))
    logins = inp.person_san.select("person_id", F.col("san").alias("login")).distinct()
    accounts = users.select(F.col("san").alias("login"), F.col("distinguished_name").alias("member"))
    units = gp.unit_links(inp, spec).select("group_san", "unit_id").distinct().join(managed, "group_san")
    return staff.join(units, "unit_id").join(logins, "person_id").join(accounts, "login").select("dn", "member", *more)


def staff_steps(employees: DataFrame, unit_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """By how much the number of a person's employments in a unit changes on each day from ``start`` to ``end``.

    Employments that run on ``start`` count as a change on that day. One that ends changes the day after.
    """
    first, last = F.lit(start), F.lit(end)
    always = F.col("leave_date").isNull()
    runs = (F.col("recept_date") <= last) & (F.col("leave_date") >= first) & (F.col("recept_date") <= F.col("leave_date"))
    begins = F.when(always | (F.col("recept_date") < first), first).otherwise(F.col("recept_date"))
    steps = F.array(F.struct(begins.alias("day"), F.lit(1).alias("step")),
                    F.struct(F.date_add("leave_date", 1).alias("day"), F.lit(-1).alias("step")))
    return (employees.where(always | runs).select(F.col(unit_col).alias("unit_id"), "person_id", F.explode(steps).alias("s"))
            .where(F.col("s.day") <= last).groupBy("unit_id", "person_id", F.col("s.day").alias("day"))
            .agg(F.sum("s.step").alias("step")).where(F.col("step") != 0))


def membership_forecast(inp: Inputs, cfg: SyncConfig, groups: DataFrame, users: DataFrame, days: int = 90) -> DataFrame:
    """``(dn, member, day, op)``: who enters (``add``) or leaves (``delete``) which group in the ``days`` after ``as_of``.

    Each employment is a step up on its first day and a step down after its last. A member belongs to the group while
    the sum of all steps so far is above zero, so overlapping and adjoining employments, and several persons behind
    one account, need no merging. A pair has at most one row for each day, however many employments it stands for.
    """
    end = cfg.as_of + dt.timedelta(days=days)
    pairs = [member_pairs(inp, spec, groups, users, staff_steps(inp.employees, spec.employee_col, cfg.as_of, end))
             for spec in gp.unit_specs(cfg)]
    steps = pairs[0].unionByName(pairs[1]).groupBy("dn", "member", "day").agg(F.sum("step").alias("step"))
    so_far = F.sum("step").over(Window.partitionBy("dn", "member").orderBy("day"))
    known = steps.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("step"))
    op = F.when((F.col("before") == 0) & (F.col("after") > 0), F.lit("add")).when(
        (F.col("before") > 0) & (F.col("after") == 0), F.lit("delete"))
    return known.select("dn", "member", "day", op.alias("op")).where(F.col("op").isNotNull() & (F.col("day") > F.lit(cfg.as_of)))


def changed_memberships(inp: Inputs, cfg: SyncConfig, groups: DataFrame, users: DataFrame,
                        earlier: DataFrame, earlier_as_of: dt.date) -> DataFrame:
    """``(dn, member, op)``: how desired memberships differ from those of an ``earlier`` employment export.

    Both exports are first reduced to who works where. Only groups of units in which somebody came or went are
    followed to their members, with all their staff, since another person may stand behind the same account.
    """
    out = []
    for spec in gp.unit_specs(cfg):
        def staff(employees: DataFrame, as_of: dt.date, now: bool) -> DataFrame:
            return hr.active_employments(employees, as_of).select(
                F.col(spec.employee_col).alias("unit_id"), "person_id", F.lit(not now).alias("was"), F.lit(now).alias("is"))

        both = cut_lineage(staff(earlier, earlier_as_of, False).unionByName(staff(inp.employees, cfg.as_of, True))
                           .groupBy("unit_id", "person_id").agg(F.max("was").alias("was"), F.max("is").alias("is")))
        links = gp.unit_links(inp, spec).select("group_san", "unit_id").distinct()
        touched = links.join(both.where(F.col("was") != F.col("is")).select("unit_id").distinct(), "unit_id", "left_semi")
        units = links.join(touched.select("group_san"), "group_san", "left_semi").select("unit_id")
        out.append(member_pairs(inp, spec, groups, users, both.join(units, "unit_id", "left_semi")))
    pairs = out[0].unionByName(out[1]).groupBy("dn", "member").agg(F.max("was").alias("was"), F.max("is").alias("is"))
    return pairs.where(F.col("was") != F.col("is")).select(
        "dn", "member", F.when(F.col("is"), F.lit("add")).otherwise(F.lit("delete")).alias("op"))
