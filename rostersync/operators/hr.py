"""Operators over the HR export: active and entitled employments, eligibility,
unlinked units, validation and headcounts.

Employments are the largest input. Joins against departments, posts and the
allow-list keep employments on the streaming side, so a department that holds a
large share of all rows never lands in one task; person-level results are
reduced to distinct keys before they are shuffled further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import names


def is_active(as_of: dt.date) -> Column:
    """Open-ended employments count even before their hire date; both ends are inclusive."""
    d = F.lit(as_of)
    return F.col("leave_date").isNull() | (
        (F.col("recept_date") <= d) & (d <= F.col("leave_date")))


def active_employments(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Employment rows active on ``as_of``; repeats stay repeated.

    The test is a plain disjunction of comparisons, so Parquet can skip row
    groups whose dates cannot match.
    """
    return employees.where(is_active(as_of))


def future_hires(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Open-ended rows hired after ``as_of``, active only because they never end."""
    return employees.where(F.col("leave_date").isNull() & (F.col("recept_date") > F.lit(as_of)))


def keep_listed(df: DataFrame, col: str, listed: DataFrame, listed_col: str = "id") -> DataFrame:
    """Rows whose ``col`` appears in ``listed`` (a code listed twice does not double rows)."""
    keys = listed.select(F.col(listed_col).alias(col)).where(F.col(col).isNotNull())
    return df.join(keys, col, "left_semi").select(*df.columns)


def drop_listed(df: DataFrame, col: str, ids) -> DataFrame:
    """Rows whose ``col`` is not one of the given codes (NULL codes are kept)."""
    return df.where(~F.coalesce(F.col(col).isin(list(ids)), F.lit(False)))


def unlinked(df: DataFrame, key: str, links: DataFrame, link_key: str) -> DataFrame:
    """Rows whose ``key`` has no link yet. NULL keys are never linked and are dropped."""
    linked = links.select(F.col(link_key).alias(key)).where(F.col(key).isNotNull())
    return df.where(F.col(key).isNotNull()).join(linked, key, "left_anti").select(*df.columns)


def entitled_employments(employees: DataFrame, allowed_posts: DataFrame, as_of: dt.date) -> DataFrame:
    """Active employments in a job title entitled to an account."""
    return keep_listed(active_employments(employees, as_of), "current_post_id", allowed_posts)


def eligible_persons(persons: DataFrame, employees: DataFrame, allowed_posts: DataFrame,
                     person_san: DataFrame, as_of: dt.date) -> DataFrame:
    """Persons with no linked account and at least one active, entitled employment."""
    holders = (entitled_employments(employees, allowed_posts, as_of)
               .select(F.col("person_id").alias("id")).distinct())
    ids = persons.select("id").distinct()
    unlinked_ids = unlinked(ids, "id", person_san, "person_id")
    return unlinked_ids.join(holders, "id", "left_semi")


def eligible_names(persons: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct ``(id, description)`` of eligible persons."""
    return persons.select("id", "description").distinct().join(eligible, "id", "left_semi")


def unlinked_units(departments: DataFrame, posts: DataFrame, department_san: DataFrame,
                   post_san: DataFrame) -> DataFrame:
    """Departments and posts with no group link yet."""
    d = unlinked(departments, "id", department_san, "department_id").select(
        F.lit("dept").alias("kind"), "id", "description")
    p = unlinked(posts, "id", post_san, "post_id").select(
        F.lit("post").alias("kind"), "id", "description")
    return d.unionByName(p)


def quarantine_employments(employees: DataFrame, persons: DataFrame, departments: DataFrame,
                           posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split employments into (rows that pass every check, rows set apart with a reason).

    The first failing check names the reason: unknown person, missing hire date,
    leave before hire, unknown department, unknown post.
    """
    def known(df, col, ref, name):
        keys = ref.select(F.col("id").alias(col)).distinct().withColumn(name, F.lit(True))
        return df.join(keys, col, "left")

    flagged = known(employees, "person_id", persons, "_p")
    flagged = known(flagged, "current_department_id", departments, "_d")
    flagged = known(flagged, "current_post_id", posts, "_j")
    reason = (F.when(F.col("_p").isNull(), F.lit("unknown_person"))
              .when(F.col("recept_date").isNull(), F.lit("no_hire_date"))
              .when(F.col("leave_date") < F.col("recept_date"), F.lit("ends_before_start"))
              .when(F.col("_d").isNull(), F.lit("unknown_department"))
              .when(F.col("_j").isNull(), F.lit("unknown_post")))
    cols = list(employees.columns)
    checked = flagged.select(*cols, reason.alias("reason"))
    rejected = checked.where(F.col("reason").isNotNull())
    passed = checked.where(F.col("reason").isNull()).select(*cols)
    return passed, rejected


def headcount_by_department(departments: DataFrame, employees: DataFrame, as_of: dt.date,
                            approximate: bool = False) -> DataFrame:
    """Distinct persons actively employed in each department (0 when none).

    The approximate form uses a HyperLogLog sketch of 2**14 registers, which counts
    small departments exactly: partial sketches merge map-side, so no department is ever collected.
    """
    active = active_employments(employees, as_of).select(
        F.col("current_department_id").alias("department_id"), "person_id")
    if approximate:
        counts = active.groupBy("department_id").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("person_id", 14)).alias("n"))
    else:
        counts = (active.distinct().groupBy("department_id")
                  .agg(F.count("person_id").alias("n")))
    out = departments.select(F.col("id").alias("department_id"), "description").join(
        counts, "department_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    if approximate:
        return out.select("department_id", n.cast("double").alias("estimate"))
    return out.select("department_id", "description", n.cast("bigint").alias("active_persons"))


def person_conflicts(persons: DataFrame) -> DataFrame:
    """Person codes listed with two or more different names (NULL counts as a name)."""
    return (persons.select("id", "description").distinct()
            .groupBy("id").agg(F.count(F.lit(1)).alias("descriptions"))
            .where(F.col("descriptions") >= 2))


def namesake_groups(persons: DataFrame) -> DataFrame:
    """Names held by two or more persons, compared trimmed and lower-cased."""
    named = (persons.select("id", "description").distinct()
             .where(names.display_name("description") != "")
             .select("id", F.lower(names.display_name("description")).alias("name_key")))
    return (named.select("name_key", "id").distinct().groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("persons"))
            .where(F.col("persons") >= 2))
