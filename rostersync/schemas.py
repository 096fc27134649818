"""Fixed schemas of the input tables and of the tables a run produces.

Codes are text with leading zeros and are never cast to numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PERSONS = T.StructType([T.StructField("id", S), T.StructField("description", S)])
EMPLOYEES = T.StructType([
    T.StructField("person_id", S),
    T.StructField("current_department_id", S),
    T.StructField("current_post_id", S),
    T.StructField("recept_date", T.DateType()),
    T.StructField("leave_date", T.DateType()),
])
DEPARTMENTS = T.StructType([T.StructField("id", S), T.StructField("description", S)])
POSTS = T.StructType([T.StructField("id", S), T.StructField("description", S)])
ALLOWED_POSTS = T.StructType([T.StructField("id", S)])
PERSON_SAN = T.StructType([T.StructField("san", S), T.StructField("person_id", S)])
DEPARTMENT_SAN = T.StructType([T.StructField("san", S), T.StructField("department_id", S)])
POST_SAN = T.StructType([T.StructField("san", S), T.StructField("post_id", S)])
DIR_ENTRIES = T.StructType([
    T.StructField("dn", S),
    T.StructField("attr", S),
    T.StructField("pos", T.IntegerType()),
    T.StructField("val", S),
])

HR_TABLES = {
    "persons": PERSONS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "posts": POSTS,
    "allowed_posts": ALLOWED_POSTS,
    "person_san": PERSON_SAN,
    "department_san": DEPARTMENT_SAN,
    "post_san": POST_SAN,
}
TABLES = {**HR_TABLES, "dir_entries": DIR_ENTRIES}

AD_USERS = T.StructType([
    T.StructField(name, S)
    for name in ("uname", "san", "mail", "cn", "display_name", "given_name", "sn", "upn",
                 "distinguished_name")
])
AD_GROUPS = T.StructType([T.StructField(name, S) for name in ("gname", "san", "dn", "cn")])

CHANGES = T.StructType([
    T.StructField("dn", S), T.StructField("attr", S), T.StructField("op", S), T.StructField("val", S),
])
REJECTS = T.StructType([
    T.StructField("kind", S), T.StructField("source_id", S), T.StructField("dn", S),
    T.StructField("reason", S),
])
