"""Name, DN and flag expressions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rostersync.functions import dn as dnf
from rostersync.functions import names
from rostersync.operators import hr
from rostersync import schemas

NAME_CASES = [
    # full name, surname, given name, login stem
    ("Ivanov Ivan Petrovich", "Ivanov", "Ivan Petrovich", "IvanovIP"),
    ("Иванов Иван Петрович", "Иванов", "Иван Петрович", "ИвановИП"),
    ("Aliev Rashid Ali ogly", "Aliev", "Rashid Ali ogly", "AlievRA"),
    ("Petrov  Petr  Ilyich", "Petrov", "Petr  Ilyich", "PetrovPI"),
    (" Orlova Anna ", "Orlova", "Anna", "OrlovaAa"),
    ("Li X", "Li", "X", "LiX"),
    ("Kim", "Kim", "Kim", "Kim"),
    ("", "", "", ""),
    (None, None, None, None),
    ("Orlova\tAnna", "Orlova\tAnna", "Orlova\tAnna", "OrlovaAa"),
    ("A B", "A", "B", "AB"),
    ("Kim\t", "Kim\t", "Kim\t", "Kim"),
    ("A\t", "A\t", "A\t", "A\t"),
]


def test_name_parts_and_stems(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "n string")
    got = df.select("n", names.surname("n").alias("sn"), names.given_name("n").alias("gn"),
                    names.login_stem("n").alias("stem")).collect()
    assert [(r.n, r.sn, r.gn, r.stem) for r in got] == NAME_CASES


def test_decomposed_letters_count_as_two_code_points(spark):
    # Made-up names written with combining marks: a letter plus its mark is two
    # code points, so a one-letter word with a mark counts as two letters.
    cases = [("E\u0308lkin I\u0306", "E\u0308lkinI\u0306"),
             ("Pe\u0301trov A\u0301nna", "Pe\u0301trovAa"),
             ("I\u0306 K", "I\u0306K")]
    df = spark.createDataFrame([(n,) for n, _ in cases], "n string")
    assert [r[0] for r in df.select(names.login_stem("n")).collect()] == [s for _, s in cases]


def test_name_key_removes_only_the_first_space_or_digit(spark):
    df = spark.createDataFrame([("Ivanov Ivan Petrovich",), ("Li2 Wei 3",), ("  Kim ",), (None,)], "n string")
    got = [r[0] for r in df.select(names.name_key("n")).collect()]
    assert got == ["ivanovivan petrovich", "li wei 3", "kim", None]


def test_collision_suffix(spark):
    df = spark.createDataFrame([(0,), (1,), (8,), (9,), (40,)], "n long")
    assert [r[0] for r in df.select(names.collision_suffix("n")).collect()] == ["", "2", "9", "#", "#"]


def test_trailing_ordinal(spark):
    df = spark.createDataFrame([("IvanovIP",), ("ivanovip3",), ("x12",), ("9",)], "v string")
    got = [(r[0], r[1]) for r in df.select(names.strip_trailing_digits("v"),
                                           names.trailing_ordinal("v")).collect()]
    assert got == [("IvanovIP", 1), ("ivanovip", 3), ("x", 12), ("", 9)]


DN_CASES = [
    # dn, rdn, parent, depth
    ("CN=Smith\\, John,OU=Staff,DC=example,DC=org", "CN=Smith\\, John", "OU=Staff,DC=example,DC=org", 4),
    ("CN=a\\\\,OU=x", "CN=a\\\\", "OU=x", 2),
    ("CN=a\\\\\\,b,OU=x", "CN=a\\\\\\,b", "OU=x", 2),
    ("DC=org", "DC=org", "", 1),
]


def test_dn_parts(spark):
    df = spark.createDataFrame([(c[0],) for c in DN_CASES], "dn string")
    got = df.select("dn", dnf.rdn("dn"), dnf.parent_dn("dn"), dnf.depth("dn")).collect()
    assert [tuple(r) for r in got] == DN_CASES


def test_ancestors_honour_escaped_commas(spark):
    df = spark.createDataFrame([("CN=Smith\\, John,OU=Staff,DC=example,DC=org",), ("DC=org",)], "dn string")
    got = [r[0] for r in df.select(dnf.ancestors("dn")).collect()]
    assert got == [["OU=Staff,DC=example,DC=org", "DC=example,DC=org", "DC=org"], []]


def test_keys_of_containing_bases(spark):
    dns = ["CN=Smith\\, J,OU=Staff,DC=org", "DC=ORG", "", "A,,B,"]
    got = [set(r[0]) for r in spark.createDataFrame([(d,) for d in dns], "dn string").select(dnf.under_key("dn")).collect()]
    assert got == [{"cn=smith\\, j,ou=staff,dc=org", " j,ou=staff,dc=org", "ou=staff,dc=org", "dc=org"}, {"dc=org"}, {""},
                   {"a,,b,", ",b,", "b,", ""}]


@pytest.mark.parametrize("value,escaped", [
    ("Smith, John", "Smith\\, John"),
    ("#1 a+b", "\\#1 a\\+b"),
    (" lead", "\\ lead"),
    ("trail ", "trail\\ "),
    (" ", "\\ "),
    ('q"<>;=\\', 'q\\"\\<\\>\\;\\=\\\\'),
])
def test_escape_rdn_value(spark, value, escaped):
    got = spark.createDataFrame([(value,)], "v string").select(dnf.escape_rdn_value("v")).first()[0]
    assert got == escaped


D = dt.date


def test_active_on_boundaries(spark):
    rows = [  # hired, left, active on 2024-06-15
        (D(2020, 1, 1), None, True), (D(2025, 1, 1), None, True), (D(2024, 6, 15), D(2024, 12, 31), True),
        (D(2020, 1, 1), D(2024, 6, 15), True), (D(2020, 1, 1), D(2024, 6, 14), False),
        (D(2025, 1, 1), D(2025, 12, 31), False), (None, D(2025, 12, 31), False), (None, None, True),
        (D(2024, 7, 1), D(2024, 6, 1), False)]
    df = spark.createDataFrame([("p", "d", "j", a, b) for a, b, _ in rows], schemas.EMPLOYEES)
    kept = hr.active_employments(df, D(2024, 6, 15)).collect()
    assert sorted(repr((r.recept_date, r.leave_date)) for r in kept) == sorted(
        repr((a, b)) for a, b, ok in rows if ok)


def test_unlinked_drops_null_keys(spark):
    keys = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    links = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.k for r in hr.unlinked(keys, "k", links, "k").collect()) == ["b"]
    empty = spark.createDataFrame([], "k string")
    assert sorted(r.k for r in hr.unlinked(keys, "k", empty, "k").collect()) == ["a", "b"]
