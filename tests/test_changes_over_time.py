"""Directory files, the edit log, the link store and plans for existing accounts, on small made-up rows."""

import base64
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from rostersync import jobs, schemas
from rostersync.config import CONF_LINKS
from rostersync.plans import accounts
from rostersync.sources import ldif
from rostersync.sources.links import LinkStore, open_store

ODD_VALUES = ["", " lead", "trail ", ":colon", "<less", "é", "a\nb", "a\r\nb", "x" * 200, "ж" * 90, "a: b", "tab\tin", "#no comment", "\x00", "-", "y" * 70, "\\,"]


def directory(rng, entries=40):
    rows = []
    for i in range(entries):
        dn = f"CN={rng.choice(['n', 'ü', 'long ' * 20])}{i}\\,x,OU=Staff,DC=example,DC=org"
        for attr in ("cn", "mail", "member"):
            rows += [(dn, attr, p * 2 + 1, rng.choice(ODD_VALUES)) for p in range(rng.randint(0, 5))]
    return rows + rows[:3] + [(None, "ref", 0, "elsewhere")]


def plain_positions(rows):
    out, places = set(), {}
    for dn, attr, pos, val in sorted(r for r in set(rows) if r[0] is not None):
        out.add((dn, attr, places.setdefault((dn, attr), 0), val))
        places[dn, attr] += 1
    return out


@pytest.mark.parametrize("split", ["64b", "128m"])
def test_dump_reads_back_whatever_its_splits(spark, tmp_folder, split):
    rows = directory(random.Random(1))
    ldif.write_entries(spark.createDataFrame(rows, schemas.DIR_ENTRIES), f"{tmp_folder}/dump")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, split)
        got = [tuple(r) for r in ldif.load_entries(spark, f"{tmp_folder}/dump").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(set(got)) and set(got) == plain_positions(rows)
    lines = [line for r in spark.read.text(f"{tmp_folder}/dump").collect() for line in r]
    assert max(map(len, lines)) <= 76 and all(ord(c) < 128 for line in lines for c in line)


def test_foreign_dump_with_comments_and_carriage_returns(spark, tmp_path):
    text = ("version: 1\n# a comment\n that goes on\ndn: CN=a,DC=example,DC=org\ncn:a\nmail:  x@example.org\n"
            f"cn:: {base64.b64encode('é '.encode()).decode()}\ndescription: one l\n ine\n\n\n# only a comment\n\ndn: CN=b,DC=example,DC=org\ncn: b\n")
    a, b = "CN=a,DC=example,DC=org", "CN=b,DC=example,DC=org"
    want = {(a, "cn", 0, "a"), (a, "mail", 0, "x@example.org"), (a, "cn", 1, "é "), (a, "description", 0, "one line"), (b, "cn", 0, "b")}
    for name, newline in (("unix", "\n"), ("dos", "\r\n")):
        (tmp_path / name).write_bytes(text.replace("\n", newline).encode())
        assert {tuple(r) for r in ldif.load_entries(spark, str(tmp_path / name), newline).collect()} == want


def parsed_changes(folder):
    """Records of all files in order, by a plain reader."""
    for path in sorted(folder.glob("part-*")):
        head, *records = path.read_text().replace("\n ", "").split("\n\n")
        assert head == "version: 1"
        for record in records:
            if record.strip():
                yield [(name, base64.b64decode(val[1:]).decode() if val[:1] == ":" else val[1:])
                       for name, val in (line.split(":", 1) for line in record.strip("\n").split("\n") if line != "-")]


def test_change_files_hold_the_same_edits(spark, tmp_path):
    from rostersync.functions.ldif import change_records
    rng = random.Random(2)
    changes = {(f"CN=g{rng.randint(0, 5)},DC=é", rng.choice(["member", "cn"]), rng.choice(["add", "delete"]), rng.choice(ODD_VALUES)) for _ in range(120)}
    new = [("CN=new,DC=org", "objectclass", 0, "top"), ("CN=new,DC=org", "objectclass", 1, "user"), ("CN=new,DC=org", "cn", 0, "né")]
    records = change_records(spark.createDataFrame(new, schemas.DIR_ENTRIES), spark.createDataFrame(list(changes), schemas.CHANGES))
    ldif.write_records(records, [F.col("dn"), F.col("attr").asc_nulls_first(), F.col("op").desc(), F.col("val")], str(tmp_path / "out"))
    read = list(parsed_changes(tmp_path / "out"))
    edits = [(r[0][1], r[2][1], r[2][0], r[3][1]) for r in read if r[1] == ("changetype", "modify")]
    assert len(edits) == len(changes) and set(edits) == changes
    assert [r for r in read if r[1] == ("changetype", "add")] == [
        [("dn", "CN=new,DC=org"), ("changetype", "add"), ("cn", "né"), ("objectclass", "top"), ("objectclass", "user")]]
    for key in {(dn, attr) for dn, attr, _, _ in edits}:
        ops = [op for dn, attr, op, _ in edits if (dn, attr) == key]
        assert ops == sorted(ops, reverse=True)


def test_links_are_added_whole_and_once(spark, tmp_folder):
    schema = "kind string, san string, source_id string"
    store = LinkStore(spark, f"{tmp_folder}/links")
    store.append(spark.createDataFrame([("person", "A", "1"), ("person", "A", "1"), ("dept", "d", "7")], schema))
    new = spark.createDataFrame([("person", "a", "1"), ("post", "p", "9"), ("dept", "d", "7")], schema)
    store.stage(new)
    assert {r.version for r in store.read().collect()} == {0}
    store.append(new)
    store.append(new)
    assert sorted(map(tuple, store.read().collect())) == [("dept", "d", "7", 0), ("person", "A", "1", 0), ("person", "a", "1", 1), ("post", "p", "9", 1)]
    assert store.read(0).count() == 2 and store.table("post").first().asDict() == {"san": "p", "post_id": "9"}


def export(spark, folder, persons, dir_rows, person_san=()):
    """An export folder in which every person works as a ``p1``, the only job with an account."""
    tables = {"persons": persons, "employees": [(i, "d1", "p1", dt.date(2020, 1, 1), None) for i in {p[0] for p in persons}],
              "departments": [("d1", "Clinic")], "posts": [("p1", "Nurse")], "allowed_posts": [("p1",)], "person_san": list(person_san),
              "department_san": [], "post_san": [], "dir_entries": dir_rows}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


DOMAIN = [("OU=SyncUsers,DC=example,DC=org", "objectclass", 0, "organizationalUnit")]


def test_one_account_for_a_name_listed_twice(spark, tmp_folder):
    persons = [("1", "Orlova Anna"), ("1", " Orlova Anna "), ("2", "Ivanov Ivan Petrovich"), ("2", "Ivanov Igor Pavlovich"), ("3", "Belov P\r\nO")]
    folder = export(spark, tmp_folder, persons, DOMAIN)
    outcomes = sorted((r.id, r.san, r.outcome) for r in jobs.admit_new_users(spark, folder).collect())
    assert outcomes == [("1", "OrlovaAa", "accepted"), ("2", "IvanovIP", "accepted"), ("2", "IvanovIP", "duplicate_in_batch"), ("3", "BelovPO", "accepted")]
    made = jobs.provision_users(spark, folder).where("outcome = 'accepted'")
    assert sorted(r.id for r in made.collect()) == ["1", "2", "3"]


def test_new_entries_are_checked_without_reading_each_value_again(spark, tmp_folder):
    """A run reads the attributes it decides by, and lists DNs once for all its checks."""
    taken = [("cn=ORLOVA Anna,ou=syncusers,DC=example,DC=org", "whencreated", 0, "2020"),
             ("CN=dept-d1,OU=Departments,OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org", "member", 0, "x")] * 2
    folder = export(spark, tmp_folder, [("1", "Orlova Anna"), ("2", "Belov Petr")], DOMAIN + taken)
    c, admitted = jobs._admitted(spark, folder)
    assert {r.id: r.outcome for r in admitted.collect()} == {"1": "dn_exists", "2": "accepted"}
    assert c.entries.columns == ["dn", "classes", "name", "samaccountname", "displayname"]
    assert sorted(r.dn for r in c.dns.collect()) == sorted({r[0] for r in DOMAIN + taken})
    for planned in c.planned_groups.values():
        assert "FileScan parquet [dn#" not in planned._jdf.queryExecution().executedPlan().toString()


def test_numbers_beyond_64_bits_are_counted_on(spark, tmp_folder):
    rows = DOMAIN + [("CN=x,DC=example,DC=org", "samaccountname", 0, "Kim9223372036854775807")]
    folder = export(spark, tmp_folder, [("1", "Kim")], rows)
    assert jobs.plan_new_users_unique(spark, folder).first().san == "Kim9223372036854775808"


def test_links_are_appended_for_the_next_run(spark, tmp_folder):
    folder = export(spark, f"{tmp_folder}/export", [("1", "Orlova Anna")], DOMAIN)
    spark.conf.set(CONF_LINKS, f"{tmp_folder}/links")
    try:
        assert jobs.person_links_to_append(spark, folder).count() == 1
        assert jobs.group_links_to_append(spark, folder).count() == 2
        assert jobs.person_links_to_append(spark, folder).count() == jobs.group_links_to_append(spark, folder).count() == 0
        assert len(open_store(spark, folder).parts()) == 3
        assert jobs.eligible_persons(spark, folder).count() == 0
    finally:
        spark.conf.unset(CONF_LINKS)


def test_addresses_are_unused_and_repeatable(spark):
    logins = ["IvanovIP", "ivanov.ip", "ИвановИП", "Щукин", "漢字", "", "12", "a1", "a", "É", "x" * 90, "ivanovip7"]
    staff = [(f"CN={i}", s, "") for i, s in enumerate(logins * 3)] + [("CN=has", "z", "z@example.org")]
    mails = [("CN=o", "mail", 1, "IvanovIP12@Example.org"), ("CN=o", "mail", 0, "user@example.org"), ("CN=o", "mail", 2, "a@elsewhere.org")]

    def plan(rows):
        frame = spark.createDataFrame(rows, "distinguished_name string, san string, mail string").repartition(len(rows) % 5 + 1)
        return {r.distinguished_name: r.address for r in accounts.planned_mailboxes(frame, spark.createDataFrame(mails, schemas.DIR_ENTRIES), "example.org").collect()}

    got = plan(staff)
    assert got == plan(staff[::-1]) and len(got) == 36
    assert len(set(got.values())) == 36 and not set(got.values()) & {m[3].lower() for m in mails}
    assert all(re.fullmatch(r"[a-z0-9]([a-z0-9]{0,62}[a-z0-9])?@example\.org", a) for a in got.values())


def test_change_log_of_runs_replays(spark, tmp_folder):
    """The log of the monthly runs agrees with the plans that describe the directory after one run."""
    folder = export(spark, tmp_folder, [("1", "Orlova Anna"), ("2", "Kim Li")], DOMAIN)
    rows = jobs.directory_edit_log(spark, folder).collect()
    first = {(r.dn, r.attr, r.val) for r in rows if r.run == 1}
    opening = {("OU=SyncUsers,DC=example,DC=org", "objectclass", "organizationalUnit")}
    assert opening | first == {tuple(r) for r in jobs.directory_after_adds(spark, folder).collect()}
    assert {r.attr for r in rows if r.run == 2} == {"member"} and not [r for r in rows if r.run == 3]
