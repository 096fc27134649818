"""Plans for accounts that exist already: give them back to their persons, activate them, give them a mailbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.config import ACCOUNT_FLAGS, SyncConfig
from rostersync.functions import dn as dnf
from rostersync.functions.names import spelling
from rostersync.operators import hr
from rostersync.operators.directory import entry_values, has_class
from rostersync.operators.similar_names import similar_names
from rostersync.plans.users import numbered, taken_ordinals
from rostersync.session import cut_lineage

# Latin letters for the Cyrillic ones, one each and several each.
LATIN = {"абвгдеёзийклмнопрстуфыэіїєґўђјљњћџ": "abvgdeeziiklmnoprstufyeiiegudjlncd"}
LATIN_MORE = {"ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "yu", "я": "ya", "ß": "ss", "æ": "ae", "ø": "o"}
LONGEST_STEM = 40


def current_staff_accounts(users: DataFrame, person_san: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts with a link to a person who is employed on ``as_of``, each once."""
    active = hr.active_employments(employees, as_of).select("person_id").distinct()
    logins = person_san.join(active, "person_id", "left_semi").select("san").distinct()
    return users.join(logins, "san", "left_semi").select(*users.columns)


def activations(staff: DataFrame, entries: DataFrame) -> DataFrame:
    """``(distinguished_name, san, flags_before, flags_after)`` of disabled accounts among ``staff``.

    Only the bit for disabled accounts changes. Accounts whose flags are missing or no whole number are left out.
    """
    bit = ACCOUNT_FLAGS["account_disable"]
    text = F.col("useraccountcontrol")
    flags = entries.select(F.col("dn").alias("distinguished_name"), F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")).alias("flags_before"))
    return (staff.select("distinguished_name", "san").join(flags, "distinguished_name")
            .where(F.col("flags_before").bitwiseAND(F.lit(bit)) != 0)
            .select("distinguished_name", "san", "flags_before", (F.col("flags_before") - bit).alias("flags_after")))


def activation_changes(planned: DataFrame, entries: DataFrame) -> DataFrame:
    """The flag edits of planned activations, as ``(dn, attr, op, val)``."""
    stored = entries.select(F.col("dn").alias("distinguished_name"), "useraccountcontrol")
    edits = F.array(F.struct(F.lit("delete").alias("op"), F.col("useraccountcontrol").alias("val")),
                    F.struct(F.lit("add").alias("op"), F.col("flags_after").cast("string").alias("val")))
    return (planned.join(stored, "distinguished_name").select(F.col("distinguished_name").alias("dn"), F.explode(edits).alias("e"))
            .select("dn", F.lit("useraccountcontrol").alias("attr"), "e.op", "e.val"))


def _matched_name(name: str) -> Column:
    """A name as it is compared; NULL for blank ones."""
    return F.nullif(F.lower(F.trim(F.col(name))), F.lit(""))


def relinked_accounts(unlinked: DataFrame, persons: DataFrame, person_san: DataFrame) -> DataFrame:
    """``(distinguished_name, san, candidates, outcome, person_id)`` of accounts that no person link names.

    ``unlinked`` has ``distinguished_name``, ``san`` and ``display_name``. Candidates are persons without a link who
    have the account's name. A person is ``linked`` if they are the only candidate and a candidate of no other
    account. Both are counted by name, so namesakes are never paired with each other's accounts.
    """
    accounts = unlinked.select("distinguished_name", "san", F.when(F.col("san") != "", _matched_name("display_name")).alias("name"))
    free = hr.unlinked(persons, "id", person_san, "person_id")
    named = free.select("id", _matched_name("description").alias("name")).where("name is not null").distinct()
    holders = accounts.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("accounts"))
    by_name = named.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("id"))
    by_person = named.join(holders, "name").groupBy("id").agg(F.sum("accounts").alias("accounts"))
    found = accounts.join(by_name, "name", "left").join(by_person, "id", "left")
    candidates = F.coalesce("candidates", F.lit(0))
    outcome = (F.when(candidates == 0, F.lit("no_person"))
               .when((candidates == 1) & (F.col("accounts") == 1), F.lit("linked")).otherwise(F.lit("ambiguous")))
    return found.select("distinguished_name", "san", candidates.cast("bigint").alias("candidates"), outcome.alias("outcome"),
                        F.when(outcome == "linked", F.col("id")).alias("person_id"))


def hand_made_accounts(entries: DataFrame, person_san: DataFrame, cfg: SyncConfig) -> DataFrame:
    """``(dn, display_name)`` of people's accounts outside the synchronised OU that no person link names."""
    made_by_runs = dnf.at_or_below("dn", cfg.user_ou) & (F.lower("dn") != cfg.user_ou.lower())
    users = entries.where(has_class("user") & ~has_class("computer") & ~made_by_runs)
    linked = person_san.select(F.col("san").alias("samaccountname")).distinct()
    return users.join(linked, "samaccountname", "left_anti").select("dn", F.col("displayname").alias("display_name"))


def probable_owners(named: DataFrame, made: DataFrame) -> DataFrame:
    """``(id, dn, distance)``: persons and the accounts that probably are theirs, by names that differ in few letters.

    ``named`` has ``id`` and ``description``, and a person listed with several names may match by any; ``made`` has
    ``dn`` and ``display_name``. Of several matching names the nearest counts. All namesakes appear.
    """
    persons = cut_lineage(named.select("id", spelling("description").alias("name")).distinct())
    accounts = cut_lineage(made.select("dn", spelling("display_name").alias("name")).distinct())
    return (similar_names(persons, accounts)
            .join(persons.withColumnRenamed("name", "left_name"), "left_name")
            .join(accounts.withColumnRenamed("name", "right_name"), "right_name")
            .groupBy("id", "dn").agg(F.min("distance").alias("distance")))


def address_stem(login: Column) -> Column:
    """Letters and digits for an address, from a login in any alphabet; ``user`` if it has none that are known."""
    text = F.lower(login)
    for letters, latin in LATIN.items():
        text = F.translate(text, letters, latin)
    for letter, latin in LATIN_MORE.items():
        text = F.replace(text, F.lit(letter), F.lit(latin))
    text = F.substring(F.regexp_replace(text, "[^a-z0-9]", ""), 1, LONGEST_STEM)
    return F.when(text.rlike("[a-z]"), text).otherwise(F.lit("user"))


def planned_mailboxes(staff: DataFrame, dir_entries: DataFrame, domain: str) -> DataFrame:
    """``(distinguished_name, san, address)``: an unused address for each account of ``staff`` without a mail value.

    Addresses that would be equal are numbered by DN, after the highest number that any address of the directory has
    for the same letters. The same rows give the same addresses in whatever order they come.
    """
    wanting = staff.where(F.col("mail") == "").select("distinguished_name", "san", address_stem(F.col("san")).alias("stem"))
    mail = F.lower("val")
    taken = taken_ordinals(entry_values(dir_entries).where((F.col("attr") == "mail") & mail.endswith("@" + domain))
                           .select(F.substring_index(mail, "@", 1).alias("v")))
    return numbered(wanting, "stem", taken, "local", "distinguished_name").select(
        "distinguished_name", "san", F.concat("local", F.lit("@" + domain)).alias("address"))
