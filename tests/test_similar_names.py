"""Names that differ by few letters, against a comparison of every pair; all names are made up."""

import random
import unicodedata

from test_changes_over_time import export

from rostersync import jobs
from rostersync.operators.similar_names import similar_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def changed(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "ж", "a"]) + name[at + rng.randint(0, 1):]
    return name


def test_no_match_is_missed(spark):
    rng = random.Random(5)
    lengths = [1, 2, 8, 9, 10, 11, 17, 18, 19, 20, 21, 26, 27, 28, 29, 30, 31, 35, 36, 37, 38, 39, 40, 41, 45, 54, 63, 130]
    left = ["".join(rng.choice("абvw ") for _ in range(n)) for n in lengths for _ in range(5)]
    right = [changed(rng, name, rng.randint(0, len(name) // 9 + 1)) for name in left for _ in range(5)]
    frames = [spark.createDataFrame([(n,) for n in [*names, None, "", names[0]]], "name string") for names in (left, right)]
    want = {(a, b, edits(a, b)) for a in left for b in set(right) - {""} if abs(len(a) - len(b)) <= max(len(a), len(b)) // 10}
    want = {(a, b, d) for a, b, d in want if 10 * d <= max(len(a), len(b))}
    got = [tuple(r) for r in similar_names(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {d for *_, d in want} >= {0, 1, 2, 3, 4}


def test_accounts_made_by_hand_are_found(spark, tmp_folder):
    def account(dn, name, login=None, classes=("user",)):
        return ([(dn, "objectclass", i, c) for i, c in enumerate(classes)] + [(dn, "displayname", 3, name), (dn, "displayname", 4, "Orlova Anna")]
                + ([(dn, "samaccountname", 0, login)] if login else []))

    accented = unicodedata.normalize("NFD", "Йовлев Андрей")
    persons = [("1", "Orlova  Anna"), ("1", "Petrova Anna"), ("2", " orlova\tanna "), ("3", "Йовлев Андрей"), ("4", None), ("5", ""), ("6", "Li")]
    rows = [*account("CN=a,OU=Staff,DC=example,DC=org", "Orlova Ana", "ao"), *account("CN=b,DC=example,DC=org", accented),
            *account("CN=c,DC=example,DC=org", "Orlova Anna", "linked"), *account("CN=d,ou=syncusers,DC=example,DC=org", "Orlova Anna"),
            *account("CN=e,DC=example,DC=org", "Orlova Anna", "pc", ("user", "computer")), *account("CN=f,DC=example,DC=org", "Lu"),
            *account("CN=g\\,OU=Staff,DC=example,DC=org", "LI"), *account("CN=h,DC=example,DC=org", " "), *account(None, "Orlova Anna")]
    folder = export(spark, tmp_folder, persons + persons[:2], rows + rows[:4], [("linked", "9")])
    got = sorted(tuple(r) for r in jobs.find_existing_accounts(spark, folder).collect())
    assert got == [("1", "CN=a,OU=Staff,DC=example,DC=org", 1), ("2", "CN=a,OU=Staff,DC=example,DC=org", 1),
                   ("3", "CN=b,DC=example,DC=org", 0), ("6", "CN=g\\,OU=Staff,DC=example,DC=org", 0)]
