"""Reference SQL (DuckDB dialect) of the HR and directory operators.

Each constant states what one job returns, written independently of the Spark
code, over the input tables registered as views under their own names. The
tests run both and compare the rows. Settings are those of the default
:class:`rostersync.config.SyncConfig`.
"""

AS_OF = "DATE '2025-09-01'"
DOMAIN_TAIL = ",dc=example,dc=org"
GROUP_OU = "OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
DEPT_OU = "OU=Departments,OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
POST_OU = "OU=Posts,OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
STAFF_OU = "OU=Staff,DC=example,DC=org"

# Employment active on the cut-off date; open-ended rows count before their hire date.
ACTIVE = f"(leave_date IS NULL OR (recept_date <= {AS_OF} AND {AS_OF} <= leave_date))"

# ASCII whitespace as an RE2 class.
WS = r"[ \t\n\x0B\f\r]"


def trimmed(e: str) -> str:
    return f"trim({e}, ' ')"


def surname_sql(e: str) -> str:
    t = trimmed(e)
    return f"CASE WHEN strpos({t}, ' ') = 0 THEN {t} ELSE left({t}, strpos({t}, ' ') - 1) END"


def given_name_sql(e: str) -> str:
    t = trimmed(e)
    return f"CASE WHEN strpos({t}, ' ') = 0 THEN {t} ELSE trim(substr({t}, strpos({t}, ' ') + 1), ' ') END"


def stem_sql(e: str) -> str:
    t = trimmed(e)
    core = f"regexp_replace({t}, '^{WS}+|{WS}+$', '', 'g')"
    words = f"(CASE WHEN {core} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({core}, '{WS}+') END)"
    letters = f"length(regexp_replace({t}, '{WS}', '', 'g'))"
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN {letters} < 2 THEN {t} "
            f"WHEN len({words}) >= 3 THEN {words}[1] || left({words}[2], 1) || left({words}[3], 1) "
            f"WHEN len({words}) = 2 THEN CASE WHEN length({words}[2]) = 1 THEN {words}[1] || {words}[2] "
            f"ELSE {words}[1] || left({words}[2], 1) || right({words}[2], 1) END "
            f"ELSE {words}[1] END")


def name_key_sql(e: str) -> str:
    return f"lower(regexp_replace({trimmed(e)}, '^([^ 0-9]*)[ 0-9]', '\\1'))"


# Separator-aware DN pieces: a comma after an odd number of backslashes is text.
FIRST_SEP = r"'(?s)^(?:[^,\\]|\\.)*,'"


def has_sep(e: str) -> str:
    return f"regexp_matches({e}, {FIRST_SEP})"


def parent_sql(e: str) -> str:
    return f"CASE WHEN {has_sep(e)} THEN regexp_replace({e}, {FIRST_SEP}, '') ELSE '' END"


def rdn_sql(e: str) -> str:
    return (f"CASE WHEN {has_sep(e)} THEN regexp_extract({e}, '(?s)^((?:[^,\\\\]|\\\\.)*),', 1) "
            f"ELSE {e} END")


def depth_sql(e: str) -> str:
    masked = f"regexp_replace({e}, '(?s)\\\\.', '', 'g')"
    return f"CAST(length({masked}) - length(replace({masked}, ',', '')) + 1 AS INTEGER)"


def at_or_below(e: str, base: str) -> str:
    b = base.lower()
    return f"(lower({e}) = '{b}' OR ends_with(lower({e}), ',{b}'))"


# Per-entry view: classes and first values; snapshots of users and groups.
ENTRY_CTES = f"""
de AS (SELECT DISTINCT dn, attr, pos, val FROM dir_entries WHERE dn IS NOT NULL),
fv AS (SELECT dn, attr, val FROM (
         SELECT dn, attr, val, row_number() OVER (PARTITION BY dn, attr ORDER BY pos, val) AS rn FROM de)
       WHERE rn = 1),
cls AS (SELECT dn, bool_or(val = 'user') AS is_user, bool_or(val = 'group') AS is_group,
               bool_or(val = 'organizationalUnit') AS is_ou, bool_or(val = 'computer') AS is_computer,
               list_sort(list(DISTINCT val)) AS classes
        FROM de WHERE attr = 'objectclass' GROUP BY dn),
ent AS (
  SELECT d.dn, coalesce(c.is_user, false) AS is_user, coalesce(c.is_group, false) AS is_group,
         coalesce(c.is_ou, false) AS is_ou, coalesce(c.is_computer, false) AS is_computer,
         coalesce(c.classes, []::VARCHAR[]) AS classes,
         f.name, f.samaccountname, f.mail, f.cn, f.displayname, f.givenname, f.sn,
         f.userprincipalname, f.description, f.useraccountcontrol
  FROM (SELECT DISTINCT dn FROM de) d
  LEFT JOIN cls c ON c.dn = d.dn
  LEFT JOIN (SELECT dn,
               max(val) FILTER (WHERE attr = 'name') AS name,
               max(val) FILTER (WHERE attr = 'samaccountname') AS samaccountname,
               max(val) FILTER (WHERE attr = 'mail') AS mail,
               max(val) FILTER (WHERE attr = 'cn') AS cn,
               max(val) FILTER (WHERE attr = 'displayname') AS displayname,
               max(val) FILTER (WHERE attr = 'givenname') AS givenname,
               max(val) FILTER (WHERE attr = 'sn') AS sn,
               max(val) FILTER (WHERE attr = 'userprincipalname') AS userprincipalname,
               max(val) FILTER (WHERE attr = 'description') AS description,
               max(val) FILTER (WHERE attr = 'useraccountcontrol') AS useraccountcontrol
             FROM fv GROUP BY dn) f ON f.dn = d.dn),
top_ou AS (
  SELECT dn FROM ent
  WHERE is_ou AND ends_with(lower(dn), '{DOMAIN_TAIL}') AND length(dn) > {len(DOMAIN_TAIL)}
    AND NOT regexp_matches(left(dn, length(dn) - {len(DOMAIN_TAIL)}), {FIRST_SEP})),
ad_users AS (
  SELECT coalesce(name, '') AS uname, coalesce(samaccountname, '') AS san, coalesce(mail, '') AS mail,
         coalesce(cn, '') AS cn, coalesce(displayname, '') AS display_name,
         coalesce(givenname, '') AS given_name, coalesce(sn, '') AS sn,
         coalesce(userprincipalname, '') AS upn, dn AS distinguished_name
  FROM ent u
  WHERE is_user AND EXISTS (SELECT 1 FROM top_ou o
                            WHERE lower(u.dn) = lower(o.dn) OR ends_with(lower(u.dn), ',' || lower(o.dn)))),
ad_groups AS (
  SELECT coalesce(displayname, '') AS gname, coalesce(samaccountname, '') AS san, dn,
         coalesce(cn, '') AS cn
  FROM ent WHERE is_group AND {at_or_below('dn', GROUP_OU)})
"""


def with_entries(select: str) -> str:
    return f"WITH {ENTRY_CTES.strip()}\n{select}"


ACTIVE_EMPLOYMENTS = f"SELECT * FROM employees WHERE {ACTIVE}"

FUTURE_HIRES = f"SELECT * FROM employees WHERE leave_date IS NULL AND recept_date > {AS_OF}"

ENTITLED_EMPLOYMENTS = (f"SELECT * FROM employees WHERE {ACTIVE} "
                        f"AND current_post_id IN (SELECT id FROM allowed_posts)")

ELIGIBLE_CTE = f"""
eligible AS (
  SELECT DISTINCT p.id FROM persons p
  WHERE p.id NOT IN (SELECT person_id FROM person_san)
    AND p.id IN (SELECT person_id FROM employees
                 WHERE {ACTIVE} AND current_post_id IN (SELECT id FROM allowed_posts)))
"""

ELIGIBLE_PERSONS = f"WITH {ELIGIBLE_CTE.strip()} SELECT id FROM eligible"

UNLINKED_UNITS = """
SELECT 'dept' AS kind, id, description FROM departments
WHERE id NOT IN (SELECT department_id FROM department_san)
UNION ALL
SELECT 'post', id, description FROM posts WHERE id NOT IN (SELECT post_id FROM post_san)
"""

QUARANTINE_EMPLOYMENTS = """
SELECT * FROM (
  SELECT *, CASE
      WHEN person_id NOT IN (SELECT id FROM persons) THEN 'unknown_person'
      WHEN recept_date IS NULL THEN 'no_hire_date'
      WHEN leave_date < recept_date THEN 'ends_before_start'
      WHEN current_department_id IS NULL OR current_department_id NOT IN (SELECT id FROM departments)
        THEN 'unknown_department'
      WHEN current_post_id IS NULL OR current_post_id NOT IN (SELECT id FROM posts) THEN 'unknown_post'
    END AS reason
  FROM employees) WHERE reason IS NOT NULL
"""

HEADCOUNT_BY_DEPARTMENT = f"""
SELECT d.id AS department_id, d.description, count(DISTINCT e.person_id) AS active_persons
FROM departments d
LEFT JOIN (SELECT * FROM employees WHERE {ACTIVE}) e ON e.current_department_id = d.id
GROUP BY d.id, d.description
"""

PERSON_CONFLICTS = """
SELECT id, count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS descriptions
FROM persons GROUP BY id
HAVING count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) >= 2
"""

NAMESAKE_GROUPS = """
SELECT lower(trim(description, ' ')) AS name_key, count(DISTINCT id) AS persons
FROM persons WHERE description IS NOT NULL AND trim(description, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

NAME_PARTS = f"""
SELECT id, description, {trimmed('description')} AS display_name, {surname_sql('description')} AS sn,
       {given_name_sql('description')} AS given_name
FROM (SELECT DISTINCT id, description FROM persons)
"""

LOGIN_STEMS = f"""
SELECT id, description, {stem_sql('description')} AS stem
FROM (SELECT DISTINCT id, description FROM persons)
"""

NAME_KEYS = f"""
SELECT id, description, {name_key_sql('description')} AS name_key
FROM (SELECT DISTINCT id, description FROM persons)
"""

LOAD_DIRECTORY_EXPORT = "SELECT DISTINCT dn, attr, pos, val FROM dir_entries WHERE dn IS NOT NULL"

LOAD_HR_EXPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ("persons", "employees", "departments", "posts", "allowed_posts", "person_san",
              "department_san", "post_san"))

FLATTEN_ENTRIES = with_entries("""
SELECT e.dn, e.classes, coalesce(e.cn, '') AS cn, coalesce(e.name, '') AS name,
       coalesce(e.samaccountname, '') AS samaccountname, coalesce(e.displayname, '') AS displayname,
       coalesce(e.description, '') AS description, n.n_values
FROM ent e JOIN (SELECT dn, count(*) AS n_values FROM de GROUP BY dn) n ON n.dn = e.dn
""")

SNAPSHOT_USERS = with_entries("SELECT * FROM ad_users")

SNAPSHOT_GROUPS = with_entries("SELECT * FROM ad_groups")

TOP_LEVEL_OUS = with_entries("SELECT dn FROM top_ou")

SUBTREE_USERS = with_entries(
    f"SELECT dn, is_computer FROM ent WHERE is_user AND {at_or_below('dn', STAFF_OU)}")

USERS_OUTSIDE_OUS = with_entries("""
SELECT dn, coalesce(samaccountname, '') AS san FROM ent
WHERE is_user AND dn NOT IN (SELECT distinguished_name FROM ad_users)
""")

CURRENT_GROUP_MEMBERS = with_entries(f"""
SELECT DISTINCT m.dn, m.val AS member FROM de m JOIN ent g ON g.dn = m.dn
WHERE m.attr = 'member' AND g.is_group
  AND (ends_with(lower(g.dn), ',{DEPT_OU.lower()}') OR ends_with(lower(g.dn), ',{POST_OU.lower()}'))
""")

DANGLING_MEMBERS = """
SELECT DISTINCT dn, val AS member FROM dir_entries
WHERE dn IS NOT NULL AND attr = 'member'
  AND lower(val) NOT IN (SELECT lower(dn) FROM dir_entries WHERE dn IS NOT NULL)
"""

DN_PARENTS = f"""
SELECT dn, {rdn_sql('dn')} AS rdn, {parent_sql('dn')} AS parent, {depth_sql('dn')} AS depth
FROM (SELECT DISTINCT dn FROM dir_entries WHERE dn IS NOT NULL)
"""

ENTRY_ANCESTORS = f"""
WITH RECURSIVE anc(dn, ancestor, level) AS (
  SELECT dn, {parent_sql('dn')}, 1 FROM (SELECT DISTINCT dn FROM dir_entries WHERE dn IS NOT NULL)
  WHERE {has_sep('dn')}
  UNION ALL
  SELECT dn, {parent_sql('ancestor')}, level + 1 FROM anc WHERE {has_sep('ancestor')})
SELECT dn, ancestor, lower(ancestor) AS ancestor_key, CAST(level AS INTEGER) AS level FROM anc
"""

DUPLICATE_LOGINS = with_entries("""
SELECT lower(samaccountname) AS key, count(*) AS entries, list_sort(list(dn)) AS dns
FROM ent WHERE samaccountname IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
""")

EXISTING_LOGIN_ORDINALS = """
WITH logins AS (SELECT DISTINCT val AS login FROM dir_entries WHERE dn IS NOT NULL AND attr = 'samaccountname')
SELECT lower(regexp_replace(login, '[0-9]+$', '')) AS key, count(*) AS taken,
       max(CASE WHEN regexp_matches(login, '[0-9]+$')
                THEN TRY_CAST(regexp_extract(login, '([0-9]+)$', 1) AS BIGINT) ELSE 1 END) AS max_ordinal
FROM logins GROUP BY 1
"""

ACCOUNT_FLAG_REPORT = with_entries("""
SELECT dn, flags,
       (flags & 2) = 2 AS disabled, (flags & 512) = 512 AS normal_account,
       (flags & 65536) = 65536 AS password_never_expires
FROM (SELECT dn, CASE WHEN regexp_matches(useraccountcontrol, '^[+-]?[0-9]+$')
                      THEN TRY_CAST(useraccountcontrol AS BIGINT) END AS flags
      FROM ent WHERE is_user)
""")

GROUP_ATTRIBUTE_GAPS = with_entries("""
SELECT dn, missing FROM (
  SELECT dn, list_filter([CASE WHEN cn IS NULL THEN 'cn' END,
                          CASE WHEN samaccountname IS NULL THEN 'samaccountname' END,
                          CASE WHEN displayname IS NULL THEN 'displayname' END,
                          CASE WHEN description IS NULL THEN 'description' END], lambda x: x IS NOT NULL) AS missing
  FROM ent WHERE is_group)
WHERE len(missing) > 0
""")

PRINCIPAL_MISMATCHES = with_entries("""
SELECT distinguished_name, san, upn, san || '@example.org' AS expected_upn
FROM ad_users WHERE san <> '' AND upn <> san || '@example.org'
""")

REFRESH_SNAPSHOTS = with_entries("""
SELECT 'ad_users' AS "table", (SELECT count(*) FROM ad_users) AS rows
UNION ALL SELECT 'ad_groups', (SELECT count(*) FROM ad_groups)
""")

ORPHAN_PERSON_LINKS = with_entries("""
SELECT san, person_id,
       CASE WHEN person_id NOT IN (SELECT id FROM persons) THEN 'no_person' ELSE 'no_account' END AS reason
FROM (SELECT DISTINCT san, person_id FROM person_san)
WHERE person_id NOT IN (SELECT id FROM persons) OR san NOT IN (SELECT san FROM ad_users)
""")

UNLINKED_SYNC_ACCOUNTS = with_entries("""
SELECT distinguished_name, san FROM ad_users
WHERE ends_with(lower(distinguished_name), ',ou=syncusers,dc=example,dc=org')
  AND san NOT IN (SELECT san FROM person_san)
""")

LEAVERS_WITH_ACCOUNTS = with_entries(f"""
SELECT DISTINCT ps.person_id, u.san, u.distinguished_name
FROM person_san ps JOIN ad_users u ON u.san = ps.san
WHERE ps.person_id NOT IN (SELECT person_id FROM employees WHERE {ACTIVE})
""")

MEMBERS_OUTSIDE_SNAPSHOT = f"""
WITH {ENTRY_CTES.strip()},
cur AS ({CURRENT_GROUP_MEMBERS.split(ENTRY_CTES.strip(), 1)[1].strip()})
SELECT dn, member FROM cur
WHERE lower(member) IN (SELECT lower(dn) FROM de)
  AND NOT EXISTS (SELECT 1 FROM top_ou o WHERE lower(cur.member) = lower(o.dn) OR ends_with(lower(cur.member), ',' || lower(o.dn)))
"""

ACTIVATE_ACCOUNTS = with_entries(f"""
SELECT distinguished_name, san, flags AS flags_before, flags - 2 AS flags_after
FROM (SELECT u.distinguished_name, u.san,
             CASE WHEN regexp_matches(e.useraccountcontrol, '^[0-9]+$') THEN TRY_CAST(e.useraccountcontrol AS BIGINT) END AS flags
      FROM ad_users u JOIN ent e ON e.dn = u.distinguished_name
      WHERE u.san IN (SELECT san FROM person_san WHERE person_id IN (SELECT person_id FROM employees WHERE {ACTIVE})))
WHERE flags & 2 = 2
""")

RELINK_ACCOUNTS = with_entries("""
, lost AS (
  SELECT distinguished_name, san, CASE WHEN san <> '' THEN lower(trim(display_name, ' ')) ELSE '' END AS k FROM ad_users
  WHERE ends_with(lower(distinguished_name), ',ou=syncusers,dc=example,dc=org') AND san NOT IN (SELECT san FROM person_san)),
pairs AS (
  SELECT DISTINCT l.distinguished_name, p.id FROM lost l JOIN persons p ON lower(trim(p.description, ' ')) = l.k
  WHERE l.k <> '' AND p.id NOT IN (SELECT person_id FROM person_san)),
n AS (SELECT distinguished_name, count(*) AS candidates, min(id) AS id FROM pairs GROUP BY 1),
m AS (SELECT id, count(*) AS accounts FROM pairs GROUP BY 1)
SELECT distinguished_name, san, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates IS NULL THEN 'no_person' WHEN candidates = 1 AND accounts = 1 THEN 'linked' ELSE 'ambiguous' END AS outcome,
       CASE WHEN candidates = 1 AND accounts = 1 THEN id END AS person_id
FROM lost LEFT JOIN n USING (distinguished_name) LEFT JOIN m USING (id)
""").replace("\n\n, lost", ",\nlost")
