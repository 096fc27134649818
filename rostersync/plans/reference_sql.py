"""Reference SQL (DuckDB dialect) of the user, group and run plans.

Written independently of the Spark plans, over the input tables registered as
views under their own names, with the default settings. The tests compare each
job with its statement here.
"""

from rostersync.operators.reference_sql import (
    ACTIVE,
    DEPT_OU,
    ELIGIBLE_CTE,
    ENTRY_CTES,
    POST_OU,
    given_name_sql,
    name_key_sql,
    stem_sql,
    surname_sql,
    trimmed,
)

USER_OU = "OU=SyncUsers,DC=example,DC=org"
SUFFIX = "example.org"


def suffix_sql(c: str) -> str:
    return f"CASE WHEN {c} = 0 THEN '' WHEN {c} <= 8 THEN CAST({c} + 1 AS VARCHAR) ELSE '#' END"


def escape_sql(x: str) -> str:
    body = f"regexp_replace({x}, '([,+\"\\\\<>;=])', '\\\\\\1', 'g')"
    body2 = (f"CASE WHEN ends_with({x}, ' ') AND length({x}) > 1 "
             f"THEN left({body}, length({body}) - 1) || '\\ ' ELSE {body} END")
    return f"(CASE WHEN starts_with({x}, ' ') OR starts_with({x}, '#') THEN '\\' ELSE '' END || {body2})"


def quoted(x: str) -> str:
    return f"'\"' || replace(coalesce({x}, ''), '\"', '\"\"') || '\"'"


PLAN_CTES = f"""
{ENTRY_CTES.strip()},
{ELIGIBLE_CTE.strip()},
named AS (SELECT DISTINCT id, description FROM persons WHERE id IN (SELECT id FROM eligible)),
counts AS (
  SELECT n.id, n.description,
         (SELECT count(*) FROM ad_users u WHERE lower(u.uname) = {name_key_sql('n.description')}) AS name_count,
         (SELECT count(*) FROM ad_users u WHERE lower(u.san) = lower({stem_sql('n.description')})) AS login_count
  FROM named n),
plan AS (
  SELECT id, {trimmed('description')} AS display_name, {surname_sql('description')} AS sn,
         {given_name_sql('description')} AS given_name,
         {trimmed('description')} || {suffix_sql('name_count')} AS cn,
         {stem_sql('description')} || {suffix_sql('login_count')} AS san
  FROM counts),
cand AS (SELECT DISTINCT *, 'CN=' || {escape_sql('cn')} || ',{USER_OU}' AS dn FROM plan),
checked AS (
  SELECT *, CASE WHEN display_name IS NULL OR display_name = '' THEN 'null_name'
                 WHEN lower(dn) IN (SELECT lower(dn) FROM dir_entries WHERE dn IS NOT NULL) THEN 'dn_exists'
                 WHEN lower(san) IN (SELECT lower(val) FROM dir_entries WHERE attr = 'samaccountname')
                   THEN 'login_exists' END AS pre
  FROM cand),
admit AS (
  SELECT c.*, coalesce(c.pre, CASE WHEN EXISTS (
             SELECT 1 FROM checked o WHERE o.pre IS NULL AND (o.id < c.id OR (o.id = c.id AND o.display_name < c.display_name))
               AND (lower(o.san) = lower(c.san) OR lower(o.dn) = lower(c.dn)))
           THEN 'duplicate_in_batch' ELSE 'accepted' END) AS outcome
  FROM checked c),
acc AS (SELECT * FROM admit WHERE outcome = 'accepted')
"""


def with_plan(select: str) -> str:
    return f"WITH {PLAN_CTES.strip()}\n{select}"


COLLISION_COUNTS = with_plan("SELECT id, description, name_count, login_count FROM counts")

PLAN_NEW_USERS = with_plan("SELECT id, display_name, sn, given_name, cn, san FROM plan")

ADMIT_NEW_USERS = with_plan("SELECT id, san, dn, outcome FROM admit")

ORDER_ACCOUNTS = with_plan(
    "SELECT id, san, row_number() OVER (ORDER BY san ASC NULLS LAST, id ASC) AS position FROM plan")

USER_ENTRY_ROWS = """
user_rows AS (
  SELECT dn, 'objectclass' AS attr, 0 AS pos, 'top' AS val FROM acc
  UNION ALL SELECT dn, 'objectclass', 1, 'person' FROM acc
  UNION ALL SELECT dn, 'objectclass', 2, 'organizationalPerson' FROM acc
  UNION ALL SELECT dn, 'objectclass', 3, 'user' FROM acc
  UNION ALL SELECT dn, 'cn', 0, cn FROM acc
  UNION ALL SELECT dn, 'name', 0, cn FROM acc
  UNION ALL SELECT dn, 'samaccountname', 0, san FROM acc
  UNION ALL SELECT dn, 'displayname', 0, display_name FROM acc
  UNION ALL SELECT dn, 'sn', 0, sn FROM acc
  UNION ALL SELECT dn, 'givenname', 0, given_name FROM acc
  UNION ALL SELECT dn, 'userprincipalname', 0, san || '@example.org' FROM acc
  UNION ALL SELECT dn, 'useraccountcontrol', 0, '514' FROM acc)
"""

USER_ENTRIES = f"WITH {PLAN_CTES.strip()},\n{USER_ENTRY_ROWS.strip()}\nSELECT dn, attr, CAST(pos AS INTEGER) AS pos, val FROM user_rows"

AUDIT_LINES = with_plan(
    "SELECT dn, '2025_09' AS month, "
    + " || ';' || ".join(quoted(f) for f in (
        "dn", "display_name", "sn", "given_name", "cn", "san", "'top,person,organizationalPerson,user'",
        "san || '@example.org'", "'514'"))
    + " AS line FROM acc")

PERSON_LINKS_TO_APPEND = with_plan(
    "SELECT san, id AS person_id FROM acc WHERE id NOT IN (SELECT person_id FROM person_san)")

PLAN_NEW_USERS_UNIQUE = f"""
WITH {ENTRY_CTES.strip()},
{ELIGIBLE_CTE.strip()},
named AS (SELECT DISTINCT id, description FROM persons WHERE id IN (SELECT id FROM eligible)),
first AS (SELECT id, min(description) AS description FROM named
          WHERE {trimmed('description')} <> '' GROUP BY id),
people AS (SELECT id, {trimmed('description')} AS display_name, {surname_sql('description')} AS sn,
                  {given_name_sql('description')} AS given_name, {stem_sql('description')} AS stem
           FROM first),
taken_login AS (
  SELECT lower(regexp_replace(val, '[0-9]+$', '')) AS k,
         max(CASE WHEN regexp_matches(val, '[0-9]+$')
                  THEN TRY_CAST(regexp_extract(val, '([0-9]+)$', 1) AS DECIMAL(37,0)) ELSE 1 END) AS mx
  FROM dir_entries WHERE attr = 'samaccountname' GROUP BY 1),
taken_cn AS (
  SELECT lower(regexp_replace(d.val, '[0-9]+$', '')) AS k,
         max(CASE WHEN regexp_matches(d.val, '[0-9]+$')
                  THEN TRY_CAST(regexp_extract(d.val, '([0-9]+)$', 1) AS DECIMAL(37,0)) ELSE 1 END) AS mx
  FROM dir_entries d WHERE d.attr = 'cn' AND d.dn IN (SELECT dn FROM ent WHERE is_user) GROUP BY 1),
s AS (SELECT p.*, coalesce(t.mx, 0) + row_number() OVER (PARTITION BY lower(p.stem) ORDER BY p.id) AS ord
      FROM people p LEFT JOIN taken_login t ON t.k = lower(p.stem)),
c AS (SELECT s.*, coalesce(t.mx, 0) + row_number() OVER (PARTITION BY lower(s.display_name) ORDER BY s.id) AS cord
      FROM s LEFT JOIN taken_cn t ON t.k = lower(s.display_name))
SELECT id, display_name, sn, given_name,
       CASE WHEN cord = 1 THEN display_name ELSE display_name || CAST(cord AS VARCHAR) END AS cn,
       CASE WHEN ord = 1 THEN stem ELSE stem || CAST(ord AS VARCHAR) END AS san
FROM c
"""

GROUP_CTES = f"""
{ENTRY_CTES.strip()},
linked AS (
  SELECT g.dn, 'dept' AS kind, d.id AS unit_id, g.gname, d.description AS unit_label
  FROM ad_groups g JOIN department_san s ON s.san = g.san JOIN departments d ON d.id = s.department_id
  UNION ALL
  SELECT g.dn, 'post', p.id, g.gname, p.description
  FROM ad_groups g JOIN post_san s ON s.san = g.san JOIN posts p ON p.id = s.post_id),
relabels AS (
  SELECT dn, kind, unit_label AS label FROM linked
  WHERE lower(replace(gname, ' ', '')) <> lower(replace(unit_label, ' ', ''))),
rl_targets AS (
  SELECT r.dn, r.label, a.attr FROM relabels r, (VALUES ('displayname'), ('description')) a(attr)),
rl_current AS (
  SELECT DISTINCT dn, attr, val FROM dir_entries
  WHERE dn IS NOT NULL AND attr IN ('displayname', 'description')),
rl_changes AS (
  SELECT DISTINCT * FROM (
    SELECT t.dn, t.attr, 'delete' AS op, c.val FROM rl_targets t
    JOIN rl_current c ON c.dn = t.dn AND c.attr = t.attr WHERE c.val <> t.label
    UNION ALL
    SELECT t.dn, t.attr, 'add', t.label FROM rl_targets t
    WHERE NOT EXISTS (SELECT 1 FROM rl_current c WHERE c.dn = t.dn AND c.attr = t.attr AND c.val = t.label))),
known_dn AS (SELECT DISTINCT lower(dn) AS k FROM dir_entries WHERE dn IS NOT NULL),
known_login AS (SELECT DISTINCT lower(val) AS k FROM dir_entries WHERE attr = 'samaccountname'),
dept_plan AS (
  SELECT id, 'dept' || id AS san, 'CN=dept' || id || ',{DEPT_OU}' AS dn, description AS label
  FROM departments WHERE id NOT IN (SELECT department_id FROM department_san) AND id <> '000000900'),
post_plan AS (
  SELECT id, 'post' || id AS san, 'CN=post' || id || ',{POST_OU}' AS dn, trim(description, ' ') AS label
  FROM posts WHERE id NOT IN (SELECT post_id FROM post_san)),
dept_groups AS (
  SELECT *, CASE WHEN lower(dn) IN (SELECT k FROM known_dn) THEN 'dn_exists'
                 WHEN lower(san) IN (SELECT k FROM known_login) THEN 'login_exists'
                 ELSE 'accepted' END AS outcome FROM dept_plan),
post_groups AS (
  SELECT *, CASE WHEN lower(dn) IN (SELECT k FROM known_dn) THEN 'dn_exists'
                 WHEN lower(san) IN (SELECT k FROM known_login) THEN 'login_exists'
                 ELSE 'accepted' END AS outcome FROM post_plan),
new_groups AS (
  SELECT * FROM dept_groups WHERE outcome = 'accepted'
  UNION ALL SELECT * FROM post_groups WHERE outcome = 'accepted'),
group_rows AS (
  SELECT dn, 'objectclass' AS attr, 0 AS pos, 'top' AS val FROM new_groups
  UNION ALL SELECT dn, 'objectclass', 1, 'group' FROM new_groups
  UNION ALL SELECT dn, 'cn', 0, san FROM new_groups
  UNION ALL SELECT dn, 'name', 0, san FROM new_groups
  UNION ALL SELECT dn, 'samaccountname', 0, san FROM new_groups
  UNION ALL SELECT dn, 'displayname', 0, label FROM new_groups WHERE label IS NOT NULL
  UNION ALL SELECT dn, 'description', 0, label FROM new_groups WHERE label IS NOT NULL),
active_emp AS (SELECT * FROM employees WHERE {ACTIVE}),
dept_members AS (
  SELECT DISTINCT g.dn, st.member
  FROM (SELECT * FROM ad_groups WHERE ends_with(lower(dn), lower('{DEPT_OU}'))) g
  LEFT JOIN (
    SELECT ds.san, u.distinguished_name AS member
    FROM department_san ds JOIN departments d ON d.id = ds.department_id
    JOIN active_emp e ON e.current_department_id = d.id
    JOIN person_san ps ON ps.person_id = e.person_id
    JOIN ad_users u ON u.san = ps.san) st ON st.san = g.san),
post_members AS (
  SELECT DISTINCT g.dn, st.member
  FROM (SELECT * FROM ad_groups WHERE ends_with(lower(dn), lower('{POST_OU}'))) g
  LEFT JOIN (
    SELECT pts.san, u.distinguished_name AS member
    FROM post_san pts JOIN posts p ON p.id = pts.post_id
    JOIN active_emp e ON e.current_post_id = p.id
    JOIN person_san ps ON ps.person_id = e.person_id
    JOIN ad_users u ON u.san = ps.san) st ON st.san = g.san),
desired AS (SELECT * FROM dept_members UNION ALL SELECT * FROM post_members),
cur_members AS (
  SELECT DISTINCT dn, val AS member FROM dir_entries
  WHERE attr = 'member' AND dn IN (SELECT dn FROM desired)),
mem_changes AS (
  SELECT dn, 'member' AS attr, 'add' AS op, member AS val
  FROM (SELECT DISTINCT dn, member FROM desired WHERE member IS NOT NULL) d
  WHERE NOT EXISTS (SELECT 1 FROM cur_members c WHERE c.dn = d.dn AND c.member = d.member)
  UNION ALL
  SELECT dn, 'member', 'delete', member FROM cur_members c
  WHERE NOT EXISTS (SELECT 1 FROM desired d WHERE d.dn = c.dn AND d.member = c.member))
"""


def with_groups(select: str) -> str:
    return f"WITH {GROUP_CTES.strip()}\n{select}"


LINKED_GROUPS = with_groups("SELECT * FROM linked")
PLAN_GROUP_RELABELS = with_groups("SELECT * FROM relabels")
RELABEL_CHANGES = with_groups("SELECT * FROM rl_changes")
PLAN_DEPARTMENT_GROUPS = with_groups("SELECT id, san, dn, label, outcome FROM dept_groups")
PLAN_POST_GROUPS = with_groups("SELECT id, san, dn, label, outcome FROM post_groups")
NEW_GROUP_ENTRIES = with_groups("SELECT dn, attr, CAST(pos AS INTEGER) AS pos, val FROM group_rows")
GROUP_LINKS_TO_APPEND = with_groups("""
SELECT 'dept' AS kind, san, id AS unit_id FROM dept_groups WHERE outcome = 'accepted'
UNION ALL SELECT 'post', san, id FROM post_groups WHERE outcome = 'accepted'
""")
MISSING_LINK_GROUPS = with_groups("""
SELECT 'dept' AS kind, san, department_id AS unit_id FROM department_san
WHERE san NOT IN (SELECT san FROM ad_groups)
UNION ALL
SELECT 'post', san, post_id FROM post_san WHERE san NOT IN (SELECT san FROM ad_groups)
""")
STAFF_ACCOUNTS = with_groups("""
SELECT DISTINCT ds.department_id, e.person_id, u.distinguished_name
FROM department_san ds JOIN departments d ON d.id = ds.department_id
JOIN active_emp e ON e.current_department_id = d.id
JOIN person_san ps ON ps.person_id = e.person_id
JOIN ad_users u ON u.san = ps.san
""")
DEPARTMENT_MEMBERSHIP = with_groups("SELECT * FROM dept_members")
POST_MEMBERSHIP = with_groups("SELECT * FROM post_members")
MEMBERSHIP_CHANGES = with_groups("SELECT * FROM mem_changes")
MEMBER_LISTS = with_groups("""
SELECT dn, coalesce(list_sort(list(DISTINCT member) FILTER (WHERE member IS NOT NULL)), []::VARCHAR[]) AS members,
       count(DISTINCT member) AS n_members
FROM desired GROUP BY dn
""")
ORDER_MEMBERSHIPS = with_groups(
    "SELECT dn, member, row_number() OVER (ORDER BY dn ASC, member ASC NULLS LAST) AS position FROM desired")
MEMBER_COUNT_REPORT = with_groups("""
SELECT g.dn,
       (SELECT count(DISTINCT val) FROM dir_entries m WHERE m.attr = 'member' AND m.dn = g.dn) AS current,
       (SELECT count(DISTINCT member) FROM desired d WHERE d.dn = g.dn) AS desired,
       (SELECT count(*) FROM mem_changes c WHERE c.dn = g.dn AND c.op = 'add') AS adds,
       (SELECT count(*) FROM mem_changes c WHERE c.dn = g.dn AND c.op = 'delete') AS deletes
FROM (SELECT DISTINCT dn FROM desired) g
""")
RUN_CHANGES = with_groups("SELECT DISTINCT * FROM (SELECT * FROM rl_changes UNION ALL SELECT * FROM mem_changes)")
DIRECTORY_AFTER_CHANGES = with_groups("""
SELECT DISTINCT * FROM (
  SELECT * FROM (SELECT DISTINCT dn, attr, val FROM dir_entries WHERE dn IS NOT NULL) b
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT * FROM rl_changes UNION ALL SELECT * FROM mem_changes) x
    WHERE x.op = 'delete' AND x.dn = b.dn AND x.attr = b.attr AND x.val = b.val)
  UNION ALL
  SELECT dn, attr, val FROM (SELECT * FROM rl_changes UNION ALL SELECT * FROM mem_changes) x
  WHERE x.op = 'add' AND x.dn IN (SELECT dn FROM dir_entries WHERE dn IS NOT NULL))
""")

RUN_CTES = f"""
{PLAN_CTES.strip()},
{USER_ENTRY_ROWS.strip()},
{GROUP_CTES.strip().replace(ENTRY_CTES.strip() + ",", "", 1)}
"""

RUN_REJECTS = f"""
WITH {RUN_CTES.strip()}
SELECT 'user' AS kind, id AS source_id, dn, outcome AS reason FROM admit WHERE outcome <> 'accepted'
UNION ALL SELECT 'dept', id, dn, outcome FROM dept_groups WHERE outcome <> 'accepted'
UNION ALL SELECT 'post', id, dn, outcome FROM post_groups WHERE outcome <> 'accepted'
"""

DIRECTORY_AFTER_ADDS = f"""
WITH {RUN_CTES.strip()}
SELECT DISTINCT * FROM (
  SELECT dn, attr, val FROM dir_entries WHERE dn IS NOT NULL
  UNION ALL SELECT dn, attr, val FROM user_rows
  UNION ALL SELECT dn, attr, val FROM group_rows)
"""

PENDING_RENAMES = f"""
WITH {ENTRY_CTES.strip()}
SELECT DISTINCT l.person_id, l.san, u.distinguished_name, u.display_name,
       {trimmed('p.description')} AS hr_display_name
FROM (SELECT DISTINCT san, person_id FROM person_san) l
JOIN ad_users u ON u.san = l.san
JOIN persons p ON p.id = l.person_id
WHERE {trimmed('p.description')} <> ''
  AND u.display_name NOT IN (SELECT {trimmed('q.description')} FROM persons q WHERE q.id = l.person_id AND {trimmed('q.description')} <> '')
"""

SECOND_LOGINS = f"""
WITH {ENTRY_CTES.strip()}
SELECT person_id, count(*) AS accounts, min(san) AS first_login, max(san) AS last_login
FROM (SELECT DISTINCT person_id, san FROM person_san WHERE san IN (SELECT san FROM ad_users))
GROUP BY person_id HAVING count(*) >= 2
"""

GROUP_LABEL_CLASHES = """
SELECT kind, label_key, count(*) AS units FROM (
  SELECT DISTINCT 'dept' AS kind, id, lower(replace(description, ' ', '')) AS label_key
  FROM departments WHERE description IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'post', id, lower(replace(description, ' ', '')) FROM posts WHERE description IS NOT NULL)
GROUP BY kind, label_key HAVING count(*) >= 2
"""


def staffed_pairs_sql(employees: str) -> str:
    """Group DN, member, and the dates of each employment in ``employees`` that puts the member into the group."""
    one = """
SELECT g.dn, u.distinguished_name AS member, e.recept_date, e.leave_date
FROM {links} l JOIN {units} x ON x.id = l.{key} JOIN {employees} e ON e.{col} = x.id
JOIN ad_groups g ON g.san = l.san AND ends_with(lower(g.dn), lower('{ou}'))
JOIN person_san ps ON ps.person_id = e.person_id JOIN ad_users u ON u.san = ps.san"""
    return (one.format(links="department_san", units="departments", key="department_id", col="current_department_id", ou=DEPT_OU, employees=employees)
            + "\nUNION\n" + one.format(links="post_san", units="posts", key="post_id", col="current_post_id", ou=POST_OU, employees=employees))


MEMBERSHIP_FORECAST = f"""
WITH {ENTRY_CTES.strip()},
terms AS ({staffed_pairs_sql('employees')}),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-09-01', DATE '2025-11-30', INTERVAL 1 DAY) t(d)),
held AS (SELECT DISTINCT dn, member, day FROM terms JOIN days ON leave_date IS NULL OR (recept_date <= day AND day <= leave_date))
SELECT coalesce(a.dn, b.dn) AS dn, coalesce(a.member, b.member) AS member, coalesce(a.day, b.day) AS day,
       CASE WHEN b.dn IS NULL THEN 'add' ELSE 'delete' END AS op
FROM (SELECT * FROM held WHERE day > DATE '2025-09-01') a
FULL JOIN (SELECT dn, member, CAST(day + 1 AS DATE) AS day FROM held WHERE day < DATE '2025-11-30') b
  ON a.dn = b.dn AND a.member = b.member AND a.day = b.day
WHERE a.dn IS NULL OR b.dn IS NULL
"""

COMMIT_LINKS = f"""
WITH {RUN_CTES.strip()},
old AS (
  SELECT 'person' AS kind, san, person_id AS source_id FROM person_san
  UNION SELECT 'dept', san, department_id FROM department_san UNION SELECT 'post', san, post_id FROM post_san),
new AS (
  SELECT 'person' AS kind, san, id AS source_id FROM acc WHERE id NOT IN (SELECT person_id FROM person_san)
  UNION SELECT 'dept', san, id FROM dept_groups WHERE outcome = 'accepted'
  UNION SELECT 'post', san, id FROM post_groups WHERE outcome = 'accepted')
SELECT *, CAST(0 AS INTEGER) AS version FROM old
UNION ALL SELECT *, 1 FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
"""
