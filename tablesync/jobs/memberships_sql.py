"""Reference SQL (DuckDB dialect) for the link-table jobs, over memberships_src and memberships_dst."""

_CHANGES = """
WITH good AS (
  SELECT DISTINCT person_no, group_code FROM memberships_src WHERE person_no IS NOT NULL AND group_code IS NOT NULL
),
inserts AS (
  SELECT g.person_no, g.group_code FROM good g
  WHERE NOT EXISTS (SELECT 1 FROM memberships_dst d WHERE d.person_no = g.person_no AND d.group_code = g.group_code)
),
deletes AS (
  SELECT d.person_no, d.group_code FROM memberships_dst d
  WHERE NOT EXISTS (SELECT 1 FROM memberships_src s WHERE s.person_no = d.person_no AND s.group_code = d.group_code)
)
"""

MEMBERSHIPS_SYNC_SQL = _CHANGES + """
SELECT d.* FROM memberships_dst d
WHERE NOT EXISTS (SELECT 1 FROM deletes x WHERE x.person_no = d.person_no AND x.group_code = d.group_code)
UNION ALL
SELECT person_no, group_code, CAST(NULL AS TIMESTAMPTZ) AS granted_at FROM inserts
"""

MEMBERSHIPS_SYNC_REPORT_SQL = _CHANGES + """
SELECT 0 AS rc, 'ok' AS reason,
       '  Rows deleted:' || d || ' ' || chr(13) || '  Rows inserted:' || i || ' ' || chr(13)
       || '  Rows updated:0 ' || chr(13) AS msg,
       i AS inserts, 0::BIGINT AS updates, d AS deletes
FROM (SELECT (SELECT count(*) FROM inserts) AS i, (SELECT count(*) FROM deletes) AS d)
"""

MEMBERSHIPS_CHANGES_BY_GROUP_SQL = _CHANGES + """
SELECT group_code, count(*) FILTER (WHERE op = 'insert') AS inserts, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT group_code, 'insert' AS op FROM inserts UNION ALL SELECT group_code, 'delete' AS op FROM deletes) c
GROUP BY group_code
"""

MEMBERSHIPS_KEY_VIOLATIONS_SQL = """
SELECT person_no, group_code, count(*) AS row_count,
       CASE WHEN person_no IS NULL OR group_code IS NULL THEN 'null_key' ELSE 'repeat' END AS reason
FROM memberships_src
GROUP BY person_no, group_code
HAVING person_no IS NULL OR group_code IS NULL OR count(*) > 1
"""

MEMBERSHIPS_ORPHAN_LINKS_SQL = """
SELECT person_no, group_code, count(*) AS copies
FROM memberships_src m
WHERE person_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster_src r WHERE r.person_no = m.person_no)
GROUP BY person_no, group_code
"""
