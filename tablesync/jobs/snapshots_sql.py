"""Reference SQL (DuckDB dialect) for the snapshot checks, over roster_snapshots."""

SNAPSHOT_COMPLETENESS_CHECK_SQL = """
WITH keys AS (
  SELECT DISTINCT snap_no, org_code, person_no FROM roster_snapshots WHERE org_code IS NOT NULL AND person_no IS NOT NULL
),
sizes AS (
  SELECT s.snap_no, s.rows, COALESCE(k.n, 0) AS distinct_keys
  FROM (SELECT snap_no, count(*) AS rows FROM roster_snapshots GROUP BY snap_no) s
  LEFT JOIN (SELECT snap_no, count(*) AS n FROM keys GROUP BY snap_no) k ON k.snap_no = s.snap_no
),
prev AS (
  SELECT a.snap_no, (SELECT max(b.snap_no) FROM sizes b WHERE b.snap_no < a.snap_no) AS prev_no FROM sizes a
),
missing AS (
  SELECT p.snap_no, count(k.person_no) AS n
  FROM prev p LEFT JOIN keys k ON k.snap_no = p.prev_no
  WHERE p.prev_no IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keys x WHERE x.snap_no = p.snap_no AND x.org_code = k.org_code
                    AND x.person_no = k.person_no)
  GROUP BY p.snap_no
)
SELECT s.snap_no, s.rows, s.distinct_keys,
       CASE WHEN p.prev_no IS NULL THEN NULL ELSE COALESCE(m.n, 0) END AS missing_from_previous,
       CASE WHEN p.prev_no IS NULL THEN NULL ELSE COALESCE(m.n, 0) / NULLIF(ps.distinct_keys, 0) END AS missing_share,
       COALESCE(CASE WHEN p.prev_no IS NULL THEN FALSE ELSE COALESCE(m.n, 0) / NULLIF(ps.distinct_keys, 0) > 0.2 END,
                FALSE) AS partial
FROM sizes s JOIN prev p ON p.snap_no = s.snap_no
LEFT JOIN sizes ps ON ps.snap_no = p.prev_no
LEFT JOIN missing m ON m.snap_no = s.snap_no
"""
