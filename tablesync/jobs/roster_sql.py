"""Reference SQL (DuckDB dialect) for the roster jobs, over tables named roster_src and roster_dst.

Each constant states what one job returns, written independently of the
Spark plan, so tests can compare the two. Row comparison is NULL-safe
(``IS DISTINCT FROM``); strings compare exactly.
"""

# The 14 columns both roster tables share, in roster_dst's order.
PAYLOAD = ["first_name", "last_name", "department", "job_title", "manager_no", "hire_date", "salary", "fte",
           "email", "is_active", "updated_at", "skills", "address", "notes"]
_P = ", ".join(PAYLOAD)


def _cols(alias: str) -> str:
    return ", ".join(f"{alias}.{c}" for c in PAYLOAD)


def _row_differs(a: str, b: str) -> str:
    return f"ROW({_cols(a)}) IS DISTINCT FROM ROW({_cols(b)})"


# Good source keys (no NULL part, one distinct row), and the three kinds of change.
PLAN_CTE = f"""
WITH s AS (SELECT DISTINCT org_code, person_no, {_P} FROM roster_src),
k AS (SELECT org_code, person_no, count(*) AS n FROM s GROUP BY org_code, person_no),
good AS (
  SELECT s.* FROM s JOIN k ON s.org_code = k.org_code AND s.person_no = k.person_no WHERE k.n = 1
),
changes AS (
  SELECT 'insert' AS op, g.org_code, g.person_no FROM good g
  WHERE NOT EXISTS (SELECT 1 FROM roster_dst d WHERE d.org_code = g.org_code AND d.person_no = g.person_no)
  UNION ALL
  SELECT 'update', g.org_code, g.person_no FROM good g
  JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
  WHERE {_row_differs('g', 'd')}
  UNION ALL
  SELECT 'delete', d.org_code, d.person_no FROM roster_dst d
  WHERE NOT EXISTS (SELECT 1 FROM roster_src x WHERE x.org_code = d.org_code AND x.person_no = d.person_no)
),
counts AS (
  SELECT count(*) FILTER (WHERE op = 'insert') AS inserts,
         count(*) FILTER (WHERE op = 'update') AS updates,
         count(*) FILTER (WHERE op = 'delete') AS deletes
  FROM changes
)
"""

_MSG = ("'  Rows deleted:' || deletes || ' ' || chr(13) || '  Rows inserted:' || inserts || ' ' || chr(13) "
        "|| '  Rows updated:' || updates || ' ' || chr(13)")

ROSTER_CLASSIFIED_CHANGES_SQL = PLAN_CTE + "SELECT org_code, person_no, op FROM changes"

ROSTER_SYNC_REPORT_SQL = PLAN_CTE + f"""
SELECT 0 AS rc, 'ok' AS reason, {_MSG} AS msg, inserts, updates, deletes FROM counts
"""

ROSTER_SYNC_DELETE_LIMIT_SQL = PLAN_CTE + f"""
SELECT CASE WHEN deletes > 0 THEN -2 ELSE 0 END AS rc,
       CASE WHEN deletes > 0 THEN 'too_many_deletes' ELSE 'ok' END AS reason,
       CASE WHEN deletes > 0 THEN deletes || ' deletes planned, limit 0' ELSE {_MSG} END AS msg,
       CASE WHEN deletes > 0 THEN 0 ELSE inserts END AS inserts,
       CASE WHEN deletes > 0 THEN 0 ELSE updates END AS updates,
       CASE WHEN deletes > 0 THEN 0 ELSE deletes END AS deletes
FROM counts
"""

ROSTER_SYNC_STRICT_SQL = PLAN_CTE + f""",
bad AS (SELECT count(*) AS n FROM k WHERE n > 1 OR org_code IS NULL OR person_no IS NULL)
SELECT CASE WHEN bad.n > 0 THEN -3 ELSE 0 END AS rc,
       CASE WHEN bad.n > 0 THEN 'bad_key' ELSE 'ok' END AS reason,
       CASE WHEN bad.n > 0 THEN bad.n || ' source keys are NULL or ambiguous' ELSE {_MSG} END AS msg,
       CASE WHEN bad.n > 0 THEN 0 ELSE inserts END AS inserts,
       CASE WHEN bad.n > 0 THEN 0 ELSE updates END AS updates,
       CASE WHEN bad.n > 0 THEN 0 ELSE deletes END AS deletes
FROM counts, bad
"""

ROSTER_INITIAL_LOAD_SQL = PLAN_CTE + """
SELECT 0 AS rc, 'ok' AS reason,
       '  Rows deleted:0 ' || chr(13) || '  Rows inserted:' || count(*) || ' ' || chr(13) || '  Rows updated:0 ' || chr(13)
         AS msg,
       count(*) AS inserts, 0::BIGINT AS updates, 0::BIGINT AS deletes
FROM good
"""

ROSTER_RESYNC_NOOP_SQL = """
SELECT 0 AS rc, 'ok' AS reason,
       '  Rows deleted:0 ' || chr(13) || '  Rows inserted:0 ' || chr(13) || '  Rows updated:0 ' || chr(13) AS msg,
       0::BIGINT AS inserts, 0::BIGINT AS updates, 0::BIGINT AS deletes
"""

ROSTER_CHANGES_BY_ORG_SQL = PLAN_CTE + """
SELECT org_code,
       count(*) FILTER (WHERE op = 'insert') AS inserts,
       count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM changes GROUP BY org_code
"""

ROSTER_CHANGE_SET_SQL = PLAN_CTE + f"""
SELECT c.op, c.org_code, c.person_no, {_cols('g')}
FROM changes c LEFT JOIN good g
  ON c.op <> 'delete' AND g.org_code = c.org_code AND g.person_no = c.person_no
"""

_CHANGED_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN g.{c} IS DISTINCT FROM d.{c} THEN '{c}' END" for c in sorted(PAYLOAD)) + "], lambda x: x IS NOT NULL)"

ROSTER_CHANGED_COLUMNS_SQL = PLAN_CTE + f"""
SELECT g.org_code, g.person_no, {_CHANGED_LIST} AS changed_columns
FROM good g JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
WHERE {_row_differs('g', 'd')}
"""

ROSTER_COLUMN_CHANGE_COUNTS_SQL = PLAN_CTE + ", upd AS (SELECT " + ", ".join(
    [f"g.{c} AS n_{c}, d.{c} AS o_{c}" for c in PAYLOAD]) + f"""
  FROM good g JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
  WHERE {_row_differs('g', 'd')})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE n_{c} IS DISTINCT FROM o_{c}) AS changed, "
    f"count(*) FILTER (WHERE n_{c} IS NULL AND o_{c} IS NOT NULL) AS to_null, "
    f"count(*) FILTER (WHERE n_{c} IS NOT NULL AND o_{c} IS NULL) AS from_null FROM upd" for c in PAYLOAD)

ROSTER_KEY_MOVES_SQL = PLAN_CTE + """
SELECT DISTINCT a.person_no, a.org_code AS from_org_code, b.org_code AS to_org_code
FROM changes a JOIN changes b ON a.person_no = b.person_no
WHERE a.op = 'delete' AND b.op = 'insert'
"""

ROSTER_LATE_SOURCE_ROWS_SQL = PLAN_CTE + f"""
SELECT g.org_code, g.person_no, g.updated_at AS source_updated_at, d.updated_at AS destination_updated_at
FROM good g JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
WHERE {_row_differs('g', 'd')} AND g.updated_at < d.updated_at
"""

_KEY_CHECK = """
SELECT org_code, person_no, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CASE WHEN org_code IS NULL OR person_no IS NULL THEN 'null_key'
            WHEN count(*) > 1 THEN 'conflict' ELSE 'repeat' END AS reason
FROM (SELECT org_code, person_no, {p}, count(*) AS c FROM {t} GROUP BY ALL) t
GROUP BY org_code, person_no
HAVING org_code IS NULL OR person_no IS NULL OR sum(c) > 1
"""

ROSTER_KEY_VIOLATIONS_SQL = _KEY_CHECK.format(p=_P, t="roster_src")
ROSTER_DESTINATION_KEY_CHECK_SQL = _KEY_CHECK.format(p=_P, t="roster_dst")

ROSTER_BAD_KEY_QUARANTINE_SQL = PLAN_CTE + """
SELECT r.*, CASE WHEN r.org_code IS NULL OR r.person_no IS NULL THEN 'null_key' ELSE 'conflict' END AS reason
FROM roster_src r
WHERE r.org_code IS NULL OR r.person_no IS NULL
   OR EXISTS (SELECT 1 FROM k WHERE k.n > 1 AND k.org_code = r.org_code AND k.person_no = r.person_no)
"""

ROSTER_ROWS_NOT_IN_DESTINATION_SQL = f"""
SELECT org_code, person_no, {_P} FROM roster_src
EXCEPT
SELECT org_code, person_no, {_P} FROM roster_dst
"""

ROSTER_ROWS_NOT_IN_SOURCE_SQL = f"""
SELECT org_code, person_no, {_P} FROM roster_dst
EXCEPT
SELECT org_code, person_no, {_P} FROM roster_src
"""

ROSTER_TAGGED_DIFF_SQL = f"""
SELECT 'source' AS side, * FROM ({ROSTER_ROWS_NOT_IN_DESTINATION_SQL}) a
UNION ALL
SELECT 'destination' AS side, * FROM ({ROSTER_ROWS_NOT_IN_SOURCE_SQL}) b
"""

ROSTER_GUARD_NONEMPTY_SQL = """
SELECT count(*) >= 1 AS ok, CASE WHEN count(*) >= 1 THEN 0 ELSE -4 END AS rc,
       CASE WHEN count(*) >= 1 THEN 'ok' ELSE 'empty_source' END AS reason, count(*) AS measured
FROM roster_src
"""

ROSTER_GUARD_DELETES_SQL = PLAN_CTE + """
SELECT deletes <= 1000 AS ok, CASE WHEN deletes <= 1000 THEN 0 ELSE -2 END AS rc,
       CASE WHEN deletes <= 1000 THEN 'ok' ELSE 'too_many_deletes' END AS reason, deletes AS measured
FROM counts
"""

ROSTER_READ_WITH_SCHEMA_SQL = "SELECT * FROM roster_src"

ROSTER_APPLY_DELETES_SQL = """
SELECT d.* FROM roster_dst d
WHERE EXISTS (SELECT 1 FROM roster_src s WHERE s.org_code = d.org_code AND s.person_no = d.person_no)
"""

_INSERTED_ROWS = f"""
SELECT g.org_code, g.person_no, {_cols('g')}, {{cost_center}} AS cost_center, CAST(NULL AS TIMESTAMPTZ) AS loaded_at
FROM good g
WHERE NOT EXISTS (SELECT 1 FROM roster_dst d WHERE d.org_code = g.org_code AND d.person_no = g.person_no)
"""

ROSTER_APPLY_INSERTS_SQL = PLAN_CTE + "SELECT * FROM roster_dst UNION ALL " + _INSERTED_ROWS.format(
    cost_center="CAST(NULL AS VARCHAR)")

_UPDATED = ", ".join(f"CASE WHEN u.upd THEN g.{c} ELSE d.{c} END AS {c}" for c in PAYLOAD)

_UPDATED_ROWS = PLAN_CTE + f""",
u AS (
  SELECT g.org_code, g.person_no, TRUE AS upd FROM good g
  JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
  WHERE {_row_differs('g', 'd')}
),
updated AS (
  SELECT d.org_code, d.person_no, {_UPDATED}, d.cost_center, d.loaded_at
  FROM roster_dst d
  LEFT JOIN u ON u.org_code = d.org_code AND u.person_no = d.person_no
  LEFT JOIN good g ON u.upd AND g.org_code = d.org_code AND g.person_no = d.person_no
)
"""

ROSTER_APPLY_UPDATES_SQL = _UPDATED_ROWS + "SELECT * FROM updated"

_SYNCED = _UPDATED_ROWS + """
SELECT * FROM updated x
WHERE EXISTS (SELECT 1 FROM roster_src s WHERE s.org_code = x.org_code AND s.person_no = x.person_no)
UNION ALL
"""

ROSTER_SYNC_SQL = _SYNCED + _INSERTED_ROWS.format(cost_center="CAST(NULL AS VARCHAR)")
ROSTER_SYNC_WITH_DEFAULTS_SQL = _SYNCED + _INSERTED_ROWS.format(cost_center="'UNASSIGNED'")

# Case and trailing spaces folded in every top-level string, keys included.
_TEXT = {"org_code", "first_name", "last_name", "department", "job_title", "email", "notes"}


def _folded(table: str) -> str:
    cols = []
    for c in ["org_code", "person_no"] + PAYLOAD:
        cols.append(f"lower(rtrim({c}, ' ')) AS {c}" if c in _TEXT else c)
    return f"SELECT DISTINCT {', '.join(cols)} FROM {table}"


ROSTER_COLLATED_SYNC_COUNTS_SQL = PLAN_CTE.replace(
    "WITH s AS (SELECT DISTINCT org_code, person_no, " + _P + " FROM roster_src),",
    f"WITH src_f AS ({_folded('roster_src')}), dst_f AS ({_folded('roster_dst')}),\n"
    "s AS (SELECT * FROM src_f),"
).replace("roster_dst d", "dst_f d").replace("roster_src x", "src_f x") + """
SELECT inserts, updates, deletes FROM counts
"""

ROSTER_MANAGER_ORPHANS_SQL = f"""
WITH synced AS ({ROSTER_SYNC_SQL})
SELECT org_code, person_no, manager_no FROM synced x
WHERE manager_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM synced y WHERE y.person_no = x.manager_no)
"""

# The head-office slice synced alone; rows of other organisations stay as they are.
_HQ = "'ORG-HQ'"
_SCOPED = ROSTER_SYNC_SQL.replace(
    "WITH s AS",
    "WITH s AS", 1,
).replace("FROM roster_src", "FROM hq_src").replace("FROM roster_dst", "FROM hq_dst").replace(
    "JOIN roster_dst", "JOIN hq_dst").replace(
    "WITH s AS",
    f"WITH hq_src AS (SELECT * FROM roster_src WHERE org_code = {_HQ}),\n"
    f"hq_dst AS (SELECT * FROM roster_dst WHERE org_code = {_HQ}),\ns AS", 1)

ROSTER_SCOPED_SYNC_SQL = f"""
WITH synced AS ({_SCOPED})
SELECT * FROM synced
UNION ALL
SELECT * FROM roster_dst WHERE org_code <> {_HQ}
"""

ROSTER_STALE_COPY_AGE_SQL = PLAN_CTE + f"""
, m AS (
  SELECT g.org_code, ({_row_differs('g', 'd')}) AS upd,
         CASE WHEN g.updated_at > d.loaded_at
              THEN floor((epoch_us(g.updated_at) - epoch_us(d.loaded_at)) / 1000000) END AS lag
  FROM good g JOIN roster_dst d ON d.org_code = g.org_code AND d.person_no = g.person_no
)
SELECT org_code, count(*) AS matched_persons, count(*) FILTER (WHERE upd) AS updated_persons,
       count(lag) AS stale_persons, CAST(max(lag) AS BIGINT) AS max_lag_seconds,
       CAST(sum(lag) AS BIGINT) AS total_lag_seconds
FROM m GROUP BY org_code
"""
