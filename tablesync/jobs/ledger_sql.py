"""Reference SQL (DuckDB dialect) for the ledger jobs, over tables named ledger_src and ledger_dst.

Rows match by the eight payload columns; GROUP BY treats NULLs as equal, and
``sum`` is cast back to BIGINT because DuckDB widens it.
"""

# The ledger payload: every column but the surrogate id and the import batch, in ledger_dst's order.
PAYLOAD = ["account_code", "posting_date", "amount", "currency", "description", "counterparty", "reference_no",
           "recorded_at"]
_P = ", ".join(PAYLOAD)
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in PAYLOAD)


def _groups(scope: str = "TRUE") -> str:
    return f"""
groups AS (
  SELECT {_P}, CAST(sum(sc) AS BIGINT) AS source_copies, CAST(sum(dc) AS BIGINT) AS destination_copies,
         max(entry_id) AS entry_id
  FROM (SELECT {_P}, 1 AS sc, 0 AS dc, CAST(NULL AS BIGINT) AS entry_id FROM ledger_src WHERE {scope}
        UNION ALL
        SELECT {_P}, 0 AS sc, 1 AS dc, entry_id FROM ledger_dst WHERE {scope}) u
  GROUP BY {_P}
)"""


_SYNC_CTE = "WITH" + _groups() + """,
deletes AS (SELECT entry_id FROM groups WHERE source_copies = 0 AND destination_copies = 1),
survivors AS (SELECT * FROM ledger_dst WHERE entry_id NOT IN (SELECT entry_id FROM deletes)),
top AS (SELECT COALESCE(max(entry_id), 0) AS m FROM survivors),
inserts AS (
  SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY """ + _ORDER + f""") AS entry_id, {_P}
  FROM groups WHERE destination_copies = 0
),
counts AS (
  SELECT (SELECT count(*) FROM inserts) AS inserts, (SELECT count(*) FROM deletes) AS deletes,
         (SELECT count(*) FROM groups WHERE source_copies > 1) AS src_rep,
         (SELECT count(*) FROM groups WHERE destination_copies > 1) AS dst_rep
)
"""

_MSG = ("'  Rows deleted:' || deletes || ' ' || chr(13) || '  Rows inserted:' || inserts || ' ' || chr(13) "
        "|| '  Rows updated:0 ' || chr(13) || CASE WHEN dst_rep > 0 "
        "THEN '  Destination payloads repeated:' || dst_rep || ' ' || chr(13) ELSE '' END")

LEDGER_SYNC_SQL = _SYNC_CTE + """
SELECT * FROM survivors
UNION ALL
SELECT entry_id, """ + _P + """, CAST(NULL AS VARCHAR) AS import_batch FROM inserts
"""

LEDGER_SYNC_REPORT_SQL = _SYNC_CTE + f"""
SELECT 0 AS rc, 'ok' AS reason, {_MSG} AS msg, inserts, 0::BIGINT AS updates, deletes FROM counts
"""

LEDGER_SYNC_STRICT_SQL = _SYNC_CTE + f"""
SELECT CASE WHEN src_rep > 0 THEN -3 ELSE 0 END AS rc,
       CASE WHEN src_rep > 0 THEN 'duplicate_rows' ELSE 'ok' END AS reason,
       CASE WHEN src_rep > 0 THEN src_rep || ' payloads occur more than once in the source' ELSE {_MSG} END AS msg,
       CASE WHEN src_rep > 0 THEN 0 ELSE inserts END AS inserts, 0::BIGINT AS updates,
       CASE WHEN src_rep > 0 THEN 0 ELSE deletes END AS deletes
FROM counts
"""

LEDGER_SYNC_DELETE_LIMIT_SQL = _SYNC_CTE + f"""
SELECT CASE WHEN deletes > 0 THEN -2 ELSE 0 END AS rc,
       CASE WHEN deletes > 0 THEN 'too_many_deletes' ELSE 'ok' END AS reason,
       CASE WHEN deletes > 0 THEN deletes || ' deletes planned, limit 0' ELSE {_MSG} END AS msg,
       CASE WHEN deletes > 0 THEN 0 ELSE inserts END AS inserts, 0::BIGINT AS updates,
       CASE WHEN deletes > 0 THEN 0 ELSE deletes END AS deletes
FROM counts
"""

LEDGER_RESYNC_NOOP_SQL = _SYNC_CTE + """
SELECT 0 AS rc, 'ok' AS reason,
       '  Rows deleted:0 ' || chr(13) || '  Rows inserted:0 ' || chr(13) || '  Rows updated:0 ' || chr(13)
       || CASE WHEN dst_rep > 0 THEN '  Destination payloads repeated:' || dst_rep || ' ' || chr(13) ELSE '' END AS msg,
       0::BIGINT AS inserts, 0::BIGINT AS updates, 0::BIGINT AS deletes
FROM counts
"""

LEDGER_INSERT_WITH_IDS_SQL = _SYNC_CTE + "SELECT * FROM inserts"

LEDGER_DELETE_BY_ID_SQL = _SYNC_CTE + "SELECT * FROM survivors"

LEDGER_INITIAL_LOAD_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS entry_id, {_P}
FROM (SELECT DISTINCT {_P} FROM ledger_src) d
"""

LEDGER_HOT_ACCOUNT_SYNC_SQL = "WITH" + _groups("account_code = '1100'") + """,
deletes AS (SELECT entry_id FROM groups WHERE source_copies = 0 AND destination_copies = 1),
survivors AS (SELECT * FROM ledger_dst WHERE entry_id NOT IN (SELECT entry_id FROM deletes)),
top AS (SELECT COALESCE(max(entry_id), 0) AS m FROM survivors),
inserts AS (
  SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY """ + _ORDER + f""") AS entry_id, {_P}
  FROM groups WHERE destination_copies = 0
)
SELECT * FROM survivors
UNION ALL
SELECT entry_id, {_P}, CAST(NULL AS VARCHAR) AS import_batch FROM inserts
"""

LEDGER_CONTENT_DIFF_SQL = "WITH" + _groups() + f"""
SELECT CASE WHEN source_copies = 1 THEN NULL ELSE entry_id END AS entry_id,
       CASE WHEN source_copies = 1 THEN 'insert' ELSE 'delete' END AS op, {_P}
FROM groups WHERE source_copies + destination_copies = 1
"""

LEDGER_CHANGES_BY_ACCOUNT_SQL = "WITH" + _groups() + """
SELECT account_code,
       count(*) FILTER (WHERE destination_copies = 0) AS inserts,
       count(*) FILTER (WHERE source_copies = 0 AND destination_copies = 1) AS deletes
FROM groups
WHERE destination_copies = 0 OR (source_copies = 0 AND destination_copies = 1)
GROUP BY account_code
"""

LEDGER_COPY_COUNT_MISMATCH_SQL = "WITH" + _groups() + f"""
SELECT {_P}, source_copies, destination_copies FROM groups
WHERE source_copies <> destination_copies
  AND NOT (source_copies = 1 AND destination_copies = 0)
  AND NOT (source_copies = 0 AND destination_copies = 1)
"""

LEDGER_DUPLICATE_ROWS_SQL = f"SELECT {_P}, count(*) AS copies FROM ledger_src GROUP BY {_P} HAVING count(*) > 1"

LEDGER_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_P} FROM ledger_src"

LEDGER_MAX_ID_SQL = "SELECT COALESCE(max(entry_id), 0) AS max_id FROM ledger_dst"

LEDGER_BALANCE_RECONCILIATION_SQL = """
WITH u AS (
  SELECT account_code, currency, 1 AS s, 0 AS d, amount AS sa, NULL AS da FROM ledger_src
  UNION ALL
  SELECT account_code, currency, 0 AS s, 1 AS d, NULL AS sa, amount AS da FROM ledger_dst
)
SELECT account_code, currency,
       CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(d) AS BIGINT) AS destination_rows,
       CAST(COALESCE(sum(sa), 0) AS DECIMAL(28, 2)) AS source_amount,
       CAST(COALESCE(sum(da), 0) AS DECIMAL(28, 2)) AS destination_amount,
       CAST(COALESCE(sum(sa), 0) - COALESCE(sum(da), 0) AS DECIMAL(28, 2)) AS difference
FROM u GROUP BY account_code, currency
"""

LEDGER_ID_GAP_REPORT_SQL = f"""
WITH synced AS ({LEDGER_SYNC_SQL}),
ids AS (SELECT DISTINCT entry_id AS i FROM synced WHERE entry_id >= 1),
steps AS (SELECT i, lead(i) OVER (ORDER BY i) AS nxt FROM (SELECT 0 AS i UNION ALL SELECT i FROM ids) t)
SELECT i + 1 AS gap_start, nxt - 1 AS gap_end, nxt - i - 1 AS missing FROM steps WHERE nxt - i > 1
"""
