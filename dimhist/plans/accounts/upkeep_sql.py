"""DuckDB reference queries for the ``upkeep`` jobs."""

from dimhist.plans.accounts.merges_sql import ATTRIBUTES, TYPE2
from dimhist.plans.sql_parts import top_row_per_group_sql, listed

VERSION_WINDOW = "WINDOW w AS (PARTITION BY account_number ORDER BY begin_date, key)"
_TYPE2_UNCHANGED = " AND ".join(
    f"{name} IS NOT DISTINCT FROM lag({name}) OVER w" for name in TYPE2
)

INTEGRITY_PROBLEMS = f"""
WITH related AS (
    SELECT *, lead(begin_date) OVER w AS next_begin, lag(version, 1, 0) OVER w AS last_version,
        row_number() OVER w > 1 AND {_TYPE2_UNCHANGED} AS as_before
    FROM account_dim WHERE account_number IS NOT NULL {VERSION_WINDOW}
)
SELECT key, account_number, 'null_account' AS problem FROM account_dim WHERE account_number IS NULL
UNION ALL SELECT key, account_number, 'backward' FROM account_dim WHERE end_date < begin_date
UNION ALL SELECT key, account_number, 'empty' FROM account_dim WHERE end_date = begin_date
UNION ALL SELECT key, account_number, 'flag' FROM account_dim
    WHERE most_recent <> CASE WHEN end_date IS NULL THEN 'Y' ELSE 'N' END
UNION ALL SELECT key, account_number, 'overlap' FROM related
    WHERE next_begin IS NOT NULL AND (end_date IS NULL OR end_date > next_begin)
UNION ALL SELECT key, account_number, 'gap' FROM related WHERE end_date < next_begin
UNION ALL SELECT key, account_number, 'version' FROM related WHERE version <> last_version + 1
UNION ALL SELECT key, account_number, 'no_change' FROM related WHERE as_before
"""

REPAIRED_DIMENSION = f"""
SELECT * REPLACE (CASE WHEN end_date IS NULL THEN 'Y' ELSE 'N' END AS most_recent) FROM (
    SELECT * REPLACE (
        CAST(row_number() OVER w AS INT) AS version,
        CASE WHEN lead(key) OVER w IS NOT NULL THEN lead(begin_date) OVER w
            WHEN end_date < begin_date THEN begin_date ELSE end_date END AS end_date)
    FROM account_dim WHERE account_number IS NOT NULL {VERSION_WINDOW}
)
UNION ALL SELECT * FROM account_dim WHERE account_number IS NULL
"""

OVERWRITTEN_SCORE_HISTORY = f"""
SELECT d.* REPLACE (CASE WHEN l.key IS NULL THEN d.double_test ELSE l.double_test END AS double_test)
FROM account_dim d LEFT JOIN ({top_row_per_group_sql("account_dim", ["account_number"], ["begin_date", "key"])}) l
    ON l.account_number = d.account_number
"""

COMPACTED_DIMENSION = f"""
WITH marked AS (
    SELECT *, coalesce(begin_date = lag(end_date) OVER w AND {_TYPE2_UNCHANGED}, false) AS continues
    FROM account_dim WHERE account_number IS NOT NULL {VERSION_WINDOW}
), runs AS (
    SELECT *, CAST(sum(CAST(NOT continues AS INT)) OVER w AS INT) AS run FROM marked {VERSION_WINDOW}
)
SELECT first_value(r.key) OVER whole AS key, account_number, {listed(ATTRIBUTES)},
    first_value(r.begin_date) OVER whole AS begin_date, end_date, run AS version, most_recent,
    count(*) OVER whole AS n_rows
FROM runs r
WINDOW whole AS (
    PARTITION BY account_number, run ORDER BY r.begin_date, r.key
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY r.key = last_value(r.key) OVER whole
UNION ALL SELECT * REPLACE (1 AS version), 1 FROM account_dim WHERE account_number IS NULL
"""

BACKUP_SYMMETRIC_DIFFERENCE = """
SELECT 'live' AS side, * FROM (SELECT * FROM account_dim EXCEPT SELECT * FROM account_dim_backup)
UNION ALL
SELECT 'backup', * FROM (SELECT * FROM account_dim_backup EXCEPT SELECT * FROM account_dim)
"""

_COLUMNS = [
    "account_number",
    *ATTRIBUTES,
    "begin_date",
    "end_date",
    "version",
    "most_recent",
]
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN l.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _COLUMNS
)
BACKUP_DRIFT = f"""
SELECT key, account_number, CASE
    WHEN was_open AND changed_columns IN ('end_date', 'end_date,most_recent') THEN 'closed'
    WHEN was_open AND changed_columns = 'double_test' THEN 'overwritten'
    ELSE 'edited' END AS change, changed_columns
FROM (
    SELECT key, l.account_number, b.end_date IS NULL AS was_open, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns
    FROM account_dim l JOIN account_dim_backup b USING (key)
) WHERE changed_columns <> ''
UNION ALL SELECT key, account_number, 'added', NULL FROM account_dim ANTI JOIN account_dim_backup USING (key)
UNION ALL SELECT key, account_number, 'removed', NULL FROM account_dim_backup ANTI JOIN account_dim USING (key)
"""

SORTED_HISTORY = """
SELECT row_number() OVER (ORDER BY account_number NULLS FIRST, version, key) AS position, * FROM account_dim
"""

ACCOUNT_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.account_number AS one, b.account_number AS other
    FROM account_dim a JOIN account_dim b USING (first_name, last_name, city)
    WHERE a.account_number <> b.account_number
), reached AS (
    SELECT account_number, account_number AS other FROM account_dim WHERE account_number IS NOT NULL
    UNION
    SELECT account_number, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT account_number, min(other) AS master_account, count(*) AS n_accounts FROM reached GROUP BY 1
"""
