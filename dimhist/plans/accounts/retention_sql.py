"""DuckDB reference queries for the ``retention`` jobs."""

TABLES_AFTER_RETIREMENT = """
SELECT 'source_db' AS database_name, 'account_stage' AS table_name, count(*) AS n_rows,
    count(DISTINCT account_number) AS n_accounts
FROM account_stage
UNION ALL SELECT 'archive_db', 'account_dim', count(*), count(DISTINCT account_number) FROM account_dim
UNION ALL SELECT 'archive_db', 'account_dim_backup', count(*), count(DISTINCT account_number) FROM account_dim_backup
"""

_PII_COLUMNS = ["first_name", "last_name", "city", "children", "salary", "double_test"]
TABLES_AFTER_ERASURE = f"""
WITH states AS (
    SELECT 'account_dim' AS table_name, * FROM account_dim
    UNION ALL SELECT 'account_dim_backup', * FROM account_dim_backup
), marked AS (
    SELECT *, account_number IS NOT NULL
        AND NOT EXISTS (FROM account_stage WHERE account_number = s.account_number)
        AND NOT EXISTS (FROM account_postings WHERE account_number = s.account_number AND posted_at >= '2014-06-26')
        AND NOT EXISTS (FROM states o WHERE o.account_number = s.account_number AND o.begin_date >= '2014-06-26')
        AS erased
    FROM states s
)
SELECT * REPLACE ({", ".join(f"CASE WHEN NOT erased THEN {name} END AS {name}" for name in _PII_COLUMNS)}) FROM marked
"""
