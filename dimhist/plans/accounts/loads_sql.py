"""DuckDB reference queries for the jobs in ``loads``."""

from dimhist.plans.accounts.merges_sql import (
    ATTRIBUTES,
    HYBRID_MERGE,
    RUN_TIME,
    STAGED_ACCOUNTS,
    TYPE1,
    TYPE2,
    account_merge_sql,
)
from dimhist.plans.sql_parts import top_row_per_group_sql, listed

_IN_RANGE_IMPORT_ROWS = """(SELECT * FROM account_import
    WHERE coalesce(abs(round(annual_pay, 2)) < 100000000, true)
      AND coalesce(dependents BETWEEN -2147483648 AND 2147483647, true))"""
_IMPORT_ORDER = [
    "family_name",
    "given_name",
    "annual_pay",
    "dependents",
    "town",
    "score",
    "remarks",
]

IMPORT_MERGE = account_merge_sql(
    f"""SELECT acct_no AS account_number, given_name AS first_name, family_name AS last_name,
        town AS city, CAST(dependents AS INT) AS children,
        CAST(round(annual_pay, 2) AS DECIMAL(10, 2)) AS salary, score AS double_test
    FROM ({top_row_per_group_sql(_IN_RANGE_IMPORT_ROWS, ["acct_no"], _IMPORT_ORDER)})""",
    type2=TYPE2,
    type1=TYPE1,
)

VALID_ACCOUNTS_MERGE = account_merge_sql(
    f"""SELECT * FROM (SELECT DISTINCT * FROM account_stage) staged
    WHERE account_number IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM account_dim d WHERE d.account_number = staged.account_number AND end_date IS NULL
        HAVING count(*) > 1 OR max(begin_date) > {RUN_TIME})
    QUALIFY count(*) OVER (PARTITION BY account_number) = 1""",
    type2=TYPE2,
    type1=TYPE1,
)

FIRST_LOAD = f"""
SELECT row_number() OVER (ORDER BY account_number NULLS FIRST) AS key, account_number, {listed(ATTRIBUTES)},
    {RUN_TIME} AS begin_date, CAST(NULL AS TIMESTAMP) AS end_date, 1 AS version, 'Y' AS most_recent
FROM ({STAGED_ACCOUNTS})
"""

LIVE_AND_BACKUP = f"""
SELECT 'account_dim' AS table_name, * FROM ({HYBRID_MERGE})
UNION ALL SELECT 'account_dim_pre_12_26_2014', * FROM account_dim
"""

CHANGE_SET = f"""
SELECT CASE WHEN key NOT IN (SELECT key FROM account_dim) THEN 'insert'
    WHEN end_date IS NULL THEN 'overwrite' ELSE 'close' END AS change, *
FROM (SELECT * FROM ({HYBRID_MERGE}) EXCEPT SELECT * FROM account_dim)
"""

LOAD_PROBLEMS = f"""
SELECT account_number, 'null_key' AS problem, count(*) AS n_rows
FROM account_stage WHERE account_number IS NULL GROUP BY 1
UNION ALL
SELECT account_number, 'repeated_key', count(*) FROM account_stage GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT account_number, 'several_open', count(*)
FROM account_dim WHERE end_date IS NULL GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT account_number, 'begins_after_run', count(*)
FROM account_dim WHERE end_date IS NULL AND begin_date > {RUN_TIME} GROUP BY 1
"""
