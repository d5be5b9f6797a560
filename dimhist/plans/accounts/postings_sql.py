"""DuckDB reference queries for the jobs in ``postings``."""

from dimhist.plans.accounts.merges_sql import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    RUN_TIME,
    STAGED_ACCOUNTS,
    TYPE1,
    TYPE2,
)
from dimhist.plans.sql_parts import equal, top_row_per_group_sql, merged

_AS_OF_JOIN_CONDITION = """d.account_number = p.account_number
    AND d.begin_date <= p.posted_at AND p.posted_at < coalesce(d.end_date, 'infinity')"""


def matched_postings_sql(dimension_table: str = "account_dim") -> str:
    """Build a query for every posting with the ``key`` and ``city`` of the version valid at posting time, if any."""
    as_of_join_sql = f"""(SELECT p.*, d.key, d.begin_date, d.city
        FROM account_postings p LEFT JOIN {dimension_table} d ON {_AS_OF_JOIN_CONDITION})"""
    return top_row_per_group_sql(as_of_join_sql, ["posting_id"], ["begin_date", "key"])


KEYED_POSTINGS = f"""
SELECT posting_id, account_number, posted_at, amount, key AS account_key, CASE
    WHEN key IS NOT NULL THEN 'matched'
    WHEN account_number IS NULL OR posted_at IS NULL THEN 'incomplete'
    WHEN account_number IN (SELECT account_number FROM account_dim) THEN 'no_version'
    ELSE 'unknown_account' END AS status
FROM ({matched_postings_sql()})
"""

HISTORICAL_AND_CURRENT_TOTALS = f"""
WITH both_cities AS (
    SELECT CAST(year(posted_at) AS INT) AS posting_year, m.city AS was, l.city AS latest,
        coalesce(amount, 0) AS amount
    FROM ({matched_postings_sql()}) m
    JOIN ({top_row_per_group_sql("account_dim", ACCOUNT_KEY, ["begin_date", "key"])}) l USING (account_number)
    WHERE m.key IS NOT NULL
), views AS (
    SELECT posting_year, was AS city, amount AS as_was, NULL AS as_is FROM both_cities
    UNION ALL SELECT posting_year, latest, NULL, amount FROM both_cities
)
SELECT posting_year, city,
    count(as_was) AS n_as_was, CAST(coalesce(sum(as_was), 0) AS DECIMAL(22, 2)) AS amount_as_was,
    count(as_is) AS n_as_is, CAST(coalesce(sum(as_is), 0) AS DECIMAL(22, 2)) AS amount_as_is
FROM views GROUP BY 1, 2
"""


def _placeholders_sql(cutoff_sql: str) -> str:
    return f"""SELECT * FROM account_dim WHERE false
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(key), 0) FROM account_dim) + row_number() OVER (ORDER BY account_number) AS key,
        account_number, min(posted_at) AS begin_date, 1 AS version, 'Y' AS most_recent
    FROM account_postings ANTI JOIN account_dim USING (account_number)
    WHERE account_number IS NOT NULL AND posted_at < {cutoff_sql} GROUP BY account_number"""


PLACEHOLDER_ACCOUNTS = _placeholders_sql("'infinity'")

_IS_PLACEHOLDER = " AND ".join(
    f"t.{name} IS NULL" for name in ["end_date", *ATTRIBUTES]
)
_FILLED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN t.version = 1 AND {_IS_PLACEHOLDER} THEN s.{name} ELSE t.{name} END AS {name}"
    for name in ATTRIBUTES
)
MERGE_INTO_PLACEHOLDERS = merged(
    f"""SELECT t.* REPLACE ({_FILLED_COLUMN_EXPRS})
    FROM (SELECT * FROM account_dim UNION ALL SELECT * FROM ({_placeholders_sql(RUN_TIME)})) t
    LEFT JOIN ({STAGED_ACCOUNTS}) s ON {equal("t", "s", ACCOUNT_KEY)}""",
    STAGED_ACCOUNTS,
    RUN_TIME,
    ACCOUNT_KEY,
    ATTRIBUTES,
    type2=TYPE2,
    type1=TYPE1,
)

RESTATED_KEYS = f"""
SELECT posting_id, o.account_number, o.key AS old_key, n.key AS new_key
FROM ({matched_postings_sql("account_dim_backup")}) o JOIN ({matched_postings_sql()}) n USING (posting_id)
WHERE o.key IS DISTINCT FROM n.key
"""

STORAGE_TIERS = f"""
SELECT d.key, d.account_number, count(posting_id) AS n_postings, CASE
    WHEN d.end_date IS NULL THEN 'open'
    WHEN d.end_date <= TIMESTAMP '2014-01-01 00:00:00' AND count(posting_id) = 0 THEN 'archive'
    ELSE 'closed' END AS store
FROM account_dim d LEFT JOIN account_postings p ON {_AS_OF_JOIN_CONDITION}
GROUP BY d.key, d.account_number, d.end_date
"""
