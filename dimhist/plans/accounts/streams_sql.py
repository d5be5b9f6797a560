"""DuckDB reference queries for the final output of the ``streams`` jobs. Surrogate keys assume a single batch."""

from dimhist.plans.accounts.histories_sql import DAILY_RECORDS
from dimhist.plans.accounts.merges_sql import ACCOUNT_KEY, ATTRIBUTES, TYPE2
from dimhist.plans.accounts.postings_sql import matched_postings_sql
from dimhist.plans.sql_parts import (
    top_row_per_group_sql,
    scd_history_sql,
    listed,
    with_day_sql,
)

FEED_HISTORY = scd_history_sql(DAILY_RECORDS, "day", ACCOUNT_KEY, ATTRIBUTES, TYPE2)

LATEST_VALUES = f"""
SELECT account_number, record_id, {listed(ATTRIBUTES)}, timestamp_test
FROM ({top_row_per_group_sql("account_feed", ACCOUNT_KEY, ["timestamp_test", "record_id"])}) WHERE account_number IS NOT NULL
"""

DELIVERY_COUNTS = f"""
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
    count(DISTINCT record_id) FILTER (account_number IS NULL OR account_number = '') AS n_keyless,
    count(DISTINCT record_id) FILTER (day IS NULL) AS n_undated,
    count(DISTINCT record_id) FILTER (day < CAST(received_at AS DATE)) AS n_late
FROM ({with_day_sql("account_feed")}) GROUP BY 1
"""

POSTINGS_BY_CITY = f"""
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month_start, key IS NOT NULL AS matched, city,
    count(*) AS n_postings, CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS total_amount
FROM ({matched_postings_sql()}) GROUP BY 1, 2, 3
"""

_EARLIER_RECORDS = """(SELECT posting_id, p.account_number, record_id, city, salary, timestamp_test
    FROM account_postings p
    LEFT JOIN account_feed f ON f.account_number = p.account_number AND timestamp_test <= posted_at)"""
POSTINGS_WITH_RECORD = f"""
SELECT * EXCLUDE (timestamp_test)
FROM ({top_row_per_group_sql(_EARLIER_RECORDS, ["posting_id"], ["timestamp_test", "record_id"])})
"""
