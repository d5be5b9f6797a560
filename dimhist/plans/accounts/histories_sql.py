"""DuckDB reference queries for the jobs in ``histories``."""

from dimhist.plans.accounts.merges_sql import ACCOUNT_KEY, ATTRIBUTES, TYPE1, TYPE2
from dimhist.plans.sql_parts import (
    valid_date_rows_sql,
    equal,
    top_row_per_group_sql,
    scd_history_sql,
    listed,
    merged,
)

DAILY_RECORDS = top_row_per_group_sql(
    f"({valid_date_rows_sql('account_feed')})", [*ACCOUNT_KEY, "day"], ["record_id"]
)


def _sequential_merge_sql(date_filter: str) -> str:
    """Build a recursive query that merges each date matching ``date_filter`` in order and returns the final state."""
    next_date_sql = (
        "(SELECT min(day) FROM records WHERE day > (SELECT max(loaded) FROM states))"
    )
    merge_step_sql = merged(
        "SELECT * FROM states WHERE key IS NOT NULL",
        f"SELECT * FROM records WHERE day = {next_date_sql}",
        f"CAST({next_date_sql} AS TIMESTAMP)",
        ACCOUNT_KEY,
        ATTRIBUTES,
        type2=TYPE2,
        type1=TYPE1,
    )
    # The LEFT JOIN seeds the recursion with a row of nulls when the dimension is empty.
    return f"""
    WITH RECURSIVE records AS (SELECT * FROM ({DAILY_RECORDS}) WHERE {date_filter}),
    states AS (
        SELECT DATE '2014-11-26' AS loaded, d.* FROM (SELECT 1) LEFT JOIN account_dim d ON true
        UNION ALL
        SELECT {next_date_sql}, * FROM ({merge_step_sql}) WHERE {next_date_sql} IS NOT NULL
    )
    SELECT * EXCLUDE (loaded) FROM states WHERE key IS NOT NULL AND loaded = (SELECT max(loaded) FROM states)"""


REPLAYED_FEED = _sequential_merge_sql("true")
REPLAYED_WITHOUT_FAULTY_RUN = _sequential_merge_sql("day <> DATE '2015-06-26'")

_LATE_RUN_TIME = "TIMESTAMP '2014-06-10 00:00:00'"
BACKFILLED_DIMENSION = f"""
WITH split AS (
    SELECT t.key, t.account_number, {listed(ATTRIBUTES, "s")}, t.end_date, t.version, t.most_recent
    FROM account_dim t JOIN ({DAILY_RECORDS}) s ON {equal("t", "s", ACCOUNT_KEY)} AND s.day = {_LATE_RUN_TIME}
    WHERE t.begin_date < {_LATE_RUN_TIME} AND (t.end_date IS NULL OR t.end_date > {_LATE_RUN_TIME}) AND NOT {equal("t", "s", TYPE2)}
)
SELECT t.* REPLACE (
    CASE WHEN key IN (SELECT key FROM split) THEN {_LATE_RUN_TIME} ELSE end_date END AS end_date,
    CASE WHEN key IN (SELECT key FROM split) THEN 'N' ELSE most_recent END AS most_recent,
    CASE WHEN begin_date >= {_LATE_RUN_TIME} AND EXISTS (SELECT 1 FROM split s WHERE {equal("t", "s", ACCOUNT_KEY)})
        THEN version + 1 ELSE version END AS version)
FROM account_dim t
UNION ALL
SELECT (SELECT max(key) FROM account_dim) + row_number() OVER (ORDER BY account_number NULLS FIRST, key),
    account_number, {listed(ATTRIBUTES)}, {_LATE_RUN_TIME}, end_date, version + 1, most_recent
FROM split
"""

_TIMESTAMPED_RECORDS = top_row_per_group_sql(
    "(SELECT * FROM account_feed WHERE account_number IS NOT NULL AND timestamp_test IS NOT NULL)",
    [*ACCOUNT_KEY, "timestamp_test"],
    ["record_id"],
)
CHANGE_TIME_HISTORY = f"""
SELECT * EXCLUDE (key) FROM ({scd_history_sql(_TIMESTAMPED_RECORDS, "timestamp_test", ACCOUNT_KEY, ATTRIBUTES, TYPE2)})
"""

_PROFILES = top_row_per_group_sql(
    """(SELECT * REPLACE (list_sort(settings) AS settings)
    FROM account_profiles WHERE snapshot_date IS NOT NULL)""",
    [*ACCOUNT_KEY, "snapshot_date"],
    ["row_id"],
)
_TRACKED_COLUMNS = "tier credit_limit paperless renews_on verified_at card_token channels address settings".split()
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER w THEN '{name}' END"
    for name in _TRACKED_COLUMNS
)
PROFILE_VERSIONS = f"""
SELECT account_number, version, begin_date, end_date, tier, credit_limit, risk,
    CASE WHEN version > 1 THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed
FROM ({scd_history_sql(_PROFILES, "snapshot_date", ACCOUNT_KEY, [*_TRACKED_COLUMNS, "risk"], _TRACKED_COLUMNS)})
WINDOW w AS (PARTITION BY account_number ORDER BY version)
"""

VERSIONS_WITH_TIER = f"""
SELECT * FROM (
    SELECT d.key, d.account_number, d.city, d.salary, p.tier,
        greatest(d.begin_date, p.begin_date) AS valid_from, least(d.end_date, p.end_date) AS valid_to
    FROM account_dim d
    JOIN ({scd_history_sql(_PROFILES, "snapshot_date", ACCOUNT_KEY, ["tier"], ["tier"])}) p USING (account_number)
) WHERE valid_to IS NULL OR valid_from < valid_to
"""

BITEMPORAL_HISTORY = f"""
WITH records AS (
    SELECT DISTINCT * FROM account_feed WHERE account_number IS NOT NULL AND timestamp_test IS NOT NULL
), moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY account_number ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT account_number, received_at AS moment FROM records)
), known AS (
    SELECT account_number, moment, next_moment, timestamp_test, max(record_id) AS record_id
    FROM moments JOIN records USING (account_number) WHERE received_at <= moment GROUP BY ALL
), ended AS (
    SELECT *, lead(timestamp_test) OVER (PARTITION BY account_number, moment ORDER BY timestamp_test) AS valid_to
    FROM known
), beliefs AS (
    SELECT record_id, valid_to, min(moment) AS known_from,
        CASE WHEN count(next_moment) = count(*) THEN max(next_moment) END AS known_to
    FROM ended GROUP BY record_id, valid_to
)
SELECT record_id, account_number, {listed(ATTRIBUTES)}, timestamp_test AS valid_from, valid_to, known_from, known_to
FROM beliefs JOIN records USING (record_id)
"""
