"""DuckDB SQL equivalents of the queries in ``quality``."""

from itertools import compress, product

from dimhist.plans.sql_parts import valid_date_rows_sql, listed, with_day_sql
from dimhist.plans.staff.loads_sql import (
    ATTRIBUTES,
    CONTENT_COLUMNS,
    DAILY_ROWS,
    INTEGER_PAY,
    MEMBER_KEY,
    PAY_IS_NUMERIC,
)

RUN_DATES = f"""
SELECT run_date, count(*) AS n_rows, day AS snapshot_date, CAST(epoch(day) AS BIGINT) AS epoch_seconds,
    strftime(day, '%Y-%m-%d 00:00:00') AS begin_text, day - INTERVAL 5 HOUR AS est_time,
    CASE WHEN day IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY day NULLS LAST) AS INT) END AS load_order
FROM ({with_day_sql("employees")}) GROUP BY run_date, day
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT run_date, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER (regexp_full_match({name}, ' *')) AS n_blank, count(DISTINCT {name}) AS n_distinct,
        CAST(max(length({name})) AS INT) AS max_length
    FROM employees GROUP BY run_date""" for name in CONTENT_COLUMNS)

_CONFLICT_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in ATTRIBUTES
)
DUPLICATE_MEMBERS = f"""
SELECT {listed(MEMBER_KEY)}, run_date, count(*) AS n_rows, count(DISTINCT [{listed(ATTRIBUTES)}]) AS n_variants,
    concat_ws(',', {_CONFLICT_EXPRS}) AS conflicts
FROM employees GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

PAY_CONVERSION_OUTCOMES = f"""
SELECT pay_rate_type, CASE
        WHEN coalesce(trim(pay_rate, ' '), '') = '' THEN 'missing'
        WHEN NOT {PAY_IS_NUMERIC} THEN 'unreadable'
        WHEN {INTEGER_PAY} IS NULL THEN 'overflow'
        WHEN trim(split_part(pay_rate, '.', 2), '0 ') <> '' THEN 'truncated'
        ELSE 'exact' END AS outcome,
    count(*) AS n_rows, count(DISTINCT pay_rate) AS n_values, min(pay_rate) AS example
FROM employees GROUP BY 1, 2
"""

_CANDIDATE_KEYS = [
    ",".join(
        [
            "last_name",
            "first_name",
            *compress(["home_organization", "title_description", "gender"], mask),
        ]
    )
    for mask in product([False, True], repeat=3)
]
KEY_COLLISIONS = " UNION ALL ".join(
    f"""
    SELECT '{candidate}' AS candidate, count(*) AS n_groups, count(*) FILTER (n > 1) AS n_clashing,
        CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS n_lost, coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM employees) GROUP BY run_date, {candidate})"""
    for candidate in _CANDIDATE_KEYS
)

ATTRIBUTE_CHANGE_COUNTS = f"WITH daily AS ({DAILY_ROWS})" + " UNION ALL ".join(f"""
    SELECT day AS snapshot_date, '{name}' AS attribute, count(*) AS n_compared,
        count(*) FILTER (changed) AS n_changed, count(*) FILTER (changed AND place > 2 AND as_older) AS n_reverted
    FROM (
        SELECT day, row_number() OVER w AS place, {name} IS DISTINCT FROM lag({name}) OVER w AS changed,
            {name} IS NOT DISTINCT FROM lag({name}, 2) OVER w AS as_older
        FROM daily WINDOW w AS (PARTITION BY {listed(MEMBER_KEY)} ORDER BY day)
    ) WHERE place > 1 GROUP BY day""" for name in ATTRIBUTES)

_NORMALIZED_KEY = ", ".join(
    f"lower(trim(nfc_normalize({name}), ' '))" for name in MEMBER_KEY
)
SPELLING_VARIANTS = f"""
SELECT *, first_value(last_name) OVER w AS preferred_last_name,
    first_value(first_name) OVER w AS preferred_first_name,
    first_value(home_organization) OVER w AS preferred_organization
FROM (SELECT {listed(MEMBER_KEY)}, count(*) AS n_rows FROM employees GROUP BY ALL)
WINDOW w AS (
    PARTITION BY {_NORMALIZED_KEY} ORDER BY n_rows DESC, {listed(MEMBER_KEY)}
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER w > 1
"""

# DuckDB's built-in edit distance counts bytes, so check for a single-character edit explicitly.
TYPO_PAIRS = f"""
WITH members AS (SELECT {listed(MEMBER_KEY)}, list(DISTINCT day) AS days FROM ({valid_date_rows_sql("employees")}) GROUP BY ALL)
SELECT first_name, home_organization, a.last_name AS last_name_a, b.last_name AS last_name_b,
    CAST(len(a.days) AS INT) AS n_snapshots_a, CAST(len(b.days) AS INT) AS n_snapshots_b
FROM members a JOIN members b USING (first_name, home_organization)
WHERE a.last_name < b.last_name AND NOT list_has_any(a.days, b.days) AND list_bool_or([
    left(a.last_name, i) = left(b.last_name, i) AND (
        substr(a.last_name, i + 2) = substr(b.last_name, i + 2)
        OR substr(a.last_name, i + 1) = substr(b.last_name, i + 2)
        OR substr(a.last_name, i + 2) = substr(b.last_name, i + 1))
    FOR i IN range(least(length(a.last_name), length(b.last_name)) + 1)])
"""
