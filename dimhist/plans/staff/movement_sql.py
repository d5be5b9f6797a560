"""DuckDB SQL equivalents of the queries in ``movement``."""

from dimhist.plans.sql_parts import valid_date_rows_sql, equal, listed
from dimhist.plans.staff.loads_sql import CONTENT_COLUMNS, MEMBER_KEY

_SNAPSHOT_CTES = f"""
feed AS (SELECT *, dense_rank() OVER (ORDER BY day) AS n FROM ({valid_date_rows_sql("employees")})),
days AS (SELECT DISTINCT n, day FROM feed),
present AS (SELECT DISTINCT {listed(MEMBER_KEY)}, n FROM feed),
carried AS (SELECT {listed(MEMBER_KEY)}, n + 1 AS n FROM present WHERE n < (SELECT max(n) FROM days))"""

_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in MEMBER_KEY)
_MOVEMENT_CTES = f"""{_SNAPSHOT_CTES},
leavers AS (SELECT * FROM carried WHERE {_KEY_NOT_NULL} EXCEPT SELECT * FROM present),
joiners AS (SELECT * FROM present WHERE {_KEY_NOT_NULL} AND n > 1 EXCEPT SELECT * FROM carried)"""


def _one_to_one_join_sql(join_keys: str) -> str:
    unique_filter = f"QUALIFY count(*) OVER (PARTITION BY n, {join_keys}) = 1"
    return f"(SELECT * FROM leavers {unique_filter}) l JOIN (SELECT * FROM joiners {unique_filter}) j USING (n, {join_keys})"


PRESENCE_INTERVALS = f"""
WITH {_SNAPSHOT_CTES}, runs AS (
    SELECT {listed(MEMBER_KEY)}, min(day) AS first_seen, max(day) AS last_seen, CAST(count(*) AS INT) AS n_snapshots
    FROM (SELECT *, n - row_number() OVER (PARTITION BY {listed(MEMBER_KEY)} ORDER BY n) AS run FROM present)
    JOIN days USING (n) GROUP BY {listed(MEMBER_KEY)}, run
)
SELECT {listed(MEMBER_KEY)},
    CAST(row_number() OVER (PARTITION BY {listed(MEMBER_KEY)} ORDER BY first_seen) AS INT) AS spell,
    first_seen, last_seen, n_snapshots, (SELECT min(day) FROM days WHERE day > last_seen) AS gone_on
FROM runs
"""

HEADCOUNTS = f"""
WITH {_SNAPSHOT_CTES}, states AS (
    SELECT home_organization, n, bool_or(here) AS here, bool_or(NOT here) AS was_here,
        n = min(n) OVER (PARTITION BY {listed(MEMBER_KEY)}) AS is_first
    FROM (SELECT *, true AS here FROM present UNION ALL SELECT *, false FROM carried)
    GROUP BY {listed(MEMBER_KEY)}, n
)
SELECT day AS snapshot_date, home_organization, count(*) FILTER (here) AS headcount,
    count(*) FILTER (is_first) AS n_new, count(*) FILTER (NOT was_here AND NOT is_first) AS n_returned,
    count(*) FILTER (NOT here) AS n_left
FROM states JOIN days USING (n) GROUP BY 1, 2
"""

TRANSFERS = f"""
WITH {_MOVEMENT_CTES}
SELECT day AS snapshot_date, last_name, first_name,
    l.home_organization AS from_organization, j.home_organization AS to_organization
FROM {_one_to_one_join_sql("last_name, first_name")} JOIN days USING (n)
"""

_EDGE_SELECT = (
    f"SELECT [{listed(MEMBER_KEY, 'l')}] AS one, [{listed(MEMBER_KEY, 'j')}] AS other"
)
PERSONS = f"""
WITH RECURSIVE {_MOVEMENT_CTES}, links AS (
    {_EDGE_SELECT} FROM {_one_to_one_join_sql("last_name, first_name")}
    UNION {_EDGE_SELECT} FROM {_one_to_one_join_sql("first_name, home_organization")}
), reached AS (
    SELECT [{listed(MEMBER_KEY)}] AS member, [{listed(MEMBER_KEY)}] AS other FROM present WHERE {_KEY_NOT_NULL}
    UNION
    SELECT member, step.other FROM reached
    JOIN (SELECT one, other FROM links UNION ALL SELECT other, one FROM links) step ON reached.other = step.one
)
SELECT member[1] AS last_name, member[2] AS first_name, member[3] AS home_organization,
    min(other)[1] AS person_last_name, min(other)[2] AS person_first_name,
    min(other)[3] AS person_organization, count(*) AS n_members
FROM reached GROUP BY member
"""

STALE_OPEN_ROWS = f"""
WITH {_SNAPSHOT_CTES}, seen AS (
    SELECT key, {listed(MEMBER_KEY)}, (SELECT max(day) FROM feed f WHERE {equal("d", "f", MEMBER_KEY)}) AS last_seen
    FROM employee_dim d WHERE end_date IS NULL
)
SELECT *, (SELECT CAST(count(*) AS INT) FROM days WHERE last_seen IS NULL OR day > last_seen) AS n_missed
FROM seen WHERE last_seen IS NULL OR last_seen < (SELECT max(day) FROM days)
"""

SNAPSHOT_DIFFERENCES = f"""
WITH {_SNAPSHOT_CTES}, counted AS (SELECT n, [{listed(CONTENT_COLUMNS)}] AS content, count(*) AS copies FROM feed GROUP BY ALL),
compared AS (
    SELECT n, content, coalesce(b.copies, 0) AS n_before, coalesce(a.copies, 0) AS n_after
    FROM counted a FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM counted) b USING (n, content)
)
SELECT day AS snapshot_date, {", ".join(f"content[{i}] AS {name}" for i, name in enumerate(CONTENT_COLUMNS, 1))},
    n_before, n_after
FROM compared JOIN days USING (n) WHERE n > 1 AND n_before <> n_after
"""
