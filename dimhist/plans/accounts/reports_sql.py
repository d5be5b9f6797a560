"""DuckDB reference queries for the jobs in ``reports``."""

from dimhist.plans.accounts.merges_sql import ACCOUNT_KEY, ATTRIBUTES, TYPE2
from dimhist.plans.accounts.upkeep_sql import VERSION_WINDOW
from dimhist.plans.sql_parts import top_row_per_group_sql, listed

_VERSION_ORDER = ["begin_date", "key"]

CURRENT_ACCOUNTS = f"""
SELECT key, account_number, {listed(ATTRIBUTES)}, begin_date, version, first_begin, n_versions
FROM ({top_row_per_group_sql("(SELECT * FROM account_dim WHERE end_date IS NULL)", ACCOUNT_KEY, _VERSION_ORDER)})
JOIN (
    SELECT account_number, min(begin_date) AS first_begin, count(*) AS n_versions FROM account_dim GROUP BY 1
) USING (account_number)
"""


def _versions_as_of_sql(timestamps_sql: str) -> str:
    as_of_join_sql = f"""(SELECT * FROM account_dim JOIN ({timestamps_sql})
        ON begin_date <= moment AND coalesce(end_date, 'infinity') > moment WHERE account_number IS NOT NULL)"""
    return top_row_per_group_sql(
        as_of_join_sql, [*ACCOUNT_KEY, "moment"], _VERSION_ORDER
    )


ACCOUNTS_AS_OF = f"""
SELECT * EXCLUDE (moment) FROM ({_versions_as_of_sql("SELECT TIMESTAMP '2014-06-26 00:00:00' AS moment")})
"""

_MONTHS = "SELECT unnest(generate_series(DATE '2013-01-01', DATE '2014-12-01', INTERVAL 1 MONTH)) AS moment"
MONTHLY_CITY_TOTALS = f"""
SELECT CAST(moment AS DATE) AS month_start, city, count(*) AS n_accounts, count(salary) AS n_salaries,
    CAST(sum(salary) AS DECIMAL(20, 2)) AS total_salary
FROM ({_versions_as_of_sql(_MONTHS)}) GROUP BY 1, 2
"""

_DAYS = """SELECT unnest(range(CAST(min(begin_date) AS DATE), DATE '2014-12-26', INTERVAL 1 DAY)) AS moment
    FROM account_dim"""
YEARLY_CITY_AVERAGES = f"""
SELECT CAST(year(moment) AS INT) AS year, city, count(*) AS account_days,
    CAST(CAST(sum(salary) AS VARCHAR) AS DOUBLE) / count(salary) AS mean_salary
FROM ({_versions_as_of_sql(_DAYS)}) GROUP BY 1, 2
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END" for name in TYPE2
)
NET_CHANGES = f"""
SELECT account_number,
    CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'ended' ELSE 'changed' END AS change,
    o.key AS old_key, n.key AS new_key,
    CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM ({_versions_as_of_sql("SELECT TIMESTAMP '2014-01-01 00:00:00' AS moment")}) o
FULL JOIN ({_versions_as_of_sql("SELECT TIMESTAMP '2014-11-26 00:00:00' AS moment")}) n USING (account_number)
WHERE changed_columns IS DISTINCT FROM ''
"""

ATTRIBUTE_CHANGES = " UNION ALL ".join(
    f"""
    SELECT key, account_number, begin_date AS changed_at, '{name}' AS attribute,
        CAST(lag({name}) OVER w AS VARCHAR) AS old_value, CAST({name} AS VARCHAR) AS new_value
    FROM account_dim WHERE account_number IS NOT NULL {VERSION_WINDOW}
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in TYPE2
)

CURRENT_AND_PRIOR_CITY = f"""
WITH marked AS (
    SELECT *, row_number() OVER w AS place, lag(city) OVER w AS city_before
    FROM account_dim WHERE account_number IS NOT NULL {VERSION_WINDOW}
), stays AS (SELECT * FROM marked WHERE place = 1 OR city IS DISTINCT FROM city_before)
SELECT m.key, m.account_number, m.city, s.begin_date AS city_since, s.city_before AS prior_city,
    l.city AS current_city, l.double_test AS current_double_test
FROM marked m
ASOF JOIN stays s ON m.account_number = s.account_number AND m.place >= s.place
JOIN ({top_row_per_group_sql("account_dim", ACCOUNT_KEY, _VERSION_ORDER)}) l ON l.account_number = m.account_number
"""

LOAD_STATISTICS = """
WITH days AS (
    SELECT CAST(begin_date AS DATE) AS load_date FROM account_dim
    UNION SELECT CAST(end_date AS DATE) FROM account_dim WHERE end_date IS NOT NULL
), spans AS (SELECT CAST(begin_date AS DATE) AS began, CAST(end_date AS DATE) AS ended, version FROM account_dim)
SELECT load_date,
    (SELECT count(*) FROM spans WHERE began = load_date AND version = 1) AS n_new,
    (SELECT count(*) FROM spans WHERE began = load_date AND version <> 1) AS n_versioned,
    (SELECT count(*) FROM spans WHERE ended = load_date) AS n_closed,
    (SELECT count(*) FROM spans WHERE began <= load_date)
        - (SELECT count(*) FROM spans WHERE ended <= load_date) AS n_open
FROM days
"""
