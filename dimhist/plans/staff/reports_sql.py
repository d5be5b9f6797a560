"""DuckDB SQL equivalents of the queries in ``reports``."""

from dimhist.plans.staff.loads_sql import INTEGER_PAY

STAFF_VERSIONS = """
SELECT key, last_name, first_name, pay_rate, title_description, home_organization, version,
    begin_date, end_date, most_recent
FROM employee_dim
"""

FIRST_STAFF_VERSIONS = f"""{STAFF_VERSIONS}
ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, home_organization NULLS FIRST, version, key LIMIT 50
"""

NAME_LOOKUP = """
SELECT last_name, first_name, pay_rate, title_description, home_organization
FROM employees WHERE first_name = 'ORVELLA' AND last_name = 'TASKWIND'
"""

_GRAINS = {
    "both": ("organization_level", "type_of_representation"),
    "level": ("organization_level", "NULL"),
    "representation": ("NULL", "type_of_representation"),
    "total": ("NULL", "NULL"),
}
PAY_SUBTOTALS = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, pay_rate_type, {level} AS organization_level,
        {representation} AS type_of_representation, count(*) AS n_rows, count(pay) AS n_paid,
        CAST(sum(pay) AS DOUBLE) / count(pay) AS mean_pay, median(CAST(pay AS DOUBLE)) AS median_pay
    FROM (SELECT *, {INTEGER_PAY} AS pay FROM employee_dim WHERE end_date IS NULL) GROUP BY 1, 2, 3, 4"""
    for grain, (level, representation) in _GRAINS.items()
)
