"""DuckDB reference queries for the ``derived`` jobs."""

from dimhist.plans.sql_parts import (
    valid_date_rows_sql,
    top_row_per_group_sql,
    scd_history_sql,
    listed,
)
from dimhist.plans.staff.loads_sql import (
    ATTRIBUTES,
    DAILY_ROWS,
    INTEGER_PAY,
    MEMBER_KEY,
)
from dimhist.plans.staff.movement_sql import PERSONS

_DESCRIPTION_COLUMNS = ["organization_level", "home_organization_description"]
_DESCRIPTION_COUNTS = f"""(SELECT home_organization, day, {listed(_DESCRIPTION_COLUMNS)}, count(*) AS votes
    FROM ({valid_date_rows_sql("employees")}) WHERE home_organization IS NOT NULL GROUP BY ALL)"""
ORGANIZATION_HISTORY = scd_history_sql(
    top_row_per_group_sql(
        _DESCRIPTION_COUNTS,
        ["home_organization", "day"],
        ["votes", *_DESCRIPTION_COLUMNS],
    ),
    "day",
    ["home_organization"],
    _DESCRIPTION_COLUMNS,
    ["organization_level"],
)

_PERSON_KEY = [f"person_{name}" for name in MEMBER_KEY]
_MUTABLE_KEY_COLUMNS = ["last_name", "home_organization"]
_TYPE1 = ["home_organization_description"]
_TYPE2 = [*_MUTABLE_KEY_COLUMNS, *(name for name in ATTRIBUTES if name not in _TYPE1)]
_PERSON_ROWS = f"""(SELECT posts.* REPLACE ({INTEGER_PAY} AS pay_rate),
        coalesce(person_last_name, last_name) AS person_last_name,
        coalesce(person_first_name, first_name) AS person_first_name,
        coalesce(person_organization, home_organization) AS person_home_organization
    FROM ({DAILY_ROWS}) posts LEFT JOIN ({PERSONS}) USING ({listed(MEMBER_KEY)}))"""
PERSON_HISTORY = scd_history_sql(
    top_row_per_group_sql(_PERSON_ROWS, [*_PERSON_KEY, "day"], _MUTABLE_KEY_COLUMNS),
    "day",
    _PERSON_KEY,
    _TYPE2 + _TYPE1,
    _TYPE2,
)
