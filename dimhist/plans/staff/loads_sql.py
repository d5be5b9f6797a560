"""DuckDB reference queries for the ``loads`` jobs. The migration queries omit the randomly generated columns."""

from dimhist.plans.sql_parts import (
    valid_date_rows_sql,
    equal,
    top_row_per_group_sql,
    scd_history_sql,
    listed,
    merged,
)

MEMBER_KEY = ["last_name", "first_name", "home_organization"]
CONTENT_COLUMNS = """last_name first_name pay_rate_type pay_rate title_description home_organization
    home_organization_description organization_level type_of_representation gender""".split()
ATTRIBUTES = [name for name in CONTENT_COLUMNS if name not in MEMBER_KEY]
PAY_IS_NUMERIC = "regexp_full_match(trim(pay_rate, ' '), '[+-]?[0-9]+([.][0-9]*)?')"
INTEGER_PAY = f"CASE WHEN {PAY_IS_NUMERIC} THEN TRY_CAST(split_part(trim(pay_rate, ' '), '.', 1) AS INT) END"
DAILY_ROWS = top_row_per_group_sql(
    f"({valid_date_rows_sql('employees')})", [*MEMBER_KEY, "day"], CONTENT_COLUMNS
)

_KEYS = ["first_name", "last_name", "home_organization"]
_TYPE1 = ["home_organization_description"]
_TYPE2 = [name for name in ATTRIBUTES if name not in _TYPE1]
_MEMBER_ORDER = ", ".join(f"{name} NULLS FIRST" for name in MEMBER_KEY)


def _cast_pay_sql(source_sql: str) -> str:
    return f"SELECT * REPLACE ({INTEGER_PAY} AS pay_rate) FROM ({source_sql})"


def _eastern_time_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} - INTERVAL 5 HOUR END"


DEDUPLICATED_FEED = top_row_per_group_sql(
    "employees", [*MEMBER_KEY, "run_date"], CONTENT_COLUMNS
)

DATED_DEDUPLICATED_FEED = (
    f"SELECT {listed(CONTENT_COLUMNS)}, day AS snapshot_date FROM ({DAILY_ROWS})"
)

FIRST_TEXT_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY {_MEMBER_ORDER}) AS key, {listed(CONTENT_COLUMNS)}, 1 AS version,
    '2014-07-15 00:00:00' AS begin_date, CAST(NULL AS VARCHAR) AS end_date, 'Y' AS most_recent
FROM ({DEDUPLICATED_FEED}) WHERE run_date = '7/15/2014'
"""

MIGRATED_DIMENSION = f"""
SELECT key, {listed(_KEYS + ATTRIBUTES)}, {_eastern_time_sql("begin_date")} AS begin_date,
    {_eastern_time_sql("end_date")} AS end_date, version, most_recent
FROM ({_cast_pay_sql("SELECT * FROM employee_dim")})
"""

MIGRATED_FEED = f"SELECT {listed(_KEYS + ATTRIBUTES)}, run_date FROM ({_cast_pay_sql(DEDUPLICATED_FEED)})"

STAFF_MERGE = merged(
    MIGRATED_DIMENSION,
    f"SELECT * FROM ({MIGRATED_FEED}) WHERE run_date = '11/26/2014'",
    "TIMESTAMP '2014-11-26 00:00:00'",
    _KEYS,
    ATTRIBUTES,
    type2=_TYPE2,
    type1=_TYPE1,
)


def _staff_history_sql(date_filter: str) -> str:
    source_sql = f"""SELECT *, CASE WHEN day = DATE '2014-07-15' THEN TIMESTAMP '2014-07-14 19:00:00' ELSE day END AS began
        FROM ({_cast_pay_sql(DAILY_ROWS)}) WHERE {date_filter}"""
    return scd_history_sql(source_sql, "began", _KEYS, ATTRIBUTES, _TYPE2)


STAFF_HISTORY = _staff_history_sql("day >= DATE '2014-07-15'")
FIRST_TYPED_DIMENSION = _staff_history_sql("day = DATE '2014-07-15'")
REPLAYED_HISTORY = scd_history_sql(
    _cast_pay_sql(DAILY_ROWS), "day", _KEYS, ATTRIBUTES, _TYPE2
)

KEYS_OF_UNSEEN_MEMBERS = f"""
SELECT (SELECT coalesce(max(key), 0) FROM employee_dim) + row_number() OVER (ORDER BY {_MEMBER_ORDER}) AS key, *
FROM (SELECT DISTINCT {listed(MEMBER_KEY)} FROM employees) e ANTI JOIN employee_dim d ON {equal("e", "d", MEMBER_KEY)}
"""
