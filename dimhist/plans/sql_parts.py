"""DuckDB SQL builders shared by the ``_sql`` modules. They favour readability over performance."""

from collections.abc import Sequence


def listed(columns: Sequence[str], table: str = "") -> str:
    """Build a comma-separated column list, optionally qualified by ``table``."""
    return ", ".join(f"{table}.{name}" if table else name for name in columns)


def equal(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe equality predicate between two tables on the given columns."""
    conditions = [
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    ]
    return f"({' AND '.join(conditions) or 'true'})"


def top_row_per_group_sql(
    table: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    """Build a query for the first row of each group in descending order, with nulls last."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_cols)
    return f"""SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {listed(partition_cols)} ORDER BY {order_by}) = 1"""


def with_day_sql(table: str) -> str:
    """Build a query that parses ``run_date`` into a ``day`` column, which is null for invalid dates."""
    return f"""SELECT *, CASE
        WHEN regexp_full_match(run_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND run_date NOT LIKE '%/0000'
        THEN CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) END AS day FROM {table}"""


def valid_date_rows_sql(table: str) -> str:
    """Build a query that filters ``with_day_sql`` to rows with a non-null ``day``."""
    return f"SELECT * FROM ({with_day_sql(table)}) WHERE day IS NOT NULL"


def merged(
    stored: str,
    staged: str,
    effective_time: str,
    keys: Sequence[str],
    attributes: Sequence[str],
    *,
    type2: Sequence[str] = (),
    type1: Sequence[str] = (),
    untracked: Sequence[str] = (),
    close_absent: bool = False,
) -> str:
    """Build an SCD merge as a union of one SELECT per case. ``attributes`` must list every dimension attribute."""
    loaded_cols = {*type2, *type1, *untracked}
    old_values = listed([*keys, *attributes], "t")
    new_values = ", ".join(
        f"s.{name}" if name in loaded_cols or name in keys else f"t.{name}"
        for name in [*keys, *attributes]
    )
    keys_match = equal("t", "s", keys)
    type2_unchanged = equal("t", "s", type2)
    type1_unchanged = equal("t", "s", type1)
    absent_values = (
        f"{effective_time}, t.version, 'N'"
        if close_absent
        else "NULL, t.version, t.most_recent"
    )
    order_by = ", ".join(f"s.{name} NULLS FIRST" for name in keys)
    return f"""
    WITH stored AS ({stored}), s AS ({staged}), t AS (SELECT * FROM stored WHERE end_date IS NULL)
    SELECT t.key, {old_values}, t.begin_date, t.end_date, t.version, t.most_recent
    FROM stored t WHERE end_date IS NOT NULL
    UNION ALL
    SELECT t.key, {old_values}, t.begin_date, {absent_values} FROM t ANTI JOIN s ON {keys_match}
    UNION ALL
    SELECT t.key, {old_values}, t.begin_date, NULL, t.version, t.most_recent
    FROM t JOIN s ON {keys_match} WHERE {type2_unchanged} AND {type1_unchanged}
    UNION ALL
    SELECT t.key, {new_values}, t.begin_date, NULL, t.version, t.most_recent
    FROM t JOIN s ON {keys_match} WHERE {type2_unchanged} AND NOT {type1_unchanged}
    UNION ALL
    SELECT t.key, {old_values}, t.begin_date, {effective_time}, t.version, 'N' FROM t JOIN s ON {keys_match} WHERE NOT {type2_unchanged}
    UNION ALL
    SELECT (SELECT coalesce(max(key), 0) FROM stored) + row_number() OVER (ORDER BY {order_by}, t.version, t.key),
        {new_values}, {effective_time}, NULL, coalesce(t.version, 0) + 1, 'Y'
    FROM s LEFT JOIN t ON {keys_match} WHERE t.key IS NULL OR NOT {type2_unchanged}"""


def scd_history_sql(
    source_sql: str,
    time_col: str,
    keys: Sequence[str],
    attributes: Sequence[str],
    type2: Sequence[str],
) -> str:
    """Build a query for SCD Type 2 history with surrogate keys, given one record per member and ``time_col``."""
    natural_key = listed(keys)
    type2_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in type2
    )
    order_by = ", ".join(f"{name} NULLS FIRST" for name in keys)
    return f"""
    WITH marked AS (
        SELECT *, row_number() OVER w = 1 OR {type2_changed} AS opens
        FROM ({source_sql}) WINDOW w AS (PARTITION BY {natural_key} ORDER BY {time_col})
    ), numbered AS (
        SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY {natural_key} ORDER BY {time_col}) AS INT) AS version
        FROM marked
    ), begun AS (
        SELECT *, CAST(min({time_col}) OVER v AS TIMESTAMP) AS begin_date FROM numbered
        WINDOW v AS (PARTITION BY {natural_key}, version) QUALIFY {time_col} = max({time_col}) OVER v
    ), ended AS (
        SELECT *, lead(begin_date) OVER (PARTITION BY {natural_key} ORDER BY version) AS end_date FROM begun
    )
    SELECT row_number() OVER (ORDER BY begin_date, {order_by}) AS key, {natural_key}, {listed(attributes)},
        begin_date, end_date, version, CASE WHEN end_date IS NULL THEN 'Y' ELSE 'N' END AS most_recent
    FROM ended"""
