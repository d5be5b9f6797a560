"""DuckDB reference queries for the jobs in ``merges``."""

from dimhist.plans.sql_parts import equal, top_row_per_group_sql, merged

ACCOUNT_KEY = ["account_number"]
TYPE2 = ["first_name", "last_name", "city", "children", "salary"]
TYPE1 = ["double_test"]
ATTRIBUTES = TYPE2 + TYPE1
RUN_TIME = "TIMESTAMP '2014-12-26 00:00:00'"

STAGED_ACCOUNTS = top_row_per_group_sql(
    "account_stage", ACCOUNT_KEY, ["timestamp_test", *ATTRIBUTES]
)


def account_merge_sql(
    source_sql: str = STAGED_ACCOUNTS, **merge_options: list[str] | bool
) -> str:
    """Build a query that merges the rows of ``source_sql`` into the stored dimension."""
    return merged(
        "SELECT * FROM account_dim",
        source_sql,
        RUN_TIME,
        ACCOUNT_KEY,
        ATTRIBUTES,
        **merge_options,
    )


HYBRID_MERGE = account_merge_sql(type2=TYPE2, type1=TYPE1)
TYPE1_MERGE = account_merge_sql(type1=ATTRIBUTES)
TYPE2_MERGE = account_merge_sql(type2=ATTRIBUTES)
UNTRACKED_NAMES_MERGE = account_merge_sql(
    type2=TYPE2[2:], type1=TYPE1, untracked=TYPE2[:2]
)
PARTIAL_MERGE = account_merge_sql(type2=["salary"], type1=TYPE1)
CLOSE_ABSENT_MERGE = account_merge_sql(type2=TYPE2, type1=TYPE1, close_absent=True)

CHANGE_CLASSES = f"""
WITH s AS ({STAGED_ACCOUNTS}), t AS (SELECT * FROM account_dim WHERE end_date IS NULL)
SELECT t.account_number, t.key, CASE
    WHEN NOT {equal("t", "s", TYPE2)} THEN 'type2'
    WHEN NOT {equal("t", "s", TYPE1)} THEN 'type1'
    ELSE 'unchanged' END AS action
FROM t JOIN s ON {equal("t", "s", ACCOUNT_KEY)}
UNION ALL SELECT account_number, key, 'absent' FROM t ANTI JOIN s ON {equal("t", "s", ACCOUNT_KEY)}
UNION ALL SELECT account_number, NULL, 'new' FROM s ANTI JOIN t ON {equal("t", "s", ACCOUNT_KEY)}
"""
