"""Jobs for the account dimension, its sources and the postings that reference it."""

from dataclasses import replace
from datetime import date

from dimhist.spec import DimensionSpec

ACCOUNT_KEY = ["account_number"]
NAME_COLUMNS = ["first_name", "last_name"]
DEMOGRAPHIC_COLUMNS = ["city", "children", "salary"]
SCORE_COLUMNS = ["double_test"]

# Deduplicate staged rows by keeping the most recently extracted row per account.
ACCOUNT_DIM_SPEC = DimensionSpec.of(
    ACCOUNT_KEY,
    type2=NAME_COLUMNS + DEMOGRAPHIC_COLUMNS,
    type1=SCORE_COLUMNS,
    rank_by=["timestamp_test"],
)
# Deduplicate feed records by keeping the most recently written record per account.
FEED_DIM_SPEC = replace(ACCOUNT_DIM_SPEC, rank_by=("record_id",))

# Date of the last load in the stored dimension, and the run date of the staging tables.
LAST_LOAD_DATE = date(2014, 11, 26)
RUN_DATE = date(2014, 12, 26)
