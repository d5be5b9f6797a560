"""Compare each job that is expressible in SQL with its reference query on columns, types and rows."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from dimhist.plans import discover_jobs
from dimhist.plans.accounts import (
    histories,
    histories_sql,
    merges,
    merges_sql,
    postings,
    postings_sql,
    retention,
    retention_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from dimhist.plans.accounts import loads as account_loads
from dimhist.plans.accounts import loads_sql as account_loads_sql
from dimhist.plans.accounts import reports as account_reports
from dimhist.plans.accounts import reports_sql as account_reports_sql
from dimhist.plans.staff import (
    derived,
    derived_sql,
    movement,
    movement_sql,
    quality,
    quality_sql,
)
from dimhist.plans.staff import loads as staff_loads
from dimhist.plans.staff import loads_sql as staff_loads_sql
from dimhist.plans.staff import reports as staff_reports
from dimhist.plans.staff import reports_sql as staff_reports_sql
from tests.support import HOT_GROUP_CONF, assert_matches_sql, plans_run, settings

REFERENCE_SQL_BY_JOB = {
    merges.merge_hybrid: merges_sql.HYBRID_MERGE,
    merges.classify_changes: merges_sql.CHANGE_CLASSES,
    merges.merge_type1_only: merges_sql.TYPE1_MERGE,
    merges.merge_type2_only: merges_sql.TYPE2_MERGE,
    merges.merge_untracked_fields: merges_sql.UNTRACKED_NAMES_MERGE,
    merges.merge_partial_spec: merges_sql.PARTIAL_MERGE,
    merges.merge_close_absent: merges_sql.CLOSE_ABSENT_MERGE,
    account_loads.account_load_job: merges_sql.HYBRID_MERGE,
    account_loads.merge_mapped_columns: account_loads_sql.IMPORT_MERGE,
    account_loads.load_with_quarantine: account_loads_sql.VALID_ACCOUNTS_MERGE,
    account_loads.account_first_load: account_loads_sql.FIRST_LOAD,
    account_loads.account_load_publish: account_loads_sql.LIVE_AND_BACKUP,
    account_loads.account_load_shared_history: merges_sql.HYBRID_MERGE,
    account_loads.merge_change_set: account_loads_sql.CHANGE_SET,
    account_loads.load_preflight_check: account_loads_sql.LOAD_PROBLEMS,
    histories.account_feed_replay: histories_sql.REPLAYED_FEED,
    histories.rollback_and_reload: histories_sql.REPLAYED_WITHOUT_FAULTY_RUN,
    histories.late_snapshot_backfill: histories_sql.BACKFILLED_DIMENSION,
    histories.history_from_change_times: histories_sql.CHANGE_TIME_HISTORY,
    histories.history_bitemporal: histories_sql.BITEMPORAL_HISTORY,
    retention.database_retire: retention_sql.TABLES_AFTER_RETIREMENT,
    retention.departed_accounts_erase: retention_sql.TABLES_AFTER_ERASURE,
    histories.merge_all_types: histories_sql.PROFILE_VERSIONS,
    histories.histories_temporal_join: histories_sql.VERSIONS_WITH_TIER,
    upkeep.dimension_integrity_audit: upkeep_sql.INTEGRITY_PROBLEMS,
    upkeep.history_repair: upkeep_sql.REPAIRED_DIMENSION,
    upkeep.history_overwrite_type1: upkeep_sql.OVERWRITTEN_SCORE_HISTORY,
    upkeep.history_compact: upkeep_sql.COMPACTED_DIMENSION,
    upkeep.dimension_reconcile: upkeep_sql.BACKUP_SYMMETRIC_DIFFERENCE,
    upkeep.backup_drift_audit: upkeep_sql.BACKUP_DRIFT,
    upkeep.history_sorted_export: upkeep_sql.SORTED_HISTORY,
    upkeep.duplicate_account_clusters: upkeep_sql.ACCOUNT_CLUSTERS,
    account_reports.dimension_current: account_reports_sql.CURRENT_ACCOUNTS,
    account_reports.dimension_as_of: account_reports_sql.ACCOUNTS_AS_OF,
    account_reports.monthly_city_totals: account_reports_sql.MONTHLY_CITY_TOTALS,
    account_reports.yearly_city_averages: account_reports_sql.YEARLY_CITY_AVERAGES,
    account_reports.dimension_net_changes: account_reports_sql.NET_CHANGES,
    account_reports.attribute_change_log: account_reports_sql.ATTRIBUTE_CHANGES,
    account_reports.history_with_current_and_prior: account_reports_sql.CURRENT_AND_PRIOR_CITY,
    account_reports.load_history_stats: account_reports_sql.LOAD_STATISTICS,
    postings.postings_key_lookup: postings_sql.KEYED_POSTINGS,
    postings.postings_as_was_as_is: postings_sql.HISTORICAL_AND_CURRENT_TOTALS,
    postings.postings_inferred_members: postings_sql.PLACEHOLDER_ACCOUNTS,
    postings.merge_into_placeholders: postings_sql.MERGE_INTO_PLACEHOLDERS,
    postings.postings_restate_keys: postings_sql.RESTATED_KEYS,
    postings.history_archive: postings_sql.STORAGE_TIERS,
    streams.stream_dimension_load: streams_sql.FEED_HISTORY,
    streams.stream_current_accounts: streams_sql.LATEST_VALUES,
    streams.stream_delivery_monitor: streams_sql.DELIVERY_COUNTS,
    streams.stream_postings_by_city: streams_sql.POSTINGS_BY_CITY,
    streams.stream_postings_latest_record: streams_sql.POSTINGS_WITH_RECORD,
    staff_loads.employee_feed_dedupe: staff_loads_sql.DEDUPLICATED_FEED,
    staff_loads.stream_feed_dedupe: staff_loads_sql.DATED_DEDUPLICATED_FEED,
    staff_loads.employee_initial_load: staff_loads_sql.FIRST_TEXT_DIMENSION,
    staff_loads.employee_load_job: staff_loads_sql.STAFF_MERGE,
    staff_loads.employee_history_build: staff_loads_sql.STAFF_HISTORY,
    staff_loads.replay_history: staff_loads_sql.REPLAYED_HISTORY,
    staff_loads.employee_dim_restore: staff_loads_sql.FIRST_TYPED_DIMENSION,
    staff_loads.surrogate_keys_repeatable: staff_loads_sql.KEYS_OF_UNSEEN_MEMBERS,
    derived.organization_dimension_build: derived_sql.ORGANIZATION_HISTORY,
    derived.person_dimension_build: derived_sql.PERSON_HISTORY,
    staff_reports.employee_history_browse: staff_reports_sql.FIRST_STAFF_VERSIONS,
    staff_reports.employee_history_clustered: staff_reports_sql.STAFF_VERSIONS,
    staff_reports.employee_lookup: staff_reports_sql.NAME_LOOKUP,
    staff_reports.pay_rollup: staff_reports_sql.PAY_SUBTOTALS,
    quality.snapshot_calendar: quality_sql.RUN_DATES,
    quality.feed_profile: quality_sql.COLUMN_PROFILE,
    quality.feed_duplicate_report: quality_sql.DUPLICATE_MEMBERS,
    quality.migration_loss_report: quality_sql.PAY_CONVERSION_OUTCOMES,
    quality.natural_key_candidates: quality_sql.KEY_COLLISIONS,
    quality.attribute_volatility: quality_sql.ATTRIBUTE_CHANGE_COUNTS,
    quality.key_spelling_variants: quality_sql.SPELLING_VARIANTS,
    quality.key_typo_candidates: quality_sql.TYPO_PAIRS,
    movement.member_presence_spells: movement_sql.PRESENCE_INTERVALS,
    movement.headcount_movement: movement_sql.HEADCOUNTS,
    movement.employee_transfers: movement_sql.TRANSFERS,
    movement.employee_identity_chains: movement_sql.PERSONS,
    movement.stale_open_members: movement_sql.STALE_OPEN_ROWS,
    movement.snapshot_diff_counted: movement_sql.SNAPSHOT_DIFFERENCES,
}


def assert_can_be_aggregated(df):
    """Assert that the grouped row counts sum to the total row count.

    Pruning all columns, or all but one, exercises different optimizer paths than a full read.
    """
    groups = df.groupBy(df.columns[0]).agg({"*": "count"}).collect()
    assert sum(size for _, size in groups) == df.count()


@pytest.fixture(
    scope="module", params=["small_dir", "odd_dir", "odd_dir+hot", "empty_dir"]
)
def checks(request, spark):
    """Run the selected jobs on one dataset concurrently, since each job uses only a few cores.

    The edge-case dataset runs twice, the second time with the hot-key threshold lowered to a few rows.
    """
    data_dir = request.getfixturevalue(request.param.removesuffix("+hot"))
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if "checks" in item.fixturenames
    }

    def check_job(job):
        result = job(spark, data_dir)
        assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
        if request.param == "small_dir":
            assert_can_be_aggregated(result)

    with (
        settings(spark, HOT_GROUP_CONF if request.param.endswith("+hot") else {}),
        plans_run(spark) as plans,
        ThreadPoolExecutor(4) as pool,
    ):
        futures = {
            job: pool.submit(check_job, job)
            for job in REFERENCE_SQL_BY_JOB
            if job in selected_jobs
        }
    return SimpleNamespace(outcomes=futures, plans=plans)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(checks, job):
    checks.outcomes[job].result()


def test_results_without_reference_sql_can_be_aggregated(spark, odd_dir):
    jobs_without_sql = [
        job for job in discover_jobs().values() if job not in REFERENCE_SQL_BY_JOB
    ]
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda job: assert_can_be_aggregated(job(spark, odd_dir)),
                jobs_without_sql,
            )
        )


def test_plans_have_no_cross_joins_or_python_udfs(checks):
    assert len(checks.plans) >= len(checks.outcomes)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        "".join(checks.plans),
    )
