"""Every job over the project's tables agrees with its DuckDB checking SQL.

Run over the smallest scale and over the tables with odd rows (NULLs,
repeated rows and keys).
"""

from __future__ import annotations

import pytest

from recordweave.plans import feeds, identities, postal, status, sync
from tests.helpers import assert_same

JOBS = [
    (postal.clean_general, postal.GENERAL_TEXT_SQL),
    (postal.clean_address, postal.ADDRESS_SQL),
    (postal.clean_city, postal.CITY_SQL),
    (postal.clean_state, postal.STATE_SQL),
    (postal.clean_zip5, postal.ZIP5_SQL),
    (postal.clean_zip4, postal.ZIP4_SQL),
    (postal.date_prefix, postal.DATE_PREFIX_SQL),
    (postal.strip_symbols, postal.STRIPPED_SYMBOLS_SQL),
    (postal.parse_ts, postal.PARSED_DATES_SQL),
    (postal.clean_table, postal.CLEANED_VIEW_SQL),
    (postal.clean_string, postal.CLEANED_BY_KIND_SQL),
    (postal.write_csv_round_trip, postal.POSTAL_AS_TEXT_SQL),
    (feeds.parse_compact_ts_report, feeds.COMPACT_TIMES_SQL),
    (feeds.later_of, feeds.LATER_UPDATE_SQL),
    (feeds.decode_pages, feeds.DECODED_PAGES_SQL),
    (feeds.gate_pages, feeds.GATED_PAGE_LIST_SQL),
    (feeds.paged_scan, feeds.RUN_CHECK_SQL),
    (feeds.filtered_extract, feeds.FILTERED_RECORDS_SQL),
    (feeds.fields_to_columns, feeds.WIDE_COLUMNS_SQL),
    (feeds.default_empty, feeds.WIDE_COLUMNS_EMPTY_SQL),
    (feeds.pivot_fields, feeds.ACT03_PIVOT_SQL),
    (feeds.decode_values, feeds.FIELD_VALUES_SQL),
    (feeds.drop_missing_keys, feeds.ACT03_KEYED_SQL),
    (feeds.stringify, feeds.PEOPLE_AS_TEXT_SQL),
    (feeds.blank_by_status, feeds.BLANKED_BUDGET_SQL),
    (feeds.map_codes, feeds.ACTION_TYPES_SQL),
    (feeds.check_range_rule, feeds.RANGE_RULE_SQL),
    (feeds.correction_rows, feeds.CORRECTION_ROWS_SQL),
    (feeds.error_rows, feeds.ERROR_IDS_SQL),
    (feeds.accepted_rows, feeds.BATCH_ACCEPTED_SQL),
    (feeds.accepted_rows_per_row, feeds.ROW_ACCEPTED_SQL),
    (feeds.outer_merge, feeds.ACTION_FEEDS_MERGED_SQL),
    (feeds.join_feeds, feeds.FEED_PAIRS_SQL),
    (feeds.latest_date_agreement, feeds.AGREEING_LATEST_SQL),
    (feeds.upsert, feeds.UPSERTED_PEOPLE_SQL),
    (feeds.integrate_feeds, feeds.INTEGRATED_PEOPLE_SQL),
    (feeds.integrate_wide_feed, feeds.TYPED_WIDE_FEED_SQL),
    (feeds.quarantine_feed_records, feeds.QUARANTINE_REASONS_SQL),
    (feeds.incremental_extract, feeds.CHANGED_CORE_RECORDS_SQL),
    (feeds.land_feeds, feeds.STAGED_RECORDS_SQL),
    (feeds.action_snapshot, feeds.ACTION_SNAPSHOT_SQL),
    (feeds.validated_snapshot, feeds.VALIDATED_SNAPSHOT_SQL),
    (feeds.missing_pages, feeds.MISSING_PAGES_SQL),
    (feeds.field_profile, feeds.FIELD_PROFILE_SQL),
    (feeds.integration_changes, feeds.INTEGRATION_CHANGES_SQL),
    (identities.union_tagged, identities.TAGGED_IDENTITIES_SQL),
    (identities.reconcile_pair, identities.MISSING_CURRENT_PAIR_SQL),
    (identities.reconcile_all, identities.MISSING_IDENTITIES_SQL),
    (identities.reconcile_rows, identities.MISSING_IDENTITY_ROWS_SQL),
    (identities.reconcile_ein_mismatch, identities.ID_AND_EIN_MISMATCHES_SQL),
    (identities.reconcile_collated, identities.MISSING_IDENTITIES_COLLATED_SQL),
    (identities.compare_attributes, identities.ATTRIBUTE_COMPARISON_SQL),
    (identities.compare_attribute_differences, identities.ATTRIBUTE_DIFFERENCES_SQL),
    (identities.discrepancy_report, identities.MISSING_IDENTITIES_SQL),
    (identities.export_report, identities.MISSING_IDENTITIES_SQL),
    (sync.merge_changed, sync.MERGED_TARGET_SQL),
    (sync.merge_changed_null_safe, sync.MERGED_TARGET_NULL_SAFE_SQL),
    (sync.merge_changes, sync.MERGE_CHANGE_ROWS_SQL),
    (sync.new_rows, sync.NEW_SOURCE_ROWS_SQL),
    (sync.side_by_side, sync.TARGET_BESIDE_SOURCE_SQL),
    (sync.duplicate_keys, sync.REPEATED_KEYS_SQL),
    (sync.materialize, sync.DISTINCT_TARGET_SQL),
    (sync.sync_tables, sync.SYNCED_BESIDE_SOURCE_SQL),
    (sync.existing_rows, sync.KNOWN_DELIVERIES_SQL),
    (sync.one_per_key, sync.LATEST_DELIVERY_SQL),
    (sync.latest_date, sync.DELIVERIES_WITH_LATEST_SQL),
    (sync.flag_status, sync.FLAGGED_DELIVERIES_SQL),
    (sync.merge_fill, sync.FILLED_TARGET_SQL),
    (sync.backfill_gaps, sync.BACKFILLED_TARGET_SQL),
    (status.distinct_rows, status.DISTINCT_UPDATES_SQL),
    (status.resolve_lookup, status.RESOLVED_UPDATES_SQL),
    (status.lookup_misses, status.UNRESOLVED_UPDATES_SQL),
    (status.decode_lookup, status.DECODED_REQUESTS_SQL),
    (status.update_from, status.UPDATED_REQUESTS_SQL),
    (status.audit_log, status.RUN_LOG_SQL),
    (status.append_rows, status.APPENDED_LOG_SQL),
    (status.validate_load, status.UNREFLECTED_UPDATES_SQL),
    (status.row_counts, status.STATUS_TABLE_COUNTS_SQL),
    (status.sync_status, status.STATUS_SYNC_CHECK_SQL),
]

#: Jobs that must fail on the odd tables: their sources repeat a target key
#: with different values, or the stored table would repeat its unique key.
FAIL_ON_ODD = {sync.merge_changed, sync.merge_changed_null_safe, sync.merge_changes, sync.sync_tables, sync.materialize}


def _id(job) -> str:
    return f"{job[0].__module__.rsplit('.', 1)[-1]}.{job[0].__name__}"


@pytest.mark.parametrize("job", JOBS, ids=_id)
def test_small_tables(spark, small_tables, job):
    fn, sql = job
    assert_same(fn(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("job", [j for j in JOBS if j[0] not in FAIL_ON_ODD], ids=_id)
def test_odd_tables(spark, odd_tables, job):
    fn, sql = job
    assert_same(fn(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize("fn", sorted(FAIL_ON_ODD, key=lambda f: f.__name__), ids=lambda f: f.__name__)
def test_conflicting_sources_fail(spark, odd_tables, fn):
    with pytest.raises(Exception, match="repeat|two distinct source rows"):
        fn(spark, odd_tables).collect()
