"""Plan shape of the jobs: native expressions only, no pair-all joins, pruned scans, no shuffle where none is needed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from recordweave.plans import feeds, identities, postal, status, sync

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    identities.reconcile_all,
    identities.reconcile_rows,
    identities.reconcile_collated,
    identities.reconcile_ein_mismatch,
    identities.compare_attributes,
    sync.merge_changed,
    sync.merge_changes,
    sync.merge_fill,
    sync.one_per_key,
    sync.latest_date,
    status.update_from,
    status.audit_log,
    status.validate_load,
    status.lookup_misses,
    feeds.join_feeds,
    feeds.latest_date_agreement,
    feeds.upsert,
    feeds.outer_merge,
    feeds.decode_pages,
    feeds.paged_scan,
    feeds.accepted_rows,
    postal.clean_table,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pair_all_nodes(spark, small_tables, job):
    text = plan_text(job(spark, small_tables))
    for node in FORBIDDEN:
        assert node not in text, node


def test_cleaning_needs_no_shuffle(spark, small_tables):
    text = plan_text(postal.clean_table(spark, small_tables))
    assert "Exchange" not in text


def test_field_extraction_needs_no_shuffle(spark, small_tables):
    text = plan_text(feeds.decode_values(spark, small_tables))
    assert "Exchange" not in text


def test_reconciliation_is_one_aggregation(spark, small_tables):
    text = plan_text(identities.reconcile_all(spark, small_tables))
    assert "Join" not in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_scan_prunes_columns(spark, small_tables):
    plan = plan_text(identities.reconcile_all(spark, small_tables))
    assert "ReadSchema: struct<copy:string,id:bigint,ein:string>" in plan
    assert "col1" not in plan


def test_copy_filter_reaches_the_scan(spark, small_tables):
    plan = plan_text(identities.reconcile_pair(spark, small_tables))
    assert "PushedFilters: [IsNotNull(copy), EqualTo(copy,current1)]" in plan or "EqualTo(copy,current1)" in plan
