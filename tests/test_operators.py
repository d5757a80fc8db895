"""Table operators on small built tables with odd rows: rules, merges, statuses, reconciliation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st
from recordweave.operators import aggregates, joins, merge, reconcile, records

# --- business rules ---------------------------------------------------------------

RULE_ROWS = [
    # SSSN, E2, ACTION, violation, correction, error, accepted (batch with errors)
    ("1", "S", "300", False, False, False, True),
    ("2", "S", "399", False, False, False, True),
    ("3", "S", "400", True, False, True, False),
    ("4", "S", "800", True, True, False, False),
    ("5", "A", "800", False, True, False, True),
    ("6", "S", None, True, False, True, False),
    ("7", "S", "35", False, False, False, True),
    ("8", None, "999", False, False, False, True),
    ("9", "S", "3000", False, False, False, True),
    ("10", "S", " 350", True, False, True, False),
]


@pytest.fixture()
def rule_rows(spark):
    return spark.createDataFrame([r[:3] for r in RULE_ROWS], "SSSN string, E2 string, ACTION string")


# --- merges -------------------------------------------------------------------------

SYNC = "id bigint, ein string, column1 string, column2 string"


@pytest.fixture()
def sync_pair(spark):
    source = spark.createDataFrame(
        [(1, "e1", "a", "b"), (2, "e2", "new", "b"), (3, "e3", "a", "b"), (40, "e4", None, "b"), (5, "e5", "a", "b"),
         (5, "e5", "a", "b"), (7, None, "n", "n")],
        SYNC,
    )
    target = spark.createDataFrame(
        [(1, "e1", "a", "b"), (2, "e2", "a", "b"), (3, "e3", None, "b"), (4, "e4", "a", "b"), (6, "e6", "a", "b"),
         (8, None, "t", "t")],
        SYNC,
    )
    return target, source


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def test_merge_changed(spark, sync_pair):
    target, source = sync_pair
    got = as_set(merge.merge_changed(target, source))
    assert got == Counter([
        (1, "e1", "a", "b"), (2, "e2", "new", "b"), (3, "e3", None, "b"), (40, "e4", None, "b"),
        (5, "e5", "a", "b"), (6, "e6", "a", "b"), (8, None, "t", "t"), (7, None, "n", "n"),
    ])


def test_merge_changed_null_safe(spark, sync_pair):
    target, source = sync_pair
    got = as_set(merge.merge_changed(target, source, null_safe=True))
    assert (3, "e3", "a", "b") in got


def test_merge_changes_replay_gives_merge(spark, sync_pair):
    target, source = sync_pair
    changes = merge.merge_changes(target, source).collect()
    assert Counter(r.action for r in changes) == Counter({"UPDATE": 2, "INSERT": 2})
    replayed = Counter(tuple(r) for r in target.collect())
    for r in changes:
        if r.action == "UPDATE":
            replayed[(r.old_id, r.old_ein, r.old_column1, r.old_column2)] -= 1
        replayed[(r.new_id, r.new_ein, r.new_column1, r.new_column2)] += 1
    assert +replayed == as_set(merge.merge_changed(target, source))


def test_merge_fails_on_conflicting_source(spark, sync_pair):
    target, source = sync_pair
    conflicting = source.union(spark.createDataFrame([(9, "e2", "other", "b")], SYNC))
    with pytest.raises(Exception, match="two distinct source rows"):
        merge.merge_changed(target, conflicting).collect()


def test_conflicting_new_keys_are_both_inserted(spark, sync_pair):
    target, source = sync_pair
    doubled = source.union(spark.createDataFrame([(9, "e9", "x", "y"), (10, "e9", "z", "y")], SYNC))
    got = as_set(merge.merge_changed(target, doubled))
    assert got[(9, "e9", "x", "y")] == 1 and got[(10, "e9", "z", "y")] == 1


keys = st.sampled_from(["k1", "k2", "k3", "k4"])
vals = st.one_of(st.none(), st.sampled_from(["a", "b"]))


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), keys, vals, vals), max_size=5, unique_by=lambda r: r[1]),
    st.lists(st.tuples(st.integers(0, 3), keys, vals, vals), max_size=5, unique_by=lambda r: r[1]),
)
def test_merge_is_idempotent_and_keeps_target_rows(spark, t_rows, s_rows):
    target = spark.createDataFrame(t_rows, SYNC)
    source = spark.createDataFrame(s_rows, SYNC)
    once = merge.merge_changed(target, source)
    twice = merge.merge_changed(once, source)
    assert as_set(once) == as_set(twice)
    source_keys = {r[1] for r in s_rows}
    for r in t_rows:
        if r[1] not in source_keys:
            assert as_set(once)[r] >= 1


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame(
        [("002", "old", "old", dt.datetime(2024, 5, 1)), ("003", "old", "old", dt.datetime(2024, 5, 1))],
        "pern string, field1 string, field2 string, last_update timestamp_ntz",
    )
    source = spark.createDataFrame(
        [("001", "a", "x", dt.datetime(2024, 6, 2)), ("002", "b", "y", None)],
        "pern string, field1 string, field2 string, last_update timestamp_ntz",
    )
    got = {r.pern: tuple(r)[1:] for r in merge.upsert(target, source, "pern").collect()}
    assert got == {
        "001": ("a", "x", dt.datetime(2024, 6, 2)),
        "002": ("b", "y", None),
        "003": ("old", "old", dt.datetime(2024, 5, 1)),
    }


def test_one_per_key_orders_nulls_lowest(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, None, "S", "d", t), (1, "n", None, "d", t), (1, "a", "S", "d", t - dt.timedelta(1)), (2, "x", "A", None, t),
         (2, "x", "A", None, t)],
        "id bigint, nr string, d2 string, dt string, received_at timestamp_ntz",
    )
    got = {r.id: (r.nr, r.d2) for r in aggregates.one_per_key(df, "id", ["received_at", "nr", "d2", "dt"]).collect()}
    assert got == {1: ("n", None), 2: ("x", "A")}


def test_latest_date_keeps_rows(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t), (1, t + dt.timedelta(1)), (1, t), (2, t)], "id bigint, received_at timestamp_ntz")
    out = aggregates.latest_date(df, "id", "received_at").collect()
    assert len(out) == 4
    assert {(r.id, r.latest_date) for r in out} == {(1, t + dt.timedelta(1)), (2, t)}


# --- statuses ------------------------------------------------------------------------


@pytest.fixture()
def status_tables(spark):
    codes = spark.createDataFrame(
        [(1, "Open"), (2, "Closed"), (None, "Pending"), (2, "Closed")], "request_status_id int, request_status string"
    )
    t = dt.datetime(2024, 7, 1)
    updates = spark.createDataFrame(
        [("r1", "Closed", "c", "c", t), ("r1", "Closed", "c", "c", t), ("r2", "Open", "c", "c", t),
         ("r3", "Bogus", "c", "c", t), ("r4", "Open", "c", "c", t), ("r5", None, "c", "c", t),
         ("r2", "Pending", "c", "c", t), (None, "Open", "c", "c", t)],
        "request_id string, request_status string, column1 string, column2 string, received_at timestamp_ntz",
    )
    requests = spark.createDataFrame(
        [("r1", 1, "x", "y"), ("r2", 1, "x", "y"), ("r3", 1, "x", "y"), ("r5", 1, "x", "y"), ("r6", 9, "x", "y")],
        "request_id string, request_status_id int, column1 string, column2 string",
    )
    return updates, requests, codes


def test_status_sync_cases(spark, status_tables):
    updates, requests, codes = status_tables
    resolved = joins.resolve_lookup(updates, codes)
    assert resolved.count() == 5
    misses = Counter(r.request_status for r in joins.lookup_misses(updates, codes).collect())
    assert misses == Counter({"Bogus": 1, None: 1, "Pending": 1})
    updated = {r.request_id: r.request_status_id for r in merge.update_from(requests, resolved).collect()}
    assert updated == {"r1": 2, "r2": 1, "r3": 1, "r5": 1, "r6": 9}
    decoded = {r.request_id: r.request_status for r in joins.decode_lookup(requests, codes).collect()}
    assert "r6" not in decoded and decoded["r1"] == "Open"
    log = Counter(
        (r.request_id, r.operation)
        for r in merge.audit_log(updates, requests, codes, 7, dt.datetime(2024, 7, 1)).collect()
    )
    assert log[("r1", "UPDATE")] == 1
    assert log[("r3", "RequestStatusID not found")] == 1
    assert log[("r4", "NO CHANGE")] == 1
    assert log[(None, "NO CHANGE")] == 1
    check = {r.src_request_id for r in reconcile.validate_load(updates, joins.decode_lookup(requests, codes)).collect()}
    assert "r4" in check and "r3" in check and "r5" not in check


def test_update_from_fails_on_tied_conflict(spark, status_tables):
    _, requests, codes = status_tables
    t = dt.datetime(2024, 7, 1)
    tied = spark.createDataFrame(
        [("r1", 1, "c", "c", t), ("r1", 2, "c", "c", t)],
        "request_id string, request_status_id int, column1 string, column2 string, received_at timestamp_ntz",
    )
    with pytest.raises(Exception, match="conflicting latest updates"):
        merge.update_from(requests, tied).collect()
    assert {r.request_status_id for r in merge.update_from(requests, tied, on_conflict="max").where("request_id = 'r1'").collect()} == {2}


# --- reconciliation -----------------------------------------------------------------------

IDS = "copy string, id bigint, ein string, col1 string, col2 string, col3 string, col4 string"


@pytest.fixture()
def copies(spark):
    rows = [
        ("hi1", 1, "a", "x", None, None, None), ("si2", 1, "a", "x", None, None, None),
        ("hi1", 2, "b", None, None, None, None), ("hi1", 2, "b", None, None, None, None),
        ("si2", 3, "c", None, None, None, None),
        ("hi1", 4, "d", None, None, None, None), ("si2", 4, "x", None, None, None, None),
        ("hi1", 5, None, None, None, None, None), ("si2", 5, None, None, None, None, None),
        ("hi1", None, "f", None, None, None, None),
    ]
    return spark.createDataFrame(rows, IDS)


def test_reconcile_pair_cases(spark, copies):
    got = Counter(tuple(r) for r in reconcile.reconcile_all(copies, ("hi1", "si2")).collect())
    pair = "hi1 vs si2"
    assert got == Counter([
        (pair, 2, "b", None, None, "Missing in si2"),
        (pair, None, None, 3, "c", "Missing in hi1"),
        (pair, 4, "d", None, None, "Missing in si2"),
        (pair, None, None, 4, "x", "Missing in hi1"),
        (pair, 5, None, None, None, "Missing in si2"),
        (pair, None, None, 5, None, "Missing in hi1"),
        (pair, None, "f", None, None, "Missing in hi1"),
    ])
    rows = Counter(tuple(r) for r in reconcile.reconcile_rows(copies, ("hi1", "si2")).collect())
    assert rows[(pair, 2, "b", None, None, "Missing in si2")] == 2


def test_reconcile_swap_mirrors(spark, copies):
    forward = reconcile.reconcile_all(copies, ("hi1", "si2")).collect()
    backward = reconcile.reconcile_all(copies, ("si2", "hi1")).collect()
    assert len(forward) == len(backward)
    mirrored = {(r.right_id, r.right_ein, r.left_id, r.left_ein) for r in backward}
    assert {(r.left_id, r.left_ein, r.right_id, r.right_ein) for r in forward} == mirrored


def test_compare_attributes_cases(spark, copies):
    got = reconcile.compare_attributes(copies, ("hi1", "si2")).collect()
    assert Counter(r.error_type for r in got)["Mismatch"] == 1
    diffs = reconcile.compare_attributes(copies, ("hi1", "si2"), only_differences=True).collect()
    assert all(r.error_type != "Mismatch" for r in diffs)
    assert any(r.id == 3 and r.error_type == "Missing in hi1" for r in diffs)


def test_reconcile_on_id_and_collated(spark):
    rows = [
        ("current1", 1, "Ann", None, None, None, None), ("current2", 1, "ANN ", None, None, None, None),
        ("current1", 2, "Bo", None, None, None, None), ("current2", 2, None, None, None, None, None),
    ]
    copies = spark.createDataFrame(rows, IDS)
    on_id = Counter(r.error_type for r in reconcile.reconcile_on_id(copies, ("current1", "current2")).collect())
    assert on_id == Counter({"EIN Mismatch": 2})
    collated = reconcile.reconcile_collated(copies, ("current1", "current2")).collect()
    assert {(r.left_id, r.left_ein, r.right_id, r.right_ein) for r in collated} == {(2, "Bo", None, None), (None, None, 2, None)}


def test_latest_date_agreement_multiplies(spark):
    d1, d5, d4 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 4)
    a = spark.createDataFrame([("p", d1), ("p", d5), (None, d5)], "pern string, last_update timestamp_ntz")
    b = spark.createDataFrame([("p", d5), ("p", None), (None, d5)], "pern string, last_update timestamp_ntz")
    assert joins.latest_date_agreement(a, b).count() == 4
    c = spark.createDataFrame([("p", d4)], "pern string, last_update timestamp_ntz")
    assert joins.latest_date_agreement(a, c).count() == 0


# --- landed pages --------------------------------------------------------------------------


def test_gate_pages_modes(spark):
    pages = spark.createDataFrame(
        [(1, 10, "f", "1", "S"), (2, 10, "f", "2", "E"), (3, 10, "f", "3", "S"), (4, 11, "f", "1", None),
         (5, 12, "f", "1", "S"), (6, 12, "f", "1", "S")],
        "page_id bigint, batch_id bigint, appid string, pagenumber string, status string",
    )
    assert {r.page_id for r in records.gate_pages(pages).collect()} == {1, 5, 6}
    assert records.gate_pages(pages, "ignore").count() == 6
    with pytest.raises(Exception, match="bad page"):
        records.gate_pages(pages, "raise").collect()


@pytest.mark.parametrize("total,size,pages", [(0, 2, 1), (2, 2, 1), (3, 2, 2), (4, 2, 2)])
def test_pages_needed(spark, total, size, pages):
    page_rows = [(i, 1, "f", str(i), str(size), str(total), "S", dt.datetime(2025, 1, 1)) for i in range(1, pages + 1)]
    df = spark.createDataFrame(
        page_rows,
        "page_id bigint, batch_id bigint, appid string, pagenumber string, pagesize string, "
        "totalrecordcount string, status string, landed_at timestamp_ntz",
    )
    recs = spark.createDataFrame([], "page_id bigint, pos int, field array<struct<name:string,value:string,number:bigint>>")
    row = records.run_summary(df, recs).first()
    assert row.pages_needed == pages and row.pages_complete


def test_id_mismatch_and_null_safe_options(spark):
    rows = [
        ("current1", 1, "Ann", None, None, None, None), ("current2", 2, "Ann", None, None, None, None),
        ("current1", 3, "Bo", None, None, None, None), ("current2", 3, "Bo", None, None, None, None),
    ]
    copies = spark.createDataFrame(rows, IDS)
    by_ein = Counter(r.error_type for r in reconcile.reconcile_on_id(copies, ("current1", "current2"), match="ein").collect())
    assert by_ein == Counter({"ID Mismatch": 1})
    src = spark.createDataFrame([("r1", None, "a", "b")], "request_id string, request_status string, column1 string, column2 string")
    tgt = spark.createDataFrame([("r1", "Open", "a", "b")], "request_id string, request_status string, column1 string, column2 string")
    assert reconcile.validate_load(src, tgt).count() == 0
    assert reconcile.validate_load(src, tgt, null_safe=True).count() == 1
    people = spark.createDataFrame([("1", None)], "pern string, field1 string")
    assert records.stringify(people, null_as="").first().field1 == ""


def test_field_names_in_first_seen_order(spark):
    # Made-up records: names first appear on the same page in a non-alphabetical order.
    rows = [
        (2, 0, [("ZED", "1", None), ("ALPHA", "2", None)]),
        (2, 1, [("MID", None, 3), ("ZED", "x", None)]),
        (1, 5, [("LATE", "y", None)]),
        (1, 4, [("EARLY", "z", None), ("LATE", "w", None)]),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, pos int, field array<struct<name:string,value:string,number:bigint>>")
    assert records.discover_field_names(df) == ["EARLY", "LATE", "ZED", "ALPHA", "MID"]
    tagged = df.withColumn("appid", F.when(F.col("page_id") == 1, "a").otherwise("b"))
    found = records.discover_names_by_group(tagged, "appid", key_name="MID")
    assert found == {"a": (["EARLY", "LATE"], False), "b": (["ZED", "ALPHA", "MID"], True)}


def test_missing_page_numbers(spark):
    # Made-up runs: run 1 announces 5 records at size 2 (3 pages) but lands pages 1 and 3 (page 3 twice);
    # run 2 is complete; run 3's total does not parse, so nothing can be said to be missing.
    t = dt.datetime(2025, 1, 2)
    pages = spark.createDataFrame(
        [(1, 1, "f", "1", "2", "5", "S", t), (2, 1, "f", "3", "2", "5", "S", t), (3, 1, "f", "3", "2", " 5", "S", t),
         (4, 2, "f", "1", "2", "2", "S", t), (5, 3, "f", "2", "2", "n/a", "S", t)],
        "page_id bigint, batch_id bigint, appid string, pagenumber string, pagesize string, "
        "totalrecordcount string, status string, landed_at timestamp_ntz",
    )
    summary = records.run_pages(pages)
    missing = {(r.batch_id, r.pagenumber) for r in records.missing_page_numbers(pages, summary).collect()}
    assert missing == {(1, 2)}
    complete = {r.batch_id: r.pages_complete for r in summary.collect()}
    assert complete == {1: False, 2: True, 3: False}
    assert {r.batch_id: r.pages_repeated for r in summary.collect()}[1] == 1


def test_incremental_extract_advances_its_cutoff(spark, small_tables, tmp_path):
    from recordweave.plans import feeds

    state = str(tmp_path / "cutoff")
    run1 = feeds.incremental_extract(spark, small_tables, state_root=state, out_root=str(tmp_path / "out1"))
    latest = run1.agg(F.max("last_update")).first()[0]
    assert run1.count() > 0 and latest is not None
    run2 = feeds.incremental_extract(spark, small_tables, state_root=state, out_root=str(tmp_path / "out2"))
    times = {r.last_update for r in run2.select("last_update").distinct().collect()}
    assert times == {latest}


# --- edge cases of envelopes, times and keys ------------------------------------


def test_one_bad_run_does_not_stop_the_others(spark):
    # made-up envelopes: a page size of 0, and a total of more than 2**31 pages
    rows = [
        (1, 10, "core01", "1", "0", "5", "S"),
        (2, 11, "core01", "1", "1", "3000000000", "S"),
        (3, 11, "core01", "4", "1", "3000000000", "S"),
        (4, 12, "core01", "1", "500", "3", "S"),
    ]
    pages = spark.createDataFrame(
        rows, "page_id bigint, batch_id bigint, appid string, pagenumber string, pagesize string, totalrecordcount string, status string"
    ).withColumn("landed_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    summary = records.run_pages(pages)
    assert {r.batch_id: (r.pages_needed, r.pages_complete) for r in summary.collect()} == {
        10: (None, False), 11: (3_000_000_000, False), 12: (1, True),
    }
    gaps = {(r.batch_id, r.first, r.last) for r in records.missing_page_ranges(pages, summary).collect()}
    assert gaps == {(11, 2, 3), (11, 5, 3_000_000_000)}


def test_more_than_a_thousand_field_names_become_columns(spark):
    row = spark.range(1).selectExpr(
        "id AS page_id", "0 AS pos",
        "transform(sequence(1, 1100), i -> named_struct('name', 'F' || i, 'value', string(i), 'number', bigint(null))) AS field",
    )
    assert len(records.pivot_fields(row).columns) == 1102


def test_a_row_without_any_key_is_reported_once_per_pair(spark):
    rows = spark.createDataFrame(
        [("a", None, None), ("b", None, None), ("a", None, "x"), ("b", None, "x"), ("c", 1, "y")],
        "copy string, id bigint, ein string",
    )
    for job in (reconcile.reconcile_all, reconcile.reconcile_collated, reconcile.reconcile_on_id):
        found = sorted(map(tuple, job(rows, ["a", "b"]).collect()), key=str)
        assert found == [
            ("a vs b", None, "x", None, None, "Missing in a"),
            ("a vs b", None, None, None, "x", "Missing in a"),
            ("a vs b", None, None, None, None, "Missing in a"),
        ], job.__name__
    assert reconcile.reconcile_rows(rows, ["a", "b"]).count() == 4


def test_more_copies_than_one_mask_has_bits(spark):
    names = [f"copy{i:02d}" for i in range(70)]
    # made-up copies: all hold id 1, only the first and the last hold id 2, one holds each id from 100 on
    held = [(name, 1, "a") for name in names] + [(names[0], 2, "b"), (names[69], 2, "b")]
    held += [(name, 100 + i, "c") for i, name in enumerate(names)]
    copies = spark.createDataFrame([(*row, None, None, None, None) for row in held], IDS)
    own = {name: {(id_, ein) for copy, id_, ein in held if copy == name} for name in names}
    want = Counter()
    for i, left in enumerate(names):
        for right in names[i + 1 :]:
            pair = f"{left} vs {right}"
            want.update((pair, *key, None, None, f"Missing in {right}") for key in own[left] - own[right])
            want.update((pair, None, None, *key, f"Missing in {left}") for key in own[right] - own[left])
    assert Counter(map(tuple, reconcile.reconcile_all(copies, names).collect())) == want
    assert Counter(map(tuple, reconcile.reconcile_rows(copies, names).collect())) == want
    labels = reconcile.compare_attributes(copies, names).groupBy("error_type").count().collect()
    mismatches = {row.error_type: row["count"] for row in labels}["Mismatch"]
    assert mismatches == 70 * 69 // 2 + 1 and sum(row["count"] for row in labels) == mismatches + sum(want.values())
