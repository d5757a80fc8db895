"""Sources, sinks and streams: exact round trips, safe replacement, resuming without doubling."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from recordweave.operators import joins, merge
from recordweave.plans import status
from recordweave.plans.feeds import integration_rows
from recordweave.sources import snapshots
from recordweave.streaming import landing
from recordweave.streaming import feeds as stream_feeds
from recordweave.streaming import status as stream_status
from tests.helpers import rows

TEXT = "a string, b string"

# Made-up text with the characters CSV handling tends to lose.
TRICKY = [
    ("001", None),
    ("", " padded "),
    ('q"uote, comma', "line\nbreak"),
    ("\\back\tslash", "ünïcödé"),
    ("NULL", "nan"),
]


def test_failed_write_keeps_current_version(spark, work_dir):
    root = f"{work_dir}/table"
    snapshots.publish(spark.createDataFrame([("1", "x")], TEXT), root)
    first = snapshots.current_path(spark, root)

    def failing(path):
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError):
        snapshots.replace_folder(spark, root, failing)
    assert snapshots.current_path(spark, root) == first
    snapshots.publish(spark.createDataFrame([("2", "y")], TEXT), root)
    assert [tuple(r) for r in snapshots.read_current(spark, root).collect()] == [("2", "y")]


def test_materialize_refuses_repeated_keys(spark, work_dir):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (2, "e", "c")], "id bigint, ein string, c string")
    with pytest.raises(ValueError, match="repeats"):
        snapshots.materialize(df, f"{work_dir}/m", ["id", "ein"])
    with pytest.raises(FileNotFoundError):
        snapshots.current_path(spark, f"{work_dir}/m")
    ok = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "e", "c")], "id bigint, ein string, c string")
    snapshots.materialize(ok, f"{work_dir}/m", ["id", "ein"])
    assert snapshots.read_current(spark, f"{work_dir}/m").count() == 2


def test_append_rows_with_defaults(spark, work_dir):
    rows = spark.createDataFrame([("r1", "Open"), ("r1", "Open")], "request_id string, request_status string")
    cols = ["run_id", "request_id", "request_status", "operation"]
    for run_id in (1, 2):
        snapshots.append_rows(rows, f"{work_dir}/log", run_id, cols, {"run_id": run_id, "operation": "APPEND"})
    log = snapshots.read_runs(spark, f"{work_dir}/log").collect()
    assert Counter(r.run_id for r in log) == Counter({1: 2, 2: 2})


def test_a_repeated_run_replaces_its_log_rows(spark, small_tables, work_dir):
    first = rows(status.audit_log(spark, small_tables, run_id=1, log_path=f"{work_dir}/log"))
    status.audit_log(spark, small_tables, run_id=12, log_path=f"{work_dir}/log")
    assert rows(status.audit_log(spark, small_tables, run_id=1, log_path=f"{work_dir}/log")) == first
    log = snapshots.read_runs(spark, f"{work_dir}/log")
    assert Counter(r.run_id for r in log.collect()) == Counter({1: sum(first.values()), 12: sum(first.values())})
    for _ in range(2):
        status.sync_status(spark, small_tables, out_root=f"{work_dir}/sync", run_id=1)
    assert snapshots.read_runs(spark, f"{work_dir}/sync/log").count() == sum(first.values())


# --- streams -----------------------------------------------------------------------------

FIELD = "array<struct<name:string,value:string,number:bigint>>"


def _page(page_id, batch, appid, number, status, minute, recs):
    return (page_id, batch, appid, str(number), "2", "4", status, dt.datetime(2025, 1, 2, 9, minute), recs)


def _rec(pos, pern, value, update, esc=None):
    fields = [("PERNR", pern, None), ("FIELD1" if esc is None else "FIELD2", value, None), ("LAST_UPDATE", update, None)]
    if esc is not None:
        fields.append(("ESC02", esc, None))
    return (pos, fields)


@pytest.fixture()
def landed_pages(spark):
    # Made-up landed pages of two feeds; the second core run has a bad page 2.
    rows = [
        _page(1, 1, "core01", 1, "S", 0, [_rec(0, "001", "a", "20240601000000"), _rec(1, "002", "b", "20240602000000")]),
        _page(2, 1, "core01", 2, "S", 1, [_rec(0, "001", "c", "20240603000000"), _rec(1, None, "z", "20240603000000")]),
        _page(3, 2, "core01", 1, "S", 2, [_rec(0, "003", "d", "20240604000000")]),
        _page(4, 2, "core01", 2, "E", 3, [_rec(0, "003", "bad", "20240605000000")]),
        _page(5, 3, "stat02", 1, "S", 4, [_rec(0, "001", "x", "20240601000000", "S"), _rec(1, "003", "y", None, "S")]),
        _page(6, 3, "stat02", 2, "S", 5, [_rec(0, "002", "w", "20240601000000", "A")]),
        _page(7, 3, "stat02", 1, "S", 6, [_rec(0, "001", "x2", "20240609000000", "S")]),
    ]
    return spark.createDataFrame(rows, landing.LANDED_PAGE_SCHEMA)


def _write_slices(pages, folder, groups):
    for i, ids in enumerate(groups):
        pages.where(pages.page_id.isin(ids)).coalesce(1).write.parquet(f"{folder}/slice-{i:03d}")


def test_landing_resumes_without_doubling(spark, work_dir, landed_pages):
    store, ckpt, folder = f"{work_dir}/store", f"{work_dir}/ckpt", f"{work_dir}/landing"
    _write_slices(landed_pages, folder, [[1, 2, 3]])
    landing.land_pages(spark, f"{folder}/*", store, ckpt)
    landing.land_pages(spark, f"{folder}/*", store, ckpt)
    landed_pages.where("page_id >= 4").coalesce(1).write.parquet(f"{folder}/slice-later")
    landing.land_pages(spark, f"{folder}/*", store, ckpt)
    flat = spark.read.parquet(store)
    assert flat.count() == sum(max(1, len(p.records)) for p in landed_pages.collect())
    assert flat.select("page_id", "pos").distinct().count() == flat.count()


def test_stream_integration_equals_batch(spark, work_dir, landed_pages):
    people = spark.createDataFrame(
        [("002", "old", "old", dt.datetime(2023, 1, 1)), ("009", "keep", "keep", None)],
        "pern string, field1 string, field2 string, last_update timestamp_ntz",
    )
    flat = landing.flatten_pages(landed_pages)
    batch = merge.upsert(people, integration_rows(landing.pages_of(flat), landing.records_of(flat)), "pern")
    _write_slices(landed_pages, f"{work_dir}/landing", [[7, 2], [5]])
    stream_feeds.stream_integrate_feeds(spark, f"{work_dir}/landing/*", people, f"{work_dir}/job")
    _write_slices(landed_pages, f"{work_dir}/landing2", [[1, 3], [4, 6]])
    streamed = stream_feeds.stream_integrate_feeds(spark, f"{work_dir}/landing*/*", people, f"{work_dir}/job")
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())
    got = {r.pern: r.field1 for r in streamed.collect()}
    assert got["001"] == "c" and got["009"] == "keep"


def test_stream_status_sync_matches_batch(spark, work_dir):
    codes = spark.createDataFrame([(1, "Open"), (2, "Closed"), (None, "Pending")], "request_status_id int, request_status string")
    requests = spark.createDataFrame(
        [("r1", 1, "x", "y"), ("r2", 1, "x", "y"), ("r3", None, "x", "y")],
        "request_id string, request_status_id int, column1 string, column2 string",
    )
    t = dt.datetime(2024, 7, 1)
    updates = spark.createDataFrame(
        [("r1", "Closed", "c", "c", t + dt.timedelta(hours=2)), ("r1", "Open", "c", "c", t),
         ("r2", "Bogus", "c", "c", t), ("r3", "Closed", "c", "c", t), ("r3", "Closed", "c", "c", t),
         ("r9", "Open", "c", "c", t)],
        stream_status.UPDATE_SCHEMA,
    )
    for i, cond in enumerate(["column1 = 'c' AND request_status = 'Closed'", "NOT (request_status = 'Closed')"]):
        updates.where(cond).coalesce(1).write.parquet(f"{work_dir}/updates/slice-{i}")
    streamed = stream_status.stream_status_sync(spark, f"{work_dir}/updates/*", requests, codes, f"{work_dir}/job")
    batch = merge.update_from(requests, joins.resolve_lookup(updates, codes))
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())
    log = stream_status.read_log(spark, f"{work_dir}/job").collect()
    ops = Counter((r.request_id, r.request_status, r.operation) for r in log)
    assert ops[("r3", "Closed", "UPDATE")] == 1
    assert ops[("r2", "Bogus", "RequestStatusID not found")] == 1
    assert ops[("r9", "Open", "NO CHANGE")] == 1

    # a later file repeats one row and brings a new one: only the new one is logged
    again = [("r3", "Closed", "c", "c", t + dt.timedelta(days=1)), ("r3", "Open", "c", "c", t)]
    spark.createDataFrame(again, stream_status.UPDATE_SCHEMA).coalesce(1).write.parquet(f"{work_dir}/updates/slice-2")
    stream_status.stream_status_sync(spark, f"{work_dir}/updates/*", requests, codes, f"{work_dir}/job")
    later = stream_status.read_log(spark, f"{work_dir}/job").collect()
    assert Counter(map(tuple, later)) - Counter(map(tuple, log)) == Counter(
        tuple(r) for r in later if (r.request_id, r.request_status) == ("r3", "Open")
    )
    assert len(later) == len(log) + 1


# --- paged endpoint --------------------------------------------------------------------------


def test_paged_feed_source_reads_every_page(monkeypatch):
    import io
    import json

    from recordweave.sources import paged_http

    # Made-up endpoint answers: 5 records at page size 2 need 3 pages; values are strings or integers.
    records = [[{"name": "PERNR", "value": f"00{i}"}, {"name": "FIELD1", "value": i}] for i in range(5)]
    asked = []

    def answer(request, timeout):
        page = json.loads(request.data)["pagenumber"]
        asked.append(page)
        if asked.count(page) == 1:
            raise ConnectionResetError  # every first request fails
        body = {
            "appid": "core01", "pagenumber": page, "pagesize": 2, "totalrecordcount": " 5", "status": "S",
            "row": [{"field": f} for f in records[(page - 1) * 2: page * 2]],
        }
        return io.BytesIO(json.dumps(body).encode())

    monkeypatch.setattr(paged_http.urllib.request, "urlopen", answer)
    monkeypatch.setattr(paged_http.time, "sleep", lambda seconds: None)
    options = {"url": "http://feeds.invalid", "appid": "core01", "pagesize": "2", "pagespertask": "2", "batchid": "7"}
    reader = paged_http.PagedFeedReader(options)
    got = [row for part in reader.partitions() for row in reader.read(part)]
    assert [row[3] for row in got] == ["1", "2", "3"]
    fields = [field for row in got for _, record in row[-1] for field in record]
    assert fields == [f for i in range(5) for f in (("PERNR", f"00{i}", None), ("FIELD1", None, i))]


def test_a_where_on_a_feed_reaches_the_request(monkeypatch):
    import io
    import json

    from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, IsNotNull

    from recordweave.sources import paged_http

    asked = []

    def answer(request, timeout):
        asked.append(json.loads(request.data))
        fields = [{"name": "ESC02", "value": "A"}, {"name": "ESC02", "value": "S"}, {"name": "N", "value": 7}]
        return io.BytesIO(json.dumps({"totalrecordcount": "1", "status": "S", "row": [{"field": fields}]}).encode())

    monkeypatch.setattr(paged_http.urllib.request, "urlopen", answer)
    options = {"url": "http://feeds.invalid", "appid": "stat02"}
    reader = paged_http.FeedRecordsReader(options, ["N", "ESC02", "other"])
    filters = [IsNotNull(("ESC02",)), GreaterThanOrEqual(("N",), "1"), EqualTo(("ESC02",), "S")]
    assert list(reader.pushFilters(filters)) == filters  # Spark checks all of them again
    assert [row for part in reader.partitions() for row in reader.read(part)] == [("7", "S", None)]
    sent = {"query": [{"fieldname": "ESC02", "operand": "=", "fieldvalue": "S"}]}
    assert len(asked) == 2 and all(body["filter"] == sent for body in asked)

    chosen = paged_http.FeedRecordsReader(options | {"filterfield": "N", "filtervalue": "7"}, ["N"])
    chosen.pushFilters(filters)
    assert chosen.options["filterfield"] == "N"


def test_feed_records_are_filtered_by_spark_too(spark, tmp_path):
    import json

    from recordweave.sources.paged_http import read_feed_records

    # A made-up answer in a file, which cannot apply the predicate it is asked for.
    rows = [{"field": [{"name": "PERNR", "value": "1"}, {"name": "LAST_UPDATE", "value": update}]} for update in ("2023", "2024")]
    page = tmp_path / "page.json"
    page.write_text(json.dumps({"totalrecordcount": "2", "status": "S", "row": [*rows, {"field": []}]}))
    feed = read_feed_records(spark, page.as_uri(), "core01", ["PERNR", "LAST_UPDATE"])
    assert feed.count() == 3
    assert [tuple(r) for r in feed.where("LAST_UPDATE >= '2024'").collect()] == [("1", "2024")]


def test_merge_statement():
    from recordweave.sources.jdbc import merge_statement

    assert merge_statement("people", "people_staging", ["pern"], ["pern", "field1"]).startswith("MERGE INTO people t")


def test_epoch_store_replays_and_compaction(spark, work_dir):
    from recordweave.streaming import epochs

    schema = "k bigint, v string"
    root = f"{work_dir}/store"
    for e in range(4):
        epochs.write_epoch(spark.createDataFrame([(e, f"first-{e}")], schema), root, e)
    epochs.write_epoch(spark.createDataFrame([(1, "replayed-1")], schema), root, 1)
    epochs.compact(spark, root, schema, 2)
    epochs.write_epoch(spark.createDataFrame([(3, "replayed-3")], schema), root, 3)
    got = sorted(tuple(r) for r in epochs.read_epochs(spark, root, schema).collect())
    assert got == [(0, "first-0"), (1, "replayed-1"), (2, "first-2"), (3, "replayed-3")]
    before = sorted(tuple(r) for r in epochs.read_epochs(spark, root, schema, before=2).collect())
    assert before == [(0, "first-0"), (1, "replayed-1")]


def test_stream_integration_with_compaction(spark, work_dir, landed_pages):
    people = spark.createDataFrame([], "pern string, field1 string, field2 string, last_update timestamp_ntz")
    flat = landing.flatten_pages(landed_pages)
    batch = merge.upsert(people, integration_rows(landing.pages_of(flat), landing.records_of(flat)), "pern")
    _write_slices(landed_pages, f"{work_dir}/landing", [[7], [2, 5], [1], [3, 4, 6]])
    streamed = stream_feeds.stream_integrate_feeds(
        spark, f"{work_dir}/landing/*", people, f"{work_dir}/job", max_files_per_trigger=1, compact_every=1
    )
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())


def test_stream_integration_writes_landed_rows_once(spark, work_dir, landed_pages):
    people = spark.createDataFrame([], "pern string, field1 string, field2 string, last_update timestamp_ntz")
    _write_slices(landed_pages, f"{work_dir}/landing", [[1], [2, 5], [3, 7], [4, 6]])
    stream_feeds.stream_integrate_feeds(
        spark, f"{work_dir}/landing/*", people, f"{work_dir}/job", max_files_per_trigger=1, compact_every=1
    )
    stored = spark.read.option("recursiveFileLookup", "true")
    landed = stored.schema("page_id bigint, pos int").parquet(f"{work_dir}/job/landed").where("page_id is not null")
    assert Counter(tuple(r) for r in landed.collect()) == Counter(
        tuple(r) for r in landing.flatten_pages(landed_pages).select("page_id", "pos").collect()
    )


@pytest.mark.parametrize("last", [[1, 2, 5], [3]])
def test_bad_pages_cut_their_run_whenever_they_land(spark, work_dir, last):
    # Made-up landed pages: run 1 is cut at page 2, run 2 has no number on its page, run 3 is the second feed's.
    new = "20240601000000"
    pages = spark.createDataFrame(
        [
            _page(1, 1, "core01", 1, "S", 0, [_rec(0, "001", "kept", new), _rec(1, "003", "kept", new)]),
            _page(2, 1, "core01", 3, "S", 3, [_rec(0, "001", "cut", new)]),
            _page(3, 1, "core01", 2, "E", 1, []),
            _page(4, 2, "core01", "x", "S", 2, [_rec(0, "002", "kept", new)]),
            _page(5, 3, "stat02", 1, "S", 4, [_rec(i, f"00{i}", "s", new, "S") for i in (1, 2, 3)]),
        ],
        landing.LANDED_PAGE_SCHEMA,
    )
    people = spark.createDataFrame([], "pern string, field1 string, field2 string, last_update timestamp_ntz")
    _write_slices(pages, f"{work_dir}/first", [[i for i in range(1, 6) if i not in last]])
    stream_feeds.stream_integrate_feeds(spark, f"{work_dir}/first/*", people, f"{work_dir}/job")
    _write_slices(pages, f"{work_dir}/second", [last])
    streamed = stream_feeds.stream_integrate_feeds(spark, f"{work_dir}/[fs]*/*", people, f"{work_dir}/job")
    assert {r.pern: r.field1 for r in streamed.collect()} == {"001": "kept", "002": "kept", "003": "kept"}


def test_stream_status_sync_fails_on_tied_conflict(spark, work_dir):
    codes = spark.createDataFrame([(1, "Open"), (2, "Closed")], "request_status_id int, request_status string")
    requests = spark.createDataFrame([("r1", 1, "x", "y")], "request_id string, request_status_id int, column1 string, column2 string")
    t = dt.datetime(2024, 7, 1)
    tied = spark.createDataFrame([("r1", "Open", "c", "c", t), ("r1", "Closed", "c", "c", t)], stream_status.UPDATE_SCHEMA)
    tied.coalesce(1).write.parquet(f"{work_dir}/updates/slice-0")
    with pytest.raises(Exception, match="conflicting latest updates"):
        stream_status.stream_status_sync(spark, f"{work_dir}/updates/*", requests, codes, f"{work_dir}/job")
    later = spark.createDataFrame([("r1", "Closed", "c", "c", t + dt.timedelta(days=1))], stream_status.UPDATE_SCHEMA)
    later.coalesce(1).write.parquet(f"{work_dir}/updates/slice-1")
    settled = stream_status.stream_status_sync(spark, f"{work_dir}/updates/*", requests, codes, f"{work_dir}/job")
    assert [r.request_status_id for r in settled.collect()] == [2]


def test_error_rows_of_a_snapshot_keep_their_nulls(spark, data_root, work_dir):
    from recordweave.plans import feeds

    tables = os.path.join(data_root, "sf0.01")
    feeds.validated_snapshot(spark, tables, work_dir)
    snapshot = snapshots.read_current(spark, f"{work_dir}/snapshot")
    errors = snapshots.read_current(spark, f"{work_dir}/errors")
    assert errors.count() == snapshot.where("__error").count()
    assert errors.where("SSSN is null").count() == snapshot.where("__error and SSSN is null").count() > 0


def test_report_of_copies_that_agree_is_empty(spark, work_dir):
    from recordweave.plans import identities

    rows = [(copy, 1, "same") for copy in identities.COPIES]
    spark.createDataFrame(rows, "copy string, id bigint, ein string").write.parquet(f"{work_dir}/identity_copies.parquet")
    report = identities.export_report(spark, work_dir, f"{work_dir}/report")
    assert report.count() == 0 and report.columns == identities.reconcile_all(spark, work_dir).columns


def _integrated(spark, folder, core, status):
    """People after a run over made-up feeds: lists of (PERNR, value, LAST_UPDATE) records."""
    from recordweave.plans import feeds

    landed = [_page(1, 1, "core01", 1, "S", 0, [_rec(i, *own) for i, own in enumerate(core)])] if core else []
    landed += [_page(2, 2, "stat02", 1, "S", 1, [_rec(i, *own) for i, own in enumerate(status)])] if status else []
    flat = landing.flatten_pages(spark.createDataFrame(landed, landing.LANDED_PAGE_SCHEMA))
    landing.pages_of(flat).write.parquet(f"{folder}/feed_pages.parquet")
    landing.records_of(flat).write.parquet(f"{folder}/feed_records.parquet")
    people = spark.createDataFrame(
        [("001", "old", "old", None)], "pern string, field1 string, field2 string, last_update timestamp_ntz"
    )
    people.write.parquet(f"{folder}/people.parquet")
    return sorted(tuple(row)[:3] for row in feeds.integrate_feeds(spark, folder, f"{folder}/next").collect())


def test_quiet_feeds_leave_people_unchanged(spark, work_dir):
    before = [("001", "old", "old")]
    new, late = "20240601000000", "20240101000000"
    assert _integrated(spark, f"{work_dir}/a", [("001", "x", new)], [("002", "y", new, "S")]) == before
    assert _integrated(spark, f"{work_dir}/b", [("001", "x", late)], [("001", "y", new, "S")]) == before
    assert _integrated(spark, f"{work_dir}/c", [("001", "x", new)], [("001", "y", new, "A")]) == before
    assert _integrated(spark, f"{work_dir}/d", [("001", "x", new)], [("001", "y", new, "S")]) == [("001", "x", "y")]
    for name, core, status in (("e", [], [("001", "y", new, "S")]), ("f", [("001", "x", new)], [])):
        with pytest.raises(RuntimeError, match="yielded no records"):
            _integrated(spark, f"{work_dir}/{name}", core, status)


def test_pages_of_different_feeds_and_runs_have_their_own_ids():
    from recordweave.sources.paged_http import page_id

    ids = {page_id(feed, run, page) for feed in ("core01", "stat02") for run in (1, 2) for page in (1, 1_000_001, 2**40)}
    assert len(ids) == 12 and all(0 <= own < 2**63 for own in ids)


def _data_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.startswith("part-") and ".csv" in f]


def test_the_action_snapshot_is_written_compressed(spark, data_root, work_dir):
    from recordweave.plans import feeds

    tables = os.path.join(data_root, "sf0.01")
    stored = feeds.action_snapshot(spark, tables, work_dir)
    files = _data_files(work_dir)
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert stored.count() == feeds.action_snapshot_rows(spark, tables).count()


def test_outputs_of_the_validated_snapshot_are_written_compressed(spark, data_root, work_dir):
    from recordweave.plans import feeds

    feeds.validated_snapshot(spark, os.path.join(data_root, "sf0.01"), work_dir)
    for output in ("corrections", "accepted"):
        files = _data_files(f"{work_dir}/{output}")
        assert files and all(f.endswith(".csv.gz") for f in files)


def test_staging_landed_records_does_not_shuffle_them(spark, work_dir, landed_pages, capsys):
    _write_slices(landed_pages, f"{work_dir}/landing", [[1, 2, 3, 4, 5, 6, 7]])
    landing.land_pages(spark, f"{work_dir}/landing/*", f"{work_dir}/store", f"{work_dir}/ckpt")
    landing.staged_from_store(spark, f"{work_dir}/store").explain()
    assert "hashpartitioning" not in capsys.readouterr().out
