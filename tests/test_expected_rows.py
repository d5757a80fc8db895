"""Jobs on a few built rows each, with the expected result written out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from recordweave.operators import aggregates, joins, reconcile, records
from recordweave.operators.cleaning import clean_table
from recordweave.functions import text
from recordweave.plans import feeds, sync

FIELDS = "array<struct<name:string,value:string,number:bigint>>"
SYNC = "id bigint, ein string, column1 string, column2 string"


def found(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def feed_tables(spark, folder: str, pages: list[tuple], recs: list[tuple]) -> str:
    schema = "page_id bigint, batch_id bigint, appid string, pagenumber string, pagesize string, totalrecordcount string, status string, landed_at timestamp_ntz"
    spark.createDataFrame(pages, schema).write.parquet(f"{folder}/feed_pages.parquet")
    spark.createDataFrame(recs, f"page_id bigint, pos int, field {FIELDS}").write.parquet(f"{folder}/feed_records.parquet")
    return folder


def test_filtered_extract(spark, work_dir):
    at = dt.datetime(2025, 1, 1)
    pages = [(i, i, feed, "1", "9", "9", "S", at) for i, feed in enumerate(["core01", "stat02", "wide02"])]
    updates = [
        ("20240501000000", True), ("20240430235959", False), ("2024050100000", False), ("20240501000000 ", False),
        ("20991231000000", True), (None, False), ("", False),
    ]
    core = [(0, pos, [("LAST_UPDATE", value, None)]) for pos, (value, _) in enumerate(updates)]
    core += [
        (0, 10, [("LAST_UPDATE", None, 20240601000000)]),  # an integer counts by its digits
        (0, 11, [("LAST_UPDATE", "20240601000000", None), ("LAST_UPDATE", "2020", None)]),  # the last one counts
        (0, 12, [("last_update", "20240601000000", None)]),
        (0, 13, []),
    ]
    status = [(1, pos, [("ESC02", value, None)]) for pos, value in enumerate(["S", "s", " S", "A", None])]
    other = [(2, 0, [("ESC02", "S", None), ("LAST_UPDATE", "20240601000000", None)])]
    kept = feeds.filtered_extract(spark, feed_tables(spark, work_dir, pages, core + status + other))
    expected = {(0, pos) for pos, (_, keep) in enumerate(updates) if keep} | {(0, 10), (1, 0)}
    assert {(r.page_id, r.pos) for r in kept.collect()} == expected
    assert kept.where("pos = 10").first().field[0].number == 20240601000000


def test_decode_pages(spark, work_dir):
    early, late = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 1, 9)
    pages = [
        (3, 7, "core01", "2", "2", "3", "S", early), (1, 7, "core01", " 1", "x", "3", "E", late),
        (2, 8, "stat02", "1", "2", "1", "S", late), (4, 8, "stat02", "2", "2", "1", "S", early),  # page 4 is empty
    ]
    recs = [(1, 0, []), (1, 1, []), (3, 5, []), (3, 2, []), (2, 0, [("A", None, 1)]), (9, 0, [])]  # page 9 is unknown
    got = feeds.decode_pages(spark, feed_tables(spark, work_dir, pages, recs)).drop("field")
    assert got.columns == [
        "page_id", "pos", "appid", "batch_id", "pagenumber", "pagesize", "totalrecordcount", "status", "arrival"
    ]
    assert found(got) == Counter([
        (3, 2, "core01", 7, 2, 2, "3", "S", 1), (3, 5, "core01", 7, 2, 2, "3", "S", 2),
        (1, 0, "core01", 7, 1, None, "3", "E", 3), (1, 1, "core01", 7, 1, None, "3", "E", 4),
        (2, 0, "stat02", 8, 1, 2, "1", "S", 1),
    ])


def test_decode_values(spark):
    fields = [("A", "x", None), ("A", None, 7), ("B", None, None), (None, "", None)]
    recs = spark.createDataFrame([(1, 0, fields), (1, 1, [])], f"page_id bigint, pos int, field {FIELDS}")
    assert found(records.decode_values(recs)) == Counter([
        (1, 0, 0, "A", "string", "x", None, "x"), (1, 0, 1, "A", "integer", None, 7, "7"),
        (1, 0, 2, "B", "null", None, None, None), (1, 0, 3, None, "string", "", None, ""),
    ])


def test_missing_keys_are_dropped_and_blank_ones_stay(spark):
    rows = spark.createDataFrame([("a", 1), ("", 2), (" ", 3), (None, 4), ("b", None)], "k string, v int")
    assert found(records.drop_missing_keys(rows, "k")) == Counter([("a", 1), ("", 2), (" ", 3), ("b", None)])
    assert found(records.drop_missing_keys(rows, ["k", "v"])) == Counter([("a", 1), ("", 2), (" ", 3)])


def test_joined_feeds_pair_every_repeat(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "y"), ("", "blank"), (None, "none"), ("2", "alone")], "PERN string, a string")
    b = spark.createDataFrame([("1", "p"), ("1", "q"), ("", "blank"), (None, "none"), ("1 ", "padded")], "PERN string, b string")
    assert found(joins.join_feeds(a, b)) == Counter(
        [("1", "x", "p"), ("1", "x", "q"), ("1", "y", "p"), ("1", "y", "q"), ("", "blank", "blank")]
    )


def test_new_existing_and_paired_rows(spark):
    source = spark.createDataFrame([(1, "e1"), (2, "e2"), (2, "e2"), (3, None), (None, "e4")], "id bigint, ein string")
    target = spark.createDataFrame([(1, "e1"), (1, "e1"), (9, None), (None, "e4")], "id bigint, ein string")
    assert found(joins.new_rows(source, target)) == Counter([(2, "e2"), (2, "e2"), (3, None)])
    assert found(joins.existing_rows(source, target, ("id", "id"))) == Counter([(1, "e1")])
    paired = joins.side_by_side(source, target)
    assert paired.columns == ["table1_id", "table1_ein", "table2_id", "table2_ein"]
    assert found(paired) == Counter({
        (1, "e1", 1, "e1"): 2, (2, "e2", None, None): 2, (3, None, None, None): 1, (None, "e4", None, None): 1
    })


def test_repeated_keys_distinct_rows_and_counts(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (2, None)], "id bigint, ein string")
    assert found(aggregates.duplicate_keys(rows, ["id", "ein"])) == Counter([(1, "a", 2), (None, "a", 2)])
    assert found(aggregates.duplicate_keys(rows, "id")) == Counter([(1, 3), (None, 2)])
    assert found(aggregates.distinct_rows(rows)) == Counter([(1, "a"), (1, "b"), (None, "a"), (2, None)])
    assert found(aggregates.distinct_rows(rows, ["id"])) == Counter([(1,), (None,), (2,)])
    counts = aggregates.row_counts({"all": rows, "none": rows.where("false").select("id")})
    assert found(counts) == Counter([("all", 6, 2), ("none", 0, 1)])


def test_stacked_copies_match_columns_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, ein string")
    b = spark.createDataFrame([("y", None)], "ein string, id bigint")
    assert found(reconcile.union_tagged({"a": a, "b": b})) == Counter({("a", 1, "x"): 2, ("b", None, "y"): 1})


def test_cleaned_table_is_also_a_view(spark):
    rows = spark.createDataFrame([(1, "2024-05-01 10:00:00"), (2, None)], "id int, at string")
    cleaned = clean_table(rows, [("DAY", text.date_prefix, "at")], "cleaned_days", keep=["id"])
    assert cleaned.columns == ["id", "DAY"]
    assert found(cleaned) == found(spark.table("cleaned_days")) == Counter([(1, "20240501"), (2, "")])


def test_the_newest_log_rows_come_first(spark):
    days = [3, 1, 12, 7, 2, 11]
    log = spark.createDataFrame([(day, dt.datetime(2024, 1, day)) for day in days], "run_id int, run_ts timestamp_ntz")
    shown = aggregates.review_log(log.repartition(3)).collect()
    assert [row.run_id for row in shown] == sorted(days, reverse=True)


def test_sync_tables(spark, work_dir):
    target = [(1, "e1", "a", "b"), (2, "e2", "old", "b"), (6, "e6", "a", "b")]
    source = [(1, "e1", "a", "b"), (2, "e2", "new", "b"), (3, "e3", "n", "n")]
    for name, rows in (("target", target), ("source", source)):
        spark.createDataFrame(rows, SYNC).write.parquet(f"{work_dir}/sync_{name}.parquet")
    alone = (None,) * 4
    assert found(sync.sync_tables(spark, work_dir, f"{work_dir}/out")) == Counter(
        [source[0] * 2, source[1] * 2, source[2] * 2, target[2] + alone]
    )
