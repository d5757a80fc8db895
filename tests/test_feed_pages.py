"""Feed runs whose pages disagree, and field names of every kind, through the jobs that read them."""

from __future__ import annotations

from recordweave.operators import records
from recordweave.plans import feeds

FIELDS = "array<struct<name:string,value:string,number:bigint>>"


def write_feeds(spark, folder: str, pages: list[tuple], recs: list[tuple]) -> str:
    """Made-up feed tables: pages as (page, run, feed, number, size, total, day landed), records as (page, pos, fields)."""
    schema = "page_id bigint, batch_id bigint, appid string, pagenumber string, pagesize string, totalrecordcount string, day int"
    landed = "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(day) as landed_at"
    columns = "page_id, batch_id, appid, pagenumber, pagesize, totalrecordcount, 'S' as status"
    table = spark.createDataFrame(pages, schema).selectExpr(*columns.split(", "), landed)
    table.coalesce(1).write.parquet(f"{folder}/feed_pages.parquet")
    rows = [(page, pos, [(name, value, None) for name, value in fields]) for page, pos, fields in recs]
    spark.createDataFrame(rows, f"page_id bigint, pos int, field {FIELDS}").write.parquet(f"{folder}/feed_records.parquet")
    return folder


def test_the_last_page_states_total_and_size(spark, work_dir):
    pages = [
        # the total falls during the run, and so does the page size
        (1, 10, "core01", "1", "3", "4", 1), (2, 10, "core01", "2", " 2 ", " 3 ", 1),
        # the last page's total does not parse; page 2 landed twice, the later copy counts
        (3, 11, "stat02", "1", "1", "9", 1), (4, 11, "stat02", "2", "1", "3", 3), (5, 11, "stat02", "2", "1", "7", 2),
        (6, 11, "stat02", "3", "1", "n/a", 1),
        # copies that landed at the same time: the greater page id counts
        (7, 12, "wide02", "1", "5", "2", 1), (8, 12, "wide02", "1", "5", "1", 1),
        # page 10 comes after page 9, although its text sorts before
        *[(20 + i, 13, "act03", str(i), "1", "10" if i == 10 else "9", 1) for i in range(1, 11)],
        (40, 14, "act04", "1", None, "", 1),
    ]
    counts = {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 8: 1, **{20 + i: 1 for i in range(1, 11)}}
    recs = [(page, pos, [("PERNR", "1")]) for page, n in counts.items() for pos in range(n)]
    tables = write_feeds(spark, work_dir, pages, recs)
    found = {r.batch_id: (r.total, r.size, r.pages_needed, r.records, r.complete) for r in feeds.paged_scan(spark, tables).collect()}
    assert found == {
        10: (3, 2, 2, 3, True), 11: (3, 1, 3, 3, True), 12: (1, 5, 1, 1, True), 13: (10, 1, 10, 10, True),
        14: (None, None, None, 0, False),
    }
    staged = records.staged_records(spark.read.parquet(f"{tables}/feed_pages.parquet"), spark.read.parquet(f"{tables}/feed_records.parquet"))
    assert {r.batch_id: r["count"] for r in staged.groupBy("batch_id").count().collect()} == {10: 3, 11: 3, 12: 1, 13: 10}


def test_field_names_may_hold_dots_and_differ_in_case(spark, work_dir):
    pages = [(1, 1, "act03", "1", "9", "2", 1), (2, 2, "act04", "1", "9", "1", 1)]
    left = [("EEEIN", "P1"), ("e2", "low"), ("E2", "S"), ("a.b", "dot"), ("`q`", "tick"), ("SSSN", "s"), ("ACTION", "350"),
            ("LAST_UPDATE", "20240601000000"), ("appid", "x"), ("", "no name")]
    right = [("EEEIN", "P1"), ("ESCD2", "A"), ("SBGDT", "1"), ("a.b", "other"), ("action", "low"), ("LAST_UPDATE", "20240602000000")]
    tables = write_feeds(spark, work_dir, pages, [(1, 0, left), (2, 0, right)])
    merged = feeds.outer_merge(spark, tables).first().asDict()
    assert merged["a.b_x"] == "dot" and merged["a.b_y"] == "other" and merged["`q`"] == "tick"
    assert (merged["E2"], merged["e2_2"], merged["ACTION"], merged["action_y"]) == ("S", "low", "350", "low")
    for job in (feeds.action_snapshot, feeds.validated_snapshot):
        row = job(spark, tables).first().asDict()
        assert (row["a.b_x"], row["a.b_y"], row["E2"], row["e2_2"], row["action_2"]) == ("dot", "other", "S", "low", "low")
        assert (row["hActionType"], row["SBGDT"], row["unnamed"]) == ("hRescindActionRequested", "", "no name")


def test_column_names_are_unique_without_regard_to_case():
    assert records.column_names(["e2", "E2", "E2_2", "x", "Pos", ""], ["pos"]) == {
        "e2": "e2_3", "E2": "E2", "E2_2": "E2_2", "x": "x", "Pos": "Pos_2", "": "unnamed",
    }


def test_arrival_counts_on_over_gaps_and_repeated_positions(spark, work_dir):
    pages = [(1, 1, "core01", "1", "9", "9", 1), (2, 1, "core01", "2", "9", "9", 2), (3, 1, "core01", "3", "9", "9", 3)]
    places = {1: [0, 1, 2], 2: [0, 2, 5], 3: [0, 0, 2]}
    tables = write_feeds(spark, work_dir, pages, [(page, pos, [("N", str(pos))]) for page, own in places.items() for pos in own])
    rows = sorted((r.arrival, r.page_id, r.pos) for r in feeds.decode_pages(spark, tables).collect())
    assert rows == [(i + 1, page, pos) for i, (page, pos) in enumerate((page, pos) for page, own in places.items() for pos in own)]
