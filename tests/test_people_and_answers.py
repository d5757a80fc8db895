"""Raw answers, matched contacts, person histories and the request backlog."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict


from recordweave.functions.text import ADDRESS_REPLACEMENTS, ASCII_PUNCTUATION
from recordweave.operators.aggregates import daily_standing
from recordweave.operators.answers import landed_records, read_answers, unanswered_pages
from recordweave.operators.contacts import match_contacts
from recordweave.operators.history import value_periods
from recordweave.plans import answers, people, status
from recordweave.session import read_table
from tests.helpers import assert_same, rows

NOON = dt.datetime(2025, 1, 1, 12)

# --- answers: the bodies are made up for the test ------------------------------------------------

GOOD = '{"status":"S","row":[{"field":[{"value":"12","name":"A"},{"name":"A","value":7},{"name":"B"},{"name":"C","value":null}]},{}]}'
ANSWERS = [  # page, HTTP status, body, usable
    (1, None, None, False),
    (1, 500, GOOD, False),
    (1, 200, GOOD, True),
    (1, 200, '{"status":"S","row":[{"field":[{"name":"late","value":"x"}]}]}', True),
    (2, 200, GOOD[:60], False),
    (2, 200, "", False),
    (2, 200, GOOD + GOOD, False),
    (2, 200, GOOD + "]", False),
    (2, 200, GOOD + " x", False),
    (2, 200, f"[{GOOD}]", False),
    (2, 200, '{"status":"s","row":[]}', False),
    (2, 200, '{"row":[]}', False),
    (2, 200, "null", False),
    (3, 200, '{"status":"S","row":null}', True),
    (4, 200, ' {"x":{"row":[1]}, "row":[{"field":[{"name":"\\u00e9","value":"a\\n\\"b"}],"y":1}], "status":"S"} ', True),
]


def _read(spark):
    table = [(i, 9, page, "core01", code, body, NOON) for i, (page, code, body, _) in enumerate(ANSWERS)]
    kinds = "answer_id long, run_id long, pagenumber int, appid string, http_status int, body string, received_at timestamp_ntz"
    return read_answers(spark.createDataFrame(table, kinds))


def test_unusable_answers_have_a_reason(spark):
    found = {r.answer_id: (r.reason is None, r.body) for r in _read(spark).collect()}
    assert {i: usable for i, (usable, _) in found.items()} == {i: a[3] for i, a in enumerate(ANSWERS)}
    assert all(body == ANSWERS[i][2] for i, (usable, body) in found.items() if not usable)


def test_first_usable_answer_counts(spark):
    landed = {(r.pagenumber, r.pos): [tuple(f) for f in r.field] for r in landed_records(_read(spark)).collect()}
    assert landed == {
        (1, 0): [("A", "12", None), ("A", None, 7), ("B", None, None), ("C", None, None)],
        (1, 1): [],
        (4, 0): [("é", 'a\n"b', None)],
    }
    assert [(r.pagenumber, r.tries) for r in unanswered_pages(_read(spark)).collect()] == [(2, 9)]


def test_landed_answers_equal_python_reading(spark, small_tables):
    first = {}
    for r in sorted(read_table(spark, small_tables, "feed_answers").collect(), key=lambda r: (r.received_at, r.answer_id)):
        try:
            body = json.loads(r.body) if r.http_status == 200 else None
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("status") == "S":
            first.setdefault((r.run_id, r.pagenumber), (r.appid, body.get("row") or []))
    expected = Counter()
    for (run, page), (appid, records) in first.items():
        for pos, record in enumerate(records):
            fields = tuple(
                (f["name"], v if isinstance(v := f.get("value"), str) else None, v if isinstance(v, int) else None)
                for f in record["field"]
            )
            expected[run, page, pos, appid, fields] += 1
    landed = answers.land_answers(spark, small_tables)
    found = Counter((r.run_id, r.pagenumber, r.pos, r.appid, tuple(map(tuple, r.field))) for r in landed.collect())
    assert found == expected and found
    pages = answers.fetch_feed_pages(spark, small_tables).selectExpr("batch_id", "int(pagenumber) p", "appid", "inline(records)")
    assert Counter((r.batch_id, r.p, r.pos, r.appid, tuple(map(tuple, r.field))) for r in pages.collect()) == expected


# --- contacts ------------------------------------------------------------------------------------


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _contacts(entries) -> Counter:
    """Every pair compared."""
    general = lambda text: (text or "").lower().translate({ord(c): None for c in ASCII_PUNCTUATION}).strip(" ")
    long = dict(ADDRESS_REPLACEMENTS)
    own = {}
    for entry_id, name, address, city in entries:
        words = " ".join(long.get(word, word) for word in general(address).split(" "))
        own[entry_id] = general(name), general(city), words
    blocks = defaultdict(list)
    for entry_id, (name, city, address) in own.items():
        if name and city and address:
            blocks[name, city, "".join(re.findall("[0-9]", address))].append(entry_id)
    label = {entry_id: entry_id for entry_id in own}
    for block in blocks.values():
        for _ in block:
            for a in block:
                for b in block:
                    if label[a] != label[b] and _edits(own[a][2], own[b][2]) <= 2:
                        label[a] = label[b] = min(label[a], label[b])
    sizes = Counter(label.values())
    return Counter((entry_id, contact, sizes[contact]) for entry_id, contact in label.items())


ENTRIES = [  # made-up contacts
    (5, "Ann Lee", "12 Oak St.", "Rome"),
    (3, " ANN LEE", "12 oak street", "rome "),
    (9, "Ann Lee", "12 Oakes Street", "Rome"),
    (8, "Ann Lee", "12 Oakesly Street", "Rome"),
    (7, "Ann Lee", "13 Oak Street", "Rome"),
    (6, "Ann Lee", None, "Rome"),
    (4, "Ann Lee", "...", "Rome"),
    (2, None, "12 Oak Street", "Rome"),
    (1, "Ann Lee", "12 Oak Stést", "Rome"),
]


def test_matches_chain(spark):
    found = rows(match_contacts(spark.createDataFrame(ENTRIES, "entry_id long, full_name string, address string, city string")))
    assert found == _contacts(ENTRIES)
    assert found[3, 3, 4] == found[8, 3, 4] == found[7, 7, 1] == found[6, 6, 1] == 1


def test_contacts_equal_comparing_every_pair(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        entries = read_table(spark, tables, "contact_entries").select("entry_id", "full_name", "address", "city").collect()
        assert rows(people.match_contacts(spark, tables)) == _contacts(map(tuple, entries))


# --- histories and backlog -----------------------------------------------------------------------


def test_periods_join_equal_states_over_days(spark):
    day = lambda number, hour=0: dt.datetime(2024, 1, number, hour)
    moments = [  # a one-element tuple sets a value, None sets nothing
        ("p", day(1), ("a",), None),
        ("p", day(1, 5), ("a",), None),
        ("p", day(2), ("a",), None),
        ("p", day(3), None, ("x",)),
        ("p", day(3, 1), (None,), None),
        ("p", day(5), ("a",), ("x",)),
        ("q", day(2), None, (None,)),
        ("q", day(4), (None,), None),
    ]
    schema = "k string, t timestamp_ntz, a struct<value: string>, b struct<value: string>"
    assert rows(value_periods(spark.createDataFrame(moments, schema), "k", "t", ["a", "b"])) == Counter(
        [
            ("p", day(1), day(3), "a", None),
            ("p", day(3), day(3, 1), "a", "x"),
            ("p", day(3, 1), day(5), None, "x"),
            ("p", day(5), None, "a", "x"),
            ("q", day(2), None, None, None),
        ]
    )


def test_backlog_counts_each_request_once_a_day(spark):
    at = lambda number, hour=0: dt.datetime(2024, 1, number, hour)
    updates = [("r1", "Open", at(1)), ("r1", "Done", at(1)), ("r2", "Open", at(1, 3)), ("r1", "Done", at(2)), ("r1", "Open", at(4)),
               ("r9", "Open", at(3)), ("r2", "Lost", at(5)), (None, "Open", at(6)), ("r2", None, at(7))]
    found = daily_standing(
        spark.createDataFrame(updates, "request_id string, request_status string, received_at timestamp_ntz"),
        spark.createDataFrame([("r1",), ("r2",), (None,)], "request_id string"),
        spark.createDataFrame([(1, "Open"), (2, "Done"), (None, "Lost")], "request_status_id int, request_status string"),
    )
    first, second, fourth = (at(number).date() for number in (1, 2, 4))
    assert rows(found) == Counter(
        [(first, "Done", 0), (first, "Open", 2), (second, "Done", 1), (second, "Open", 1), (fourth, "Done", 0), (fourth, "Open", 2)]
    )


def test_history_and_backlog_equal_sql(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        assert_same(people.person_history(spark, tables), tables, people.PERSON_HISTORY_SQL)
        assert_same(status.request_backlog(spark, tables), tables, status.REQUEST_BACKLOG_SQL)
