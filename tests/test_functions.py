"""Column functions on small built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordweave.functions import fields, text


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def apply(spark, fn, values):
    df = one_column(spark, values).select(fn("x").alias("y"))
    return [r["y"] for r in df.collect()]


CLEANING_CASES = [
    (text.clean_general, " Hello, World! ", "hello world"),
    (text.clean_general, "a - b", "a  b"),
    (text.clean_general, None, ""),
    (text.clean_general, "\tTab\t", "\ttab\t"),
    (text.clean_general, "ÉCOLE", "école"),
    (text.clean_address, "12 Main St.", "12 main street"),
    (text.clean_address, "First Street", "firstreet streetreet"),
    (text.clean_address, "3rd Ave", "3road avenue"),
    (text.clean_address, "Sunset Blvd", "sunset boulevard"),
    (text.clean_address, None, ""),
    (text.clean_city, "St. Louis", "st louis"),
    (text.clean_city, "Saint-Aubin", "saintaubin"),
    (text.clean_state, "n.y.", "NY"),
    (text.clean_state, " wa ", "WA"),
    (text.clean_state, "Texas", "texas"),
    (text.clean_state, "Ore.", "ore"),
    (text.clean_state, None, ""),
    (text.clean_zip5, "501", "00501"),
    (text.clean_zip5, "12345-6789", "56789"),
    (text.clean_zip5, "ZIP 02134", "02134"),
    (text.clean_zip5, None, "00000"),
    (text.clean_zip5, "none", "00000"),
    (text.clean_zip4, "12345 6789", "12345-6789"),
    (text.clean_zip4, "123456789", "12345-6789"),
    (text.clean_zip4, "12345", None),
    (text.clean_zip4, "12345-678", None),
    (text.clean_zip4, None, None),
    (text.date_prefix, "2024-06-01 12:30:00", "20240601"),
    (text.date_prefix, "06/01/2024", "06012024"),
    (text.date_prefix, None, ""),
    (text.date_prefix, "", ""),
    (text.strip_symbols, " A-B=C! ", " a-b=c "),
    (text.strip_symbols, None, None),
    (text.strip_symbols, "Say \"Hi\", O'Neil\\", "say \"hi\" o'neil\\"),
]


@pytest.mark.parametrize("fn,value,expected", CLEANING_CASES)
def test_cleaners(spark, fn, value, expected):
    assert apply(spark, fn, [value]) == [expected]


def test_zip5_keep_first(spark):
    out = apply(spark, lambda c: text.clean_zip5(c, keep="first"), ["12345-6789", "501"])
    assert out == ["12345", "00501"]


def test_whole_word_addresses(spark):
    out = apply(spark, lambda c: text.clean_address(c, whole_words=True), ["First Street", "12 Main St."])
    assert out == ["first street", "12 main street"]


def test_clean_string_kinds_match_single_cleaners(spark):
    values = [" 12 Main St. ", "n.y.", "12345-6789", None, "Ünïcode, Rd"]
    df = one_column(spark, values)
    for kind, fn in [
        ("address", text.clean_address), ("CITY", text.clean_city), ("State", text.clean_state),
        ("zip5", text.clean_zip5), ("ZIP4", text.clean_zip4), ("GENERAL", text.clean_general),
        ("other", text.clean_general),
    ]:
        got = [r[0] for r in df.select(text.clean_string("x", kind)).collect()]
        want = [r[0] for r in df.select(fn("x")).collect()]
        assert got == want, kind


def test_clean_string_sql_function_matches_columns(spark):
    text.register_clean_string(spark, "clean_string_t")
    values = [" 12 Main St. ", "n.y.", "12345-6789", None, "a'b\\c", "ZIP 0213"]
    df = one_column(spark, values)
    df.createOrReplaceTempView("clean_input_t")
    for kind in ["ADDRESS", "city", "State", "ZIP5", "zip4", "GENERAL", None]:
        kind_sql = "NULL" if kind is None else f"'{kind}'"
        got = [r[0] for r in spark.sql(f"SELECT clean_string_t(x, {kind_sql}) FROM clean_input_t").collect()]
        want = [r[0] for r in df.select(text.clean_string("x", F.lit(kind))).collect()]
        assert got == want, kind


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8))
def test_clean_general_is_idempotent(spark, values):
    df = one_column(spark, values).select(text.clean_general("x").alias("once"))
    twice = df.select("once", text.clean_general("once").alias("twice")).collect()
    assert all(r["once"] == r["twice"] for r in twice)


def test_clean_address_is_not_idempotent(spark):
    once = apply(spark, text.clean_address, ["Main St"])[0]
    assert apply(spark, text.clean_address, [once])[0] != once


COMPACT_CASES = [
    ("20240601123456", dt.datetime(2024, 6, 1, 12, 34, 56)),
    ("20240230000000", None),
    ("20240601", None),
    ("", None),
    (None, None),
    (" 20240601123456", None),
    ("2024-06-01T12:34:56", None),
    ("00000000000000", None),
    ("00000101000000", None),
    ("20240601123460", None),
    ("20240601240000", None),
    ("99991231235959", dt.datetime(9999, 12, 31, 23, 59, 59)),
]


FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "yyyyMMdd", "MM/dd/yyyy"]


FIELD_TYPE = "array<struct<name:string,value:string,number:bigint>>"


def test_field_text_last_wins_and_valueless(spark):
    # Made-up records: repeated names, a valueless field, an absent one, an integer.
    recs = [
        ([("PERNR", "001", None), ("FIELD1", "a", None)],),
        ([("PERNR", "002", None), ("FIELD1", "a", None), ("FIELD1", "b", None)],),
        ([("PERNR", "003", None), ("FIELD1", None, None)],),
        ([("PERNR", "004", None)],),
        ([("PERNR", "005", None), ("FIELD1", None, 12)],),
        ([],),
    ]
    df = spark.createDataFrame(recs, f"field {FIELD_TYPE}")
    got = df.select(
        fields.field_text("field", "FIELD1").alias("p1"), fields.field_text("field", "FIELD1", "empty").alias("p4")
    ).collect()
    assert [(r.p1, r.p4) for r in got] == [("a", "a"), ("b", "b"), (None, ""), (None, None), ("12", "12"), (None, None)]
