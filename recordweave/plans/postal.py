"""Jobs that clean the raw postal contact text of ``postal_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions import text, timestamps
from recordweave.operators import cleaning
from recordweave.plans import duck
from recordweave.session import fresh_dir, read_table
from recordweave.sources.csv import read_current_csv, write_csv

#: Date forms accepted in ``datetime_column``, tried in order.
POSTAL_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "yyyyMMdd", "MM/dd/yyyy")


def postal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postal_records")


def _clean(spark, tables_dir, fn, *cols) -> DataFrame:
    return postal_records(spark, tables_dir).select("rec_id", *[fn(c).alias(c) for c in cols])


def clean_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_general, "column1", "column2")


def clean_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_address, "column3")


def clean_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_city, "column4")


def clean_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_state, "column5")


def clean_zip5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_zip5, "column6")


def clean_zip4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.clean_zip4, "column7")


def date_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.date_prefix, "datetime_column")


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, text.strip_symbols, "column1", "column2")


def parse_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``datetime_column`` parsed by the accepted forms; an unknown form fails the job."""
    return postal_records(spark, tables_dir).select(
        "rec_id", timestamps.parse_ts("datetime_column", POSTAL_DATE_FORMATS).alias("parsed")
    )


def clean_table(spark: SparkSession, tables_dir: str, view_name: str = "cleaned_postal_records") -> DataFrame:
    """The cleaned view of postal_records, registered under ``view_name``."""
    return cleaning.clean_table(postal_records(spark, tables_dir), cleaning.POSTAL_VIEW_SPEC, view_name, keep=["rec_id"])


#: Kinds exercised by ``clean_string``, with the column each applies to.
CLEAN_STRING_KINDS = (
    ("ADDRESS", "column3"),
    ("city", "column4"),
    ("State", "column5"),
    ("ZIP5", "column6"),
    ("zip4", "column7"),
    ("OTHER", "column1"),
)


def clean_string(spark: SparkSession, tables_dir: str, function_name: str = "clean_string") -> DataFrame:
    """Every kind's column cleaned through the registered SQL function ``clean_string``."""
    text.register_clean_string(spark, function_name)
    recs = postal_records(spark, tables_dir)
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in CLEAN_STRING_KINDS])
    rows = recs.select("rec_id", F.inline(pairs))
    return rows.select("rec_id", "kind", "value", F.call_function(function_name, F.col("value"), F.col("kind")).alias("cleaned"))


def write_csv_round_trip(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write postal_records as a headed CSV output and read it back as text."""
    root = out_root or fresh_dir(spark, "postal_csv")
    write_csv(postal_records(spark, tables_dir), root)
    return read_current_csv(spark, root)


# --- checking SQL (DuckDB) ------------------------------------------------------------


def _select_sql(*cols) -> str:
    return "SELECT rec_id, " + ", ".join(cols) + " FROM postal_records"


GENERAL_TEXT_SQL = _select_sql(f"{duck.general('column1')} AS column1", f"{duck.general('column2')} AS column2")
ADDRESS_SQL = _select_sql(f"{duck.address('column3')} AS column3")
CITY_SQL = _select_sql(f"{duck.general('column4')} AS column4")
STATE_SQL = _select_sql(f"{duck.state('column5')} AS column5")
ZIP5_SQL = _select_sql(f"{duck.zip5('column6')} AS column6")
ZIP4_SQL = _select_sql(f"{duck.zip4('column7')} AS column7")
DATE_PREFIX_SQL = _select_sql(f"{duck.date_prefix('datetime_column')} AS datetime_column")
STRIPPED_SYMBOLS_SQL = _select_sql(
    f"{duck.strip_symbols('column1')} AS column1", f"{duck.strip_symbols('column2')} AS column2"
)
CLEANED_VIEW_SQL = _select_sql(
    f"{duck.general('column1')} AS COLUMN1",
    f"{duck.general('column2')} AS COLUMN2",
    f"{duck.date_prefix('datetime_column')} AS DATE_ONLY",
    f"{duck.address('column3')} AS COLUMN3",
    f"{duck.general('column4')} AS COLUMN4",
    f"{duck.state('column5')} AS COLUMN5",
    f"{duck.zip5('column6')} AS ZIP5",
    f"{duck.zip4('column7')} AS ZIP4",
)
_KIND_SQL = {"ADDRESS": duck.address, "CITY": duck.general, "STATE": duck.state, "ZIP5": duck.zip5, "ZIP4": duck.zip4}
CLEANED_BY_KIND_SQL = "\nUNION ALL\n".join(
    f"SELECT rec_id, '{kind}' AS kind, {col} AS value, {_KIND_SQL.get(kind.upper(), duck.general)(col)} AS cleaned "
    f"FROM postal_records"
    for kind, col in CLEAN_STRING_KINDS
)
_FORMAT_SQL = (
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{14}", "%Y%m%d%H%M%S"),
    ("[0-9]{8}", "%Y%m%d"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
)
PARSED_DATES_SQL = _select_sql(
    "coalesce("
    + ", ".join(
        f"CASE WHEN regexp_full_match(datetime_column, '{rx}') THEN try_strptime(datetime_column, '{fmt}') END"
        for rx, fmt in _FORMAT_SQL
    )
    + ") AS parsed"
)
POSTAL_AS_TEXT_SQL = (
    "SELECT CAST(rec_id AS VARCHAR) AS rec_id, column1, column2, datetime_column, column3, column4, column5, "
    "column6, column7 FROM postal_records"
)
