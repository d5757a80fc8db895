"""Jobs about persons and contacts: their history, and who was entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.fields import field_text
from recordweave.functions.timestamps import parse_compact_ts
from recordweave.operators import contacts, history, records
from recordweave.plans import duck
from recordweave.plans.feeds import CORE, ORDER, PAGE_SCHEMA, RECORD_SCHEMA, STATUS, STATUS_KEPT
from recordweave.session import read_table, table_path


def match_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entries of a contact under one id, whatever their spelling."""
    return contacts.match_contacts(read_table(spark, tables_dir, "contact_entries"))


def person_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each person in the core and status feeds, with the period in which it held.

    Of several records with one update time, the last to arrive counts. Status
    records count only with status S.
    """
    pages = spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "feed_pages"))
    recs = spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, "feed_records"))
    recs = records.feed_records(pages.where(F.col("appid").isin(CORE, STATUS)), recs, None, ("appid", "landed_at"))
    is_core = F.col("appid") == CORE
    typed = recs.where(is_core | (field_text("field", "ESC02") == STATUS_KEPT)).select(
        *ORDER,
        "appid",
        field_text("field", "PERNR").alias("pern"),
        parse_compact_ts(field_text("field", "LAST_UPDATE")).alias("at"),
        F.when(is_core, field_text("field", "FIELD1")).otherwise(field_text("field", "FIELD2")).alias("value"),
    )
    latest = F.struct(*ORDER, "value")
    moments = typed.where("pern IS NOT NULL AND at IS NOT NULL").groupBy("pern", "at").agg(
        F.max(F.when(is_core, latest)).alias("field1"), F.max(F.when(~is_core, latest)).alias("field2")
    )
    return history.value_periods(moments, "pern", "at", ["field1", "field2"])


# --- checking SQL (DuckDB) -------------------------------------------------------------------

#: Every state of each person with its period.
PERSON_HISTORY_SQL = f"""
WITH typed AS (
  SELECT appid, landed_at, page_id, pos, {duck.field("PERNR")} AS pern, {duck.compact_ts(duck.field("LAST_UPDATE"))} AS t,
         {duck.field("ESC02")} AS esc02, {duck.field("FIELD1")} AS f1, {duck.field("FIELD2")} AS f2
  FROM feed_records JOIN feed_pages USING (page_id)),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY appid, pern, t ORDER BY landed_at DESC, page_id DESC, pos DESC) AS nth
  FROM typed WHERE pern IS NOT NULL AND t IS NOT NULL AND (appid = 'core01' OR (appid = 'stat02' AND esc02 = 'S'))),
moments AS (
  SELECT pern, t, max(CASE WHEN appid = 'core01' THEN {{'v': f1}} END) AS s1,
         max(CASE WHEN appid = 'stat02' THEN {{'v': f2}} END) AS s2
  FROM latest WHERE nth = 1 GROUP BY pern, t),
states AS (
  SELECT pern, t, last_value(s1 IGNORE NULLS) OVER w AS s1, last_value(s2 IGNORE NULLS) OVER w AS s2
  FROM moments WINDOW w AS (PARTITION BY pern ORDER BY t)),
marked AS (
  SELECT pern, t, s1.v AS field1, s2.v AS field2, lag(t) OVER w AS before, lag(s1.v) OVER w AS old1, lag(s2.v) OVER w AS old2
  FROM states WINDOW w AS (PARTITION BY pern ORDER BY t))
SELECT pern, t AS valid_from, lead(t) OVER (PARTITION BY pern ORDER BY t) AS valid_to, field1, field2
FROM marked WHERE before IS NULL OR field1 IS DISTINCT FROM old1 OR field2 IS DISTINCT FROM old2"""
