"""Jobs that keep keyed tables in step with their incoming copies.

* ``sync_target`` / ``sync_source``: matched on ``ein``; change-only merges.
* ``backfill_target`` / ``backfill_source``: matched on ``sn`` = ``id``; gap filling.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from recordweave.operators import aggregates, joins, merge, rules
from recordweave.session import fresh_dir, read_table
from recordweave.sources import snapshots

log = logging.getLogger(__name__)

SYNC_KEYS = ["ein"]
SYNC_COLUMNS = ["id", "column1", "column2"]
#: Order of deliveries per backfill key: latest receipt, then greatest values.
BACKFILL_ORDER = ["received_at", "nr", "d2", "dt"]
BACKFILL_FILLS = {"in_nr": "nr", "ps": "d2", "ad": "dt"}


def _pair(spark, tables_dir, prefix):
    return read_table(spark, tables_dir, f"{prefix}_target"), read_table(spark, tables_dir, f"{prefix}_source")


def merge_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sync_target after merging sync_source on ein (plain inequality)."""
    target, source = _pair(spark, tables_dir, "sync")
    return merge.merge_changed(target, source, SYNC_KEYS, SYNC_COLUMNS)


def merge_changed_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sync_target after merging sync_source on ein, changes to or from NULL counting."""
    target, source = _pair(spark, tables_dir, "sync")
    return merge.merge_changed(target, source, SYNC_KEYS, SYNC_COLUMNS, null_safe=True)


def merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inserts and updates of ``merge_changed`` with after- and before-images."""
    target, source = _pair(spark, tables_dir, "sync")
    return merge.merge_changes(target, source, SYNC_KEYS, SYNC_COLUMNS)


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sync_source rows whose ein the target lacks (NULL eins included)."""
    target, source = _pair(spark, tables_dir, "sync")
    return joins.new_rows(source, target, "ein")


def side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sync_target beside its sync_source partners on (id, ein)."""
    target, source = _pair(spark, tables_dir, "sync")
    return joins.side_by_side(target, source)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, ein) keys of sync_target held by more than one row."""
    return aggregates.duplicate_keys(read_table(spark, tables_dir, "sync_target"), ["id", "ein"])


def materialize(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store sync_target's distinct rows under the unique key (id, ein); fail if it repeats."""
    root = out_root or fresh_dir(spark, "materialized")
    snapshots.materialize(read_table(spark, tables_dir, "sync_target"), root, ["id", "ein"])
    return snapshots.read_current(spark, root)


def sync_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Bring sync_target up to date, record the changes, show the result beside the source.

    The merge is classified once and staged; the merged target and the
    change rows are written from the stage as new versions (the old target
    stays current on failure). Returns the stored target left-joined with
    sync_source on (id, ein). Inserts happen once.
    """
    target, source = _pair(spark, tables_dir, "sync")
    root = out_root or fresh_dir(spark, "sync_tables")
    stage = f"{root}/classified"
    merge.classify_merge(target, source, SYNC_KEYS, SYNC_COLUMNS).write.parquet(stage)
    classified = spark.read.parquet(stage)
    snapshots.publish(merge.merged_from(classified, target.columns, SYNC_COLUMNS), f"{root}/target")
    snapshots.publish(merge.changes_from(classified, target.columns, SYNC_COLUMNS), f"{root}/changes")
    merged = snapshots.read_current(spark, f"{root}/target")
    return joins.side_by_side(merged, source)


# --- backfill -----------------------------------------------------------------------


def existing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """backfill_source rows whose id is a backfill_target key."""
    target, source = _pair(spark, tables_dir, "backfill")
    return joins.existing_rows(source, target, ("id", "sn"))


def one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest backfill_source row per id."""
    return aggregates.one_per_key(read_table(spark, tables_dir, "backfill_source"), "id", BACKFILL_ORDER)


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backfill_source row with its id's latest receipt time."""
    return aggregates.latest_date(read_table(spark, tables_dir, "backfill_source"), "id", "received_at")


def flag_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """backfill_source rows with rs = 'HARQ' where d2 is exactly 'S'."""
    return rules.flag_status(read_table(spark, tables_dir, "backfill_source"))


def _latest_flagged(source: DataFrame) -> DataFrame:
    return rules.flag_status(aggregates.one_per_key(source, "id", BACKFILL_ORDER))


def merge_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """backfill_target after merging the latest delivery per id: fills, flags and inserts."""
    target, source = _pair(spark, tables_dir, "backfill")
    return merge.merge_fill(target, _latest_flagged(source), ("sn", "id"), BACKFILL_FILLS, ("rs", "rs"), insert=True)


def backfill_gaps(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Fill gaps of existing backfill_target rows from their latest delivery; never insert.

    Writes the next target as a new version; the old one stays current on failure.
    """
    target, source = _pair(spark, tables_dir, "backfill")
    known = joins.existing_rows(source, target, ("id", "sn"))
    nxt = merge.merge_fill(target, _latest_flagged(known), ("sn", "id"), BACKFILL_FILLS, ("rs", "rs"), insert=False)
    root = out_root or fresh_dir(spark, "backfill")
    snapshots.publish(nxt, root)
    return snapshots.read_current(spark, root)


# --- checking SQL (DuckDB) ------------------------------------------------------------------


def _merged_sql(null_safe: bool) -> str:
    if null_safe:
        differs = " OR ".join(f"t.{c} IS DISTINCT FROM k.s_{c}" for c in SYNC_COLUMNS)
    else:
        differs = " OR ".join(f"coalesce(t.{c} <> k.s_{c}, false)" for c in SYNC_COLUMNS)
    return f"""
src AS (SELECT DISTINCT * FROM sync_source),
per_key AS (SELECT ein, count(*) AS n, max(id) AS s_id, max(column1) AS s_column1, max(column2) AS s_column2
            FROM src WHERE ein IS NOT NULL GROUP BY ein),
classified AS (
  SELECT t.*, k.s_id, k.s_column1, k.s_column2, (k.ein IS NOT NULL AND ({differs})) AS changed
  FROM sync_target t LEFT JOIN per_key k ON t.ein = k.ein),
inserts AS (
  SELECT * FROM src s WHERE s.ein IS NULL OR NOT EXISTS (SELECT 1 FROM sync_target t WHERE t.ein = s.ein)),
merged AS (
  SELECT CASE WHEN changed THEN s_id ELSE id END AS id, ein,
         CASE WHEN changed THEN s_column1 ELSE column1 END AS column1,
         CASE WHEN changed THEN s_column2 ELSE column2 END AS column2
  FROM classified
  UNION ALL SELECT id, ein, column1, column2 FROM inserts)"""


#: The next sync_target after the change-only merge.
MERGED_TARGET_SQL = f"WITH {_merged_sql(False)} SELECT * FROM merged"

#: The next sync_target when changes to or from NULL count.
MERGED_TARGET_NULL_SAFE_SQL = f"WITH {_merged_sql(True)} SELECT * FROM merged"

#: The merge's change rows.
MERGE_CHANGE_ROWS_SQL = f"""WITH {_merged_sql(False)}
SELECT 'UPDATE' AS action, s_id AS new_id, ein AS new_ein, s_column1 AS new_column1, s_column2 AS new_column2,
       id AS old_id, ein AS old_ein, column1 AS old_column1, column2 AS old_column2
FROM classified WHERE changed
UNION ALL
SELECT 'INSERT', id, ein, column1, column2, NULL, NULL, NULL, NULL FROM inserts"""

#: sync_source rows whose ein the target lacks.
NEW_SOURCE_ROWS_SQL = (
    "SELECT * FROM sync_source s WHERE s.ein IS NULL "
    "OR NOT EXISTS (SELECT 1 FROM sync_target t WHERE t.ein = s.ein)"
)

_SIDE_BY_SIDE = """
SELECT t.id AS table1_id, t.ein AS table1_ein, t.column1 AS table1_column1, t.column2 AS table1_column2,
       s.id AS table2_id, s.ein AS table2_ein, s.column1 AS table2_column1, s.column2 AS table2_column2
FROM {target} t LEFT JOIN sync_source s ON t.id = s.id AND t.ein = s.ein"""

#: sync_target beside its source partners.
TARGET_BESIDE_SOURCE_SQL = _SIDE_BY_SIDE.format(target="sync_target")

#: The merged target beside the source.
SYNCED_BESIDE_SOURCE_SQL = f"WITH {_merged_sql(False)}" + _SIDE_BY_SIDE.format(target="merged")

#: Repeated (id, ein) keys of sync_target.
REPEATED_KEYS_SQL = "SELECT id, ein, count(*) AS rows FROM sync_target GROUP BY id, ein HAVING count(*) > 1"

#: The stored distinct rows of sync_target.
DISTINCT_TARGET_SQL = "SELECT DISTINCT * FROM sync_target"

#: Backfill source rows of known keys.
KNOWN_DELIVERIES_SQL = "SELECT * FROM backfill_source WHERE id IN (SELECT sn FROM backfill_target)"

_LATEST_DELIVERY = """
SELECT id, nr, d2, dt, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, nr DESC NULLS LAST,
                                d2 DESC NULLS LAST, dt DESC NULLS LAST) AS rn
  FROM {source}) WHERE rn = 1"""

#: The latest delivery per backfill id.
LATEST_DELIVERY_SQL = _LATEST_DELIVERY.format(source="backfill_source")

#: Every delivery with its id's latest receipt time.
DELIVERIES_WITH_LATEST_SQL = "SELECT *, max(received_at) OVER (PARTITION BY id) AS latest_date FROM backfill_source"

#: Deliveries flagged HARQ for status S.
FLAGGED_DELIVERIES_SQL = "SELECT *, CASE WHEN d2 = 'S' THEN 'HARQ' END AS rs FROM backfill_source"


def _fill_sql(source: str, insert: bool) -> str:
    join = "FULL JOIN" if insert else "LEFT JOIN"
    return f"""
WITH s AS (SELECT *, CASE WHEN d2 = 'S' THEN 'HARQ' END AS flag FROM ({_LATEST_DELIVERY.format(source=source)})),
j AS (SELECT t.*, s.id, s.nr, s.d2, s.dt, s.flag,
             (t.sn IS NOT NULL AND s.id IS NOT NULL AND (
                (t.in_nr IS NULL AND s.nr IS NOT NULL) OR (t.ps IS NULL AND s.d2 IS NOT NULL)
                OR (t.ad IS NULL AND s.dt IS NOT NULL)
                OR (s.flag IS NOT NULL AND t.rs IS NOT NULL AND t.rs <> s.flag))) AS changed
      FROM backfill_target t {join} s ON t.sn = s.id)
SELECT coalesce(sn, id) AS sn,
       CASE WHEN sn IS NULL THEN nr WHEN changed THEN coalesce(in_nr, nr) ELSE in_nr END AS in_nr,
       CASE WHEN sn IS NULL THEN d2 WHEN changed THEN coalesce(ps, d2) ELSE ps END AS ps,
       CASE WHEN sn IS NULL THEN dt WHEN changed THEN coalesce(ad, dt) ELSE ad END AS ad,
       CASE WHEN sn IS NULL THEN flag WHEN changed THEN coalesce(flag, rs) ELSE rs END AS rs
FROM j"""


#: backfill_target after merging the latest delivery per id, inserts included.
FILLED_TARGET_SQL = _fill_sql("backfill_source", True)

#: backfill_target after filling gaps of existing rows only.
BACKFILLED_TARGET_SQL = _fill_sql("(SELECT * FROM backfill_source WHERE id IN (SELECT sn FROM backfill_target))", False)
