"""Jobs that propagate request statuses: resolve, update, log and verify.

``request_updates`` carries status texts; ``request_status_codes`` maps texts
to ids (one text, 'Pending', has no id); ``requests`` is the keyed target.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import aggregates, joins, merge, reconcile
from recordweave.session import fresh_dir, read_table
from recordweave.sources import snapshots

log = logging.getLogger(__name__)

UPDATE_COLUMNS = ["request_id", "request_status", "column1", "column2"]


def _tables(spark, tables_dir):
    return (
        read_table(spark, tables_dir, "request_updates"),
        read_table(spark, tables_dir, "requests"),
        read_table(spark, tables_dir, "request_status_codes"),
    )


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (request_id, request_status, column1, column2) of request_updates."""
    return aggregates.distinct_rows(read_table(spark, tables_dir, "request_updates"), UPDATE_COLUMNS)


def resolve_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates with their status text replaced by its id; unresolved ones dropped."""
    updates, _, codes = _tables(spark, tables_dir)
    return joins.resolve_lookup(updates, codes)


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose status text has no lookup entry with an id."""
    updates, _, codes = _tables(spark, tables_dir)
    return joins.lookup_misses(updates, codes)


def decode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with their status id replaced by its text; unknown ids dropped."""
    _, requests, codes = _tables(spark, tables_dir)
    return joins.decode_lookup(requests, codes)


def updated_requests(updates: DataFrame, requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Requests after applying each one's latest resolved update; nothing inserted."""
    return merge.update_from(requests, joins.resolve_lookup(updates, codes))


def update_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """requests with status ids set from their latest resolved update."""
    return updated_requests(*_tables(spark, tables_dir))


def audit_log(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = 1,
    run_ts: datetime | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Add the audit log rows of one status-sync run to the log table; returns this run's rows.

    Repeating a run replaces its rows.
    """
    updates, requests, codes = _tables(spark, tables_dir)
    path = log_path or f"{fresh_dir(spark, 'audit_log')}/log"
    snapshots.append_run(
        merge.audit_log(updates, requests, codes, run_id, run_ts or datetime(2024, 7, 1)), path, run_id
    )
    return snapshots.read_runs(spark, path).where(F.col("run_id") == run_id).select(*merge.LOG_COLUMNS)


def validate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates the requests table does not reflect, or whose request is missing."""
    updates, requests, codes = _tables(spark, tables_dir)
    return reconcile.validate_load(updates, joins.decode_lookup(requests, codes))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of request_updates and requests."""
    updates, requests, _ = _tables(spark, tables_dir)
    return aggregates.row_counts({"request_updates": updates, "requests": requests})


def sync_status(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_id: int = 1,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Resolve statuses, update requests, log the run and verify the load.

    Writes the updated requests as a new version, appends the run's audit
    rows to the log, reports source and target row counts, publishes the
    whole log newest first, and returns the load check against the stored table.
    """
    updates, requests, codes = _tables(spark, tables_dir)
    run_ts = run_ts or datetime.now()
    root = out_root or fresh_dir(spark, "status_sync")
    snapshots.publish(updated_requests(updates, requests, codes), f"{root}/requests")
    stored = snapshots.read_current(spark, f"{root}/requests")
    snapshots.append_run(merge.audit_log(updates, requests, codes, run_id, run_ts), f"{root}/log", run_id)
    for row in aggregates.row_counts({"request_updates": updates, "requests": stored}).collect():
        log.info("%s: %d rows, %d columns", row["table_name"], row["row_count"], row["column_count"])
    shown = snapshots.publish(aggregates.review_log(snapshots.read_runs(spark, f"{root}/log")), f"{root}/log_newest_first")
    log.info("the log, newest first: %s", shown)
    return reconcile.validate_load(updates, joins.decode_lookup(stored, codes)).select(
        F.col("src_request_id"), F.col("src_request_status"), F.col("tgt_request_id"), F.col("tgt_request_status"),
        F.col("src_column1"), F.col("src_column2"), F.col("tgt_column1"), F.col("tgt_column2"),
    )


def request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests stood in each status at the end of each day with updates."""
    return aggregates.daily_standing(*_tables(spark, tables_dir))


LOG_COLUMNS = list(merge.LOG_COLUMNS)


def append_rows(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_id: int = 1,
    run_ts: datetime | None = None,
    operation: str = "APPEND",
) -> DataFrame:
    """Append every request_updates row to a log by column list; returns the log.

    run_id, run_ts and operation are not in the rows and take their defaults.
    Repeating a run replaces its rows.
    """
    root = out_root or fresh_dir(spark, "append_log")
    defaults = {
        "run_id": F.lit(run_id).cast("bigint"),
        "run_ts": merge.ntz_literal(run_ts or datetime(2024, 7, 1)),
        "operation": F.lit(operation),
    }
    updates = read_table(spark, tables_dir, "request_updates")
    snapshots.append_rows(updates, f"{root}/log", run_id, LOG_COLUMNS, defaults)
    return snapshots.read_runs(spark, f"{root}/log").select(*LOG_COLUMNS)


# --- checking SQL (DuckDB) -------------------------------------------------------------------

_CODES = "(SELECT DISTINCT request_status_id, request_status FROM request_status_codes WHERE request_status_id IS NOT NULL)"

#: Distinct update rows.
DISTINCT_UPDATES_SQL = "SELECT DISTINCT request_id, request_status, column1, column2 FROM request_updates"

#: Updates with their status resolved to an id.
RESOLVED_UPDATES_SQL = f"""
SELECT u.request_id, c.request_status_id, u.column1, u.column2, u.received_at
FROM request_updates u JOIN {_CODES} c ON u.request_status = c.request_status"""

#: Updates whose status does not resolve.
UNRESOLVED_UPDATES_SQL = f"""
SELECT * FROM request_updates u
WHERE NOT EXISTS (SELECT 1 FROM {_CODES} c WHERE c.request_status = u.request_status)"""

#: Requests with their status id decoded to text.
DECODED_REQUESTS_SQL = f"""
SELECT r.request_id, c.request_status, r.column1, r.column2
FROM requests r JOIN {_CODES} c ON r.request_status_id = c.request_status_id"""

_UPDATED = f"""
resolved AS ({RESOLVED_UPDATES_SQL}),
latest AS (
  SELECT request_id, max(request_status_id) AS new_id FROM (
    SELECT *, rank() OVER (PARTITION BY request_id ORDER BY received_at DESC) AS rk FROM resolved)
  WHERE rk = 1 GROUP BY request_id),
updated AS (
  SELECT r.request_id, CASE WHEN l.request_id IS NOT NULL THEN l.new_id ELSE r.request_status_id END AS request_status_id,
         r.column1, r.column2
  FROM requests r LEFT JOIN latest l ON r.request_id = l.request_id)"""

#: Requests after their latest resolved update.
UPDATED_REQUESTS_SQL = f"WITH {_UPDATED} SELECT * FROM updated"

_LOG = """
SELECT {run_id} AS run_id, d.request_id, d.request_status,
       CASE WHEN EXISTS (SELECT 1 FROM requests r WHERE r.request_id = d.request_id) THEN 'UPDATE' ELSE 'NO CHANGE' END
         AS operation, d.column1, d.column2, TIMESTAMP '{run_ts}' AS run_ts
FROM (SELECT DISTINCT request_id, request_status, column1, column2 FROM request_updates) d
UNION ALL
SELECT {run_id}, d.request_id, d.request_status, 'RequestStatusID not found', d.column1, d.column2, TIMESTAMP '{run_ts}'
FROM (SELECT DISTINCT request_id, request_status, column1, column2 FROM request_updates) d
WHERE NOT EXISTS (SELECT 1 FROM {codes} c WHERE c.request_status = d.request_status)"""

#: The audit log rows of run 1 at 2024-07-01.
RUN_LOG_SQL = _LOG.format(run_id=1, run_ts="2024-07-01 00:00:00", codes=_CODES)

#: The log after three runs.
THREE_RUN_LOG_SQL = "\nUNION ALL".join(
    _LOG.format(run_id=i, run_ts=f"2024-07-0{i} 00:00:00", codes=_CODES) for i in (1, 2, 3)
)

_CHECK = """
SELECT u.request_id AS src_request_id, u.request_status AS src_request_status,
       t.request_id AS tgt_request_id, t.request_status AS tgt_request_status,
       u.column1 AS src_column1, u.column2 AS src_column2, t.column1 AS tgt_column1, t.column2 AS tgt_column2
FROM request_updates u LEFT JOIN ({target}) t ON u.request_id = t.request_id
WHERE t.request_id IS NULL OR u.request_status <> t.request_status"""

#: Updates the requests table does not reflect.
UNREFLECTED_UPDATES_SQL = _CHECK.format(target=DECODED_REQUESTS_SQL)

#: The load check after the status sync.
STATUS_SYNC_CHECK_SQL = f"WITH {_UPDATED} " + _CHECK.format(
    target=f"SELECT u2.request_id, c.request_status, u2.column1, u2.column2 FROM updated u2 "
    f"JOIN {_CODES} c ON u2.request_status_id = c.request_status_id"
)

#: Row and column counts of the status-sync tables.
STATUS_TABLE_COUNTS_SQL = """
SELECT 'request_updates' AS table_name, count(*) AS row_count, 5 AS column_count FROM request_updates
UNION ALL SELECT 'requests', count(*), 4 FROM requests"""

#: The update rows appended to an empty log with their defaults.
APPENDED_LOG_SQL = """
SELECT CAST(1 AS BIGINT) AS run_id, request_id, request_status, 'APPEND' AS operation, column1, column2,
       TIMESTAMP '2024-07-01 00:00:00' AS run_ts
FROM request_updates"""

#: Requests in each status at the end of each day.
REQUEST_BACKLOG_SQL = """
WITH texts AS (SELECT DISTINCT request_status FROM request_status_codes WHERE request_status_id IS NOT NULL),
counted AS (
  SELECT request_id, request_status, received_at FROM request_updates
  WHERE request_id IN (SELECT request_id FROM requests) AND request_status IN (SELECT request_status FROM texts)),
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM counted),
latest AS (
  SELECT day, request_id, last(request_status ORDER BY received_at, request_status) AS request_status
  FROM days JOIN counted ON CAST(received_at AS DATE) <= day GROUP BY day, request_id)
SELECT day, t.request_status, count(l.request_id) AS standing
FROM days CROSS JOIN texts t LEFT JOIN latest l USING (day, request_status) GROUP BY day, t.request_status"""
