"""Jobs over the landed HR feeds: decoding, typed feeds, rules and integration.

Each public function takes a ``SparkSession`` and the folder holding the
project's tables, and returns a DataFrame. The feeds are:

* ``core01``  PERNR, FIELD1, LAST_UPDATE (sometimes PERID)
* ``stat02``  PERNR, FIELD2, LAST_UPDATE, ESC02
* ``wide02``  the wide status feed (PERNR, ACTON, DYFIN, ESC02, ...)
* ``act03`` / ``act04``  the action feeds keyed by EEEIN
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordweave.functions import timestamps
from recordweave.functions._util import named
from recordweave.functions.fields import field_text
from recordweave.functions.timestamps import parse_compact_ts
from recordweave.operators import aggregates, joins, merge, records, rules
from recordweave.plans import duck
from recordweave.session import fresh_dir, read_table, table_path
from recordweave.sources import snapshots
from recordweave.sources.csv import read_current_csv, write_csv

log = logging.getLogger(__name__)

CORE = "core01"
STATUS = "stat02"
WIDE = "wide02"
ACTIONS_LEFT = "act03"
ACTIONS_RIGHT = "act04"
FEEDS = (CORE, STATUS, WIDE, ACTIONS_LEFT, ACTIONS_RIGHT)

#: Source predicates of the extracts: the first feed's change cutoff and the
#: status the second feed keeps.
CORE_CUTOFF = datetime(2024, 5, 1)
CORE_CUTOFF_TEXT = "20240501000000"
STATUS_KEPT = "S"
#: Cutoff of the wide feed's extract, compared as text.
WIDE_CUTOFF_TEXT = "20240601000000"

ORDER = ["landed_at", "page_id", "pos"]


#: Declared layout of the landed page envelopes.
PAGE_SCHEMA = (
    "page_id BIGINT, batch_id BIGINT, appid STRING, pagenumber STRING, pagesize STRING, "
    "totalrecordcount STRING, status STRING, landed_at TIMESTAMP_NTZ"
)
#: Declared layout of the landed records: name/value fields in wire order.
RECORD_SCHEMA = "page_id BIGINT, pos INT, field ARRAY<STRUCT<name: STRING, value: STRING, number: BIGINT>>"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "feed_pages"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, "feed_records"))


def feed(spark: SparkSession, tables_dir: str, appid: str, gated: bool = False) -> DataFrame:
    """Records of one feed with ``landed_at`` and ``batch_id``; optionally gated per run."""
    pages = _pages(spark, tables_dir)
    if gated:
        pages = records.gate_pages(pages)
    return records.feed_records(pages, _records(spark, tables_dir), appid)


def _core(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        "page_id", "pos", "landed_at", "batch_id", *more,
        field_text("field", "PERNR").alias("pern"),
        field_text("field", "FIELD1").alias("field1"),
        field_text("field", "LAST_UPDATE").alias("raw_update"),
    ).withColumn("last_update", parse_compact_ts("raw_update"))


def _status(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        "page_id", "pos", "landed_at", "batch_id", *more,
        field_text("field", "PERNR").alias("pern"),
        field_text("field", "FIELD2").alias("field2"),
        field_text("field", "ESC02").alias("esc02"),
        field_text("field", "LAST_UPDATE").alias("raw_update"),
    ).withColumn("last_update", parse_compact_ts("raw_update"))


def core_feed(spark: SparkSession, tables_dir: str, gated: bool = False) -> DataFrame:
    """The first feed typed: pern, field1, raw and parsed update time."""
    return _core(feed(spark, tables_dir, CORE, gated))


def status_feed(spark: SparkSession, tables_dir: str, gated: bool = False) -> DataFrame:
    """The second feed typed: pern, field2, esc02, raw and parsed update time."""
    return _status(feed(spark, tables_dir, STATUS, gated))


def action_feed(spark: SparkSession, tables_dir: str, appid: str, names=None) -> DataFrame:
    """An action feed pivoted to one text column per field name (all pages)."""
    return records.pivot_fields(feed(spark, tables_dir, appid), names)


# --- pages -----------------------------------------------------------------------


def decode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages as one row per record with envelope values and arrival rank."""
    return records.decode_pages(_pages(spark, tables_dir), _records(spark, tables_dir))


def gate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the pages before the first bad page, with the run's cut; reports cut runs."""
    pages = _pages(spark, tables_dir)
    log.info("%d runs are cut at a bad page", records.bad_page_runs(pages).count())
    return records.gate_pages(pages).select(
        "page_id", "batch_id", "appid", F.col("pagenumber_int").alias("pagenumber"), "cut"
    )


def paged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run checked against its announced total: pages needed, landed, repeated, complete."""
    return records.run_summary(_pages(spark, tables_dir), _records(spark, tables_dir)).select(
        "batch_id", "appid", "total", "size", "pages_needed", "pages_landed", "pages_repeated", "records", "complete"
    )


def filtered_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracts' source predicates on landed records.

    core01 keeps records whose LAST_UPDATE is exact 14-digit text at least the
    cutoff; stat02 keeps ESC02 exactly 'S'. Other feeds give no rows.
    """
    recs = records.feed_records(_pages(spark, tables_dir), _records(spark, tables_dir), None, ("appid",))
    update = field_text("field", "LAST_UPDATE")
    core_kept = (F.col("appid") == CORE) & update.rlike(r"^[0-9]{14}\z") & (update >= F.lit(CORE_CUTOFF_TEXT))
    status_kept = (F.col("appid") == STATUS) & field_text("field", "ESC02").eqNullSafe(F.lit(STATUS_KEPT))
    return recs.where(F.coalesce(core_kept | status_kept, F.lit(False))).select("page_id", "pos", "appid", "field")


# --- field lists ---------------------------------------------------------------------


def fields_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide feed's declared fields as typed-feed columns (absent or valueless: NULL)."""
    return records.fields_to_columns(feed(spark, tables_dir, WIDE), records.WIDE_FEED_COLUMNS)


def default_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``fields_to_columns``, but a field present without a value gives ''."""
    return records.fields_to_columns(feed(spark, tables_dir, WIDE), records.WIDE_FEED_COLUMNS, valueless="empty")


def pivot_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 records with one column per field name found in the data."""
    return action_feed(spark, tables_dir, ACTIONS_LEFT)


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every record split into its string and integer arms."""
    return records.decode_values(_records(spark, tables_dir))


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 rows without an EEEIN removed; '' and padded keys stay."""
    return records.drop_missing_keys(pivot_fields(spark, tables_dir), ["EEEIN"])


def stringify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table with every column as text, real NULLs kept."""
    return records.stringify(read_table(spark, tables_dir, "people"))


def parse_compact_ts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LAST_UPDATE of every record parsed exactly, with a validity flag; counts invalid values."""
    recs = _records(spark, tables_dir)
    raw = field_text("field", "LAST_UPDATE")
    parsed = (
        recs.where(records.has_field("field", "LAST_UPDATE"))
        .select("page_id", "pos", raw.alias("raw"))
        .withColumn("parsed", parse_compact_ts("raw"))
        .withColumn("valid", F.col("parsed").isNotNull() | F.col("raw").isNull() | (F.col("raw") == ""))
    )
    counts = Observation(f"times-{uuid.uuid4().hex}")
    root = fresh_dir(spark, "update_times")
    snapshots.publish(parsed.observe(counts, F.count_if(~F.col("valid")).alias("invalid")), root)
    log.info("%d LAST_UPDATE values are not exact yyyyMMddHHmmss times", counts.get["invalid"])
    return snapshots.read_current(spark, root)


# --- rules on the action feeds ------------------------------------------------------------


def blank_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act04's budget date SBGDT blanked by its ESCD2 status."""
    return rules.blank_by_status(action_feed(spark, tables_dir, ACTIONS_RIGHT))


def map_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action type label of each act03 record from its E2 code."""
    return rules.map_codes(action_feed(spark, tables_dir, ACTIONS_LEFT, ["E2"]), "E2").select(
        "page_id", "pos", "E2", "hActionType"
    )


def check_range_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 records flagged when status S has an action code outside 300..399 as text."""
    return rules.check_range_rule(action_feed(spark, tables_dir, ACTIONS_LEFT, ["E2", "ACTION"])).select(
        "page_id", "pos", "E2", "ACTION", "violation"
    )


def correction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 records with the correction code, flagged."""
    return rules.correction_rows(action_feed(spark, tables_dir, ACTIONS_LEFT))


def error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SSSN of each act03 error row."""
    return rules.error_rows(action_feed(spark, tables_dir, ACTIONS_LEFT, ["SSSN", "E2", "ACTION"]))


def accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 rows the batch accepts (non-violating ones if any error exists)."""
    return rules.accepted_rows(action_feed(spark, tables_dir, ACTIONS_LEFT))


def accepted_rows_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """act03 rows accepted one by one: not an error, corrections kept."""
    return rules.accepted_rows(action_feed(spark, tables_dir, ACTIONS_LEFT), corrections="keep")


def outer_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted act03 and act04 full-outer-joined on EEEIN with _x/_y suffixes."""
    return joins.outer_merge(
        action_feed(spark, tables_dir, ACTIONS_LEFT), action_feed(spark, tables_dir, ACTIONS_RIGHT), "EEEIN"
    )


# --- the two typed feeds ------------------------------------------------------------------


def join_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core01 record paired with every stat02 record of the same PERN (all pages)."""
    a = core_feed(spark, tables_dir).select(
        F.col("page_id").alias("page_id_1"), F.col("pos").alias("pos_1"), "pern", "field1",
        F.col("last_update").alias("last_update_1"),
    )
    b = status_feed(spark, tables_dir).select(
        F.col("page_id").alias("page_id_2"), F.col("pos").alias("pos_2"), "pern", "field2",
        F.col("last_update").alias("last_update_2"),
    )
    return joins.join_feeds(a, b, "pern").select(
        "page_id_1", "pos_1", "page_id_2", "pos_2", "pern", "field1", "field2", "last_update_1", "last_update_2"
    )


def later_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later update time of each joined pair, NULL on the left winning."""
    return join_feeds(spark, tables_dir).select(
        "page_id_1", "pos_1", "page_id_2", "pos_2", "last_update_1", "last_update_2",
        timestamps.later_of("last_update_1", "last_update_2").alias("later"),
    )


def latest_date_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """core01 records of persons whose latest update date agrees with stat02's, once per stat02 record."""
    a = core_feed(spark, tables_dir).select("page_id", "pos", "pern", "field1", "last_update")
    b = status_feed(spark, tables_dir).select("pern", "last_update")
    return joins.latest_date_agreement(a, b, "pern", "last_update")


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """core01's last record per PERN upserted into people (field1 and last_update overwritten)."""
    source = (
        core_feed(spark, tables_dir)
        .where(F.col("pern").isNotNull())
        .select("pern", "field1", "last_update", *ORDER)
    )
    latest = aggregates.one_per_key(source, "pern", ORDER).select("pern", "field1", "last_update")
    return merge.upsert(read_table(spark, tables_dir, "people"), latest, "pern")


# --- integration -----------------------------------------------------------------------------


def integration_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined feed rows an integration run applies, from the landed tables."""
    return integration_rows(_pages(spark, tables_dir), _records(spark, tables_dir))


def feed_picks(rows_of: Callable[[str], DataFrame], *more: str) -> DataFrame:
    """The records of the two feeds as ``(appid, batch_id, *more, pern, usable, pick)``.

    ``rows_of`` gives the records of a feed with their page's values. core01 keeps
    records whose LAST_UPDATE parses to at least the cutoff, stat02 those with
    ESC02 exactly 'S'; these are usable if they have a PERN. ``pick`` is
    ``(landed_at, page_id, pos, value, last_update)``: its order is arrival
    order, and ``value`` is FIELD1 or FIELD2.
    """
    picks = []
    for appid, typed, value, usable in (
        (CORE, _core, "field1", F.col("last_update") >= merge.ntz_literal(CORE_CUTOFF)),
        (STATUS, _status, "field2", F.col("esc02").eqNullSafe(F.lit(STATUS_KEPT))),
    ):
        picks.append(
            typed(rows_of(appid), *more).select(
                F.lit(appid).alias("appid"),
                "batch_id",
                *more,
                "pern",
                F.coalesce(F.col("pern").isNotNull() & usable, F.lit(False)).alias("usable"),
                F.struct(*ORDER, F.col(value).alias("value"), "last_update").alias("pick"),
            )
        )
    return picks[0].unionByName(picks[1])


def gated_picks(pages: DataFrame, recs: DataFrame) -> DataFrame:
    """Every gated record of the two feeds, as `feed_picks` gives it.

    Within each run only pages before the first bad page count.
    """
    gated = records.gate_pages(pages)
    return feed_picks(lambda appid: records.feed_records(gated, recs, appid))


def record_picks(pages: DataFrame, recs: DataFrame) -> DataFrame:
    """The usable records of `gated_picks` as ``(appid, batch_id, pern, pick)``."""
    return gated_picks(pages, recs).where("usable").drop("usable")


def latest_picks(picks: DataFrame, by=("appid", "pern")) -> DataFrame:
    """The latest pick per group; maxima of maxima, so picks can be reduced in stages."""
    return picks.groupBy(*by).agg(F.max("pick").alias("pick"))


def rows_from_picks(picks: DataFrame) -> DataFrame:
    """Join each PERN's last core01 and stat02 records; last_update is the later of the two."""
    last = latest_picks(picks)
    a = last.where(F.col("appid") == CORE).select(
        "pern", F.col("pick")["value"].alias("field1"), F.col("pick")["last_update"].alias("lu1")
    )
    b = last.where(F.col("appid") == STATUS).select(
        "pern", F.col("pick")["value"].alias("field2"), F.col("pick")["last_update"].alias("lu2")
    )
    return joins.join_feeds(a, b, "pern", repeats=False).select(
        "pern", "field1", "field2", timestamps.later_of("lu1", "lu2").alias("last_update")
    )


def integration_rows(pages: DataFrame, recs: DataFrame) -> DataFrame:
    """The joined feed rows an integration run applies: one per PERN.

    Each feed keeps its last usable record per PERN in arrival order (see
    ``record_picks``); the feeds inner-join on PERN and last_update is the
    later of the two (a NULL stat02 time wins). Both feeds' picks go through
    one partial aggregation.
    """
    return rows_from_picks(record_picks(pages, recs))


def integrate_feeds(spark: SparkSession, tables_dir: str, people_root: str | None = None) -> DataFrame:
    """Join the core and status feeds and upsert them into the people table.

    Runs cut short by a bad page are written to ``cut_runs``. Each feed's last
    usable record per person is staged with its record count. A feed without any
    record stops the run before people change, so the old snapshot stays current; a
    feed whose records are all filtered out changes nobody. Returns the stored
    snapshot.
    """
    pages, recs = _pages(spark, tables_dir), _records(spark, tables_dir)
    root = people_root or fresh_dir(spark, "people")
    snapshots.publish(records.bad_page_runs(pages.where(F.col("appid").isin(CORE, STATUS))), f"{root}/cut_runs")
    last = gated_picks(pages, recs).groupBy("appid", "pern").agg(
        F.max(F.when(F.col("usable"), F.col("pick"))).alias("pick"), F.count(F.lit(1)).alias("records")
    )
    snapshots.publish(last, f"{root}/picks")
    staged = snapshots.read_current(spark, f"{root}/picks")
    landed = {row["appid"] for row in staged.select("appid").distinct().collect()}
    for appid in (CORE, STATUS):
        if appid not in landed:
            raise RuntimeError(f"feed {appid} yielded no records; people table left unchanged")
    changes = rows_from_picks(staged.where(F.col("pick").isNotNull()))
    snapshots.publish(merge.upsert(read_table(spark, tables_dir, "people"), changes, "pern"), root)
    return snapshots.read_current(spark, root)


WIDE_TIMES = ("LastUpdate", "Sbdgt")


def integrate_wide_feed(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The wide feed as a typed table: gated pages, update cutoff, parsed times.

    Columns follow ``default_empty``; LastUpdate and Sbdgt are parsed exactly
    (NULL when invalid, blank or absent). The write of the typed table also
    counts the non-blank values that fail to parse, so no second pass is made.
    """
    wide = feed(spark, tables_dir, WIDE, gated=True)
    wide = wide.where(field_text("field", "LAST_UPDATE") >= F.lit(WIDE_CUTOFF_TEXT))
    texts = records.fields_to_columns(wide, records.WIDE_FEED_COLUMNS, valueless="empty")
    failures = Observation(f"wide-{uuid.uuid4().hex}")
    texts = texts.observe(
        failures,
        *[
            F.count_if((F.col(c) != "") & parse_compact_ts(c).isNull()).alias(f"{c}_unparsed")
            for c in WIDE_TIMES
        ],
    )
    typed = texts.withColumns({c: parse_compact_ts(c) for c in WIDE_TIMES})
    root = out_root or fresh_dir(spark, "wide_feed")
    snapshots.publish(typed, root)
    log.info("wide feed values that fail to parse: %s", failures.get)
    return snapshots.read_current(spark, root)


QUARANTINE_MISSING_KEY = "missing key"
QUARANTINE_BAD_TIME = "bad update time"


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core01 record with its key, raw update text and quarantine reason (NULL if usable)."""
    core = core_feed(spark, tables_dir)
    reason = (
        F.when(F.col("pern").isNull() | (F.col("pern") == ""), F.lit(QUARANTINE_MISSING_KEY))
        .when(F.col("raw_update").isNotNull() & F.col("last_update").isNull(), F.lit(QUARANTINE_BAD_TIME))
    )
    return core.select("page_id", "pos", "pern", "raw_update", reason.alias("reason"))


def quarantine_feed_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split core01 records into a quarantine (with a reason) and the rest.

    The reasoned rows are staged once, and that write counts records per
    reason; the quarantine and the usable records are written apart from the
    stage.
    Returns every record with its reason.
    """
    root = out_root or fresh_dir(spark, "quarantine")
    counts = Observation(f"quarantine-{uuid.uuid4().hex}")
    reasons = quarantine_reasons(spark, tables_dir).observe(
        counts,
        F.count_if(F.col("reason") == QUARANTINE_MISSING_KEY).alias(QUARANTINE_MISSING_KEY),
        F.count_if(F.col("reason") == QUARANTINE_BAD_TIME).alias(QUARANTINE_BAD_TIME),
        F.count_if(F.col("reason").isNull()).alias("usable"),
    )
    snapshots.publish(reasons, f"{root}/all")
    for reason, n in counts.get.items():
        log.info("records with reason %s: %d", reason, n)
    staged = snapshots.read_current(spark, f"{root}/all")
    snapshots.publish(staged.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    snapshots.publish(staged.where(F.col("reason").isNull()), f"{root}/accepted")
    return staged


def incremental_rows(spark: SparkSession, tables_dir: str, cutoff: datetime) -> DataFrame:
    """core01 records whose update time parses to at least ``cutoff`` (all pages)."""
    return (
        core_feed(spark, tables_dir)
        .where(F.col("last_update") >= merge.ntz_literal(cutoff))
        .select("page_id", "pos", "pern", "field1", "last_update")
    )


def stored_cutoff(spark: SparkSession, state_root: str, initial: datetime = CORE_CUTOFF) -> datetime:
    """The cutoff saved by the last run, or ``initial`` before the first."""
    try:
        row = snapshots.read_current(spark, state_root).first()
    except FileNotFoundError:
        return initial
    return row["cutoff"] if row is not None and row["cutoff"] is not None else initial


def incremental_extract(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Extract core01 changes since the stored cutoff, then advance the cutoff.

    The rows are written first; only then is the new cutoff (the greatest
    update time written) stored, so a failed run is simply repeated.
    """
    state_root = state_root or fresh_dir(spark, "cutoff")
    out_root = out_root or fresh_dir(spark, "extract")
    cutoff = stored_cutoff(spark, state_root)
    snapshots.publish(incremental_rows(spark, tables_dir, cutoff), out_root)
    written = snapshots.read_current(spark, out_root)
    advanced = written.agg(F.max("last_update").alias("cutoff"))
    if advanced.first()["cutoff"] is not None:
        snapshots.publish(advanced, state_root)
    return written


# --- landing -----------------------------------------------------------------------------------


def land_feeds(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage every feed's records from complete runs, one table per feed.

    The feeds are written in one job, partitioned by feed: each feed's staged
    table is its own ``appid=<feed>`` folder of the committed version.

    Incomplete runs are written to ``incomplete_runs`` with every range of page
    numbers they miss. The staging write counts records per feed; when a feed
    staged none, the staged version is never committed and the run fails, so
    later steps never see it. Returns all staged records.
    """
    pages, recs = _pages(spark, tables_dir), _records(spark, tables_dir)
    summary = records.run_pages(pages)
    root = out_root or fresh_dir(spark, "staged")
    incomplete = summary.where(~F.col("pages_complete")).join(
        records.missing_page_ranges(pages, summary), ["batch_id", "appid"], "left"
    )
    snapshots.publish(incomplete, f"{root}/incomplete_runs")
    found = snapshots.read_current(spark, f"{root}/incomplete_runs").select("batch_id").distinct().count()
    log.warning("%d runs are incomplete; %s/incomplete_runs lists them with their missing pages", found, root)
    counts = Observation(f"land-{uuid.uuid4().hex}")
    staged = records.staged_records(pages, recs).observe(
        counts, *[F.count_if(F.col("appid") == appid).alias(appid) for appid in FEEDS]
    )
    stage_root = f"{root}/all"
    version = snapshots.new_version(stage_root)
    # a few files per feed, however many tasks read the pages; a large feed is split
    staged.hint("rebalance", "appid").write.partitionBy("appid").parquet(version)
    per_feed = counts.get
    for appid in FEEDS:
        log.info("feed %s staged %d records", appid, per_feed.get(appid, 0))
    empty = [a for a in FEEDS if not per_feed.get(a)]
    if empty:
        raise RuntimeError(f"feeds staged no records: {', '.join(empty)}")
    snapshots.commit(spark, stage_root, version)
    return snapshots.read_current(spark, stage_root).select("appid", "batch_id", "pagenumber", "pos", "field")


# --- the action snapshot ---------------------------------------------------------------------

#: The snapshot repeats each record once per partner. So many partners in turn lie within
#: the 32 KB that gzip looks back, and a row takes a few bytes on disk.
SNAPSHOT_PARTNERS = 150


def _action_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both action feeds' records changed since the cutoff, tagged with their feed."""
    pages = _pages(spark, tables_dir).where(F.col("appid").isin(ACTIONS_LEFT, ACTIONS_RIGHT))
    recs = records.feed_records(pages, _records(spark, tables_dir), None, ("appid",))
    return recs.where(field_text("field", "LAST_UPDATE") >= F.lit(CORE_CUTOFF_TEXT))


def action_snapshot_rows(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The outer-merged action feeds with budget dates blanked and the action type derived.

    One job finds both feeds' field names and whether each has keyed rows;
    a feed without any stops the run before anything is written. With
    ``stage_dir`` both feeds are first staged as all-string rows in one write
    (a column per name, partitioned by feed), so that counting the rows per key
    and joining them read the staged rows instead of decoding the records again.
    """
    recs = _action_records(spark, tables_dir)
    found = records.discover_names_by_group(recs, "appid", key_name="EEEIN")
    for appid in (ACTIONS_LEFT, ACTIONS_RIGHT):
        if not found.get(appid, ([], False))[1]:
            raise RuntimeError(f"feed {appid} yielded no rows")
    every_name = list(dict.fromkeys(found[ACTIONS_LEFT][0] + found[ACTIONS_RIGHT][0]))
    columns = records.column_names(every_name, ["appid"])
    both = records.stringify(
        records.drop_missing_keys(records.pivot_fields(recs, every_name, keep=("appid",)), ["EEEIN"])
    )
    if stage_dir is not None:
        both.write.partitionBy("appid").parquet(stage_dir)
        both = spark.read.parquet(stage_dir)
    left, right = (
        both.where(F.col("appid") == appid).select(*[named(columns[name]) for name in found[appid][0]])
        for appid in (ACTIONS_LEFT, ACTIONS_RIGHT)
    )
    merged = joins.outer_merge(left, rules.blank_by_status(right), "EEEIN", right_rows=SNAPSHOT_PARTNERS)
    merged = rules.blank_by_status(merged)
    return rules.map_codes(merged, "E2")


def action_snapshot(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Outer-merge the two action feeds and write the snapshot as a headed, gzipped CSV.

    Returns the snapshot read back from the written file.
    """
    root = out_root or fresh_dir(spark, "action_snapshot")
    write_csv(action_snapshot_rows(spark, tables_dir, f"{root}/staged_feeds"), root, compression="gzip")
    return read_current_csv(spark, root)


def validated_snapshot(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the action snapshot by the action-code rule.

    The snapshot is staged once with its rule flags, and the same write
    counts rows, corrections and errors. Then correction rows (CorrectionFlag
    'True') are written if any, error SSSNs if any, and the accepted rows
    when errors exist. Returns the accepted rows: the non-violating ones if
    the batch has an error, otherwise all rows.
    """
    root = out_root or fresh_dir(spark, "validated")
    snapshot = action_snapshot_rows(spark, tables_dir, f"{root}/staged_feeds")
    columns = snapshot.columns
    flagged = snapshot.withColumns(
        {
            "__violation": rules.range_violation(),
            "__correction": rules.is_correction(),
            "__error": rules.is_error(),
        }
    )
    seen = Observation("validated_snapshot")
    flagged = flagged.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if("__correction").alias("corrections"),
        F.count_if("__error").alias("errors"),
    )
    snapshots.publish(flagged, f"{root}/snapshot")
    counts = seen.get
    log.info("snapshot shape: %d rows, %d columns", counts["rows"], len(columns))
    staged = snapshots.read_current(spark, f"{root}/snapshot")
    if counts["corrections"]:
        corrections = staged.where("__correction").select(*map(named, columns)).withColumn("CorrectionFlag", F.lit("True"))
        write_csv(corrections, f"{root}/corrections", compression="gzip")
    if counts["errors"]:
        snapshots.publish(staged.where("__error").select("SSSN"), f"{root}/errors")
        accepted = staged.where(~F.col("__violation"))
        write_csv(accepted.select(*map(named, columns)), f"{root}/accepted", compression="gzip")
    else:
        accepted = staged
    return accepted.select(*map(named, columns))


# --- checking SQL (DuckDB) ----------------------------------------------------------------------

ACT03_FIELDS = ("EEEIN", "SSSN", "ACTION", "E2", "A", "S", "D", "LAST_UPDATE")
ACT04_FIELDS = ("EEEIN", "ESCD2", "SBGDT", "F", "G", "H", "LAST_UPDATE")
_PN = duck.page_number

#: Records with envelope values and arrival rank per feed.
DECODED_PAGES_SQL = f"""
SELECT r.page_id, r.pos, p.appid, p.batch_id, {_PN('p.pagenumber')} AS pagenumber, {_PN('p.pagesize')} AS pagesize,
       p.totalrecordcount, p.status,
       row_number() OVER (PARTITION BY p.appid ORDER BY p.landed_at, r.page_id, r.pos) AS arrival, r.field
FROM feed_records r JOIN feed_pages p ON p.page_id = r.page_id"""

#: Pages before each run's first bad page, with the cut.
GATED_PAGE_LIST_SQL = f"""
WITH cuts AS (SELECT batch_id, min({_PN()}) AS cut FROM feed_pages WHERE status IS DISTINCT FROM 'S' GROUP BY batch_id)
SELECT p.page_id, p.batch_id, p.appid, {_PN('p.pagenumber')} AS pagenumber, c.cut
FROM feed_pages p LEFT JOIN cuts c USING (batch_id)
WHERE c.cut IS NULL OR {_PN('p.pagenumber')} < c.cut"""

_LAST = "last({value} ORDER BY pn NULLS FIRST, landed_at, page_id) FILTER ({value} IS NOT NULL)"

_LATEST_COPIES = f"""
numbered AS (SELECT *, {_PN()} AS pn FROM feed_pages),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, pn ORDER BY landed_at DESC, page_id DESC) AS rn
                          FROM numbered) WHERE rn = 1),
runs AS (
  SELECT batch_id, any_value(appid) AS appid, {_LAST.format(value="TRY_CAST(trim(totalrecordcount) AS BIGINT)")} AS total,
         {_LAST.format(value=_PN('pagesize'))} AS size, count(DISTINCT pn) AS pages_landed,
         count(*) - count(DISTINCT pn) AS pages_repeated, min(pn) AS lo, max(pn) AS hi,
         count(*) FILTER (WHERE pn IS NULL) AS unnumbered
  FROM numbered GROUP BY batch_id),
needed AS (SELECT *, CASE WHEN total IS NOT NULL AND size > 0 THEN CAST(greatest(1, ceil(total / size)) AS BIGINT) END AS pages_needed,
                  coalesce(unnumbered = 0 AND lo = 1 AND hi = CAST(greatest(1, ceil(total / size)) AS BIGINT)
                           AND pages_landed = CAST(greatest(1, ceil(total / size)) AS BIGINT), false) AS pages_complete
           FROM runs)"""

#: Each run checked against its announced total.
RUN_CHECK_SQL = f"""
WITH {_LATEST_COPIES},
counts AS (SELECT page_id, count(*) AS n FROM feed_records GROUP BY page_id),
recs AS (SELECT l.batch_id, coalesce(sum(c.n), 0) AS records FROM latest l LEFT JOIN counts c USING (page_id) GROUP BY l.batch_id)
SELECT batch_id, appid, total, size, pages_needed, pages_landed, pages_repeated, CAST(records AS BIGINT) AS records,
       coalesce(pages_complete AND records = total, false) AS complete
FROM needed LEFT JOIN recs USING (batch_id)"""

#: Records of complete runs, from the last-landed copy of each page number.
STAGED_RECORDS_SQL = f"""
WITH {_LATEST_COPIES}
SELECT l.appid, l.batch_id, l.pn AS pagenumber, r.pos, r.field
FROM latest l JOIN needed n ON n.batch_id = l.batch_id AND n.pages_complete
JOIN feed_records r ON r.page_id = l.page_id"""

#: Records kept by the extracts' source predicates.
FILTERED_RECORDS_SQL = f"""
SELECT r.page_id, r.pos, p.appid, r.field FROM feed_records r JOIN feed_pages p ON p.page_id = r.page_id
WHERE coalesce((p.appid = 'core01' AND regexp_full_match({duck.field('LAST_UPDATE', 'r.field')}, '[0-9]{{14}}')
                AND {duck.field('LAST_UPDATE', 'r.field')} >= '{CORE_CUTOFF_TEXT}')
               OR (p.appid = 'stat02' AND {duck.field('ESC02', 'r.field')} = 'S'), false)"""

_WIDE = list(records.WIDE_FEED_COLUMNS.items())

#: The wide feed's declared fields as typed-feed columns.
WIDE_COLUMNS_SQL = "SELECT page_id, pos, " + ", ".join(f"{duck.field(w)} AS {c}" for w, c in _WIDE) + f" FROM ({duck.feed(WIDE)})"

#: As above, '' for fields present without a value.
WIDE_COLUMNS_EMPTY_SQL = (
    "SELECT page_id, pos, " + ", ".join(f"{duck.field_or_empty(w)} AS {c}" for w, c in _WIDE) + f" FROM ({duck.feed(WIDE)})"
)

#: The typed wide feed: gated pages, text cutoff, parsed times.
TYPED_WIDE_FEED_SQL = (
    f"WITH {duck.GATED_PAGES} SELECT page_id, pos, "
    + ", ".join(
        f"{duck.compact_ts(duck.field_or_empty(w))} AS {c}" if c in ("LastUpdate", "Sbdgt") else f"{duck.field_or_empty(w)} AS {c}"
        for w, c in _WIDE
    )
    + f" FROM ({duck.feed(WIDE, 'gated_pages')}) WHERE {duck.field('LAST_UPDATE')} >= '{WIDE_CUTOFF_TEXT}'"
)

_ACT03 = duck.pivot(ACTIONS_LEFT, ACT03_FIELDS)
_ACT04 = duck.pivot(ACTIONS_RIGHT, ACT04_FIELDS)

#: act03 pivoted to one column per field name.
ACT03_PIVOT_SQL = _ACT03

#: act03 rows with an EEEIN.
ACT03_KEYED_SQL = f"SELECT * FROM ({_ACT03}) WHERE EEEIN IS NOT NULL"

_BLANK = "CASE WHEN ESCD2 = 'A' OR (ESCD2 = 'S' AND (SBGDT IS NULL OR SBGDT = 'nan')) THEN '' ELSE SBGDT END"

#: act04 with SBGDT blanked by status.
BLANKED_BUDGET_SQL = f"SELECT page_id, pos, EEEIN, ESCD2, {_BLANK} AS SBGDT, F, G, H, LAST_UPDATE FROM ({_ACT04})"

_ACTION_TYPE = "CASE WHEN E2 = 'S' THEN 'hRescindActionRequested' WHEN E2 = 'A' THEN 'NoActionRequested' ELSE 'NotSet' END"

#: The action type of each act03 record.
ACTION_TYPES_SQL = f"SELECT page_id, pos, E2, {_ACTION_TYPE} AS hActionType FROM ({_ACT03})"

_VIOLATION = "coalesce(E2 = 'S', false) AND NOT coalesce(ACTION BETWEEN '300' AND '399', false)"
_ERROR = f"({_VIOLATION}) AND ACTION IS DISTINCT FROM '800'"

#: act03 records with the range rule's flag.
RANGE_RULE_SQL = f"SELECT page_id, pos, E2, ACTION, {_VIOLATION} AS violation FROM ({_ACT03})"

#: act03 corrections.
CORRECTION_ROWS_SQL = f"SELECT *, 'True' AS CorrectionFlag FROM ({_ACT03}) WHERE ACTION = '800'"

#: SSSN of each act03 error.
ERROR_IDS_SQL = f"SELECT SSSN FROM ({_ACT03}) WHERE {_ERROR}"

#: act03 rows the batch accepts.
BATCH_ACCEPTED_SQL = f"""
WITH a AS ({_ACT03})
SELECT * FROM a WHERE NOT ({_VIOLATION}) OR NOT coalesce((SELECT bool_or({_ERROR}) FROM a), false)"""

#: act03 rows accepted one by one.
ROW_ACCEPTED_SQL = f"SELECT * FROM ({_ACT03}) WHERE NOT ({_ERROR})"

#: act03 and act04 fully joined on EEEIN.
ACTION_FEEDS_MERGED_SQL = f"""
SELECT coalesce(a.EEEIN, b.EEEIN) AS EEEIN, a.page_id AS page_id_x, a.pos AS pos_x, a.SSSN, a.ACTION, a.E2, a.A, a.S, a.D,
       a.LAST_UPDATE AS LAST_UPDATE_x, b.page_id AS page_id_y, b.pos AS pos_y, b.ESCD2, b.SBGDT, b.F, b.G, b.H,
       b.LAST_UPDATE AS LAST_UPDATE_y
FROM ({_ACT03}) a FULL JOIN ({_ACT04}) b ON a.EEEIN = b.EEEIN"""

_SNAPSHOT = f"""
l AS (SELECT * FROM ({_ACT03}) WHERE LAST_UPDATE >= '{CORE_CUTOFF_TEXT}' AND EEEIN IS NOT NULL),
r AS (SELECT EEEIN, ESCD2, {_BLANK} AS SBGDT, F, G, H, LAST_UPDATE FROM ({_ACT04})
      WHERE LAST_UPDATE >= '{CORE_CUTOFF_TEXT}' AND EEEIN IS NOT NULL),
m AS (SELECT coalesce(l.EEEIN, r.EEEIN) AS EEEIN, l.SSSN, l.ACTION, l.E2, l.A, l.S, l.D, l.LAST_UPDATE AS LAST_UPDATE_x,
             r.ESCD2, r.SBGDT, r.F, r.G, r.H, r.LAST_UPDATE AS LAST_UPDATE_y
      FROM l FULL JOIN r ON l.EEEIN = r.EEEIN),
snapshot AS (SELECT EEEIN, SSSN, ACTION, E2, A, S, D, LAST_UPDATE_x, ESCD2, {_BLANK} AS SBGDT, F, G, H, LAST_UPDATE_y,
                    {_ACTION_TYPE} AS hActionType FROM m)"""

#: The outer-merged action snapshot.
ACTION_SNAPSHOT_SQL = f"WITH {_SNAPSHOT} SELECT * FROM snapshot"

#: The accepted rows of the action snapshot.
VALIDATED_SNAPSHOT_SQL = f"""WITH {_SNAPSHOT}
SELECT * FROM snapshot WHERE NOT ({_VIOLATION}) OR NOT coalesce((SELECT bool_or({_ERROR}) FROM snapshot), false)"""

#: The people table as text.
PEOPLE_AS_TEXT_SQL = "SELECT pern, field1, field2, CAST(last_update AS VARCHAR) AS last_update FROM people"

_CORE_ROWS = (
    f"SELECT page_id, pos, landed_at, {duck.field('PERNR')} AS pern, {duck.field('FIELD1')} AS field1, "
    f"{duck.field('LAST_UPDATE')} AS raw_update, {duck.compact_ts(duck.field('LAST_UPDATE'))} AS last_update FROM (SOURCE)"
)
_STATUS_ROWS = (
    f"SELECT page_id, pos, landed_at, {duck.field('PERNR')} AS pern, {duck.field('FIELD2')} AS field2, "
    f"{duck.field('ESC02')} AS esc02, {duck.compact_ts(duck.field('LAST_UPDATE'))} AS last_update FROM (SOURCE)"
)
_CORE = _CORE_ROWS.replace("SOURCE", duck.feed(CORE))
_STATUS = _STATUS_ROWS.replace("SOURCE", duck.feed(STATUS))

#: LAST_UPDATE of every record that has one, parsed exactly.
COMPACT_TIMES_SQL = f"""
SELECT page_id, pos, raw, parsed, (parsed IS NOT NULL OR raw IS NULL OR raw = '') AS valid FROM (
  SELECT page_id, pos, {duck.field('LAST_UPDATE')} AS raw, {duck.compact_ts(duck.field('LAST_UPDATE'))} AS parsed
  FROM feed_records WHERE len(list_filter(field, lambda f: f.name = 'LAST_UPDATE')) > 0)"""

#: Every core01/stat02 pair of the same PERN.
FEED_PAIRS_SQL = f"""
SELECT c.page_id AS page_id_1, c.pos AS pos_1, s.page_id AS page_id_2, s.pos AS pos_2, c.pern, c.field1, s.field2,
       c.last_update AS last_update_1, s.last_update AS last_update_2
FROM ({_CORE}) c JOIN ({_STATUS}) s ON c.pern = s.pern"""

#: The later update time of each pair.
LATER_UPDATE_SQL = f"""
SELECT page_id_1, pos_1, page_id_2, pos_2, last_update_1, last_update_2,
       CASE WHEN last_update_1 > last_update_2 THEN last_update_1 ELSE last_update_2 END AS later
FROM ({FEED_PAIRS_SQL})"""

#: core01 records whose PERN's latest date agrees with stat02's, once per stat02 record.
AGREEING_LATEST_SQL = f"""
WITH c AS (SELECT *, max(last_update) OVER (PARTITION BY pern) AS latest_date FROM ({_CORE})),
     s AS (SELECT *, max(last_update) OVER (PARTITION BY pern) AS latest_date FROM ({_STATUS}))
SELECT c.page_id, c.pos, c.pern, c.field1, c.last_update, c.latest_date
FROM c JOIN s ON c.pern = s.pern AND c.latest_date = s.latest_date"""


def _last_per_pern(rows: str) -> str:
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pern ORDER BY landed_at DESC, page_id DESC, pos DESC) "
        f"AS rn FROM ({rows}) WHERE pern IS NOT NULL) WHERE rn = 1"
    )


#: people after upserting core01's last record per PERN.
UPSERTED_PEOPLE_SQL = f"""
WITH l AS ({_last_per_pern(_CORE)})
SELECT coalesce(p.pern, l.pern) AS pern, CASE WHEN l.pern IS NOT NULL THEN l.field1 ELSE p.field1 END AS field1,
       p.field2, CASE WHEN l.pern IS NOT NULL THEN l.last_update ELSE p.last_update END AS last_update
FROM people p FULL JOIN l ON p.pern = l.pern"""

_GATED_CORE = _CORE_ROWS.replace("SOURCE", duck.feed(CORE, "gated_pages"))
_GATED_STATUS = _STATUS_ROWS.replace("SOURCE", duck.feed(STATUS, "gated_pages"))

#: people after integrating the two feeds.
INTEGRATED_PEOPLE_SQL = f"""
WITH {duck.GATED_PAGES},
c AS ({_last_per_pern(f"SELECT * FROM ({_GATED_CORE}) WHERE last_update >= TIMESTAMP '2024-05-01 00:00:00'")}),
s AS ({_last_per_pern(f"SELECT * FROM ({_GATED_STATUS}) WHERE esc02 = 'S'")}),
j AS (SELECT c.pern, c.field1, s.field2,
             CASE WHEN c.last_update > s.last_update THEN c.last_update ELSE s.last_update END AS last_update
      FROM c JOIN s ON c.pern = s.pern)
SELECT coalesce(p.pern, j.pern) AS pern,
       CASE WHEN j.pern IS NOT NULL THEN j.field1 ELSE p.field1 END AS field1,
       CASE WHEN j.pern IS NOT NULL THEN j.field2 ELSE p.field2 END AS field2,
       CASE WHEN j.pern IS NOT NULL THEN j.last_update ELSE p.last_update END AS last_update
FROM people p FULL JOIN j ON p.pern = j.pern"""

#: core01 records changed since the first cutoff.
CHANGED_CORE_RECORDS_SQL = (
    f"SELECT page_id, pos, pern, field1, last_update FROM ({_CORE}) "
    f"WHERE last_update >= TIMESTAMP '2024-05-01 00:00:00'"
)

#: core01 records with their quarantine reason.
QUARANTINE_REASONS_SQL = f"""
SELECT page_id, pos, pern, raw_update,
       CASE WHEN pern IS NULL OR pern = '' THEN 'missing key'
            WHEN raw_update IS NOT NULL AND last_update IS NULL THEN 'bad update time' END AS reason
FROM ({_CORE})"""

#: Every field of every record split into its arms.
FIELD_VALUES_SQL = """
SELECT page_id, pos, CAST(idx AS INTEGER) AS idx, f.name AS name,
       CASE WHEN f.value IS NOT NULL THEN 'string' WHEN f.number IS NOT NULL THEN 'integer' ELSE 'null' END AS kind,
       f.value AS string_arm, f.number AS integer_arm, coalesce(f.value, CAST(f.number AS VARCHAR)) AS text
FROM (SELECT page_id, pos, unnest(range(0, len(field))) AS idx, unnest(field) AS f FROM feed_records)"""


# --- feed quality reports ------------------------------------------------------------------------


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page numbers each run announced but never landed: (batch_id, appid, pagenumber).

    Runs whose total does not parse cannot say what is missing and give no rows.
    """
    pages, recs = _pages(spark, tables_dir), _records(spark, tables_dir)
    return records.missing_page_numbers(pages, records.run_summary(pages, recs))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and field name: records carrying it, repeats, and how its values arrived.

    ``records`` counts records with the name at least once, ``repeated`` the
    records holding it more than once, ``strings``/``integers``/``valueless``
    the arms of the last copy (the one that counts). Each record's distinct
    names and their copies are found inside the record with array functions,
    so the only shuffle is the small partial aggregation per (feed, name).
    """
    recs = records.feed_records(_pages(spark, tables_dir), _records(spark, tables_dir), None, ("appid",))
    names = F.array_distinct(F.transform("field", lambda f: f["name"]))
    per_name = recs.select("appid", "field", F.explode(names).alias("name"))
    copies = F.filter("field", lambda f: f["name"].eqNullSafe(F.col("name")))
    per_name = per_name.select("appid", "name", F.size(copies).alias("copies"), F.element_at(copies, -1).alias("last"))
    return per_name.groupBy("appid", "name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.count_if(F.col("last")["value"].isNotNull()).alias("strings"),
        F.count_if(F.col("last")["value"].isNull() & F.col("last")["number"].isNotNull()).alias("integers"),
        F.count_if(F.col("last")["value"].isNull() & F.col("last")["number"].isNull()).alias("valueless"),
    )


#: Announced page numbers never landed, per run.
MISSING_PAGES_SQL = f"""
WITH {_LATEST_COPIES}
SELECT n.batch_id, n.appid, CAST(g.pagenumber AS INTEGER) AS pagenumber
FROM needed n, LATERAL (SELECT unnest(range(1, n.pages_needed + 1)) AS pagenumber) g
WHERE n.pages_needed IS NOT NULL AND NOT n.pages_complete
  AND NOT EXISTS (SELECT 1 FROM numbered p WHERE p.batch_id = n.batch_id AND p.pn = g.pagenumber)"""

#: Field presence and value arms per feed.
FIELD_PROFILE_SQL = """
WITH f AS (
  SELECT p.appid, r.page_id, r.pos, unnest(range(0, len(r.field))) AS idx, unnest(r.field) AS e
  FROM feed_records r JOIN feed_pages p ON p.page_id = r.page_id),
per_record AS (
  SELECT appid, page_id, pos, e.name AS name, count(*) AS copies, arg_max(e, idx) AS last
  FROM f GROUP BY appid, page_id, pos, e.name)
SELECT appid, name, count(*) AS records, count(*) FILTER (WHERE copies > 1) AS repeated,
       count(*) FILTER (WHERE last.value IS NOT NULL) AS strings,
       count(*) FILTER (WHERE last.value IS NULL AND last.number IS NOT NULL) AS integers,
       count(*) FILTER (WHERE last.value IS NULL AND last.number IS NULL) AS valueless
FROM per_record GROUP BY appid, name"""


def integration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an integration run does to the people table, one row per affected person.

    'INSERT' for a joined PERN the people table lacks; 'UPDATE' for a known
    one whose field1, field2 or last_update actually changes (NULL equal to
    NULL), so unconditional overwrites with the same values are not reported.
    ``new_*`` are the values after the run, ``old_*`` before (NULL for inserts).
    The joined rows and people are both one row per PERN, so the join cannot
    fan out.
    """
    people = read_table(spark, tables_dir, "people")
    rows = integration_source(spark, tables_dir)
    cols = ["field1", "field2", "last_update"]
    new = rows.select("pern", *[F.col(c).alias("new_" + c) for c in cols])
    old = people.select(F.col("pern").alias("old_pern"), *[F.col(c).alias("old_" + c) for c in cols])
    joined = new.join(old, new["pern"] == old["old_pern"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("new_" + c).eqNullSafe(F.col("old_" + c))
    action = F.when(F.col("old_pern").isNull(), F.lit("INSERT")).when(~same, F.lit("UPDATE"))
    return (
        joined.withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select("action", "pern", *["new_" + c for c in cols], *["old_" + c for c in cols])
    )


#: Persons an integration run inserts or changes.
INTEGRATION_CHANGES_SQL = f"""
WITH {duck.GATED_PAGES},
c AS ({_last_per_pern(f"SELECT * FROM ({_GATED_CORE}) WHERE last_update >= TIMESTAMP '2024-05-01 00:00:00'")}),
s AS ({_last_per_pern(f"SELECT * FROM ({_GATED_STATUS}) WHERE esc02 = 'S'")}),
j AS (SELECT c.pern, c.field1, s.field2,
             CASE WHEN c.last_update > s.last_update THEN c.last_update ELSE s.last_update END AS last_update
      FROM c JOIN s ON c.pern = s.pern)
SELECT CASE WHEN p.pern IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action, j.pern,
       j.field1 AS new_field1, j.field2 AS new_field2, j.last_update AS new_last_update,
       p.field1 AS old_field1, p.field2 AS old_field2, p.last_update AS old_last_update
FROM j LEFT JOIN people p ON p.pern = j.pern
WHERE p.pern IS NULL OR j.field1 IS DISTINCT FROM p.field1 OR j.field2 IS DISTINCT FROM p.field2
   OR j.last_update IS DISTINCT FROM p.last_update"""
