"""Landed feed pages and their name/value records.

``pages`` holds one row per landed response page (its envelope); ``records``
one row per record inside a page, ``(page_id, pos, field)``. Everything here
is narrow per record, or aggregates the page table, which is several hundred
times smaller than the record table. No operator groups records by feed, so
a feed with most of the data never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.functions._util import named
from recordweave.functions.fields import entry_text, field_text, last_field, value_kind

#: How the typed feeds name the wide feed's wire fields.
WIDE_FEED_COLUMNS = {
    "PERNR": "PERN",
    "ACTON": "Acton",
    "DYFIN": "Dyfin",
    "ESC02": "Esc02",
    "LAST_UPDATE": "LastUpdate",
    "NODES": "Nodes",
    "OCCCL": "Occcl",
    "SBDGT": "Sbdgt",
}


def as_int(col, kind: str = "int") -> Column:
    """Envelope text read as an integer after trimming spaces; NULL if it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast(kind)


def is_bad_status(status="status", good: str = "S") -> Column:
    """A page is bad unless its status is exactly ``good``; NULL is bad."""
    return ~F.col(status).eqNullSafe(F.lit(good))


def gate_pages(pages: DataFrame, on_bad_status: str = "truncate", good: str = "S") -> DataFrame:
    """Per run, the pages before the first page whose status is not ``good``.

    Output: the page rows plus ``pagenumber_int`` and ``cut`` (the smallest
    bad page number of the run, NULL when the run has none). ``"truncate"``
    keeps pages numbered below the cut, all copies of a repeated number
    included; ``"ignore"`` keeps every page; ``"raise"`` fails the job when a
    run has a bad page. The cut is a window over the page table per run: one
    shuffle of the small table and no join back; a run's pages fit one task.
    """
    numbered = pages.withColumn("pagenumber_int", as_int("pagenumber"))
    cut = F.min(F.when(is_bad_status("status", good), F.col("pagenumber_int"))).over(Window.partitionBy("batch_id"))
    gated = numbered.withColumn("cut", cut)
    if on_bad_status == "ignore":
        return gated
    if on_bad_status == "truncate":
        return gated.where(F.col("cut").isNull() | (F.col("pagenumber_int") < F.col("cut")))
    if on_bad_status == "raise":
        return gated.withColumn(
            "cut",
            F.when(
                F.col("cut").isNotNull(),
                F.raise_error(
                    F.concat(F.lit("run "), F.col("batch_id").cast("string"),
                             F.lit(" has a bad page at number "), F.col("cut").cast("string"))
                ).cast("int"),
            ),
        )
    raise ValueError(f"on_bad_status must be 'truncate', 'ignore' or 'raise', not {on_bad_status!r}")


def bad_page_runs(pages: DataFrame, good: str = "S") -> DataFrame:
    """Runs with a bad page: ``(batch_id, appid, cut)``, for reporting."""
    return (
        pages.where(is_bad_status("status", good))
        .groupBy("batch_id", "appid")
        .agg(F.min(as_int("pagenumber")).alias("cut"))
    )


def before_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows that `gate_pages` would keep, given the cuts found so far instead of all pages.

    ``rows`` have their page's ``batch_id`` and ``pagenumber``; ``cuts`` are rows of
    `bad_page_runs`, possibly several per run.
    """
    first = cuts.groupBy(F.col("batch_id").alias("__run")).agg(F.min("cut").alias("__cut"))
    kept = F.col("__cut").isNull() | (as_int("pagenumber") < F.col("__cut"))
    return rows.join(first, F.col("batch_id").eqNullSafe(F.col("__run")), "left").where(kept).select(*rows.columns)


def feed_records(
    pages: DataFrame,
    records: DataFrame,
    appid: str | None = None,
    page_columns: Sequence[str] = ("appid", "batch_id", "landed_at"),
) -> DataFrame:
    """Records joined to their page envelope, optionally for one feed.

    The feed filter runs on the page table first, so the join only carries
    that feed's records. The page table is small next to the records and
    adaptive execution broadcasts it when it measures small enough.
    """
    p = pages if appid is None else pages.where(F.col("appid") == appid)
    cols = ["page_id"] + [c for c in page_columns if c != "page_id"]
    return records.join(p.select(*cols), "page_id", "inner")


def decode_pages(pages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per record with its envelope values and arrival rank in its feed.

    ``arrival`` counts from 1 over the feed, ordered by page landing time, page
    id and place in page. It is a two-level prefix sum over per-page record
    counts: pages are grouped into blocks by the hour they landed, a running
    sum inside each block gives the page's offset in the block, and a running
    sum over the (small) table of block totals gives the block's offset in
    the feed. The record's rank inside its page is added last. No window ever
    holds more than one hour's pages of a feed, or more than one page's records.

    Where a page's positions are 0, 1, 2 and so on without a gap, they already are
    the ranks, and its records are neither shuffled nor sorted for them.
    """
    per_page = records.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("low"), F.max("pos").alias("high"),
        F.bit_xor(F.xxhash64("pos")).alias("seen"),
    )
    gapless = F.aggregate(
        F.sequence(F.lit(0), F.col("high")), F.lit(0).cast("bigint"), lambda seen, pos: seen.bitwiseXOR(F.xxhash64(pos))
    )
    in_order = (F.col("low") == 0) & (F.col("high") + 1 == F.col("n")) & (F.col("seen") == gapless)
    per_page = per_page.select("page_id", "n", F.coalesce(in_order, F.lit(False)).alias("in_order"))
    counted = pages.join(per_page, "page_id", "inner").withColumn(
        "block", F.date_format("landed_at", "yyyyMMddHH")
    )
    before = (Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("appid", "block").orderBy("landed_at", "page_id").rowsBetween(*before)
    counted = counted.withColumn("local_offset", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
    blocks = counted.groupBy("appid", "block").agg(F.sum("n").alias("block_n"))
    block_order = Window.partitionBy("appid").orderBy("block").rowsBetween(*before)
    blocks = blocks.withColumn("block_offset", F.coalesce(F.sum("block_n").over(block_order), F.lit(0)))
    offsets = counted.join(blocks.select("appid", "block", "block_offset"), ["appid", "block"], "inner").select(
        "page_id", "appid", "batch_id",
        as_int("pagenumber").alias("pagenumber"),
        as_int("pagesize").alias("pagesize"),
        "totalrecordcount", "status",
        (F.col("block_offset") + F.col("local_offset")).alias("offset"), "in_order",
    )
    ranked = F.row_number().over(Window.partitionBy("page_id").orderBy("pos"))
    sides = [
        records.join(offsets.where("in_order"), "page_id").withColumn("rank_in_page", F.col("pos") + 1),
        records.join(offsets.where("not in_order"), "page_id").withColumn("rank_in_page", ranked),
    ]
    return sides[0].unionByName(sides[1]).select(
        "page_id", "pos", "appid", "batch_id", "pagenumber", "pagesize",
        "totalrecordcount", "status",
        (F.col("offset") + F.col("rank_in_page")).cast("bigint").alias("arrival"),
        "field",
    )


def fields_to_columns(
    records: DataFrame,
    mapping: Mapping[str, str],
    valueless: str = "null",
    keep: Sequence[str] = ("page_id", "pos"),
    field_col: str = "field",
) -> DataFrame:
    """Pick declared fields and rename them: ``{wire name: column name}``.

    The last field of a name wins; an absent name is NULL; a field without a
    value is NULL, or '' with ``valueless="empty"``. Other names are ignored.
    """
    return records.select(
        *keep,
        *[field_text(field_col, wire, valueless).alias(column) for wire, column in mapping.items()],
    )


def _first_seen(page_id: str = "page_id", pos: str = "pos", idx: str = "idx") -> Column:
    """(page_id, pos, idx) packed into one DECIMAL(38,0) that sorts like the triple.

    Exact for any page id, any INT position and fewer than 100000 fields per
    record. A decimal buffer is updated in place, so ``min`` over it stays a
    hash aggregate, where ``min`` over a struct would sort every field.
    """
    big = "decimal(38,0)"
    return (
        F.col(page_id).cast(big) * F.lit(10**15).cast(big)
        + F.col(pos).cast(big) * F.lit(10**5).cast(big)
        + F.col(idx).cast(big)
    ).cast(big)


def discover_field_names(records: DataFrame, field_col: str = "field") -> list[str]:
    """Distinct field names in the data, in order of first appearance.

    Runs one hash aggregation (partial per partition, so only distinct names
    travel) and brings the names, not the data, to the driver.
    """
    names = (
        records.select("page_id", "pos", F.posexplode(F.transform(field_col, lambda f: f["name"])).alias("idx", "name"))
        .groupBy("name")
        .agg(F.min(_first_seen()).alias("first"))
        .orderBy("first")
        .collect()
    )
    return [r["name"] for r in names if r["name"] is not None]


def discover_names_by_group(
    records: DataFrame,
    group_col: str,
    key_name: str | None = None,
    field_col: str = "field",
) -> dict:
    """For each value of ``group_col``: its field names in first-seen order, and whether it has keyed rows.

    One aggregation job serves every group (for instance every feed at once).
    A group "has keyed rows" when some record carries a value for
    ``key_name`` (always true without a key name). Groups without records
    are absent from the result.
    """
    keyed = F.lit(True) if key_name is None else field_text(field_col, key_name).isNotNull()
    rows = (
        records.select(
            group_col, "page_id", "pos", keyed.alias("__keyed"),
            F.posexplode(F.transform(field_col, lambda f: f["name"])).alias("idx", "name"),
        )
        .groupBy(group_col, "name")
        .agg(F.min(_first_seen()).alias("first"), F.max("__keyed").alias("keyed"))
        .orderBy(group_col, "first")
        .collect()
    )
    out: dict = {}
    for r in rows:
        names, keyed_rows = out.get(r[group_col], ([], False))
        if r["name"] is not None:
            names.append(r["name"])
        out[r[group_col]] = (names, keyed_rows or bool(r["keyed"]))
    return out


def column_names(names: Sequence[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """A column name for each field name, unique even where case does not count.

    Of names that differ only in case, the first in code-point order (capitals come
    first) stays as it is; the others get ``_2``, ``_3`` and so on. So do names that
    equal one in ``taken``. A field without a name becomes ``unnamed``.
    """
    used = {name.lower() for name in taken}
    columns = {}
    for name in sorted(set(names)):
        column, number = name or "unnamed", 1
        while column.lower() in used:
            number += 1
            column = f"{name or 'unnamed'}_{number}"
        used.add(column.lower())
        columns[name] = column
    return {name: columns[name] for name in names}


def pivot_fields(
    records: DataFrame,
    names: Sequence[str] | None = None,
    keep: Sequence[str] = ("page_id", "pos"),
    field_col: str = "field",
) -> DataFrame:
    """One STRING column per field name, holding the text of its last field.

    ``names`` defaults to the names found in the data; they may hold any
    character, and `column_names` tells apart those that differ only in case.
    Absent or valueless fields are NULL. A projection per record: no shuffle.
    """
    if names is None:
        names = discover_field_names(records, field_col)
    return fields_to_columns(records, column_names(names, keep), "null", keep, field_col)


def decode_values(records: DataFrame, field_col: str = "field") -> DataFrame:
    """One row per field: its place, name, both arms, which arm arrived, and its text."""
    return records.select(
        "page_id", "pos", F.posexplode(field_col).alias("idx", "f")
    ).select(
        "page_id",
        "pos",
        "idx",
        F.col("f")["name"].alias("name"),
        value_kind("f").alias("kind"),
        F.col("f")["value"].alias("string_arm"),
        F.col("f")["number"].alias("integer_arm"),
        entry_text("f").alias("text"),
    )


def drop_missing_keys(df: DataFrame, keys) -> DataFrame:
    """Drop rows with a NULL key; '' and padded keys stay."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropna(subset=keys)


def stringify(df: DataFrame, columns: Sequence[str] | None = None, null_as: str | None = None) -> DataFrame:
    """Cast all or the listed columns to text, keeping real NULLs.

    Unknown names are ignored. Times print as 'yyyy-MM-dd HH:mm:ss' with the
    fraction of a second only when it is not zero. ``null_as`` writes a text
    in place of NULL, for consumers that cannot hold NULLs.
    """
    wanted = set(df.columns if columns is None else columns)

    def text(c: str) -> Column:
        t = named(c).cast("string")
        return (t if null_as is None else F.coalesce(t, F.lit(null_as))).alias(c)

    return df.select(*[text(c) if c in wanted else named(c) for c in df.columns])


def has_field(fields, name: str) -> Column:
    """True when the record has at least one field called ``name``."""
    return last_field(fields, name).isNotNull()


# --- run completeness --------------------------------------------------------


def latest_page_copies(pages: DataFrame) -> DataFrame:
    """Per run and page number, the copy landed last (greatest landed_at, then page_id).

    A window over the page table: copies of one page number are few.
    """
    numbered = pages.withColumn("pagenumber_int", as_int("pagenumber"))
    newest_first = Window.partitionBy("batch_id", "pagenumber_int").orderBy(
        F.col("landed_at").desc(), F.col("page_id").desc()
    )
    return numbered.withColumn("__copy", F.row_number().over(newest_first)).where("__copy = 1").drop("__copy")


def _last_parsed(value: Column) -> Column:
    """A value of a run's last page, passing over pages where it does not parse.

    The last page has the greatest number, then landing time, then page id.
    """
    place = F.struct("pagenumber_int", "landed_at", "page_id", value.alias("value"))
    return F.max(F.when(value.isNotNull(), place))["value"]


def run_pages(pages: DataFrame) -> DataFrame:
    """One row per run from the page table alone: total, size, pages needed and landed.

    ``total`` and ``size`` are the last page's envelope text read as integers
    after trimming, since a total may change during a run. ``pages_complete``
    means the distinct page numbers are exactly 1..pages_needed; a total that
    does not parse makes it false.
    """
    numbered = pages.withColumn("pagenumber_int", as_int("pagenumber"))
    per_run = numbered.groupBy("batch_id").agg(
        F.first("appid").alias("appid"),
        _last_parsed(as_int("totalrecordcount", "bigint")).alias("total"),
        _last_parsed(as_int("pagesize")).alias("size"),
        F.count_distinct("pagenumber_int").alias("pages_landed"),
        (F.count(F.lit(1)) - F.count_distinct("pagenumber_int")).alias("pages_repeated"),
        F.min("pagenumber_int").alias("first_page"),
        F.max("pagenumber_int").alias("last_page"),
        F.count_if(F.col("pagenumber_int").isNull()).alias("unnumbered"),
    )
    # a run without a usable page size cannot tell its pages, and counts as incomplete
    needed = F.greatest(F.lit(1), F.ceil(F.try_divide("total", "size"))).cast("bigint")
    numbers_ok = (
        (F.col("unnumbered") == 0)
        & (F.col("first_page") == 1)
        & (F.col("last_page") == F.col("pages_needed"))
        & (F.col("pages_landed") == F.col("pages_needed"))
    )
    return (
        per_run.withColumn("pages_needed", F.when(F.col("total").isNotNull() & (F.col("size") > 0), needed))
        .withColumn("pages_complete", F.coalesce(numbers_ok, F.lit(False)))
        .select("batch_id", "appid", "total", "size", "pages_needed", "pages_landed", "pages_repeated", "pages_complete")
    )


def run_summary(pages: DataFrame, records: DataFrame) -> DataFrame:
    """``run_pages`` plus ``records`` (in the last-landed copy of each page number) and ``complete``.

    ``complete`` also needs the records to add up to the announced total.
    The record side is one count per page.
    """
    per_page = records.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    kept = latest_page_copies(pages).join(per_page, "page_id", "left")
    record_counts = kept.groupBy("batch_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("records"))
    return (
        run_pages(pages)
        .join(record_counts, "batch_id", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
        .withColumn(
            "complete",
            F.coalesce(F.col("pages_complete") & (F.col("records") == F.col("total")), F.lit(False)),
        )
        .select(
            "batch_id", "appid", "total", "size", "pages_needed", "pages_landed",
            "pages_repeated", "records", "complete", "pages_complete",
        )
    )


def missing_page_ranges(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Per incomplete run with a known total, the gaps ``first``..``last`` in its page numbers.

    Gaps are read off the landed page numbers, so a run that announces a huge
    total costs no more than the pages it landed.
    """
    runs = summary.where(F.col("pages_needed").isNotNull() & ~F.col("pages_complete"))
    runs = runs.select("batch_id", "appid", "pages_needed")
    landed = pages.select("batch_id", as_int("pagenumber", "bigint").alias("pagenumber"))
    known = landed.join(runs, "batch_id").where(F.col("pagenumber").between(1, F.col("pages_needed")))
    ends = F.explode(F.array(F.lit(0).cast("bigint"), F.col("pages_needed") + 1))
    marks = known.select("batch_id", "appid", "pagenumber").unionByName(
        runs.select("batch_id", "appid", ends.alias("pagenumber"))
    )
    following = F.lead("pagenumber").over(Window.partitionBy("batch_id", "appid").orderBy("pagenumber"))
    return marks.withColumn("following", following).where("following > pagenumber + 1").select(
        "batch_id", "appid", (F.col("pagenumber") + 1).alias("first"), (F.col("following") - 1).alias("last")
    )


#: Page numbers are listed in blocks of so many.
_LISTED_AT_ONCE = 1_000_000


def missing_page_numbers(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Per incomplete run with a known total, the page numbers 1..pages_needed not landed."""
    step = F.lit(_LISTED_AT_ONCE).cast("bigint")
    blocks = missing_page_ranges(pages, summary).withColumn("block", F.explode(F.sequence("first", "last", step)))
    numbers = F.sequence("block", F.least(F.col("block") + step - 1, F.col("last")))
    return blocks.select("batch_id", F.explode(numbers).alias("pagenumber"), "appid")


def staged_pages(pages: DataFrame) -> DataFrame:
    """Of complete runs, the last-landed copy of each page number.

    A run is complete when its distinct page numbers are exactly
    1..max(1, ceil(total/size)); status is not judged here.
    """
    summary = run_pages(pages).where("pages_complete").select("batch_id")
    latest = latest_page_copies(pages).join(summary, "batch_id", "left_semi")
    return latest.select("page_id", "appid", "batch_id", F.col("pagenumber_int").alias("pagenumber"))


def staged_records(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Records of the pages that ``staged_pages`` keeps."""
    return records_on(staged_pages(pages), records)


def records_on(staged: DataFrame, records: DataFrame) -> DataFrame:
    """The records on the given pages, with feed, run and page number."""
    return records.join(staged, "page_id", "inner").select("appid", "batch_id", "pagenumber", "pos", "field")
