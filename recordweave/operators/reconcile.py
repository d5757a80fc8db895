"""Reconciliation of several copies of one identity list, pair by pair.

The copies come as one *tagged* table: a ``copy`` column names the copy each
row belongs to. Comparing every ordered pair of N copies with a join per pair
would shuffle each copy N-1 times. Instead, one aggregation over the match key
records which copies hold that key, as a bit mask, and every pair's missing
rows are read off the mask. The aggregation combines inside partitions before
its shuffle, so a key shared by a third of all rows costs one row per
partition.

A NULL key part never matches: such rows are grouped with their own copy only,
so they show up as missing on the other side of every pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.operators import keyed

#: The four copies of the identity list, in pair order.
IDENTITY_COPIES = ("current1", "current2", "history1", "history2")

MISSING_IN = "Missing in "
MISMATCH = "Mismatch"
EIN_MISMATCH = "EIN Mismatch"
ID_MISMATCH = "ID Mismatch"

OUTPUT_COLUMNS = ("analysis_type", "left_id", "left_ein", "right_id", "right_ein", "error_type")


def union_tagged(frames, tag_col: str = "source", columns: Sequence[str] | None = None) -> DataFrame:
    """Stack frames under a literal tag naming each branch; all rows kept.

    ``frames`` is a mapping or a sequence of ``(tag, DataFrame)``. Columns are
    matched by name, not position.
    """
    items = list(frames.items()) if isinstance(frames, Mapping) else list(frames)
    out = None
    for tag, df in items:
        cols = df.columns if columns is None else list(columns)
        branch = df.select(F.lit(tag).alias(tag_col), *cols)
        out = branch if out is None else out.unionByName(branch)
    return out


def ordered_pairs(copies: Sequence[str]) -> list[tuple[str, str]]:
    """Every pair of copies, the earlier one on the left."""
    return list(combinations(copies, 2))


#: Copies are tracked as bits of as many BIGINT masks as they need.
MASK_BITS = 62


def _bits_of(copy_col: str, copies: Sequence[str]) -> list[Column]:
    """The row's copy as a bit in one of several masks; the others are 0."""
    masks = []
    for at in range(0, len(copies), MASK_BITS):
        bits = {name: 1 << i for i, name in enumerate(copies[at : at + MASK_BITS])}
        known = F.create_map(*[F.lit(part).cast(kind) for item in bits.items() for part, kind in zip(item, ("string", "bigint"))])
        masks.append(F.coalesce(F.try_element_at(known, F.col(copy_col)), F.lit(0)).cast("bigint"))
    return masks


def _pairs_literal(copies: Sequence[str]) -> Column:
    """The pairs as an array of (left name, right name, left place, right place)."""
    names = F.array(*[F.lit(name) for name in copies])

    def place(i: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), i % MASK_BITS)
        return F.struct(F.floor(i / MASK_BITS).cast("int").alias("mask"), bit.alias("bit"))

    def with_later(i: Column) -> Column:
        later = F.slice(F.sequence(F.lit(0), F.lit(len(copies) - 1)), i + 2, F.lit(len(copies)))
        return F.transform(
            later, lambda j: F.struct(names[i].alias("l"), names[j].alias("r"), place(i).alias("lb"), place(j).alias("rb"))
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(copies) - 1)), with_later))


def _has(masks: Column, place: Column) -> Column:
    return masks[place["mask"]].bitwiseAND(place["bit"]) != 0


def _null_tag(keys: Sequence[str], copy_col: str, blank: Column | None = None) -> Column:
    """Rows with a NULL key part are tagged with their copy, so they never meet another copy.

    ``blank`` rows have no key at all. They are the same row in every output, so
    the copies that hold one are put together and each pair reports it once.
    """
    nulls = F.lit(False)
    for k in keys:
        nulls = nulls | F.col(k).isNull()
    own = F.when(nulls, F.col(copy_col))
    return own if blank is None else F.when(blank, F.lit("")).otherwise(own)


def _only_copies(tagged: DataFrame, copy_col: str, copies) -> DataFrame:
    return tagged.where(F.col(copy_col).isin(list(copies)))


def _presence(rows: DataFrame, match: Sequence[str], copy_col: str, copies) -> DataFrame:
    """One row per match key: ``__mask``, the masks of the copies holding it."""
    mask = F.array(*[F.bit_or(bits) for bits in _bits_of(copy_col, copies)]).alias("__mask")
    return rows.groupBy(*match, _null_tag(match, copy_col, _blank(match)).alias("__tag")).agg(mask)


def _blank(keys: Sequence[str]) -> Column:
    return F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull()


def _with_mask(
    rows: DataFrame, match: Mapping[str, Column], copy_col: str, copies, blank: Column | None = None
) -> DataFrame:
    """Each row with ``__own`` (the masks of its copy) and ``__mask`` of the copies holding its match key.

    Used when rows are matched on a derived key but reported with their own
    values: the mask is aggregated per derived key and joined back.
    """
    keyed_rows = rows.select(
        "*",
        *[e.alias("__m_" + k) for k, e in match.items()],
        F.array(*_bits_of(copy_col, copies)).alias("__own"),
    ).withColumn("__tag", _null_tag(["__m_" + k for k in match], copy_col, blank))
    masks = [F.bit_or(F.col("__own")[i]) for i in range(-(-len(copies) // MASK_BITS))]
    mask = keyed_rows.groupBy(*["__m_" + k for k in match], "__tag").agg(F.array(*masks).alias("__mask"))
    on = [keyed_rows["__m_" + k].eqNullSafe(mask["__m_" + k]) for k in match] + [
        keyed_rows["__tag"].eqNullSafe(mask["__tag"])
    ]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    return keyed_rows.join(mask, cond, "inner").select(
        *[keyed_rows[c] for c in rows.columns], keyed_rows["__own"], mask["__mask"]
    )


def _missing(present: DataFrame, copies, id_col: str, ein_col: str) -> DataFrame:
    """Rows of each pair whose key one side holds and the other does not.

    ``present`` carries ``__mask`` and optionally ``__own``, the row's own
    copy's masks when rows are reported one by one.
    """
    mask = F.col("__mask")
    holder = F.col("__own") if "__own" in present.columns else mask
    p = present.withColumn("p", F.explode(_pairs_literal(copies)))
    pair = F.col("p")
    left_only = _has(holder, pair["lb"]) & (~_has(mask, pair["rb"]) | _blank([id_col, ein_col]))
    right_only = _has(holder, pair["rb"]) & ~_has(mask, pair["lb"])
    rows = p.where(left_only | right_only).withColumn("__left", left_only)
    left_id = F.when(F.col("__left"), F.col(id_col))
    out = rows.select(
        F.concat(pair["l"], F.lit(" vs "), pair["r"]).alias("analysis_type"),
        left_id.alias("left_id"),
        F.when(F.col("__left"), F.col(ein_col)).alias("left_ein"),
        F.when(~F.col("__left"), F.col(id_col)).alias("right_id"),
        F.when(~F.col("__left"), F.col(ein_col)).alias("right_ein"),
        F.concat(F.lit(MISSING_IN), F.when(left_id.isNull(), pair["l"]).otherwise(pair["r"])).alias("error_type"),
    )
    return out.select(*OUTPUT_COLUMNS)


def reconcile_all(
    tagged: DataFrame,
    copies: Sequence[str] = IDENTITY_COPIES,
    keys: Sequence[str] = ("id", "ein"),
    copy_col: str = "copy",
) -> DataFrame:
    """Distinct key rows without an exact partner, for every ordered pair of copies.

    Per pair (left, right): a key held by the left copy only gives the left
    keys and NULL right keys, and the reverse. ``error_type`` is 'Missing in
    <left>' when left_id is NULL, else 'Missing in <right>'; ``analysis_type``
    is '<left> vs <right>'. Rows are distinct within a pair; pairs are stacked.
    One aggregation serves all pairs.
    """
    id_col, ein_col = keys
    present = _presence(_only_copies(tagged, copy_col, copies), [id_col, ein_col], copy_col, copies)
    return _missing(present, copies, id_col, ein_col)


def reconcile_pair(
    left: DataFrame,
    right: DataFrame,
    names: tuple[str, str] = ("current1", "current2"),
    keys: Sequence[str] = ("id", "ein"),
) -> DataFrame:
    """``reconcile_all`` for two separate tables."""
    tagged = union_tagged({names[0]: left, names[1]: right}, "copy", list(keys))
    return reconcile_all(tagged, names, keys)


def reconcile_rows(
    tagged: DataFrame,
    copies: Sequence[str] = IDENTITY_COPIES,
    keys: Sequence[str] = ("id", "ein"),
    error_types: Sequence[str] | None = None,
    copy_col: str = "copy",
) -> DataFrame:
    """As ``reconcile_all`` but keeping repeats: a row repeated k times gives k rows.

    Partnered rows give none, however many partners. ``error_types`` keeps
    only the listed labels. The mask is aggregated per key and joined back to
    every row, so the rows of a key that holds a large share of the data are
    spread over many tasks (adaptive execution splits the skewed join) rather
    than repeated inside one.
    """
    id_col, ein_col = keys
    rows = _only_copies(tagged, copy_col, copies).select(copy_col, id_col, ein_col)
    masked = _with_mask(rows, {id_col: F.col(id_col), ein_col: F.col(ein_col)}, copy_col, copies)
    out = _missing(masked, copies, id_col, ein_col)
    if error_types is not None:
        out = out.where(F.col("error_type").isin(list(error_types)))
    return out


def reconcile_collated(
    tagged: DataFrame,
    copies: Sequence[str] = IDENTITY_COPIES,
    keys: Sequence[str] = ("id", "ein"),
    copy_col: str = "copy",
) -> DataFrame:
    """``reconcile_all`` with ein matched regardless of case and trailing spaces.

    Matching uses ``lower(rtrim(ein))`` (leading spaces still count); output
    keys are the rows' own values, distinct per pair.
    """
    id_col, ein_col = keys
    distinct = _only_copies(tagged, copy_col, copies).select(copy_col, id_col, ein_col).distinct()
    match = {id_col: F.col(id_col), ein_col: F.lower(F.rtrim(F.col(ein_col)))}
    return _missing(_with_mask(distinct, match, copy_col, copies, _blank(keys)), copies, id_col, ein_col)


def reconcile_on_id(
    tagged: DataFrame,
    copies: Sequence[str] = IDENTITY_COPIES,
    keys: Sequence[str] = ("id", "ein"),
    copy_col: str = "copy",
    match: str | None = None,
) -> DataFrame:
    """Pairs matched on one key column alone: rows missing on a side, and partners that differ.

    Over distinct (id, ein) per copy. ``match`` names the column partners
    share (default the id, non-NULL); the other key column is compared. A
    row whose match value the other copy lacks gives the usual missing row;
    a partnered pair whose compared values differ (NULL on one side counts as
    different, NULL on both as equal) gives one row with both sides' keys,
    labelled 'EIN Mismatch' when matching on the id and 'ID Mismatch' when
    matching on the ein. The mismatches come from one self-join over all copies.
    """
    id_col, ein_col = keys
    match = match or id_col
    other = ein_col if match == id_col else id_col
    label = EIN_MISMATCH if match == id_col else ID_MISMATCH
    distinct = _only_copies(tagged, copy_col, copies).select(copy_col, id_col, ein_col).distinct()
    masked = _with_mask(distinct, {match: F.col(match)}, copy_col, copies, _blank(keys))
    missing = _missing(masked, copies, id_col, ein_col)
    order = None
    for i, name in enumerate(copies):
        order = (F.when if order is None else order.when)(F.col(copy_col) == name, F.lit(i))
    sides = distinct.where(F.col(match).isNotNull()).withColumn("__i", order)
    a = sides.select(*[F.col(c).alias("a_" + c) for c in sides.columns])
    b = sides.select(*[F.col(c).alias("b_" + c) for c in sides.columns])
    pairs = a.join(b, (a["a_" + match] == b["b_" + match]) & (a["a___i"] < b["b___i"]), "inner")
    mismatched = pairs.where(~F.col("a_" + other).eqNullSafe(F.col("b_" + other))).select(
        F.concat(F.col("a_" + copy_col), F.lit(" vs "), F.col("b_" + copy_col)).alias("analysis_type"),
        F.col("a_" + id_col).alias("left_id"),
        F.col("a_" + ein_col).alias("left_ein"),
        F.col("b_" + id_col).alias("right_id"),
        F.col("b_" + ein_col).alias("right_ein"),
        F.lit(label).alias("error_type"),
    )
    return missing.unionByName(mismatched)


def compare_attributes(
    tagged: DataFrame,
    copies: Sequence[str] = IDENTITY_COPIES,
    keys: Sequence[str] = ("id", "ein"),
    columns: Sequence[str] = ("col1", "col2", "col3", "col4"),
    only_differences: bool = False,
    copy_col: str = "copy",
) -> DataFrame:
    """Every pair of copies joined on exact keys with their attributes, over all rows.

    Matched rows pair up m x n per key and are labelled 'Mismatch' even when
    identical; unpartnered rows are 'Missing in <left>' (left absent or its id
    NULL) or 'Missing in <right>'. ``id`` and ``ein`` come from the left row,
    NULL for right-only rows. With ``only_differences``, matched pairs whose
    attributes are all equal (NULL equal to NULL) are dropped and keys fall
    back to the right side.

    Matched pairs of all copy pairs come from one self-join on the key,
    missing rows from the presence mask, so no full outer join is needed and
    adaptive execution can split a skewed key.
    """
    id_col, ein_col = keys
    rows = _only_copies(tagged, copy_col, copies).select(copy_col, id_col, ein_col, *columns)
    index = {name: i for i, name in enumerate(copies)}
    order = None
    for name, i in index.items():
        order = (F.when if order is None else order.when)(F.col(copy_col) == name, F.lit(i))

    sides = rows.where(F.col(id_col).isNotNull() & F.col(ein_col).isNotNull()).withColumn("__i", order)
    a = sides.select(*[F.col(c).alias("a_" + c) for c in sides.columns])
    b = sides.select(*[F.col(c).alias("b_" + c) for c in sides.columns])
    cond = (a["a_" + id_col] == b["b_" + id_col]) & (a["a_" + ein_col] == b["b_" + ein_col]) & (a["a___i"] < b["b___i"])
    matched = a.join(b, cond, "inner")
    if only_differences:
        same = F.lit(True)
        for c in columns:
            same = same & F.col("a_" + c).eqNullSafe(F.col("b_" + c))
        matched = matched.where(~same)
    matched = matched.select(
        F.concat(F.col("a_" + copy_col), F.lit(" vs "), F.col("b_" + copy_col)).alias("analysis_type"),
        F.col("a_" + id_col).alias("id"),
        F.col("a_" + ein_col).alias("ein"),
        *[x for c in columns for x in (F.col("a_" + c).alias("left_" + c), F.col("b_" + c).alias("right_" + c))],
        F.lit(MISMATCH).alias("error_type"),
    )

    with_mask = _with_mask(rows, {id_col: F.col(id_col), ein_col: F.col(ein_col)}, copy_col, copies)
    p = with_mask.withColumn("p", F.explode(_pairs_literal(copies)))
    pair = F.col("p")
    left_only = _has(F.col("__own"), pair["lb"]) & ~_has(F.col("__mask"), pair["rb"])
    right_only = _has(F.col("__own"), pair["rb"]) & ~_has(F.col("__mask"), pair["lb"])
    p = p.where(left_only | right_only).withColumn("__left", left_only)
    is_left = F.col("__left")
    key_side = is_left if not only_differences else F.lit(True)
    missing = p.select(
        F.concat(pair["l"], F.lit(" vs "), pair["r"]).alias("analysis_type"),
        F.when(key_side, F.col(id_col)).alias("id"),
        F.when(key_side, F.col(ein_col)).alias("ein"),
        *[
            x
            for c in columns
            for x in (F.when(is_left, F.col(c)).alias("left_" + c), F.when(~is_left, F.col(c)).alias("right_" + c))
        ],
        F.concat(
            F.lit(MISSING_IN),
            F.when(~is_left | F.col(id_col).isNull(), pair["l"]).otherwise(pair["r"]),
        ).alias("error_type"),
    )
    return matched.unionByName(missing)


def validate_load(
    source: DataFrame,
    target: DataFrame,
    key: str = "request_id",
    column: str = "request_status",
    shown: Sequence[str] = ("column1", "column2"),
    null_safe: bool = False,
) -> DataFrame:
    """Source rows the target does not reflect: no partner, or a different value.

    Each source row (not deduplicated) pairs with the target row of the same
    key. It is reported without a partner, or when ``column`` differs by plain
    inequality (a NULL source value with a partner is not reported; with
    ``null_safe`` a NULL against a value is a difference). ``shown`` columns
    are carried, never compared. Output: ``src_*`` and ``tgt_*``.
    """
    src = source.select(
        F.col(key).alias("src_" + key), F.col(column).alias("src_" + column), *[F.col(c).alias("src_" + c) for c in shown]
    )
    tgt = target.select(
        F.col(key).alias("tgt_" + key), F.col(column).alias("tgt_" + column), *[F.col(c).alias("tgt_" + c) for c in shown]
    )
    joined = keyed.left_outer(src, tgt, "src_" + key, "tgt_" + key)
    unpartnered = F.col("tgt_" + key).isNull()
    if null_safe:
        differs = ~F.col("src_" + column).eqNullSafe(F.col("tgt_" + column))
    else:
        differs = F.coalesce(F.col("src_" + column) != F.col("tgt_" + column), F.lit(False))
    return joined.where(unpartnered | differs).select(
        "src_" + key, "src_" + column, "tgt_" + key, "tgt_" + column,
        *["src_" + c for c in shown], *["tgt_" + c for c in shown],
    )
