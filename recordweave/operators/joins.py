"""Joins between feeds, keyed tables and lookups.

All joins are exact equi-joins: text compares with case and trailing spaces,
and a NULL key never matches. The planner and adaptive execution broadcast a
side only when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.functions._util import named
from recordweave.operators import keyed


def join_feeds(a: DataFrame, b: DataFrame, key: str = "PERN", repeats: bool = True) -> DataFrame:
    """Inner join of two feeds on one key column; repeats give every pairing.

    The key is kept once; other names must differ. '' matches '', NULL
    matches nothing. The pairs of a key with many rows are spread over the tasks;
    ``repeats=False`` saves counting them where each side has a key once.
    """
    if not repeats:
        return a.join(b, key, "inner")
    pairs = keyed.every_pair(a, b.withColumnRenamed(key, "__key_r"), key, "__key_r")
    return pairs.select(named(key), *[named(c) for c in [*a.columns, *b.columns] if c != key])


def outer_merge(
    a: DataFrame,
    b: DataFrame,
    key: str = "EEEIN",
    suffixes: tuple[str, str] = ("_x", "_y"),
    right_rows: int = keyed.PIECE_ROWS,
) -> DataFrame:
    """Full outer join on one key; shared names get suffixes; the key is one column.

    NULL keys never match, so such rows appear alone; repeated keys give every
    pairing. A name that differs only in case from one on the left gets the right
    suffix. The pairs of a key with many rows are spread over the tasks
    (``right_rows``: see ``keyed.full_outer``).
    """
    shared = (set(a.columns) & set(b.columns)) - {key}
    left_names = {c: c + suffixes[0] if c in shared else c for c in a.columns if c != key}
    taken = {c.lower() for c in [*a.columns, *left_names.values()]}
    right_names = {c: c + suffixes[1] if c.lower() in taken else c for c in b.columns if c != key}
    left = a.select(
        *[named(c).alias(name) for c, name in left_names.items()],
        F.col(key).alias("__key_l"),
    )
    right = b.select(
        *[named(c).alias(name) for c, name in right_names.items()],
        F.col(key).alias("__key_r"),
    )
    merged = keyed.full_outer(left, right, "__key_l", "__key_r", right_rows)
    ordered = [named(c) for c in [*left_names.values(), *right_names.values()]]
    return merged.select(F.coalesce("__key_l", "__key_r").alias(key), *ordered)


def new_rows(source: DataFrame, target: DataFrame, keys="ein") -> DataFrame:
    """Source rows whose key occurs nowhere in the target; NULL keys always included."""
    return keyed.anti(source, target.select(*_keys(keys)), _keys(keys))


def existing_rows(source: DataFrame, target: DataFrame, on: tuple[str, str] = ("id", "sn")) -> DataFrame:
    """Source rows whose key is a target key; each source row at most once."""
    src_key, tgt_key = on
    return keyed.semi(source, target.select(tgt_key), src_key, tgt_key)


def side_by_side(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] = ("id", "ein"),
    prefixes: tuple[str, str] = ("table1_", "table2_"),
) -> DataFrame:
    """Left join with prefixed columns: each ``a`` row once per partner, or once alone."""
    left = keyed.prefixed(a, prefixes[0])
    right = keyed.prefixed(b, prefixes[1])
    return keyed.left_outer(
        left, right, [prefixes[0] + k for k in keys], [prefixes[1] + k for k in keys]
    ).select(*left.columns, *right.columns)


def _resolvable(lookup: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Distinct lookup entries with a non-NULL id."""
    return lookup.where(F.col(id_col).isNotNull()).select(text_col, id_col).distinct()


def resolve_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str = "request_status",
    id_col: str = "request_status_id",
) -> DataFrame:
    """Replace the text in ``on`` with its lookup id; rows that do not resolve are dropped.

    Exact text; lookup entries with a NULL id do not resolve. The id takes the
    text column's place.
    """
    resolved = df.join(_resolvable(lookup, on, id_col), on, "inner")
    return resolved.select(*[F.col(id_col) if c == on else F.col(c) for c in df.columns])


def lookup_misses(
    df: DataFrame,
    lookup: DataFrame,
    on: str = "request_status",
    id_col: str = "request_status_id",
) -> DataFrame:
    """Rows with no lookup entry, or only entries whose id is NULL; repeats kept."""
    return keyed.anti(df, _resolvable(lookup, on, id_col), on)


def decode_lookup(
    df: DataFrame,
    lookup: DataFrame,
    id_col: str = "request_status_id",
    text_col: str = "request_status",
) -> DataFrame:
    """Replace an id with its lookup text; NULL and unknown ids are dropped."""
    decoded = df.join(_resolvable(lookup, text_col, id_col), id_col, "inner")
    return decoded.select(*[F.col(text_col) if c == id_col else F.col(c) for c in df.columns])


def latest_date_agreement(
    a: DataFrame,
    b: DataFrame,
    group: str = "pern",
    date_col: str = "last_update",
    out: str = "latest_date",
) -> DataFrame:
    """Rows of ``a`` repeated once per ``b`` row of the same group with the same latest date.

    The latest date is the greatest non-NULL date of the group within its own
    table; NULL groups and NULL latest dates never match. Groups that disagree are
    dropped before the rows are paired. A group with m and n rows gives m x n rows;
    they come from a plain inner join, which adaptive execution splits when a
    group is hot.
    """
    a_latest = a.groupBy(group).agg(F.max(date_col).alias(out))
    b_latest = b.groupBy(group).agg(F.max(date_col).alias(out))
    agreeing = a_latest.join(b_latest, [group, out], "inner")
    return a.join(agreeing, group, "inner").join(b.select(group), group, "inner").select(*a.columns, out)


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
