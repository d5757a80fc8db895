"""Equi-joins on exact keys where a NULL key never matches.

Rows whose key has a NULL part can never find a partner, yet a plain hash
join still ships them all to the one partition that NULL hashes to. These
helpers route such rows around the shuffle, so a column that is mostly NULL
does not turn into a single oversized task.

``every_pair`` and ``full_outer`` give every pairing of repeated keys. A key with
m and n rows makes m x n rows out of few input bytes, so adaptive execution,
which goes by bytes, leaves them all to one task. Both therefore cut the rows of
such a key into pieces and pair the pieces in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.functions._util import named


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def any_null(df: DataFrame, keys: Sequence[str]) -> Column:
    """True where some key column is NULL."""
    return reduce(lambda a, b: a | b, [df[k].isNull() for k in keys])


def split_null_keys(df: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """(rows with every key set, rows with a NULL key part)."""
    keys = _as_list(keys)
    nulls = any_null(df, keys)
    return df.where(~nulls), df.where(nulls)


def _condition(left: DataFrame, right: DataFrame, left_keys, right_keys) -> Column:
    pairs = zip(_as_list(left_keys), _as_list(right_keys), strict=True)
    return reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in pairs])


def semi(left: DataFrame, right: DataFrame, left_keys, right_keys=None) -> DataFrame:
    """Left rows with a partner; each left row at most once."""
    right_keys = left_keys if right_keys is None else right_keys
    kept, _ = split_null_keys(left, left_keys)
    return kept.join(right, _condition(kept, right, left_keys, right_keys), "left_semi")


def anti(left: DataFrame, right: DataFrame, left_keys, right_keys=None) -> DataFrame:
    """Left rows without a partner; NULL-key rows always qualify."""
    right_keys = left_keys if right_keys is None else right_keys
    kept, nulls = split_null_keys(left, left_keys)
    joined = kept.join(right, _condition(kept, right, left_keys, right_keys), "left_anti")
    return joined.unionByName(nulls)


def inner(left: DataFrame, right: DataFrame, left_keys, right_keys=None) -> DataFrame:
    """Inner join; both sides keep all their columns (names must not clash)."""
    right_keys = left_keys if right_keys is None else right_keys
    return left.join(right, _condition(left, right, left_keys, right_keys), "inner")


def left_outer(left: DataFrame, right: DataFrame, left_keys, right_keys=None) -> DataFrame:
    """Left outer join; NULL-key left rows skip the shuffle and get NULL partners."""
    right_keys = left_keys if right_keys is None else right_keys
    kept, nulls = split_null_keys(left, left_keys)
    joined = kept.join(right, _condition(kept, right, left_keys, right_keys), "left")
    return joined.unionByName(nulls, allowMissingColumns=True)


#: Rows of one key, on one side, that are paired in one piece.
PIECE_ROWS = 2000


def _large_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_rows: int) -> DataFrame:
    """Keys with more than ``PIECE_ROWS`` rows on a side: the pieces of each side, and whether both have rows.

    At most one row for every ``PIECE_ROWS`` rows of input, so it is broadcast.
    """
    rows = {"l": PIECE_ROWS, "r": right_rows}
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = left.select(F.col(left_key).alias("__key"), one.alias("l"), none.alias("r")).unionAll(
        right.select(F.col(right_key).alias("__key"), none.alias("l"), one.alias("r"))
    )
    counts = sides.where(F.col("__key").isNotNull()).groupBy("__key").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    return counts.where(F.greatest("l", "r") > PIECE_ROWS).select(
        "__key",
        *[F.greatest(F.lit(1), F.ceil(F.col(c) / n)).cast("bigint").alias(f"__pieces_{c}") for c, n in rows.items()],
        (F.least("l", "r") > 0).alias("__both"),
    )


def _cut(df: DataFrame, key: str, large: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one piece of its own side, once for every piece of the other side.

    The piece comes from the row's values, so a repeated task deals alike. Rows with a
    NULL key are dealt over all tasks.
    """
    place = F.xxhash64(*map(named, df.columns))
    known = df.join(F.broadcast(large), F.col(key) == F.col("__key"), "left")
    piece = F.when(F.col(key).isNull(), place).otherwise(
        F.coalesce(F.pmod(place, F.col(f"__pieces_{own}")), F.lit(0).cast("bigint"))
    )
    others = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col(f"__pieces_{other}"), F.lit(1).cast("bigint")) - 1)
    return known.select(
        *map(named, df.columns),
        piece.alias(f"__{own}_{own}"),
        F.explode(others).alias(f"__{own}_{other}"),
        F.coalesce("__both", F.lit(False)).alias(f"__both_{own}"),
    )


def _paired(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str, right_rows: int) -> DataFrame:
    large = _large_keys(left, right, left_key, right_key, right_rows)
    a, b = _cut(left, left_key, large, "l", "r"), _cut(right, right_key, large, "r", "l")
    same_piece = (F.col("__l_l") == F.col("__r_l")) & (F.col("__l_r") == F.col("__r_r"))
    return a.join(b, (F.col(left_key) == F.col(right_key)) & same_piece, how)


def every_pair(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join on one key that spreads the pairs of a key with many rows over the tasks.

    Column names of the two sides must be disjoint.
    """
    return _paired(left, right, left_key, right_key, "inner", PIECE_ROWS).select(
        *[named(c) for c in [*left.columns, *right.columns]]
    )


def full_outer(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_rows: int = PIECE_ROWS
) -> DataFrame:
    """Full outer join on one key that spreads the pairs of a key with many rows over the tasks.

    Column names of the two sides must be disjoint. Unpartnered rows carry
    NULL in every column of the other side. A row of a cut key may meet an empty
    piece; it has its partners in the others, so it is not an unpartnered row there.

    The pairs of a piece come one left row after the other, so its right rows recur
    every ``right_rows`` rows. Fewer make a file of the result compress better, but
    repeat the left rows more often on their way to the tasks.
    """
    joined = _paired(left, right, left_key, right_key, "full", right_rows)
    empty_piece = (F.col("__both_l") & F.col("__r_l").isNull()) | (F.col("__both_r") & F.col("__l_l").isNull())
    return joined.where(~F.coalesce(empty_piece, F.lit(False))).select(
        *[named(c) for c in [*left.columns, *right.columns]]
    )


def prefixed(df: DataFrame, prefix: str, columns=None) -> DataFrame:
    """Select ``columns`` (default all) renamed with ``prefix``."""
    columns = df.columns if columns is None else columns
    return df.select([F.col(c).alias(prefix + c) for c in columns])
