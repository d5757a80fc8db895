"""Rounds of questions between blocks of texts and shards of hashes.

Several operators must learn which of a text's pieces also occur in other texts.
Texts are dealt into blocks of a few megabytes. Each block sends every distinct
piece hash once to the shard that owns it, packed into arrays; the shard answers
all blocks. A piece that occurs everywhere therefore costs one array entry per
block, and neither side ever holds more than its own small share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"
SHARD = "_shard"


def in_blocks(docs: DataFrame, text_col: str, spread_by: list[str], block_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a block number, and the number of blocks.

    The number grows with the total text size, so that blocks stay near
    ``block_bytes``. Rows are dealt by a hash of the ``spread_by`` columns.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = int(total // block_bytes) + 1
    dealt = F.pmod(F.xxhash64(*spread_by), F.lit(count)).cast("int")
    return docs.drop(BLOCK).withColumn(BLOCK, dealt), count


def joined_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each text starts (plus the end)."""
    texts = pc.fill_null(column, "").cast(pa.large_binary()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def shard_runs(shards: np.ndarray) -> list[tuple[int, int, int]]:
    """``(shard, start, end)`` of each run in a sorted array of shard numbers."""
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return [(int(shards[a]), int(a), int(b)) for a, b in zip(starts, [*starts[1:], len(shards)])]


def small_tables(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.Table]:
    """The batches in slices, so that only a few texts are unpacked at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield pa.Table.from_batches([batch.slice(at, rows)])


def with_columns(table: pa.Table, drop: list[str], **columns: pa.Array) -> pa.Table:
    """``table`` without ``drop``, and with ``columns`` replaced or added at the end."""
    gone = {name.lower() for name in [*drop, *columns]}
    table = table.select([i for i, name in enumerate(table.column_names) if name.lower() not in gone])
    for name, values in columns.items():
        table = table.append_column(name, values)
    return table


def schema_with(docs: DataFrame, drop: list[str], **columns: str) -> str:
    """The DDL schema that `with_columns` gives for the rows of ``docs``."""
    gone = {name.lower() for name in [*drop, *columns]}
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name.lower() not in gone]
    return ", ".join(kept + [f"`{name}` {kind}" for name, kind in columns.items()])
