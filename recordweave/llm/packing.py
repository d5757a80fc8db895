"""Packing of token streams into fixed windows with a controlled source mixture.

Every source is a queue of its documents' tokens. The queues are cut into as many
equal parts as there are partitions, so each partition holds the corpus mixture and
what rounding leaves over is carried to the next. Inside a partition a deficit
round-robin fills the windows: in each turn a queue earns its share of a window, and
serves once it has earned a whole turn; what it could not serve stays its credit in
the next window.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.blocks import small_tables
from recordweave.llm.words import Memo, WordPieces, split_words

#: Id that ends every document.
END = 1
PIECES = (
    "doc_id bigint, source string, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class TokenIds:
    """Token ids of texts, as packed little-endian unsigned integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.pieces = WordPieces(path)
        self.size = tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.of_words = Memo(lambda word: b"".join([self.of_pieces[piece] for piece in self.pieces(word)]))
        self.of_pieces = Memo(lambda piece: self._packed([token.id for token in self.model.tokenize(piece)]), 250_000)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind.itemsize == 2 else 'I'}", *ids)

    def __call__(self, text: str, end: int = END) -> bytes:
        """The text's ids and ``end``; special tokens written in the text are recognised."""
        found, at = [], 0
        for special in self.pieces.special_pattern.finditer(text):
            found += map(self.of_words.__getitem__, split_words(text[at : special.start()]))
            found.append(self._packed([self.pieces.special[special[0]]]))
            at = special.end()
        found += map(self.of_words.__getitem__, split_words(text[at:]))
        return b"".join(found) + self._packed([end])


@functools.cache
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def tokenized(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document's ids, and where they start in its source's part of the partition."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, reached = token_ids(tokenizer), TaskContext.get().partitionId(), {}
        for batch in small_tables(batches):
            sources = [source or "" for source in batch.column(source_col).to_pylist()]
            packed = [ids_of(text or "") for text in batch.column(text_col).to_pylist()]
            counts = [len(ids) // ids_of.kind.itemsize for ids in packed]
            starts = []
            for source, count in zip(sources, counts):
                starts.append(reached.get(source, 0))
                reached[source] = starts[-1] + count
            yield from pa.table(
                [
                    batch.column(id_col).cast(pa.int64()),
                    pa.array(sources, pa.string()),
                    pa.array([part] * len(packed), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(packed, pa.binary()),
                    pa.array([ids_of.kind.itemsize] * len(packed), pa.int32()),
                ],
                ["doc_id", "source", "part", "at", "n", "ids", "id_bytes"],
            ).to_batches()

    columns = docs.select(F.col(id_col), F.col(text_col), F.col(source_col).cast("string").alias(source_col))
    return columns.mapInArrow(
        encode, "doc_id bigint, source string, part int, at bigint, n bigint, ids binary, id_bytes int"
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    window: int = 2048,
    turn: int = 128,
    windows_per_partition: int = 256,
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``window`` tokens.

    Each document is its ids plus `END`. A piece has ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and its ``offset`` there. Every sequence is full but the last one of
    each partition. Each source gets its share of the corpus in every window, to
    within a ``turn`` of tokens. A NULL text is empty; a NULL source counts as
    ''; rows that repeat an id are packed separately.
    """
    rows = tokenized(docs, tokenizer, id_col, text_col, source_col).checkpoint()
    parts = rows.groupBy("source", "part").agg(F.sum("n").alias("n"))
    queue = Window.partitionBy("source")
    queues = parts.select(
        "source",
        "part",
        (F.sum("n").over(queue.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(queue).alias("total"),
    )
    tokens = rows.agg(F.sum("n")).first()[0] or 0
    slices = max(1, -(-tokens // (window * windows_per_partition)))
    placed = rows.join(queues, ["source", "part"]).withColumn("first", F.col("before") + F.col("at"))

    def bound(number: Column) -> Column:
        """Where slice ``number`` of a queue begins: ``number * total / slices``, without overflow."""
        whole, rest = F.expr(f"total div {slices}"), F.expr(f"total % {slices}")
        return number * whole + F.floor(number * rest / slices)

    def slice_of(token: Column) -> Column:
        guess = F.floor((token + 0.5) * slices / F.col("total"))
        return guess + (bound(guess + 1) <= token).cast("bigint") - (bound(guess) > token).cast("bigint")

    number, last = F.col("slice"), F.col("first") + F.col("n")
    cut = (
        placed.withColumn("slice", F.explode(F.sequence(slice_of(F.col("first")), slice_of(last - 1))))
        .withColumn("start", F.greatest(bound(number) - F.col("first"), F.lit(0)))
        .withColumn("length", F.least(bound(number + 1), last) - F.col("first") - F.col("start"))
        .where("length > 0")
    )
    own = F.col("ids").substr(
        (F.col("start") * F.col("id_bytes") + 1).cast("int"), (F.col("length") * F.col("id_bytes")).cast("int")
    )
    queued = cut.select(
        "slice", "doc_id", "source", "first", "start", F.col("n").alias("doc_tokens"), own.alias("ids"), "id_bytes"
    )

    def fill(key: tuple, waiting: pa.Table) -> pa.Table:
        return _filled(waiting, key[0].as_py(), window, turn)

    return queued.groupBy("slice").applyInArrow(fill, PIECES)


def _filled(rows: pa.Table, slice_: int, window: int, turn: int) -> pa.Table:
    """Deficit round-robin over the queues of one partition."""
    rows = rows.sort_by([("source", "ascending"), ("first", "ascending"), ("start", "ascending")])
    kind = f"<u{rows.column('id_bytes')[0].as_py()}"
    ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), kind).astype("<u4")
    sizes = pc.divide(pc.binary_length(rows.column("ids")), rows.column("id_bytes")).to_pylist()
    queues: dict[str, list[int]] = {}
    for row, source in enumerate(rows.column("source").to_pylist()):
        queues.setdefault(source, []).append(row)
    left = {source: sum(sizes[row] for row in own) for source, own in queues.items()}
    total = sum(left.values())
    earned = {source: window * own / total for source, own in left.items()}
    credit = dict.fromkeys(queues, 0.0)
    heads = {source: [0, 0] for source in queues}  # place in the queue, ids of that row already served
    pieces: list[list[int]] = []  # row, first id, number of ids, position in the partition
    filled = 0
    while left:
        for source in list(left):
            credit[source] += earned[source]
            if credit[source] < min(turn, left[source]):
                continue
            serve = min(int(credit[source]), left[source])
            credit[source] -= serve
            left[source] -= serve
            if not left[source]:
                del left[source]
            head = heads[source]
            while serve:
                row = queues[source][head[0]]
                take = min(serve, sizes[row] - head[1], window - filled % window)
                last = pieces[-1] if pieces else None
                if last and filled % window and last[0] == row and last[1] + last[2] == head[1]:
                    last[2] += take
                else:
                    pieces.append([row, head[1], take, filled])
                filled += take
                serve -= take
                head[1] += take
                if head[1] == sizes[row]:
                    head[:] = head[0] + 1, 0
    row, first, count, place = np.array(pieces, np.int64).reshape(-1, 4).T
    taken = rows.take(pa.array(row))
    # the pieces fill the partition from its first place on, so their ids need no copy of their own
    ends = np.append(place, filled)
    served = ids[np.repeat((np.cumsum(sizes) - sizes)[row] + first - place, count) + np.arange(filled)]
    return pa.table(
        {
            "doc_id": taken.column("doc_id"),
            "source": taken.column("source"),
            "start": pa.array(taken.column("start").to_numpy() + first, pa.int64()),
            "length": pa.array(count, pa.int64()),
            "ids": pa.BinaryArray.from_buffers(
                pa.binary(), len(count), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(served)]
            ),
            "doc_tokens": taken.column("doc_tokens"),
            "sequence_id": pa.array((slice_ << 20) + place // window, pa.int64()),
            "offset": pa.array(place % window, pa.int64()),
        }
    )
