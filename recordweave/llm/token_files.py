"""Token ids in compressed files that can be read from any place.

The documents are sorted by id over many files. Each file row is one run of documents:
their ids as symbols of a Re-Pair grammar of their own, the grammar, and where each
document begins. `read_documents` gives back every document's ids, and `read_tokens`
the ids of any range of the whole sequence, decoding only the symbols that it touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.llm.blocks import small_tables
from recordweave.llm.grammar import Grammar, compress, symbol_kind
from recordweave.llm.packing import token_ids

#: ``doc_symbols`` and ``doc_tokens`` say where each document begins in the symbols and in the ids.
RUNS = (
    "part int, start bigint, tokens bigint, terminals int, doc_ids array<bigint>, doc_symbols array<int>, "
    "doc_tokens array<int>, rules binary, symbols binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end: int = 2,
    run_tokens: int = 1 << 20,
    part_bytes: int = 32 << 20,
) -> None:
    """Write each document's ids and the id ``end`` below the new folder ``path``, in ascending order of id.

    A run holds whole documents of at least ``run_tokens`` ids, so a longer document has
    one of its own. A NULL text is empty. A NULL id comes first; rows that repeat an id
    stand side by side, each a document of its own. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", "_text", "_row"]  # the last two split rows that repeat an id
    rows = rows.withColumn("_text", F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(int(total // part_bytes) + 1, *order).sortWithinPartitions(*order)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, start = token_ids(tokenizer), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        waiting: list[bytes] = []
        size = 0
        for batch in small_tables(batches):
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                names.append(name)
                waiting.append(ids_of(text or "", end))
                size += len(waiting[-1]) // ids_of.kind.itemsize
                if size >= run_tokens:
                    yield _run(part, start, names, waiting, ids_of.kind, ids_of.size)
                    start, size, names, waiting = start + size, 0, [], []
        if names:
            yield _run(part, start, names, waiting, ids_of.kind, ids_of.size)

    rows.select("doc_id", "text").mapInArrow(encode, RUNS).write.parquet(f"{path}/runs")
    parts = docs.sparkSession.read.parquet(f"{path}/runs").groupBy("part").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts.select("part", before.alias("part_start")).write.parquet(f"{path}/parts")


def _run(
    part: int, start: int, names: list[int | None], documents: list[bytes], kind: np.dtype, terminals: int
) -> pa.RecordBatch:
    """One row of documents, compressed."""
    lengths = np.array([len(ids) // kind.itemsize for ids in documents], np.int64)
    begins = np.cumsum(lengths) - lengths
    symbols, places, rules = compress(np.frombuffer(b"".join(documents), kind), begins, terminals)
    values = [part, start, int(lengths.sum()), terminals, names, places, begins, rules.tobytes(), symbols.tobytes()]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2]
    columns = [pa.array([value], kind) for value, kind in zip(values, [*kinds, pa.binary(), pa.binary()])]
    return pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in RUNS.split(", ")])


def _runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs, each with the number of ids before it in the whole sequence."""
    runs, parts = spark.read.parquet(f"{path}/runs"), spark.read.parquet(f"{path}/parts")
    return runs.join(parts, "part").withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start")


def _opened(row: dict) -> tuple[Grammar, np.ndarray]:
    kind = symbol_kind(row["terminals"])
    rules = np.frombuffer(row["rules"], kind).reshape(-1, 2)
    return Grammar(row["terminals"], rules), np.frombuffer(row["symbols"], kind)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for one in range(batch.num_rows) for row in batch.slice(one, 1).to_pylist()):
            grammar, symbols = _opened(row)
            bounds = np.append(row["doc_tokens"], row["tokens"]).astype(np.int64)
            places = np.append(row["doc_symbols"], len(symbols))
            # some documents at a time, so that a run is never whole in memory as ids
            for at in range(0, len(row["doc_ids"]), 500):
                to = min(at + 500, len(row["doc_ids"]))
                ids = grammar.expand(symbols[places[at] : places[to]])
                offsets = pa.py_buffer(((bounds[at : to + 1] - bounds[at]) * 4).astype(np.int64))
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][at:to], pa.int64()),
                        pa.array(bounds[at:to] + row["start"]),
                        pa.array(np.diff(bounds[at : to + 1])),
                        packed.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return _runs(spark, path).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_tokens(spark: SparkSession, path: str, start: int, length: int) -> DataFrame:
    """The ids at ``start`` to ``start + length`` of the whole sequence, as rows of ``start`` and ``ids``.

    Only runs that hold some of them are read, and only the symbols that cover them decoded.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            grammar, symbols = _opened(row)
            ends = np.cumsum(grammar.sizes(symbols))
            low, high = max(start - row["start"], 0), min(start + length - row["start"], row["tokens"])
            first, last = np.searchsorted(ends, [low, high - 1], "right")
            skipped = low - (int(ends[first - 1]) if first else 0)
            ids = grammar.expand(symbols[first : last + 1])[skipped : skipped + high - low]
            yield pa.RecordBatch.from_pydict({"start": [row["start"] + low], "ids": [ids.tolist()]})

    touched = (F.col("start") < start + length) & (F.col("start") + F.col("tokens") > start)
    return _runs(spark, path).where(touched).mapInArrow(decode, "start bigint, ids array<bigint>")
