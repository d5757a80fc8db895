"""Removal of lines that many documents share.

Each block of documents asks about its distinct line hashes once. The shard that
owns a hash puts all of its hashes into a minimal perfect hash, which indexes
compact arrays of fingerprints, document counts and keepers; the blocks' questions
are answered from these arrays. No line text is shuffled or joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from recordweave.llm.blocks import BLOCK, SHARD, in_blocks, schema_with, shard_runs, with_columns
from recordweave.llm.perfect_hash import PerfectHash

#: ASCII white space, stripped from both ends of a line before comparing.
BLANKS = " \t\n\x0b\x0c\r"
_LOWEST = -(2**63)


def drop_common_lines(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    min_chars: int = 40,
    min_docs: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines compare without outer white space and without regard to ASCII case;
    those shorter than ``min_chars`` characters always stay. The document with the
    greatest id (an integer; NULL is lowest) keeps its copies. Adds ``n_lines``
    (before) and ``n_dropped``. A NULL or empty text is one empty line. Rows that
    repeat an id each count as a document, and each keeps its lines if the id is
    the greatest. Input columns named like an added column are replaced.
    """
    texts, shards = in_blocks(docs, text_col, [id_col, text_col], block_bytes)

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        found: dict[int, list[int]] = {}
        for doc_id, text in zip(rows.column(id_col).to_pylist(), rows.column(text_col).to_pylist()):
            own = _LOWEST if doc_id is None else doc_id
            for name in {_name(line, min_chars) for line in (text or "").split("\n")} - {None}:
                seen = found.setdefault(name, [0, own])
                seen[0] += 1
                seen[1] = max(seen[1], own)
        names = sorted(found, key=lambda name: (name % shards, name))
        owner = np.array([name % shards for name in names], np.int64)
        columns = {
            "places": np.array([name & (2**64 - 1) for name in names], np.uint64),
            "prints": np.array([name >> 96 for name in names], np.uint32),
            "counts": np.array([found[name][0] for name in names], np.int64),
            "keepers": np.array([found[name][1] for name in names], np.int64),
        }
        runs = shard_runs(owner)
        return pa.table(
            {
                SHARD: pa.array([shard for shard, _, _ in runs], pa.int32()),
                BLOCK: pa.array([key[0].as_py()] * len(runs), pa.int32()),
                **{k: pa.array([v[a:b].tobytes() for _, a, b in runs], pa.binary()) for k, v in columns.items()},
            }
        )

    def answer(questions: pa.Table) -> pa.Table:
        places, prints, counts, keepers = (
            np.frombuffer(b"".join(questions.column(name).to_pylist()), kind)
            for name, kind in (("places", np.uint64), ("prints", np.uint32), ("counts", np.int64), ("keepers", np.int64))
        )
        index = PerfectHash(np.unique(places))
        slots = index(places)
        fingerprints = np.zeros(index.size, np.uint32)
        fingerprints[slots] = prints
        known = fingerprints[slots] == prints
        documents = np.bincount(slots[known], weights=counts[known], minlength=index.size)
        greatest = np.full(index.size, _LOWEST, np.int64)
        np.maximum.at(greatest, slots[known], keepers[known])
        common = known & (documents[slots] >= min_docs)
        ends = np.cumsum([len(x) // 8 for x in questions.column("places").to_pylist()])
        chosen = [np.arange(a, b)[common[a:b]] for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table(
            {
                BLOCK: questions.column(BLOCK),
                "places": pa.array([places[own].tobytes() for own in chosen], pa.binary()),
                "keepers": pa.array([greatest[slots[own]].tobytes() for own in chosen], pa.binary()),
            }
        )

    def drop(_key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        places, keepers = (
            np.frombuffer(b"".join(answers.column(name).to_pylist()), kind).tolist()
            for name, kind in (("places", np.uint64), ("keepers", np.int64))
        )
        keeper = dict(zip(places, keepers))
        kept, before, dropped = [], [], []
        for doc_id, text in zip(rows.column(id_col).to_pylist(), rows.column(text_col).to_pylist()):
            own = _LOWEST if doc_id is None else doc_id
            lines = (text or "").split("\n")
            stay = [line for line in lines if keeper.get((_name(line, min_chars) or 0) & (2**64 - 1), own) == own]
            kept.append("\n".join(stay))
            before.append(len(lines))
            dropped.append(len(lines) - len(stay))
        return with_columns(
            rows,
            [BLOCK],
            **{text_col: pa.array(kept, pa.string())},
            n_lines=pa.array(before, pa.int64()),
            n_dropped=pa.array(dropped, pa.int64()),
        )

    grouped = texts.groupBy(BLOCK)
    asked = grouped.applyInArrow(
        ask, f"{SHARD} int, {BLOCK} int, places binary, prints binary, counts binary, keepers binary"
    )
    answers = asked.groupBy(SHARD).applyInArrow(answer, f"{BLOCK} int, places binary, keepers binary")
    result = schema_with(texts, [BLOCK], **{text_col: "string"}, n_lines="bigint", n_dropped="bigint")
    return grouped.cogroup(answers.groupBy(BLOCK)).applyInArrow(drop, result)


def _name(line: str, min_chars: int) -> int | None:
    """128-bit name of a line's key, or None where the line is too short to compare."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_intdigest(key.encode().lower()) if len(key) >= min_chars else None
