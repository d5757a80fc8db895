"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``width`` bytes that also starts
elsewhere, in the same text or another. Sorting every suffix of the corpus would
show these strings as neighbours with a long common prefix, but takes many times
the corpus in disk and time. Here only sampled suffixes are compared, and the
result is induced for the positions around them:

1. Every string of ``width`` bytes picks the position of its smallest half-width
   hash. Equal strings pick equal positions, and neighbours mostly share one.
2. A sample's half-width string (its core) is named by a hash, and so is the whole
   region of the strings that picked it. A core that occurs once rules out all of
   them; a region that occurs twice confirms all of them.
3. Only where a core repeats in differing regions, which is at the edges of
   repeated passages, are the strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordweave.llm.blocks import BLOCK, SHARD, in_blocks, joined_bytes, schema_with, shard_runs, with_columns
from recordweave.llm.rolling import running_sums, slice_hashes, sliding_minimum, window_hashes

#: Strings are sampled in stretches of so many bytes, which bounds memory for very long texts.
STRETCH = 1 << 20
#: Bits of a packed hash that hold the position inside a stretch.
_POSITION = np.uint64((1 << 24) - 1)
#: A shard's verdicts on a region: all its strings repeat; compare its strings one by one.
REPEATED, COMPARE = 1, 2


def remove_repeats(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    width: int = 400,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """``docs`` with ``kept`` (binary) in place of the text, and what was removed.

    Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). A NULL
    text counts as empty; texts shorter than ``width`` bytes lose nothing; every
    copy of a repeated text loses all its repeated strings. Ids may be NULL or
    repeated: they only help to spread rows. Input columns named like an added
    column are replaced.
    """
    texts, shards = in_blocks(docs, text_col, [id_col, text_col], block_bytes)
    grouped = texts.groupBy(BLOCK)

    # each round reads a block's rows anew, in any order; sorted by text, they give the same regions

    def ask_regions(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(text_col)
        names = _Regions(rows.column(text_col), width, shards)
        return _questions(key[0].as_py(), names.shards, names.cores, names.regions, names.twice)

    def ask_strings(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by(text_col)
        names = _Regions(rows.column(text_col), width, shards)
        strings = _Strings(names, _verdicts(answers, 1, names.shards))
        return _questions(key[0].as_py(), strings.shards, strings.hashes, None, strings.twice)

    def cut(_key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by(text_col)
        names = _Regions(rows.column(text_col), width, shards)
        verdicts = _verdicts(answers, 1, names.shards)
        strings = _Strings(names, verdicts)
        starts = strings.starts[_verdicts(answers, 2, strings.shards)[strings.name] == REPEATED]
        settled = (verdicts[names.name] & REPEATED) > 0
        return with_columns(
            rows, [text_col, BLOCK], **_removed(names, names.first[settled], names.last[settled], starts, width)
        )

    question = f"{SHARD} int, {BLOCK} int, hashes binary, regions binary, twice binary"
    answer = f"{BLOCK} int, {SHARD} int, step int, verdicts binary"
    regions = grouped.applyInArrow(ask_regions, question).groupBy(SHARD).applyInArrow(_judge_regions, answer)
    strings = grouped.cogroup(regions.groupBy(BLOCK)).applyInArrow(ask_strings, question)
    verdicts = regions.unionByName(strings.groupBy(SHARD).applyInArrow(_judge_strings, answer))
    result = schema_with(
        texts, [text_col, BLOCK], kept="binary", n_bytes="bigint", n_removed="bigint", n_spans="bigint"
    )
    return grouped.cogroup(verdicts.groupBy(BLOCK)).applyInArrow(cut, result)


class _Regions:
    """The sampled regions of a block's texts, and their distinct names in shard order."""

    def __init__(self, column: pa.ChunkedArray, width: int, shards: int):
        self.data, self.bounds = joined_bytes(column)
        self.width = width
        parts = list(self._sampled())
        first, last, cores, regions = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        )
        owner = (cores % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((regions, cores, owner))
        new = (np.diff(cores[order], prepend=np.uint64(0)) != 0) | (np.diff(regions[order], prepend=np.uint64(0)) != 0)
        new[:1] = True
        self.first, self.last = first[order], last[order]
        self.name = np.cumsum(new) - 1
        self.one = np.flatnonzero(new)
        self.cores, self.regions, self.shards = cores[order][new], regions[order][new], owner[order][new]
        self.twice = np.bincount(self.name, minlength=len(self.one)) > 1

    def _sampled(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """First and last string start, core hash and region hash of each sample."""
        width, core = self.width, self.width // 2
        for at in range(0, len(self.data) - width + 1, STRETCH):
            sums = running_sums(self.data[at : at + STRETCH + width - 1])
            hashes = window_hashes(sums, core)
            packed = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
            picked = (sliding_minimum(packed, width - core + 1) & _POSITION).astype(np.int64)
            start = np.arange(len(picked))
            text_end = self.bounds[np.searchsorted(self.bounds, start + at, "right")]
            inside = start + at + width <= text_end
            start, picked = start[inside], picked[inside]
            edge = np.flatnonzero(np.diff(picked, prepend=-1))
            if len(edge):
                first, last = start[edge], start[np.append(edge[1:], len(start)) - 1]
                yield first + at, last + at, hashes[picked[edge]], slice_hashes(sums, first, last + width)


class _Strings:
    """The single strings of the regions that need comparing, and their distinct names."""

    def __init__(self, names: _Regions, verdicts: np.ndarray):
        chosen = np.flatnonzero(verdicts & COMPARE)
        first, last = names.first[names.one[chosen]], names.last[names.one[chosen]]
        count = last - first + 1
        region = np.repeat(np.arange(len(chosen)), count)
        self.starts = np.arange(len(region)) - np.repeat(np.cumsum(count) - count, count) + first[region]
        hashes = np.zeros(len(region), np.uint64)
        place = np.argsort(self.starts, kind="stable")
        for at in range(0, len(names.data) - names.width + 1, STRETCH):
            low, high = np.searchsorted(self.starts[place], (at, at + STRETCH))
            if low < high:
                sums = running_sums(names.data[at : at + STRETCH + names.width - 1])
                own = self.starts[place[low:high]] - at
                hashes[place[low:high]] = slice_hashes(sums, own, own + names.width)
        owner = names.shards[chosen][region]
        order = np.lexsort((hashes, owner))
        self.starts = self.starts[order]
        hashes, owner = hashes[order], owner[order]
        new = (np.diff(hashes, prepend=np.uint64(0)) != 0) | (np.diff(owner, prepend=-1) != 0)
        self.name = np.cumsum(new) - 1
        self.hashes, self.shards = hashes[new], owner[new]
        self.twice = np.bincount(self.name, minlength=len(self.hashes)) > 1


def _questions(block: int, shards: np.ndarray, hashes: np.ndarray, regions: np.ndarray | None, twice: np.ndarray) -> pa.Table:
    """One row per shard with the block's hashes for it."""
    runs = shard_runs(shards)
    return pa.table(
        {
            SHARD: pa.array([shard for shard, _, _ in runs], pa.int32()),
            BLOCK: pa.array([block] * len(runs), pa.int32()),
            "hashes": pa.array([hashes[a:b].tobytes() for _, a, b in runs], pa.binary()),
            "regions": pa.array([regions[a:b].tobytes() if regions is not None else b"" for _, a, b in runs], pa.binary()),
            "twice": pa.array([twice[a:b].tobytes() for _, a, b in runs], pa.binary()),
        }
    )


def _gathered(questions: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(questions.column(column).to_pylist()), kind)


def _answers(questions: pa.Table, step: int, verdicts: np.ndarray) -> pa.Table:
    sizes = [len(x) for x in questions.column("twice").to_pylist()]
    ends = np.cumsum(sizes)
    return pa.table(
        {
            BLOCK: questions.column(BLOCK),
            SHARD: questions.column(SHARD),
            "step": pa.array([step] * len(sizes), pa.int32()),
            "verdicts": pa.array([verdicts[e - n : e].tobytes() for n, e in zip(sizes, ends)], pa.binary()),
        }
    )


def _judge_regions(questions: pa.Table) -> pa.Table:
    """Which regions repeat, and which share their core with a differing region."""
    questions = questions.sort_by(BLOCK)  # so that a repeated round picks the same holders
    cores, regions = _gathered(questions, "hashes", np.uint64), _gathered(questions, "regions", np.uint64)
    order = np.lexsort((regions, cores))
    new_core = np.diff(cores[order], prepend=np.uint64(0)) != 0
    new_core[:1] = True
    new_region = new_core | (np.diff(regions[order], prepend=np.uint64(0)) != 0)
    core, region = np.cumsum(new_core) - 1, np.cumsum(new_region) - 1
    times = np.bincount(region, weights=1 + _gathered(questions, "twice", np.uint8)[order])
    varied = np.bincount(core[new_region]) > 1
    verdicts = np.zeros(len(cores), np.uint8)
    # one holder of each differing region sends its strings, also where the region repeats
    verdicts[order] = (times[region] > 1) * REPEATED + (varied[core] & new_region) * COMPARE
    return _answers(questions, 1, verdicts)


def _judge_strings(questions: pa.Table) -> pa.Table:
    """Which strings occur more than once."""
    _, name = np.unique(_gathered(questions, "hashes", np.uint64), return_inverse=True)
    times = np.bincount(name, weights=1 + _gathered(questions, "twice", np.uint8))
    return _answers(questions, 2, (times[name] > 1).astype(np.uint8))


def _verdicts(answers: pa.Table, step: int, shards: np.ndarray) -> np.ndarray:
    """The answers of one step, in the order of the questions."""
    verdicts = np.zeros(len(shards), np.uint8)
    starts = {shard: (a, b) for shard, a, b in shard_runs(shards)}
    for shard, own_step, own in zip(*(answers.column(c).to_pylist() for c in (SHARD, "step", "verdicts"))):
        if own_step == step:
            a, b = starts[shard]
            verdicts[a:b] = np.frombuffer(own, np.uint8)
    return verdicts


def _removed(names: _Regions, first: np.ndarray, last: np.ndarray, starts: np.ndarray, width: int) -> dict[str, pa.Array]:
    """What is left of each text without the strings that start in ``first..last`` or at ``starts``."""
    size, bounds = len(names.data), names.bounds
    change = np.zeros(size + 1, np.int64)
    for opened, closed in ((first, last + width), (starts, starts + width)):
        change += np.bincount(opened, minlength=size + 1) - np.bincount(closed, minlength=size + 1)
    gone = np.cumsum(change)[:size] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    begins[text_starts] = gone[text_starts]
    removed, spans = (np.concatenate(([0], np.cumsum(x)))[bounds] for x in (gone, begins))
    kept = names.data[~gone].tobytes()
    left = bounds - removed
    return {
        "kept": pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()),
        "n_bytes": pa.array(np.diff(bounds), pa.int64()),
        "n_removed": pa.array(np.diff(removed), pa.int64()),
        "n_spans": pa.array(np.diff(spans), pa.int64()),
    }
