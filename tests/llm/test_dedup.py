"""The deduplication operators against brute force over small texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from recordweave.llm.common_lines import BLANKS, drop_common_lines
from recordweave.operators.components import smallest_reachable
from recordweave.llm.perfect_hash import PerfectHash
from recordweave.llm.repeats import remove_repeats
from recordweave.llm.simhash import near_duplicate_groups, simhash
from tests.llm.odd_texts import odd_texts, table


def without_repeats(texts: list[bytes], width: int) -> list[tuple[int, int, bytes]]:
    """Removed bytes, removed runs and the rest of each text, by comparing every string."""
    times = Counter(text[i : i + width] for text in texts for i in range(len(text) - width + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if times[text[i : i + width]] > 1:
                gone[i : i + width] = True
        gone = gone[:-1]
        runs = int((gone & ~np.concatenate(([False], gone[:-1]))).sum())
        found.append((int(gone.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return found


def test_repeats_equal_brute_force(spark):
    texts = odd_texts()
    for width, block_bytes in ((400, 20_000), (60, 3_000), (41, 1 << 20)):
        left = remove_repeats(table(spark, texts), width=width, block_bytes=block_bytes)
        assert left.columns == ["doc_id", "lang", "source", "N_Lines", "kept", "n_bytes", "n_removed", "n_spans"]
        got = {row.doc_id: (row.n_removed, row.n_spans, bytes(row.kept)) for row in left.collect()}
        want = without_repeats([(text or "").encode() for text in texts], width)
        assert got == dict(enumerate(want))


def test_regions_do_not_depend_on_the_order_of_rows(monkeypatch):
    import pyarrow as pa

    from recordweave.llm import repeats

    monkeypatch.setattr(repeats, "STRETCH", 257)
    texts = [text or "" for text in odd_texts()]
    tables = [pa.table({"text": own}).sort_by("text") for own in (texts, texts[::-1])]
    first, second = (repeats._Regions(own.column("text"), 50, 5) for own in tables)
    assert (first.cores == second.cores).all() and (first.regions == second.regions).all()


def test_answers_do_not_depend_on_the_order_of_questions():
    import pyarrow as pa

    from recordweave.llm import repeats

    own = [repeats._Regions(pa.chunked_array([odd_texts()[i::3]], pa.string()), 50, 1) for i in range(3)]
    asked = [repeats._questions(i, x.shards, x.cores, x.regions, x.twice) for i, x in enumerate(own)]
    first, second = (repeats._judge_regions(pa.concat_tables(x)).sort_by("_block") for x in (asked, asked[::-1]))
    assert first.equals(second)


def test_repeats_of_texts_longer_than_a_stretch(spark, monkeypatch):
    from recordweave.llm import repeats

    texts = [text for text in odd_texts(3) if text][:40]
    data = [text.encode() for text in texts]
    monkeypatch.setattr(repeats, "STRETCH", 257)
    from pyarrow import chunked_array

    regions = repeats._Regions(chunked_array([texts]), 50, 1)
    spans = sorted(zip(regions.first.tolist(), regions.last.tolist()))
    starts = [start for first, last in spans for start in range(first, last + 1)]
    bounds = np.cumsum([0, *map(len, data)])
    assert starts == [s for a, b in zip(bounds, bounds[1:]) for s in range(a, b - 49)]


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("false")
    assert remove_repeats(empty).count() == 0
    assert drop_common_lines(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0


def test_common_lines_equal_brute_force(spark):
    texts = odd_texts()

    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        for own in {key(line) for line in (text or "").split("\n")}:
            if len(own) >= 40:
                holders.setdefault(own, []).append(i)
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    left = drop_common_lines(table(spark, texts), block_bytes=5_000)
    assert {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in left.collect()} == want
    assert sum(dropped for _, _, dropped in want.values()) >= 6


def test_common_lines_with_null_and_repeated_ids(spark):
    line = "one and the same line in all of these documents"
    rows = [(None, line), (None, line), (3, line), (9, line), (9, line + "\nown"), (9, None)]
    left = drop_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, left.select("doc_id", "text").collect())) == Counter(
        [(None, ""), (None, ""), (3, ""), (9, line), (9, line + "\nown"), (9, "")]
    )


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64))
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash(keys[:0])(keys[:3]).tolist() == [-1, -1, -1]


def slow_simhash(text: str) -> int:
    words = [word for word in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    texts = odd_texts()
    prints = [slow_simhash(text or "") for text in texts]
    assert [simhash(text or "", 3) % 2**64 for text in texts] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, own in enumerate(prints):
            group[i] = min(group[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 2)
    got = {row.doc_id: row.component_id for row in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (200, None), (61, 60)], "a bigint, b bigint")
    roots = {row.node: row.root for row in smallest_reachable(links).collect()}
    assert roots == {i: 0 for i in range(1, 62)} | {i: 100 for i in range(101, 140)}


def test_kept_bytes_hash_in_spark(spark):
    left = remove_repeats(table(spark, ["é" * 300, "é" * 300]), width=400).select(F.sha2("kept", 256).alias("h"))
    assert {row.h for row in left.collect()} == {hashlib.sha256(b"").hexdigest()}
