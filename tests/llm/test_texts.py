"""Tokens, shards, packing, licenses, quality and fingerprints on small texts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordweave.llm.fingerprints import likeness, weighted_fingerprints
from recordweave.llm.license_scan import NOTICES, license_notices
from recordweave.llm.packing import pack
from recordweave.llm.quality import COMMON_WORDS, LIST_SIZE, WINDOW, js_distance, with_quality, word_lists
from recordweave.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from recordweave.llm.sentencepiece_codec import with_piece_ids
from recordweave.llm.sharding import shard_of, with_slots
from recordweave.llm.token_counts import with_token_counts
from tests.llm.odd_texts import odd_texts, table

TEXTS = odd_texts(11)


def word_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return [found.ids for found in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_piece_ids_round_trip(spark):
    rows = with_piece_ids(table(spark, TEXTS), tokenizer_path(PIECE_MODEL)).collect()
    original = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert all(row.parity and row.decoded == (row.text or "") for row in rows)
    assert {row.doc_id: row.ids for row in rows} == dict(enumerate(original.encode([t or "" for t in TEXTS])))


def test_token_counts_equal_the_tokenizer(spark):
    rows = with_token_counts(table(spark, TEXTS), tokenizer_path(WORD_TOKENIZER)).collect()
    want = {i: (len((TEXTS[i] or "").encode()), len(ids)) for i, ids in enumerate(word_ids())}
    assert {row.doc_id: (row.n_bytes, row.n_tokens) for row in rows} == want


def test_packing_places_every_id_once(spark):
    docs = table(spark, TEXTS)
    rows = pack(docs, tokenizer_path(WORD_TOKENIZER), window=64, turn=8, windows_per_partition=16).collect()
    ids = defaultdict(dict)
    sequences = defaultdict(list)
    for row in rows:
        ids[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids[row.doc_id][row.start]) == row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length, row.source))
    want = [[*own, 1] for own in word_ids()]
    assert {i: sum((own[start] for start in sorted(own)), []) for i, own in ids.items()} == dict(enumerate(want))
    total = sum(map(len, want))
    full = 0
    for pieces in sequences.values():
        pieces.sort()
        ends = [offset + length for offset, length, _ in pieces]
        assert [offset for offset, _, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 64
        full += ends[-1] == 64
    assert full >= len(sequences) - (-(-total // (64 * 16)))


def test_packing_keeps_the_mixture_in_every_sequence(spark):
    texts = ["word " * 400] * 10
    docs = spark.createDataFrame([(i, t, "big" if i < 7 else "small") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    rows = pack(docs, tokenizer_path(WORD_TOKENIZER), window=200, turn=10, windows_per_partition=10)
    shares = rows.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), F.sum(F.when(F.col("source") == "big", F.col("length"))).alias("big")
    )
    assert all(abs(row.big / row.n - 0.7) < 0.06 for row in shares.where("n = 200").collect())


def test_shards_move_rows_only_into_a_new_shard(spark):
    docs = spark.range(4000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), F.lit(1).alias("slot"))
    eight, nine = dict.fromkeys(range(8), 1.0), dict.fromkeys(range(9), 1.0)
    dealt = docs.withColumn("shard", shard_of("doc_id", eight)).withColumn("grown", shard_of("doc_id", nine))
    rows = with_slots(dealt, "shard", ["doc_id"]).collect()
    assert len(rows) == 4000
    assert all(row.grown in (row.shard, 8) for row in rows)
    for shard in range(8):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    heavy = Counter(row[0] for row in docs.select(shard_of("doc_id", {0: 3.0, 1: 1.0})).where("doc_id is not null").collect())
    assert 2.5 < heavy[0] / heavy[1] < 3.6
    with pytest.raises(ValueError):
        shard_of("doc_id", {})


def test_license_notices_are_found_and_near_misses_are_not(spark):
    prose = "plain words stand here " * 40
    texts = [
        prose + "Released under the MIT License. " + prose,
        "LICENSED under the Apache-License,\nversion 2.0",
        prose + "released under the old city plan, and a license to sing in the park " + prose,
        None,
        "",
        "Licensed under CC BY-NC 4.0.\n" + prose * 300 + "\nReleased under the MIT License",
    ]
    rows = license_notices(table(spark, texts)).collect()
    found = sorted((row.doc_id, row.license, row.first_word, row.containment) for row in rows)
    assert found == [
        (0, "MIT", 160, 1.0), (1, "Apache-2.0", 0, 1.0), (5, "CC-BY-NC-4.0", 0, 1.0), (5, "MIT", 7 + 160 * 300, 1.0),
    ]


def test_license_versions_headers_and_short_notices(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
        "option) any later version."
    )
    mit = "Released under the MIT License. "
    cases = [
        (header.format(2), ["GPL-2.0 (or later)"]),
        (header.format(3), ["GPL-3.0 (or later)"]),
        (header.format(3).replace("General", "Affero General"), ["AGPL-3.0 (or later)"]),
        (header.format(2).replace("General", "Library General"), ["LGPL-2.0 (library or later)"]),
        (header.format("2.1").replace("General", "Lesser General"), ["LGPL-2.1 (or later)"]),
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1", ["MPL-1.1 (terms)"]),
        ("Licensed under CC BY 3.0", ["CC-BY-3.0"]),
        ("Copyright by the town. All rights reserved.", ["All rights reserved"]),
        ("all the rights are reserved", []),
        ("x\n# SPDX-License-Identifier: MIT OR Apache-2.0\ny", ["MIT OR Apache-2.0"]),
        ("(SPDX-License-Identifier: EUPL-1.2).", ["EUPL-1.2"]),
        (mit + mit + "and so on " + mit, ["MIT"] * 3),
        (f"{NOTICES['BSD (grant)']} and a few more words {NOTICES['BSD (grant)']}", ["BSD (grant)"] * 2),
        (NOTICES["BSD-2-Clause"], ["BSD-2-Clause"]),
        (NOTICES["BSD-3-Clause"], ["BSD-3-Clause"]),
        *((NOTICES[f"{name} (text)"], [f"{name} (text)"]) for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-1.1", "MPL-2.0")),
    ]
    found = {i: [] for i in range(len(cases))}
    for row in license_notices(table(spark, [text for text, _ in cases])).orderBy("doc_id", "first_word").collect():
        found[row.doc_id].append(row.license)
    assert found == {i: want for i, (_, want) in enumerate(cases)}


def test_quality_counts_equal_plain_counting(spark):
    texts = [*TEXTS, "a b c d e f g h " * 3 + "x y", "same line\nother\n \n \nsame line\nsame line"]
    for row in with_quality(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1))
        repeated = {i + j for i in range(len(words) - WINDOW + 1) if windows[tuple(words[i : i + WINDOW])] > 1 for j in range(WINDOW)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_rejects_what_diverges_from_the_language(small_tables, spark):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet")).where("lang = 'en'")
    junk = spark.createDataFrame([(-1, "AB$$ CD%% EF## " * 5 + " ".join(f"X{i}$$" for i in range(200)), "en")], "doc_id bigint, text string, lang string")
    judged = with_quality(docs.select("doc_id", "text", "lang").union(junk))
    assert judged.where("doc_id = -1 and not kept").count() == 1
    assert judged.where("kept").count() > 0.75 * docs.count()
    assert js_distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1.0


def test_quality_judges_each_language_and_script_by_itself(spark):
    rng = np.random.default_rng(8)

    def prose(letters: str) -> str:
        """Made-up words of an alphabet."""
        return " ".join("".join(rng.choice([*letters], 6)) for _ in range(80)) + "."

    latin, cyrillic, greek = "abcdefghilmnoprstuvz", "абвгдежзиклмнопрстуя", "αβγδεζηθικλμνοπρστυω"
    alphabets = [("it", latin, 70), ("ru", cyrillic, 20), ("sr", latin, 10), ("sr", cyrillic, 10), (None, latin, 3)]
    alphabets += [(None, cyrillic, 3), (None, greek, 3)]
    rows = [(lang, prose(letters), True) for lang, letters, times in alphabets for _ in range(times)]
    rows += [("it", prose(cyrillic), False), (None, " ".join(f"X{i}$$%%##" for i in range(200)), False)]
    docs = spark.createDataFrame(rows, "lang string, text string, good boolean")
    assert with_quality(docs).where("kept != good").count() == 0


def test_quality_finds_the_common_words_of_other_languages(spark):
    rng = np.random.default_rng(5)
    common = ["ja", "on", "ei", "se", "että", "oli"]  # a made-up language with six function words

    def prose(share: float) -> str:
        words = ["".join(rng.choice([*"aeiklmnostu"], 7)) for _ in range(200)]
        return " ".join(str(rng.choice(common)) if rng.random() < share else word for word in words) + "."

    rows = [("fi", prose(0.5), True) for _ in range(60)] + [("fi", prose(0), False), ("fi", None, False), ("en", "the " * 9, False)]
    docs = spark.createDataFrame(rows, "lang string, text string, good boolean")
    found = word_lists(docs)
    assert set(found["fi"][: len(common)]) == set(common) and len(found["fi"]) <= LIST_SIZE
    assert found | {"fi": None} == COMMON_WORDS | {"fi": None}
    assert with_quality(docs).where("kept != good").count() == 0
    assert word_lists(docs.where("lang = 'en'")) == COMMON_WORDS == word_lists(docs.limit(0))


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    rows, want = [], []
    for i in range(150):
        left = rng.choice(words, 120).tolist()
        right = left[: int(rng.integers(0, 120))] + rng.choice(words, 60).tolist()
        a, b = Counter(left), Counter(right)
        want.append((a & b).total() / (a | b).total())
        rows += [(i, 0, " ".join(left)), (i, 1, "\n" + "  ".join(reversed(right)) + " ")]
    prints = weighted_fingerprints(spark.createDataFrame(rows, "id int, side int, text string"), ["id", "side"])
    pairs = prints.groupBy("id").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    got = {row.id: row.near for row in pairs.select("id", likeness("0", "1").alias("near")).collect()}
    errors = np.array([got[i] - want[i] for i in range(150)])
    assert abs(errors.mean()) < 0.03 and errors.std() < 0.11


def test_equal_texts_have_equal_fingerprints(spark):
    texts = [None, "", " \n", "b a a", "a b a", "a b", "é" * 9000]
    rows = weighted_fingerprints(table(spark, texts), ["doc_id"]).collect()
    prints = {row.doc_id: row.fingerprint for row in rows}
    assert prints[0] == prints[1] == prints[2] != prints[3] == prints[4] != prints[5]
    assert len(prints) == 7
