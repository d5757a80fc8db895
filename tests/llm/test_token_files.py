"""Token ids written to compressed files and read back, whole and in ranges."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from recordweave.llm.grammar import Grammar, compress
from recordweave.llm.queries import WORD_TOKENIZER, tokenizer_path
from recordweave.llm.token_files import read_documents, read_tokens, write_token_files
from tests.llm.odd_texts import odd_texts, table


def test_grammars_give_back_every_sequence_and_document_start():
    rng = np.random.default_rng(5)
    for terminals in (2, 3, 50, 70_000):
        for size in (0, 1, 2, 3, 50, 5000):
            ids = rng.integers(0, terminals, size)
            starts = np.unique(np.append(rng.integers(0, max(size, 1), 5), 0))[: size or None] if size else np.array([], int)
            symbols, places, rules = compress(ids, starts, terminals, least=2, gain=0)
            grammar = Grammar(terminals, rules)
            sizes = grammar.sizes(symbols)
            assert grammar.expand(symbols).tolist() == ids.tolist()
            assert (np.cumsum(sizes) - sizes)[places].tolist() == starts.tolist()


def test_grammars_shorten_repeats():
    symbols, _, rules = compress(np.zeros(1 << 16, int), np.array([0]), 1)
    assert len(symbols) + len(rules) < 40
    phrase = np.random.default_rng(1).integers(0, 1000, 400)
    symbols, _, _ = compress(np.tile(phrase, 50), np.arange(0, 20_000, 400), 1000)
    assert len(symbols) < 50 * 100  # no pair reaches across two documents


def test_token_files_give_back_every_document(spark, work_dir):
    texts = odd_texts(21)
    docs = table(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 5").selectExpr(
        "cast(null as bigint) doc_id", *docs.columns[1:]))
    write_token_files(docs, f"{work_dir}/ids", tokenizer_path(WORD_TOKENIZER), run_tokens=3000, part_bytes=20_000)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    names = [None, *sorted([*range(len(texts)), 3])]
    found = tokenizer.encode_batch([texts[5 if i is None else i] or "" for i in names], add_special_tokens=False)
    want = [(name, [*own.ids, 2]) for name, own in zip(names, found)]
    rows = sorted(read_documents(spark, f"{work_dir}/ids").collect(), key=lambda row: row.start)
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == want
    starts = np.cumsum([0, *(len(ids) for _, ids in want)])
    assert [(row.start, row.n_tokens) for row in rows] == list(zip(starts[:-1], np.diff(starts)))
    everything = sum((ids for _, ids in want), [])
    for start, length in ((0, 1), (17, 5000), (2999, 2), (len(everything) - 3, 10), (0, len(everything))):
        parts = sorted(read_tokens(spark, f"{work_dir}/ids", start, length).collect())
        assert sum((part.ids for part in parts), []) == everything[start : start + length]


def test_token_files_of_an_empty_table(spark, work_dir):
    write_token_files(table(spark, ["one"]).limit(0), f"{work_dir}/none", tokenizer_path(WORD_TOKENIZER))
    assert read_documents(spark, f"{work_dir}/none").collect() == []
