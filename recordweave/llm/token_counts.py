"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of single symbols. A heap holds the adjacent pairs
that the vocabulary can merge; the pair of lowest rank is merged until none is left.
The count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recordweave.llm.blocks import schema_with, small_tables, with_columns
from recordweave.llm.words import Memo, WordPieces, split_words


class PairMerger:
    """Counts the tokens of texts for a byte-level BPE file with word ends."""

    def __init__(self, path: str):
        self.pieces = WordPieces(path)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in self.pieces.model["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.word_end = self.pieces.model["end_of_word_suffix"]
        self.of_words = Memo(lambda word: sum([self.of_pieces[piece] for piece in self.pieces(word)]))
        self.of_pieces = Memo(self._merged)

    def count(self, text: str) -> int:
        """Number of tokens in a text; special tokens written in it count as one each."""
        total, special = 0, self.pieces.special_pattern
        if special.search(text):
            total = len(special.findall(text))
            text = special.sub(" ", text)
        return total + sum(map(self.of_words.__getitem__, split_words(text)))

    def _merged(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self.word_end
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap = []
        for i in range(len(symbols) - 1):
            rank = self.ranks.get((symbols[i], symbols[i + 1]))
            if rank is not None:
                heap.append((rank, i, symbols[i], symbols[i + 1]))
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue  # an earlier merge changed this pair
            merges += 1
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    rank = self.ranks.get((symbols[a], symbols[b]))
                    if rank is not None:
                        heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
        return len(symbols) - merges


@functools.cache
def _merger(path: str) -> PairMerger:
    return PairMerger(path)


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` in place of the text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    A NULL or empty text has no bytes and no tokens.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _merger(tokenizer).count
        for rows in small_tables(batches):
            texts = [text or "" for text in rows.column(text_col).to_pylist()]
            yield from with_columns(
                rows,
                [text_col],
                n_bytes=pa.array([len(text.encode()) for text in texts], pa.int64()),
                n_tokens=pa.array([count(text) for text in texts], pa.int64()),
            ).to_batches()

    return docs.mapInArrow(add, schema_with(docs, [text_col], n_bytes="bigint", n_tokens="bigint"))
