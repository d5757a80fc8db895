"""Re-Pair grammars: frequent pairs of neighbouring ids become ids of their own.

A pair that occurs often is given a new symbol, and the shorter sequence is searched
again. The grammar is the list of those pairs; with the length of each expansion, any
place of the original sequence is found without decoding what stands before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Bins in which pairs are counted, as a power of two.
_BINS = 18
#: One pass replaces pairs down to this fraction of the most frequent one's count.
_SPAN = 64
#: Multiplies a pair into its bin, by the pair's bytes: the golden ratio's fraction.
_SPREAD = {4: np.uint32(0x9E3779B1), 8: np.uint64(0x9E3779B97F4A7C15)}
_NONE = np.int32(2**31 - 1)


@dataclass
class Grammar:
    """Symbols below ``terminals`` are ids; the others stand for the pairs in ``rules``, in order."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        """Expand all rules: the newest ones first, until only ids are left."""
        symbols = np.arange(self.terminals, self.terminals + len(self.rules), dtype=np.int64)
        owner = np.arange(len(self.rules))
        while (paired := symbols >= self.terminals).any():
            places = np.arange(len(symbols)) + np.cumsum(paired) - paired
            wider = np.empty(len(symbols) + int(paired.sum()), np.int64)
            wider[places[~paired]] = symbols[~paired]
            pairs = self.rules[symbols[paired] - self.terminals]
            wider[places[paired]], wider[places[paired] + 1] = pairs[:, 0], pairs[:, 1]
            owner = np.repeat(owner, 1 + paired)
            symbols = wider
        self._ids = symbols.astype(np.uint32)
        self.lengths = np.bincount(owner, minlength=len(self.rules)).astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        sizes = np.ones(len(symbols), np.int64)
        paired = np.flatnonzero(symbols >= self.terminals)
        sizes[paired] = self.lengths[symbols[paired].astype(np.int64) - self.terminals]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a sequence of symbols stands for, as 32-bit integers."""
        sizes = self.sizes(symbols)
        ends = np.cumsum(sizes)
        # plain ids stand in a table of their own, behind the expanded rules
        paired = symbols >= self.terminals
        table = np.concatenate([self._ids, symbols[~paired].astype(np.uint32)])
        source = np.empty(len(symbols), np.int64)
        source[paired] = self._starts[symbols[paired].astype(np.int64) - self.terminals]
        source[~paired] = len(self._ids) + np.arange(len(symbols) - int(paired.sum()))
        total = int(ends[-1]) if len(ends) else 0
        return table[np.repeat(source - ends + sizes, sizes) + np.arange(total)]


def symbol_kind(terminals: int) -> np.dtype:
    """Two bytes for a symbol where that leaves room for enough pairs, else four."""
    return np.dtype("<u2" if terminals <= 60_000 else "<u4")


def compress(
    ids: np.ndarray, starts: np.ndarray, terminals: int, least: int = 4, gain: float = 0.01
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, starts, rules)`` of a sequence of ids below ``terminals``.

    ``starts`` are the places where a document begins; no pair reaches across one, and
    the result gives their new places. Each pass replaces all pairs of similar
    frequency, the more frequent one where two overlap. Passes end when no pair occurs
    ``least`` times, when a pass shortens the sequence by less than ``gain``, or when the
    symbols are used up.
    """
    kind = symbol_kind(terminals)
    pair_kind = np.dtype(f"<u{2 * kind.itemsize}")
    symbols = ids.astype(kind)
    first = np.zeros(len(ids), bool)
    first[starts] = True
    room = (1 << 8 * kind.itemsize) - terminals
    rules: list[np.ndarray] = []
    known = terminals
    while len(symbols) > 1 and room > 0:
        pairs = symbols[:-1].astype(pair_kind)
        pairs <<= pair_kind.type(8 * kind.itemsize)
        pairs |= symbols[1:]
        bins = ((pairs * _SPREAD[pair_kind.itemsize]) >> pair_kind.type(8 * pair_kind.itemsize - _BINS)).astype(np.int64)
        # a bin counts one of its pairs; the others wait for a later pass
        counted = np.zeros(1 << _BINS, pair_kind)
        counted[bins] = pairs
        usable = (counted[bins] == pairs) & ~first[1:]
        counts = np.bincount(bins[usable], minlength=1 << _BINS)
        if counts.max() < least:
            break
        frequent = np.flatnonzero(counts >= max(least, counts.max() // _SPAN))
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][:room]
        ranks = np.full(1 << _BINS, _NONE, np.int32)
        ranks[frequent] = np.arange(len(frequent))
        at, rank = _chosen(np.where(usable, ranks[bins], _NONE))
        used = np.flatnonzero(np.bincount(rank, minlength=len(frequent)))
        names = np.zeros(len(frequent), kind)
        names[used] = np.arange(known, known + len(used))
        new = counted[frequent[used]]
        rules.append(np.stack([new >> pair_kind.type(8 * kind.itemsize), new & pair_kind.type((1 << 8 * kind.itemsize) - 1)], 1))
        known, room = known + len(used), room - len(used)
        symbols[at] = names[rank]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, first = symbols[stays], first[stays]
        if len(at) < gain * len(symbols):
            break
    found = np.concatenate(rules) if rules else np.zeros((0, 2))
    return symbols, np.flatnonzero(first), found.astype(kind)


def _chosen(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs that no better pair overlaps, and their ranks; of equal neighbours, every second."""
    padded = np.concatenate([[_NONE], ranks, [_NONE]])
    at = np.flatnonzero((ranks < _NONE) & (ranks <= padded[:-2]) & (ranks <= padded[2:]))
    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    run = np.repeat(at[begins], np.diff(np.append(begins, len(at))))
    at = at[(at - run) % 2 == 0]
    return at, ranks[at]
