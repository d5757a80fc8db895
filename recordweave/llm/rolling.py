"""Hashes of every fixed-width window of a byte string, as NumPy array operations.

A byte string gets one running sum of ``code[byte] * BASE**position`` (modulo
2**64). The hash of any slice is a difference of two running sums, moved back to
position 0 by the inverse power, so equal slices hash alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _codes(which: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(which + 1)).integers(1, 2**64 - 1, 256, np.uint64)


_CODES = (_codes(0), _codes(1))


def _power_tables(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    known = _powers.get(which)
    if known is None or len(known[0]) < size:
        size = 1 << max(16, int(size - 1).bit_length())
        base = _BASES[which]
        tables = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[which] = (tables[0], tables[1])
    return known


def running_sums(data: np.ndarray, which: int = 0) -> np.ndarray:
    """One more value than there are bytes; ``which`` picks one of two independent hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[which][data] * _power_tables(which, len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of each slice ``[start, end)``."""
    return mixed((sums[ends] - sums[starts]) * _power_tables(which, len(sums))[1][starts])


def window_hashes(sums: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Hash of each window of ``width`` bytes, by its start."""
    count = len(sums) - width
    if count <= 0:
        return np.zeros(0, np.uint64)
    return mixed((sums[width:] - sums[:count]) * _power_tables(which, len(sums))[1][:count])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by its start."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
