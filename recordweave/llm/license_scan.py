"""License notices in texts, found by their word shingles.

Every shingle of a text is looked up among those of all notices, so none is missed.
The shingles found are grouped by where the notice would start, and a group is a match
when it holds enough of the notice and the notice's version number stands at its place.
Notices shorter than a shingle match by their exact words. Where matches overlap, the
one that explains most words counts.
"""

from __future__ import annotations

import functools
import pkgutil
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordweave.llm.blocks import small_tables
from recordweave.llm.rolling import running_sums, slice_hashes

#: Words of a shingle.
SHINGLE = 5

_FREE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "as published by the Free Software Foundation, {1}"
)
_LATER = "either version {0} of the License, or (at your option) any later version"
#: Short name, name and versions; the Lesser license was first called the Library one.
_GNU = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Lesser General Public License", ("2", "2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_CLAUSES = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files"
)


def _usual_notices() -> dict[str, str]:
    notices = {
        "All rights reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "Apache-2.0 (title)": "Apache License 2.0",
        "BSD (grant)": _BSD,
        "BSD-2-Clause": _BSD + _BSD_CLAUSES,
        "BSD-3-Clause": _BSD + _BSD_CLAUSES + _BSD_NAMES,
        "ISC": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        ),
        "ISC (title)": "ISC License",
        "MIT": "Released under the MIT License",
        "MIT (title)": "MIT License",
        "MIT (grant)": _MIT,
        "MIT (text)": _MIT + (
            ' (the "Software"), to deal in the Software without restriction, including without limitation the rights '
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."
        ),
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "MPL-1.1 (terms)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1",
        "Unlicense": "This is free and unencumbered software released into the public domain",
    }
    for family, name, versions in _GNU:
        for version in versions:
            license_ = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            kind = "library " if name.startswith("Library") else ""
            notices[f"{license_} ({kind}notice)" if kind else license_] = (
                f"This work is licensed under the GNU {name}, version {version}"
            )
            notices[f"{license_} ({kind}title)"] = f"GNU {name} version {version}"
            notices[f"{license_} ({kind}or later)"] = _FREE.format(name, _LATER.format(version))
            notices[f"{license_} ({kind}only)"] = _FREE.format(name, f"version {version} of the License")
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            notices[f"CC-{terms}-{version}"] = f"Licensed under CC {terms} {version}"
    for license_ in (
        "Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1",
        "LGPL-3.0", "MPL-1.1", "MPL-2.0",
    ):
        notices[f"{license_} (text)"] = pkgutil.get_data(__package__, f"license_texts/{license_}.txt").decode()
    return notices


#: The usual notices and texts of common licenses.
NOTICES = _usual_notices()
#: A license named by its SPDX identifier, or by an expression of several.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)")
#: Words that a license's version number follows.
_BEFORE_VERSION = {b"version", b"v", b"by", b"sa", b"nc", b"nd"}

_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
MATCHES = "license string, first_word bigint, last_word bigint, containment double, excerpt string"


def _words(text: str) -> list[bytes]:
    """A text's words: ASCII letters in lower case, other ASCII marks dropped."""
    return text.encode().translate(_LETTERS).split()


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - SHINGLE + 1]
    sums = running_sums(np.frombuffer(b" ".join(words) + b" ", np.uint8))
    return slice_hashes(sums, starts, ends[SHINGLE - 1 :])


def _version(words: list[bytes]) -> tuple[int, list[bytes]]:
    """Place and words of the first version number in a notice."""
    for at in range(1, len(words)):
        if words[at].isdigit() and words[at - 1] in _BEFORE_VERSION:
            end = next((i for i in range(at, len(words)) if not words[i].isdigit()), len(words))
            return at, words[at:end]
    return 0, []


class Scanner:
    """Finds the notices ``{license: notice}``."""

    def __init__(self, notices: Mapping[str, str], min_containment: float):
        self.min_containment = min_containment
        self.short: list[tuple[str, bytes, int]] = []
        #: license, number of distinct shingles, number of words, version
        self.long: list[tuple[str, int, int, tuple[int, list[bytes]]]] = []
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        hashes = [np.zeros(0, np.uint64)]
        for license_, notice in notices.items():
            words = _words(notice)
            if not words:
                raise ValueError(f"the notice of {license_} has no words")
            if len(words) < SHINGLE:
                self.short.append((license_, b" " + b" ".join(words) + b" ", len(words)))
                continue
            shingles = [b" ".join(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
            for place, shingle in enumerate(shingles):
                self.places[shingle].append((len(self.long), place))
            self.long.append((license_, len({*shingles}), len(words), _version(words)))
            hashes.append(_shingle_hashes(words))
        self.known = np.unique(np.concatenate(hashes))

    def __call__(self, text: str) -> list[tuple[str, int, int, float, str]]:
        """License, first and last word, containment and words of each notice in a text."""
        words = _words(text)
        found = [*self._long_notices(words), *self._short_notices(words)]
        if "SPDX-License-Identifier:" in text:
            at = first = 0
            for match in _SPDX.finditer(text):
                first += len(_words(text[at : match.start()]))
                at = match.start()
                size = len(_words(match[0]))
                balanced = match[1].count("(") == match[1].count(")")
                found.append((size, 1.0, match[1] if balanced else match[1].strip("()"), first, first + size - 1))
        taken = np.zeros(len(words) if found else 0, bool)
        matches = []
        for _, share, license_, first, last in sorted(found, key=lambda match: (-match[0] * match[1], match[2:])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                excerpt = b" ".join(words[first : last + 1]).decode(errors="replace")
                matches.append((license_, first, last, share, excerpt))
        return sorted(matches, key=lambda match: match[1:3])

    def _short_notices(self, words: list[bytes]) -> Iterator[tuple[int, float, str, int, int]]:
        joined = b" " + b" ".join(words) + b" "
        for license_, notice, size in self.short:
            at = first = 0
            while (place := joined.find(notice, at)) >= 0:
                first += joined.count(b" ", at, place)
                at = place + 1
                yield size, 1.0, license_, first, first + size - 1
                first += 1

    def _long_notices(self, words: list[bytes]) -> Iterator[tuple[int, float, str, int, int]]:
        hashes = _shingle_hashes(words)
        if not len(hashes) or not len(self.known):
            return
        near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at in np.flatnonzero(self.known[near] == hashes).tolist():
            for notice, place in self.places.get(b" ".join(words[at : at + SHINGLE]), ()):
                hits[notice].append((at, place))
        for notice, pairs in hits.items():
            license_, shingles, size, version = self.long[notice]
            if len(pairs) < self.min_containment * shingles:
                continue
            for at, place in _aligned(np.array(pairs), size // 4 + 1):
                count = len({b" ".join(words[i : i + SHINGLE]) for i in at.tolist()})
                if count >= self.min_containment * shingles and _same_version(words, at, place, *version):
                    yield count + SHINGLE - 1, count / shingles, license_, int(at.min()), int(at.max()) + SHINGLE - 1


def _aligned(pairs: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and notice places of shingles that put the notice's start at about the same word."""
    starts = pairs[:, 0] - pairs[:, 1]
    order = np.argsort(starts, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(starts[order]) > slack) + 1):
        while len(group):
            values, times = np.unique(starts[group], return_counts=True)
            near = np.abs(starts[group] - values[times.argmax()]) <= slack
            own = np.sort(group[near])
            yield pairs[own, 0], pairs[own, 1]
            group = group[~near]


def _same_version(words: list[bytes], at: np.ndarray, place: np.ndarray, start: int, version: list[bytes]) -> bool:
    """Whether the version's exact words stand where the shingles before or after them put it."""
    if not version:
        return True
    for side in (place <= start, place > start):
        if side.any():
            nearest = np.flatnonzero(side)[np.abs(place[side] - start).argmin()]
            first = int(at[nearest] - place[nearest]) + start
            if first >= 0 and words[first : first + len(version)] == version:
                return True
    return False


@functools.cache
def _scanner(notices: tuple[tuple[str, str], ...], min_containment: float) -> Scanner:
    return Scanner(dict(notices), min_containment)


def license_notices(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
) -> DataFrame:
    """One row for each license notice in a text, with its place and wording.

    Words are counted from 0, without regard to punctuation. ``notices`` is a short
    list that is sent to every task. SPDX identifiers are found whatever they name.
    A NULL or empty text has no notices.
    """
    listed = tuple(notices.items())
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(listed, min_containment)
        for batch in small_tables(batches):
            found = [scanner(text or "") for text in batch.column(1).to_pylist()]
            rows = [match for matches in found for match in matches]
            owner = np.repeat(np.arange(len(found)), [len(matches) for matches in found])
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string())
            yield from pa.table(
                [batch.column(0).take(pa.array(owner))]
                + [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                [id_col, "license", "first_word", "last_word", "containment", "excerpt"],
            ).to_batches()

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, {MATCHES}")
