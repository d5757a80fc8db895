"""Quality rules: repetition limits, then divergence from the language's usual text.

A text's character classes and its share of common words are compared with the mean
of its language by Jensen-Shannon distance (0: equal, 1: disjoint). The means are
taken over all documents that pass the repetition limits, for each language value
in the data. The common words of a language without a list here are those found in the
most of its texts. A language written in several scripts has a mean for each, since the
mean of two scripts resembles neither.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.blocks import schema_with, small_tables, with_columns
from recordweave.llm.rolling import mixed

#: Frequent function words by language code. Other languages get theirs from the data.
COMMON_WORDS = {
    "de": "der die das und in zu den von ist mit sich des auf für im dem nicht ein eine als auch es an er sie".split(),
    "en": "the of and to in a is it that for as was with be by on are this from at not have or an he".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par sur au plus pas avec ce il ne".split(),
}
#: Byte classes of the character histogram; any other byte is of one more class.
CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t\n\x0b\x0c\r",
    ".,;:?!'\"()-",
    "#*$%&|<>@^~_=+/\\[]{}`",
)
#: Common words taken from the data for each language without a list.
LIST_SIZE = 24
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words per window when repeats inside a text are looked for.
WINDOW = 8

_CLASS_OF = np.full(256, len(CLASSES))
for _number, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members.encode())] = _number
_FACTORS = mixed(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class TextProfile:
    """Counts and histograms of one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    classes: np.ndarray
    #: Shares of the common words, by language code; "" is for languages without a list.
    common: dict[str, np.ndarray]

    @property
    def base_failed(self) -> bool:
        """Too short, or mostly made of repeated passages."""
        return self.n_words < 20 or 100 * self.n_repeat_words > 30 * self.n_words


#: First words of Unicode character names that belong to one way of writing.
_SAME_SCRIPT = {"HIRAGANA": "CJK", "KATAKANA": "CJK"}


@functools.lru_cache(1 << 16)
def _script_of(code: int) -> str:
    """Script of a letter, by the first word of its Unicode name; "" for any other character."""
    first = unicodedata.name(chr(code), "").partition(" ")[0] if chr(code).isalpha() else ""
    return _SAME_SCRIPT.get(first, first)


def script(text: str) -> str:
    """The script of most letters in a text, such as LATIN; "" without letters."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    low = np.bincount(codes[codes < 128], minlength=128)
    times: dict[str, int] = defaultdict(int, LATIN=int(low[65:91].sum() + low[97:123].sum()))
    for code, count in zip(*map(np.ndarray.tolist, np.unique(codes[codes >= 128], return_counts=True))):
        times[_script_of(code)] += count
    times.pop("", None)
    most = max(times, key=lambda name: (times[name], name))
    return most if times[most] else ""


def profile(text: str, lang: str | None, lists: dict[str, list[str]] = COMMON_WORDS) -> TextProfile:
    """Profile of a text; words are separated by ASCII white space.

    Common words are counted for the text's language, or for all of ``lists`` if it is NULL.
    """
    data = text.encode()
    words = data.split()
    numbers: dict[bytes, int] = {}
    order = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.uint64)
    each = np.bincount(order.astype(np.int64), minlength=len(numbers)) if words else np.zeros(0, np.int64)
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.split(None, 1)] if b"\n" in data else []
    common = {}
    for code in (*lists, "") if lang is None else (_list_name(lang, lists),):
        counts = []
        for word in lists.get(code, ()):
            own = (numbers.get(word.encode()), numbers.get(word.capitalize().encode()))
            counts.append(sum(int(each[i]) for i in {*own} - {None}))
        common[code] = np.array([*counts, len(words) - sum(counts)], float) / max(len(words), 1)
    return TextProfile(
        n_words=len(words),
        word_chars=len(text) - (len(data) - sum(map(len, words))),
        n_symbols=int(found[list(SYMBOLS.encode())].sum()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_repeated(order),
        classes=np.bincount(_CLASS_OF, weights=found, minlength=len(CLASSES) + 1) / max(len(data), 1),
        common=common,
    )


def _repeated(order: np.ndarray) -> int:
    """Words that lie in a window of `WINDOW` words found twice or more."""
    windows = len(order) - WINDOW + 1
    if windows < 2:
        return 0
    spread = mixed(order + np.uint64(1))
    names = mixed(sum(spread[i : i + windows] * _FACTORS[i] for i in range(WINDOW)))
    _, name, times = np.unique(names, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[name] > 1)
    change = np.bincount(starts, minlength=len(order) + 1) - np.bincount(starts + WINDOW, minlength=len(order) + 1)
    return int((np.cumsum(change) > 0).sum())


def js_distance(left: np.ndarray, right: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    middle = (left + right) / 2
    total = 0.0
    for own in (left, right):
        some = own > 0
        total += float((own[some] * np.log2(own[some] / middle[some])).sum()) / 2
    return float(np.sqrt(max(total, 0.0)))


@dataclass(frozen=True)
class Limits:
    """How far a text may be from its language's mean.

    Common words are judged against ``words + noise / sqrt(n_words)``, because short
    texts stray further by chance. Texts under ``min_words`` words are not judged.
    """

    classes: float = 0.33
    words: float = 0.18
    noise: float = 1.3
    min_words: int = 50


def _list_name(lang: str | None, lists: dict[str, list[str]]) -> str:
    return lang if lang in lists else ""


class References:
    """Mean histograms (classes, then common words) by language value and script.

    Made from ``(language, script)`` to the sum of ``(1, classes, common words)`` over
    the texts. A script that holds less than ``MINOR`` of a language's texts is taken for
    mislabelled texts and gets no mean of its own.
    """

    MINOR = 0.05

    def __init__(self, sums: dict[tuple[str | None, str], np.ndarray], lists: dict[str, list[str]]):
        self.lists = lists
        totals: dict[str | None, np.ndarray] = {}
        for (lang, _), found in sums.items():
            totals[lang] = totals.get(lang, 0) + found
        self.own: dict[tuple[str | None, str], np.ndarray] = {}
        self.main: dict[str | None, np.ndarray] = {}
        self.by_script: dict[str, list[tuple[str, np.ndarray]]] = defaultdict(list)
        for (lang, name), found in sorted(sums.items(), key=lambda item: (item[1][0], str(item[0]))):
            mean = found[1:] / found[0]
            self.main[lang] = mean  # the last one is of the script with the most texts
            if name and (lang is None or found[0] >= self.MINOR * totals[lang][0]):
                self.own[lang, name] = mean
                if lang is not None:
                    self.by_script[name].append((_list_name(lang, lists), mean))

    def distances(self, own: TextProfile, lang: str | None, name: str) -> tuple[float, float] | None:
        """Class and word distance of a text from its language, or None without a reference.

        A NULL language takes the nearest language of the same script, or without one
        the mean of the script's other texts of NULL language.
        """
        if lang is None and name in self.by_script:
            return min((_distances(own, *each) for each in self.by_script[name]), key=sum)
        mean = self.own.get((lang, name), self.main.get(lang))
        return None if mean is None else _distances(own, _list_name(lang, self.lists), mean)


def _distances(own: TextProfile, words: str, mean: np.ndarray) -> tuple[float, float]:
    split = len(CLASSES) + 1
    return js_distance(own.classes, mean[:split]), js_distance(own.common[words], mean[split:])


def word_lists(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """`COMMON_WORDS`, and for every other language the words found in the most of its texts.

    A text counts once for each of its words, so that one which repeats itself weighs no
    more than others. Words of a single text are not common. Texts are read only if there
    is a language without a list.
    """
    lang = F.col(lang_col).cast("string")
    others = docs.where(lang.isNotNull() & ~lang.isin(*COMMON_WORDS))
    if others.select(lang_col).isEmpty():
        return COMMON_WORDS
    words = F.array_distinct(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+"))
    texts = others.select(lang.alias("lang"), F.explode(words).alias("word")).where("word != ''")
    counts = texts.groupBy("lang", "word").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[str]] = defaultdict(list)
    for code, word in counts.withColumn("place", place).where(F.col("place") <= LIST_SIZE).select("lang", "word").collect():
        found[code].append(word)
    return COMMON_WORDS | found


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """The references of all language values in ``docs``.

    Taken over every document that passes the repetition limits. One short array for
    each language value and script is collected, however many documents there are.
    """
    lists = word_lists(docs, text_col, lang_col)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str | None, str], np.ndarray] = {}
        for batch in small_tables(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = profile(text or "", lang, lists)
                if not own.base_failed:
                    key = lang, script(text)
                    found = np.concatenate(([1.0], own.classes, own.common[_list_name(lang, lists)]))
                    sums[key] = sums.get(key, 0) + found
        rows = [(*key, bin_, float(value)) for key, found in sums.items() for bin_, value in enumerate(found)]
        kinds = (pa.string(), pa.string(), pa.int32(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], ["lang", "script", "bin", "value"]
        )

    columns = docs.select(F.col(text_col), F.col(lang_col).cast("string"))
    sums = columns.mapInArrow(add_up, "lang string, script string, bin int, value double")
    found: dict[tuple[str | None, str], dict[int, float]] = defaultdict(dict)
    for lang, name, bin_, value in sums.groupBy("lang", "script", "bin").agg(F.sum("value")).collect():
        found[lang, name][bin_] = value
    return References({key: np.array([own[i] for i in range(len(own))]) for key, own in found.items()}, lists)


def with_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """``docs`` with counts of repetition, the distances from the language, and ``kept``.

    A NULL text has no words and fails. A language without documents that pass the
    repetition limits has no reference to judge by. Input columns named like an added column are
    replaced.
    """
    references = language_references(docs, text_col, lang_col)

    def judge(text: str | None, own: TextProfile, lang: str | None) -> tuple[float | None, float | None, bool]:
        if own.base_failed or own.n_words < limits.min_words:
            return None, None, not own.base_failed
        distances = references.distances(own, lang, script(text or ""))
        if distances is None:
            return None, None, True
        classes, common = distances
        allowed = limits.words + limits.noise / own.n_words**0.5
        return classes, common, classes <= limits.classes and common <= allowed

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_tables(batches):
            texts, langs = rows.column(text_col).to_pylist(), rows.column(lang_col).cast(pa.string()).to_pylist()
            found = [profile(text or "", lang, references.lists) for text, lang in zip(texts, langs)]
            verdicts = [judge(*each) for each in zip(texts, found, langs)]
            counts = {name: pa.array([getattr(own, name) for own in found], pa.int64()) for name in COUNTS}
            yield from with_columns(
                rows,
                [],
                **counts,
                base_failed=pa.array([own.base_failed for own in found], pa.bool_()),
                class_distance=pa.array([verdict[0] for verdict in verdicts], pa.float64()),
                word_distance=pa.array([verdict[1] for verdict in verdicts], pa.float64()),
                kept=pa.array([verdict[2] for verdict in verdicts], pa.bool_()),
            ).to_batches()

    added = dict.fromkeys(COUNTS, "bigint") | {"base_failed": "boolean"}
    added |= {"class_distance": "double", "word_distance": "double", "kept": "boolean"}
    return docs.mapInArrow(add, schema_with(docs, [], **added))
