"""Words of a byte-level BPE vocabulary, with their results computed once and reused.

Such tokenizers treat the words of a text independently, and most words of a corpus
are repeats. A worker process therefore keeps the results of the words it has seen.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from string import ascii_lowercase

import regex

#: Control characters that Python counts as white space and Unicode does not.
_ODD_BLANKS = "\x1c\x1d\x1e\x1f"
_BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def split_words(text: str) -> list[str]:
    """The text's words between Unicode white space."""
    if any(blank in text for blank in _ODD_BLANKS):
        return [word for word in _BLANKS.split(text) if word]
    return text.split()


class Memo(dict):
    """Results of ``compute(key)``, kept for at least the last ``limit`` keys looked up.

    Look keys up with ``memo[key]``. When ``limit`` keys are held they become the older
    half, which is dropped at the next turn; keys found there move to the newer half.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.older: dict[str, object] = {}

    def __missing__(self, key: str) -> object:
        result = self.older.get(key)
        if result is None:
            result = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = result
        return result


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {**{byte: chr(byte) for byte in plain}, **{byte: chr(256 + i) for i, byte in enumerate(others)}}


class WordPieces:
    """The normaliser and word pattern of a byte-level BPE file with word ends.

    The file must lower-case texts, drop white space and split words by one pattern;
    `ValueError` otherwise.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not self.model["end_of_word_suffix"]:
            raise ValueError(f"not a lower-casing byte-level BPE file with word ends: {path}")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = {byte: ord(symbol) for byte, symbol in byte_symbols().items()}
        self.letters_stay = self.pattern.findall(ascii_lowercase) == [ascii_lowercase]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def __call__(self, word: str) -> list[str]:
        """The pieces of a word that merge on their own, one character for each UTF-8 byte."""
        if self.letters_stay and word.isascii() and word.isalpha():
            return [word.lower()]
        if word.isascii() and word.isprintable():
            return self.pattern.findall(word.lower())
        word = unicodedata.normalize("NFC", word)
        # a capital sigma is lowered on its own, so that a final one becomes the ordinary one
        word = "σ".join(map(str.lower, word.split("Σ"))) if "Σ" in word else word.lower()
        return [piece.encode().decode("latin-1").translate(self.symbols) for piece in self.pattern.findall(word)]
