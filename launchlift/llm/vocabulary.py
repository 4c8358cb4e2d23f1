"""Byte-level BPE vocabularies: merge ranks, token bytes and the split into words.

A vocabulary is loaded from a ``tokenizers`` JSON file, once per Python process. Texts are split at
single spaces into chunks that never influence each other, so every chunk is tokenised once and then
looked up. Texts with unusual white space or special tokens take the general path over the split pattern.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex

#: The word split of byte-level BPE: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Entries that a cache holds before it starts afresh, and the longest text that it keeps.
CACHE_ENTRIES = 340_000
CACHE_CHARS = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Irregular(Exception):
    """A chunk that depends on its neighbours."""


class Cache(dict):
    """Results by text. ``make`` computes missing ones; the size stays bounded."""

    def __init__(self, make, entries: int = CACHE_ENTRIES) -> None:
        super().__init__()
        self.make = make
        self.entries = entries

    def __missing__(self, text):
        value = self.make(text)
        if len(text) <= CACHE_CHARS:
            if len(self) >= self.entries:
                self.clear()
            self[text] = value
        return value


class Vocabulary:
    """Merge ranks and token bytes of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.specials}
        #: By merged bytes: the merge's rank and the length of its left part.
        self.merges: dict[bytes, tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges[left + right] = (rank, len(left))
        self.longest = max(map(len, self.ids))
        self.bytes_of = {i: t for t, i in self.ids.items()} | {
            i: t.encode() for t, i in self.specials.items()
        }
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
            if self.specials
            else None
        )

    def segments(self, text: str) -> list[str]:
        """The text cut at special tokens; every second part is one of them."""
        return self.special_split.split(text) if self.special_split else [text]

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.specials)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def regular_chunk(chunk: str) -> str:
    """The chunk with its leading space, if its tokens don't depend on the text around it."""
    if not chunk or chunk[0].isspace() or chunk[-1].isspace():
        raise Irregular
    return " " + chunk
