"""License notices in texts: exact phrases, and notices with typing errors.

A notice within k edits of its wording keeps at least one of k + 1 pieces of it unchanged. Those pieces
are searched exactly; only the places they point at are checked with bounded-error matching, which also
tells where the notice stands and how many edits it has. Texts are compared as lower-case words with one
space between them, so line breaks, punctuation and letter case don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that are also found with edits: one for each twelve characters.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "this program is free software you can redistribute it": "gpl",
    "apache license": "apache",
    "licensed under the apache license version 2 0": "apache",
    "creative commons attribution": "cc-by",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
}
EDITS_PER_CHAR = 1 / 12

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


@dataclass(frozen=True)
class Notice:
    """One wording with its allowed edits, its exact pieces and their offsets."""

    wording: str
    label: str
    edits: int
    pieces: list[tuple[bytes, int]] = field(hash=False)
    pattern: regex.Pattern = field(hash=False)

    @classmethod
    def of(cls, wording: str, label: str) -> Notice:
        edits = int(len(wording) * EDITS_PER_CHAR)
        cuts = [len(wording) * i // (edits + 1) for i in range(edits + 2)]
        pieces = [(wording[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(rf"(?b)(?<!\S)(?:{regex.escape(wording, literal_spaces=True)}){{e<={edits}}}(?!\S)")
        return cls(wording, label, edits, pieces, pattern)


@lru_cache(maxsize=1)
def notices() -> list[Notice]:
    return [Notice.of(*x) for x in NOTICES.items()]


@lru_cache(maxsize=50_000)
def verified(notice: Notice, window: bytes) -> tuple[tuple[int, int, int], ...]:
    """Start and end (in bytes) and edits of the notice's places in a window."""
    text = window.decode("utf-8", "ignore")
    size = lambda end: len(text[:end].encode())
    return tuple(
        (size(m.start()), size(m.end()), sum(m.fuzzy_counts))
        for m in notice.pattern.finditer(text)
    )


def near_places(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """All places of a notice in spaced words: start, end and edits."""
    spans = []
    reach = 4 * notice.edits  # an edit may put in a character of four bytes
    for piece, offset in notice.pieces:
        at = words.find(piece)
        while at >= 0:
            spans.append((max(0, at - offset - reach), at - offset + len(notice.wording) + reach))
            at = words.find(piece, at + 1)
    places, done = [], -1
    for start, end in sorted(spans):
        # Whole words only, so that a window never begins or ends within one.
        start = words.rfind(b" ", 0, start + 1) + 1
        end = words.find(b" ", end)
        end = len(words) if end < 0 else end
        for a, b, edits in verified(notice, words[start:end]):
            if start + a > done:
                places.append((start + a, start + b, edits))
                done = start + a
    return places


def scan(text: str) -> tuple:
    """Word count, exact phrases and notices of one text; see ``license_notices``."""
    split = text.encode().translate(WORD_BYTES).split(b" ")
    words = [w for w in split if w]
    spaced = b" ".join(words)
    padded = b" " + spaced + b" "
    starts, exact = [], set()
    for phrase, label in PHRASES.items():
        own = f" {phrase} ".encode()
        at, seen, word = padded.find(own), 0, 0
        while at >= 0:
            word += padded.count(b" ", seen, at)
            starts.append(word)
            exact.add(label)
            seen, at = at, padded.find(own, at + 1)
    places = sorted(
        (start, notice.label, end, edits, len(notice.wording))
        for notice in notices()
        for start, end, edits in near_places(spaced, notice)
    )
    found, word, seen = [], 0, 0
    for start, label, end, edits, _ in places:
        word += spaced.count(b" ", seen, start)
        seen = start
        found.append({"label": label, "word": word, "edits": edits, "text": spaced[start:end].decode()})
    score = max([float(bool(exact)), *(1 - edits / size for *_, edits, size in places)])
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        sorted(exact),
        sorted(exact | {x["label"] for x in found}),
        score,
        found,
    )


SCAN_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
        (
            "notices",
            pa.list_(
                pa.struct(
                    [("label", pa.string()), ("word", pa.int64()), ("edits", pa.int32()), ("text", pa.string())]
                )
            ),
        ),
    ]
)


def license_notices(text: Column) -> Column:
    """Struct of what licenses a text names; a null text counts as empty.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number and outermost word positions of the
    exact phrases (null if there are none); ``base_labels``: their labels; ``labels``: these and the
    labels of notices with edits; ``score``: 1 for an exact phrase, else the share of unedited characters
    of the best notice, 0 if there is none; ``notices``: each place with its label, word position, edits
    and wording.
    """

    @F.arrow_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "labels array<string>, score double, "
        "notices array<struct<label: string, word: bigint, edits: int, text: string>>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        names = [f.name for f in SCAN_TYPE]
        return pa.array([dict(zip(names, scan(t.as_py() or ""))) for t in texts], SCAN_TYPE)

    return scanned(text)
