"""Personal data in texts: strict patterns, and a trained tagger for what they miss.

The patterns find e-mail and IP addresses, card numbers and international phone numbers. The tagger reads
every character of every text and adds what is written in other ways, such as phone numbers without a
country code or addresses with "at" and "dot" spelled out. It is trained on sentences made up here, in
which the position of each piece of personal data is known.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlift.llm.span_tagger import Tagger, train

KINDS = ("email", "ip", "card", "phone")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
DIGIT_RUNS = re.compile(r"[0-9]+")

#: Character classes of the tagger: 1 to 26 letters, then digits, these signs, other letters, the rest.
SIGNS = "\n .,:;!?@+-_()[]/%#*'\""
CLASSES = 30 + len(SIGNS)
SENTENCE = 96
#: Characters of texts that are tagged side by side; a longer text is a piece of its own.
PIECE = 470_000


def luhn(digits: str) -> bool:
    """Whether a number ends in its check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Matches of a local part, an at sign and a domain with a dot, from left to right.

    Each at sign is visited once, so long runs of letters cost no more than others.
    """
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the strict patterns find: start, number of the kind, end; sorted."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGITS.search(text):
        found += [
            (m.start(), 1, m.end())
            for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
        ]
        for m in CARD.finditer(text):
            if m.end() - m.start() <= 2 * 19 and 14 <= len(d := "".join(DIGITS.findall(m[0]))) <= 19 and luhn(d):
                found.append((m.start(), 2, m.end()))
        found += [
            (m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.findall(m[0])) <= 15
        ]
    return sorted(found)


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, CLASSES - 1, np.uint8)
    other = [c for c in range(128, 0x3000) if chr(c).isalpha()]
    table[other] = CLASSES - 2
    table[0x3000:0xE000] = CLASSES - 2
    for i in range(26):
        table[[65 + i, 97 + i]] = 1 + i
    table[48:58] = 27
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = 28 + i
    return table


def classes_of(text: str) -> np.ndarray:
    return class_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]


def made_up_sentences(random: np.random.Generator, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sentences of invented words with invented personal data, and numbers that are none; classes and tags."""
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    pick = lambda options: options[random.integers(len(options))]
    letters = pick(("etaoinshrdlcumfpgwybvk", "enisratdhulcgmobwfkz", "eaosrnidlctumpbgvyqhfz", "esaitnrulodcmpévqfbghà"))

    def word(low: int = 1, high: int = 12) -> str:
        return "".join(letters[int(i)] for i in random.integers(0, len(letters), random.integers(low, high)) * random.random())

    def email() -> str:
        at, dot = pick((("@", "."), ("@", "."), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", ".")))
        user = word(3, 10) + pick(("", ".", "_", "-")) + pick(("", number(2), word(3, 8)))
        return user.strip("._-") + at + word(3, 9) + pick(("", number(1))) + dot + pick(("com", "org", "net", "example" + dot + "com", "de", "io"))

    def ip() -> str:
        return pick((".", ".", ".", " . ")).join(str(i) for i in random.integers(1, 256, 4))

    def card() -> str:
        return pick(("", " ", "-")).join(number(4) for _ in range(4))

    def phone() -> str:
        area, first, last = number(3), number(3), number(4)
        return pick(
            (f"+{number(1)} ({area}) {first}-{last}", f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}",
             f"+{number(2)} {area} {first}{last}", f"00{number(2)} {area} {first} {last}")
        )

    def plain_number() -> str:
        return pick(
            (number(random.integers(1, 9)), f"{number(1)}.{number(1)}.{number(1)}", f"{number(2)}.{number(2)}", f"20{number(2)}-{number(2)}-{number(2)}",
             f"{number(2)}:{number(2)}", f"{number(1)},{number(3)}", f"{number(3)}-{number(2)}", number(random.integers(20, 30)), f"@{word(3, 8)}", f"{word(2, 6)}{number(2)}")
        )

    makers = (email, ip, card, phone)
    codes, tags = np.zeros((count, SENTENCE), np.uint8), np.zeros((count, SENTENCE), np.uint8)
    for row in range(count):
        noise = pick(("", "", "", "", "***", "!!", "&&&", "%%%", "###"))
        text, marks, special = "", [], random.random() < 0.8
        while len(text) < SENTENCE:
            if special and random.random() < 0.12:
                kind = int(random.integers(1, 5))
                text, marks = text + (part := makers[kind - 1]()) + " ", marks + [kind] * len(part) + [0]
                continue
            if random.random() < 0.08:
                part = plain_number()
            else:
                part = pick((word(), word(), word(), pick(("at", "dot", "a", "the", "that", "com", "net"))))
                part = pick((part, part, part.capitalize(), part.upper())) if random.random() < 0.3 else part
            part += noise if random.random() < 0.6 else ""
            gap = pick((" ", " ", " ", " ", ", ", ". ", "\n", ".\n", "!! ", ": "))
            text += part + gap
            marks += [0] * (len(part) + len(gap))
        start = int(random.integers(0, len(text) - SENTENCE + 1)) if random.random() < 0.3 else 0
        codes[row] = classes_of(text)[start : start + SENTENCE]
        tags[row] = marks[start : start + SENTENCE]
    return codes.T, tags.T


@lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    return train(made_up_sentences, CLASSES, len(KINDS) + 1)


#: What a tagged piece must hold to count. Each pattern also trims the piece to the data itself.
LOOSE = (
    re.compile(
        r"[\w.%+-]+(?:\s?@\s?[\w-]+(?:\.[\w-]+)+|\s?[\[(]at[\])]\s?[\w-]+(?:\s?[\[(]dot[\])]\s?[\w-]+)+"
        r"|\sat\s[\w-]+(?:\sdot\s[\w-]+)+)",
        re.I,
    ),
    re.compile(r"(?<![0-9])[0-9]{1,3}(?:\s?\.\s?[0-9]{1,3}){3}(?![0-9])"),
    re.compile(r"[0-9](?:[\s.-]?[0-9]){13,18}(?![0-9])"),
    re.compile(r"(?<![0-9])(?:\+|\()?[0-9](?:[\s().-]{0,2}[0-9]){9,14}(?![0-9])"),
)


def checked(kind: int, text: str, start: int, end: int):
    """Yields the data within a tagged piece that has the digits or parts of its kind."""
    for m in LOOSE[kind].finditer(text, start, end):
        digits = "".join(DIGITS.findall(m[0]))
        if kind == 1 and max(map(int, DIGIT_RUNS.findall(m[0]))) > 255 or kind == 2 and not luhn(digits):
            continue
        yield m.start(), kind, m.end()


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger finds in each text."""
    sizes = np.array([len(t) for t in texts])
    lengths = sizes + 1  # an untagged place between texts keeps their spans apart
    ends = np.cumsum(lengths)
    tags = np.zeros(ends[-1], np.uint8)
    tags[np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)), sizes)] = tagger.tag([classes_of(t) for t in texts])
    change = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in zip(change, change[1:]):
        if kind := int(tags[start]):
            i = int(np.searchsorted(ends, start, side="right"))
            shift = int(ends[i] - lengths[i])
            found[i] += checked(kind - 1, texts[i], int(start) - shift, int(end) - shift)
    return found


def all_spans(base: list[tuple], more: list[tuple]) -> list[tuple]:
    """Pattern spans, and those tagged spans that touch none of them."""
    found, i = list(base), 0
    reach = sorted((a, b) for a, _, b in base)
    for a, kind, b in more:
        while i < len(reach) and reach[i][1] <= a:
            i += 1
        if not any(start < b and end > a for start, end in reach[max(0, i - 4) : i + 5]):
            found.append((a, kind, b))
    return sorted(found)


def pieces(texts: list[str]):
    """Runs of texts that are tagged together."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= PIECE:
            yield run
            run, size = [], 0
    if run:
        yield run


def found_in(texts: pa.Array, tagger: Tagger):
    """Yields each text with its pattern spans and all its spans. A null text is empty."""
    for run in pieces([t.as_py() or "" for t in texts]):
        for text, more in zip(run, tagged_spans(run, tagger)):
            base = pattern_spans(text)
            yield text, base, all_spans(base, more)


def personal_data(text: Column) -> Column:
    """Struct of the personal data in a text: ``patterns`` and ``spans``, arrays sorted by position.

    Each entry has ``start``, ``kind`` (0 to 3 for e-mail, IP, card, phone) and ``end`` (exclusive), in
    characters. ``patterns`` is what the strict patterns find, ``spans`` also what the tagger adds. A null
    text is empty.
    """
    tagger = trained_tagger()
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(
        "patterns array<struct<start: int, kind: int, end: int>>, spans array<struct<start: int, kind: int, end: int>>"
    )
    def found(texts: pa.Array) -> pa.Array:
        rows = [spans for _, *spans in found_in(texts, tagger)]
        lists = [
            pa.array([[dict(zip(("start", "kind", "end"), s)) for s in r[i]] for r in rows], pa.list_(span)) for i in (0, 1)
        ]
        return pa.StructArray.from_arrays(lists, names=["patterns", "spans"])

    return found(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with its spans replaced; see ``masked``."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def masked(text: Column) -> Column:
    """The text with all personal data replaced by its kind in square brackets.

    Overlapping spans become one. A null text stays null.
    """
    tagger = trained_tagger()

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = zip(texts, found_in(texts, tagger))
        return pa.array([mask(own, spans) if t.is_valid else None for t, (own, _, spans) in rows], pa.string())

    return replaced(text)
