"""Byte-level BPE encoding and decoding of whole texts.

A short word is held as one contiguous array of part boundaries with the merge rank of every adjacent
pair beside it. The lowest rank is found by scanning, its boundary deleted and the two neighbouring
ranks refreshed, until no pair merges. Words beyond ``SCAN_BYTES`` keep their pairs in a heap instead,
since repeated scans grow with the square of the length; both give the same tokens.
"""

from __future__ import annotations

import heapq
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlift.llm.vocabulary import WORDS, Cache, Irregular, Vocabulary, load_vocabulary, regular_chunk

SCAN_BYTES = 200
NEVER = 1 << 60
#: What a pair without a merge looks up: its rank and left length.
UNMERGED = (NEVER, 0)


def merge_by_scan(word: bytes, merges: dict[bytes, tuple[int, int]]) -> list[int]:
    """Part boundaries of ``word`` after all merges, by scanning the array of adjacent ranks."""
    bounds = list(range(len(word) + 1))
    rank = merges.get
    ranks = [rank(word[i : i + 2], UNMERGED)[0] for i in range(len(word) - 1)]
    while ranks:
        lowest = min(ranks)
        if lowest == NEVER:
            break
        i = ranks.index(lowest)
        del bounds[i + 1], ranks[i]
        for k in (i, i - 1) if i else (i,):
            if k < len(ranks):
                start, middle, end = bounds[k : k + 3]
                found, left = rank(word[start:end], UNMERGED)
                ranks[k] = found if left == middle - start else NEVER
    return bounds


def merge_by_heap(word: bytes, merges: dict[bytes, tuple[int, int]]) -> list[int]:
    """The same boundaries for long words: linked parts and a heap of candidate merges."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap: list[tuple[int, int, int, int]] = []

    def offer(start: int) -> None:
        middle = after[start]
        if middle < n and (found := merges.get(word[start : after[middle]])) and found[1] == middle - start:
            heap.append((found[0], start, middle, after[middle]))

    for i in range(n - 1):
        offer(i)
    heapq.heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if gone[start] or gone[middle] or after[start] != middle or after[middle] != end:
            continue
        gone[middle] = 1
        after[start] = end
        if end < n:
            before[end] = start
        for i in (start, before[start]):
            if i >= 0:
                size = len(heap)
                offer(i)
                if len(heap) > size:
                    heapq.heappush(heap, heap.pop())
    return [i for i in range(n) if not gone[i]] + [n]


class Codec:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.packed = {token: i.to_bytes(4, "little") for token, i in vocabulary.ids.items()}
        self.chunks = Cache(lambda chunk: self.split(regular_chunk(chunk)))
        self.words = Cache(self.merged, entries=80_000)  # parts of chunks that aren't one word

    def merged(self, text: str) -> bytes:
        """Packed ids of one word."""
        word = text.encode()
        merge = merge_by_scan if len(word) <= SCAN_BYTES else merge_by_heap
        bounds = merge(word, self.vocabulary.merges)
        return b"".join([self.packed[word[a:b]] for a, b in zip(bounds, bounds[1:])])

    def split(self, text: str) -> bytes:
        words = WORDS.findall(text)
        return self.merged(text) if len(words) == 1 else b"".join([self.words[w] for w in words])

    def encode(self, text: str) -> bytes:
        if not self.vocabulary.has_special(text):
            first, *rest = text.split(" ")
            try:
                if first:
                    regular_chunk(first)
                    return self.split(first) + b"".join([self.chunks[c] for c in rest])
            except Irregular:
                pass
        parts = self.vocabulary.segments(text)
        return b"".join(
            self.vocabulary.specials[p].to_bytes(4, "little") if i % 2 else self.split(p)
            for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        numbers = array("I", ids)
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(load_vocabulary(path))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column: binary, four little-endian bytes per id. A null text is empty.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library, readable on every
    executor. Special tokens are recognised inside texts; none are added.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that packed ids stand for. Null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.array([own.decode(p.as_py() or b"") for p in packed], pa.string())

    return texts(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Struct of a text's packed ``ids`` and the ``text`` that they decode to, in one pass over the rows."""

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        ids = [own.encode(t.as_py() or "") for t in texts]
        columns = [pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())]
        return pa.StructArray.from_arrays(columns, names=["ids", "text"])

    return both(text)


def token_count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")
