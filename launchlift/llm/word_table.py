"""Texts of a batch as positions in a table of their distinct words.

Text repeats its words, so work that depends on a word alone is done once for each distinct one and its
results are put back by position. A word keeps the spaces before it, so that the words of a text, joined,
are the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that share one table; a longer text has a table of its own.
BLOCK_BYTES = 8 << 20


@dataclass
class WordTable:
    """Distinct ``words`` of some texts; text i is ``words[at[starts[i]:starts[i + 1]]]``."""

    words: pa.Array
    at: np.ndarray
    starts: np.ndarray


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, cut where they would pass the size of a block."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield texts.slice(start, end - start)
        start = end


def word_table(texts: pa.Array) -> WordTable:
    """Cuts texts before every run of spaces that follows another character. No text may be null."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # without an offset into a larger batch
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    space = np.frombuffer(data, np.uint8, count=int(ends[-1])) == 0x20
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[ends[:-1][ends[:-1] < ends[1:]]] = True
    bounds = np.append(np.flatnonzero(first), ends[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
    coded = words.dictionary_encode()
    return WordTable(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(bounds, ends))


def joined(table: WordTable, results: pa.Array) -> pa.Array:
    """For each text, the results of its words one after another, as large binary values."""
    results = results.cast(pa.large_binary())
    sizes = pc.binary_length(results).to_numpy()[table.at]
    ends = np.concatenate([[0], np.cumsum(sizes)])[table.starts]
    placed = results.take(pa.array(table.at))
    data = placed.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(table.starts) - 1, [None, pa.py_buffer(ends), data])
