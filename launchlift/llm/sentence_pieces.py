"""SentencePiece encoding and decoding by a table of distinct words.

In most SentencePiece models no piece spans a word and the space marker after it. A text then falls into
words, each with the markers before it, whose pieces don't depend on one another. Each batch of texts is
such a table: every distinct word is segmented and decoded once, and ids and text are joined by position.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from launchlift.llm.word_table import blocks, joined, word_table

MARKER = "▁"
SPACE, NOTHING = (pa.scalar(t, pa.large_string()) for t in (" ", ""))


class PieceCodec:
    """One model: encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        crossing = [p for p in map(self.model.id_to_piece, range(len(self.model))) if MARKER in p.lstrip(MARKER)]
        if crossing:
            raise ValueError(f"{path}: pieces such as {crossing[0]!r} cross a space marker, so words aren't independent")
        if self.model.encode("a  b ") != self.model.encode(f"a{MARKER} b{MARKER}") or self.model.encode("") != []:
            raise ValueError(f"{path}: the model changes white space, so words can't be cut at it")
        ends = (self.model.bos_id(), self.model.eos_id())
        self.begin, self.end = (pa.scalar(i.to_bytes(4, "little"), pa.large_binary()) for i in ends)
        self.lone = [self.model.piece_to_id(MARKER)]

    def segmented(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Packed ids of each word, and the text that they decode to. Words begin with a space."""
        # The library puts a marker before any text that isn't empty, which stands for the first space.
        ids = [i or self.lone for i in self.model.encode(pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        flat = np.fromiter(chain.from_iterable(ids), "<u4", int(ends[-1]))
        packed = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(4 * ends), pa.py_buffer(flat)])
        texts = self.model.decode(ids, num_threads=1)
        return packed, pa.array([" " + t for t in texts], pa.large_string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Struct of ``ids`` and ``text`` for texts without nulls."""
        marked = pc.replace_substring(texts.cast(pa.large_string()), MARKER, " ")
        some = pc.greater(pc.binary_length(marked), 0)
        marked = pc.if_else(some, pc.binary_join_element_wise(SPACE, marked, NOTHING), marked)
        table = word_table(marked)
        ids, words = self.segmented(table.words)
        framed = pc.binary_join_element_wise(self.begin, joined(table, ids), self.end, NOTHING.cast(pa.large_binary()))
        decoded = pc.utf8_slice_codeunits(joined(table, words).cast(pa.large_string()), 1)
        return pa.StructArray.from_arrays([framed.cast(pa.binary()), decoded.cast(pa.string())], names=["ids", "text"])


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def round_trip(text: Column, model: str) -> Column:
    """Struct of a text's packed ``ids``, with begin and end, and the ``text`` that they decode to.

    ``ids`` is binary, four little-endian bytes per id. ``model`` is the path of a SentencePiece file,
    readable on every executor; it is refused if its pieces cross space markers. A null text is empty and
    gets the begin and end ids alone. Texts are read whole, however long.
    """

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        own = piece_codec(model)
        parts = [own.round_trip(part) for part in blocks(pc.fill_null(texts, ""))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"ids": pa.binary(), "text": pa.string()}))

    return both(text)
