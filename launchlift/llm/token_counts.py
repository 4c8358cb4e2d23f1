"""Exact token counts at every prefix of a text, by dynamic programming.

The tokens of a prefix end in one token, before which stand the tokens of a shorter prefix. A token can
follow another only if the two, joined and encoded again, stay apart; exactly one candidate passes. So
one pass over a word yields the count at each of its prefixes, and words in alphabetical order continue from
the prefix that they share with the one before. With those counts stored, questions such as
"how much of this text fits into n tokens" need no further encoding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlift.llm.bpe import SCAN_BYTES, merge_by_heap, merge_by_scan
from launchlift.llm.vocabulary import CACHE_CHARS, WORDS, Cache, Vocabulary, load_vocabulary
from launchlift.llm.word_table import blocks, word_table

SPACES = regex.compile(r"\s{2,}")
CONTRACTIONS = ("'re", "'ve", "'ll")
#: Token pairs whose verdict is kept.
PAIR_ENTRIES = 400_000
#: Chunks whose counts are kept, for a while up to twice as many.
CHUNK_ENTRIES = 400_000


class PrefixCounts:
    """Counts tokens at each prefix; counts of frequent words are kept."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.words = Cache(self.word_counts, entries=40_000)
        #: Token counts of whole chunks; once full, they become the older ones and those before are dropped.
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when they stand side by side."""
        both = left + right
        merge = merge_by_scan if len(both) <= SCAN_BYTES else merge_by_heap
        verdict = merge(both, self.vocabulary.merges) == ([0, len(left), len(both)] if left else [0, len(both)])
        if len(self.pairs) >= PAIR_ENTRIES:
            self.pairs.clear()
        self.pairs[left, right] = verdict
        return verdict

    def extend(self, word: bytes, last: list[bytes], count: list[int]) -> None:
        """Continues the last token and the token count of each prefix up to the whole ``word``."""
        tokens, longest, known = self.vocabulary.ids, self.vocabulary.longest, self.pairs.get
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - longest), end):
                token = word[start:end]
                if token in tokens:
                    before = last[start]
                    verdict = known((before, token))
                    if verdict or verdict is None and self.apart(before, token):
                        last.append(token)
                        count.append(count[start] + 1)
                        break

    def word_counts(self, text: str) -> list[int]:
        """Token counts of one word's prefixes, by characters from 0 to all of them."""
        word, last, count = text.encode(), [b""], [0]
        self.extend(word, last, count)
        if len(word) == len(text):
            return count
        return [count[i] for i in range(len(word)) if word[i] & 0xC0 != 0x80] + [count[-1]]

    def word_totals(self, words: set[str]) -> dict[str, int]:
        """Token counts of whole words. In alphabetical order, each goes on from the prefix that it shares."""
        totals, before, last, count = {}, b"", [b""], [0]
        for text in sorted(words):
            word, shared = text.encode(), 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], count[shared + 1 :]
            self.extend(word, last, count)
            totals[text], before = count[-1], word
        return totals

    def chunk_totals(self, chunks: list[str]) -> np.ndarray:
        """Token counts of chunks that start with at most one space; -1 for those that depend on their neighbours."""
        recent, older = self.recent, self.older
        found = [recent.get(c) for c in chunks]
        new: dict[str, list[str]] = {}
        for i, n in enumerate(found):
            if n is None:
                chunk = chunks[i]
                if (n := older.get(chunk)) is not None:
                    found[i] = recent[chunk] = n
                elif chunk[-1].isspace() or chunk.removeprefix(" ")[0].isspace():
                    found[i] = -1
                else:
                    new[chunk] = WORDS.findall(chunk)
        totals = self.word_totals({w for words in new.values() for w in words})
        for i, n in enumerate(found):
            if n is None:
                found[i] = n = sum([totals[w] for w in new[chunks[i]]])
                if len(chunks[i]) <= CACHE_CHARS:
                    recent[chunks[i]] = n
        if len(recent) > CHUNK_ENTRIES:
            self.recent, self.older = {}, recent
        return np.array(found, np.int64)

    def plain(self, text: str) -> np.ndarray:
        """Counts at each prefix of a text without special tokens."""
        counts, base, at = np.zeros(len(text) + 1, np.int64), 0, 0
        for word in WORDS.findall(text):
            own = self.words[word]
            counts[at : at + len(word) + 1] = own
            counts[at : at + len(word) + 1] += base
            if word in CONTRACTIONS:  # cut after its first letter, it is an apostrophe and a letter
                counts[at + 2] = base + 2
            base, at = int(counts[at + len(word)]), at + len(word)
        for run in SPACES.finditer(text):  # a text that ends within white space keeps it together
            start, end = run.span()
            stop = end if end < len(text) else end + 1
            counts[start + 1 : stop + 1] = (counts[start] + np.array(self.words[run[0]][1:]))[: stop - start]
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """Counts at each prefix, by characters: entry i is the token count of ``text[:i]``."""
        parts = self.vocabulary.segments(text)
        done, base = [np.zeros(1, np.int64)], 0
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            # A special token that is cut short is ordinary text, joined to what precedes it.
            own = self.plain(parts[i] + special[:-1]) + base
            done.append(own[1:])
            if special:
                whole = self.plain(parts[i])[-1] if parts[i] else 0
                base += int(whole) + 1
                done.append(np.array([base]))
        return np.concatenate(done)

    def fit(self, texts: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Token counts, and the lengths of the longest prefixes of at most ``limit`` tokens."""
        table = word_table(texts)
        chunks = table.words.to_pylist()
        per_chunk = self.chunk_totals(chunks)
        sizes = pc.utf8_length(table.words).to_numpy()
        tokens, chars = (np.concatenate([[0], np.cumsum(x[table.at])]) for x in (per_chunk.clip(0), sizes))
        totals, fits = np.diff(tokens[table.starts]), np.diff(chars[table.starts])
        general = np.diff(np.concatenate([[0], np.cumsum(per_chunk[table.at] < 0)])[table.starts]) > 0
        for special in self.vocabulary.specials:
            general |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(general):
            counts = self.prefixes(texts[int(i)].as_py())
            totals[i], fits[i] = counts[-1], np.flatnonzero(counts <= limit)[-1]
        for i in np.flatnonzero(~general & (totals > limit)):
            # Chunks before the one in which the limit is passed fit whole.
            first = table.starts[i]
            k = int(np.searchsorted(tokens, tokens[first] + limit, side="right")) - 1
            inside = self.plain(chunks[table.at[k]]) + tokens[k] - tokens[first]
            fits[i] = chars[k] - chars[first] + np.flatnonzero(inside <= limit)[-1]
        return totals, fits


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(load_vocabulary(path))


def token_budget(text: Column, vocabulary: str, limit: int) -> Column:
    """Struct of ``n_tokens`` and ``fit_chars`` for a text column; a null text is empty.

    ``fit_chars`` is the length in characters of the longest prefix that takes at most ``limit`` tokens.
    ``vocabulary`` is the path of a byte-level BPE file, readable on every executor. Special tokens inside
    texts count as one token.
    """

    @F.arrow_udf("n_tokens long, fit_chars long")
    def budget(texts: pa.Array) -> pa.Array:
        own = prefix_counts(vocabulary)
        found = [own.fit(part, limit) for part in blocks(pc.fill_null(texts, ""))]
        columns = [pa.array(np.concatenate([x[i] for x in found] or [[]]), pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["n_tokens", "fit_chars"])

    return budget(text)


def token_counts_at_prefixes(text: Column, vocabulary: str) -> Column:
    """Array of the token counts at each prefix of a text column, from the empty one to the whole text."""

    @F.arrow_udf("array<long>")
    def counts(texts: pa.Array) -> pa.Array:
        own = prefix_counts(vocabulary)
        return pa.array([own.prefixes(t.as_py() or "") for t in texts], pa.list_(pa.int64()))

    return counts(text)
