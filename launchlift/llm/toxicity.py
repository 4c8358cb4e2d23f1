"""Toxic texts by a support vector machine over a subsequence string kernel.

The machine compares windows of letters: whole words, and neighbouring words of a sentence, where white
space counts as one more letter. Two windows are alike in the letters that they share in the same order,
gaps allowed but discounted. So an insult is still recognised with letters put in, left out or spaced
apart, and one made of several ordinary words can be learned. The kernel is approximated from landmark
windows (Nyström's method). Its features are triples of letters, so the trained machine folds into one
weight per triple, and scoring takes no comparison with landmarks: running sums give the margins of all
windows at once. A sentence is as toxic as its worst window, a text as its worst sentence.

Labels mark whole documents. Which sentences of a toxic document earned the label is learned in turns:
the machine picks each document's worst sentence, and is then trained again on these picks and on the clean
texts' worst sentences.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents per class that the machine is trained on.
TRAINING_DOCUMENTS = 1_500
LANDMARKS = 500
TRAINING_WINDOWS = 4_500
TURNS = 5
PENALTY = 0.1
#: A document's windows count against it that are at most so many times less telling than its worst one.
TELLING = 2.0
#: Toxic documents in which such a window must stand, so that chance words stay out.
SEEN = 4
#: Discount for each letter that a shared triple spans, and the most letters from its first to its last.
GAP = 0.6
REACH = 8
#: Most letters per window, and letter classes: a to z, and others by code.
WINDOW = 20
OTHERS = 14
#: White space between words counts as one more letter, so a word that it splits has a gap there.
BORDER = 26 + OTHERS
CLASSES = BORDER + 1
#: Classes of characters that are no letters.
SPACE, STOP, SIGN = 253, 254, 255
#: Letters whose triples are looked up at once, so that they stay in the processor's cache.
BLOCK = 16_384
#: Characters that are read at once; a longer text is read alone.
PIECE = 250_000
#: Signs that often stand for letters.
LOOKALIKES = dict(zip("013457@$", "oieastas"))


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point; capital letters count as small ones."""

    def kind(c: str) -> int:
        c = LOOKALIKES.get(c) or c.lower()[0]
        if "a" <= c <= "z":
            return ord(c) - 97
        if c.isalpha():
            return 26 + ord(c) % OTHERS
        return SPACE if c.isspace() else STOP if c in ".!?" else SIGN

    return np.fromiter((kind(chr(c)) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


@dataclass
class Letters:
    """The letters of several texts in a row, with a border around each word.

    Letters that stand alone in a row are one word. ``room`` is how many letters a window may have that
    starts at a letter, up to ``WINDOW`` and the sentence's end; zero where none starts. Windows reach from
    border to border or are ``WINDOW`` letters long; only in longer words do they start anywhere.
    ``sentences`` has each sentence's first border, and ``texts`` the text that it belongs to.
    """

    codes: np.ndarray
    room: np.ndarray
    next_border: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray

    def window(self, start: int, size: int) -> bytes:
        return self.codes[start : start + size].tobytes()

    def windows(self, starts: np.ndarray):
        """Yields starts with the sizes of windows from there, each time up to one border further."""
        room, end = self.room[starts].astype(np.int64), starts
        while len(starts):
            end = self.next_border[end]
            size = np.minimum(end - starts + 1, WINDOW)
            fits = size <= room
            starts, room, end, size = starts[fits], room[fits], end[fits], size[fits]
            long = size >= 3
            yield starts[long], size[long]
            more = size < room
            starts, room, end = starts[more], room[more], end[more]


def letters(texts: list[str]) -> Letters:
    """Reads texts. A stop ends a sentence, except after a letter that stands alone."""
    kinds = class_table()[np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    spaces = np.flatnonzero(kinds == SPACE)
    at = np.flatnonzero(kinds < BORDER)
    # Each white space ends a word, which may be empty.
    upto = np.searchsorted(at, spaces)
    sizes = np.diff(upto, prepend=0)
    last = (kinds[spaces - 1] == STOP) & (sizes > 1)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    last[np.searchsorted(spaces, text_ends)] = True
    full = sizes > 0
    sentence = (np.cumsum(last) - last)[full]
    upto, lone = upto[full], sizes[full] == 1
    if not len(upto):
        return Letters(*np.zeros((5, 0), np.int64))
    new = np.append(np.diff(sentence) != 0, True)
    apart = new | ~(lone & np.append(lone[1:], False))
    codes = np.insert(kinds[at], np.append(0, upto[apart]), BORDER)
    borders = np.flatnonzero(codes == BORDER)
    sentence_ends = borders[1:][new[apart]]
    sentences = np.append(0, sentence_ends[:-1])
    place = np.arange(len(codes) - 1)
    to_end = np.repeat(sentence_ends, sentence_ends - sentences) - place + 1
    next_border = np.repeat(borders[1:], np.diff(borders)).astype(np.int32)
    begins = (codes[:-1] == BORDER) | (next_border - place >= WINDOW)
    room = np.append(np.where(begins, np.minimum(to_end, WINDOW), 0), 0).astype(np.uint8)
    first = at[np.append(0, upto[new][:-1])]
    return Letters(codes, room, next_border, sentences, np.searchsorted(text_ends, first))


def pieces(texts: list[str]):
    """Yields runs of texts that are read together."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > PIECE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def triples(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples in a window of ``size`` letters, and their discounted, normed weights."""
    at = np.array([t for t in combinations(range(size), 3) if t[2] - t[0] < REACH], int).reshape(-1, 3)
    weight = GAP ** (at[:, 2] - at[:, 0] - 2.0)
    return at, (weight / np.sqrt((weight**2).sum() or 1)).astype(np.float32)


TRIPLES = [triples(n) for n in range(WINDOW + 1)]


def features(windows: list[bytes]):
    """Yields each window's triple numbers and their weights."""
    for window in windows:
        at, weight = TRIPLES[len(window)]
        first, second, third = np.frombuffer(window, np.uint8).astype(np.int64)[at.T]
        yield (first * CLASSES + second) * CLASSES + third, weight


@dataclass
class Machine:
    """Weight per letter triple, bias, and the slope and offset that turn margins into probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def worst_windows(self, own: Letters) -> tuple[np.ndarray, np.ndarray]:
        """For each letter the largest margin of the windows that start there, and that window's length.

        Where no window of three letters or more starts, the margin is the bias and the length zero.
        """
        total = len(own.codes)
        best, length = np.full(total, -np.inf, np.float32), np.zeros(total, np.uint8)
        scaled = [self.weights * np.float32(GAP ** (n - 3)) for n in range(REACH + 1)]
        # The first triple's weight is the norm, as it has no gap.
        norms = np.array([weight[0] if len(weight) else 0 for _, weight in TRIPLES], np.float32)[:, None]
        for a in range(0, total, BLOCK):
            codes = np.zeros(min(BLOCK, total - a) + WINDOW - 1, np.int64)
            part = own.codes[a : a + len(codes)]
            codes[: len(part)] = part
            pairs = [(codes[:-k] * CLASSES + codes[k:]) * CLASSES for k in range(1, REACH - 1)]
            # Sums over the triples that start at a letter, and over all triples of each window from there.
            first = np.zeros(len(codes) - 1, np.float32)
            whole = np.zeros((WINDOW + 1, len(codes)), np.float32)
            for n in range(3, WINDOW + 1):
                first = first[:-1]
                third = codes[n - 1 :]
                for pair in pairs[: n - 2] if n <= REACH else ():
                    first += scaled[n].take(pair[: len(third)] + third)
                np.add(whole[n - 1, 1 : len(first) + 1], first, out=whole[n, : len(first)])
            whole *= norms
            starts = np.flatnonzero(own.room[a : a + BLOCK] >= 3)
            for start, size in own.windows(a + starts):
                margin = whole[size, start - a]
                more = margin > best[start]
                best[start[more]], length[start[more]] = margin[more], size[more]
        return np.where(length > 0, best, 0) + np.float32(self.bias), length

    def margins(self, texts: list[str]) -> np.ndarray:
        """Margin of each text's worst window; texts without one get the bias."""
        found = np.full(len(texts), -np.inf)
        done = 0
        for run in pieces(texts):
            own = letters(run)
            best, length = self.worst_windows(own)
            if len(best):
                best[length == 0] = -np.inf
                np.maximum.at(found, done + own.texts, np.maximum.reduceat(best, own.sentences))
            done += len(run)
        return np.where(np.isinf(found), self.bias, found)

    def probability(self, margin):
        return 1 / (1 + np.exp(-(self.slope * margin + self.offset)))


def landmark_products(windows: list[bytes], landmarks: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Kernel values of windows with landmarks; ``row`` has each triple's row in these."""
    return np.stack([weight @ landmarks[row[triple]] for triple, weight in features(windows)])


def fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients (the last is the bias) of a squared-hinge support vector machine, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1).astype(float)
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(x), bool)
    for _ in range(12):
        part, own = x[active], weight[active]
        w = np.linalg.solve(ridge + (part * own[:, None]).T @ part, (part * own[:, None]).T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit_logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the label's log-odds over ``x``.

    Newton steps are cut to length one, since full ones overshoot where the labels part cleanly.
    """
    spread = x.std() or 1.0
    z = np.stack([(x - x.mean()) / spread, np.ones_like(x)])
    weight = 1 / len(x)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(w @ z)))
        slope = z @ (weight * (label - p)) - 1e-4 * w
        step = np.linalg.solve((z * (weight * p * (1 - p))) @ z.T + 1e-4 * np.eye(2), slope)
        w += step / max(1.0, np.linalg.norm(step))
    return float(w[0] / spread), float(w[1] - w[0] * x.mean() / spread)


def every_window(own: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length, text and hash of all windows of three letters or more."""
    start, size = (np.concatenate(x) for x in zip(*own.windows(np.flatnonzero(own.room >= 3))))
    text = np.repeat(own.texts, np.diff(np.append(own.sentences, len(own.codes))))[start]
    key = np.zeros(len(start), np.uint64)
    for n in range(WINDOW):
        here = np.flatnonzero(size > n)
        new = (key[here] ^ (own.codes[start[here] + n] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        key[here] = new ^ (new >> np.uint64(29))
    return start, size, text, key


def once_per_text(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The hashes with repeats within a text left out."""
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    return key[np.append(True, (np.diff(text) != 0) | (key[1:] != key[:-1]))[: len(key)]]


def telling_windows(marked: list[Letters], clean: list[Letters], n_marked: int, n_clean: int) -> list[set[bytes]]:
    """For each toxic text the windows that best tell toxic texts from clean ones by how many have them.

    These are its best one, and others nearly as good that stand in several toxic texts.
    """
    keys = [once_per_text(*every_window(own)[2:]) for own in marked]
    names, in_marked = np.unique(np.concatenate(keys), return_counts=True)
    del keys
    in_clean = np.zeros(len(names), np.int64)
    for own in clean:
        key = once_per_text(*every_window(own)[2:])
        at = np.searchsorted(names, key)
        known = at < len(names)
        known[known] = names[at[known]] == key[known]
        in_clean += np.bincount(at[known], minlength=len(names))
    odds = np.log((in_marked + 0.5) / n_marked) - np.log((in_clean + 0.5) / n_clean)
    found = []
    for own in marked:
        start, size, text, key = every_window(own)
        at = np.searchsorted(names, key)
        for i in np.unique(text):
            mine = np.flatnonzero(text == i)
            value = odds[at[mine]]
            telling = (value >= value.max() - np.log(TELLING)) & (in_marked[at[mine]] >= SEEN)
            telling[value.argmax()] = True
            found.append({own.window(start[j], size[j]) for j in mine[telling]})
    return found


def worst_sentences(machine: Machine, own: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Margin, start and length of each sentence's worst window."""
    best, length = machine.worst_windows(own)
    best[length == 0] = -np.inf
    top = np.maximum.reduceat(best, own.sentences)
    at = np.flatnonzero(best == np.repeat(top, np.diff(np.append(own.sentences, len(best)))))
    at = at[np.searchsorted(at, own.sentences)]
    return top, at, length[at]


def split_up(window: bytes) -> list[bytes]:
    """A word with white space put in at each place that leaves two letters or more on either side."""
    whole = BORDER in window[1:-1] or len(window) == WINDOW
    return [] if whole else [window[:i] + bytes([BORDER]) + window[i:] for i in range(3, len(window) - 2)]


def worst_per_text(machine: Machine, parts: list[Letters]):
    """Yields the worst window of each text that has one."""
    for own in parts:
        top, at, size = worst_sentences(machine, own)
        for text in np.unique(own.texts[size > 0]):
            mine = np.flatnonzero(own.texts == text)
            j = mine[top[mine].argmax()]
            yield own.window(at[j], size[j])


def train(texts: list[str], toxic: list[int], seed: int = 3) -> Machine:
    """Trains the machine on labelled texts. Where either class has none to learn from, all scores are below one half."""
    split = [[t for t, label in zip(texts, toxic) if bool(label) == kind] for kind in (True, False)]
    marked, clean = ([own for run in pieces(part) if (own := letters(run)).room.max(initial=0) >= 3] for part in split)
    if not marked or not clean:
        return Machine(np.zeros(CLASSES**3, np.float32), 0.0, offset=-float(np.log(2 * len(texts) + 1.5)))
    random = np.random.default_rng(seed)
    also = telling_windows(marked, clean, len(split[0]), len(split[1]))
    picks = Counter(w for windows in also for w in windows)
    bad: Counter = Counter()
    for own in clean:
        start, size, _, _ = every_window(own)
        few = random.integers(0, len(start), -(-TRAINING_WINDOWS * 2 // 3 // len(clean))) if len(start) else []
        bad |= Counter({own.window(start[i], size[i]): 1 for i in few})
    for _ in range(TURNS):
        good = [w for w, _ in picks.most_common(TRAINING_WINDOWS // 3)]
        # Insults are as bad when split up.
        more = {v: picks[w] / len(ways) for w in good for ways in [split_up(w)] for v in ways if v not in bad}
        good = {w: picks[w] for w in good} | more
        windows = [*good, *bad]
        chosen = windows[: LANDMARKS // 2] + [w for w, _ in bad.most_common(LANDMARKS // 2)]
        # Rows only for triples that a landmark has; all others share the first row, which stays zero.
        row = np.zeros(CLASSES**3, np.int64)
        used = np.unique(np.concatenate([triple for triple, _ in features(chosen)]))
        row[used] = np.arange(1, len(used) + 1)
        landmarks = np.zeros((len(used) + 1, len(chosen)), np.float32)
        for i, (triple, weight) in enumerate(features(chosen)):
            np.add.at(landmarks[:, i], row[triple], weight)
        values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(float))
        keep = values > 1e-4 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        y = np.array([1.0] * len(good) + [-1.0] * len(bad))
        # A window counts by its documents; the classes weigh alike.
        weight = np.array([*good.values(), *bad.values()], float) ** 0.5
        weight[: len(good)] *= weight[len(good) :].sum() / weight[: len(good)].sum()
        w = fit_margin(landmark_products(windows, landmarks, row) @ whiten, y, weight, penalty=PENALTY)
        machine = Machine((landmarks @ (whiten @ w[:-1]).astype(np.float32))[row], float(w[-1]))
        # What also stands in clean texts can't have earned a label.
        picks = Counter(w for own, worst in zip(also, worst_per_text(machine, marked)) for w in (own | {worst}) - bad.keys())
        bad |= Counter(worst_per_text(machine, clean))
    label = np.array([1.0] * len(split[0]) + [0.0] * len(split[1]))
    machine.slope, machine.offset = fit_logistic(machine.margins(split[0] + split[1]), label)
    return machine


def distinct_sentences(text: Column) -> Column:
    """The text with repeated sentences left out; a null text is empty."""
    sentences = F.split(F.coalesce(text, F.lit("")), r"(?<=\p{L}{2}[.!?])\s+")
    return F.array_join(F.array_distinct(sentences), " ")


def train_on(docs: DataFrame, labels: DataFrame) -> Machine:
    """Trains on a bounded sample of ``docs`` (``doc_id``, ``text``) labelled by ``labels`` (``doc_id``, ``toxic``).

    Up to ``TRAINING_DOCUMENTS`` of each class are taken, in the order of a hash, and of each its distinct
    sentences. Null labels are left out. Where no text is labelled toxic, all texts will score below one half.
    Where none is labelled clean, nothing can be learned, and a ``ValueError`` says so; only without any
    documents is that no error.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null")
    sample = [
        known.where(F.col("toxic") == t).orderBy(order).limit(TRAINING_DOCUMENTS).select("doc_id", "toxic") for t in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id").orderBy("doc_id")
    found = rows.select(distinct_sentences(F.col("text")).alias("text"), "toxic").toArrow()
    labels = found["toxic"].to_pylist()
    if 0 not in labels and not docs.isEmpty():
        raise ValueError("no document is labelled as clean, so toxic ones can't be told from others")
    return train(found["text"].to_pylist(), labels)


def toxicity(text: Column, machine: Machine) -> Column:
    """Probability that a text is toxic, from 0 to 1. Texts that are null or empty score as harmless words do."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(machine.probability(machine.margins([t.as_py() or "" for t in texts])))

    return scored(text)
