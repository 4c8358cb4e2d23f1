"""A character-level tagger: bidirectional LSTM with CRF transitions, in NumPy.

Every character gets one of a few tags. Two recurrent networks read the text from either end, their states
vote for tags, and a transition score for each pair of neighbouring tags makes the sequence consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Units per direction, training steps, sentences per step and their length.
UNITS = 8
STEPS = 450
BATCH = 48
RATE = 0.03
#: Sentences that training draws its batches from.
POOL = 2_400
#: Characters per window when tagging, and how many of them two windows share.
WINDOW = 512
SHARED = 48
#: Windows that are read side by side.
WIDTH = 1400


def softmax_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def read(codes: np.ndarray, inputs: np.ndarray, inner: np.ndarray):
    """States of one direction over ``codes`` (time, sentence), with what the gradient needs."""
    n = inner.shape[0]
    h = c = np.zeros((codes.shape[1], n), inputs.dtype)
    kept = []
    for code in codes:
        z = inputs[code] + h @ inner
        gates, new = 1 / (1 + np.exp(-z[:, : 3 * n])), np.tanh(z[:, 3 * n :])
        before, was = h, c
        c = gates[:, n : 2 * n] * c + gates[:, :n] * new
        squashed = np.tanh(c)
        h = gates[:, 2 * n :] * squashed
        kept.append((before, was, gates, new, squashed, h))
    return np.stack([k[-1] for k in kept]), kept


def unread(codes, inputs, inner, kept, slope):
    """Gradients of ``inputs`` and ``inner`` from the gradient of the states."""
    n = inner.shape[0]
    slopes = np.empty((len(codes), codes.shape[1], 4 * n), inputs.dtype)
    to_inner = np.zeros_like(inner)
    later = later_c = 0.0
    for t in range(len(codes) - 1, -1, -1):
        before, was, gates, new, squashed, _ = kept[t]
        put, keep, out = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        dh = slope[t] + later
        dc = dh * out * (1 - squashed**2) + later_c
        dgates = np.concatenate([dc * new, dc * was, dh * squashed], axis=1) * gates * (1 - gates)
        dz = slopes[t]
        dz[:, : 3 * n], dz[:, 3 * n :] = dgates, dc * put * (1 - new**2)
        to_inner += before.T @ dz
        later, later_c = dz @ inner.T, dc * keep
    present = np.eye(len(inputs), dtype=inputs.dtype)[codes.ravel()]
    return present.T @ slopes.reshape(-1, 4 * n), to_inner


@dataclass
class Tagger:
    """Trained weights. Names: ``left`` reads forwards, ``right`` backwards."""

    left_inputs: np.ndarray
    left_inner: np.ndarray
    right_inputs: np.ndarray
    right_inner: np.ndarray
    votes: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: list[np.ndarray]) -> np.ndarray:
        """Tags of texts, given as rows of character classes; the texts' tags follow each other.

        Each text is cut into overlapping windows of its own, so its tags don't depend on the other texts.
        Where two windows overlap, their votes are joined, and the decoded windows meet at a character that
        both tag alike. Windows without such a character are decoded again as one sequence.
        """
        sizes, stride = np.array([len(t) for t in texts]), WINDOW - SHARED
        counts = np.maximum(1, -((SHARED - sizes) // stride))
        text = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
        starts = (np.cumsum(sizes) - sizes)[text] + number * stride
        lengths = np.minimum(WINDOW, sizes[text] - number * stride)
        codes = np.concatenate([*texts, np.zeros(1, np.uint8)])

        order = np.argsort(-lengths, kind="stable")  # windows that are read side by side are about equally long
        groups = np.array_split(order, -(-len(order) // WIDTH))
        votes = [self.emissions(codes, starts[g], lengths[g]) for g in groups]
        place = {window: (part, at) for group, part in zip(groups, votes) for at, window in enumerate(group.tolist())}

        def column(window: int) -> np.ndarray:
            part, at = place[window]
            return part[:, :, at]

        after = np.flatnonzero(number)  # windows that go on with a text
        nearer = np.linspace(0, 1, SHARED, dtype=np.float32)[:, None]
        for window in after:
            left, right = column(window - 1)[stride:WINDOW], column(window)[:SHARED]
            left[:] = right[:] = left + (right - left) * nearer

        tags = np.zeros((WINDOW, len(text)), np.uint8)
        for group, part in zip(groups, votes):
            open_ = np.flatnonzero(self.undecided(part))
            if len(open_):
                found = self.decode(np.ascontiguousarray(part[:, :, open_]))[:WINDOW]
                tags[: len(found), group[open_]] = found
        alike = lambda: tags[stride:, after - 1] == tags[:SHARED, after]
        tied = after[~alike().any(axis=0)]
        for run in np.split(tied, np.flatnonzero(np.diff(tied) > 1) + 1) if len(tied) else ():
            whole = [column(run[0] - 1)[:WINDOW], *(column(w)[SHARED : lengths[w]] for w in run)]
            found = self.decode(np.concatenate(whole)[:, :, None])[:, 0]
            for i, window in enumerate([run[0] - 1, *run]):
                tags[: lengths[window], window] = found[i * stride :][: lengths[window]]

        begin, end = np.zeros(len(text), int), lengths.copy()
        central = SHARED - np.abs(np.arange(SHARED) - SHARED // 2)
        begin[after] = (alike() * central[:, None]).argmax(axis=0)
        end[after - 1] = begin[after] + stride
        time = np.arange(WINDOW)
        return tags.T[(time >= begin[:, None]) & (time < end[:, None])]

    def undecided(self, emissions: np.ndarray) -> np.ndarray:
        """Windows in which the best tags may be others than all zero.

        Leaving tag zero for m characters changes m + 1 transitions. If the votes against it at every
        character outweigh the best gain of two transitions, no such detour pays.
        """
        gain = float(self.transitions.max() - self.transitions[0, 0])
        return (emissions[:, 1:].max(axis=1) - emissions[:, 0]).max(axis=0) + 2 * gain >= 0

    def emissions(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Votes (time, tag, window) for windows of a row of character classes.

        Both directions start afresh in each window. Behind its end, at least one character is surely untagged.
        """
        n, size, steps = UNITS, len(starts), int(lengths.max()) + 1
        inside = np.arange(steps)[:, None] < lengths
        signs = codes[np.where(inside, starts + np.arange(steps)[:, None], -1)]
        total = np.zeros((steps, self.votes.shape[1], size), np.float32)
        total += self.votes[-1][:, None].astype(np.float32)
        halves = np.repeat(np.float32([0.5, 1]), [3 * n, n])  # a sigmoid is a tanh of half the input
        shortest = int(lengths.min())
        for inputs, inner, votes, order in (
            (self.left_inputs, self.left_inner, self.votes[:n], range(steps)),
            (self.right_inputs, self.right_inner, self.votes[n : 2 * n], range(steps - 1, -1, -1)),
        ):
            table = np.ascontiguousarray((inputs * halves).T, np.float32)
            weights = np.ascontiguousarray((inner * halves).T, np.float32)
            votes = np.ascontiguousarray(votes.T, np.float32)
            h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
            z, picked = np.empty((4 * n, size), np.float32), np.empty((4 * n, size), np.float32)
            gates, new = z[: 3 * n], z[3 * n :]
            for t in order:
                np.matmul(weights, h, out=z)
                np.take(table, signs[t], axis=1, out=picked, mode="clip")
                z += picked
                np.tanh(z, out=z)
                gates *= 0.5
                gates += 0.5
                c *= gates[n : 2 * n]
                new *= gates[:n]
                c += new
                np.tanh(c, out=h)
                h *= gates[2 * n :]
                total[t] += votes @ h
                if t >= shortest:
                    h *= inside[t]
                    c *= inside[t]
        np.copyto(total, np.float32(-1e4), where=~inside[:, None])
        np.copyto(total[:, 0], np.float32(0), where=~inside)
        return total

    def decode(self, votes: np.ndarray) -> np.ndarray:
        """The best tags (time, window) by the Viterbi algorithm. The votes are overwritten by its scores."""
        moves = self.transitions.astype(np.float32)
        now, other = np.empty_like(votes[0]), np.empty_like(votes[0])
        for before, best in zip(votes, votes[1:]):
            np.add(before[0], moves[0][:, None], out=now)
            for kind in range(1, len(moves)):
                np.add(before[kind], moves[kind][:, None], out=other)
                np.maximum(now, other, out=now)
            best += now
        tags = np.empty((len(votes), votes.shape[2]), np.uint8)
        tags[-1] = votes[-1].argmax(axis=0)
        for t in range(len(votes) - 1, 0, -1):
            np.take(moves, tags[t], axis=1, out=now, mode="clip")
            now += votes[t - 1]
            top, at = now[0], tags[t - 1]
            at[:] = 0
            for kind in range(1, len(moves)):
                np.copyto(at, kind, where=now[kind] > top)
                np.maximum(top, now[kind], out=top)
        return tags


def train(sentences, classes: int, kinds: int, seed: int = 5) -> Tagger:
    """Trains on what ``sentences(random, n)`` makes: classes and tags, each (time, sentence)."""
    random = np.random.default_rng(seed)
    n = UNITS
    weights = [
        random.normal(scale=0.3, size=(classes, 4 * n)),
        random.normal(scale=0.3, size=(n, 4 * n)),
        random.normal(scale=0.3, size=(classes, 4 * n)),
        random.normal(scale=0.3, size=(n, 4 * n)),
        random.normal(scale=0.3, size=(2 * n + 1, kinds)),
        np.zeros((kinds, kinds)),
    ]
    weights[0][:, n : 2 * n] += 1  # at first, states are rather kept than forgotten
    weights[2][:, n : 2 * n] += 1
    weights = [w.astype(np.float32) for w in weights]
    pool_codes, pool_tags = sentences(random, POOL)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        batch = random.integers(0, POOL, BATCH)
        slopes = gradients(weights, pool_codes[:, batch], pool_tags[:, batch])
        norm = np.sqrt(sum((g**2).sum() for g in slopes))
        rate = RATE * min(1.0, 2.2 * (1 - step / (STEPS + 1)))
        for i, g in enumerate(slopes):  # Adam, with long gradients cut short
            g = g / max(1.0, norm / 5)
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g**2
            weights[i] -= rate * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Tagger(*weights)


def gradients(weights: list[np.ndarray], codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean negative log-likelihood of whole tag sequences."""
    left_inputs, left_inner, right_inputs, right_inner, votes, moves = weights
    n, (steps, size) = UNITS, codes.shape
    forth, kept_forth = read(codes, left_inputs, left_inner)
    back, kept_back = read(codes[::-1], right_inputs, right_inner)
    states = np.concatenate([forth, back[::-1], np.ones((steps, size, 1), forth.dtype)], axis=2)
    scores = states @ votes
    kinds = moves.shape[0]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + softmax_sum(ahead[t - 1][:, :, None] + moves, axis=1)
        s = steps - 1 - t
        behind[s] = softmax_sum(moves + (scores[s + 1] + behind[s + 1])[:, None], axis=2)
    whole = softmax_sum(ahead[-1], axis=1)
    truth = np.eye(kinds, dtype=scores.dtype)[tags]
    to_scores = (np.exp(ahead + behind - whole[:, None]) - truth) / size
    pairs = np.exp(
        ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None] - whole[:, None, None]
    ).sum(axis=(0, 1))
    to_moves = (pairs - np.einsum("tbi,tbj->ij", truth[:-1], truth[1:])) / size
    to_votes = np.einsum("tbs,tbk->sk", states, to_scores)
    to_states = to_scores @ votes.T
    return [
        *unread(codes, left_inputs, left_inner, kept_forth, to_states[:, :, :n]),
        *unread(codes[::-1], right_inputs, right_inner, kept_back, to_states[::-1, :, n : 2 * n]),
        to_votes,
        to_moves,
    ]
