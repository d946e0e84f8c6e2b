"""Double-array tries over phrases of hashed words, walked by numpy at all positions of a text at once."""

from __future__ import annotations

import numpy as np


def _nodes(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie of sorted rows of digits (-1 after the last): for nodes 1, 2, ... the parent and
    the digit that leads there, and for each row the node that ends it. Node 0 is the root."""
    parents, labels = [], []
    at = np.zeros(len(digits), np.int64)
    starts = np.arange(len(digits)) == 0
    nodes = 1
    for digit in digits.T:
        starts = starts | (np.diff(digit, prepend=-1) != 0)
        new = starts & (digit >= 0)
        parents.append(at[new])
        labels.append(digit[new])
        at = np.where(digit >= 0, nodes - 1 + np.cumsum(new), at)
        nodes += int(new.sum())
    return np.concatenate(parents), np.concatenate(labels), at


class PhraseTrie:
    """``phrases`` holds one phrase a row as 64-bit word hashes, zeros after the last word.

    Words are numbered and each number is written as two digits, so a node has few
    possible children. ``base[state] + digit`` is the place of a child, and ``check``
    there names the state that it belongs to."""

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases[phrases != 0])
        self.digit_bits = max(1, (len(self.words).bit_length() + 1) // 2)
        numbers = np.where(phrases != 0, np.searchsorted(self.words, phrases), -1)
        digits = np.empty((len(phrases), 2 * phrases.shape[1]), np.int64)
        digits[:, ::2] = numbers >> self.digit_bits
        digits[:, 1::2] = np.where(numbers < 0, -1, numbers & ((1 << self.digit_bits) - 1))
        order = np.lexsort(digits.T[::-1])
        self.phrases, digits = phrases[order], digits[order]
        parents, labels, ends = _nodes(digits)
        self._place(parents, labels)
        self.phrase_at = np.full(len(self.check), -1, np.int32)
        self.phrase_at[self._places[ends]] = np.arange(len(ends), dtype=np.int32)
        del self._places

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give every node's children free places. Node i + 1 is child ``labels[i]`` of ``parents[i]``;
        edges of a node are neighbours. Nodes with many children get a stretch of their own, the
        others try places at random, the larger ones first."""
        width = 1 << self.digit_bits
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        owners, sizes = parents[first], np.diff(np.append(first, len(parents)))
        wide = sizes > 16
        start = 1 + width * int(wide.sum())
        size = start + 3 * len(parents) + 2 * width
        base = np.zeros(len(parents) + 1, np.int64)
        base[owners[wide]] = 1 + width * np.arange(wide.sum())
        used = np.zeros(size, bool)
        used[0] = True
        claimed = np.zeros(size, np.int64)
        group = np.repeat(np.where(wide, 0, sizes), sizes)
        used[base[parents[group == 0]] + labels[group == 0]] = True
        rng = np.random.default_rng(1)
        for n in range(16, 0, -1):
            edges = np.flatnonzero(group == n)
            while len(edges):
                node, label = parents[edges], labels[edges]
                tried = np.repeat(rng.integers(1, size - width, len(edges) // n), n) + label
                claimed[tried] = node
                fits = (~used[tried] & (claimed[tried] == node)).reshape(-1, n).all(axis=1)
                placed = np.repeat(fits, n)
                used[tried[placed]] = True
                base[node[placed]] = (tried - label)[placed]
                edges = edges[~placed]
        places = np.zeros(len(parents) + 1, np.int64)
        places[1:] = base[parents] + labels
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[places] = base
        self.check[places[1:]] = places[parents]
        self._places = places

    def count(self, text: np.ndarray, starts: np.ndarray | None = None, times: np.ndarray | None = None) -> np.ndarray:
        """How often each row of ``phrases`` occurs in ``text``, word hashes with zeros where phrases must end.
        With ``starts``, only phrases that start there count, each as often as ``times`` says."""
        counts = np.zeros(len(self.phrases), np.int64)
        if not len(self.phrases):
            return counts
        longest = self.phrases.shape[1]
        found = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        numbers = np.concatenate([np.where(self.words[found] == text, found, -1), np.full(longest, -1)]).astype(np.int32)
        at = np.arange(len(text)) if starts is None else starts
        times = np.ones(len(at), np.int64) if times is None else times
        states = np.zeros(len(at), np.int32)
        for level in range(longest):
            word = numbers[at + level]
            known = word >= 0
            at, states, word, times = at[known], states[known], word[known], times[known]
            for shift in (self.digit_bits, 0):
                to = self.base[states] + ((word >> shift) & ((1 << self.digit_bits) - 1))
                alive = self.check[to] == states
                at, states, word, times = at[alive], to[alive], word[alive], times[alive]
            phrase = self.phrase_at[states]
            np.add.at(counts, phrase[phrase >= 0], times[phrase >= 0])
        return counts
