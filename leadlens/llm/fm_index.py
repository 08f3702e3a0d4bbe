"""A compressed full-text index over word numbers.

The Burrows-Wheeler transform of a text is kept in a wavelet matrix: one bit per symbol and
level, packed into 64-bit words with running counts. Backward search finds how often a
sequence occurs by extending it to the left, one symbol at a time. Matching statistics are
capped at a window length: after each step the match is cut back to one word less than the
window, whose range of suffixes is known from marks on the suffix order.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for level in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = ((symbols >> level) & 1).astype(bool)
            packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little")
            words = packed.view(np.uint64)
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))).astype(np.int32)
            self.levels.append((level, words, counts, len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self.first = np.zeros(n_symbols, np.int64)
        every = np.arange(n_symbols)
        self.first = self.rank(every, np.zeros(n_symbols, np.int64))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, words, counts, zeros in self.levels:
            block = positions >> 6
            below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(words[block] & below)
            positions = np.where((symbols >> level) & 1, zeros + ones, positions - ones)
        return positions - self.first[symbols]


class WindowIndex:
    """Full-text index of segments that answers how often windows of a fixed length occur."""

    def __init__(self, text: np.ndarray, window: int):
        """`text` holds numbers from 0 without gaps; 0 ends each segment and is in no window."""
        n = len(text)
        ranks = [text.astype(np.int64)]
        order = np.argsort(ranks[0], kind="stable")
        depth = 1
        while depth < window:
            last = ranks[-1]
            pairs = (last << 32) | np.roll(last, -depth)
            order = np.argsort(pairs, kind="stable")
            ordered = pairs[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
            ranks.append(rank)
            depth *= 2
        self.text = text
        self.bwt = WaveletMatrix(text[order - 1].astype(np.int64), int(text.max()) + 1)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        # suffixes that agree in the first window - 1 words are neighbours and form a group
        differs, at = np.zeros(n, bool), 0
        differs[0] = True
        for level, rank in enumerate(ranks):
            if (window - 1) >> level & 1:
                shifted = np.roll(rank, -at)[order]
                differs[1:] |= shifted[1:] != shifted[:-1]
                at += 1 << level
        group = np.cumsum(differs) - 1
        bounds = np.append(np.flatnonzero(differs), n)
        self.low, self.high = bounds[group], bounds[group + 1]
        self.row = np.empty(n, np.int64)
        self.row[order] = np.arange(n)

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each symbol and go on with those in the range."""
        both = self.bwt.rank(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        start = self.before[symbols]
        return start + both[: len(low)], start + both[len(low) :]

    def occurrences(self, starts: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each window of each segment occurs in the text.

        A segment has its first window at `starts` and `windows` of them in all. Returns the
        counts, segment after segment, and where each segment's counts begin. All segments
        are streamed side by side, from right to left.
        """
        ends = np.cumsum(windows)
        out, begins = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64), ends - windows
        order = np.argsort(-windows, kind="stable")
        starts, begins_, left = starts[order], begins[order], windows[order]
        row = self.row[starts + left]
        low, high = self.low[row], self.high[row]
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, side="left"))
            at = left[:live] - 1 - step
            found, to = self.extend(low[:live], high[:live], self.text[starts[:live] + at])
            out[begins_[:live] + at] = to - found
            low, high = self.low[found], self.high[found]
        return out, begins
