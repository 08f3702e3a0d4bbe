"""Range asymmetric numeral systems over NumPy lanes.

Symbols are coded with static frequencies that add up to a power of two. A block is dealt
out over many lanes, each with a state of its own below 2**52, and all lanes share one stream of
32-bit words: a step codes one symbol in every lane at once. The states at checkpoints are
kept, so that a decoder can start at any of them, and each stretch between two checkpoints
has a checksum.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

#: The frequencies of a table add up to 2**SCALE_BITS.
SCALE_BITS = 18
#: A state lies in [2**20, 2**52) and takes in or gives off 32 bits at a time to stay there.
#: Doubles hold such numbers exactly, and the quotient of two never rounds up to a whole number.
LOWEST, STATE_BITS, WORD_BITS = 1 << 20, 52, 32
MAX_LANES = 1024
#: Symbols between two checkpoints.
STRETCH = 1 << 18


class Block(NamedTuple):
    """A coded run of symbols. Row k of `states` and `offsets` belongs to checkpoint k."""

    length: int
    lanes: int
    states: bytes
    offsets: list[int]
    checksums: list[int]
    payload: bytes


class Table:
    """Frequencies shared by blocks, with what coding and decoding look up."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.frequencies)[:-1]))
        if int(self.frequencies.sum()) != 1 << SCALE_BITS:
            raise ValueError("the frequencies don't add up to the scale")

    @staticmethod
    def of(symbols: np.ndarray) -> Table:
        """Scale the counts of symbols; every symbol that occurs gets at least one part."""
        counts = np.bincount(symbols)
        present = np.flatnonzero(counts)
        if len(present) > 1 << SCALE_BITS:
            raise ValueError(f"a table holds at most {1 << SCALE_BITS} symbols")
        spare = (1 << SCALE_BITS) - len(present)
        share = counts[present] * (spare / counts.sum())
        parts = np.floor(share).astype(np.int64)
        short = spare - int(parts.sum())
        parts[np.argsort(parts - share, kind="stable")[:short]] += 1
        out = np.zeros(len(counts), np.int64)
        out[present] = parts + 1
        return Table(out)

    def symbols(self) -> np.ndarray:
        """The symbol of each slot."""
        return np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies)


def _lanes(n: int) -> int:
    lanes = 1
    while lanes < MAX_LANES and lanes * 128 <= n:
        lanes *= 2
    return lanes


def encode(symbols: np.ndarray, table: Table) -> Block:
    """Code symbols, last row first, as decoding runs the other way."""
    n, lanes = len(symbols), _lanes(len(symbols))
    rows, step = -(-n // lanes), STRETCH // lanes
    frequencies, starts = table.frequencies[symbols], table.starts[symbols]
    limits, divisors = frequencies << (STATE_BITS - SCALE_BITS), frequencies.astype(np.float64)
    state = np.full(lanes, LOWEST, np.int64)
    out, kept, sizes = [], [], []
    for row in range(rows - 1, -1, -1):
        a, b = row * lanes, min(row * lanes + lanes, n)
        x = state[: b - a]
        full = np.flatnonzero(x >= limits[a:b])
        words = x[full]
        x[full] = words >> WORD_BITS
        words = words.astype(np.uint32)
        quotient = (x / divisors[a:b]).astype(np.int64)
        # x - quotient * frequency is the remainder
        x += quotient * ((1 << SCALE_BITS) - frequencies[a:b]) + starts[a:b]
        out.append(words)
        sizes.append(len(words))
        if row % step == 0:
            kept.append(state.copy())
    before = np.concatenate(([0], np.cumsum(sizes[::-1])))
    return Block(
        n,
        lanes,
        np.array(kept[::-1], np.int64).tobytes(),
        before[:-1:step].tolist() if rows else [],
        [zlib.crc32(symbols[a : a + STRETCH].astype("<u4")) for a in range(0, n, STRETCH)],
        np.concatenate(out[::-1]).tobytes() if out else b"",
    )


def decode(block: Block, table: Table, slots: np.ndarray, stretches: range | None = None) -> np.ndarray:
    """Symbols of the given stretches, all by default; each is checked against its checksum."""
    lanes, step = block.lanes, STRETCH // block.lanes
    states = np.frombuffer(block.states, np.int64).reshape(-1, lanes)
    words = np.frombuffer(block.payload, np.uint32).astype(np.int64)
    parts = []
    for k in stretches if stretches is not None else range(len(states)):
        state, at = states[k].copy(), block.offsets[k]
        size = min(STRETCH, block.length - k * STRETCH)
        out = np.empty(size, np.uint32)
        for a in range(0, size, lanes):
            b = min(a + lanes, size)
            x = state[: b - a]
            slot = x & ((1 << SCALE_BITS) - 1)
            symbol = slots[slot]
            x = table.frequencies[symbol] * (x >> SCALE_BITS) + slot - table.starts[symbol]
            low = np.flatnonzero(x < LOWEST)
            if at + len(low) > len(words):
                raise ValueError(f"stretch {k} of a block is damaged")
            x[low] = (x[low] << WORD_BITS) | words[at : at + len(low)]
            at += len(low)
            state[: b - a] = x
            out[a:b] = symbol
        if zlib.crc32(out.astype("<u4")) != block.checksums[k]:
            raise ValueError(f"stretch {k} of a block is damaged")
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
