"""Packing documents into sequences by bin completion.

Only the number of pieces of each length matters for the plan, so the search works on at most
as many numbers as a sequence has tokens, however many documents there are. It takes the
largest length left, enumerates fillings of the rest of its sequence that no other filling
dominates, and repeats the chosen one as often as the counts allow. Branches whose waste
can't beat the best plan so far are cut; the first plan comes from best-fit decreasing. Small
parts of the plan are then searched again. The plan is a short list of patterns; pieces find
their place by their rank among those of equal length, which Spark computes in parallel.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.tables import shuffle_width, stored
from leadlens.llm.tokens import encoder, tokenizer_definition

#: A pattern: lengths in one sequence, largest first, and how many sequences have it.
Pattern = tuple[tuple[int, ...], int]
#: Fillings tried for one largest length, and steps of the search as a whole.
FILLINGS, SEARCH_STEPS = 6, 10_000
#: Rounds of mending a plan, steps of the search in each, and sequences of either kind taken apart.
MENDING_ROUNDS, MENDING_STEPS, MENDED = 400, 300, 8


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing; equal sequences are moved together."""
    groups: dict[int, list[list]] = {}  # by room left: patterns and how many sequences have them
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                room, (pattern, times) = capacity, ((), left)
            else:
                room = rooms[k]
                pattern, times = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[k]
            moved = min(times, left)
            for rest, filled, n in ((room, pattern, times - moved), (room - length, (*pattern, length), moved)):
                if n:
                    if rest not in groups:
                        insort(rooms, rest)
                    groups.setdefault(rest, []).append([filled, n])
            left -= moved
    return [(tuple(pattern), n) for found in groups.values() for pattern, n in found]


def _reachable(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For each k, the sums up to `room` that the first k lengths can make, as the bits of a number."""
    sums, mask = [1], (1 << (room + 1)) - 1
    for length in lengths:
        made, left, step = sums[-1], min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at once, then the rest
            step = min(step, left)
            made |= made << (step * length) & mask
            left -= step
            step *= 2
        sums.append(made)
    return sums


def fillings(lengths: list[int], counts: dict[int, int], room: int, most_waste: int) -> list[tuple[int, ...]]:
    """Ways to fill `room` with lengths on hand, fullest first, then those with the largest pieces.

    `lengths` ascends. For each largest piece only a filling with the least waste is looked at;
    the others with that piece are dominated by it.
    """
    lengths = lengths[: bisect_right(lengths, room)]
    lengths = [length for length in lengths if counts[length]]
    sums = _reachable(lengths, counts, room)
    best = sums[-1].bit_length() - 1
    if not best:
        return [()] if room <= most_waste else []
    choices = []
    for k in range(len(lengths) - 1, -1, -1):
        length = lengths[k]
        smaller = sums[k] & ((1 << (room - length + 1)) - 1)
        choices.append((room - length - (smaller.bit_length() - 1), k))
        if len(choices) >= FILLINGS and choices[-1][0] == room - best:
            break
    found = []
    top = len(lengths)
    for total, k in [(best, top)] + [(room - waste, k) for waste, k in sorted(choices, key=lambda c: (c[0], -c[1]))[:FILLINGS]]:
        chosen: list[int] = []
        if k < top:
            chosen.append(lengths[k])
            total -= lengths[k]
        while total:
            k -= 1
            # as many of the largest length as leave a sum that the smaller ones can make
            copies = min(counts[lengths[k]], total // lengths[k])
            while copies and not sums[k] >> (total - copies * lengths[k]) & 1:
                copies -= 1
            chosen += [lengths[k]] * copies
            total -= copies * lengths[k]
        if room - sum(chosen) <= most_waste and tuple(chosen) not in found:
            found.append(tuple(chosen))
    return sorted(found, key=lambda pieces: room - sum(pieces))[:FILLINGS]


def complete(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """A plan with as few sequences as is found; the lower bound ends the search at once.

    What the search leaves is mended in rounds: a few sequences with room and a few full ones are
    taken apart and their pieces packed anew. The new ones stay unless they are more, or their room
    is spread thinner.
    """
    bins = Counter[tuple[int, ...]]()
    for pattern, times in search(counts, capacity, SEARCH_STEPS):
        bins[pattern] += times
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    draw = random.Random(0)
    room = lambda patterns: sum((capacity - sum(pattern)) ** 2 for pattern in patterns)
    for _ in range(MENDING_ROUNDS):
        if bins.total() <= least:
            break
        picked = []
        for full in (False, True):
            some = [pattern for pattern in bins if (sum(pattern) == capacity) == full]
            picked += draw.sample(some, min(len(some), MENDED))
        pieces = Counter(length for pattern in picked for length in pattern)
        anew = Counter[tuple[int, ...]]()
        for pattern, times in search(pieces, capacity, MENDING_STEPS):
            anew[pattern] += times
        if (anew.total(), -room(anew.elements())) <= (len(picked), -room(picked)):
            bins = bins - Counter(picked) + anew
    return list(bins.items())


def search(counts: dict[int, int], capacity: int, most_steps: int) -> list[Pattern]:
    """Depth-first search over fillings for the largest piece left, from best-fit as first plan."""
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    if fewest <= least:
        return best
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan: list[Pattern] = []
    steps = 0

    def take(pattern: tuple[int, ...], times: int) -> None:
        for length in pattern:
            left[length] -= times
            if not left[length]:
                del left[length]
                lengths.pop(bisect_left(lengths, length))

    def give(pattern: tuple[int, ...], times: int) -> None:
        for length in pattern:
            if length not in left:
                left[length] = 0
                insort(lengths, length)
            left[length] += times

    # depth-first over choices kept on a stack of its own: patterns may number thousands
    stack: list[list] = []
    waste = used = 0
    while True:
        steps += 1
        allowed = (fewest - 1) * capacity - total - waste
        if not lengths:
            if used < fewest:
                best, fewest = list(plan), used
            choices: list[tuple[int, ...]] = []
        elif allowed < 0:
            choices = []
        else:
            top = lengths[-1]
            left[top] -= 1
            choices = [(top, *rest) for rest in fillings(lengths, left, capacity - top, allowed)]
            left[top] += 1
        if fewest <= least or steps >= most_steps:
            return best
        stack.append([choices, 0])
        while stack and stack[-1][1] >= len(stack[-1][0]):
            stack.pop()
            if not stack:
                return best
            pattern, times = plan.pop()
            give(pattern, times)
            waste -= times * (capacity - sum(pattern))
            used -= times
        found, k = stack[-1]
        stack[-1][1] += 1
        pattern = found[k]
        times = min(left[length] // pattern.count(length) for length in set(pattern))
        unused = capacity - sum(pattern)
        if unused:
            times = max(1, min(times, allowed // unused))
        take(pattern, times)
        plan.append((pattern, times))
        waste += times * unused
        used += times


class Places:
    """Where the pieces of each length go, by rank."""

    def __init__(self, patterns: list[Pattern]):
        taken: dict[int, int] = {}
        rows, base = [], 0
        for pattern, times in patterns:
            at = 0
            for length in pattern:
                rank = taken.get(length, 0)
                rows.append((length, rank, base, at))
                taken[length] = rank + times
                at += length
            base += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.keys = (table[:, 0] << 44) + table[:, 1]
        self.ranks, self.bases, self.offsets = table[:, 1], table[:, 2], table[:, 3]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces of these lengths and ranks."""
        k = np.searchsorted(self.keys, (lengths << 44) + ranks, side="right") - 1
        return self.bases[k] + ranks - self.ranks[k], self.offsets[k]


def cut(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens; only the first piece of a document may be shorter."""
    definition, end = tokenizer_definition(tokenizer_path), np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                size = len(ids) // 4
                at = 0
                for piece in range(-(-size // capacity)):
                    to = size - (-(-size // capacity) - piece - 1) * capacity
                    rows.append((doc_id, piece, at, to - at, zlib.crc32(ids[4 * at : 4 * to])))
                    at = to
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a `sequence_id` and an `offset`; the sequences have no gaps.

    Needs `length` (1 to `capacity`), `doc_id`, `piece` and `start`; further columns are kept.
    """
    slices = shuffle_width(pieces)
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    counts = stored(dealt.groupBy("length", "slice").agg(F.count("*").alias("n")), "lengths")
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(complete(totals, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("length", "slice", F.coalesce(before, F.lit(0)).alias("base"))
    own = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start"))
    ranked = dealt.withColumn("rank", own).join(bases, ["length", "slice"])
    ranked = ranked.select(*pieces.columns, (F.col("base") + F.col("rank") - 1).alias("rank"))
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(names.index("length")).to_numpy()
            sequence, offset = places.find(lengths.astype(np.int64), batch.column(batch.num_columns - 1).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names)

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return ranked.mapInArrow(run, T.StructType([*pieces.schema.fields, *added]))


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode whole texts and pack them into as few sequences as the search finds.

    Takes `doc_id` and `text`. A null or empty text is the end id alone. Returns for each
    piece `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`. Rows
    that repeat a doc_id are packed one by one; without documents the result has no rows.
    """
    return pack(stored(cut(documents, tokenizer_path, end_id, capacity), "pieces"), capacity)
