"""Importance resampling of documents towards a target corpus.

Texts become runs of words in hashed buckets. How much more often a bucket occurs in the
target than in the documents is its gain; a document weighs the sum of its gains. Adding
Gumbel noise to the weights and taking the highest ones draws documents without replacement
in proportion to their importance, with no pass over the data for each draw.

Words are found by one scan: separators collapse to single blanks, and an overlapped regular
expression with a blank or an end on either side gives every run of n words at once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import shuffle_width, stored

#: Bytes that part words turn into blanks; digits, letters and all non-ASCII text stay, A-Z in lower case.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
BLANKS = regex.compile(rb"  +")
#: Rows of a partition are numbered in the low bits of Spark's row ids.
ROW_BITS = 33


@cache
def run_pattern(n: int):
    """Matches n words with single blanks between them, from one boundary to another."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def folded(text: bytes) -> bytes:
    """The words of a UTF-8 text in lower case, with one blank between them."""
    return BLANKS.sub(b" ", text.translate(FOLDED)).strip(b" ")


def word_runs(words: bytes, longest: int) -> Iterator[bytes]:
    """All runs of 1 to `longest` consecutive words of a folded text, repeats included."""
    for n in range(1, longest + 1):
        for match in run_pattern(n).finditer(words, overlapped=True):
            yield match[0]


def _bucketed(longest: int, buckets: int):
    """Each text's number of words and the buckets of all its runs as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = folded(text.as_py() or b"")
                sizes.append(words.count(b" ") + 1 if words else 0)
                hashes = np.fromiter(map(crc32, word_runs(words, longest)), np.uint32)
                found.append((hashes % np.uint32(buckets)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n_words", "found"]
            )

    return run


def _scanned(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    return texts.mapInArrow(_bucketed(longest, buckets), "doc_id long, n_words long, found binary")


def bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Every partition sends one row of counts at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount(np.frombuffer(found.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = scanned.select("found").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[summed.column(0).to_numpy()] = summed.column(1).to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log-ratio of target and source shares, rounded down."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _scored(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, scores, features = [], [], []
            for doc_id, found in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                at = np.frombuffer(found.as_buffer(), np.uint32)
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))
                features.append(len(at))
                weights.append(int(gains[at].sum()))
                scores.append(weights[-1] + noise)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in (features, weights, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return run


def resample_towards(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw the given share of documents so that their words resemble those of `target`.

    `documents` has `doc_id` and `text`, `target` has `text`; other columns are ignored. Returns
    one row for each document: `doc_id`, `n_features` (runs of words), `weight`, `score` and
    `rank` (from 1 in the order drawn; null if not drawn).

    Documents under `least_words` words aren't drawn and don't count towards the share. A null
    or empty text has no features and weight 0. Ties go to the smaller doc_id; rows that repeat
    a doc_id are drawn as documents of their own, with the same noise. A null doc_id has the
    noise of an empty one and comes last among equals. An empty target weighs all words by their
    rarity in the documents; without documents there are no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    goal = target.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = stored(_scanned(texts, longest_run, buckets), "runs")
    gains = bucket_gains(bucket_counts(scanned, buckets), bucket_counts(_scanned(goal, longest_run, buckets), buckets))
    scored = scanned.mapInArrow(_scored(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long")
    # ranks without a global window: sort in ranges, then add the rows of the ranges before
    order = [F.col("n_words") < least_words, F.desc("score"), F.asc_nulls_last("doc_id")]
    ranged = scored.repartitionByRange(shuffle_width(documents), *order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranged")
    part = F.shiftright("place", ROW_BITS)
    able = F.count_if(F.col("n_words") >= least_words)
    sizes = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n"), able.alias("able")).collect()
    drawn = percent * sum(row.able for row in sizes) // 100
    # one entry for each shuffle partition
    rows = np.zeros(max((row.part for row in sizes), default=0) + 2, np.int64)
    for row in sizes:
        rows[row.part + 1] = row.n
    before = F.lit(np.cumsum(rows).tolist())
    rank = before[part.cast("int")] + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return ranged.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).cast("long").alias("rank"))
