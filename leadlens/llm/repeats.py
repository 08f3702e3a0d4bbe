"""Removal of passages that repeat anywhere in a corpus.

A window is a run of consecutive words of one document. Every window whose words also start
at another place is found exactly, with full-text indexes over shards of the corpus:

1. Each text is cut where the smallest of its short word sequences changes (minimizers). Equal
   windows have equal minimizers, so they meet in the same shard, and a minimizer that occurs
   once in the corpus can't belong to a repeated window.
2. The segments whose minimizer recurs are sent to their shards, equal segments once, with
   their number. A minimizer with very many different segments is split by whole windows.
3. Each shard builds a compressed full-text index (see `fm_index`), and its segments are
   streamed through backward search, which gives how often each window occurs.
4. The windows found are marked in the documents, and the words that they cover go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.fm_index import WindowIndex
from leadlens.llm.tables import shuffle_width, stored
from leadlens.llm.text import BASE, chunks, mix, string_bytes, window_hashes, words_of

#: Words in a minimizer. Windows must be longer.
MINIMIZER_WORDS = 8
#: A shard is indexed once it holds so many words.
SHARD_WORDS = 1 << 21
#: A minimizer with more different segments is split by whole windows.
MOST_SEGMENTS = 10_000
PLACE_BITS = 24


def _segments(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same minimizer: document, first window, number, key, content."""
    grams = window_hashes(hashes, MINIMIZER_WORDS)
    n = len(hashes) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # the smallest gram of each window, the last of equal ones, by doubling the width compared
    low = np.uint64((1 << PLACE_BITS) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    least, width = (grams & ~low) | (low - (place & low)), 1
    span = window - MINIMIZER_WORDS + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(least) - span + width], least[span - width :])
    windows = np.arange(n)
    chosen = windows + (((low - (least & low)).astype(np.int64) - windows) & int(low))
    doc = np.searchsorted(first, windows, side="right") - 1
    inside = windows + window <= first[doc + 1]
    new = np.ones(n, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new & inside)
    kept = np.concatenate(([0], np.cumsum(inside)))
    stops = np.append(np.flatnonzero(new), n)
    stops = stops[np.searchsorted(stops, starts, side="right")]
    sizes = kept[stops] - kept[starts]
    return doc[starts], starts - first[doc[starts]], sizes, grams[chosen[starts]], _contents(hashes, starts, sizes + window - 1)


def _contents(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of the words of each range."""
    powers = np.full(len(hashes) + 1, BASE, np.uint64)
    powers[0] = 1
    down = np.full(len(hashes) + 1, pow(BASE, -1, 2**64), np.uint64)
    down[0] = 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(powers)[:-1])))
    return mix((total[starts + lengths] - total[starts]) * np.multiply.accumulate(down)[starts] + lengths.astype(np.uint64))


def _scanner(window: int):
    """Segments of every document."""
    names = ["text_key", "doc_id", "start", "windows", "minimizer", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(2))
            for i, j in chunks(bounds):
                words = words_of(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                doc, start, size, key, content = _segments(words.hashes, words.first, window)
                at = pa.array(doc + i)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        pa.array(start.astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names,
                )

    return run


def _fetcher(window: int):
    """Words of the wanted segments of each text; those of hot minimizers window by window."""
    names = ["content", "at", "minimizer", "piece", "windows", "copies", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(0))
            wanted = batch.column(1)
            for i, j in chunks(bounds):
                words = words_of(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                rows: list[tuple] = []
                for k in range(i, j):
                    hashes = words.hashes[words.first[k - i] : words.first[k - i + 1]]
                    for s in wanted[k].as_py():
                        start, n = s["start"], s["windows"]
                        if not s["hot"]:
                            held = hashes[start : start + n + window - 1].tobytes()
                            rows.append((s["content"], 0, s["minimizer"], s["content"], n, s["copies"], held))
                            continue
                        single = window_hashes(hashes[start : start + n + window - 1], window)
                        for at, key in enumerate(single.view(np.int64).tolist()):
                            held = hashes[start + at : start + at + window].tobytes()
                            rows.append((s["content"], at, key, key, 1, s["copies"], held))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names
                )

    return run


def _repeated(pieces: list[tuple[int, int, int, bytes]], window: int) -> pa.RecordBatch:
    """Index a shard's pieces and mark the windows that occur more than once."""
    end = np.zeros(1, np.uint64)
    words = np.concatenate([part for piece in pieces for part in (np.frombuffer(piece[3], np.uint64), end)])
    _, text = np.unique(words, return_inverse=True)  # the end mark stays 0: no word hashes to it
    lengths = np.array([len(piece[3]) // 8 + 1 for piece in pieces])
    windows = np.array([piece[1] for piece in pieces])
    counts, begins = WindowIndex(text, window).occurrences(np.cumsum(lengths) - lengths, windows)
    copied = np.repeat(np.array([piece[2] for piece in pieces]) > 1, windows)
    found = (counts > 1) | copied
    any_ = np.logical_or.reduceat(found, begins)
    marks = [found[a : a + n].tobytes() for a, n in zip(begins[any_].tolist(), windows[any_].tolist(), strict=True)]
    ids = [piece[0] for piece, hit in zip(pieces, any_, strict=True) if hit]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.binary())], ["piece", "marks"])


def _searcher(window: int):
    """Deal the pieces of a partition, sorted by minimizer, to shards and search each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int, int, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for key, *piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != last and size >= SHARD_WORDS:
                    yield _repeated(pieces, window)
                    pieces, size = [], 0
                pieces.append(tuple(piece))
                size, last = size + len(piece[3]) // 8, key
        if pieces:
            yield _repeated(pieces, window)

    return run


def _cleaner(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(1))
            marked = batch.column(2)
            for i, j in chunks(bounds):
                part = data[bounds[i] : bounds[j]]
                words = words_of(part, bounds[i : j + 1] - bounds[i])
                sizes, removed, texts = np.diff(words.first), [], []
                for k in range(i, j):
                    a, b = words.first[k - i], words.first[k - i + 1]
                    keep = np.ones(b - a, bool)
                    if marked[k].is_valid:
                        edges = np.zeros(b - a + 1, np.int64)
                        for s in marked[k].as_py():
                            hits = s["start"] + np.flatnonzero(np.frombuffer(s["marks"], bool))
                            edges[hits] += 1
                            edges[hits + window] -= 1
                        keep = np.cumsum(edges)[:-1] == 0
                    whole = part[bounds[k] - bounds[i] : bounds[k + 1] - bounds[i]].tobytes()
                    kept = whole.split()  # bytes split at the same blanks as words
                    if not keep.all():
                        kept = [word for word, stays in zip(kept, keep.tolist(), strict=True) if stays]
                    removed.append(int(len(keep) - np.count_nonzero(keep)))
                    texts.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i),
                        pa.array(sizes, pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array([text.decode() for text in texts], pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def _digested(clean):
    """The cleaner with each text's SHA-256 in its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in clean(batches):
            digests = [hashlib.sha256(text.as_py().encode()).hexdigest() for text in batch.column(3)]
            columns = [*batch.columns[:3], pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:3], "kept_sha256"])

    return run


def remove_repeats(documents: DataFrame, window: int = 50, digest: bool = False) -> DataFrame:
    """Remove every word that lies in a window of words found at more than one place.

    Takes `doc_id` and `text`. Words are compared as they are; windows are judged on the input,
    and all copies go, the first one too. Returns one row for each input row: `doc_id`,
    `n_words`, `n_removed` and `text` (the words kept, with one blank between), or with
    `digest` its SHA-256 as `kept_sha256`. A null text has no words; texts shorter than a
    window are kept whole; repeated rows repeat each other's windows.
    """
    if window <= MINIMIZER_WORDS:
        raise ValueError(f"a window must have more than {MINIMIZER_WORDS} words")
    text = F.col("text").cast("string")
    source = documents.select(
        F.xxhash64(text).alias("text_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
    )
    scanned = stored(
        source.mapInArrow(
            _scanner(window), "text_key long, doc_id long, start int, windows int, minimizer long, content long"
        ),
        "segments",
    )
    recurring = scanned.groupBy("minimizer").agg(F.count("*").alias("n")).where("n > 1").select("minimizer")
    segments = stored(scanned.join(recurring, "minimizer"), "recurring")
    place = F.struct("text_key", "doc_id", "start", "windows")
    distinct = segments.groupBy("minimizer", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    distinct = stored(distinct.select("minimizer", "content", "copies", "place.*"), "distinct")
    crowded = distinct.groupBy("minimizer").agg(F.count("*").alias("n")).where(F.col("n") > MOST_SEGMENTS)
    wanted = distinct.join(crowded.select("minimizer", F.lit(True).alias("hot")), "minimizer", "left")
    wanted = wanted.groupBy("text_key", F.coalesce("doc_id", F.lit(0)).alias("id")).agg(
        F.collect_list(
            F.struct("start", "windows", "minimizer", "content", "copies", F.coalesce("hot", F.lit(False)).alias("hot"))
        ).alias("wanted")
    )
    keyed = source.withColumn("id", F.coalesce("doc_id", F.lit(0)))
    fetched = stored(
        keyed.join(wanted, ["text_key", "id"])
        .dropDuplicates(["text_key", "id"])  # rows read twice have the same words
        .select("text", "wanted")
        .mapInArrow(
            _fetcher(window),
            "content long, at int, minimizer long, piece long, windows int, copies long, words binary",
        ),
        "pieces",
    )
    columns = ["minimizer", "piece", "windows", "copies", "words"]
    single = F.col("minimizer") == F.col("piece")  # windows of hot minimizers, which may be equal
    equal = fetched.where(single).groupBy("minimizer", "piece").agg(
        F.first("windows").alias("windows"), F.sum("copies").alias("copies"), F.first("words").alias("words")
    )
    pieces = fetched.where(~single).select(columns).union(equal.select(columns))
    shards = pieces.repartition(shuffle_width(documents), "minimizer").sortWithinPartitions("minimizer")
    marks = stored(
        shards.mapInArrow(_searcher(window), "piece long, marks binary"),
        "marks",
    )
    hits = fetched.select("content", "at", "piece").join(marks, "piece")
    hits = segments.select("text_key", "doc_id", "start", "content").join(hits, "content")
    hits = hits.groupBy("text_key", F.coalesce("doc_id", F.lit(0)).alias("id")).agg(
        F.collect_set(F.struct((F.col("start") + F.col("at")).alias("start"), "marks")).alias("marked")
    )
    clean = _cleaner(window)
    found = keyed.join(hits, ["text_key", "id"], "left").select("doc_id", "text", "marked")
    last = "kept_sha256" if digest else "text"
    return found.mapInArrow(
        _digested(clean) if digest else clean, f"doc_id long, n_words long, n_removed long, {last} string"
    )
