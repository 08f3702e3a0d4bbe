"""Fill-in-middle documents, held as seekable compressed text.

A text is kept as independent Zstandard frames with the running count of the units (runs of
letters, or single other characters) that begin in each. To cut a text after so many units,
only the frame that holds the cut is decompressed; the frames between two cuts are moved as
they are. The rearranged document is a row of frames again: put one after another they are an
ordinary `.zst` file, and a digest or a reader streams them without holding the whole text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A frame holds at most so many characters.
FRAME_CHARS = 1 << 16
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
LETTERS = re.compile(r"[A-Za-z]+")
PLAIN, PSM, SPM = "plain", "psm", "spm"


class Markers(NamedTuple):
    """What stands before the three parts of a rearranged document."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


_pack = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
_unpack = zstandard.ZstdDecompressor().decompress


class SeekableText:
    """Frames of a text, with the units and characters before each frame."""

    def __init__(self, text: str, frame_chars: int = FRAME_CHARS):
        self.frames: list[bytes] = []
        self.units, self.chars = [0], [0]
        self.rests: list[int] = []  # characters at a frame's start that belong to a unit begun earlier
        for at in range(0, len(text), frame_chars):
            part = text[at : at + frame_chars]
            run = LETTERS.match(part) if at and LETTERS.match(text[at - 1]) else None
            self.frames.append(_pack(part.encode()))
            self.rests.append(run.end() if run else 0)
            self.units.append(self.units[-1] + len(UNIT.findall(part)) - (run is not None))
            self.chars.append(self.chars[-1] + len(part))

    def char_of(self, unit: int) -> int:
        """The character at which a unit begins; the text's length for the unit after the last."""
        if unit >= self.units[-1]:
            return self.chars[-1]
        k = bisect_right(self.units, unit) - 1
        begun = UNIT.finditer(_unpack(self.frames[k]).decode(), self.rests[k])
        return self.chars[k] + next(islice(begun, unit - self.units[k], None)).start()

    def between(self, start: int, end: int) -> Iterator[bytes | str]:
        """The characters from start to end: whole frames as they are, cut ones as text."""
        for k in range(max(0, bisect_right(self.chars, start) - 1), len(self.frames)):
            low, high = self.chars[k], self.chars[k + 1]
            if low >= end:
                return
            if start <= low and high <= end:
                yield self.frames[k]
            else:
                yield _unpack(self.frames[k]).decode()[max(0, start - low) : end - low]


def _joined(parts: Iterable[bytes | str]) -> list[bytes]:
    """Frames of a row of frames and texts; neighbouring texts share one."""
    frames, loose = [], []
    for part in [*parts, b""]:
        if isinstance(part, str):
            loose.append(part)
            continue
        if any(loose):
            frames.append(_pack("".join(loose).encode()))
        loose = []
        if part:
            frames.append(part)
    return frames


def rearrange(text: SeekableText, first: int, second: int, form: str, markers: Markers) -> list[bytes]:
    """Frames of the document whose middle lies between two characters."""
    prefix = [markers.prefix, *text.between(0, first)]
    middle = [markers.middle, *text.between(first, second)]
    suffix = [markers.suffix, *text.between(second, text.chars[-1])]
    return _joined(prefix + suffix + middle if form == PSM else suffix + prefix + middle)


def _find(frames: list[bytes], marker: bytes, start: int) -> int:
    """The byte at which a marker first occurs at or after `start`."""
    low, tail = 0, b""
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if low + size > start:
            data = tail + _unpack(frame)
            found = data.find(marker, max(0, start - low + len(tail)))
            if found >= 0:
                return low - len(tail) + found
            tail = data[max(0, len(data) - len(marker) + 1) :]
        low += size
    raise ValueError(f"no marker {marker!r} in the document")


def _bytes_between(frames: list[bytes], start: int, end: int | None = None) -> Iterator[bytes]:
    low = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if low + size > start and (end is None or low < end):
            yield _unpack(frame)[max(0, start - low) : None if end is None else end - low]
        low += size


def restored(frames: list[bytes], form: str, markers: Markers = Markers()) -> Iterator[bytes]:
    """The UTF-8 bytes of the original text, in order, from a document and its form."""
    if form == PLAIN:
        yield from _bytes_between(frames, 0)
        return
    p, s, m = (marker.encode() for marker in markers)
    lead, follow = (p, s) if form == PSM else (s, p)
    second = _find(frames, follow, len(lead))
    third = _find(frames, m, second + len(follow))
    parts = [(len(lead), second), (second + len(follow), third)]
    prefix, suffix = parts if form == PSM else reversed(parts)
    yield from _bytes_between(frames, *prefix)
    yield from _bytes_between(frames, third + len(m))
    yield from _bytes_between(frames, *suffix)


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    markers: Markers = Markers(),
) -> DataFrame:
    """Move a random middle part of whole texts to their end.

    Takes `doc_id` and `text`; other columns are ignored. Returns one row for each input row:
    `doc_id`, `n` (units), `form`, `prefix_chars`, `middle_chars` (null if plain) and `frames`,
    the document as Zstandard frames of UTF-8 text. Form `psm` is marked prefix, suffix, middle;
    `spm` is suffix, prefix, middle; `plain` is the text itself.

    All draws come from the SHA-256 of `seed:doc_id`, so repeated rows are cut alike; a null
    doc_id is drawn as empty. A null text counts as empty. Empty texts, and texts that already
    hold a marker, stay plain.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                whole = value.as_py() or ""
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
                text = SeekableText(whole)
                n = text.units[-1]
                if not whole or h3 % 100 >= rearranged_percent or any(marker in whole for marker in markers):
                    rows.append((doc_id, n, PLAIN, None, None, text.frames))
                    continue
                form = SPM if h4 % 100 < suffix_first_percent else PSM
                first, second = map(text.char_of, sorted((h1 % (n + 1), h2 % (n + 1))))
                rows.append((doc_id, n, form, first, second - first, rearrange(text, first, second, form, markers)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(FRAMED)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, FRAMED.types, strict=True)], FRAMED.names
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"
    )


FRAMED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("frames", pa.list_(pa.binary())),
    ]
)


def _sha256(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def _from_frames(framed: DataFrame, names: list[str], of) -> DataFrame:
    """The framed documents with text columns made of their frames and form, in place of the frames."""
    kept = [name for name in framed.columns if name not in (*names, "frames")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist()
            found = [of(frames.as_py(), form) for frames, form in zip(batch.column("frames"), forms, strict=True)]
            new = [pa.array([row[k] for row in found], pa.string()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *new], [*kept, *names])

    schema = framed.select(*kept, *(F.lit("").alias(name) for name in names)).schema
    return framed.mapInArrow(run, schema)


def document_texts(framed: DataFrame) -> DataFrame:
    """The result of `fill_in_middle` with the document as `output` in place of its frames."""
    return _from_frames(framed, ["output"], lambda frames, form: (b"".join(_bytes_between(frames, 0)).decode(),))


def document_digests(framed: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """The result of `fill_in_middle` with SHA-256 digests in place of the frames.

    `output_sha256` is that of the document, `restored_sha256` that of the original text as
    rebuilt from the document and its form.
    """
    return _from_frames(
        framed,
        ["output_sha256", "restored_sha256"],
        lambda frames, form: (_sha256(_bytes_between(frames, 0)), _sha256(restored(frames, form, markers))),
    )
