"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams that occur in both (a blended-spectrum
presence kernel, n from 1 to 4, over hashed n-grams of UTF-8 bytes). A few training texts serve
as landmarks; the Nyström method turns kernel values against them into coordinates, and kernel
ridge regression learns one scorer for each language against the rest.

The kernel is an inner product of presence vectors, so the landmarks' weights can be summed per
n-gram once. Whole batches of texts are then scored by one matrix product, and a text costs the
same however many landmarks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text import LOWER, chunks, string_bytes

#: Lengths of n-grams in bytes, and slots that they are hashed to.
LONGEST, SLOT_BITS = 4, 15
#: Training texts over all languages, and those among them that are landmarks, at most about.
SAMPLE, LANDMARKS = 6_000, 600
RIDGE = 1e-3
#: Texts scored by one matrix product, and bytes of them whose n-grams are taken at a time.
ROWS, PIECE = 128, 1 << 20
UNKNOWN = "und"
#: Runs of anything but letters count as one blank.
FOLDED = LOWER.copy()
FOLDED[:0x80][~np.isin(np.arange(0x80), [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)])] = 0x20


class LanguageModel(NamedTuple):
    """The learnt languages and, for each slot, its weight in each language's scorer."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in each of the texts that lie one after another in `data`."""
    n = len(bounds) - 1
    found = np.zeros((n, 1 << SLOT_BITS), np.float32)
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
    folded = FOLDED[data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 0x20) | (folded[:-1] != 0x20) | (text[1:] != text[:-1])
    folded, text = folded[keep], text[keep]
    for start in range(0, len(folded), PIECE):
        part = slice(start, start + PIECE + LONGEST - 1)
        letters, owner = folded[part].astype(np.uint32), text[part]
        gram = letters
        for size in range(1, LONGEST + 1):
            if size > 1:
                gram = (gram[:-1] << np.uint32(8)) | letters[size - 1 :]
            slots = ((gram + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
            inside = owner[size - 1 :] == owner[: len(gram)]
            found[owner[: len(gram)][inside], slots[inside]] = 1
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that long texts don't resemble everything."""
    return found / np.sqrt(np.maximum(1, found.sum(axis=1, keepdims=True)))


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return scaled(np.unpackbits(bits, axis=1).astype(np.float32))


def fit_kernel(bits: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """One-versus-rest kernel ridge regression, with every k-th text as landmark.

    `bits` holds the texts' presence vectors, eight slots to a byte.
    """
    names = sorted(set(languages))
    marks = _unpacked(bits[:: -(-len(bits) // landmarks)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    to_coordinates = vectors[:, solid] / np.sqrt(values[solid])
    kernel = np.concatenate([_unpacked(bits[i : i + ROWS]) @ marks.T for i in range(0, len(bits), ROWS)])
    z = kernel @ to_coordinates
    y = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # each language weighs the same, however many texts it has
    weight = 1 / np.array([languages.count(name) for name in names])[np.searchsorted(names, languages)] / len(names)
    centre, level = weight @ z, weight @ y
    z, y = z - centre, y - level
    fitted = np.linalg.solve((z * weight[:, None]).T @ z + RIDGE * np.eye(z.shape[1]), (z * weight[:, None]).T @ y)
    return LanguageModel(names, (marks.T @ (to_coordinates @ fitted)).astype(np.float32), level - centre @ fitted)


def _columns(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(*more, F.col("text").cast("string").alias("text"))


def fit_languages(documents: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from documents with `text` and `lang`; rows without either, or without letters, are ignored.

    About `sample` texts are used, the same number of each language where there are so many, chosen
    by a hash of the text. Languages are counted over all documents, and their number is taken
    to be small. Nothing to learn from gives a model that knows no language.
    """
    known = _columns(documents, F.col("lang").cast("string").alias("lang")).where("lang is not null")
    known = known.where(F.col("text").rlike(r"\p{L}"))
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, sample / len(counts) / n)))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(1))
            for i in range(0, batch.num_rows, ROWS):
                j = min(i + ROWS, batch.num_rows)
                found = presence(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                packed = [row.tobytes() for row in np.packbits(found > 0, axis=1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(packed)], ["lang", "bits"])

    chosen = known.where(place < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    rows = chosen.mapInArrow(bits, "lang string, bits binary").orderBy(F.xxhash64("bits"), "lang").toArrow()
    found = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    return fit_kernel(found, rows.column(0).to_pylist(), landmarks)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text. Takes `doc_id` and `text`; other columns are ignored.

    Returns one row for each input row: `doc_id`, `lang_pred` and `score` (0 to 1, the winner's
    share among all languages). A text that is null or has no letter gets `und` and score 0, as
    does every text under a model that knows no language.
    """
    names = np.array(model.languages, object)
    # the last column counts a text's n-grams, for its vector's length
    weights = np.concatenate([model.weights, np.ones((len(model.weights), 1), np.float32)], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(False)
            data, bounds = string_bytes(batch.column(1))
            predicted = np.full(batch.num_rows, UNKNOWN, object)
            scores = np.zeros(batch.num_rows)
            for start, end in chunks(bounds) if len(names) else ():
                for i in range(start, end, ROWS):
                    j = min(i + ROWS, end)
                    found = presence(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                    sums = found @ weights
                    values = sums[:, :-1] / np.sqrt(np.maximum(1, sums[:, -1:])) + model.intercepts
                    odds = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
                    mine = lettered[i:j]
                    predicted[i:j][mine] = names[values.argmax(axis=1)][mine]
                    scores[i:j][mine] = (1 / odds.sum(axis=1))[mine]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(predicted, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    texts = _columns(documents, F.col("doc_id").cast("long").alias("doc_id"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
