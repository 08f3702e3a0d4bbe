"""Quality classifier from weak labels.

Simple heuristics each vote good, bad or nothing on a document. Nobody knows how far each can
be trusted, but where they overlap they agree or not, and expectation-maximisation estimates
from that how often each votes what on good and on bad documents. The resulting probabilities
label a sample, on which a linear scorer over hashed word shapes learns; it scores every
document, also those on which the heuristics say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.samples import bounded_sample
from leadlens.llm.text import chunks, mix, string_bytes, words_of

#: Each heuristic: its name and the values up to which it votes good, and from which bad.
HEURISTICS = {
    "capital letters among letters": (0.15, 0.5),
    "words equal to the one before": (0.03, 0.2),
    "marks other than punctuation among bytes": (0.02, 0.06),
    "words without a letter or digit": (0.05, 0.2),
    "distance of the mean word length from 6 bytes": (3.0, 7.0),
    "exclamation and question marks among bytes": (0.02, 0.08),
}
GOOD, BAD, NOTHING = 0, 1, 2
#: A heuristic is taken to call at most so many good documents bad. Without that bound the two
#: classes may turn into two kinds of bad documents.
FALSE_ALARMS = 0.002
#: Slots of hashed word shapes, and documents that the scorer is fitted on.
SLOTS, SAMPLE = 1024, 6_000

LETTER, UPPER, DIGIT, STOP, MARK = 0, 1, 2, 3, 4
KIND = np.full(256, MARK, np.uint8)
KIND[ord("a") : ord("z") + 1] = LETTER
KIND[0x80:] = LETTER
KIND[ord("A") : ord("Z") + 1] = UPPER
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[[ord(c) for c in ".,;:!?'\"()-"]] = STOP
SHOUT = np.zeros(256, bool)
SHOUT[[ord("!"), ord("?")]] = True


class Measures(NamedTuple):
    """Per document: the heuristics' values and the shares of hashed word shapes."""

    values: np.ndarray
    shapes: np.ndarray | None


def measure(data: np.ndarray, bounds: np.ndarray, shapes: bool) -> Measures:
    """Look at documents that lie one after another in `data`."""
    words = words_of(data, bounds)
    kind = KIND[data]
    run = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    upper, letter = run(kind == UPPER), run(kind <= UPPER)
    solid, mark, shout = run(kind <= DIGIT), run((kind == MARK) & (data > 0x20)), run(SHOUT[data])
    size, count = np.maximum(1, np.diff(bounds)), np.maximum(1, np.diff(words.first))
    whole = lambda total: total[bounds[1:]] - total[bounds[:-1]]
    per_word = lambda flags: (lambda total: total[words.first[1:]] - total[words.first[:-1]])(run(flags))
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    length = words.ends - words.starts
    bare = solid[words.ends] == solid[words.starts]
    values = np.stack(
        [
            whole(upper) / np.maximum(1, whole(letter)),
            per_word(same) / count,
            whole(mark) / size,
            per_word(bare) / count,
            np.abs(per_word(length) / count - 6),
            whole(shout) / size,
        ],
        axis=1,
    )
    if not shapes:
        return Measures(values, None)
    capitals = upper[words.ends] - upper[words.starts]
    capitals = np.where(capitals < 2, capitals, np.where(2 * capitals > length, 3, 2))
    code = KIND[data[words.starts]].astype(np.uint64)
    code = code * np.uint64(8) + KIND[data[words.ends - 1]]
    for part, base in ((capitals, 4), (same, 2), (np.minimum(length, 15) // 3, 8)):
        code = code * np.uint64(base) + part.astype(np.uint64)
    pair = code.copy()
    pair[1:] += code[:-1] * np.uint64(1 << 20) + np.uint64(1 << 50)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first)) * SLOTS
    out = np.zeros((len(bounds) - 1) * SLOTS)
    for codes in (code, pair):
        out += np.bincount(document + (mix(codes) % np.uint64(SLOTS)).astype(np.int64), minlength=len(out))
    return Measures(values, np.sqrt(out.reshape(-1, SLOTS) / (2 * count[:, None])).astype(np.float32))


def votes(values: np.ndarray) -> np.ndarray:
    """Each heuristic's vote on each document, as the digits of one number to base 3."""
    limits = np.array(list(HEURISTICS.values()))
    found = np.where(values >= limits[:, 1], BAD, np.where(values <= limits[:, 0], GOOD, NOTHING))
    return found @ (3 ** np.arange(len(limits)))


def label_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a document with each pattern of votes is bad, by expectation-maximisation.

    Also returns, for each heuristic, how it votes on good and on bad documents.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    bad = np.clip((digits == BAD).any(axis=1), 0.02, 0.98)  # start: anyone's word for it
    behaviour = np.zeros((len(HEURISTICS), 2, 3))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - bad), counts * bad])
        for k in range(len(HEURISTICS)):
            for vote in range(3):
                behaviour[k, :, vote] = weights[:, digits[:, k] == vote].sum(axis=1) + 0.5
        behaviour /= behaviour.sum(axis=2, keepdims=True)
        behaviour[:, 0, BAD] = np.minimum(behaviour[:, 0, BAD], FALSE_ALARMS)
        share = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        odds = np.log(share[1]) - np.log(share[0])
        for k in range(len(HEURISTICS)):
            odds = odds + np.log(behaviour[k, 1, digits[:, k]]) - np.log(behaviour[k, 0, digits[:, k]])
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad, behaviour


class QualityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def fit_scorer(shapes: np.ndarray, bad: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> QualityModel:
    """Logistic regression on probable labels, by accelerated gradient steps."""
    weights = np.zeros(shapes.shape[1] + 1, np.float32)
    x = np.concatenate([shapes, np.ones((len(shapes), 1), np.float32)], axis=1)
    ahead, rate = weights.copy(), 2.0
    for step in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        after = ahead - rate * (x.T @ (p - bad).astype(np.float32) / len(x) + penalty * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return QualityModel(weights[:-1], float(weights[-1]))


def fit_quality(documents: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit a model. Votes are counted over all documents, the scorer learns from `sample` of them."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(0))
            found = [
                votes(measure(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], False).values)
                for i, j in chunks(bounds)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in [np.concatenate(found or [np.zeros(0, int)])]], ["pattern"])

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(0))
            for i, j in chunks(bounds):
                found = measure(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], True)
                rows = [row.astype(np.float16).tobytes() for row in found.shapes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes(found.values)), pa.array(rows, pa.binary())], ["pattern", "shapes"]
                )

    counted = texts.select("text").mapInArrow(vote, "pattern long").groupBy("pattern").count().toArrow()
    patterns = counted.column(0).to_numpy()
    bad, _ = label_patterns(patterns, counted.column(1).to_numpy())
    chosen = bounded_sample(texts, sample, "doc_id").select("text").mapInArrow(shape, "pattern long, shapes binary").toArrow()
    shapes = np.frombuffer(b"".join(chosen.column(1).to_pylist()), np.float16).reshape(-1, SLOTS).astype(np.float32)
    order = np.argsort(patterns)
    at = order[np.searchsorted(patterns[order], chosen.column(0).to_numpy())] if chosen.num_rows else order[:0]
    return fit_scorer(shapes, bad[at])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of the documents with `quality`, the probability that a text is good.

    It replaces a column of that name.     A null or blank text has no shape to speak against it and scores by the intercept alone.
    """
    documents = documents.drop("quality")
    names = [*documents.columns, "quality"]
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(place))
            for i, j in chunks(bounds):
                shapes = measure(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], True).shapes
                bad = shapes @ model.weights + model.intercept
                good = pa.array((1 / (1 + np.exp(np.clip(bad, -30, 30)))).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, good], names)

    schema = documents.select("*", F.lit(0.0).cast("double").alias("quality")).schema
    return documents.mapInArrow(run, schema)
