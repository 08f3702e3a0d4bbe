"""Toxic passages as maximum-scoring segments.

Every word has log-odds between toxic and clean documents, under Dirichlet priors that follow
the words' overall frequencies, so rare words weigh little. A linear-time scan finds all
maximal runs of words whose summed log-odds can't be improved by growing or cutting them.
Extreme-value statistics tell how high the best run of a clean text of that length gets by
chance; what a document's runs have above that makes its score.

Words are held in a fixed number of hashed slots, by their whole form and by their opening
letters, so that the model has one size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.samples import bounded_sample
from leadlens.llm.tables import stored
from leadlens.llm.text import LOWER, chunks, string_bytes, words_of

SLOT_BITS, OPENING = 18, 4
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 12_000
#: Total weight of the Dirichlet prior, and what each word costs a run.
PRIOR, DRIFT = 2_000.0, 0.7
#: Log-odds count as far as they exceed so many of their standard deviations.
DEVIATIONS = 2.0
LETTERS = np.ones(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = False


class ToxicityModel(NamedTuple):
    """Word scores by slot, the rate at which chance runs thin out, and the calibration."""

    scores: np.ndarray
    decay: float
    scale: float
    slope: float
    intercept: float


class Passage(NamedTuple):
    first_word: int
    last_word: int
    score: float


def _slots(data: np.ndarray, bounds: np.ndarray):
    """Words with the slots of their whole form and of their opening."""
    lower = LOWER[data]
    words = words_of(lower, bounds, LETTERS)
    opening = words_of(lower, bounds, LETTERS, OPENING).hashes
    shift = np.uint64(64 - SLOT_BITS)
    return words, (words.hashes >> shift).astype(np.int64), (1 << SLOT_BITS) + (opening >> shift).astype(np.int64)


def maximal_segments(positions: list[int], scores: list[float], drift: float) -> list[Passage]:
    """All maximal scoring segments of a sequence (Ruzzo and Tompa, 1999).

    `positions` and `scores` are the positive items; each other item scores minus `drift`.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link
    total, last = 0.0, -1
    for at, score in zip(positions, scores, strict=True):
        total -= drift * (at - last - 1)
        first, before, after = at, total, total + score
        total, last = after, at
        while True:
            # the nearest earlier segment that begins at a lower sum
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((first, at, before, after, k))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [Passage(first, end, after - before) for first, end, before, after, _ in found]


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Shrunk log-odds of words between two count vectors with an informative Dirichlet prior."""
    both = toxic + clean
    prior = PRIOR * (both + 0.01) / (both.sum() + 0.01 * len(both))
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (toxic.sum() + PRIOR - a)) - np.log(b / (clean.sum() + PRIOR - b))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - DEVIATIONS * np.sqrt(1 / a + 1 / b))


def chance_decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(x * score)) = 1, which rules high chance runs."""
    low, high = 0.0, 1.0
    value = lambda x: float(np.sum(shares * np.exp(x * scores)))
    while value(high) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return max(high, 1e-6)


def passages_and_evidence(data: np.ndarray, bounds: np.ndarray, model: ToxicityModel):
    """For each document: significant passages, summed evidence in nats, and byte places of words."""
    words, whole, opening = _slots(data, bounds)
    value = np.maximum(model.scores[whole], model.scores[opening]) - DRIFT
    hits = np.flatnonzero(value > 0)
    cuts = np.searchsorted(hits, words.first)
    for k in range(len(bounds) - 1):
        mine, start = hits[cuts[k] : cuts[k + 1]], words.first[k]
        n = max(1, words.first[k + 1] - start)
        chance = np.log(model.scale * n)
        found, evidence = [], 0.0
        for passage in maximal_segments((mine - start).tolist(), value[mine].tolist(), DRIFT):
            above = model.decay * passage.score - chance
            if above > 0:
                evidence += above
                a, b = words.starts[start + passage.first_word], words.ends[start + passage.last_word]
                found.append((int(a - bounds[k]), int(b - bounds[k]), float(above)))
        yield found, evidence


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slot counts of toxic and clean documents in a partition."""
    counts = np.zeros((2, 2 << SLOT_BITS), np.int64)
    for batch in batches:
        data, bounds = string_bytes(batch.column(0))
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for i, j in chunks(bounds):
            words, whole, opening = _slots(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            toxic = np.repeat(labels[i:j], np.diff(words.first)) == 1
            for slots in (whole, opening):
                counts[0] += np.bincount(slots[toxic], minlength=counts.shape[1])
                counts[1] += np.bincount(slots[~toxic], minlength=counts.shape[1])
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["slot", "toxic", "clean"]
    )


def _logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, lightly held back."""
    x, weights = np.stack([evidence, np.ones(len(evidence))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(2)
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * weights)
    return float(max(weights[0], 1e-3)), float(weights[1])


def model_of(toxic: np.ndarray, clean: np.ndarray) -> ToxicityModel:
    """A model without calibration from the slot counts of both classes."""
    half = 1 << SLOT_BITS
    scores = np.concatenate([log_odds(toxic[:half], clean[:half]), log_odds(toxic[half:], clean[half:])])
    shares = clean[:half] / max(1, clean[:half].sum())
    return ToxicityModel(scores.astype(np.float32), chance_decay(scores[:half] - DRIFT, shares), 0.1, 1.0, 0.0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on documents (`doc_id`, `text`) and labels (`doc_id`, `toxic`).

    At most about `sample` documents of each class are used, so the labels chosen are few
    enough to be sent to every task. Labels other than 0 and 1 are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    parts = [bounded_sample(known.where(F.col("toxic") == label), sample, "doc_id") for label in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    train = stored(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "labelled")
    toxic, clean = np.zeros(2 << SLOT_BITS), np.zeros(2 << SLOT_BITS)
    counts = train.mapInArrow(_count, "slot long, toxic long, clean long").groupBy("slot").sum("toxic", "clean").toArrow()
    slots = counts.column(0).to_numpy()
    toxic[slots], clean[slots] = counts.column(1).to_numpy(), counts.column(2).to_numpy()
    model = model_of(toxic, clean)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(0))
            for i, j in chunks(bounds):
                part = passages_and_evidence(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], model)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([e for _, e in part], pa.float64()), batch.column(1).slice(i, j - i)], ["evidence", "toxic"]
                )

    seen = train.mapInArrow(evidence, "evidence double, toxic int").toArrow()
    if not seen.num_rows:
        return model._replace(intercept=-1.0)
    slope, intercept = _logistic(np.log1p(seen.column(0).to_numpy()), seen.column(1).to_numpy())
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts. Needs `doc_id` and `text`.

    Returns one row for each input row: `doc_id`, `score` (0 to 1) and `passages`, the
    significant toxic passages as byte ranges of the UTF-8 text with their evidence in nats. A
    null or empty text scores as one without toxic words.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_bytes(batch.column(1))
            for i, j in chunks(bounds):
                part = list(passages_and_evidence(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], model))
                x = model.slope * np.log1p(np.array([e for _, e in part])) + model.intercept
                found = [[{"start": a, "end": b, "evidence": e} for a, b, e in hits] for hits, _ in part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(1 / (1 + np.exp(-x))), pa.array(found, kind)],
                    ["doc_id", "score", "passages"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, passages array<struct<start:long,end:long,evidence:double>>")
