"""Repeated passages against a count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np

from leadlens.llm.fm_index import WindowIndex
from leadlens.llm.repeats import remove_repeats
from tests.llm.conftest import sentence


def _expected(rows, window):
    texts = [(text or "").split() for _, text in rows]
    seen = Counter(tuple(t[k : k + window]) for t in texts for k in range(len(t) - window + 1))
    out = []
    for (doc, _), words in zip(rows, texts, strict=True):
        covered = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k : k + window])] > 1:
                covered |= set(range(k, k + window))
        out.append((doc, len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered)))
    return sorted(out)


def test_removed_words_equal_a_count_of_all_windows(spark):
    shared = sentence(0, 45)
    rows = [(k, f"{sentence(k, 30 + k)} {shared if k % 2 else ''} {sentence(k + 100, 25)}") for k in range(20)]
    rows += [(20, "a b " * 40), (21, sentence(3, 33)), (22, rows[2][1]), (23, "x " + sentence(0, 20)), (24, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted(tuple(r) for r in found) == _expected(rows, 20)


def test_split_of_hot_minimizers_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr("leadlens.llm.repeats.MOST_SEGMENTS", 3)
    shared = sentence(0, 60)
    rows = [(k, f"{sentence(k, 30)} {shared} {sentence(k + 100, 30)}") for k in range(12)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted(tuple(r) for r in found) == _expected(rows, 20)


def test_odd_rows_have_defined_results(odd_documents, no_documents):
    found = {(r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(odd_documents).collect()}
    assert {(1, 120, 120), (2, 120, 120), (3, 121, 120), (4, 0, 0), (6, 0, 0), (7, 2, 0), (8, 30_000, 0)} <= found
    assert remove_repeats(no_documents).count() == 0


def test_index_counts_windows():
    draw = np.random.default_rng(5)
    segments = [draw.integers(1, 4, n) for n in draw.integers(6, 30, 60)]
    text = np.concatenate([np.append(s, 0) for s in segments])
    starts = np.cumsum([0, *(len(s) + 1 for s in segments[:-1])])
    counts, _ = WindowIndex(text, 6).occurrences(starts, np.array([len(s) - 5 for s in segments]))
    windows = [tuple(s[k : k + 6]) for s in segments for k in range(len(s) - 5)]
    assert counts.tolist() == [Counter(windows)[w] for w in windows]
