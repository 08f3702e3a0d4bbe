"""Resampling towards a target corpus against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from leadlens.llm.resampling import resample_towards
from tests.llm.conftest import sentence


def _runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), found


def _expected(rows, goal, percent, longest, buckets, least):
    slot = lambda run: zlib.crc32(run.encode()) % buckets
    runs = [_runs(text, longest) for _, text in rows]
    s = Counter(slot(run) for _, found in runs for run in found)
    t = Counter(slot(run) for text in goal for run in _runs(text, longest)[1])
    n_s, n_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    out = []
    for (doc_id, _), (words, found) in zip(rows, runs, strict=True):
        weight = sum(gain(slot(run)) for run in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, weight + noise, None, words >= least])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in out), key=str)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 60)])
def test_draws_equal_a_plain_version(spark, longest, percent):
    rows = [(k, sentence(k, 15 + k % 9).title().replace(" ", ["-", " \n ", "1 _"][k % 3])) for k in range(150)]
    rows += [(200, None), (201, ""), (202, "?!"), (203, "é Ü\x00ß " * 30), (203, "é Ü\x00ß " * 30), (None, sentence(1, 30))]
    goal = [sentence(k, 40) for k in range(0, 30, 3)] + [None]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place", "2 as score")
    target = spark.createDataFrame([(text,) for text in goal], "text string")
    found = resample_towards(documents, target, percent, longest, buckets=500).collect()
    assert sorted((tuple(row) for row in found), key=str) == _expected(rows, goal, percent, longest, 500, 20)


def test_empty_tables_have_defined_results(odd_documents, no_documents):
    assert resample_towards(no_documents, odd_documents).count() == 0
    assert resample_towards(odd_documents, no_documents).count() == odd_documents.count()
