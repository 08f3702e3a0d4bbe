"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from leadlens.llm.components import connected_components
from leadlens.llm.near_copies import near_copies
from tests.llm.conftest import sentence


def _expected(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        grams = [tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
        sets.append(set(grams))
    group = {doc: doc for doc, _ in rows if doc is not None}
    for (a, x), (b, y) in combinations(zip([doc for doc, _ in rows], sets, strict=True), 2):
        if None not in (a, b) and x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if root == high else root for doc, root in group.items()}
    return sorted((doc, len(x), group.get(doc)) for (doc, _), x in zip(rows, sets, strict=True) if doc is not None)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, rows = random.Random(7), []
    for group in range(12):
        words = sentence(group, 90).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(draw.randint(0, 6)):
                edited[draw.randrange(len(edited))] = sentence(draw.random(), 1)
            rows.append((len(rows), " ".join(edited)))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _expected(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_around_the_threshold_of_a_large_group(spark):
    """Many copies lie just beyond the similarity, and some of them are linked by edits they share."""
    draw, rows = random.Random(11), []
    words = sentence("original", 120).split()
    edits = [(place, sentence(place, 1)) for place in range(2, 118, 4)]
    shared = [draw.sample(edits, 6) for _ in range(12)]
    for k in range(200):
        edited = list(words)
        chosen = draw.sample(edits, draw.randint(0, 4)) if k % 2 else draw.choice(shared)
        for place, word in chosen:
            edited[place] = word
        if k % 3 == 0:
            edited[draw.randrange(120)] = sentence(k, 1)
        rows.append((k, " ".join(edited[: 120 - draw.randint(0, 3)])))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    expected = _expected(rows, 3, 85)
    assert len({component for _, _, component in expected}) > 3
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_odd_rows_have_defined_results(odd_documents, no_documents):
    found = near_copies(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: (r.component_id, r.kept) for r in found}
    assert groups[1] == (1, True) and groups[2] == (1, False) and groups[3] == (1, False)
    assert all(groups[k] == (k, True) for k in (4, 5, 6, 7, 8, 9)) and groups[None] == (None, True)
    assert near_copies(no_documents).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 51)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {51: 50}
