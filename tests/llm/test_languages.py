"""Language identification: held-out accuracy, the kernel's arithmetic and odd rows."""

from __future__ import annotations

import random

import numpy as np

from leadlens.llm.languages import LONGEST, fit_kernel, fit_languages, identify_languages, presence, scaled
from leadlens.llm.text import string_bytes

#: Made-up "languages": each draws its words from letters of its own liking.
LETTERS = {"aa": "aeioulnrst", "bb": "aeioukvzmp", "cc": "äöüeinrsch", "dd": "абвгдежзик"}


def _text(lang, seed, n):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 8))) for _ in range(n))


def test_held_out_texts_are_recognised(spark):
    rows = [(k, lang, _text(lang, k, 3 + k % 60)) for lang in LETTERS for k in range(40 if lang == "dd" else 200)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_languages(documents.where("doc_id % 3 != 1"), sample=300, landmarks=100)
    found = identify_languages(documents.where("doc_id % 3 = 1").selectExpr("doc_id", "text", "lang as score"), model)
    labels = {(doc, text): lang for doc, lang, text in rows}
    checked = documents.where("doc_id % 3 = 1").select("doc_id", "text").collect()
    truth = sorted((doc, labels[doc, text]) for doc, text in map(tuple, checked))
    got = sorted((r.doc_id, r.lang_pred) for r in found.collect())
    assert sum(a == b for a, b in zip(got, truth, strict=True)) >= 0.97 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_summed_weights_equal_kernel_values(spark):
    import pyarrow as pa

    texts = [_text(lang, k, 12) for k in range(20) for lang in ("aa", "bb")]
    data, bounds = string_bytes(pa.array(texts))
    found = presence(data, bounds)
    for row, text in zip(found, texts, strict=True):
        grams = {text.encode()[k : k + n] for n in range(1, LONGEST + 1) for k in range(len(text.encode()) - n + 1)}
        assert 0.98 * len(grams) <= row.sum() <= len(grams)  # a few share a slot
    model = fit_kernel(np.packbits(found > 0, axis=1), ["aa", "bb"] * 20, landmarks=40)
    # with every text as a landmark, ridge regression in coordinates is regression on the kernel matrix
    kernel = (scaled(found) @ scaled(found).T).astype(np.float64)
    y = np.array([1.0, -1.0] * 20)
    centred = kernel - kernel.mean(axis=0) - kernel.mean(axis=1)[:, None] + kernel.mean()
    direct = centred @ np.linalg.solve(centred / 40 + 1e-3 * np.eye(40), y / 40)
    assert np.allclose((scaled(found) @ model.weights + model.intercepts)[:, 0], direct, atol=1e-3)


def test_odd_rows_have_defined_results(spark, odd_documents, no_documents):
    documents = odd_documents.selectExpr("*", "if(doc_id = 9, null, if(doc_id > 6, 'x', 'y')) as lang")
    found = identify_languages(documents, fit_languages(documents)).collect()
    assert len(found) == odd_documents.count()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {4, 5, 6}
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 7, 8)} == {"x", "y"}
    unlearnt = identify_languages(documents, fit_languages(no_documents.selectExpr("*", "'x' as lang"))).collect()
    assert {(r.lang_pred, r.score) for r in unlearnt} == {("und", 0.0)}
    assert identify_languages(no_documents, fit_languages(documents)).count() == 0
