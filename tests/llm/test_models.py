"""Quality, toxicity, pseudonyms and mixing on made-up documents."""

from __future__ import annotations

import re

from leadlens.llm.mixing import mix_sources, tempered_weights
from leadlens.llm.pseudonyms import Feistel, luhn_digit, pseudonymise, replace_values
from leadlens.llm.quality import fit_quality, score_quality
from leadlens.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.conftest import sentence


def test_quality_tells_junk_from_text_without_labels(spark, odd_documents, no_documents):
    rows = []
    for k in range(300):
        text = sentence(k, 60 + k % 50).capitalize() + "."
        junk = (text.upper().replace(" ", "!! "), text.replace(" ", " | "), (text.split()[0] + " ") * 60)
        rows.append((k, junk[k // 10 % 3] if k % 10 == 0 else text))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_quality(documents, fit_quality(documents)).collect()
    assert all((r.quality < 0.5) == (r.doc_id % 10 == 0) for r in found)
    scored = score_quality(odd_documents, fit_quality(odd_documents))
    assert scored.count() == odd_documents.count() and scored.where("quality between 0 and 1").count() == scored.count()
    assert score_quality(no_documents, fit_quality(no_documents)).count() == 0


def test_toxicity_is_found_on_documents_held_out(spark, odd_documents, no_documents):
    bad = ["blorf", "gwarg", "grumpf"]  # made-up insults
    text = lambda k: " ".join(w + (f" {bad[k % 3]} {bad[k % 2]}" if k % 4 == 0 and n % 15 == 5 else "") for n, w in enumerate(sentence(k, 60).split()))
    documents = spark.createDataFrame([(k, text(k)) for k in range(800)], "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic").where("doc_id < 600")
    model = fit_toxicity(documents, labels)
    for r in score_toxicity(documents, model).where("doc_id >= 600").collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
        assert bool(r.passages) == (r.doc_id % 4 == 0)
        assert all(re.search("blorf|gwarg|grumpf", text(r.doc_id)[p.start : p.end]) for p in r.passages)
    assert score_toxicity(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert score_toxicity(no_documents, fit_toxicity(no_documents, labels.limit(0))).count() == 0


def test_maximal_segments():
    # the sequence 4 -5 3 -3 1 2 -2 2 -2 1 5 with steps of its own size has three maximal runs
    found = maximal_segments([0, 6, 10, 11], [4.0, 3.0, 1.0, 2.0], 1.0)
    assert [(p.first_word, p.last_word, p.score) for p in found] == [(0, 0, 4.0), (6, 6, 3.0), (10, 11, 3.0)]


def test_pseudonyms_keep_format_and_links(spark, odd_documents, no_documents):
    # made-up personal data
    text = "Mail jo.do7@mail.example.com, card 4111 1111 1111 1111, born 1980-02-29, host 10.1.2.3, +1 (415) 555-2671, DE89370400440532013000"
    new, n = replace_values(text, Feistel(b"key"))
    assert n == 6 and replace_values(text, Feistel(b"key"))[0] == new != replace_values(text, Feistel(b"other"))[0]
    form = r"Mail [a-z]{2}\.[a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com, card (4\d{3} \d{4} \d{4} \d{4}), born \d{4}-\d\d-\d\d, host [\d.]+, \+1 \(\d{3}\) \d{3}-\d{4}, DE\d{20}"
    card = re.fullmatch(form, new)[1].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    for clean in ("version 4.0.1 of 12 parts", "4111111111111112", "300.1.2.3", "page 7"):
        assert replace_values(clean, Feistel(b"key")) == (clean, 0)
    assert sorted(Feistel(b"k").permute("x", k, 7, 9) for k in range(63)) == list(range(63))
    same = pseudonymise(odd_documents, b"key").select("doc_id", "text")
    assert same.exceptAll(odd_documents.select("doc_id", "text")).count() == 0
    assert pseudonymise(no_documents, b"key").count() == 0


def test_phone_and_account_numbers_are_found_in_all_their_forms():
    # made-up personal data
    feistel, digits = Feistel(b"key"), lambda text: re.sub(r"\D", "", text)
    numbers = "+14155552671;415.555.2671;(415)555-2671;+33 1 23 45 67 89;01 23 45 67 89;0123456789;+34612345678;612 345 678;91 234 56 78"
    for number in f"{numbers};030 1234567;0171/1234567;+49 (0)30 1234567;+44 20 7946 0958".split(";"):
        new, n = replace_values(f"Reach me: {number}, 12 times", feistel)
        assert n == 1 and number not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Reach me: {number}, 12 times")
    for one, other in (("+33 1 23 45 67 89", "01 23 45 67 89"), ("+1 (415) 555-2671", "415.555.2671"), ("+49 30 1234567", "030 1234567")):
        assert digits(replace_values(one, feistel)[0])[-8:] == digits(replace_values(other, feistel)[0])[-8:]
    account = "ES91 2100 0418 4502 0005 1332"
    new, n = replace_values(f"{account} BIC and {account} DE89 3704 0044 0532 0130 00", feistel)
    assert n == 3 and account not in new and "0532" not in new and new[29:38] == " BIC and "
    for clean in ("1 612 345 678 people", "612 345 678 €", "id 612345678", "01 02 03 04 05 06", "at 1700000000", "01-02-2020 10:30"):
        assert replace_values(clean, feistel) == (clean, 0)


def test_mix_reaches_its_weights(spark, odd_documents, no_documents):
    documents = spark.range(20_000).selectExpr(
        "id as doc_id", "string(id) as text", "case when id % 10 = 0 then null when id % 3 = 0 then 'b' else 'a' end as source"
    )
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0), ("gone", 1.0)], "source string, weight double")
    mixed = mix_sources(documents, weights.where("source is null or source != 'gone'"), total=40_000, seed=5)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 10_000) < 500 and abs(counts["b"] - 10_000) < 500 and abs(counts[None] - 20_000) < 900
    again = mix_sources(documents, weights.where("source is null or source != 'gone'"), total=40_000, seed=5)
    assert mixed.exceptAll(again).count() == 0
    high = mix_sources(documents.limit(5), {"a": 1.0}, total=6_000, seed=1).count()
    assert 5_500 < high < 6_500
    assert mix_sources(odd_documents, tempered_weights(odd_documents)).columns.count("copy") == 1
    assert mix_sources(no_documents, tempered_weights(no_documents)).count() == 0
