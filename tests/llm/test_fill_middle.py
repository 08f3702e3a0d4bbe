"""Fill-in-middle documents: cuts against a plain version, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import zstandard

from leadlens.llm.fill_middle import PSM, SPM, Markers, SeekableText, document_digests, document_texts
from leadlens.llm.fill_middle import fill_in_middle, rearrange, restored
from tests.llm.conftest import sentence

ODD = ["a", "bc", "Zz", " ", "  ", "1", "é", "𝄞", "\n", "\x00", "<", "<S", ">", "x" * 9]


@pytest.mark.parametrize("frame_chars", [1, 2, 5, 1000])
def test_cuts_fall_where_units_begin(frame_chars):
    draw = random.Random(frame_chars)
    for _ in range(200):
        whole = "".join(draw.choices(ODD, k=draw.randint(0, 20)))
        text = SeekableText(whole, frame_chars)
        starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", whole)]
        assert [text.char_of(k) for k in range(len(starts) + 1)] == [*starts, len(whole)]
        assert text.units[-1] == len(starts)
        a, b = sorted(draw.choices([*starts, len(whole)], k=2))
        for form in (PSM, SPM):
            frames = rearrange(text, a, b, form, Markers())
            output = b"".join(zstandard.decompress(frame) for frame in frames).decode()
            prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
            head = f"<P>{prefix}<S>{suffix}" if form == PSM else f"<S>{suffix}<P>{prefix}"
            assert output == f"{head}<M>{middle}"
            if not any(marker in whole for marker in Markers()):
                assert b"".join(restored(frames, form)).decode() == whole


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    head = f"<S>{suffix}<P>{prefix}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), "spm" if h4 % 100 < 20 else "psm", len(prefix), len(middle), f"{head}<M>{middle}"


def test_documents_equal_a_plain_version(spark, odd_documents, no_documents):
    more = [(100 + k, sentence(k, 5 + k)) for k in range(60)] + [(300, "<M> in the text"), (301, "a" * 200_000)]
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()] + more
    documents = odd_documents.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    framed = fill_in_middle(documents)
    expected = sorted((_expected(*row) for row in rows), key=str)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert sorted((tuple(row) for row in document_texts(framed).collect()), key=str) == expected
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    digests = document_digests(framed).select("doc_id", "output_sha256", "restored_sha256").collect()
    wanted = [(doc, sha(_expected(doc, text)[5]), sha(text)) for doc, text in rows]
    assert sorted((tuple(row) for row in digests), key=str) == sorted(wanted, key=str)
    assert document_digests(fill_in_middle(no_documents)).count() == 0
