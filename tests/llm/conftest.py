"""Small hand-made tables for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


def sentence(seed: int, n: int) -> str:
    """n made-up words that depend on the seed alone."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, blanks, a very long text, repeated rows and clashing columns."""
    base = sentence(1, 120)
    rows = [
        (1, base),
        (2, base),
        (3, base.replace(" ", "  ", 1) + " extra"),
        (4, None),
        (5, ""),
        (6, " \t\n "),
        (7, "two words"),
        (7, "two words"),
        (8, sentence(2, 30_000)),
        (None, sentence(3, 50)),
        (9, "é, ü. " + sentence(4, 80)),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("*", "'a' as source", "1 as copy", "2 as quality", "3 as n_replaced", "4 as `order`", "5 as n")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
