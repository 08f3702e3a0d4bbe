"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, documents, folder) and returns a frame,
which is written as Parquet and read back as the next step's documents; `folder` holds the raw
tables, should a step need more than the documents. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.mixing import mix_sources, tempered_weights
from leadlens.llm.near_copies import near_copies
from leadlens.llm.packing import pack_documents
from leadlens.llm.pseudonyms import pseudonymise
from leadlens.llm.quality import fit_quality, score_quality
from leadlens.llm.queries import pseudonym_key
from leadlens.llm.tables import marked, stored


def _wrapped(documents: DataFrame, *more: str) -> DataFrame:
    """What an operator needs beside the whole row, which no new column can then clash with."""
    return documents.select(F.struct("*").alias("row"), "doc_id", "text", *more)


def keep_good_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good text than not."""
    return score_quality(_wrapped(documents), fit_quality(documents)).where("quality >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles.

    Texts are told apart by doc_id and text, so different texts under one doc_id, or without any,
    are documents of their own; of rows that repeat both, one stays.
    """
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    found = near_copies(documents.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"))
    verdicts = found.groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    verdicts = stored(verdicts, "verdicts")
    # most documents resemble nothing and needn't be moved
    checked = marked(rows, "key", verdicts.where("not kept or n > 1").select("key"))
    chosen = checked.where("marked").join(verdicts.where("kept").select("key"), "key").dropDuplicates(["key"])
    return checked.where("not marked").select("row.*").union(chosen.select("row.*"))


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal values replaced by others of the same format."""
    hidden = pseudonymise(_wrapped(documents), pseudonym_key(spark))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        size = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", size)
    return hidden.select(row.alias("row")).select("row.*")


def balance_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that sources weigh as the square root of their size, shuffled."""
    wrapped = _wrapped(documents, "source")
    return mix_sources(wrapped, tempered_weights(documents, 0.5), seed=1).select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-copy removal", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
