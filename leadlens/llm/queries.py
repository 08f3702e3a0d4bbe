"""Ready-made jobs of the training-data operators over a folder of tables.

Each takes (spark, folder) and returns a DataFrame; the folder holds `<table>.parquet` files
or folders. The operators themselves take any DataFrame and more parameters.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.fill_middle import document_digests, fill_in_middle
from leadlens.llm.languages import fit_languages, identify_languages
from leadlens.llm.mixing import mix_sources, tempered_weights
from leadlens.llm.near_copies import near_copies
from leadlens.llm.near_vectors import near_vectors
from leadlens.llm.packing import pack_documents
from leadlens.llm.pseudonyms import pseudonymise
from leadlens.llm.quality import fit_quality, score_quality
from leadlens.llm.repeats import remove_repeats
from leadlens.llm.resampling import resample_towards
from leadlens.llm.tables import new_folder
from leadlens.llm.token_files import read_tokens, write_tokens
from leadlens.llm.toxicity import fit_toxicity, score_toxicity
from leadlens.llm.vector_search import largest_products


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to entropy-coded files and digest what they hold."""
    path = new_folder(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path, digest=True)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copies(_table(spark, folder, "documents"), shingle_words=3, similarity_percent=85)


def repeat_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the words of any 35-word passage that occurs more than once."""
    return remove_repeats(_table(spark, folder, "documents"), window=35, digest=True)


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learnt from heuristics alone."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit_quality(documents))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("accepted"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in `spark.leadlens.pseudonymKey`, or a new one for this run."""
    named = spark.conf.get("spark.leadlens.pseudonymKey", None)
    return hashlib.sha512(named.encode()).digest() if named else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal values replaced by others of the same format."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(documents, pseudonym_key(spark))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"), least=0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return largest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that sources weigh as the square root of their size, shuffled."""
    documents = _table(spark, folder, "documents")
    return mix_sources(documents, tempered_weights(documents, 0.5), seed=1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scores = score_toxicity(documents, fit_toxicity(documents, labels))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark texts."""
    return resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Nine in ten documents rearranged for filling in the middle, as digests, with the text rebuilt from each."""
    return document_digests(fill_in_middle(_table(spark, folder, "documents")))
