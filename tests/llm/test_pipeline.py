"""The stages from documents to packed sequences on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        columns = documents.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            documents = stage(spark, documents, "unused")
            assert documents.columns == columns
        packed = corpus_pipeline.STAGES[-1][1](spark, documents, "unused")
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() >= documents.count()
