"""The stages from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0
    pieces = corpus_pipeline.pack_tokens(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
