"""The corpus pipeline on a table set of its own."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), name)
        assert docs.columns == columns
    assert 0.6 * before < docs.count() < before
    assert docs.filter("text rlike '[a-z0-9]@mail'").count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0
    assert mixed.count() > docs.count() and set(columns) < set(mixed.columns)
