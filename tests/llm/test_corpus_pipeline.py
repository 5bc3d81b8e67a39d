"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_only_drops_rows(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, tables).cache()
        assert docs.dtypes == columns and 0 < docs.count() <= before
    assert docs.filter("n_chars != char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
