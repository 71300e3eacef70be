"""The whole corpus pipeline on small data: each stage keeps the columns and the clean documents."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/odd"
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder)
        assert docs.columns == given.columns, name
        assert 0.5 * before < docs.count() <= before, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
