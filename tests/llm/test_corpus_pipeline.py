"""The pipeline's stages hand on whole documents and end in full sequences."""

import corpus_pipeline
from starmart.llm.corpus import staged


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    full = pieces.groupBy("sequence_id").sum("length").where("`sum(length)` <> 2048").count()
    assert pieces.count() > 0 and full <= 1
