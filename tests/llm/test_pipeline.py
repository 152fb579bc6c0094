"""The pipeline's stages on a table of documents."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), docs.schema)
        assert docs.columns == columns and 0.5 * n < docs.count() <= n, name
    out = corpus_pipeline.run(spark, sf001).collect()
    assert {r.doc_id for r in out} == {r.doc_id for r in docs.collect()} and all(r.ids for r in out)
    assert all(stage(spark, docs.limit(0), sf001).count() == 0 for _, stage in corpus_pipeline.STAGES)
