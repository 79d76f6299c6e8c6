import corpus_pipeline


def test_stages_keep_columns_and_only_lose_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).isEmpty()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert corpus_pipeline.run(spark, sf0001).count() > 0
