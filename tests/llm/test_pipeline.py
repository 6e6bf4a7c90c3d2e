"""The corpus pipeline from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, documents = documents, stage(spark, documents, folder)
        assert documents.columns == before.columns
    ids = {r.doc_id for r in documents.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
    assert 0.7 * before.count() < len(ids) < spark.read.parquet(f"{folder}/documents.parquet").count()


def test_documents_stay_when_no_language_is_labelled(spark):
    texts = ["a clean text", "короткий текст", "字", "12 34 !", "", None]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for frame in (documents, documents.selectExpr("doc_id", "text", "'und' AS lang")):
        kept = corpus_pipeline.keep_languages(spark, frame, "")
        assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}
