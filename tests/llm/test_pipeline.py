import os

import corpus_pipeline


def test_all_stages_on_small_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids < {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_keep_columns_and_put_up_with_empty_tables(spark, make_docs):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (make_docs([]), make_docs([(None, None), (1, "")])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, tables)
            assert out.columns == docs.columns
            out.count()
