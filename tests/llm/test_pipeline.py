import os

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    sizes = [docs.count()]
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder).checkpoint()
        sizes.append(docs.count())
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] >= sizes[4] == sizes[5] > 0.5 * sizes[0]
    assert {"doc_id", "ids"} <= set(docs.columns)
