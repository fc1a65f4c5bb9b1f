import os

from packetflow.llm.quality import document_quality, score_quality, train_quality_model


def test_held_out_documents_are_ranked_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 60
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert scores.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()


def test_odd_documents_get_a_score(spark, documents, prose):
    good = [(i, prose(80, i)) for i in range(40)]
    bad = [(100 + i, prose(80, i).upper().replace(" ", "!! ")) for i in range(40)]
    docs = documents([*good, *bad, (200, None), (201, ""), (None, "x"), (202, " \n"), (203, prose(200_000)), (0, good[0][1])])
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad] + [(0, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(rows) == 86
    assert all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert min(score[i] for i, _ in good) >= 0.7 > max(score[i] for i, _ in bad)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(documents([(1, "a")]), none)
    assert score_quality(documents([(1, "a")]), model).count() == 1
    assert score_quality(documents([]), model).count() == 0
