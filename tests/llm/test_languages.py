import os

import numpy as np

from packetflow.llm.languages import document_languages, identify_languages, train_language_model

EN = "the quick answer to that question was given by the other speaker this morning with great care"
FR = "le conseil des ministres a donné une réponse à cette question pour les élèves de la ville où il était"
DE = "der schnelle zug fährt heute nicht über die brücke weil das wetter zu schlecht für eine reise ist"


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert len(rows) > 3000
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures_and_odd_texts(spark, documents):
    known = spark.createDataFrame([(EN, "en"), (FR, "fr"), (DE, "de"), (EN, None), (None, "en")] * 3, "text string, lang string")
    model = train_language_model(known)
    assert model.names == ["de", "en", "fr"]
    texts = [EN.upper(), f"{EN}\n{FR}", None, "", "12 -- 34", f"{DE} " * 3000, EN]
    rows = {r.doc_id: r for r in identify_languages(documents([*enumerate(texts), (None, FR)]), model).collect()}
    assert [rows[i].lang_pred for i in (0, 2, 3, 4, 5, 6, None)] == ["en", "und", "und", "und", "de", "en", "fr"]
    assert rows[0].languages == {"en": 1.0} and rows[2].score == 0 and rows[2].languages == {}
    assert set(rows[1].languages) == {"en", "fr"} and 0.3 < rows[1].languages["fr"] < 0.7


def test_without_known_languages(spark, documents):
    model = train_language_model(documents([]))
    assert [r.lang_pred for r in identify_languages(documents([(1, EN)]), model).collect()] == ["und"]
    assert identify_languages(documents([]), model).count() == 0
    assert np.shape(model.log_p)[1] == 0
