import os

from pyspark.sql import functions as F

from ledgertide.llm.language_id import UNDETERMINED, identify_languages, keep_identified, train_language_model
from ledgertide.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, base).where("held_out").drop("held_out")
    labels = spark.read.parquet(f"{base}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(spark, docs, no_docs, rows):
    examples = [("der und die nicht auch wir sind hier", "de"), ("the and of that with this is there", "en")]
    model = train_language_model(spark.createDataFrame(examples * 3, "text string, lang string"))
    assert model.languages == ["de", "en"]
    found = identify_languages(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    for r in found:
        assert (r.lang_pred == UNDETERMINED) == (not any(c.isalpha() for c in r.text or ""))
    assert identify_languages(no_docs, model).count() == 0
    german = spark.createDataFrame([(1, "wir sind nicht hier und auch der"), (2, "漢字仮名"), (3, None)], "doc_id int, text string")
    assert [r.doc_id for r in keep_identified(german, model).collect()] == [1]


def test_nothing_labelled(docs, rows):
    model = train_language_model(docs.where("lang = 'none'"))
    found = identify_languages(docs, model)
    assert found.where(f"lang_pred = '{UNDETERMINED}' and score = 0").count() == len(rows)
