"""Languages of held-out documents, and odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from storelens.llm.language_id import CHARACTERS, fit_models, identify_languages


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("score", F.lit("old"))
    found = identify_languages(docs, docs.where("doc_id % 3 <> 1"))
    assert found.count() == docs.count()
    right = found.where("doc_id % 3 = 1 and lang is not null and length(text) > 50").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_probabilities_of_the_next_character_add_up_to_one():
    words = pa.table({"lang": ["x", "x", "x", "y"], "word": ["abab", "ba", "b", "cab"], "n": [3, 2, 1, 4]})
    models = fit_models(words)
    for history in ("a", "ba", "cab", "zz"):
        # The characters met in training, one for all others, and the closing space.
        following = [history + c for c in "abcz"] + [history]
        cost = models.character_costs(pa.array(following))[0]
        at = np.cumsum([0] + [len(w) + 1 for w in following[:-1]]) + len(history)
        chance = np.exp(-cost[at].astype(float))
        chance[3] *= CHARACTERS - 4
        assert np.allclose(chance.sum(axis=0), 1, atol=1e-3)


def test_odd_texts(spark):
    known = [(i, "das ist ein haus und ein garten", "de") for i in range(30)] + [(i, "this is a house and the garden", "en") for i in range(30, 60)]
    labelled = spark.createDataFrame(known + [(60, None, "en"), (61, "text", None)], "doc_id long, text string, lang string")
    texts = [None, "", "123 !?", "the house", "ein haus", "house " * 200_000, "日本語", "ein haus"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: r for r in identify_languages(docs, labelled).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[6]["lang_pred"] in ("de", "en") and got[6]["lang_rejected"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), labelled).count() == 0
