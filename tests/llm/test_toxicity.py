"""Toxic documents and spans, learned from documents made up for the test."""

import random

from pyspark.sql import functions as F

from storelens.llm.toxicity import THRESHOLD, find_toxicity


def made_up_documents(count):
    """Plain words; every third document holds one of two invented insults."""
    rng, rows = random.Random(1), []
    for i in range(count):
        words = [rng.choice("shop rain garden music walks under green seven morning letters".split()) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grubnarg!", "Zwickelfex"])
        rows.append((i, " ".join(words), i % 3 == 0))
    return rows


def test_finds_unseen_toxic_documents_and_their_words(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth boolean").withColumn("toxicity", F.lit("old"))
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 4 != 2] + [(1, None), (10**6, 1)], "doc_id long, toxic int")
    found = find_toxicity(docs, labels).where("doc_id % 4 = 2").collect()
    assert len(found) == 150
    for r in found:
        assert (r["toxicity"] >= THRESHOLD) == r["truth"]
        blamed = [r["text"][s["start"] : s["end"]].lower() for s in r["toxic_spans"]]
        assert blamed == ([w for w in ("grubnarg", "zwickelfex") if w in r["text"].lower()] if r["truth"] else [])


def test_short_word_counts_alone_though_learned_among_others(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [rng.choice("shop rain garden music walks under green seven morning letters".split()) for _ in range(40)]
        if i % 4 == 0:  # invented insults, always several at once
            words[5:25:5] = rng.sample(["grubnarg", "zwickelfex", "plonkering", "snorfle", "vurk"], 4)
        rows.append((i, " ".join(words)))
    alone = [(1000, "seven green letters vurk under rain"), (1001, "seven green letters under rain")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + alone, "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in find_toxicity(docs, labels).collect()}
    assert got[1000] >= THRESHOLD > got[1001]


def test_odd_texts(spark):
    rows = made_up_documents(300)
    extra = [(1000, None, False), (1001, "", False), (1002, "?!", False), (1003, "rain " * 200_000 + "grubnarg", True), (0, rows[0][1], True)]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, truth boolean")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows] + [(0, 1), (1000, 1), (1001, 0)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["toxicity"] for r in find_toxicity(docs, labels).collect()}
    assert got[1000] == got[1001] == got[1002] == 0 and got[1003] >= THRESHOLD
    assert find_toxicity(docs, labels.where("toxic = 0")).where("toxicity <> 0").count() == 0
    assert find_toxicity(docs.limit(0), labels).count() == 0


def test_length_alone_is_not_toxic(spark):
    rows = made_up_documents(600)
    clean = " ".join(text for _, text, toxic in rows if not toxic) + " "
    long = [(1000, clean * 60), (1001, clean * 30 + "grubnarg " + clean * 30)]
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows] + long, "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in find_toxicity(docs, labels).collect()}
    assert got[1000] < THRESHOLD <= got[1001]
