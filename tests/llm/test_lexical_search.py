"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from storelens.llm import lexical_search
from storelens.llm.lexical_search import search

WORD = re.compile(r"[0-9a-zA-Z\x80-\U0010ffff]+")


def brute_force(docs, queries, most):
    counts = {n: Counter(w.lower() if w.isascii() else w for w in WORD.findall(t or "")) for n, t in docs}
    total, words = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    held = Counter(w for c in counts.values() for w in c)
    rows = []
    for query, text in queries:
        scored = []
        for n, c in counts.items():
            size = 25 + 75 * c.total() * total // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * size))
                for w in map(str.lower, WORD.findall(text or "")) if c[w]
            )
            if score:
                scored.append((-score, n))
        rows += [(query, rank, n, -score) for rank, (score, n) in enumerate(sorted(scored)[:most], 1)]
    return rows


@pytest.mark.parametrize("group_bytes", [lexical_search.GROUP_BYTES, 40])
def test_ranks_like_brute_force(spark, monkeypatch, group_bytes):
    """Random texts with common and rare words, copies, and odd rows; in one or several groups of queries, and small blocks."""
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    random.seed(5)
    pool = [f"w{int(random.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(random.choices(pool, k=random.choice([1, 5, 30, 200]))) for _ in range(300)]
    docs = list(enumerate([*texts, *[texts[3]] * 40, None, "", "... !", "W1, W1; w2", "é w3 É"]))
    random.shuffle(docs)
    queries = [(n, " ".join(random.choices(pool, k=6))) for n in range(12)]
    queries += [(50, None), (51, "!"), (52, "nowhere"), (53, texts[3]), (54, "é w1 w1 w1")]
    found = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), 7, query_id="item_id",
    )
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, queries, 7))


def test_empty_tables_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([("b", "red hat"), (None, "red hat"), ("a", "red hat"), ("a", "red hat")], "doc_id string, text string")
    query = spark.createDataFrame([(1, "red")], "query_id int, text string")
    assert [r["doc_id"] for r in search(docs, query).orderBy("rank").collect()] == ["a", "a", "b", None]
    assert search(docs.limit(0), query).collect() == search(docs, query.limit(0)).collect() == []
