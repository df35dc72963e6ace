"""Columns of the caller that are named like an operator's own helpers keep their values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.llm import decontamination, language_id, mixing, near_duplicates, sharding, toxicity, url_filters

HELPERS = [
    "_rule_number", "_document", "_choice", "_pattern", "_at", "_whole", "_last", "_extra", "_leaks", "_bucket", "_place", "_parts", "_offset",
    "_rows", "_root", "_row", "_id", "_found", "__found", "rows", "start", "bucket", "row", "group", "id",
]


def operators(docs):
    """Each operator on the made-up documents; all of them keep every row."""
    items = docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")
    return {
        "urls": lambda: url_filters.filter_urls(docs, [url_filters.UrlRule("example.com/", "block")], url="text"),
        "mixing": lambda: mixing.mix_sources(docs.withColumn("sources", F.array("lang")), "sources", "toxic")[0],
        "leaks": lambda: decontamination.remove_leaks(docs, items),
        "shards": lambda: sharding.shuffle_into_shards(docs, 2),
        "overfull shards": lambda: sharding.shuffle_into_shards(docs, 2, bucket_bytes=64),
        "groups": lambda: near_duplicates.find_groups(docs),
        "one of each group": lambda: near_duplicates.drop_near_duplicates(docs),
        "languages": lambda: language_id.identify_languages(docs, docs),
        "toxicity": lambda: toxicity.find_toxicity(docs, docs.select("doc_id", "toxic")),
    }


NAMES = ["urls", "mixing", "leaks", "shards", "overfull shards", "groups", "one of each group", "languages", "toxicity"]


@pytest.mark.parametrize("name", NAMES)
def test_helper_names_are_free_for_callers(spark, name):
    rows = [(i, " ".join(chr(97 + (i * k) % 23) * 3 for k in range(3, 30)), "ab"[i % 2], i % 2) for i in range(1, 21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in HELPERS})
    found = operators(docs)[name]().collect()
    assert len(found) == len(rows)
    assert all(r[c] == f"{c} of {r['doc_id']}" for r in found for c in HELPERS)
