"""Mixing sources: targets, quotas and odd rows."""

import pytest
from pyspark.sql import functions as F

from storelens.llm.mixing import mix_sources, route_capacity, share_out


def test_targets_stop_at_the_cap_and_the_excess_is_shared_again():
    targets = share_out({"a": 10, "b": 1000, "c": 1000}, {"a": 1, "b": 1, "c": 2}, 2010, 3)
    assert targets == pytest.approx({"a": 30, "b": 660, "c": 1320})
    assert share_out({"a": 0}, {"a": 1}, 0, 3) == {"a": 0}


def test_flow_spreads_repeats_before_taking_anything_a_third_time():
    # Source y can only be filled from the shared pattern and its own; each is used twice at most.
    taken = route_capacity({("x",): 100, ("x", "y"): 50, ("y",): 50}, {"x": 100, "y": 200}, 3)
    assert taken == {("x",): 100, ("x", "y"): 100, ("y",): 100}


def taken_by_source(mixed):
    one = mixed.select(F.explode("sources").alias("s"), (F.coalesce("size", F.lit(0)) * F.col("copies")).alias("n"))
    return {r["s"]: r["n"] for r in one.groupBy("s").agg(F.sum("n").alias("n")).collect()}


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, F.array(F.lit("big"))).when(F.col("id") % 7 == 0, F.array(F.lit(None).cast("string")))
        .otherwise(F.array(F.lit("small"))).alias("sources"),
        (F.pmod(F.xxhash64("id"), F.lit(400))).alias("size"),
        F.lit("kept").alias("copies"),
    )
    mixed, sizes, targets = mix_sources(docs, "sources", "size")
    taken = taken_by_source(mixed)
    assert set(taken) == {"big", "small", None} and sum(sizes.values()) == docs.agg(F.sum("size")).first()[0]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 50
    assert mixed.count() == 6000 and mixed.agg(F.max("copies")).first()[0] <= 3
    again, _, _ = mix_sources(docs.repartition(7), "sources", "size")
    assert sorted(map(tuple, mixed.select("doc_id", "copies").collect())) == sorted(map(tuple, again.select("doc_id", "copies").collect()))


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (2, [None], 0), (3, ["a", "a"], None), (None, ["a", "b"], 10**9), (4, [], 7)]
    docs = spark.createDataFrame(rows, "doc_id int, sources array<string>, size long")
    mixed, _, _ = mix_sources(docs, "sources", "size")
    assert mixed.count() == len(rows)
    empty, sizes, targets = mix_sources(docs.limit(0), "sources", "size")
    assert empty.count() == 0 and sizes == targets == {}


def test_documents_without_words_are_not_taken_once_more(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.array(F.when(F.col("id") % 10 == 0, "few").otherwise("many")).alias("sources"),
        F.when(F.col("id") % 3 > 0, 5).otherwise(0).alias("size"),
    )
    mixed, _, _ = mix_sources(docs, "sources", "size", weights={"few": 9, "many": 1})
    assert mixed.where("sources[0] = 'few'").agg(F.min("copies"), F.max("copies")).first() == (3, 3)


def test_the_plan_of_the_mix_needs_no_python_process(spark, capsys):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.array(F.lit("a")).alias("sources"), F.lit(5).alias("size"))
    mix_sources(docs, "sources", "size")[0].explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
