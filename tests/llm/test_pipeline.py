"""The corpus pipeline, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm.decontamination import find_leaks
from storelens.llm.near_duplicates import find_groups
from storelens.llm.storage import stored


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_each_stage_keeps_what_it_should(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, at = docs.columns, {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = at[name] = stored(stage(spark, docs, folder), name)
    assert all(df.columns == columns for name, df in at.items() if name != "sharding")

    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    kept = at[""].join(labels, "doc_id").join(at["toxicity"].select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {r["toxic"]: r["s"] for r in kept.groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("s")).collect()}
    assert share[0] > 0.98 and share[1] < 0.1

    groups = find_groups(at["toxicity"])
    assert at["near_duplicates"].count() == groups.select("component_id").distinct().count()
    assert at["near_duplicates"].join(groups.where("doc_id = component_id"), "doc_id", "left_anti").count() == 0

    leaks = find_leaks(at["decontamination"], spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert leaks.where("leaks.n_hit > 0 or n_chars <> length(text)").count() == 0

    words = lambda name: at[name].select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert abs(words("mixing") / words("decontamination") - 1) < 0.02
    assert at["mixing"].groupBy("doc_id").count().where("count > 3").count() == 0
    assert docs.columns == [*columns, "shard", "slot"] and docs.count() == at["mixing"].count()
