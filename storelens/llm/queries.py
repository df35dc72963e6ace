"""Ready queries of the text operators over a folder of tables, each returning its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    decontamination,
    language_id,
    language_model,
    lexical_search,
    mixing,
    near_duplicates,
    nearest_neighbours,
    sharding,
    token_alignment,
    tokenization,
    toxicity,
    url_filters,
)

SHARDS = 16
URL_RULES = (
    url_filters.UrlRule("com/", url_filters.ALLOW),
    url_filters.UrlRule("example.com/en/", url_filters.BLOCK),
    url_filters.UrlRule("www.example.com/en/", url_filters.ALLOW),
    url_filters.UrlRule("net/es/", url_filters.BLOCK),
    url_filters.UrlRule("net/fr/", url_filters.BLOCK),
)


def _tokenizer_file(name: str) -> str:
    """A vocabulary file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold from 0 to `folds` - 1, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def word_count(text: str) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filters.filter_urls(pages, URL_RULES).drop("url")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 1, 2, 3, 1, ... takes."""
    docs = _table(spark, folder, "documents").select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size"))
    mixed, sizes, targets = mixing.mix_sources(docs, "sources", "size")
    facts = F.broadcast(
        spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    )
    return mixed.join(facts, F.col("sources")[0].eqNullSafe(facts["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of how many items and words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        F.col("leaks.n_hit").alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document after the shuffle into 16 shards, and its shard among 17."""
    docs = sharding.shuffle_into_shards(_table(spark, folder, "documents"), SHARDS)
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under the language model; a fifth is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) != 1).alias("train"))
    scores = language_model.score_texts(docs, "train")
    return scores.select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicates.find_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document's text, learned from two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    labels = _table(spark, folder, "labels").where(~held_out)
    found = toxicity.find_toxicity(docs.select("doc_id", "text"), labels)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxic_spans",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document, and how usual that is."""
    first = token_alignment.read_byte_level(_tokenizer_file("byte_bpe_50k.json"))
    second = token_alignment.read_pieces(_tokenizer_file("piece_bpe_32k.model"))
    aligned = token_alignment.align_texts(_table(spark, folder, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), second)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    items = _table(spark, folder, "benchmark")
    found = lexical_search.search(_table(spark, folder, "documents"), items, query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokenizer = tokenization.read_tokenizer(_tokenizer_file("word_bpe_49k.json"))
    encoded = tokenization.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    decoded = tokenization.decode_tokens(encoded.drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
