"""The operators of this package applied to a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.jobs import table
from wordtide.llm import (
    decontaminate, html_text, language_model, near_vectors, ngram_join, packing, sharding, toxicity, url_filter, whitening)
from wordtide.llm.order import stored

FOLDS = 5


def fold(id_col: str) -> Column:
    """The row's fold from 0 to 4, by the checksum of its id's text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)).cast("int")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of fold 0."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    model = toxicity.fit(docs, labels.where(fold("doc_id") != 0))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id") == 0).alias("held_out"), "toxicity.score",
                    F.when(F.col("toxicity.score") >= 0.5, 1).otherwise(0).alias("predicted"),
                    F.size("toxicity.passages").alias("n_passages")))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates and the number of its links."""
    return ngram_join.near_duplicates(table(spark, tables, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the test items it holds, unchanged or slightly edited."""
    found = decontaminate.find_leaks(table(spark, tables, "documents").select("doc_id", "text"),
                                     table(spark, tables, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.col("leaks.item_id").alias("item_ids"), F.col("leaks.distance").alias("distances"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed with related ones; the tokenizer defaults to the word-level one in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, tables, "documents"), path)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


# Host, path and verdict of the rules that every crawl applies.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL judged by the rules and, without one, by those of its aliases."""
    pages = table(spark, tables, "pages")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return (url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.page_links(pages))
            .select("page_id", "host", "path", "rule", "verdict"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables, "pages")
    return (pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log-probability by a model that learned from all documents but those of fold 1."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(fold("doc_id") != 1))
    return language_model.score(docs, model).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables: str, components: int = 8) -> DataFrame:
    """Every usable embedding along the leading directions of all, one row per direction."""
    vectors = table(spark, tables, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding", components)
    whitened = stored(whitening.whiten(vectors, model, "embedding", "vec_id"), "whitened")
    error = whitening.identity_error(whitened, model)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's component of near duplicates and the number of its links."""
    return near_vectors.near_vectors(table(spark, tables, "embeddings").select("vec_id", "embedding"))
