"""Registered queries: each applies one operator to its whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    exact_copies,
    language_model,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def span_digests(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans as text."""
    plain = of_kinds(*base)
    return found.select(
        "doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"),
                                      table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return span_digests(secrets.find_secrets(table(spark, data_dir, "documents")),
                        ("assign", "access", "hex"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    return quality_rules.judge(table(spark, data_dir, "documents"),
                               table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), with_ids=False)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among 24 shards of near-equal bytes."""
    return (sharding.shard_documents(table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand elsewhere too."""
    cut = repeated_passages.without_repeats(table(spark, data_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated toxicity of every document."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"),
                                   table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return span_digests(personal_data.find_personal_data(table(spark, data_dir, "documents")),
                        ("email", "ip", "card", "phone"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a class bigram model."""
    return language_model.score_texts(table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to; the largest doc_id stays."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"), keep="largest")
