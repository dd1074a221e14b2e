"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm import (bpe, filter_audit, html_content, jaccard_join, masked_lm, metric_join, mixing, secrets,
                          token_counts, topk, toxicity, url_filter)
from tesserae.llm.tables import read

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]
TOXIC_SCORE = 0.7
CONTEXT_TOKENS = 1024


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the pattern matches, and all spans as text."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), count("random"))


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on the corpus."""
    return masked_lm.score_documents(read(spark, data_dir, "documents"))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of the corpus with its sources at tempered weights."""
    return mixing.mixing_schedule(read(spark, data_dir, "documents"))


def _held_out(key: str):
    """A third of the labels is kept for testing, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.DistanceModel:
    """A model of the labels that are not held out."""
    return toxicity.train(toxicity.labelled_sample(documents, labels.where(~_held_out("doc_id"))), TOXIC_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of held-out documents are not learned from."""
    documents = read(spark, data_dir, "documents")
    scored = toxicity.score_documents(documents, toxicity_model(documents, read(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules on its address and those of its aliases."""
    return url_filter.judge(read(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_content.extract(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.encode_digests(read(spark, data_dir, "documents"), tokenizer_file())


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of shingle similarity 0.8 or more connect."""
    return jaccard_join.similar_groups(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in integer steps of 1/256."""
    return topk.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors that links of cosine 0.93 or more connect."""
    found = metric_join.cosine_groups(read(spark, data_dir, "embeddings"), 0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of the filters."""
    return filter_audit.audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
