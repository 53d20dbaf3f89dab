"""Each operator applied with production settings to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repcube.llm import (
    clustering, exact_dedup, html_text, language_id, mixing, packing, quality, recompression, repeats, resampling, simhash, topk, toxicity,
)
from repcube.sources.tables import KnowledgeBase


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids."""
    return packing.pack(KnowledgeBase(spark, root).table("documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and the row that stays."""
    return exact_dedup.exact_groups(KnowledgeBase(spark, root).table("documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = KnowledgeBase(spark, root).table("documents")
    return language_id.identify(docs, language_id.train(docs))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources by weights 1, 2, 3 takes from every document."""
    return mixing.mix_report(KnowledgeBase(spark, root).table("documents"), weights=(1, 2, 3), most=3)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles and groups linked at up to 3 differing bits."""
    return simhash.simhash_groups(KnowledgeBase(spark, root).table("documents"), words=3, radius=3)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = KnowledgeBase(spark, root).table("embeddings")
    return topk.top_products(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(KnowledgeBase(spark, root).table("pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones."""
    kb = KnowledgeBase(spark, root)
    docs = kb.table("documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, kb.table("labels")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from its text and its metadata."""
    kb = KnowledgeBase(spark, root)
    docs = kb.table("documents")
    return quality.score_quality(docs, quality.train(docs, kb.table("labels")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of documents with smaller ids."""
    found = repeats.remove_repeats(KnowledgeBase(spark, root).table("documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents that is most like the benchmark texts, drawn by importance."""
    kb = KnowledgeBase(spark, root)
    return resampling.resample(kb.table("documents"), kb.table("benchmark"), percent=10, least_words=20, longest=1, bucket_count=10_000)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-word passages of documents with smaller ids."""
    found = recompression.remove_shared_passages(KnowledgeBase(spark, root).table("documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector of 64 components after three rounds with 16 centroids."""
    return clustering.cluster(KnowledgeBase(spark, root).table("embeddings"), dims=64, clusters=16, rounds=3, scale=64)
