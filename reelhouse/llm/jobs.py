"""Runnable corpus jobs: each takes ``(spark, folder)`` with ``<table>.parquet`` inside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    divergence,
    html_text,
    language,
    licences,
    line_dedup,
    minhash,
    mixing,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    vector_dedup,
)

#: Shards of the training corpus.
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the target mix takes from every document."""
    return mixing.mix_plan(_table(spark, folder, "documents")).drop("copies")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines it shares with later ones, as counts and a digest."""
    docs = _table(spark, folder, "documents")
    return line_dedup.LineIndex.of(docs).report(docs)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of links and its component of near duplicates."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def _in_fold(fold: int, folds: int) -> Column:
    """Documents whose id falls into one of several equal folds, by its CRC-32 as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    return quality_rules.assess_quality(docs, quality_rules.learn_rules(docs, _table(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is never learned from."""
    docs, held_out = _table(spark, folder, "documents"), _in_fold(1, 3)
    model = quality_classifier.learn_quality(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = quality_classifier.classify_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    docs, held_out = _table(spark, folder, "documents"), _in_fold(2, 4)
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(_table(spark, folder, "documents"), pieces.read_model())


def visible_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text that every web page shows."""
    return html_text.render_pages(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one shard more."""
    plan = sharding.shard_plan(_table(spark, folder, "documents"), sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))
    return plan.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", F.col("next_shard").alias("grown_shard"), "region", "rack"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of a language differs from the others, and its most telling terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
