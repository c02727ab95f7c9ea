"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

``run(spark, folder)`` takes ``documents.parquet`` and ``labels.parquet`` of a folder through
all stages. Each stage is written before the next one reads it, so a lost executor or a
failed stage never costs the stages before it.

Null texts count as empty; the quality rules drop both. Rows without an id are filtered, mixed and
encoded like all others but never lose a line or count as a duplicate. Of rows that share an
id, near-duplicate removal keeps one. Extra columns stay until the encoding, whatever
their names, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import line_dedup, minhash, mixing, pieces, quality_rules
from reelhouse.session import run_dir


#: Share of common five-word shingles from which two documents count as near duplicates.
SIMILAR_PERCENT = 80


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the folder's labels."""
    trees = quality_rules.learn_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.good_documents(docs, trees)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that later documents repeat."""
    return line_dedup.LineIndex.of(docs).clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.without_copies(docs, SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until every source has its share."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_repeated(docs, pieces.read_model())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage; the others' results are kept in the shared folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs.write.parquet(f"{out}/{number}")
            docs = spark.read.parquet(f"{out}/{number}")
    return docs
