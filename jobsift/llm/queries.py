"""The corpus operators applied to whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (exact_dedup, lm, mixing, near_dedup, nearest, packing, pieces, quality, toxicity,
               url_rules)
from .common import table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = """SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes of it."""
    plan = mixing.plan_copies(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that its URL falls under and the verdict."""
    return url_rules.judge(table(spark, folder, "pages"), spark.sql(URL_RULES))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality as the labelled ones near it have it."""
    return quality.score_documents(table(spark, folder, "documents"),
                                   table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of a toxic word, with the offending offsets."""
    return toxicity.score_documents(table(spark, folder, "documents"),
                                    table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a byte model of the corpus, beside a word baseline."""
    return lm.score_documents(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the byte-pair pieces in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(table(spark, folder, "documents"),
                                   os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens. Of the ids only a checksum
    is kept."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        pieces = packing.token_pieces(table(spark, folder, "documents"), file.read())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                                        "offset")
