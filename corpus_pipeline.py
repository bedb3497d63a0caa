"""From raw documents to training input, in five stages.

Each stage is a function of (spark, docs, folder of tables). It works on all documents that the stage
before it kept and returns them with their own columns; the last returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import exact_dedup, mixing, near_dedup, pieces, quality
from jobsift.llm.common import stored, table
from jobsift.llm.queries import PIECE_MODEL

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are of good quality."""
    score = quality.scorer(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(score(F.col("text")) >= LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target wants it."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of the pieces of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read back by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
