"""The page ingest with a user's own step, which may fail on single cards."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType, StringType, StructType

from ..operators import cards as C
from ..schemas import POSTING_FIELDS
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, read_snapshots, table_path
from . import pages

STEP_STAGE = "custom_step"


def job_number(posting: dict[str, Any]) -> int:
    """The number that ends the path of a posting's link; ValueError if none does."""
    segment = urlsplit(posting["job_link"]).path.rpartition("/")[2].partition(";")[0]
    if not re.fullmatch("[0-9]{1,18}", segment):
        raise ValueError(f"no job number in {posting['job_link']!r}")
    return int(segment)


def with_step(postings: DataFrame, step: Callable[[dict[str, Any]], Any], name: str,
              returns: DataType) -> DataFrame:
    """``postings`` with the step's value in column ``name`` and, where the step raised an error or gave
    a value of another type, its description in ``error`` (else null)."""
    arrow_type = to_arrow_type(returns)

    def safely(*fields):
        try:
            value = step(dict(zip(POSTING_FIELDS, fields)))
            if value is None:
                raise ValueError("the step gave no value")
            return pa.scalar(value, type=arrow_type).as_py(), None
        except Exception as error:  # a card on which the step fails costs only itself
            return None, f"{type(error).__name__}: {error}"

    result = StructType().add("value", returns).add("error", StringType())
    run = F.udf(safely, result, useArrow=True).asNondeterministic()
    return postings.withColumn("_step", run(*POSTING_FIELDS)).withColumns(
        {name: F.col("_step.value"), "error": F.col("_step.error")}).drop("_step")


def ingest_with_custom_step(spark: SparkSession, tables: str,
                            step: Callable[[dict[str, Any]], Any] = job_number, name: str = "job_number",
                            returns: DataType = LongType(), out_folder: str | None = None) -> DataFrame:
    """Ingest the captured pages with one more step after normalisation: ``step`` takes the nine fields of
    a posting and returns a value or raises an error.

    Returns every valid card with the step's value or error. Writes, under ``out_folder``, the postings
    with that value, which leave out cards on which the step failed, and the rejects, which have them."""
    out = out_folder or new_run_folder(spark, "ingest_with_custom_step")
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    boards = read_boards(spark, table_path(tables, "boards"))
    cards = spark.read.parquet(versioned.write_version(
        pages.classified_page_cards(snapshots, boards).select(*pages.CARD_COLUMNS), f"{out}/cards"))
    cards = cards.dropDuplicates(["page_id", "card_pos"])
    done = spark.read.parquet(versioned.write_version(
        with_step(C.postings(cards), step, name, returns), f"{out}/processed"))
    failed = F.col("error").isNotNull()
    versioned.write_version(C.latest_per_link(done.where(~failed), "page_id", extra=(name,)), f"{out}/postings")
    versioned.write_version(C.rejects(cards, "page_id").unionByName(done.where(failed).select(
        "page_id", "card_pos", F.lit(STEP_STAGE).alias("stage"), F.array("error").alias("errors"))), f"{out}/rejects")
    return done.select("page_id", "card_pos", "job_link", name, failed.alias("failed"), "error")
