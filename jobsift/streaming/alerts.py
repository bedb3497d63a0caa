"""Alerts of new jobs: each job that appears on captured pages is announced once and for all.

Announcements are a table of parts, one for each micro-batch, named by it. A micro-batch adds the first card of
each job that no earlier part has; nothing written is changed or withdrawn. A micro-batch that is repeated
after a stop finds its part, or writes it anew if it was left unfinished, so no announcement is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.links import job_identity
from ..operators import cards as C
from ..plans import pages
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, read_posting_store, stream_table, table_path
from .ingest import batch_key, run_stream

ALERT_COLUMNS = ["identity", *pages.POSTING_COLUMNS]


def first_cards(cards: DataFrame) -> DataFrame:
    """The first card of each job among valid cards, by page and position."""
    first = F.min_by(F.struct(*pages.POSTING_COLUMNS), F.struct("page_id", "card_pos"))
    return cards.groupBy(job_identity("job_link").alias("identity")).agg(first.alias("first")).select(
        "identity", "first.*")


def _announce(known_links: DataFrame, out_folder: str, checkpoint: str):
    table = f"{out_folder}/alerts"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = batch_key(spark, checkpoint, batch_id)
        if versioned.has_version(spark, table, name):
            return
        known = known_links.select(job_identity("job_link").alias("identity"))
        announced = read_alerts(spark, out_folder)
        if announced is not None:
            known = known.unionByName(announced.select("identity"))
        versioned.write_version(first_cards(batch).join(known, "identity", "left_anti"), table, name)
    return run


def start_job_alerts(spark: SparkSession, boards: DataFrame, known_links: DataFrame, snapshots_path: str,
                     out_folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start (and with ``available_now``, run to the end of the input) announcing new jobs under
    ``out_folder/alerts``; jobs of ``known_links`` (job_link) are not new. Start again with the same
    folders to go on after a stop."""
    stream = stream_table(spark, snapshots_path, schemas.SNAPSHOTS, max_files_per_trigger)
    cards = C.postings(pages.classified_page_cards(stream, boards)).select(*pages.POSTING_COLUMNS)
    return run_stream(cards, _announce(known_links, out_folder, checkpoint), checkpoint,
                      available_now=available_now)


def read_alerts(spark: SparkSession, out_folder: str) -> DataFrame | None:
    """All jobs announced so far."""
    table = f"{out_folder}/alerts"
    parts = [f"{table}/{v}" for v in versioned.versions(spark, table)]
    return spark.read.parquet(*parts) if parts else None


def alert_new_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Every job that the captured pages show and the stored collection lacks, announced by a stream."""
    out = new_run_folder(spark, "alert_new_postings")
    start_job_alerts(spark, read_boards(spark, table_path(tables, "boards")),
                     read_posting_store(spark, table_path(tables, "posting_store")),
                     table_path(tables, "snapshots"), out, f"{out}/_checkpoint")
    return read_alerts(spark, out).select(*ALERT_COLUMNS)
