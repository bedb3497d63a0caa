"""Structured Streaming ingest: pages (or extracted cards) arriving as files become the current
postings table and an append-only rejects table, micro-batch by micro-batch.

* A page delivered again, in the same or a later micro-batch, changes nothing: the latest sighting of a
  link stays the same, and a batch appends only rejects that no earlier batch has reported. So the ingest
  needs no streaming state. A late page is still accepted, and its sightings only win where they are the
  newest for their link.
* ``foreachBatch`` writes each micro-batch idempotently, keyed by batch id: the batch's cards
  are written once (parsing happens once and the lineage is cut), and its rejects and the latest
  sighting of each of its links are appended as the batch's parts of the rejects and postings tables.
  Readers take the latest sighting over the parts. Once the parts appended to the postings are as large as
  what they were appended to, all become one part, so what a batch writes depends on its own size,
  not on the table's. A batch replayed after a crash skips the outputs it already completed and
  rewrites the ones it did not; half-written output is never read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import utc_hour
from ..functions.selectors import JOB_CARDS
from ..operators import cards as C
from ..operators.extract import PAGE_ERROR, extract
from ..plans import pages
from ..plans.card_fields import CURRENT_COLUMNS
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, stream_table, table_path

POSTINGS, REJECTS, CARDS = "postings", "rejects", "cards"

# Bytes of appended postings that are not worth compacting: mostly what any file holds besides its rows.
SMALL_PARTS = 64 << 10

COUNTS_SCHEMA = ("board_id int, hour timestamp, pages bigint, cards bigint, dropped bigint, "
                 "rejected bigint, valid bigint")


def read_rejects(spark: SparkSession, out_folder: str) -> DataFrame | None:
    """The rejects table a stream has appended so far: all complete micro-batch parts."""
    table = f"{out_folder}/{REJECTS}"
    parts = [f"{table}/{v}" for v in versioned.versions(spark, table)]
    return spark.read.parquet(*parts) if parts else None


def read_postings(spark: SparkSession, out_folder: str) -> DataFrame | None:
    """The current postings: each link's latest sighting among all parts appended so far."""
    parts = versioned.live_parts(spark, f"{out_folder}/{POSTINGS}")
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    return C.latest_per_link(rows, "page_id" if "page_id" in rows.columns else "capture_id")


def compact_postings(spark: SparkSession, out_folder: str) -> None:
    """Write the current postings as one part that stands for all parts so far. A stream does this
    itself after enough batches."""
    versioned.write_version(read_postings(spark, out_folder), f"{out_folder}/{POSTINGS}", versioned.COMPACTED)


def read_failed_pages(spark: SparkSession, out_folder: str) -> DataFrame | None:
    """Pages that a page ingest could not read, with the error; the stream went on without them."""
    table = f"{out_folder}/{CARDS}"
    parts = [f"{table}/{v}" for v in versioned.versions(spark, table)]
    return pages.failed_pages(spark.read.parquet(*parts)) if parts else None


def batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one query. A new checkpoint counts batches from 0 again, so the
    query's id (which Spark keeps in the checkpoint) is part of the name."""
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{query.replace('-', '')}.{batch_id}"


def _read_through(batch: DataFrame) -> None:
    """Run a batch whose results are already there: its streaming state must still be committed,
    or the query could never go on."""
    batch.write.format("noop").mode("overwrite").save()


def _upsert_batch(out_folder: str, key: str, checkpoint: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        postings_table = f"{out_folder}/{POSTINGS}"
        rejects_table = f"{out_folder}/{REJECTS}"
        name = batch_key(spark, checkpoint, batch_id)
        done_postings = versioned.has_version(spark, postings_table, name)
        done_rejects = versioned.has_version(spark, rejects_table, name)
        if done_postings and done_rejects:
            return
        cards_path = versioned.write_version(batch, f"{out_folder}/{CARDS}", name)
        cards = spark.read.parquet(cards_path)
        if PAGE_ERROR in cards.columns:
            cards = cards.where(F.col(PAGE_ERROR).isNull()).drop(PAGE_ERROR)
        if not done_rejects:
            part = C.rejects(cards, key).dropDuplicates([key, "card_pos"])
            earlier = read_rejects(spark, out_folder)
            if earlier is not None:
                part = part.join(earlier.select(key, "card_pos"), [key, "card_pos"], "left_anti")
            part = part.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            versioned.write_version(part, rejects_table, name)
        if not done_postings:
            versioned.write_version(C.latest_per_link(C.postings(cards), key), postings_table, name)
            first, *appended = versioned.part_sizes(spark, postings_table)
            if sum(appended) > max(first, SMALL_PARTS):
                compact_postings(spark, out_folder)
    return run


def run_stream(query_df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
         available_now: bool = True, processing_time: str | None = None):
    writer = (query_df.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_page_ingest(spark: SparkSession, boards: DataFrame, snapshots_path: str,
                      out_folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start (and with ``available_now``, run to the end of the input) the streaming page
    ingest. Postings and rejects accumulate under ``out_folder``; progress is kept in
    ``checkpoint``, so starting again with the same folders resumes where it stopped."""
    stream = stream_table(spark, snapshots_path, schemas.SNAPSHOTS, max_files_per_trigger)
    cards = pages.ingested_cards(stream, boards)
    return run_stream(cards, _upsert_batch(out_folder, "page_id", checkpoint), checkpoint,
                available_now=available_now)


CARD_STREAM_COLUMNS = ["capture_id", "card_pos", "board_id", "captured_at", "title", "date",
                       "business", "location", "salary", "job_link", "logo", "source", "country",
                       "unwanted_text", "drop_reason", "errors", "status"]


def start_card_ingest(spark: SparkSession, boards: DataFrame, raw_cards_path: str,
                      out_folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """The streaming ingest over card fields extracted upstream, like the worker queue that
    validates, normalises and upserts scraped items one by one."""
    stream = stream_table(spark, raw_cards_path, schemas.RAW_CARDS, max_files_per_trigger)
    cards = C.classify(stream, boards).select(*CARD_STREAM_COLUMNS)
    return run_stream(cards, _upsert_batch(out_folder, "capture_id", checkpoint), checkpoint,
                available_now=available_now)


def _write_complete(table: str, checkpoint: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        name = batch_key(batch.sparkSession, checkpoint, batch_id)
        if versioned.has_version(batch.sparkSession, table, name):
            return _read_through(batch)
        versioned.write_version(batch, table, name)
    return run


def _page_status_stream(spark: SparkSession, boards: DataFrame, snapshots_path: str,
                        max_files_per_trigger: int | None, once: bool = False) -> DataFrame:
    """Cards of the arriving pages with their status, and a marker row for a page without cards; with
    ``once``, only those of a page's first capture. The state then holds ids of pages, not of cards."""
    stream = stream_table(spark, snapshots_path, schemas.SNAPSHOTS, max_files_per_trigger)
    if once:
        stream = stream.dropDuplicates(["page_id"])
    rows = extract(stream, JOB_CARDS, keep=pages.PAGE_COLUMNS, keep_empty_pages=True)
    classified = C.classify(rows, boards)
    return classified.select(
        "page_id", "board_id", "captured_at", "card_pos",
        F.when(F.col("card_pos").isNotNull(), F.col("status")).alias("status"))


def _status_counts():
    def count(status):
        return F.count(F.when(F.col("status") == status, F.lit(1))).alias(status)
    first_row = F.col("card_pos").isNull() | (F.col("card_pos") == 0)
    return [F.sum(first_row.cast("long")).alias("pages"), F.count("card_pos").alias("cards"),
            count("dropped"), count("rejected"), count("valid")]


def start_hourly_card_counts(spark: SparkSession, boards: DataFrame, snapshots_path: str,
                             out_folder: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Cards found and valid per board and UTC capture hour, updated after each micro-batch.
    Late pages are added to their capture hour whenever they arrive; a page delivered twice
    counts once. Each micro-batch writes the whole (small) counts table as a new version."""
    rows = _page_status_stream(spark, boards, snapshots_path, max_files_per_trigger, once=True)
    counts = (rows.groupBy("board_id", utc_hour("captured_at").alias("hour"))
              .agg(*_status_counts()))
    return run_stream(counts, _write_complete(f"{out_folder}/counts", checkpoint), checkpoint,
                output_mode="complete", available_now=available_now)


def start_windowed_card_counts(spark: SparkSession, boards: DataFrame, snapshots_path: str,
                               out_folder: str, checkpoint: str, lateness: str = "6 hours",
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Hourly card counts that are final: an hour is written once the watermark (latest capture
    seen minus ``lateness``) has passed its end, and pages arriving later than that are
    dropped. State is bounded by the watermark, unlike the open-ended hourly counts."""
    rows = _page_status_stream(spark, boards, snapshots_path, max_files_per_trigger)
    counts = (rows.withWatermark("captured_at", lateness)
              .dropDuplicatesWithinWatermark(["page_id", "card_pos"])
              .groupBy("board_id", F.window("captured_at", "1 hour").alias("w"))
              .agg(*_status_counts())
              .select("board_id", F.col("w.start").alias("hour"), "pages", "cards", "dropped",
                      "rejected", "valid"))
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", f"{out_folder}/counts"))
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


# --- jobs over a folder of tables -----------------------------------------------------------

def _boards(spark: SparkSession, tables: str) -> DataFrame:
    return read_boards(spark, table_path(tables, "boards"))


def ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the captured pages into the postings table; returns the table once the whole input has
    been read."""
    out = new_run_folder(spark, "ingest_stream")
    start_page_ingest(spark, _boards(spark, tables), table_path(tables, "snapshots"), out,
                      f"{out}/_checkpoint")
    return read_postings(spark, out).select(*pages.POSTING_COLUMNS)


def ingest_stream_restart(spark: SparkSession, tables: str) -> DataFrame:
    """The streaming page ingest started, stopped and started again on the same checkpoint and
    output folders; the second start resumes from the checkpoint and re-reads nothing."""
    out = new_run_folder(spark, "ingest_stream_restart")
    boards = _boards(spark, tables)
    for _ in range(2):
        start_page_ingest(spark, boards, table_path(tables, "snapshots"), out,
                          f"{out}/_checkpoint")
    return read_postings(spark, out).select(*pages.POSTING_COLUMNS)


def stream_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The rejects table the streaming page ingest has appended once the input is read."""
    out = new_run_folder(spark, "stream_rejects")
    start_page_ingest(spark, _boards(spark, tables), table_path(tables, "snapshots"), out,
                      f"{out}/_checkpoint")
    rejects = read_rejects(spark, out)
    return rejects.select("page_id", "card_pos", "stage", "errors", "batch_id")


def ingest_cards_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the extracted card table through validation, normalisation and upsert."""
    out = new_run_folder(spark, "ingest_cards_stream")
    start_card_ingest(spark, _boards(spark, tables), table_path(tables, "raw_cards"), out,
                      f"{out}/_checkpoint")
    return read_postings(spark, out).select(*CURRENT_COLUMNS)


def stream_hourly_card_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly card counts per board, maintained by a stream over the captured pages."""
    out = new_run_folder(spark, "stream_hourly_card_counts")
    start_hourly_card_counts(spark, _boards(spark, tables), table_path(tables, "snapshots"),
                             out, f"{out}/_checkpoint")
    return versioned.read_current(spark, f"{out}/counts").select(
        "board_id", "hour", "pages", "cards", "dropped", "rejected", "valid")


def stream_windowed_counts_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Final hourly card counts per board under a six-hour lateness limit."""
    out = new_run_folder(spark, "stream_windowed_counts")
    start_windowed_card_counts(spark, _boards(spark, tables), table_path(tables, "snapshots"),
                               out, f"{out}/_checkpoint")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")
