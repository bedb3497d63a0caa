"""Laws of the ingest and merge jobs: order and split independence, idempotent reruns, stream
equals batch (also across restarts and repeated deliveries), strict input schemas."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalized
from jobsift.plans import card_fields, pages, store
from jobsift.sources.tables import (SchemaMismatch, read_boards, read_snapshots,
                                    read_table, table_path)
from jobsift import schemas
from jobsift.streaming import ingest as streaming

FIELDS = ["job_link", "title", "date", "business", "location", "salary", "logo", "source",
          "country"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _split_pages(spark, folder, out, parts=4, repeat=False):
    """Write the snapshot table as several files (one per part), optionally delivering every
    page of the first part again in the last file."""
    snaps = read_snapshots(spark, table_path(folder, "snapshots"))
    bucket = F.col("page_id") % parts
    for i in range(parts):
        part = snaps.filter(bucket == i)
        if repeat and i == parts - 1:
            part = part.unionByName(snaps.filter(bucket == 0))
        part.coalesce(1).write.parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(parts)]


def test_pages_in_any_split_order_or_repetition_give_the_same_postings(spark, folder, scratch):
    boards = read_boards(spark, table_path(folder, "boards"))
    snaps = read_snapshots(spark, table_path(folder, "snapshots"))
    whole = pages.ingest_pages(spark, boards, snaps, f"{scratch}/whole").postings
    doubled = pages.ingest_pages(spark, boards, snaps.unionByName(snaps.filter("page_id % 3 = 0")),
                                 f"{scratch}/doubled")
    assert normalized(doubled.postings.collect(), whole.columns) == \
        normalized(whole.collect(), whole.columns)
    cards = doubled.cards.dropDuplicates(["page_id", "card_pos"])
    counts = {r.status: r["count"] for r in cards.groupBy("status").count().collect()}
    assert cards.count() == sum(counts.values())
    assert doubled.rejects.count() == counts["dropped"] + counts["rejected"]


def test_incremental_halves_in_either_order_equal_one_load(spark, folder, scratch):
    snaps = read_snapshots(spark, table_path(folder, "snapshots"))
    first, second = snaps.filter("page_id % 2 = 0"), snaps.filter("page_id % 2 = 1")
    once = store.ingest_incremental(spark, folder, f"{scratch}/once")
    cols = [c for c in once.columns if c != "in_batch"]
    for name, order in (("ab", (first, second)), ("ba", (second, first))):
        out = f"{scratch}/{name}"
        for i, part in enumerate(order):
            result = store.ingest_incremental(spark, folder, out, snapshots=part, run_id=str(i))
        assert normalized(result.collect(), cols) == normalized(once.collect(), cols)
    again = store.ingest_incremental(spark, folder, f"{scratch}/ab", snapshots=snaps, run_id="x")
    assert normalized(again.collect(), cols) == normalized(once.collect(), cols)


def test_upsert_twice_changes_no_field_and_keeps_one_row_per_link(spark, folder, scratch):
    first = store.upserted_postings(spark, folder, scratch)
    second = store.upserted_postings(spark, folder, scratch)
    assert first.count() == first.select("job_link").distinct().count()
    cols = [c for c in first.columns if c != "in_batch"]
    assert normalized(first.collect(), cols) == normalized(second.collect(), cols)
    stored = {r.job_link for r in spark.read.parquet(table_path(folder, "posting_store"))
              .select("job_link").collect()}
    assert stored <= {r.job_link for r in first.select("job_link").collect()}


def test_stream_equals_batch_with_repeats_and_restarts(spark, folder, scratch):
    boards = read_boards(spark, table_path(folder, "boards"))
    snaps = read_snapshots(spark, table_path(folder, "snapshots"))
    batch = pages.ingest_pages(spark, boards, snaps, f"{scratch}/batch")
    inbox = f"{scratch}/inbox"
    parts = _split_pages(spark, folder, f"{scratch}/parts", repeat=True)
    out, ckpt = f"{scratch}/stream", f"{scratch}/ckpt"
    os.makedirs(inbox)
    # Files arrive between restarts; each start processes what is there and stops.
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        streaming.start_page_ingest(spark, boards, inbox, out, ckpt, max_files_per_trigger=1)
    got = streaming.read_postings(spark, out)
    cols = batch.postings.columns
    assert normalized(got.collect(), cols) == normalized(batch.postings.collect(), cols)
    rejects = streaming.read_rejects(spark, out)
    rcols = ["page_id", "card_pos", "stage", "errors"]
    assert normalized(rejects.collect(), rcols) == normalized(batch.rejects.collect(), rcols)


def test_card_stream_equals_card_batch(spark, folder, scratch):
    boards = read_boards(spark, table_path(folder, "boards"))
    raw = spark.read.parquet(table_path(folder, "raw_cards"))
    inbox = f"{scratch}/cards"
    raw.repartition(3).write.parquet(inbox)
    raw.filter("card_pos % 5 = 0").coalesce(1).write.mode("append").parquet(inbox)
    out = f"{scratch}/out"
    streaming.start_card_ingest(spark, boards, inbox, out, f"{scratch}/ckpt",
                                max_files_per_trigger=1)
    got = streaming.read_postings(spark, out)
    want = card_fields.latest_postings(spark, folder)
    assert normalized(got.collect(), want.columns) == normalized(want.collect(), want.columns)


def test_hourly_counts_stream_equals_page_yield(spark, folder, scratch):
    from jobsift.plans import reports
    got = streaming.stream_hourly_card_counts(spark, folder)
    per_page = reports.page_card_yield(spark, folder)
    want = (per_page.groupBy("board_id", F.date_trunc("hour", "captured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 *[F.sum(c).cast("long").alias(c) for c in ("cards", "dropped", "rejected",
                                                           "valid")]))
    assert normalized(got.collect(), want.columns) == normalized(want.collect(), want.columns)


def test_a_file_with_other_types_fails_instead_of_being_coerced(spark, scratch):
    bad = f"{scratch}/bad"
    spark.range(3).select(F.col("id").cast("int").alias("page_id"), F.lit("x").alias("url"),
                          F.lit("<p>").alias("html")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, schemas.PAGES)
