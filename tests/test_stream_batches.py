"""Streams read many small files in few micro-batches, and a repeated page changes nothing."""

from __future__ import annotations

import os
import shutil

import pytest

from jobsift.plans import card_fields, pages
from jobsift.session import shared_folder
from jobsift.streaming import alerts, ingest

from compare import data_dir, normalized


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory):
    """The tables with pages and cards in six files each, some rows in two files."""
    source, folder = data_dir("sf0.001"), str(tmp_path_factory.mktemp("small-files"))
    for name in ("boards", "posting_store"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    for name, again in (("snapshots", "page_id % 3 = 0"), ("raw_cards", "card_pos % 3 = 0")):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.repartition(5).write.parquet(f"{folder}/{name}.parquet")
        rows.where(again).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, batch", [
    (ingest.ingest_stream, pages.ingest_batch),
    (alerts.alert_new_postings, None),
    (ingest.stream_hourly_card_counts, None),
    (ingest.stream_windowed_counts_watermark, None),
    (ingest.stream_rejects, pages.ingest_batch_rejects),
    (ingest.ingest_stream_restart, pages.ingest_batch),
    (ingest.ingest_cards_stream, card_fields.ingest_cards)], ids=lambda f: getattr(f, "__name__", ""))
def test_small_files_share_a_micro_batch(spark, small_files, job, batch):
    top = f"{shared_folder(spark).removeprefix('file:')}/jobsift"

    def checkpoints():
        return {f"{top}/{a}/{b}/_checkpoint" for a in (os.listdir(top) if os.path.isdir(top) else [])
                for b in os.listdir(f"{top}/{a}") if os.path.isdir(f"{top}/{a}/{b}/_checkpoint")}
    before = checkpoints()
    found = job(spark, small_files)
    (progress,) = checkpoints() - before
    offsets = [name for name in os.listdir(f"{progress}/sources/0") if not name.startswith(".")]
    assert len(offsets) == 1
    want = (batch or job)(spark, small_files if batch else data_dir("sf0.001"))
    columns = want.columns
    assert normalized(found.collect(), columns) == normalized(want.collect(), columns)
