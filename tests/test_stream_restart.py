"""A stream that stopped at a bad moment goes on, and gives what one batch run gives."""

from __future__ import annotations

import os
import shutil

import pytest

from jobsift.plans import pages
from jobsift.sources import versioned
from jobsift.sources.tables import read_boards, read_snapshots, table_path
from jobsift.streaming import ingest

from compare import assert_same_rows, data_dir


@pytest.fixture
def halves(spark, scratch):
    """The captured pages in two folders of files, and the postings of a batch run over all."""
    folder = data_dir("sf0.001")
    boards = read_boards(spark, table_path(folder, "boards"))
    snapshots = read_snapshots(spark, table_path(folder, "snapshots"))
    for half in (0, 1):
        snapshots.where(f"page_id % 2 = {half}").coalesce(1).write.parquet(f"{scratch}/in{half}")
    batch = pages.ingest_pages(spark, boards, snapshots, f"{scratch}/batch")
    return boards, f"{scratch}/in0", f"{scratch}/in1", batch, scratch


def _same(spark, out, batch):
    columns = pages.POSTING_COLUMNS
    assert_same_rows(ingest.read_postings(spark, out).select(*columns),
                     [r.asDict() for r in batch.postings.select(*columns).collect()])
    keys = ["page_id", "card_pos", "stage"]
    assert_same_rows(ingest.read_rejects(spark, out).select(*keys),
                     [r.asDict() for r in batch.rejects.select(*keys).collect()])


@pytest.mark.parametrize("lost", [[], [ingest.POSTINGS]])
def test_crash_before_the_batch_is_committed(spark, halves, lost):
    """Both outputs, or only the rejects, were written when the stream stopped."""
    boards, first, second, batch, scratch = halves
    inbox, out, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    os.makedirs(inbox)
    for half, folder in enumerate((first, second)):
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        shutil.copy(f"{folder}/{name}", f"{inbox}/{half}.parquet")
        ingest.start_page_ingest(spark, boards, inbox, out, checkpoint)
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    for table in lost:
        newest = sorted(os.listdir(f"{out}/{table}"))[-1]
        os.remove(f"{out}/{table}/{newest}/_SUCCESS")
    ingest.start_page_ingest(spark, boards, inbox, out, checkpoint)
    _same(spark, out, batch)


def test_new_checkpoint_on_the_same_output(spark, halves):
    boards, first, second, batch, scratch = halves
    for name, folder in (("one", first), ("two", second)):
        ingest.start_page_ingest(spark, boards, folder, f"{scratch}/out", f"{scratch}/{name}")
    _same(spark, f"{scratch}/out", batch)


def test_a_batch_writes_postings_by_its_own_size(spark, halves):
    boards, first, second, batch, scratch = halves
    inbox, table = f"{scratch}/in", f"{scratch}/out/{ingest.POSTINGS}"
    pages_left = spark.read.parquet(second)
    sizes = []
    for i, rows in enumerate([spark.read.parquet(first), pages_left.limit(0), pages_left.limit(2), pages_left]):
        rows.coalesce(1).write.mode("append").parquet(inbox)
        ingest.start_page_ingest(spark, boards, inbox, f"{scratch}/out", f"{scratch}/progress")
        sizes.append(versioned.part_sizes(spark, table))
    assert len(sizes[2]) == 3 and sizes[2][0] == sizes[0][0] > max(sizes[2][1:])
    _same(spark, f"{scratch}/out", batch)
    ingest.compact_postings(spark, f"{scratch}/out")
    assert len(versioned.live_parts(spark, table)) == 1
    _same(spark, f"{scratch}/out", batch)
