"""A page that cannot be read is reported, and all others are ingested."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import jobsift.operators.extract as extraction
from jobsift.plans import pages
from jobsift.sources.tables import read_boards, read_snapshots, table_path
from jobsift.streaming import ingest

from compare import assert_same_rows, data_dir

BAD_PAGE = -1


@pytest.fixture
def inputs(spark, scratch, monkeypatch):
    """Captured pages, and a folder with the same pages and one that breaks the parser."""
    read = extraction.extract_records

    def fragile(markup, profile):
        if markup == "<p>unreadable":
            raise ValueError("made up for the test")
        return read(markup, profile)

    monkeypatch.setattr(extraction, "extract_records", fragile)
    folder = data_dir("sf0.001")
    good = read_snapshots(spark, table_path(folder, "snapshots"))
    bad = good.limit(1).withColumns({"page_id": F.lit(BAD_PAGE).cast(good.schema["page_id"].dataType),
                                     "html": F.lit("<p>unreadable")})
    good.unionByName(bad).coalesce(1).write.parquet(f"{scratch}/in")
    return read_boards(spark, table_path(folder, "boards")), good, f"{scratch}/in"


def _rows(df):
    return [r.asDict() for r in df.select(*pages.POSTING_COLUMNS).collect()]


def test_bad_page_in_batch_and_stream(spark, inputs, scratch):
    boards, good, mixed = inputs
    want = _rows(pages.ingest_pages(spark, boards, good, f"{scratch}/good").postings)
    batch = pages.ingest_pages(spark, boards, read_snapshots(spark, mixed), f"{scratch}/batch")
    ingest.start_page_ingest(spark, boards, mixed, f"{scratch}/out", f"{scratch}/checkpoint")
    for postings, failed in ((batch.postings, batch.failed_pages),
                             (ingest.read_postings(spark, f"{scratch}/out"),
                              ingest.read_failed_pages(spark, f"{scratch}/out"))):
        assert_same_rows(postings.select(*pages.POSTING_COLUMNS), want)
        assert [(r.page_id, r.page_error) for r in failed.collect()] == [
            (BAD_PAGE, "ValueError: made up for the test")]
