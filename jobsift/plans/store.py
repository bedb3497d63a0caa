"""Jobs on the stored posting collection: typing it, repairing duplicate links, merging new
postings into it, and the incremental page ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cards as C
from ..operators import merge as M
from ..session import new_run_folder
from ..sources import versioned
from ..sources.tables import read_boards, read_posting_store, read_snapshots, table_path
from . import card_fields, pages

STORE_COLUMNS = ["record_id", "job_link", "title", "date", "date_text", "business", "location",
                 "salary", "logo", "source", "country"]


def _typed_store(spark: SparkSession, tables: str) -> DataFrame:
    return M.typed_store(read_posting_store(spark, table_path(tables, "posting_store")))


def stored_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored record, text unchanged, with its date typed."""
    return _typed_store(spark, tables).select(*STORE_COLUMNS)


def repaired_store(spark: SparkSession, tables: str, out_folder: str | None = None) -> DataFrame:
    """One record per job link, with the number of records stored under it; written as a new
    version of the repaired table and returned read back."""
    out = out_folder or new_run_folder(spark, "repair_store")
    repaired = M.collapse_store(_typed_store(spark, tables)).select(
        "job_link", "record_id", *M.STORE_FIELDS, "copies")
    return spark.read.parquet(versioned.write_version(repaired, f"{out}/store"))


def _merged_columns(key: str) -> list[str]:
    return (["job_link", "record_id"] + M.STORE_FIELDS
            + ["captured_at", key, "card_pos", "in_batch", "store_copies"])


def upsert(spark: SparkSession, postings_table: str, batch: DataFrame, key: str,
           initial_store: DataFrame | None = None) -> DataFrame:
    """Merge ``batch`` into the current version of ``postings_table`` (or into the typed
    ``initial_store`` while the table has no version) and write the result as its next
    version; returns that version read back."""
    current = versioned.read_current(spark, postings_table)
    if current is None:
        if initial_store is None:
            raise ValueError(f"{postings_table} has no version and no initial store was given")
        current = M.collapse_store(initial_store)
    merged = M.merge_postings(current, batch, key).select(*_merged_columns(key))
    return spark.read.parquet(versioned.write_version(merged, postings_table))


def merged_postings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored collection with the current postings of the card table upserted into it."""
    batch = card_fields.latest_postings(spark, tables)
    target = M.collapse_store(_typed_store(spark, tables))
    return M.merge_postings(target, batch, "capture_id").select(*_merged_columns("capture_id"))


def upserted_postings(spark: SparkSession, tables: str, out_folder: str | None = None
                      ) -> DataFrame:
    """Persist the card table's current postings into the postings table as a new complete
    version (the stored collection is the first version's target)."""
    out = out_folder or new_run_folder(spark, "upsert_postings")
    batch = card_fields.latest_postings(spark, tables)
    return upsert(spark, f"{out}/postings", batch, "capture_id", _typed_store(spark, tables))


def ingest_incremental(spark: SparkSession, tables: str, out_folder: str | None = None,
                       snapshots: DataFrame | None = None, run_id: str = "full"
                       ) -> DataFrame:
    """Ingest captured pages into the stored collection: the pages' current postings are
    upserted by job link into the postings table (a new version), and their rejects are
    written under ``run_id``; rerunning the same pages changes no field."""
    out = out_folder or new_run_folder(spark, "ingest_incremental")
    if snapshots is None:
        snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    boards = read_boards(spark, table_path(tables, "boards"))
    result = pages.ingest_pages(spark, boards, snapshots, f"{out}/runs/{run_id}")
    batch = result.postings.select(*pages.POSTING_COLUMNS)
    return upsert(spark, f"{out}/postings", batch, "page_id", _typed_store(spark, tables))


def store_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Before upserting the pages' current postings: what happens to each job link."""
    boards = read_boards(spark, table_path(tables, "boards"))
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    classified = pages.classified_page_cards(snapshots, boards)
    batch = C.latest_per_link(C.postings(classified), "page_id")
    return M.change_log(_typed_store(spark, tables), batch)


# --- DuckDB statements of the results --------------------------------------------------------

_ISO_RE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _sql_stored_date(x: str) -> str:
    iso = (f"CASE WHEN regexp_matches({x}, '{_ISO_RE}') "
           f"AND CAST(regexp_extract({x}, '{_ISO_RE}', 1) AS INTEGER) > 0 "
           f"THEN try_cast({x} AS DATE) END")
    return f"coalesce({iso}, {card_fields._sql_posted_date(x)})"


STORED_POSTINGS_SQL = f"""
SELECT record_id, job_link, title, {_sql_stored_date('date')} AS date, date AS date_text,
       business, location, salary, logo, source, country
FROM posting_store
"""

REPAIRED_STORE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY record_id) AS rn,
         count(*) OVER (PARTITION BY job_link) AS copies
  FROM posting_store
)
SELECT job_link, record_id, title, {_sql_stored_date('date')} AS date, business, location,
       salary, logo, source, country, CAST(copies AS INTEGER) AS copies
FROM ranked WHERE rn = 1
"""
