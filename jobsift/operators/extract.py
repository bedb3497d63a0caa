"""Extraction: captured pages to one row per record (job card, nav item, ...).

Each page is read once, in Python, inside ``mapInArrow``: pages stream through the Python
workers in Arrow batches and records come back in Arrow batches, with the page's own columns
carried along by index (``take``) rather than converted row by row. A record comes back as its nodes;
its fields are picked from them by column expressions. Nothing shuffles here.

Spark cannot push filters or column pruning through ``mapInArrow``, so callers select and filter
pages before extracting; this operator reads only the key columns they ask to keep plus ``html``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions import selectors
from ..functions.selectors import JOB_CARDS, ExtractionProfile, fields, nodes_schema
from ..session import ensure_workers_can_import, spread_for_parsing

# Arrow batches of pages are kept small: one page can be hundreds of KB.
PAGES_PER_BATCH = 64


# Column that says why a page could not be read, for callers that ask for failed pages.
PAGE_ERROR = "page_error"


def _nodes_schema(pages: DataFrame, profile: ExtractionProfile, keep: Sequence[str]) -> StructType:
    return StructType([*[pages.schema[c] for c in keep], StructField(profile.position_column, IntegerType()),
                       *nodes_schema(profile), StructField(PAGE_ERROR, StringType())])


def extract_records(markup: str | None, profile: ExtractionProfile) -> list[list[list[str]]]:
    """The nodes of each record of one page by field, in document order. Its tree is built only if needed."""
    found = profile.reader.records(markup or "")
    if found is None:
        found = [selectors.selected(nodes, profile) for nodes in selectors.extract_records(markup, profile)]
    return found


def _reader(profile: ExtractionProfile, keep: Sequence[str], arrow_schema: pa.Schema,
            keep_empty_pages: bool, keep_failed_pages: bool):
    keep = list(keep)
    no_nodes = [None] * len(profile.node_columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, PAGES_PER_BATCH):
                batch = big.slice(start, PAGES_PER_BATCH)
                rows: list[tuple] = []  # page, position in it, nodes by field, error
                for i, markup in enumerate(batch.column("html").to_pylist()):
                    error = None
                    try:
                        records = extract_records(markup, profile)
                    except Exception as failure:  # one odd page must not stop the job
                        records, error = [], f"{type(failure).__name__}: {failure}"
                    if not records and (keep_empty_pages or keep_failed_pages and error):
                        rows.append((i, None, *no_nodes, error))
                    rows += [(i, pos, *nodes, None) for pos, nodes in enumerate(records)]
                page, *found = zip(*rows) if rows else [()] * (3 + len(no_nodes))
                take = pa.array(page, type=pa.int64())
                columns = [batch.column(c).take(take) for c in keep]
                columns += [pa.array(values, type=field.type)
                            for values, field in zip(found, list(arrow_schema)[len(keep):])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return run


def extract(pages: DataFrame, profile: ExtractionProfile = JOB_CARDS,
            keep: Sequence[str] = ("page_id",), keep_empty_pages: bool = False,
            keep_failed_pages: bool = False) -> DataFrame:
    """One row per record of each page, numbered from 0 in document order per page.

    ``keep`` names page columns copied onto every record. A null page yields no records, and a
    page without matching elements yields none; with ``keep_empty_pages`` each such page yields
    one marker row instead, whose position and fields are null, so that page-level counts see
    every page without joining back to the page table.

    A page that cannot be read counts as one without records and never stops the job. With
    ``keep_failed_pages`` it yields a marker row too, and the column ``page_error`` (null on all
    other rows) says what went wrong.
    """
    spark = pages.sparkSession
    ensure_workers_can_import(spark)
    schema = _nodes_schema(pages, profile, keep)
    source = spread_for_parsing(pages.select(*keep, "html"))
    run = _reader(profile, keep, to_arrow_schema(schema), keep_empty_pages, keep_failed_pages)
    error = [PAGE_ERROR] if keep_failed_pages else []
    return source.mapInArrow(run, schema).select(*keep, profile.position_column, *fields(profile), *error)
