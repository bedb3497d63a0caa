"""The stored collection as read and as repaired, compared with DuckDB statements of the
results, on a regular and on a dirty copy of the tables (repeated links, nulls)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from jobsift.plans import store

CASES = [
    (store.stored_postings, store.STORED_POSTINGS_SQL),
    (store.repaired_store, store.REPAIRED_STORE_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, copy, job, sql):
    folder = data_dir(copy)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))


def test_repaired_store_has_one_record_per_link(spark):
    folder = data_dir("odd")
    repaired = store.repaired_store(spark, folder)
    rows = repaired.collect()
    assert len({r.job_link for r in rows}) == len(rows)
    assert sum(r.copies for r in rows) == store.stored_postings(spark, folder).count()
