"""Card field steps over the extracted card table, compared with DuckDB statements of their
results, on a regular and on a dirty copy of the tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from jobsift.plans import card_fields as cf

CASES = [
    (cf.cleaned_text_fields, cf.CLEANED_TEXT_SQL),
    (cf.stripped_dates, cf.STRIPPED_DATES_SQL),
    (cf.cleaned_titles, cf.CLEANED_TITLES_SQL),
    (cf.joined_locations, cf.JOINED_LOCATIONS_SQL),
    (cf.posted_dates, cf.POSTED_DATES_SQL),
    (cf.card_provenance, cf.CARD_PROVENANCE_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, copy, job, sql):
    folder = data_dir(copy)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))
