"""A job link that holds a third of all sightings: the latest sighting per link and the sighting
history stay exact, and both are planned as partial aggregations before the shuffle, with no
window or sort over the hot link."""

from __future__ import annotations

import datetime as dt
import random

from jobsift.operators import cards as C
from jobsift.plans import reports

FIELDS = "title string, date date, business string, location string, salary string, " \
         "logo string, source string, country string"


def _sightings(spark, n=6000, seed=3):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(n):
        link = "https://jobs.example.org/hot" if i % 3 == 0 else f"https://jobs.example.org/{i % 700}"
        captured = t0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        salary = rnd.choice([None, "", "$20 hourly", "$50,000 annually"])
        rows.append(("T", dt.date(2026, 5, 1), "B", "L", salary, "logo", "src", "CA",
                     link, rnd.randint(0, 300), rnd.randint(0, 30), 7, captured,
                     rnd.randint(1, 5)))
    schema = (f"{FIELDS}, job_link string, page_id bigint, card_pos int, board_id int, "
              "captured_at timestamp, crawl_id int")
    return rows, spark.createDataFrame(rows, schema).repartition(24)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_link_latest_sighting_is_exact_and_partially_aggregated(spark):
    rows, df = _sightings(spark)
    want = {}
    for r in rows:
        order = (r[12], r[9], r[10])
        if r[8] not in want or order > want[r[8]][0]:
            want[r[8]] = (order, r)
    got = {r.job_link: r for r in C.latest_per_link(df, "page_id").collect()}
    assert set(got) == set(want)
    for link, (_, r) in want.items():
        g = got[link]
        assert (g.salary, g.page_id, g.card_pos, g.captured_at) == (r[4], r[9], r[10], r[12])
    plan = _plan(C.latest_per_link(df, "page_id"))
    assert "Window" not in plan
    assert plan.count("Aggregate") >= 2  # partial before the exchange, final after it


def test_hot_link_history_counts_every_sighting(spark):
    rows, df = _sightings(spark)
    history = reports.sighting_history(df)
    got = {r.job_link: r.sightings for r in history.collect()}
    assert got["https://jobs.example.org/hot"] == sum(1 for r in rows if r[8].endswith("/hot"))
    assert sum(got.values()) == len(rows)
    assert "Window" not in _plan(history)
