"""The combined job list, its searches, durations and the ingest with a custom step, recomputed in plain
Python on a regular copy of the tables and on the dirty one."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalized
from jobsift.functions.pay import parse_pay
from jobsift.operators import cards as C
from jobsift.plans import custom_step, job_list, pages, vacancies
from jobsift.sources import versioned
from jobsift.sources.tables import read_boards, read_snapshots, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    """Folder, valid sightings in order, (url, captured_at) of the pages, and the combined list."""
    folder = data_dir(request.param)
    snapshots = read_snapshots(spark, table_path(folder, "snapshots"))
    cards = pages.classified_page_cards(snapshots, read_boards(spark, table_path(folder, "boards")))
    rows = C.postings(cards).withColumns(parse_pay("salary")).collect()
    seen = sorted({(r.page_id, r.card_pos): r for r in rows}.values(),
                  key=lambda r: (r.captured_at, r.page_id, r.card_pos))
    listed = job_list.combined_job_list(spark, folder)
    return folder, seen, snapshots.select("url", "captured_at").collect(), listed


def _same(found, want):
    assert normalized(found.collect(), found.columns) == normalized(want, found.columns)


def test_combined_list(spark, world):
    folder, seen, captured, listed = world
    start = max(p.captured_at for p in captured) - dt.timedelta(hours=720)
    first, current, groups = {}, {}, defaultdict(list)
    for r in seen:
        first.setdefault(r.job_link, r.captured_at)
        current[r.job_link] = r
    for r in vacancies.matched_vacancies(spark, folder).collect():
        groups[r.vacancy].append(current[r.job_link])
    want = []
    for vacancy, rows in groups.items():
        still = [r for r in rows if r.captured_at >= start]
        if still:
            newest = max(still, key=lambda r: (r.captured_at, r.page_id, r.card_pos))
            want.append(newest.asDict() | dict(
                vacancy=vacancy, links=sorted(r.job_link for r in still), last_seen=newest.captured_at,
                first_seen=min(first[r.job_link] for r in rows)))
    assert 0 < len(want) < len(groups)
    _same(listed, want)


def _words(*texts):
    return re.findall(r"[^\W_]+", " ".join(t for t in texts if t is not None).lower())


def test_searches(spark, world):
    _, _, captured, listed = world
    searches = set()
    for page in captured:
        asked = parse_qs(urlsplit(page.url).query, keep_blank_values=True)
        searches.add((asked.get("q", [""])[0], asked.get("where", [""])[0]))
    records = {r.vacancy: r for r in listed.collect()}
    told = {v: Counter(_words(r.title, r.business, r.location)) for v, r in records.items()}
    holding = Counter(w for words in told.values() for w in words)
    mean = sum(c.total() for c in told.values()) / len(told)
    want = {}
    for q, place in searches:
        scores = {}
        for v, words in told.items():
            shared = set(_words(q, place)) & set(words)
            if shared:
                scores[v] = round(sum(
                    math.log(1 + (len(told) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * words[w]
                    / (words[w] + 1.2 * (0.25 + 0.75 * words.total() / mean)) for w in shared), 6)
        best = sorted(scores, key=lambda v: (-scores[v], v))[:10]
        want.update({(q, place, i): (v, scores[v]) for i, v in enumerate(best, 1)})
    asked = spark.createDataFrame([(p.url,) for p in captured], "url string").select(
        job_list.url_parameter("url", "q").alias("q"), job_list.url_parameter("url", "where").alias("place"))
    found = {(r.q, r.place, r["rank"]): r for r in job_list.best_matches(asked.distinct(), listed).collect()}
    assert found.keys() == want.keys() and want
    for key, (vacancy, score) in want.items():
        assert found[key].vacancy == vacancy and found[key].score == pytest.approx(score, abs=2e-6)


def test_searches_are_scored_in_shares(spark, monkeypatch):
    """One word that all searches and records share makes many pairs; no task gets them all."""
    monkeypatch.setattr(job_list, "PAIRS_PER_TASK", 1000)
    records = spark.range(400).selectExpr("concat('job ', id) as vacancy", "'cook' as title",
                                          "concat('Inn ', id) as business", "'Oakhaven' as location")
    searches = spark.range(20).selectExpr("'cook' as q", "concat('town', id) as place").distinct()
    shares = job_list.match_scores(searches, records).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 400 * 20
    assert max(r["count"] for r in shares) <= 2000
    best = job_list.best_matches(searches, records, top=3).collect()
    assert len(best) == 60 and {r.vacancy for r in best} == {"job 0", "job 1", "job 10"}


def test_durations(spark, world):
    folder, seen, captured, _ = world
    jobs, titles = defaultdict(list), defaultdict(list)
    for r in seen:
        parts = urlsplit(r.job_link)
        jobs[parts.scheme, parts.netloc.lower(), re.sub(";[^/]*", "", parts.path)].append(r)
    end = max(p.captured_at for p in captured).date() - dt.timedelta(days=30)
    for rows in jobs.values():
        last = rows[-1].captured_at.date()
        titles[rows[-1].title.lower()].append((max((last - min(r.date for r in rows)).days, 0), last < end))
    found = {r.title: r for r in job_list.vacancy_durations(spark, folder).collect()}
    assert found.keys() == titles.keys()
    for title, known in titles.items():
        share, after_30, median = 1.0, 1.0, None
        for day in sorted({d for d, closed in known if closed}):
            share *= 1 - known.count((day, True)) / sum(d >= day for d, _ in known)
            after_30 = share if day <= 30 else after_30
            median = day if median is None and share <= 0.5 + 1e-9 else median
        r = found[title]
        assert (r.jobs, r.still_open, r.median_days) == (len(known), sum(not c for _, c in known), median)
        assert r.open_after_30 == pytest.approx(after_30)


def test_custom_step(spark, world, scratch):
    folder, seen, _, _ = world

    def fragile(posting):
        if "e" in posting["title"].lower():
            raise KeyError("made up for the test")
        return "text" if posting["salary"] is None else len(posting["salary"])

    for step in (custom_step.job_number, fragile):
        out = f"{scratch}/{step.__name__}"
        found = custom_step.ingest_with_custom_step(spark, folder, step, out_folder=out).collect()
        want, current = {}, {}
        for r in seen:
            try:
                want[r.page_id, r.card_pos] = int(step(r.asDict()))
                current[r.job_link] = want[r.page_id, r.card_pos]
            except (ValueError, KeyError):
                want[r.page_id, r.card_pos] = None
        assert {(r.page_id, r.card_pos): r.job_number for r in found} == want and len(found) == len(want)
        assert all(r.failed == (r.job_number is None) == (r.error is not None) for r in found)
        postings = versioned.read_current(spark, f"{out}/postings").collect()
        assert {r.job_link: r.job_number for r in postings} == current
        rejects = versioned.read_current(spark, f"{out}/rejects").where("stage = 'custom_step'").collect()
        assert {(r.page_id, r.card_pos) for r in rejects} == {k for k, v in want.items() if v is None}


def test_job_numbers():
    assert custom_step.job_number({"job_link": "https://x.org/view/0123;s=1?r=2"}) == 123
    for link in ("https://x.org", "https://x.org/view/", "https://x.org/1234567890123456789", "https://x.org/٣"):
        with pytest.raises(ValueError):
            custom_step.job_number({"job_link": link})
