"""Histories, consolidated records, matched vacancies, pay, alerts and pages set aside, recomputed in plain
Python on a regular copy of the tables and on the dirty one."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalized
from jobsift.functions.pay import parse_pay
from jobsift.operators import cards as C
from jobsift.plans import history, pages, reports, vacancies
from jobsift.schemas import CONTENT_FIELDS
from jobsift.sources.tables import read_boards, read_posting_store, read_snapshots, table_path
from jobsift.streaming import alerts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    """Folder, valid sightings in order, and current postings."""
    folder = data_dir(request.param)
    cards = pages.classified_page_cards(read_snapshots(spark, table_path(folder, "snapshots")),
                                        read_boards(spark, table_path(folder, "boards")))
    seen = {(r.page_id, r.card_pos): r for r in C.postings(cards).collect()}
    seen = sorted(seen.values(), key=lambda r: (r.captured_at, r.page_id, r.card_pos))
    return folder, seen, {r.job_link: r for r in seen}


def _identity(link):
    if not re.match("https?://", link, re.I):
        return link
    parts = urlsplit(link)
    return f"{parts.scheme}://{parts.netloc.lower()}" + re.sub(";[^/]*", "", parts.path)


def _same(found, want):
    assert normalized(found.collect(), found.columns) == normalized(want, found.columns)


def _versions(seen):
    by_link, want = defaultdict(list), []
    for r in seen:
        state, versions = tuple(r[f] for f in CONTENT_FIELDS), by_link[r.job_link]
        if versions and versions[-1][0] == state:
            versions[-1][2] += 1
        else:
            versions.append([state, r.captured_at, 1])
    for link, versions in by_link.items():
        ends = [v[1] for v in versions[1:]] + [None]
        want += [dict(zip(CONTENT_FIELDS, state), job_link=link, version=i, valid_from=start, valid_to=end,
                      sightings=n) for i, ((state, start, n), end) in enumerate(zip(versions, ends), 1)]
    return want


def test_posting_history(spark, world):
    folder, seen, _ = world
    _same(history.posting_history(spark, folder), _versions(seen))


def test_history_of_one_link_on_very_many_pages(spark):
    # A posting made up for the test: it changes, changes back, and is seen on twelve days.
    start = dt.datetime(2026, 3, 1)
    rows = [("x", start + dt.timedelta(minutes=10 * i), i, 0, f"t{i % 700 // 350}", None, "b", "l",
             None if i % 90 else "", "g", "s", "c") for i in range(1700)]
    schema = ("job_link string, captured_at timestamp, page_id long, card_pos int, title string, date date, "
              "business string, location string, salary string, logo string, source string, country string")
    given = spark.createDataFrame(rows, schema)
    _same(history.posting_versions(given).select(*history.HISTORY_COLUMNS), _versions(given.collect()))
    plan = history.posting_versions(given)._jdf.queryExecution().toString()
    assert "cartesian" not in plan.lower()


def test_consolidated_postings(spark, world):
    folder, _, current = world
    stored = vacancies.typed_store(read_posting_store(spark, table_path(folder, "posting_store"))).collect()
    groups = defaultdict(list)
    for r in stored:
        groups[_identity(r.job_link)].append(((0, r.record_id), r, None, r.record_id))
    for r in current.values():
        groups[_identity(r.job_link)].append(
            ((1, r.captured_at, r.page_id, r.card_pos), r, r.captured_at, None))
    want = []
    for identity, candidates in groups.items():
        _, r, captured_at, _ = max(candidates, key=lambda c: c[0])
        want.append({f: r[f] for f in ["job_link", *CONTENT_FIELDS]} | {
            "identity": identity, "captured_at": captured_at,
            "record_id": max((c[3] for c in candidates if c[3]), default=None),
            "links": sorted({c[1].job_link for c in candidates})})
    _same(vacancies.consolidated_postings(spark, folder), want)


def test_matched_vacancies(spark, world):
    folder, _, current = world
    def fold(text):
        return " ".join(text.split()).lower()

    def words(text):
        return set(re.findall(r"[^\W_]+", text.lower()))

    links = sorted(current)
    root = {link: link for link in links}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    places, told = defaultdict(list), {link: words(current[link].title) for link in links}
    for link in links:
        r = current[link]
        places[_identity(link)].append((link, True))
        if r.location != "Not specified":
            places[fold(r.business), fold(r.location)].append((link, False))
    for members in places.values():
        for i, (a, variant) in enumerate(members):
            for b, _ in members[:i]:
                shared = len(told[a] & told[b])
                if variant or shared and 2 * shared >= len(told[a] | told[b]):
                    x, y = find(a), find(b)
                    root[max(x, y)] = min(x, y)
    sizes = Counter(map(find, links))
    boards = defaultdict(set)
    for link in links:
        boards[find(link)].add(current[link].board_id)
    _same(vacancies.matched_vacancies(spark, folder),
          [dict(job_link=a, vacancy=find(a), postings=sizes[find(a)], boards=len(boards[find(a)])) for a in links])


PAY = {  # Texts made up for the test.
    "$40,000 to $48,000 annually": ("40000.00", "48000.00", "annually"),
    "$20.00 TO $16.50 Hourly (to be negotiated)": ("16.50", "20.00", "hourly"),
    "$123456789 monthly": ("123456789.00", "123456789.00", "monthly"), "$1234567890 monthly": None,
    "$1,23 weekly": None, "$1234,567 weekly": None, "$5.5 daily": None, " $5 daily": None, "$5 daily ": None,
    "$5 daily\n": None, "$5  daily": None, "Salary not available": None, "": None, None: None}


def test_pay_texts(spark):
    rows = spark.createDataFrame([(text,) for text in PAY], "salary string").withColumns(parse_pay("salary"))
    for r in rows.collect():
        want = PAY[r.salary]
        assert tuple(r)[1:] == ((Decimal(want[0]), Decimal(want[1]), want[2]) if want else (None,) * 3)


def test_pay_quartiles_are_pays_of_postings(spark):
    rows = [("Nurse" if i % 2 else "NURSE", None if n % 2 else "CA", f"b{i % 3}", f"${(i * 7) % 5 + n} hourly")
            for n in range(1, 9) for i in range(n)] + [("Nurse", "CA", "b", "unknown")]
    found = vacancies.pay_quartiles(spark.createDataFrame(
        rows, "title string, country string, business string, salary string"))
    groups = defaultdict(list)
    for title, country, business, salary in rows[:-1]:
        groups[title.lower(), country].append((float(salary[1:-7]), business))
    want = []
    for (title, country), paid in groups.items():
        pays = sorted(p for p, _ in paid)
        p25, median, p75 = (pays[math.ceil(share * len(pays)) - 1] for share in (0.25, 0.5, 0.75))
        want.append(dict(title=title, country=country, pay_period="hourly", postings=len(paid), pay_p25=p25,
                         employers=len({b for _, b in paid}), pay_median=median, pay_p75=p75))
    _same(found, want)


def test_pay_of_the_tables_adds_up(spark, world):
    folder, _, current = world
    pay = vacancies.posting_pay(spark, folder).collect()
    assert {r.job_link: r.salary for r in pay} == {link: r.salary for link, r in current.items()}
    paid = vacancies.pay_by_title(spark, folder).agg(F.sum("postings")).first()[0]
    assert (paid or 0) == sum(r.pay_period is not None for r in pay) > 0


def test_alerts_of_new_jobs(spark, world, scratch):
    folder, seen, _ = world
    store = read_posting_store(spark, table_path(folder, "posting_store"))
    known = {_identity(r.job_link) for r in store.select("job_link").collect()}
    first = {}
    for r in sorted(seen, key=lambda r: (r.page_id, r.card_pos)):
        first.setdefault(_identity(r.job_link), r)
    want = [r.asDict() | {"identity": i} for i, r in first.items() if i not in known]
    _same(alerts.alert_new_postings(spark, folder), want)
    # The same pages in several files, with a stop between them.
    snapshots = read_snapshots(spark, table_path(folder, "snapshots"))
    boards = read_boards(spark, table_path(folder, "boards"))
    middle = snapshots.approxQuantile("page_id", [0.4], 0.01)[0]
    for part in (snapshots.where(F.col("page_id") <= middle), snapshots.where(F.col("page_id") > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        alerts.start_job_alerts(spark, boards, store, f"{scratch}/inbox", scratch, f"{scratch}/progress",
                                max_files_per_trigger=1)
    _same(alerts.read_alerts(spark, scratch).select(*alerts.ALERT_COLUMNS), want)


def test_pages_set_aside(spark, world, scratch):
    source = world[0]
    # Some pages are cut off here, which the given tables hardly have.
    folder, html = f"{scratch}/tables", F.col("html")
    cut = F.when(F.col("page_id") % 4 == 0, F.substring(html, F.lit(1), F.length(html) * 2 / 3)).otherwise(
        F.concat(html, F.lit(" \n\u00a0")))
    read_snapshots(spark, table_path(source, "snapshots")).withColumn("html", cut).write.parquet(
        table_path(folder, "snapshots"))
    read_boards(spark, table_path(source, "boards")).write.parquet(table_path(folder, "boards"))
    found = pages.quarantine_pages(spark, folder, scratch)
    rows = {r.page_id: r for r in read_snapshots(spark, table_path(folder, "snapshots")).collect()}
    cards = Counter(r.page_id for r in pages.extracted_cards(spark, folder).select("page_id").collect())
    want = [r.asDict() | {"reason": "no_capture" if r.html is None else "truncated", "cards": cards[page_id],
                          "error": None} for page_id, r in rows.items()
            if r.html is None or not r.html.rstrip().lower().endswith("</html>")]
    assert sum(w["reason"] == "truncated" and w["cards"] > 0 for w in want) > 5
    _same(found, want)
    _same(pages.versioned.read_current(spark, f"{scratch}/postings").select(*pages.POSTING_COLUMNS),
          [r.asDict() for r in pages.ingest_batch(spark, folder).collect()])
