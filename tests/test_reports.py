"""Reports against plain-Python recomputation from the classified cards, on a regular copy and on
the dirty copy (repeated pages, nulls)."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from compare import data_dir, normalized
from jobsift.functions.links import serialize_link
from jobsift.operators import cards as C
from jobsift.plans import reports, store
from jobsift.sources.tables import read_boards, read_snapshots, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    folder = data_dir(request.param)
    snaps = read_snapshots(spark, table_path(folder, "snapshots"))
    boards = read_boards(spark, table_path(folder, "boards"))
    classified = reports.classified_rows(snaps, boards)
    rows = classified.select("page_id", "card_pos", "board_id", "crawl_id", "captured_at",
                             "status", "job_link", "errors", "drop_reason").collect()
    cards = {}
    for r in rows:
        if r.card_pos is not None:
            cards[(r.page_id, r.card_pos)] = r
    valid = {(r.page_id, r.card_pos): r for r in
             C.postings(classified.filter("card_pos is not null")).collect()}
    page_rows = {r.page_id: r for r in snaps.select("page_id", "board_id", "crawl_id",
                                                     "captured_at").collect()}
    return folder, cards, valid, page_rows


def _day(ts):
    return ts.date()


def _per_page(cards, pages):
    out = {p: {"cards": 0, "dropped": 0, "rejected": 0, "valid": 0} for p in pages}
    for (p, _), r in cards.items():
        out[p]["cards"] += 1
        out[p][r.status] += 1
    return out


def test_page_card_yield(spark, world):
    folder, cards, _, pages = world
    want = [dict(page_id=p, board_id=r.board_id, crawl_id=r.crawl_id, captured_at=r.captured_at,
                 **_per_page(cards, pages)[p]) for p, r in pages.items()]
    got = reports.page_card_yield(spark, folder)
    cols = got.columns
    assert normalized(got.collect(), cols) == normalized(want, cols)


def test_board_daily_quality(spark, world):
    folder, cards, _, pages = world
    per_page = _per_page(cards, pages)
    acc = defaultdict(lambda: defaultdict(int))
    links = defaultdict(set)
    for p, r in pages.items():
        a = acc[(r.board_id, _day(r.captured_at))]
        a["pages"] += 1
        a["empty_pages"] += per_page[p]["cards"] == 0
        for k in ("cards", "dropped", "rejected", "valid"):
            a[k] += per_page[p][k]
    for (p, _), r in cards.items():
        if r.status == "valid":
            links[(pages[p].board_id, _day(pages[p].captured_at))].add(r.job_link)
    want = [dict(board_id=b, day=d, valid_links=len(links[(b, d)]), **a)
            for (b, d), a in acc.items()]
    got = reports.board_daily_quality(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)


def test_reject_code_counts(spark, world):
    folder, cards, _, _ = world
    acc = defaultdict(int)
    for r in cards.values():
        if r.status == "dropped":
            acc[(r.board_id, "extract", r.drop_reason)] += 1
        elif r.status == "rejected":
            for code in set(r.errors):
                acc[(r.board_id, "validate", code)] += 1
    want = [dict(board_id=b, stage=s, code=c, cards=n) for (b, s, c), n in acc.items()]
    got = reports.reject_code_counts(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)


def _history(valid, pages):
    acc = {}
    for (p, pos), r in valid.items():
        h = acc.setdefault(r.job_link, {"first_seen": r.captured_at, "last_seen": r.captured_at,
                                        "sightings": 0, "pages": set(), "crawls": set()})
        h["first_seen"] = min(h["first_seen"], r.captured_at)
        h["last_seen"] = max(h["last_seen"], r.captured_at)
        h["sightings"] += 1
        h["pages"].add(p)
        h["crawls"].add(pages[p].crawl_id)
    return {k: dict(v, pages=len(v["pages"]), crawls=len(v["crawls"])) for k, v in acc.items()}


def test_link_sighting_history_and_top_links(spark, world):
    folder, _, valid, pages = world
    hist = _history(valid, pages)
    want = [dict(job_link=k, **v) for k, v in hist.items()]
    got = reports.link_sighting_history(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)
    ranked = sorted(hist.items(), key=lambda kv: (-kv[1]["sightings"], kv[0].encode()))[:100]
    top = reports.top_sighted_links(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.job_link, r.sightings) for r in top] == [
        (i + 1, k, v["sightings"]) for i, (k, v) in enumerate(ranked)]


def test_new_postings_per_day_sum_to_current_postings(spark, world):
    folder, _, valid, pages = world
    first = {}
    for (p, pos), r in valid.items():
        key = (r.captured_at, p, pos)
        if r.job_link not in first or key < first[r.job_link][0]:
            first[r.job_link] = (key, r.board_id, _day(r.captured_at))
    acc = defaultdict(int)
    for _, b, d in first.values():
        acc[(b, d)] += 1
    want = [dict(board_id=b, day=d, new_links=n) for (b, d), n in acc.items()]
    got = reports.new_postings_per_day(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)
    assert sum(r.new_links for r in got.collect()) == len(first)


def test_crawl_overlap(spark, world):
    folder, cards, _, pages = world
    acc = {}
    for p, r in pages.items():
        a = acc.setdefault(r.crawl_id, {"board_id": r.board_id, "pages": set(), "cards": 0,
                                        "kept": 0, "links": set()})
        a["pages"].add(p)
    for (p, _), r in cards.items():
        a = acc[pages[p].crawl_id]
        a["cards"] += 1
        if r.status != "dropped":
            a["kept"] += 1
            a["links"].add(r.job_link)
    want = [dict(crawl_id=c, board_id=a["board_id"], pages=len(a["pages"]), cards=a["cards"],
                 kept=a["kept"], distinct_links=len(a["links"]),
                 repeat_share=(1 - len(a["links"]) / a["kept"]) if a["kept"] else None)
            for c, a in acc.items()]
    got = {r.crawl_id: r for r in reports.crawl_overlap(spark, folder).collect()}
    assert set(got) == {w["crawl_id"] for w in want}
    for w in want:
        g = got[w["crawl_id"]]
        for k in ("board_id", "pages", "cards", "kept", "distinct_links"):
            assert g[k] == w[k], (w["crawl_id"], k)
        if w["repeat_share"] is None:
            assert g.repeat_share is None
        else:
            assert math.isclose(g.repeat_share, w["repeat_share"], abs_tol=1e-12)


def _latest(valid):
    best = {}
    for (p, pos), r in valid.items():
        key = (r.captured_at, p, pos)
        if r.job_link not in best or key > best[r.job_link][0]:
            best[r.job_link] = (key, r)
    return {k: v[1] for k, v in best.items()}


def test_postings_per_business_and_salary_forms(spark, world):
    folder, _, valid, _ = world
    current = _latest(valid)
    acc = defaultdict(lambda: [0, 0])
    for r in current.values():
        a = acc[(r.board_id, r.business)]
        a[0] += 1
        a[1] += bool(r.salary)
    want = [dict(board_id=b, business=x, postings=n, with_salary=s)
            for (b, x), (n, s) in acc.items()]
    got = reports.postings_per_business(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)
    forms = defaultdict(list)
    for r in current.values():
        s = r.salary
        if s is None:
            form = "null"
        elif s == "":
            form = "blank"
        else:
            form = next((n for n, pat in reports.SALARY_FORMS if re.search(pat, s)), "other")
        forms[(r.board_id, form)].append(s)
    want = [dict(board_id=b, form=f, postings=len(v),
                 example=min((x for x in v if x is not None), default=None,
                             key=lambda x: x.encode()))
            for (b, f), v in forms.items()]
    got = reports.salary_text_forms(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)


def test_approximate_reports_stay_within_their_error(spark, world):
    folder, _, valid, pages = world
    exact = defaultdict(set)
    for (p, _), r in valid.items():
        exact[(r.board_id, _day(r.captured_at))].add(r.job_link)
    got = {(r.board_id, r.day): r.approx_links
           for r in reports.approx_distinct_links_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, links in exact.items():
        assert abs(got[k] - len(links)) <= 0.05 * len(links), k
    hist = _history(valid, pages)
    board_of = {k: r.board_id for k, r in _latest(valid).items()}
    per_board = defaultdict(list)
    for link, h in hist.items():
        per_board[board_of[link]].append(h["sightings"])
    for r in reports.approx_sightings_quantiles(spark, folder).collect():
        s = sorted(per_board[r.board_id])
        n = len(s)
        assert r.links == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(s) if v == value]
            assert any(abs(i - target) <= 0.01 * n + 1e-9 for i in ok), (r.board_id, q)


def test_link_variant_groups(spark, world):
    folder, _, valid, _ = world
    current = _latest(valid)
    ident = spark.createDataFrame([(k,) for k in current], "job_link string")
    # identities computed by the library's own column function are checked in the link tests
    groups = defaultdict(list)
    for r in ident.select("job_link", reports.link_identity("job_link").alias("i")).collect():
        groups[r.i].append(r.job_link)
    want = [dict(identity=i, variants=len(v), links=sorted(v, key=lambda x: x.encode()))
            for i, v in groups.items() if len(v) >= 2]
    got = reports.link_variant_groups(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)


def test_export_feed_round_trips_the_current_postings(spark, world, scratch):
    folder, _, valid, _ = world
    current = _latest(valid)
    got = {r.job_link: r for r in reports.export_postings_feed(spark, folder, scratch).collect()}
    assert set(got) == set(current)
    for link, r in current.items():
        g = got[link]
        assert g.date == r.date.isoformat()
        for f in ("title", "business", "location", "salary", "logo", "source", "country"):
            assert g[f] == r[f], (link, f)
    exported = spark.createDataFrame([(k,) for k in got], "u string")
    again = {r.u: r.e for r in exported.select("u", serialize_link("u").alias("e")).collect()}
    assert all(got[k].export_link == again[k] for k in got)


def test_change_log_classifies_against_every_stored_record(spark, world):
    folder, _, valid, _ = world
    current = _latest(valid)
    typed = store.stored_postings(spark, folder).collect()
    by_link = defaultdict(list)
    for r in typed:
        by_link[r.job_link].append(r)
    fields = ["title", "date", "business", "location", "salary", "logo", "source", "country"]
    want = []
    for link in set(by_link) | set(current):
        if link not in by_link:
            want.append(dict(job_link=link, action="insert", changed_fields=[]))
        elif link not in current:
            want.append(dict(job_link=link, action="keep", changed_fields=[]))
        else:
            changed = [f for f in fields if any(s[f] != current[link][f] for s in by_link[link])]
            want.append(dict(job_link=link, action="update" if changed else "unchanged",
                             changed_fields=changed))
    got = store.store_change_log(spark, folder)
    assert normalized(got.collect(), got.columns) == normalized(want, got.columns)


def test_stale_store_postings(spark, world):
    folder, _, valid, _ = world
    last = {}
    for r in valid.values():
        last[r.job_link] = max(last.get(r.job_link, r.captured_at), r.captured_at)
    latest = max(last.values())
    cutoff = latest - dt.timedelta(days=30)
    stored = {r.job_link for r in store.stored_postings(spark, folder).collect()}
    want = {k for k in stored if k not in last or last[k] < cutoff}
    got = {r.job_link for r in reports.stale_store_postings(spark, folder).collect()}
    assert got == want


def _edits(sightings):
    """Plain-Python edit summary over (job_link, captured_at, fields...) tuples."""
    by_link = defaultdict(list)
    for s in sightings:
        by_link[s[0]].append(s)
    out = {}
    for link, rows in by_link.items():
        versions = {tuple(r[2:]) for r in rows}
        if len(versions) < 2:
            continue
        changed = [f for i, f in enumerate(reports.EDITABLE_FIELDS)
                   if len({v[i] for v in versions}) > 1]
        out[link] = dict(versions=len(versions), sightings=len(rows), changed_fields=changed,
                         first_seen=min(r[1] for r in rows), last_seen=max(r[1] for r in rows))
    return out


def test_edit_summary_on_built_rows(spark):
    t = [dt.datetime(2026, 5, d, 12) for d in range(1, 6)]
    day = dt.date(2026, 5, 1)
    rows = [
        # salary goes from a value to null and back: two versions, only salary changed
        ("a", t[0], "T", day, "B", "L", "$20 hourly"),
        ("a", t[1], "T", day, "B", "L", None),
        ("a", t[2], "T", day, "B", "L", "$20 hourly"),
        # the same fields every time: no edit
        ("b", t[0], "T", day, "B", "L", None),
        ("b", t[3], "T", day, "B", "L", None),
        # title and date edited; an empty title is a value of its own
        ("c", t[1], "Old", day, "B", "L", "x"),
        ("c", t[4], "", dt.date(2026, 5, 2), "B", "L", "x"),
        ("c", t[2], "New", dt.date(2026, 5, 2), "B", "L", "x"),
        # every field null on one sighting
        ("d", t[0], None, None, None, None, None),
        ("d", t[1], "T", day, "B", "L", "s"),
        # one link only once
        ("e", t[0], "T", day, "B", "L", "s"),
    ]
    # a hot link with many repeated sightings and one late edit
    rows += [("h", t[0], "T", day, "B", "L", "s")] * 500 + [("h", t[4], "T", day, "B2", "L", "s")]
    df = spark.createDataFrame(rows, "job_link string, captured_at timestamp, title string, "
                                     "date date, business string, location string, "
                                     "salary string")
    got = {r.job_link: r.asDict() for r in reports.edit_summary(df).collect()}
    want = _edits(rows)
    assert set(got) == {"a", "c", "d", "h"} == set(want)
    for link, w in want.items():
        g = {k: v for k, v in got[link].items() if k != "job_link"}
        assert g == w, link
    assert got["d"]["changed_fields"] == reports.EDITABLE_FIELDS


def test_posting_edits(spark, world):
    folder, _, valid, _ = world
    rows = [(r.job_link, r.captured_at, *[r[f] for f in reports.EDITABLE_FIELDS])
            for r in valid.values()]
    want = _edits(rows)
    got = reports.posting_edits(spark, folder).collect()
    assert {r.job_link: {k: v for k, v in r.asDict().items() if k != "job_link"}
            for r in got} == want
