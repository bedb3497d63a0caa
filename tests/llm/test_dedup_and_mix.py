"""Exact and near duplicates, source mixing and URL rules against plain Python, on rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from jobsift.llm import exact_dedup, mixing, near_dedup, url_rules

DOCS = "doc_id long, text string, source string, score int"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _documents() -> list[tuple]:
    long = _words(1, 9000)  # several blocks
    return [(5, "a  b", "x", 1), (3, "a b", "y", 2), (3, "a b", "y", 2), (None, "a\tb", None, 3),
            (7, None, "x", 4), (8, "", "x", 5), (9, long, "x", 6), (10, long.replace(" ", "\n"), "y", 7),
            (11, long + "!", "x", 8), (12, "é" * 9000, "x", 9), (13, "é" * 9001, None, 9)]


def test_exact_groups(spark):
    rows = _documents()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids),
                   hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    found = exact_dedup.duplicate_groups(spark.createDataFrame(rows, DOCS), block_chars=1000).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_drop_duplicates_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(_documents(), DOCS)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9, 11, 12, 13]


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for family in range(12):
        words = _words(family + 50, 120).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "One  two", "one two three"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        runs = Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))
        sets.append({(run, n) for run, times in runs.items() for n in range(times)})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if len(a & b) >= 0.8 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: find(i) for i in range(len(texts))}
    assert sum(r.kept for r in found) == len({find(i) for i in range(len(texts))})


def test_a_large_group_of_near_copies_is_found(spark):
    """Each text is compared with leaders only; measured against all pairs of similar texts."""
    rng = random.Random(8)
    base = _words(77, 200).split()
    texts = []
    for i in range(900):
        copy = list(base) if i < 700 else _words(1000 + i, 60).split() + base[:90]  # share a passage only
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    groups = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    similar = [(i, j) for i in range(0, 900, 9) for j in range(900)
               if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(similar) > 10_000
    assert sum(groups[i] == groups[j] for i, j in similar) >= 0.99 * len(similar)
    assert all(groups[i] == i for i in range(700, 900))


def test_no_link_between_edited_copies_is_lost(spark):
    """Copies edited so much that most are not similar, and so few to the leaders of their buckets."""
    rng = random.Random(5)
    base = _words(78, 200).split()
    texts = []
    for _ in range(500):
        copy = list(base)
        for at in rng.sample(range(200), rng.choice([3, 5, 7, 9])):
            copy[at] = f"x{rng.randrange(40)}"
        texts.append(copy)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in texts]
    docs = spark.createDataFrame([(i, " ".join(t), "s", 0) for i, t in enumerate(texts)], DOCS)
    groups = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    similar = [(i, j) for i in range(500) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(similar) > 100
    assert [pair for pair in similar if groups[pair[0]] != groups[pair[1]]] == []


def test_weighted_signatures_estimate_similarity():
    import numpy as np
    elements = np.arange(300, dtype=np.uint64)
    rng = np.random.default_rng(0)
    one, two = rng.uniform(0.2, 5, 300), rng.uniform(0.2, 5, 300)
    found = near_dedup.dart_minhash([elements, elements], [one, two], coordinates=4096)
    exact = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((found[0] == found[1]).mean() - exact) < 0.03


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, _words(i, int(rng.lognormvariate(4, 1)) + 1), rng.choice(["a", "b", "b", "b", None]), 0)
            for i in range(400)] + [(900, None, "a", 0), (901, "x y", "a", 0), (901, "x y", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_copies(docs).collect()
    assert len(plan) == len(rows)
    totals = defaultdict(int)
    for r in plan:
        assert r.taken in (0, r["size"], 2 * r["size"])
        totals[r.source] += r.taken
    targets = {r.source: (r.target, r.source_size) for r in plan}
    everything = sum(size for _, size in targets.values())
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * everything) < 1e-6 * everything
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6 and abs(totals[source] - target) <= 0.02 * target + 5
    assert sorted(map(str, mixing.plan_copies(docs).collect())) == sorted(map(str, plan))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)


def test_mix_takes_long_documents_at_their_rate(spark):
    """Documents that are alone at their size are taken as often as their neighbours' rates add up to."""
    sizes = [10 * i for i in range(1, 301)]
    docs = spark.createDataFrame([(i, "w " * n, "a", 0) for i, n in enumerate(sizes)], DOCS)
    copies = {r["size"]: r.copies for r in mixing.plan_copies(docs, share=0.5).collect()}
    low, high = -1.0, 0.0
    for _ in range(100):
        middle = (low + high) / 2
        if sum(n * math.exp(middle * n) for n in sizes) > sum(sizes) / 2:
            high = middle
        else:
            low = middle
    for at in range(0, 300, 50):
        some = sizes[at:at + 50]
        assert abs(sum(copies[n] for n in some) - sum(math.exp(low * n) for n in some)) <= 3
    assert abs(sum(n * c for n, c in copies.items()) - sum(sizes) / 2) <= 10


def test_url_rules_by_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("example.net", "", "allow"), ("example.com", "/en/a", "allow")]
    rng = random.Random(2)
    urls = [None, "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y=://z", "x://com?a", "://com/"]
    urls += ["http://" + rng.choice(["", "www.", "a.b.", "my"]) + rng.choice(
        ["example.com", "example.net", "com", "net", "org", "xcom"]) + rng.choice(
        ["", "/", "/en/", "/en/abc", "/es/1", "/en"]) + rng.choice(["", "?q", "#f"]) for _ in range(200)]
    found = url_rules.judge(spark.createDataFrame([(i, u) for i, u in enumerate(urls)],
                                                  "page_id long, url string"),
                            spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in found.collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert mixing.plan_copies(none).count() == 0


def test_extra_columns_may_have_any_name(spark):
    rows = [(1, "a b", "s", 0), (2, "a b", "s", 1), (2, "a b", "s", 1), (3, "c d e", "t", 2)]
    names = ["_key", "key", "copies", "_copy", "copy", "repeats", "decided_id", "_decided_key", "KEY2"]
    docs = spark.createDataFrame(rows, DOCS).select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    for step in (exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates, mixing.mix):
        kept = step(docs)
        assert kept.columns == docs.columns
        assert {tuple(r)[4:] for r in kept.collect()} == {tuple(range(len(names)))}


def test_hosts_with_commas_and_very_many_dots(spark):
    # URLs made up for the test.
    rules = spark.createDataFrame([("com", "/", "allow"), ("www.example.com", "/en/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://example,www.com/en/x", "http://www.example.com/en/x", "http://" + "a." * 16000 + "com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls + urls[:1])), "page_id long, url string")
    found = {r.page_id: r.rule for r in url_rules.judge(pages, rules).collect()}
    assert found == {0: "com/", 1: "www.example.com/en/", 2: "com/", 3: "com/"}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert [r.rule for r in url_rules.judge(pages, rules.limit(0)).collect()] == [None] * 4
