"""Encoding, search, WARC derivatives and the trained scorers, on rows built here."""

from __future__ import annotations

import json
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import lm, nearest, pieces, quality, toxicity, warc

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_pieces_equal_the_library(spark):
    import sentencepiece
    rng = random.Random(1)
    texts = ["", "a", "  a  b ", "x" * 300, " " * 40 + "x", "日本語 벨로 🎉\n\n\tz", "\0é"]
    texts += ["".join(rng.choice("abe rint  oS.\né1日") for _ in range(rng.randint(1, 80)))
              for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    for r in pieces.encode_documents(docs, MODEL).collect():
        text = "" if r.doc_id is None else texts[r.doc_id]
        assert r.ids == library.encode(text) and r.exact and r.n_ids == len(r.ids)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_stored_pieces_decode_to_the_texts(spark, scratch):
    texts = ["", "a", "  a  b ", "x" * 300, "日本語 벨로 🎉\n\n\tz", "\0é", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    pieces.encode_documents(docs, MODEL).write.parquet(f"{scratch}/ids")
    found = pieces.decode_documents(spark.read.parquet(f"{scratch}/ids"), MODEL).collect()
    assert {r.doc_id: r.text for r in found} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_encoding_holds_a_part_of_a_large_batch_at_once():
    vocabulary = pieces.Vocabulary(MODEL)
    batch = pa.record_batch({"doc_id": range(1200), "text": ["some words of a text " * 500] * 1200})
    tracemalloc.start()
    rows = sum(part.num_rows for part in pieces._encoded(iter([batch]), vocabulary))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1200 and peak < 60e6


def test_nearest_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(
        rows + rows[:3] + odd, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 40 * 20
    hits = 0
    for r in found:
        assert r.query_id != r.vec_id and abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
        scores = vectors @ vectors[r.query_id]
        scores[r.query_id] = -np.inf
        hits += r.vec_id in np.argsort(-scores)[:20]
    assert hits / len(found) >= 0.9


def test_nearest_recall_beyond_the_least_rerank_and_with_uneven_lengths(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64)) * np.exp(0.5 * rng.normal(size=(3000, 1)))
    found = nearest.nearest_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    hits = 0
    for r in found.collect():
        scores = vectors @ vectors[r.query_id]
        scores[r.query_id] = -np.inf
        hits += r.vec_id in np.argpartition(-scores, 20)[:20]
    assert hits / (150 * 20) >= 0.95


def test_warc_derivatives_link_to_the_response(spark):
    page = "<title>T</title><p>a &amp; b<script>no()</script><p>c" + "&#" + "9" * 5000 + ";"
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n" + page).encode()
    fields = {"WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://e/",
              "WARC-Payload-Digest": warc.sha1_digest(page.encode())}
    rows = warc.derivatives(spark.createDataFrame(
        [(fields, block), (None, None)], "fields map<string,string>, block binary")).collect()
    about, text = rows[:2]
    assert [r.warc_type for r in rows] == ["metadata", "conversion"] * 2
    assert about.refers_to == text.refers_to == "<urn:x:1>" and about.record_id != text.record_id
    assert json.loads(about.block)["payload-digest-valid"] is True
    assert ["X-A", "1"] in json.loads(about.block)["http"]
    assert text.block == "T\na & b\nc�"
    assert text.block_digest == warc.sha1_digest(text.block.encode())


def test_written_warc_has_right_lengths(spark, scratch):
    import glob
    import gzip
    records = warc.derivatives(spark.createDataFrame(
        [({"WARC-Record-ID": f"<urn:x:{i}>"}, f"é\r\n\r\n{i}".encode()) for i in range(5)],
        "fields map<string,string>, block binary"))
    warc.write_warc(records, f"{scratch}/warc")
    seen = 0
    for file in glob.glob(f"{scratch}/warc/*.gz"):
        data = gzip.open(file).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(head.rpartition(b"Content-Length: ")[2])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            data, seen = rest[size + 4:], seen + 1
    assert seen == 10


def test_context_tree_is_a_distribution_and_learns(spark):
    rows = [(i, f"the cat sat on the mat {i % 7}") for i in range(200)] + [(None, None), (1000, "")]
    found = {r.doc_id: r for r in lm.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    held = [r for r in found.values() if r.held_out and r.n_tokens > 1]
    assert held and all(r.bits_per_byte < 1 and r.score > r.base_score for r in held)
    nodes = [np.array([1, 2, 3]), np.array([10.0, 4, 3]), np.array([5.0, 6, 2])]
    tree = lm.ContextTree.fit([tuple(nodes)])
    assert abs((10 ** tree.log10(np.arange(256))).sum() - 1) < 1e-9


def test_every_context_of_a_large_corpus_counts(spark):
    """A context seen a few times in millions of bytes still predicts what follows it."""
    rows = [(i, "a" * 20_000) for i in range(200)] + [(1000 + i, "zebra quilt") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_documents(docs, held_out=-1).collect()}
    assert len(found) == len(rows)
    grams, n = np.unique(lm._grams(pa.array([t for _, t in rows]))[0], return_counts=True)
    whole = lm.ContextTree.fit(lm._levels(grams, n, range(lm.DEPTH + 1)))
    want = whole.log10(lm._grams(pa.array(["zebra quilt"]))[0]).sum()
    assert abs(found[1000].score - want) < 1e-6 and found[1000].bits_per_byte < 3


def test_language_model_tokens_and_contexts_equal_plain_python():
    texts = ["  Ab\tÉa \x1c\x0b", "", None, "x\u00a0y  x", "abcdefghi"]
    lowered = lm._lowered(pa.array(texts))
    words, owner = lm._tokens(lowered)
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    want = [(i, w) for i, t in enumerate(plain) for w in [*re.findall(r"[^\x20\x09-\x0D]+", t), ""]]
    assert sorted(zip(owner.tolist(), words.to_pylist())) == sorted(want)
    grams, lengths = lm._grams(lowered)
    ended = [t.encode() + b"\0" for t in plain]
    assert lengths.tolist() == [len(t) for t in ended]
    width = lm.DEPTH + 1
    assert grams.tolist() == [int.from_bytes((b"\0" * width + t)[i + 1:i + 1 + width], "big")
                              for t in ended for i in range(len(t))]


def _labelled(spark, good, bad):
    """Texts made up for the test: class 1 is built from ``bad`` words now and then."""
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = [rng.choice(good) for _ in range(60)]
        if i % 2:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(bad)
        texts.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame([t[:2] for t in texts] + [(None, None)], "doc_id long, text string")
    return docs, texts


def test_toxic_spans(spark):
    docs, texts = _labelled(spark, [f"w{i}" for i in range(300)], ["Nasty", "vile"])
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, None)],
                                   "doc_id long, toxic int")
    for r in toxicity.score_documents(docs, labels).collect():
        if r.doc_id is None:
            assert r.score == 0 and r.spans == []
            continue
        _, text, label = texts[r.doc_id]
        assert r.predicted == label
        assert {text[s.start:s.stop] for s in r.spans} <= {"Nasty", "vile"}
        assert bool(r.spans) == bool(label)


def test_length_makes_no_text_toxic():
    """A long text of harmless words is as clean as a short one. The texts are made up for the test."""
    rng = random.Random(2)
    sample = []
    for i in range(400):
        words = [f"w{rng.randrange(300)}" for _ in range(1000)]
        if i % 2:
            for _ in range(4):
                words[rng.randrange(1000)] = "vile"
        sample.append((" ".join(words), i % 2))
    chain = toxicity.Chain.fit(sample)
    assert abs(np.exp(-chain.other) - 400_000) < 2000
    assert chain.read("w1 " * 100_000, {})[0] < 0.01
    assert chain.read("w1 " * 50_000 + "vile " + "w1 " * 50_000, {})[0] > 0.5


def test_chain_matches_enumeration():
    """The shortcut over runs of other words gives the same as summing over all label sequences."""
    from itertools import product
    chain = toxicity.Chain({"bad": 2.0, "ugly": 1.0}, -1.5, np.array([[0.3, -0.2], [0.1, 0.8]]))
    words = "bad a a ugly b c bad d".split()
    adds = [chain.words.get(w, chain.other) for w in words]
    total = clean = 0.0
    for states in product((0, 1), repeat=len(words)):
        weight = np.exp(sum(a for a, s in zip(adds, states) if s)
                        + sum(chain.moves[a, b] for a, b in zip(states, states[1:])))
        total += weight
        clean += weight * (not any(s for s, w in zip(states, words) if w in chain.words))
    assert abs(chain.read(" ".join(words), {})[0] - (1 - clean / total)) < 1e-9


def test_quality_votes(spark):
    docs, texts = _labelled(spark, ["plain", "words", "here"], ["###", "!!!", "$$$"])
    labels = spark.createDataFrame([(i, 1 - y) for i, _, y in texts], "doc_id long, quality int")
    found = [r for r in quality.score_documents(docs, labels).collect() if r.doc_id is not None]
    held = [r for r in found if r.held_out]
    assert sum(r.predicted == 1 - texts[r.doc_id][2] for r in held) >= 0.95 * len(held)
    none = quality.score_documents(docs, labels.limit(0)).first()
    assert none.score == 0.5


def test_quality_that_shows_only_in_words(spark):
    # Both classes are made up for the test, of words of the same letters and lengths.
    rng = random.Random(3)
    good, bad = (["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)] for _ in range(2))
    rows = [(i, " ".join(rng.choices(bad if i % 2 else good, k=40))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, ""), (301, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    held = [r for r in found.values() if r.held_out and r.doc_id < 300]
    assert len(held) > 30 and all(abs(r.score - (1 - r.doc_id % 2)) < 0.2 for r in held)
    assert found[300].score == found[301].score


def test_learning_quality_holds_little_more_than_the_features():
    import tracemalloc

    texts = [f"word{i} other{i % 7} text" for i in range(3000)]
    tracemalloc.start()
    model = quality.Neighbours.fit(texts, [i % 2 for i in range(3000)], dimensions=8)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * len(texts) * model.directions.shape[0] * 4
