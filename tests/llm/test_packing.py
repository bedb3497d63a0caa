"""Packing: every token is there once and in order, and the sequences are nearly full."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsift.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def content():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_pieces_hold_the_tokens_of_whole_texts(spark, content):
    # Texts made up for the test.
    rows = [(1, "The quick brown fox", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, "no id", "x"),
            (4, "word and  another\n\nline " * 30, "x"), (5, "ä" * 5000, "x")]
    pieces = packing.token_pieces(_docs(spark, rows), content, size=50, end=7).collect()
    model = Tokenizer.from_str(content)
    wanted = Counter((doc_id, tuple(model.encode(text or "", add_special_tokens=False).ids + [7]))
                     for doc_id, text, _ in rows)
    found, open_docs = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.piece)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 50 and p.start == 50 * p.piece
        open_docs.setdefault((p.doc_id, p.start), []).append(ids)
    for (doc_id, start), first in open_docs.items():
        if start == 0:
            for ids in first:
                whole, at = list(ids), 50
                while (doc_id, at) in open_docs:
                    whole += open_docs[doc_id, at][0]
                    at += 50
                found[doc_id, tuple(whole)] += 1
    assert found == wanted


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_in_a_row_are_tokenized_like_the_text(name, monkeypatch):
    monkeypatch.setattr(packing, "_CACHE_CHARS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    # Texts made up for the test.
    texts = ["It's  a   long text,\twith 12 odd\n\n spaces and words-with-dashes. ", " \n", "",
             "ΟΔΟΣ e\u0301 \u0301x\u00a0y\u3000漢字かな", "don't  WON'T  <|endoftext|> 3.14 !!\r\n"]
    words, model = packing._Words(content), Tokenizer.from_str(content)
    for _ in range(2):
        for text, ids in zip(texts, words.encode(texts), strict=True):
            assert ids.tolist() == model.encode(text, add_special_tokens=False).ids


def test_the_fullest_choice_equals_trying_all():
    random.seed(3)
    for _ in range(300):
        counts = {n: random.randint(1, 3) for n in random.sample(range(1, 20), random.randint(0, 5))}
        space = random.randint(0, 40)
        chosen = packing.fullest(counts, space)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        assert all(chosen[length] <= counts[length] for length in chosen)
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= space)


def test_pieces_fill_sequences_without_gaps(spark):
    random.seed(5)
    lengths = [random.choice([1, 2, 3, 31, 32, 33, 57, 64, 100]) for _ in range(4000)] + [7] * 3000
    pieces = spark.createDataFrame(list(enumerate(lengths)), "sequence long, length long").repartition(9)
    packed = packing.pack(pieces, 100).collect()
    assert sorted(p.sequence for p in packed) == list(range(7000))
    places: dict[int, list] = {}
    for p in packed:
        assert lengths[p.sequence] == p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 100
    least = -(-sum(lengths) // 100)
    assert least <= len(places) <= least * 1.01 + 1


def test_sequences_join_the_ids_in_place(spark, content):
    pieces = packing.token_pieces(_docs(spark, [(i, "some words " * i, "") for i in range(30)]), content, 64)
    packed = packing.pack(pieces, 64)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for p in packed.collect():
        assert whole[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)] == p.ids


def test_an_empty_table_stays_empty(spark, content):
    packed = packing.pack(packing.token_pieces(_docs(spark, []), content))
    assert packed.count() == 0
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
