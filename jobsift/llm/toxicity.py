"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not where. Words that occur in a much larger share of toxic
than of clean training documents label the tokens of the toxic ones. On these token sequences a
two-state chain is trained: a weight for each such word, one for all other words, and one for each
pair of neighbouring states. Forward-backward then gives every token's probability of being toxic
given its whole document. A document's score is the probability that any of its telling words is
toxic: the small chances of all other words say nothing about it and would add up with its length.

Words without a weight of their own all act alike, so a run of them is one power of a fixed 2x2
matrix. That keeps long texts exact and cheap: only the words that matter are visited one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import labelled_sample, remainder

SAMPLE_PER_CLASS = 3000
SPANS = "struct<score double, spans array<struct<start int, stop int, probability double>>>"
_WORD = re.compile(r"\w+")


def _telling_words(sample: list[tuple[str, int]], lift: float) -> set[str]:
    """Words at least ``lift`` times as common in toxic documents as in clean ones, by more than
    chance allows given how many words are looked at. A word counts once for each pair of
    neighbours it stands between, so copies of one toxic text don't make its words suspect."""
    ids: dict[str, int] = {"": 0}
    found, toxic = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, label in sample:
        words = np.array([0, *(ids.setdefault(w, len(ids)) for w in _WORD.findall(text.lower())),
                          0], np.int64)
        around = words[:-2] * 1_000_003 + words[2:]
        found.append(((around * 0x5851F42D4C957F2D) & ~0x3FFFFFF) ^ words[1:-1])
        toxic.append(np.full(len(around), label))
    settings, at = np.unique(np.concatenate(found), return_index=True)
    labels = np.concatenate(toxic)[at]
    word = settings & 0x3FFFFFF
    bad = np.bincount(word[labels == 1], minlength=len(ids))
    good = np.bincount(word[labels == 0], minlength=len(ids))
    chance = max(bad.sum(), 1) / max(len(labels), 1)
    share = bad / np.maximum(bad + good, 1)
    # How unlikely so uneven a split is, as a negative logarithm.
    surprise = (bad * np.log(np.maximum(share, 1e-9) / chance)
                + good * np.log(np.maximum(1 - share, 1e-9) / max(1 - chance, 1e-9)))
    telling = ((surprise >= np.log(len(ids)) + 3)
               & (bad * (1 - chance) >= lift * np.maximum(good, 0.5) * chance))
    return {w for w, i in ids.items() if telling[i]}


@dataclass
class Chain:
    """A two-state chain (0 clean, 1 toxic). ``moves[a, b]`` is the weight of state b after a;
    ``words`` has what a word adds to state 1, ``other`` what any other word adds."""

    words: dict[str, float]
    other: float
    moves: np.ndarray

    @classmethod
    def fit(cls, sample: list[tuple[str, int]], lift: float = 8.0, steps: int = 60,
            rate: float = 0.5, decay: float = 0.1, window: int = 48) -> "Chain":
        """Gradient ascent on the likelihood of the token labels, over all tokens of the sample in
        windows of ``window``. Equal windows, such as those without a telling word, are worked out
        once and counted as often as they occur."""
        telling = {w: i + 1 for i, w in enumerate(sorted(_telling_words(sample, lift)))}
        alike: Counter[tuple] = Counter()
        for text, toxic in sample:
            ids = [telling.get(w, 0) for w in _WORD.findall(text.lower())]
            for at in range(0, len(ids), window):
                part = tuple(ids[at:at + window])
                alike[part, bool(toxic) and any(part)] += 1
        if not telling:
            return cls({}, -12.0, np.zeros((2, 2)))
        ids = np.array([part + (-1,) * (window - len(part)) for part, _ in alike]).T
        states = (ids > 0) & np.array([toxic for _, toxic in alike])
        real = ids >= 0
        times = real * np.array(list(alike.values()))
        weights, moves = np.zeros(len(telling) + 1), np.zeros((2, 2))
        # No other word is ever labelled toxic: its weight is the rate that so many would allow.
        weights[0] = -np.log(times[ids == 0].sum() + 2.0)
        sums = [np.ones(weights.shape), np.ones((2, 2))]
        seen_moves = np.array([[(times[1:] * (states[:-1] == a) * (states[1:] == b)).sum()
                                for b in (0, 1)] for a in (0, 1)])
        for _ in range(steps):
            marginal, joint = cls._expect(np.where(real, np.exp(weights[ids]), 1.0), times, moves)
            slopes = [np.bincount(ids[real], (times * (states - marginal))[real], len(weights))
                      - decay * weights, seen_moves - joint - decay * moves]
            slopes[0][0] = 0.0
            for value, slope, total in zip((weights, moves), slopes, sums):
                total += slope ** 2
                value += rate * slope / np.sqrt(total)
        return cls({w: float(weights[i]) for w, i in telling.items()}, float(weights[0]), moves)

    @staticmethod
    def _expect(emit: np.ndarray, times: np.ndarray, moves: np.ndarray) -> tuple:
        """Forward-backward over padded windows (one per column): P(state 1) of each token, and
        the expected number of each pair of neighbouring states. ``times`` is how often each token
        counts, 0 for padding. Messages are kept as odds of state 1 against state 0."""
        (stay, rise), (fall, last) = np.exp(moves)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0]
        for t in range(1, len(emit)):
            ahead[t] = emit[t] * (rise + ahead[t - 1] * last) / (stay + ahead[t - 1] * fall)
        for t in range(len(emit) - 1, 0, -1):
            value = emit[t] * back[t]
            back[t - 1] = np.where(times[t] > 0, (fall + last * value) / (stay + rise * value), 1.0)
        odds = ahead * back
        value = emit[1:] * back[1:]
        pairs = np.stack([np.full_like(value, stay), rise * value, ahead[:-1] * fall,
                          ahead[:-1] * last * value])
        joint = (pairs / pairs.sum(0) * times[1:]).sum((1, 2)).reshape(2, 2)
        return odds / (1 + odds), joint

    def _run(self, length: int, powers: dict[int, np.ndarray]) -> np.ndarray:
        """The matrix of ``length`` other words in a row, scaled."""
        if length not in powers:
            if length == 0:
                powers[0] = np.eye(2)
            elif length == 1:
                one = np.exp(self.moves) * np.array([1.0, np.exp(self.other)])
                powers[1] = one / one.max()
            else:
                both = self._run(length // 2, powers) @ self._run(length - length // 2, powers)
                powers[length] = both / both.max()
        return powers[length]

    def read(self, text: str | None, powers: dict[int, np.ndarray]) -> tuple[float, list[tuple]]:
        """P(any telling word is toxic), and (start, stop, probability) of tokens at 0.5 or more."""
        words = _WORD.findall((text or "").lower())
        at = [i for i, w in enumerate(words) if w in self.words]
        if not at:
            return 0.0, []
        # Messages before and after each word that matters; the first word has no move into it.
        emits = {i: np.array([1.0, np.exp(self.words[words[i]])]) for i in at}
        step = np.exp(self.moves)
        value = emits.get(0, np.array([1.0, np.exp(self.other)]))
        value = value / value.sum()
        last, ahead = 0, {0: value}
        # ``clean`` is the part of ``value`` in which no telling word so far is toxic.
        clean = value * [1.0, 0.0] if 0 in emits else value
        for i in [*(i for i in at if i > 0), len(words)]:
            gap = self._run(i - last - 1, powers)
            value, clean = value @ gap, clean @ gap
            if i < len(words):
                value, clean = (value @ step) * emits[i], (clean @ step) * [1.0, 0.0]
                last = i
            total = value.sum()
            value, clean = value / total, clean / total
            ahead[i] = value
        score = min(max(1.0 - clean.sum(), 0.0), 1.0)
        spans, back, following = [], np.ones(2), len(words)
        for i in reversed(at):
            gap = self._run(following - i - 1, powers)
            back = gap @ back if following == len(words) else gap @ (step @ (emits[following] * back))
            back, following = back / back.sum(), i
            both = ahead[i] * back
            if both[1] >= 0.5 * both.sum():
                spans.append((i, float(both[1] / both.sum())))
        if not spans:
            return float(score), []
        # Lower case can change the length of a text, so offsets come from the text itself.
        places = [m.span() for m in _WORD.finditer(text)]
        return float(score), [(*places[i], p) for i, p in reversed(spans) if i < len(places)]


def tagger(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS):
    """A column function text -> (score, spans), trained on ``labels`` (doc_id, toxic) of ``docs``.
    Texts without a telling word score 0 and have no spans, as has every text if no label can be learnt."""
    chain = Chain.fit(labelled_sample(docs, labels, "toxic", per_class))
    model = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(SPANS)
    def tag(texts: pd.Series) -> pd.DataFrame:
        powers: dict[int, np.ndarray] = {}
        found = [model.value.read(t, powers) for t in texts]
        return pd.DataFrame({
            "score": [score for score, _ in found],
            "spans": [[{"start": a, "stop": b, "probability": p} for a, b, p in spans]
                      for _, spans in found]})

    return tag


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted and spans
    (character offsets and probability of each toxic token)."""
    tags: Column = tagger(docs, labels)(F.col("text"))
    return docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                       tags.alias("tags")).select(
        "doc_id", "held_out", "tags.score",
        (F.col("tags.score") >= threshold).cast("int").alias("predicted"), "tags.spans")
