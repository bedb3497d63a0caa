"""Quality scores by voting among the nearest labelled documents.

A text becomes a vector of its terms, weighted by how few labelled documents have them, and of its shape:
how often each pair of character classes occurs (lower case, capitals, digits, single punctuation marks
and so on), with the shares of repeated words and lines. Terms are hashed to a fixed number of places. Latent
semantic analysis of a bounded labelled sample gives the directions that matter; the sample's own
vectors travel to every task. Each document is compared with all of them, in blocks, and the labels
of the nearest ones are averaged by similarity.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import labelled_sample, remainder

SAMPLE_PER_CLASS = 3000
_BLOCK = 512

# Places for hashed terms, and how much all terms of a text count beside its shape.
TERMS, TERM_WEIGHT = 4096, 0.5


def _character_classes() -> np.ndarray:
    """Class of each byte of UTF-8: 0 control, 1 a-z, 2 A-Z, 3 digit, 4 space, 5 line feed, 6 part of a
    non-ASCII character, from 7 on one for each punctuation mark."""
    classes = np.zeros(256, np.int64)
    for chars, code in ((string.ascii_lowercase, 1), (string.ascii_uppercase, 2),
                        (string.digits, 3), (" ", 4), ("\n", 5)):
        classes[[ord(c) for c in chars]] = code
    classes[128:] = 6
    classes[[ord(c) for c in string.punctuation]] = 7 + np.arange(len(string.punctuation))
    return classes


_CLASSES = _character_classes()
_KINDS = int(_CLASSES.max()) + 1


def shape(text: str) -> np.ndarray:
    """Square roots of the shares of class pairs, repeated neighbours, words and lines."""
    found = np.zeros(_KINDS * _KINDS + 3, np.float32)
    if not text:
        return found
    codes = _CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    pairs = np.bincount(codes[:-1] * _KINDS + codes[1:], minlength=_KINDS * _KINDS)
    words, lines = text.split(), text.split("\n")
    again = sum(a == b for a, b in zip(words, words[1:]))
    found[:-3] = pairs / max(len(codes) - 1, 1)
    found[-3:] = (again / max(len(words), 1), 1 - len(set(words)) / max(len(words), 1),
                  1 - len(set(lines)) / len(lines))
    return np.sqrt(found)


def terms(text: str) -> np.ndarray:
    """How often terms occur at each place, on a logarithmic scale."""
    counts = Counter(text.lower().split())
    places = [crc32(word.encode("utf-8", "replace")) % TERMS for word in counts]
    found = np.bincount(np.array(places, np.int64), np.fromiter(counts.values(), np.float64, len(counts)), TERMS)
    return np.log1p(found).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def leading_directions(rows: np.ndarray, dimensions: int, rounds: int = 8) -> np.ndarray:
    """The directions in which ``rows`` reach furthest, by repeated multiplication of a few more."""
    start = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 16), np.float32)
    basis, _ = np.linalg.qr(start)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, order = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ order[:dimensions].T


@dataclass
class Neighbours:
    """Labelled documents in latent space."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int = 11
    sharpness: int = 16

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], dimensions: int = 96) -> "Neighbours":
        held = np.zeros(TERMS, np.float32)
        for text in texts:
            held += terms(text) > 0
        rarity = np.log((1 + len(texts)) / (1 + held)).astype(np.float32)
        # In blocks, so that little but the features themselves is held at a time.
        found = np.empty((len(texts), _KINDS * _KINDS + 3 + TERMS), np.float32)
        for at in range(0, len(texts), _BLOCK):
            found[at:at + _BLOCK] = cls._features(texts[at:at + _BLOCK], rarity)
        directions = leading_directions(found, dimensions)
        return cls(rarity, directions, _unit(found @ directions), np.array(labels, np.float32))

    @staticmethod
    def _features(texts: list[str | None], rarity: np.ndarray) -> np.ndarray:
        weighted = _unit(np.stack([terms(t or "") for t in texts]) * rarity)
        return np.hstack([np.stack([shape(t or "") for t in texts]), TERM_WEIGHT * weighted])

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores = np.empty(len(texts))
        prior = float(self.labels.mean())
        for at in range(0, len(texts), _BLOCK):
            found = self._features(texts[at:at + _BLOCK], self.rarity)
            cosines = _unit(found @ self.directions) @ self.vectors.T
            k = min(self.nearest, cosines.shape[1])
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** self.sharpness
            total = weights.sum(1)
            votes = (weights * self.labels[near]).sum(1)
            scores[at:at + _BLOCK] = np.where(total > 1e-9, votes / np.maximum(total, 1e-9), prior)
        return np.clip(scores, 0, 1)


def scorer(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS):
    """A column function text -> quality (0 to 1), trained on ``labels`` (doc_id, quality) of
    ``docs``. Null and empty texts, and texts unlike any labelled one, get the share of label 1. With
    no label to learn from, every score is 0.5."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    if not sample:
        return lambda text: F.lit(0.5)
    model = docs.sparkSession.sparkContext.broadcast(Neighbours.fit(*zip(*sample)))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(texts.tolist()))

    return quality


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted."""
    quality: Column = scorer(docs, labels)(F.col("text"))
    return docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                       quality.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
