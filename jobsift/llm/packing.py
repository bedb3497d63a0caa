"""Packing token sequences of fixed size by minimum bin slack.

Documents become lists of token ids, each closed by an end id; only a document longer than a sequence is
cut. A sequence starts with the longest piece left. A subset-sum over the lengths still available, kept as
the bits of one integer, then finds the fullest way to use the space beside it, and the pieces chosen are
taken away.

Only lengths matter for that, so the plan is made on how many pieces have each length. The same choice
is repeated while pieces last, which keeps the plan small however many documents there are: at most about
``size * ln(size)`` choices. The pieces then find their places in the plan, each in its own task.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import slices, stored

SEQUENCE = 2048
END = 0
_BATCH_BYTES, _CACHE_CHARS = 1 << 21, 1 << 23
_AT_ONCE = 32
_WORD = re.compile(r"\s*\S+|\s+")


class _Words:
    """Token ids of words with the white space before them, each tokenized once while it is remembered.
    Tokenizers begin a new token at white space, so a text's ids are those of its words in a row."""

    def __init__(self, tokenizer: str):
        self.model, self.known, self.chars = Tokenizer.from_str(tokenizer), {}, 0

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if self.chars > _CACHE_CHARS:
            self.known, self.chars = {}, 0
        found = [_WORD.findall(text) for text in texts]
        new = list(set(chain.from_iterable(found)).difference(self.known))
        self.chars += sum(map(len, new))
        # The first word of a text and white space at its end would run into their neighbours.
        alone = [word for word in new if word.isspace() or not word[0].isspace()]
        new = list(set(new).difference(alone))
        for part in [[word] for word in alone] + [new[i:i + _AT_ONCE] for i in range(0, len(new), _AT_ONCE)]:
            self._learn(part)
        for words in found:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def _learn(self, words: list[str]) -> None:
        """Tokenize words joined to one text, which costs less than one by one."""
        tokens = self.model.encode("".join(words), add_special_tokens=False)
        ids = np.array(tokens.ids, "<u4").tobytes()
        begins, at = [begin for begin, _ in tokens.offsets], 0
        for word, end in zip(words, accumulate(map(len, words))):
            after = bisect_left(begins, end, at)
            self.known[word] = ids[4 * at:4 * after]
            at = after


@lru_cache(1)
def _words(tokenizer: str) -> _Words:
    """One memory for all tasks that a Python worker runs."""
    return _Words(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) as pieces of at most ``size`` tokens: doc_id, piece
    (from 0), start (tokens of the document before it), length, ids (unsigned 32-bit little-endian
    numbers, one after the other).

    ``tokenizer`` is the content of a tokenizer file. Every document ends with the id ``end``; a null or
    empty text is that id alone. Each row counts, repeated ones too."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(content.value)
        for batch in slices(batches, _BATCH_BYTES):
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for row, tokens in enumerate(words.encode(texts)):
                tokens = np.append(tokens, np.array([end], "<u4"))
                for piece, start in enumerate(range(0, len(tokens), size)):
                    chunk = tokens[start:start + size]
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    lengths.append(len(chunk))
                    ids.append(chunk.tobytes())
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], space: int) -> dict[int, int]:
    """Lengths, with how often each, whose sum comes nearest to ``space`` without passing it; no length
    more often than ``counts`` has it. Long pieces are preferred, since short ones fit later as well."""
    within = (1 << (space + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, times = min(counts[length], space // length), 1
        while left and not sums >> space & 1:
            # 1, 2, 4, ... pieces at once can make up any number of them.
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= sums << length * times & within
            left, times = left - times, times * 2
        if sums >> space & 1:
            break
    reached, chosen = sums.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> reached & 1:
            chosen[length] = chosen.get(length, 0) + times
            reached -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: tuples (length, first, sequence, in_each,
    offset). Pieces of that length numbered from ``first`` on go to the sequences from ``sequence`` on,
    ``in_each`` to each, side by side from ``offset``; the next tuple of that length ends the run."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({n: c for n, c in rest.items() if c}, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.append((length, used[length], sequence, n, offset))
            offset += length * n
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return places


def _place(plan: list[tuple[int, int, int, int, int]]):
    """Column function from a piece's length and number (within its length) to its place."""
    plan = sorted(plan)
    length, first, sequence, in_each, offset = np.array(plan, np.int64).reshape(-1, 5).T
    begins = np.unique(length, return_index=True)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        asked, number = lengths.to_numpy(), numbers.to_numpy()
        at = np.zeros(len(asked), np.int64)
        for n in np.unique(asked):
            low = begins[1][np.searchsorted(begins[0], n)]
            high = np.searchsorted(length, n, side="right")
            own = asked == n
            at[own] = low + np.searchsorted(first[low:high], number[own], side="right") - 1
        turn = number - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + turn // in_each[at],
                             "offset": offset[at] + turn % in_each[at] * asked})

    return place


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``_number``, counting those of one length from 0. Each slice of the table is
    numbered on its own and continues where the slices before it end, so that a length that very many
    pieces share is no single task."""
    rows = stored(pieces.withColumn("_slice", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("length", "_slice").agg(F.count("*").alias("_n")).select(
        "length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_slice").orderBy("_row")
    return (rows.withColumn("_nth", F.row_number().over(within) - 1).join(sizes, ["length", "_slice"])
            .withColumn("_number", F.col("_before") + F.col("_nth"))
            .drop("_before", "_nth", "_slice", "_row"))


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in sequences of at most
    ``size`` tokens, which are gapless from 0. Needs only the column ``length`` (long, from 1 to
    ``size``); the others are kept. An empty table stays empty."""
    numbered = stored(_numbered(pieces), "numbered-pieces")
    # At most one row for each length up to ``size``.
    counts = {row["length"]: row["n"] for row in
              numbered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = numbered.withColumn("_place", _place(plan_sequences(counts, size))("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def joined_ids() -> Column:
    """Aggregate: the ids of a sequence's pieces in the order of their places, as in ``token_pieces``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences of packed pieces (sequence_id, offset, ids), ready to train on: sequence_id, ids."""
    return packed.groupBy("sequence_id").agg(joined_ids().alias("ids"))
