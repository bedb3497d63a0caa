"""Language-model scores by context-tree weighting over bytes.

The training texts are counted once: how often each byte follows each context of up to five bytes,
and how often each word occurs. A byte is eight binary decisions; each decision has a tree of
contexts, from none to the last five bytes. At every node the Krichevsky-Trofimov estimate of its own
counts competes with its longer contexts, weighted by how well either has coded the corpus. A text's
score is the sum of the logarithms of the mixed probabilities.

Every context of the corpus is kept, so the model grows with it. The tree is cut below contexts of two
bytes: what is above has a bounded size and travels to all tasks; what is below falls into buckets by
the last three bytes of context. Each byte in context is scored once, in its bucket, whichever texts
hold it. Texts are read in blocks, and a join brings each block the scores of its distinct ones.
The counts of frequent words travel along too; all other words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import remainder, slices, stored

DEPTH, SHARED = 5, 3  # longest context; lengths of context, from 0, in the tree that all tasks have
KEPT = 1 << 19
_SLICE_BYTES = 2_500_000
_BLOCK_BYTES = 16_000_000
_BUCKET_GRAMS = 200_000
FOLDS, HELD_OUT = 7, 2


def _lowered(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z and null as empty."""
    return pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, then an empty one for the end of each, and the text each belongs to."""
    split = pc.ascii_split_whitespace(texts)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.greater(pc.binary_length(words), 0)
    return (pa.concat_arrays([words.filter(some), pa.array([""] * len(texts), pa.string())]),
            np.concatenate([owner.filter(some).to_numpy(), np.arange(len(texts))]))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, each ended by a zero byte: its context and itself as one number
    (first byte highest; zeros stand before a text). Also how many bytes each text has, with its end."""
    parts = texts.cast(pa.binary()).to_pylist()
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    unread = 7 - DEPTH  # numbers are read eight bytes at a time, of which the first are cut off
    data = b"\0" * unread + b"".join(b"\0" * DEPTH + p + b"\0" for p in parts)
    numbers = np.ndarray((len(data) - 7,), ">i8", data, strides=(1,))
    lengths = np.array([len(p) + 1 for p in parts])
    pattern = np.stack([lengths, np.full(len(parts), DEPTH)], axis=1).ravel()
    inside = np.repeat(np.tile([True, False], len(parts)), pattern)[:len(numbers)]
    return numbers[inside].astype(np.int64) & ((1 << (8 * DEPTH + 8)) - 1), lengths


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers in order. Sorting is faster here than ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.flatnonzero(np.diff(numbers, prepend=-1))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of one task: words, and contexts with their byte. What only texts held out have
    counts 0: contexts are listed, since they will be scored, and words are not."""
    for batch in slices(batches, _SLICE_BYTES):
        texts, held_out = _lowered(batch.column("text")), batch.column("held_out")
        learned = texts.filter(pc.invert(held_out))
        words = pc.value_counts(_tokens(learned)[0])
        grams, counts = np.unique(_grams(learned)[0], return_counts=True)
        others = _distinct(_grams(texts.filter(held_out))[0])
        yield pa.record_batch(
            [pa.concat_arrays([words.field("values"), pa.nulls(len(grams) + len(others), pa.string())]),
             pa.array(np.concatenate([np.zeros(len(words), np.int64), grams, others])),
             pa.array(np.concatenate([words.field("counts").to_numpy(), counts,
                                      np.zeros(len(others), np.int64)]))],
            ["word", "gram", "n"])


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with such counts."""
    def log_gamma(x):
        z = x + 6.0
        series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) \
            - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
        return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))

    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def _levels(grams: np.ndarray, n: np.ndarray, depths: range) -> list[tuple]:
    """For contexts of each length: the binary decisions within the counted bytes, as sorted keys
    (context and the bits of the byte so far), and how often a zero and a one followed."""
    levels = []
    for depth in depths:
        some, at = np.unique(grams & ((1 << (8 * depth + 8)) - 1), return_inverse=True)
        times, byte = np.bincount(at, n, len(some)), some & 255
        keys, at = np.unique(np.concatenate(
            [(some & ~np.int64(255)) | (1 << bit) | (byte >> (8 - bit)) for bit in range(8)]),
            return_inverse=True)
        one = np.concatenate([(byte >> (7 - bit)) & 1 for bit in range(8)])
        times = np.tile(times, 8)
        levels.append((keys, np.bincount(at, times * (1 - one), len(keys)),
                       np.bincount(at, times * one, len(keys))))
    return levels


@dataclass
class ContextTree:
    """For each context length: sorted node keys (context and the bits of the byte so far), and the
    mixed probability of a one there if no longer context is known. ``below`` has the keys of the
    last level, with the mixture up to there and the weight left for longer contexts."""

    keys: list[np.ndarray]
    ones: list[np.ndarray]
    below: tuple | None = None

    @classmethod
    def weigh(cls, levels: list[tuple], first: int = 0,
              longer: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
        """Upwards from the longest contexts: each node's weight against its longer contexts, and how
        well the nodes of the first level code with all below them. ``levels`` start at contexts of
        ``first`` bytes; ``longer`` says how well contexts longer than theirs code."""
        stops, total = [], longer
        for d in range(len(levels) - 1, -1, -1):
            keys, zeros, ones = levels[d]
            own = _log_kt(zeros, ones)
            if total is None:
                stop, total = np.ones(len(own)), own
            else:
                both = np.logaddexp(own, total)
                stop, total = np.exp(own - both), both - np.log(2)
            stops.insert(0, stop)
            if d:
                upper = levels[d - 1][0]
                total = np.bincount(np.searchsorted(upper, cls._parents(keys, first + d)), total,
                                    len(upper))
        return stops, total

    @classmethod
    def fit(cls, levels: list[tuple], first: int = 0, longer: np.ndarray | None = None,
            above: tuple | None = None) -> "ContextTree":
        """``levels`` as for ``weigh``; ``above`` is ``below`` of the tree of shorter contexts."""
        result = []
        # Downwards: the mixture along the path to each node, if the path ends there.
        for d, ((key, zeros, ones), stop) in enumerate(zip(levels, cls.weigh(levels, first, longer)[0])):
            own = (ones + 0.5) / (zeros + ones + 1.0)
            before, left = np.zeros(len(key)), np.ones(len(key))
            if above:
                at = np.searchsorted(above[0], cls._parents(key, first + d))
                before, left = above[1][at], above[2][at]
            result.append(before + left * own)
            above = key, before + left * stop * own, left * (1 - stop)
        return cls([level[0] for level in levels], result, above)

    @staticmethod
    def _parents(keys: np.ndarray, depth: int) -> np.ndarray:
        """Node keys with the oldest of ``depth`` context bytes left out."""
        return keys & ((1 << (8 * depth)) - 1)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each number's last byte after the others."""
        total = np.zeros(len(grams))
        byte = grams & 255
        for bit in range(8):
            chance = np.full(len(grams), 0.5)
            step = (byte >> (7 - bit)) & 1
            node = (grams & ~np.int64(255)) | (1 << bit) | (byte >> (8 - bit))
            open_, at_open = node, np.arange(len(grams))
            for d, keys in enumerate(self.keys):
                if not len(keys):
                    break
                wanted = self._parents(open_, d + 1)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = keys[at] == wanted
                open_, at_open = open_[known], at_open[known]
                chance[at_open] = self.ones[d][at[known]]
            total += np.log10(np.where(step == 1, chance, 1 - chance))
        return total


def _bucketed(grams: DataFrame, buckets: int) -> DataFrame:
    """``grams`` with the bucket of the last bytes of their context, one more than all tasks share."""
    last = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return grams.withColumn("bucket", F.pmod(F.xxhash64(last), F.lit(buckets)))


def _top(grams: DataFrame) -> ContextTree:
    """The tree of short contexts, weighed against all longer ones of the bucketed counts."""
    def weigh(table: pa.Table) -> pa.Table:
        levels = _levels(table["gram"].to_numpy(), table["n"].to_numpy(), range(SHARED, DEPTH + 1))
        keys, at = np.unique(ContextTree._parents(levels[0][0], SHARED), return_inverse=True)
        return pa.table({"key": keys, "longer": np.bincount(at, ContextTree.weigh(levels, SHARED)[1])})

    longer = (grams.groupBy("bucket").applyInArrow(weigh, "key long, longer double")
              .groupBy("key").agg(F.sum("longer").alias("longer")).toArrow().sort_by("key"))
    short = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * SHARED) - 1).alias("gram")).agg(
        F.sum("n").alias("n")).toArrow()
    levels = _levels(short["gram"].to_numpy(), short["n"].to_numpy(), range(SHARED))
    return ContextTree.fit(levels, longer=longer["longer"].to_numpy())


def _gram_scores(grams: DataFrame, top: ContextTree | None) -> DataFrame:
    """log10 probability of each of the bucketed grams: gram, log (to seven digits)."""
    model = grams.sparkSession.sparkContext.broadcast(top)

    def score(table: pa.Table) -> pa.Table:
        tree = top = model.value
        counted = table.filter(pc.greater(table["n"], 0))
        if len(counted):
            part = ContextTree.fit(
                _levels(counted["gram"].to_numpy(), counted["n"].to_numpy(), range(SHARED, DEPTH + 1)),
                SHARED, above=top.below)
            tree = ContextTree(top.keys + part.keys, top.ones + part.ones)
        some = table["gram"].to_numpy()
        logs = tree.log10(some) if tree else np.full(len(some), -8 * np.log10(2))
        return pa.table({"gram": some, "log": logs.astype(np.float32)})

    return grams.groupBy("bucket").applyInArrow(score, "gram long, log float")


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the number of their block."""
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches, _BLOCK_BYTES):
        yield batch.append_column("block", pa.array(np.full(batch.num_rows, block)))
        block += 1


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct bytes in context of each block."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            some = [_distinct(_grams(_lowered(part.column("text")))[0])
                    for part in slices([batch.slice(low, high - low)], _SLICE_BYTES)]
            if some:
                grams = _distinct(np.concatenate(some))
                yield pa.record_batch([pa.array(np.full(len(grams), blocks[low])), pa.array(grams)],
                                      ["block", "gram"])


def _train(docs: DataFrame) -> tuple[DataFrame, DataFrame, pa.Table | None, int, int]:
    """Counts of words and of bytes in context (0 for those only in texts held out) as tables, the counts
    of frequent words, all tokens and distinct ones."""
    counts = stored(docs.select("text", "held_out").mapInArrow(_count, "word string, gram long, n long")
                    .groupBy("word", "gram").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("word is not null").select("word", "n")
    grams = counts.where("word is null").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= total / KEPT).toArrow() if total else None
    return words, grams, frequent, total, distinct


def score_documents(docs: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score and bits_per_byte.

    The model learns from documents whose id's ``remainder`` by ``folds`` is not ``held_out``. A-Z
    count as a-z. Tokens are the words of a text and one end. ``base_score`` is the add-one unigram
    model's log10 probability of the tokens, ``score`` the context tree's of the text and its end.
    Null texts count as empty. Without training documents every byte and token is even odds: ``score``
    is that of random bits and ``base_score`` is 0."""
    spark = docs.sparkSession
    part = remainder(F.col("doc_id"), folds) == held_out
    docs = docs.select("doc_id", part.alias("held_out"), "text")
    words, grams, frequent, total, distinct = _train(docs)
    buckets = grams.count() // _BUCKET_GRAMS + 2 * spark.sparkContext.defaultParallelism
    grams = _bucketed(grams, buckets)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = stored(docs.mapInArrow(
        _in_blocks, f"doc_id {kind}, held_out boolean, text string, block long"), "text-blocks")
    scores = stored(_gram_scores(grams, _top(grams.where("n > 0")) if total else None), "gram-scores")
    gram_scores = texts.select("block", "text").mapInArrow(_asked, "block long, gram long").join(
        scores, "gram")
    common = pa.array([], pa.string()), np.zeros(0)
    if frequent:
        common = (frequent["word"].combine_chunks().cast(pa.string()),
                  np.log10(frequent["n"].to_numpy() + 1.0))
    model = spark.sparkContext.broadcast(common)

    def score(block: pa.Table, scores: pa.Table) -> pa.Table:
        common_words, word_logs = model.value
        known_grams, at = np.unique(scores["gram"].to_numpy(), return_index=True)
        gram_logs, done = scores["log"].to_numpy()[at].astype(np.float64), []
        for batch in slices(block.combine_chunks().to_batches(), _SLICE_BYTES):
            texts = _lowered(batch.column("text"))
            number = len(texts)
            grams, lengths = _grams(texts)
            # Sorted with the text's number in the lowest bits, equal grams are scored once.
            both = grams.astype(np.uint64) << np.uint64(16)
            both |= np.repeat(np.arange(number, dtype=np.uint64), lengths)
            both.sort()
            grams, owner = (both >> np.uint64(16)).astype(np.int64), both & np.uint64(0xFFFF)
            first = np.flatnonzero(np.diff(grams, prepend=-1))
            logs = gram_logs[np.searchsorted(known_grams, grams[first])]
            sums = np.bincount(owner.astype(np.int64), minlength=number,
                               weights=np.repeat(logs, np.diff(first, append=len(grams))))
            words, owner = _tokens(texts)
            place = pc.index_in(words, value_set=common_words)
            known = place.is_valid().to_numpy(zero_copy_only=False)
            word_sums = np.bincount(owner[known], minlength=number,
                                    weights=word_logs[place.drop_null().to_numpy()])
            rare = np.flatnonzero(~known)
            rare = rare[np.argsort(owner[rare], kind="stable")]
            ends = np.cumsum(np.bincount(owner[rare], minlength=number))
            done.append(pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array(np.bincount(owner, minlength=number)),
                 pa.array(np.bincount(owner[known], minlength=number)), pa.array(word_sums),
                 pa.array(sums), pa.array(lengths),
                 pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), words.take(rare))],
                ["doc_id", "held_out", "n_tokens", "known", "part", "score", "bytes", "rare"]))
        return pa.Table.from_batches(done)

    scored = stored(texts.groupBy("block").cogroup(gram_scores.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, known long, part double, "
               "score double, bytes long, rare array<string>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    # A rare word makes up less than one part in KEPT of the corpus, so no key is hot.
    looked_up = (scored.select("row", F.explode("rare").alias("word"))
                 .join(words, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add")))
    tokens = F.col("n_tokens")
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("add", F.lit(0.0))
         - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score", (-F.col("score") / F.col("bytes") / float(np.log10(2))).alias("bits_per_byte"))
