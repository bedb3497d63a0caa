"""Near duplicates by DartMinHash and banded joining.

A text is the set of its runs of five words, each weighted by how often it occurs. Hashed darts are thrown
at the plane of rank and weight that belongs to a run; those that land under its weight count. For each of
64 coordinates the dart of lowest rank is kept. Two texts keep the same dart with a probability equal
to their weighted Jaccard similarity, and a text needs only a few hundred darts, however long it is.

Coordinates are joined in bands of four, and each band also together with the next one. At first each text of a
bucket is compared with the bucket's leaders only, its first and its last text, which brings nearly all
similar texts together. Texts of one bucket that are still in different groups are then compared with each other. In a
bucket of copies these are few. A bucket of texts that all differ takes the square of its size, in blocks that are spread over
tasks. Both comparisons are exact, on the runs of both texts; at first, most pairs that are not similar are
seen from their signatures.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.groups import connected
from .common import keep_rows, slices, stored, text_key

RUN, SIMILARITY = 5, 0.8
COORDINATES, BAND = 64, 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BATCH_BYTES = 1 << 21
# Texts of a bucket on either side of a block of comparisons.
_BLOCK = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted hashes of its distinct runs of five words, in lower case, and how often each
    occurs. A shorter text is one run; one without words is the empty run."""
    hashes: dict[str, int] = {}
    sets = []
    for text in texts:
        words = _WORD.findall((text or "").lower())
        for word in words:
            if word not in hashes:
                hashes[word] = xxhash.xxh3_64_intdigest(word)
        values = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
        runs = np.zeros(max(len(values) - RUN + 1, 1), np.uint64)
        for i in range(min(RUN, len(values))):
            runs = _mix(runs + np.uint64(i + 1)) ^ values[i:i + len(runs)]
        sets.append(np.unique(_mix(runs), return_counts=True))
    return sets


def each_occurrence(runs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A set with one element for each occurrence of a run: the Jaccard similarity of two such sets is the
    weighted one of the runs."""
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(runs, times) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def dart_minhash(sets: list[np.ndarray], weights: list[np.ndarray] | None = None,
                 coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of weighted sets of 64-bit elements, one row each. ``weights`` are positive; without
    them each element weighs 1."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    weight = np.ones(len(element)) if weights is None else np.concatenate(weights)
    best = np.full(len(sets) * coordinates, np.inf)
    dart = np.zeros(len(sets) * coordinates, np.uint64)
    low, high, strip = 0.0, 1 / 64, 0
    missing = np.ones(len(sets), bool)
    while missing.any():
        # Ranks from low to high, for texts that still lack a coordinate. Earlier ranks came first.
        active = missing[owner]
        floor, ceiling, layer = 0.0, 1.0, 0
        while (reached := active & (weight > floor)).any():
            at = np.flatnonzero(reached)
            salt = np.uint64((strip << 8 | layer) * 0x9E3779B97F4A7C15 & (2**64 - 1))
            seed = _mix(element[at] ^ salt)
            number = _poisson((seed >> np.uint64(11)) * 2.0**-53, (high - low) * (ceiling - floor))
            at, seed = np.repeat(at, number), np.repeat(seed, number)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(number) - number, number)
            thrown = _mix(seed + (nth.astype(np.uint64) + np.uint64(1))
                          * np.uint64(0xD1342543DE82EF95))
            place = _mix(thrown)
            rank = low + (high - low) * ((place >> np.uint64(11)) * 2.0**-53)
            height = floor + (ceiling - floor) * ((_mix(place) >> np.uint64(11)) * 2.0**-53)
            hit = height < weight[at]
            slot = (owner[at] * coordinates
                    + (thrown % np.uint64(coordinates)).astype(np.int64))[hit]
            rank, thrown = rank[hit], thrown[hit]
            np.minimum.at(best, slot, rank)
            first = best[slot] == rank
            dart[slot[first]] = thrown[first]
            floor, ceiling, layer = ceiling, ceiling * 2, layer + 1
        missing = np.isinf(best).reshape(len(sets), coordinates).any(1)
        low, high, strip = high, high * 4, strip + 1
    return dart.reshape(len(sets), coordinates)


def _poisson(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Poisson numbers by inversion; large means are exact up to the rounding of their table."""
    top = int(mean + 12 * np.sqrt(mean) + 20)
    logs = np.arange(top) * np.log(mean) - mean - np.concatenate(
        [[0.0], np.cumsum(np.log(np.arange(1, top)))])
    return np.searchsorted(np.cumsum(np.exp(logs)), uniform, side="right")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Instead of each text: its runs as 32-bit numbers, a digest of them, the lowest bits of its signature and
    the keys of its buckets, even for single bands and odd for double ones."""
    for batch in slices(batches, _BATCH_BYTES):
        found = word_runs(batch.column("text").to_pylist())
        darts = dart_minhash([runs for runs, _ in found], [times for _, times in found])
        signatures = darts.astype(np.uint8).view(np.int8)
        darts = darts.reshape(len(found), -1, BAND)
        bands = np.zeros(darts.shape[:2], np.uint64) + np.arange(darts.shape[1], dtype=np.uint64)
        for i in range(BAND):
            bands = _mix(bands) ^ darts[:, :, i]
        double = _mix(_mix(bands) + np.roll(bands, 1, axis=1))
        one = np.uint64(1)
        buckets = np.concatenate([_mix(bands) & ~one, double | one], axis=1).view(np.int64)
        sets = [each_occurrence(*each) for each in found]
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("text_key"),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array(list(buckets), pa.list_(pa.int64())), pa.array(list(signatures), pa.list_(pa.int8())),
             pa.array([(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets],
                      pa.list_(pa.int32()))],
            ["doc_id", "text_key", "digest", "buckets", "signature", "runs"])


def _both(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with ``value`` of both nodes, as _a and _b."""
    one = nodes.select(F.col("node").alias("a"), F.col(value).alias("_a"))
    two = nodes.select(F.col("node").alias("b"), F.col(value).alias("_b"))
    return pairs.join(one, "a").join(two, "b")


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose signatures agree as often as those of similar texts do. Of pairs just similar
    enough, one in 30,000 falls below (four standard deviations)."""
    least = COORDINATES * similarity - 4 * math.sqrt(COORDINATES * similarity * (1 - similarity))
    same = F.aggregate(F.zip_with("_a", "_b", lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, x: total + x)
    return _both(pairs, nodes, "signature").where(same >= least).select("a", "b")


def _similar(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of runs have at least this Jaccard similarity."""
    shared = F.size(F.array_intersect("_a", "_b"))
    return (_both(pairs, nodes, "runs").withColumn("shared", shared)
            .where(F.col("shared") >= similarity * (F.size("_a") + F.size("_b") - F.col("shared")))
            .select("a", "b"))


def _runs(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """The runs of the texts that ``nodes`` names."""
    # Stored, their size is known before the join: while they are few, the runs need no shuffle.
    compared = stored(nodes.select("node").distinct(), "compared-nodes")
    return stored(sketches.select(F.col("row").alias("node"), "runs").join(compared, "node"), "word-runs")


def _apart(met: DataFrame, groups: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (a, b) among texts that share a bucket of ``met`` (node, bucket, texts) but no group; of
    those between one text and one group, one in each block.

    Of each bucket, the texts outside its largest group are compared with all of its texts."""
    crowd = stored(met.where((F.col("texts") > 3) & (F.col("bucket").bitwiseAND(1) == 0)).join(groups, "node", "left")
                   .select("node", "bucket", F.coalesce("root", "node").alias("root")), "crowded-buckets")
    parts = crowd.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
    placed = stored(crowd.join(parts, "bucket").select(
        "bucket", "node", "root", (F.col("root") != F.col("most.root")).alias("outside"),
        F.ceil(F.col("n") / _BLOCK).alias("columns"), F.ceil((F.col("n") - F.col("most.n")) / _BLOCK).alias("rows")),
        "texts-apart")

    def side(rows: DataFrame, across: str, own: str, outside: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own + "s"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(across + "s") - 1))
        return rows.select("bucket", every.alias(across), block.alias(own), "node", "root",
                           F.lit(outside).alias("outside"))

    blocks = side(placed.where("outside"), "column", "row", True).unionByName(side(placed, "row", "column", False))

    def compare(block: pa.Table) -> pa.Table:
        outside = block.column("outside").to_numpy()
        nodes, roots = block.column("node").to_numpy(), block.column("root").to_numpy()
        runs = block.column("runs").combine_chunks()
        sizes, values = pc.list_value_length(runs).to_numpy(), runs.flatten().to_numpy()
        begins = np.cumsum(sizes) - sizes
        # Where each run occurs among all texts of the block.
        owner = np.repeat(np.arange(len(nodes)), sizes)
        among = np.flatnonzero(~outside[owner])
        among = among[np.argsort(values[among], kind="stable")]
        ordered, owner = values[among], owner[among]
        a, b = [], []
        for i in np.flatnonzero(outside):
            own = values[begins[i]:begins[i] + sizes[i]]
            low, high = np.searchsorted(ordered, own), np.searchsorted(ordered, own, side="right")
            times = high - low
            at = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            shared = np.bincount(owner[at], minlength=len(nodes))
            hit = np.flatnonzero((shared >= similarity * (sizes[i] + sizes - shared)) & (roots != roots[i]) & ~outside)
            hit = hit[np.unique(roots[hit], return_index=True)[1]]
            a += [nodes[i]] * len(hit)
            b += nodes[hit].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.join(_runs(placed, sketches), "node").groupBy("bucket", "row", "column").applyInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, group_id (smallest doc_id of its group),
    group_size, kept (one row of each group) and text_key.

    A group is a set of texts that links connect: texts that share a bucket and are at least ``similarity``
    alike, and texts with the same runs, are in one group. Texts of fewer than five words
    are alike only if equal in lower case; null and empty texts form one group. Null ids come last;
    repeated rows belong to one group."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        _sketch, f"doc_id {kind}, text_key long, digest binary, buckets array<long>, "
                  "signature array<tinyint>, runs array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # Equal texts are one node: copies are not compared.
    nodes = stored(sketches.groupBy("digest").agg(F.min("row").alias("node")), "nodes")
    firsts = stored(sketches.select(F.col("row").alias("node"), "buckets", "signature")
                    .join(nodes.select("node"), "node"), "distinct-sketches")
    members = firsts.select("node", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                            F.count("*").alias("texts"))
    met = stored(members.join(leaders.where("first != last"), "bucket"), "shared-buckets")
    pairs = stored(met.select(
        "node", F.explode(F.array("first", "last")).alias("leader")).where("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), "pairs")
    likely = stored(_likely(pairs, firsts, similarity), "likely-pairs")
    runs = _runs(likely.select(F.explode(F.array("a", "b")).alias("node")), sketches)
    groups = connected(stored(_similar(likely, runs, similarity), "similar-pairs"))
    apart = stored(_apart(met, groups, sketches, similarity), "pairs-apart")
    if not apart.isEmpty():
        groups = connected(groups.toDF("a", "b").unionByName(apart))

    named = stored(sketches.select("doc_id", "text_key", "row", "digest").join(nodes, "digest")
                   .join(groups, "node", "left").select(
        "doc_id", "text_key", "row", F.coalesce("root", "node").alias("root")), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    sizes = stored(named.groupBy("root").agg(first, F.count("*").alias("group_size")), "group-sizes")
    return named.join(sizes, "root").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, all columns unchanged."""
    groups = stored(near_duplicates(docs, similarity), "near-duplicates")
    kept = groups.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("repeats"), F.max("kept").alias("kept")).where("kept")
    return keep_rows(docs, kept)
