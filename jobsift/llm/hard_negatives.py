"""Hard negatives for contrastive training, found exactly in a multiway hyperplane tree.

An anchor's positives are its nearest vectors of the same label. A hard negative has another label and a
score inside a window below the positive's: close enough to teach something, not so close that it
may be a missed positive.

Each inner node of the tree has several split points, and a vector goes down to the nearest one. The node
keeps the range of distances from each split point to every sibling's subtree. A window of scores is a ring
around the anchor; a subtree whose ranges do not meet the ring holds no answer and is left out. The vectors
of the leaves that remain are scored exactly.

For distances to follow inner products, every vector gets one more coordinate that makes all equally long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

SAMPLE, FANOUT, LEAF_SAMPLE = 4096, 8, 64
LEAF_ROWS = 8192
_ANCHORS_AT_ONCE = 256


@dataclass
class Node:
    """An inner node: its split points, the numbers of its children (a leaf's is -1 - its number) and, once
    measured, the least and greatest distance from split point i to the vectors under child j."""
    points: np.ndarray
    children: list[int] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0.0))


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the coordinate that gives each the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0.0))
    return np.column_stack([vectors, rest])


def _spread_points(sample: np.ndarray, number: int) -> np.ndarray:
    """Points of the sample far from each other: each is the one farthest from those before it."""
    chosen = [0]
    gap = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < number and gap.max() > 1e-9:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def grow(sample: np.ndarray, fanout: int = FANOUT, leaf_sample: int = LEAF_SAMPLE) -> list[Node]:
    """The nodes of a tree over sampled vectors, the root first."""
    nodes: list[Node] = []
    leaves = 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        points = _spread_points(rows, fanout) if len(rows) > leaf_sample or not nodes else rows[:0]
        if nodes and len(points) < 2:
            leaves += 1
            return -leaves
        number = len(nodes)
        nodes.append(Node(points))
        side = _distances(rows, points).argmin(1)
        nodes[number].children = [split(rows[side == i]) for i in range(len(points))]
        return number

    split(sample)
    return nodes


def _descend(rows: np.ndarray, nodes: list[Node]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each node that vectors pass: its number, which vectors, their distances to its split points and
    the side that each takes."""
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        number, own = waiting.pop()
        gaps = _distances(rows[own], nodes[number].points)
        side = gaps.argmin(1)
        yield number, own, gaps, side
        waiting += [(child, own[side == i]) for i, child in enumerate(nodes[number].children)
                    if child >= 0 and (side == i).any()]


def leaves_of(rows: np.ndarray, nodes: list[Node]) -> np.ndarray:
    """The leaf of each vector."""
    leaf = np.zeros(len(rows), np.int32)
    for number, own, _, side in _descend(rows, nodes):
        leaf[own] = np.array(nodes[number].children)[side]
    return -1 - leaf


def _ranges(rows: np.ndarray, nodes: list[Node]) -> list[tuple[int, int, int, float, float]]:
    """(node, split point, child, least distance, greatest distance) over some vectors."""
    found = []
    for number, _, gaps, side in _descend(rows, nodes):
        for child in np.unique(side):
            under = gaps[side == child]
            found += [(number, point, int(child), float(low), float(high)) for point, (low, high)
                      in enumerate(zip(under.min(0), under.max(0)))]
    return found


def meeting(anchors: np.ndarray, near: np.ndarray, far: np.ndarray, nodes: list[Node]
            ) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that may hold a vector at a distance from ``near`` to ``far`` of an anchor: indexes of
    anchors and, beside them, leaves."""
    slack = 1e-6 * (1 + np.abs(anchors).max(initial=0))
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        number, own = waiting.pop()
        node = nodes[number]
        gaps = _distances(anchors[own], node.points)[:, :, None]
        least = np.maximum(node.low - gaps, gaps - node.high).max(1)
        most = (gaps + node.high).min(1)
        meets = (least <= far[own, None] + slack) & (most >= near[own, None] - slack)
        for side, child in enumerate(node.children):
            here = own[meets[:, side]]
            if len(here) and child >= 0:
                waiting.append((child, here))
            elif len(here):
                found.append((here, np.full(len(here), -1 - child, np.int32)))
    who, where = zip(*found)
    return np.concatenate(who), np.concatenate(where)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _first(scores: np.ndarray, fits: np.ndarray, number: int) -> np.ndarray:
    """Indexes of the ``number`` greatest scores that fit, greatest first, ties in order of index."""
    places = np.flatnonzero(fits)
    if len(places) > 4 * number:
        edge = np.partition(scores[places], len(places) - number)[len(places) - number]
        places = places[scores[places] >= edge]
    return places[np.argsort(-scores[places], kind="stable")[:number]]


@dataclass(frozen=True)
class Rules:
    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90


class _Search:
    """What tasks need: the tree, the sample it was grown from and the rules."""

    def __init__(self, ids, labels, sample: np.ndarray, longest: float, rules: Rules):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.sample = np.array(ids)[order], np.array(labels)[order], sample[order]
        self.longest, self.rules = longest, rules
        self.nodes = grow(_levelled(sample, longest))

    def measure(self, ranges) -> None:
        for node in self.nodes:
            node.low = np.full((len(node.points),) * 2, np.inf)
            node.high = np.full((len(node.points),) * 2, -np.inf)
        for number, point, child, low, high in ranges:
            self.nodes[number].low[point, child] = low
            self.nodes[number].high[point, child] = high

    def answers(self, ids, labels, vectors, asked_id: int, asked_label: int, scores: np.ndarray,
                wanted: list[tuple[int, int]] | None) -> list[tuple[int | None, int | None, np.ndarray]]:
        """Without ``wanted`` the best positives among some vectors; else for each positive wanted (id,
        score) the best negatives inside its window. The vectors are in order of their ids."""
        if wanted is None:
            return [(None, None, _first(scores, (labels == asked_label) & (ids != asked_id),
                                        self.rules.positives))]
        other = labels != asked_label
        return [(one, score, _first(scores, other & (100 * scores >= self.rules.low * score)
                                    & (100 * scores <= self.rules.high * score), self.rules.negatives))
                for one, score in wanted]

    def leaves(self, ids, labels, vectors: np.ndarray, wanted: list | None) -> tuple[np.ndarray, np.ndarray]:
        """The leaves each anchor must visit. The sample's own answers bound the ring from outside: what
        is farther than as many answers as are asked for cannot be among the best."""
        lengths = (vectors ** 2).sum(1) + self.longest ** 2
        least, most = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        for i, scores in enumerate(vectors @ self.sample.T):
            asked = wanted and wanted[i]
            number = self.rules.positives if wanted is None else self.rules.negatives
            edges = []
            for _, score, best in self.answers(self.ids, self.labels, self.sample, ids[i], labels[i],
                                               scores, asked):
                enough = scores[best[-1]] if len(best) == number else -np.inf
                edges.append(enough if asked is None else max(enough, self.rules.low * score / 100))
            least[i] = min(edges)
            if asked is not None:
                most[i] = max(self.rules.high * score / 100 for _, score in asked)
        far = np.sqrt(np.maximum(lengths - 2 * least, 0.0))
        near = np.sqrt(np.maximum(lengths - 2 * most, 0.0))
        return meeting(np.column_stack([vectors, np.zeros(len(vectors))]), near, far, self.nodes)


_WANTED = "array<struct<positive_id: long, positive_score: long>>"
_ROW = "vec_id long, label long, embedding array<long>"


def _visits(anchors: DataFrame, model) -> DataFrame:
    """Each anchor once for every leaf that it must visit, as rows with the column ``leaf``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = model.value
        for whole in batches:
            for at in range(0, whole.num_rows, _ANCHORS_AT_ONCE):
                batch = whole.slice(at, _ANCHORS_AT_ONCE)
                wanted = batch.column("wanted").to_pylist()
                asked = None if wanted[0] is None else [
                    [(w["positive_id"], w["positive_score"]) for w in each] for each in wanted]
                who, leaf = search.leaves(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(),
                                          _matrix(batch.column("embedding")), asked)
                visits = batch.take(pa.array(who))
                yield pa.record_batch([*visits.columns, pa.array(leaf, pa.int32())],
                                      [*batch.schema.names, "leaf"])

    return anchors.select("vec_id", "label", "embedding", "wanted").mapInArrow(
        run, f"{_ROW}, wanted {_WANTED}, leaf int")


def _answers(tree: DataFrame, blocks: DataFrame, anchors: DataFrame, model) -> DataFrame:
    """What each anchor finds in each block of a leaf it visits: anchor_id, positive_id, positive_score,
    vec_id, score. A block's vectors arrive before the anchors, which pass by in any number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, here = model.value, None
        held: list[pa.RecordBatch] = []
        ids = labels = vectors = None
        for whole in batches:
            place = np.stack([whole.column(c).to_numpy() for c in ("leaf", "block", "asks")], 1)
            cuts = [0, *(np.flatnonzero((np.diff(place, axis=0) != 0).any(1)) + 1).tolist(), whole.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                part, (leaf, block, asks) = whole.slice(low, high - low), place[low]
                if here != (leaf, block):
                    here, held, vectors = (leaf, block), [], None
                if not asks:
                    held.append(part)
                    continue
                if vectors is None:
                    rows = pa.Table.from_batches(held).combine_chunks().sort_by("vec_id")
                    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                    vectors = np.concatenate([_matrix(c) for c in rows["embedding"].chunks])
                for at in range(0, part.num_rows, _ANCHORS_AT_ONCE):
                    yield _found(search, part.slice(at, _ANCHORS_AT_ONCE), ids, labels, vectors)

    rows = tree.withColumns({"wanted": F.lit(None).cast(_WANTED), "asks": F.lit(0)})
    asking = _visits(anchors, model).join(blocks, "leaf").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(1))
    columns = ["leaf", "block", "asks", "vec_id", "label", "embedding", "wanted"]
    return (rows.select(*columns).unionByName(asking.select(*columns)).repartition("leaf", "block")
            .sortWithinPartitions("leaf", "block", "asks")
            .mapInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"))


def _found(search: _Search, anchors: pa.RecordBatch, ids, labels, vectors) -> pa.RecordBatch:
    asked_ids, asked_labels, wanted = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "wanted"))
    out: list[list] = [[], [], [], [], []]
    for i, scores in enumerate(_matrix(anchors.column("embedding")) @ vectors.T):
        pairs = wanted[i] and [(w["positive_id"], w["positive_score"]) for w in wanted[i]]
        for one, score, best in search.answers(ids, labels, vectors, asked_ids[i], asked_labels[i], scores,
                                               pairs):
            for values, new in zip(out, ([asked_ids[i]] * len(best), [one] * len(best), [score] * len(best),
                                         ids[best].tolist(), scores[best].astype(np.int64).tolist())):
                values += new
    return pa.record_batch([pa.array(v, pa.int64()) for v in out],
                           ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, every: int = 100, rules: Rules = Rules(), sample: int = SAMPLE,
                   leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each anchor and each of its ``rules.positives`` nearest vectors of the same label, the
    ``rules.negatives`` nearest of other labels whose score is from ``rules.low`` to ``rules.high`` percent
    of the positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding, whole numbers small enough that inner products stay
    below 2^53; these are the scores, and ties go to the smaller vec_id. Anchors are the rows whose vec_id is
    divisible by ``every``. Rows with a null anywhere take no part, nor do vectors of another length than
    most; repeated rows count once. A positive whose window is empty gives no row.

    The result is exact. The tree is grown from the first ``sample`` rows in hash order; leaves are searched
    in blocks of about ``leaf_rows`` vectors."""
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0 and "
                           "forall(embedding, x -> x is not null)").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<long>"))
    usable = stored(usable.distinct(), "labelled-vectors")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, " \
             "negative_score long"
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(
        F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("embedding") == length["length"])
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    longest = usable.agg(F.sqrt(F.max(square))).first()[0]
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    search = _Search([r["vec_id"] for r in chosen], [r["label"] for r in chosen],
                     np.array([r["embedding"] for r in chosen], np.float64), longest, rules)
    grown = spark.sparkContext.broadcast(search)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _levelled(_matrix(batch.column("embedding")), longest)
            yield pa.record_batch([*batch.columns, pa.array(leaves_of(rows, grown.value.nodes))],
                                  [*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "point", "child", "low", "high"]
        for batch in batches:
            rows = _levelled(_matrix(batch.column("embedding")), longest)
            yield pa.record_batch([pa.array(c) for c in zip(*_ranges(rows, grown.value.nodes))], names)

    tree = stored(usable.mapInArrow(settle, f"{_ROW}, leaf int"), "tree-leaves")
    ranges = tree.drop("leaf").mapInArrow(
        measure, "node long, point long, child long, low double, high double")
    # At most FANOUT^2 rows for each node of the tree, whose size only depends on the sample.
    search.measure(ranges.groupBy("node", "point", "child").agg(F.min("low"), F.max("high")).collect())
    model = spark.sparkContext.broadcast(search)

    blocks = stored(tree.groupBy("leaf").agg(F.ceil(F.count("*") / leaf_rows).cast("int").alias("blocks")),
                    "leaf-blocks")
    tree = tree.join(blocks, "leaf").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks").cast("long")).cast("int"))
    anchors = usable.where(F.col("vec_id") % every == 0)

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = _answers(tree, blocks, anchors.withColumn("wanted", F.lit(None).cast(_WANTED)), model)
    positives = (positives.withColumn("rank", F.row_number().over(nearest))
                 .where(F.col("rank") <= rules.positives).groupBy(F.col("anchor_id").alias("vec_id"))
                 .agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"),
                                              F.col("score").alias("positive_score"))).alias("wanted")))
    asking = stored(anchors.join(positives, "vec_id"), "anchor-positives")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (_answers(tree, blocks, asking, model).withColumn("rank", F.row_number().over(hardest))
            .where(F.col("rank") <= rules.negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
