"""Conversations as a trie of shared openings, found by hashing blocks of turns.

Training on conversations that begin alike repeats the same tokens. In the trie each distinct sequence
of first turns is one node, so the shared part of a conversation is there once.

Every turn gets a digest of all turns up to it. Conversations are first grouped by the digests at the
ends of successive blocks of a fixed number of turns. A block that all conversations coming from its start
have in common has no fork inside: its turns become nodes as they are. Only where blocks diverge are
their turns grouped one by one, and of equal blocks just one is looked at.

A node is named by its smallest conversation and its depth. From the first turn where a conversation is
the smallest one it stays so to its end, so the nodes fall into paths, one for each distinct conversation.
A node's subtree is the rest of its own path and every whole path that leaves it further down, and sums
over subtrees need no walk through the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

BLOCK = 4
WORDS = r"[^\x20\x09-\x0D]+"
_ROOT = "named_struct('a', 0L, 'b', 0L)"


@dataclass
class Trie:
    """``nodes``: key, conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens. ``ends``: key, conv_id for every conversation, with the node at which it ends."""
    nodes: DataFrame
    ends: DataFrame


def _digests(turns: DataFrame) -> DataFrame:
    """For each turn: conv_id, depth (from 1), words, key and before (128-bit digests of all turns up to it
    and up to the one before) and last. Digests are sums of hashes of turn and depth, so a window can
    add them up without holding a conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "one", "two")
    rows = rows.withColumn("depth", F.row_number().over(order))
    mixed = {"a": F.xxhash64("depth", "one", "two"), "b": F.xxhash64("two", "depth", "one")}
    # Halves of 32 bits, whose sums cannot overflow.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    halves = {f"{name}{at}": F.sum(F.shiftrightunsigned(value, at).bitwiseAND(0xFFFFFFFF)).over(so_far)
              for name, value in mixed.items() for at in (0, 32)}
    rows = rows.withColumns(halves)
    key = F.struct(F.xxhash64("depth", *halves).alias("a"), F.xxhash64(*halves, "depth").alias("b"))
    rows = rows.select("conv_id", "depth", "words", key.alias("key"))
    return rows.withColumns({"before": F.coalesce(F.lag("key").over(_along()), F.expr(_ROOT)),
                             "last": F.lead("depth").over(_along()).isNull()})


def _along(down: bool = True):
    return Window.partitionBy("conv_id").orderBy("depth" if down else F.desc("depth"))


def _blocks(digests: DataFrame, size: int) -> DataFrame:
    """Blocks of ``size`` turns, the last one of a conversation maybe shorter: conv_id, start and end (keys
    before and after it) and its turns in order."""
    turn = F.struct("depth", "key", "before", "words")
    blocks = digests.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    return blocks.select("conv_id", F.col("turns")[0]["before"].alias("start"),
                         F.element_at("turns", -1)["key"].alias("end"), "turns")


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node but the root: key, before, depth, words, conv_id, n_convs."""
    groups = stored(blocks.groupBy("start", "end").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.any_value("turns").alias("turns")), "turn-blocks")
    forks = groups.groupBy("start").agg((F.count("*") > 1).alias("fork"))
    root = F.col("start") == F.expr(_ROOT)
    # Most blocks start at the root, which is a fork as a rule; they need no look-up.
    marked = groups.where(~root).join(forks, "start").unionByName(
        groups.where(root).withColumn("fork", F.lit(True)))
    turns = marked.select("fork", "conv_id", "n_convs", F.explode("turns").alias("turn")).select(
        "fork", "turn.*", "conv_id", "n_convs")
    refined = turns.where("fork").groupBy("key", "before", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return turns.where("not fork").drop("fork").unionByName(refined)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text; others are ignored) with blocks of ``block`` turns.

    A conversation's turns are ordered by turn, null first, then by role and a hash of the text; repeated
    rows are repeated turns. A null role or text is an empty one. Rows without conv_id belong to no
    conversation. ``conversations`` (conv_id) names conversations that may have no turns at all: they
    end at the root. saved_tokens are the words of turns that the trie stores once and the
    conversations repeat. Without any conversation there are no nodes."""
    digests = stored(_digests(turns), "turn-digests")
    blocks = stored(_blocks(digests, block), "conversation-blocks")
    nodes = stored(_nodes(blocks), "trie-nodes")

    # Where a path begins, it leaves another one (or the root).
    tops = stored(nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before")).alias("top")).select("conv_id", "top.*"), "trie-paths")
    forks = tops.groupBy(F.col("before").alias("key")).agg(F.count("*").alias("leaving"))
    goes_on = F.lag("depth").over(_along(down=False)).isNotNull().cast("long")
    nodes = stored(nodes.join(forks, "key", "left").withColumn(
        "n_children", F.coalesce("leaving", F.lit(0)) + goes_on).drop("leaving"), "trie-nodes")

    leaf = (F.col("n_children") == 0).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("words")
    paths = nodes.groupBy("conv_id").agg(F.sum(leaf).alias("leaves"), F.sum(saved).alias("saved"))
    shared = (digests.select("conv_id", "key", F.col("depth").alias("at"))
              .join(tops.join(paths, "conv_id"), "conv_id").where("at < depth"))
    below = shared.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    rest = _along(down=False).rowsBetween(Window.unboundedPreceding, 0)
    summed = nodes.join(below, "key", "left").withColumns({
        "n_leaves": F.sum(leaf).over(rest) + F.coalesce("leaves", F.lit(0)),
        "saved_tokens": F.sum(saved).over(rest) + F.coalesce("saved", F.lit(0))})

    parents = (tops.where("depth > 1").join(nodes.select(F.col("key").alias("before"),
                                                         F.col("conv_id").alias("parent")), "before")
               .select("conv_id", "depth", "parent"))
    everyone = digests.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    everyone = stored(everyone.distinct(), "conversation-ids")
    first = everyone.agg(F.min("conv_id")).first()[0]
    named = summed.join(parents, ["conv_id", "depth"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.coalesce("parent", "conv_id")))
    columns = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens"]
    id_type = turns.schema["conv_id"].dataType

    totals = everyone.select("conv_id", F.lit(1).alias("one")).unionByName(
        nodes.select((F.col("depth") == 1).cast("long").alias("child"), leaf.alias("leaf"), saved.alias("saved")),
        allowMissingColumns=True).agg(
        F.min("conv_id").alias("conv_id"), F.count("one").alias("n_convs"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("child", "leaf", "saved")])
    root = totals.where("n_convs > 0").select(
        F.expr(_ROOT).alias("key"), "conv_id", F.lit(0).alias("depth"),
        F.lit(None).cast(id_type).alias("parent_conv_id"), "n_convs", F.col("child").alias("n_children"),
        F.greatest("leaf", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"))

    ends = digests.where("last").select("key", "conv_id")
    silent = everyone.join(ends.select("conv_id"), "conv_id", "left_anti")
    return Trie(named.select(*columns).unionByName(root),
                ends.unionByName(silent.select(F.expr(_ROOT).alias("key"), "conv_id")))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """For each key of ``ends`` (key, conv_id): ids_sha256, the SHA-256 of its ids in ascending order, as
    decimal numbers with commas between. The ids pass by in order and are never held together, so a
    key may have any number of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) != key:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield _digest_rows(done)
        if key is not None:
            yield _digest_rows([(*key, digest.hexdigest())])

    ordered = ends.select("key.a", "key.b", F.col("conv_id").cast("long")).repartition(
        "a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(run, "a long, b long, ids_sha256 string").select(
        F.struct("a", "b").alias("key"), "ids_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                           ["a", "b", "ids_sha256"])
