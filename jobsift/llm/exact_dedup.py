"""Exact duplicates by naming blocks.

A text is cut into blocks of fixed size. All distinct blocks of the corpus are sorted and numbered,
so that a document becomes a short list of integers. Adjacent integers are then paired and the
distinct pairs numbered again, until one integer is left. Two documents of as many blocks have the
same last integer if and only if their texts are equal: names stand for contents, not for hashes.

Block texts cross the network once, after each task has dropped its own repeats. From then on a
block is found by a 128-bit fingerprint, which is proven to tell all blocks of this corpus apart
before it is used (otherwise the next seed is tried).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import keep_rows, stored, text_key

BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null as empty. A single space is
    left alone, which gives the same text and spares most replacements."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+", " ")


def _blocks(text: Column, chars: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(found)


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"),
                    F.xxhash64(block, F.lit(seed)).alias("b"))


def _name_blocks(texts: DataFrame, chars: int, seed: int) -> DataFrame:
    """Distinct blocks in order, numbered: (mark, name)."""
    distinct = texts.select(F.explode(_blocks(F.col("text"), chars)).alias("block")).distinct()
    return stored(distinct.sortWithinPartitions("block")
                  .select(_fingerprint(F.col("block"), seed).alias("mark"),
                          F.monotonically_increasing_id().alias("name")), "block-names")


def _name_pairs(parts: DataFrame) -> DataFrame:
    """One round: (row, pos, left, name) with half as many names for each row."""
    odd = F.col("pos") % 2 == 1
    pairs = parts.groupBy("row", "left", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
        F.max(F.when(~odd, F.col("name"))).alias("first"),
        F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("second"))
    names = stored(pairs.select("first", "second").distinct()
                   .sortWithinPartitions("first", "second")
                   .withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return stored(pairs.join(names, ["first", "second"])
                  .select("row", "pos", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                          "name"), "paired-blocks")


def identify(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each row of ``docs``: row, doc_id, text_key, text_sha256 (of the normalised text),
    blocks and name. Texts are equal exactly where (blocks, name) is."""
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        normalised(F.col("text")).alias("text"))
    seed = 0
    while True:
        names = _name_blocks(texts, block_chars, seed)
        total, marks = names.agg(F.count("*"), F.count_distinct("mark.a", "mark.b")).first()
        if total == marks:
            break
        seed += 1
    sheet = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_key",
        F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars),
                    lambda b: _fingerprint(b, seed)).alias("marks")), "document-marks")
    about = ["row", "doc_id", "text_key", "text_sha256", F.size("marks").alias("blocks")]
    short = (sheet.where(F.size("marks") == 1).select(*about, F.col("marks")[0].alias("mark"))
             .join(names, "mark").drop("mark"))
    long = sheet.where(F.size("marks") > 1)
    parts = stored(long.select("row", F.size("marks").alias("left"),
                               F.posexplode("marks").alias("pos", "mark"))
                   .join(names, "mark").select("row", "pos", "left", "name"), "long-documents")
    done = []
    while not parts.isEmpty():
        parts = _name_pairs(parts)
        done.append(parts.where("left = 1").select("row", "name"))
        parts = parts.where("left > 1")
    for whole in done:
        short = short.unionByName(long.select(*about).join(whole, "row"))
    return stored(short, "document-names")


def duplicate_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each row of ``docs`` (columns doc_id and text; others are ignored): doc_id, keep_id (the
    smallest doc_id among equal texts), group_size, kept, text_sha256 and text_key.

    Null texts equal empty ones. A null doc_id comes after all others. Of rows that repeat the
    smallest doc_id, one is kept. An empty table gives no rows."""
    named = identify(docs, block_chars)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = named.groupBy("blocks", "name").agg(first, F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "text_key")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of equal texts, all columns unchanged."""
    groups = stored(duplicate_groups(docs), "duplicate-groups")
    kept = groups.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("repeats"), F.max("kept").alias("kept")).where("kept")
    return keep_rows(docs, kept)
