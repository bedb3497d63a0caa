"""What the corpus operators share: tables, intermediate results, splits and row decisions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_can_import, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables; Python workers can import this package."""
    ensure_workers_can_import(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a split that never changes. A null id
    counts as empty text."""
    as_text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(as_text.cast("binary")) % parts


def text_key(text: Column) -> Column:
    """64-bit hash that tells texts under one doc_id apart (null and empty differ)."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text))


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores before it as it takes to be no column of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        free.append(name)
    return free


def with_decision(docs: DataFrame, decided: DataFrame, value: str) -> DataFrame:
    """``docs`` with column ``value``, which they must not have, from ``decided`` (doc_id, text_key,
    value; one row for each pair). Only rows that have a decision stay."""
    own_id, own_key = free_names(docs, "decided_id", "decided_key")
    keyed = decided.select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col(value))
    same = (docs["doc_id"].eqNullSafe(keyed[own_id]) & (text_key(docs["text"]) == keyed[own_key]))
    return docs.join(keyed, same).drop(own_id, own_key)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key, repeats), each once, with all
    their columns. ``repeats`` counts the rows of ``docs`` under that key; only rows with more than
    one are compared with each other, so texts are not shuffled a second time."""
    repeats, key = free_names(docs, "repeats", "key")
    marked = with_decision(docs, kept.withColumnRenamed("repeats", repeats), repeats)
    single = marked.where(F.col(repeats) == 1).drop(repeats)
    several = (marked.where(F.col(repeats) > 1).withColumn(key, text_key(F.col("text")))
               .dropDuplicates(["doc_id", key]).drop(key, repeats))
    return single.unionByName(several)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int = 5) -> list[tuple[str, int]]:
    """Texts and 0/1 labels to train on: at most ``per_class`` documents of each class, the first in
    hash order, without those whose ``remainder`` by ``folds`` is 0 (held out). Null labels and ids
    are left out; a null text counts as empty."""
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()
                          & (remainder(F.col("doc_id"), folds) != 0))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("_label") == value).orderBy(*order).limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "_label").collect())
    return [(r["text"], r["_label"]) for r in rows]


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Parts of Arrow batches with about ``size`` bytes of their column ``text`` each (a longer text is
    a part of its own), to bound what a Python worker holds. A row counts for 100 bytes more, which
    bounds the rows of a part too."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        lengths = lengths.astype(np.int64) + 100
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield batch.slice(low, high - low)
