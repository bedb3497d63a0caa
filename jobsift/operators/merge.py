"""Keyed merge of current postings into a stored posting collection.

The stored collection is matched on the exact job link. A batch row replaces the stored one
unless the stored row is a newer sighting (greater captured_at, id, card_pos), so batches merged
in any order give the same table as their union merged once, and merging a batch again changes
nothing. Nothing is ever deleted.

One full outer join on ``job_link`` per merge; both sides hold at most one row per link (the
store is collapsed first, partially aggregated on the map side), so the join has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_stored_date
from ..schemas import CONTENT_FIELDS

STORE_FIELDS = ["title", "date", "business", "location", "salary", "logo", "source", "country"]


def typed_store(store: DataFrame) -> DataFrame:
    """Stored records with the date typed: ISO text, else 'Month D, YYYY', else null.
    The stored text is kept as ``date_text``."""
    return store.withColumns({"date_text": F.col("date"), "date": parse_stored_date("date")})


def collapse_store(typed: DataFrame) -> DataFrame:
    """One record per exact job link (the one with the least record_id when a link was stored
    more than once), with ``copies`` = records stored under that link."""
    fields = ["record_id"] + STORE_FIELDS
    pick = F.min_by(F.struct(*fields), F.col("record_id")).alias("r")
    out = typed.groupBy("job_link").agg(pick, F.count(F.lit(1)).cast("int").alias("copies"))
    return out.select("job_link", *[F.col(f"r.{f}").alias(f) for f in fields], "copies")


def new_record_id(link) -> F.Column:
    """Record id for a link the store does not have yet: 24 hex digits derived from the link, so
    reruns give the same id."""
    return F.substring(F.sha2(F.col(link) if isinstance(link, str) else link, 256), 1, 24)


MERGED_TAIL = ["captured_at", "card_pos", "in_batch", "store_copies"]


def merge_postings(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` (one row per job_link: the fields, captured_at, ``key``, card_pos) into
    ``target``: a collapsed store (``collapse_store``) or an earlier output of this function.

    Output: one row per link in either side with the fields, ``record_id``, the winning
    sighting's captured_at, ``key`` and card_pos (null for store-only rows), ``in_batch`` and
    ``store_copies``.
    """
    t_cols = set(target.columns)
    t = target.select(
        "job_link", "record_id", *[F.col(f).alias(f"t_{f}") for f in STORE_FIELDS],
        *[(F.col(c) if c in t_cols else F.lit(None).cast(typ)).alias(f"t_{c}")
          for c, typ in (("captured_at", "timestamp"), (key, "bigint"), ("card_pos", "int"))],
        (F.col("in_batch") if "in_batch" in t_cols else F.lit(False)).alias("t_in_batch"),
        (F.col("store_copies") if "store_copies" in t_cols else F.col("copies"))
        .cast("int").alias("t_copies"),
        F.lit(True).alias("t_present"))
    b = batch.select("job_link", *[F.col(f).alias(f"b_{f}") for f in STORE_FIELDS],
                     *[F.col(c).alias(f"b_{c}") for c in ("captured_at", key, "card_pos")],
                     F.lit(True).alias("b_present"))
    j = t.join(b, "job_link", "full_outer")
    t_order = F.struct("t_captured_at", f"t_{key}", "t_card_pos")
    b_order = F.struct("b_captured_at", f"b_{key}", "b_card_pos")
    batch_wins = F.col("b_present").isNotNull() & (
        F.col("t_captured_at").isNull() | (b_order >= t_order))
    pick = {f: F.when(batch_wins, F.col(f"b_{f}")).otherwise(F.col(f"t_{f}"))
            for f in STORE_FIELDS + ["captured_at", key, "card_pos"]}
    return j.select(
        "job_link",
        F.coalesce(F.col("record_id"), new_record_id("job_link")).alias("record_id"),
        *[pick[f].alias(f) for f in STORE_FIELDS],
        pick["captured_at"].alias("captured_at"), pick[key].alias(key),
        pick["card_pos"].alias("card_pos"),
        (F.coalesce(F.col("t_in_batch"), F.lit(False)) | F.col("b_present").isNotNull())
        .alias("in_batch"),
        F.coalesce(F.col("t_copies"), F.lit(0)).alias("store_copies"))


def change_log(store_typed: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each link before an upsert: 'insert' (batch only), 'keep' (store only),
    'unchanged' (every stored record equals the batch row on the content fields, null equal to
    null) or 'update', with the fields that differ from at least one stored record.

    Stored records are first reduced to their distinct contents per link, so many identical
    copies of one link never reach the join as many rows."""
    versions = store_typed.select("job_link", *CONTENT_FIELDS).dropDuplicates()
    s = versions.select("job_link", *[F.col(f).alias(f"s_{f}") for f in CONTENT_FIELDS],
                        F.lit(True).alias("s_present"))
    b = batch.select("job_link", *[F.col(f).alias(f"b_{f}") for f in CONTENT_FIELDS],
                     F.lit(True).alias("b_present"))
    j = s.join(b, "job_link", "full_outer")
    differs = {f: F.when(F.col("s_present").isNotNull() & F.col("b_present").isNotNull(),
                         (~F.col(f"s_{f}").eqNullSafe(F.col(f"b_{f}"))).cast("int"))
               for f in CONTENT_FIELDS}
    per_link = j.groupBy("job_link").agg(
        F.max(F.col("s_present").isNotNull().cast("int")).alias("in_store"),
        F.max(F.col("b_present").isNotNull().cast("int")).alias("in_batch"),
        *[F.max(differs[f]).alias(f"d_{f}") for f in CONTENT_FIELDS])
    changed = F.array_compact(F.array(*[F.when(F.col(f"d_{f}") == 1, F.lit(f))
                                        for f in CONTENT_FIELDS]))
    action = (F.when(F.col("in_store") == 0, F.lit("insert"))
              .when(F.col("in_batch") == 0, F.lit("keep"))
              .when(F.size(changed) == 0, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return per_link.select("job_link", action.alias("action"),
                           F.when(action == "update", changed)
                           .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
