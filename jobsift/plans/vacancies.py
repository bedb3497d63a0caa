"""Jobs across links and boards: one record per real job, vacancies advertised several times, what
they pay, and the combined list of those open now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.links import job_identity, link_identity
from ..functions.pay import parse_pay
from ..functions.text import LOCATION_DEFAULT, clean_text
from ..operators.groups import connected
from ..operators.merge import STORE_FIELDS, typed_store
from ..session import new_run_folder, stored
from ..sources import versioned
from ..sources.tables import read_posting_store, table_path
from . import pages

SAME_TITLE = 0.5
WORD = r"[\p{L}\p{M}\p{Nd}]+"


# --- one record per job ---------------------------------------------------------------------

def consolidate(store: DataFrame, postings: DataFrame) -> DataFrame:
    """One record for each job among stored records and captured postings, whatever session
    parameters, queries or fragments its links carry.

    The newest candidate wins whole. Captured postings beat stored ones, of which the greatest
    record_id is the newest. ``links`` has every link of the job."""
    columns = ["job_link", *STORE_FIELDS, "captured_at", "page_id", "card_pos", "record_id"]
    both = postings.withColumn("captured", F.lit(1)).unionByName(
        store.withColumn("captured", F.lit(0)), allowMissingColumns=True).select(*columns, "captured")
    newest = F.max_by(F.struct("job_link", *STORE_FIELDS, "captured_at"),
                      F.struct("captured", "captured_at", "page_id", "card_pos", "record_id"))
    return both.groupBy(job_identity("job_link").alias("identity")).agg(
        newest.alias("newest"), F.max("record_id").alias("record_id"),
        F.array_sort(F.collect_set("job_link")).alias("links")).select(
        "identity", "newest.*", "record_id", "links")


def consolidated_postings(spark: SparkSession, tables: str, out_folder: str | None = None
                          ) -> DataFrame:
    """The posting collection rebuilt with one record per job, from stored and captured postings;
    written as a new version and returned read back."""
    out = out_folder or new_run_folder(spark, "consolidate_postings")
    store = typed_store(read_posting_store(spark, table_path(tables, "posting_store")))
    found = consolidate(store, pages.ingest_batch(spark, tables))
    return spark.read.parquet(versioned.write_version(found, f"{out}/postings"))


# --- the same vacancy under several links ---------------------------------------------------

def _similar_titles(postings: DataFrame) -> DataFrame:
    """Links (a, b) between postings of one business and location whose titles share at least half
    of their words.

    Postings with the same words are first linked to one of them, the others play no further part.
    Two sets that share half of their words have one of their rarest words in common, more exactly
    one among all but the last half of each in order of rarity, so only those meet."""
    def folded(column: str):
        return F.lower(clean_text(column))

    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0))))
    rows = stored(postings.where(F.col("location") != LOCATION_DEFAULT).select(
        "job_link", F.struct(folded("business"), folded("location")).alias("place"), words.alias("words"))
        .where(F.size("words") > 0), "title-words")
    sets = stored(rows.groupBy("place", "words").agg(F.min("job_link").alias("node")), "title-sets")
    equal = rows.join(sets, ["place", "words"]).select(F.col("job_link").alias("a"),
                                                       F.col("node").alias("b"))
    each = sets.select("node", "place", F.size("words").alias("size"), F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count("*").alias("sets"))
    ranked = each.join(rarity, "word").groupBy("node", "place", "size").agg(
        F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    telling = F.slice("ranked", 1, F.col("size") - F.ceil(F.col("size") * SAME_TITLE).cast("int") + 1)
    keys = stored(ranked.select("node", "place", "size", F.explode(telling["word"]).alias("word")),
                  "telling-words")
    one, two = keys.alias("one"), keys.alias("two")
    pairs = one.join(two, ["place", "word"]).where(
        (F.col("one.node") < F.col("two.node"))
        & (F.least("one.size", "two.size") >= SAME_TITLE * F.greatest("one.size", "two.size"))).select(
        F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    told = sets.select("node", "words")
    shared = F.size(F.array_intersect("_a", "_b"))
    alike = (pairs.join(told.toDF("a", "_a"), "a").join(told.toDF("b", "_b"), "b")
             .where(shared >= SAME_TITLE * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))
    return equal.unionByName(alike)


def match_postings(postings: DataFrame) -> DataFrame:
    """``postings`` (one row per job_link) with ``vacancy``, the least link of all postings that
    advertise the same vacancy, ``postings``, their number, and ``boards``, on how many boards.

    Two postings match if their links are variants of one, or if business and location are equal
    but for case and white space, the location is known, and the titles share at least half their
    words. A vacancy is all that matches connect."""
    links = stored(postings.select("job_link", link_identity("job_link").alias("identity")), "identities")
    least = links.groupBy("identity").agg(F.min("job_link").alias("b"))
    variants = links.join(least, "identity").select(F.col("job_link").alias("a"), "b")
    groups = connected(variants.unionByName(_similar_titles(postings)))
    named = stored(postings.join(groups.toDF("job_link", "root"), "job_link", "left").withColumn(
        "vacancy", F.coalesce("root", "job_link")).drop("root"), "matched-postings")
    sizes = named.groupBy("vacancy").agg(F.count("*").alias("postings"),
                                         F.count_distinct("board_id").alias("boards"))
    return named.join(sizes, "vacancy")


def matched_vacancies(spark: SparkSession, tables: str) -> DataFrame:
    """Each current posting with the vacancy it advertises, over links and boards."""
    return match_postings(pages.ingest_batch(spark, tables)).select(
        "job_link", "vacancy", "postings", "boards")


# --- pay ------------------------------------------------------------------------------------

def posting_pay(spark: SparkSession, tables: str) -> DataFrame:
    """The salary text of each current posting as amounts and a pay period."""
    return pages.ingest_batch(spark, tables).select("job_link", "salary").withColumns(parse_pay("salary"))


def pay_quartiles(postings: DataFrame) -> DataFrame:
    """What ``postings`` (title, country, business, salary) pay per lower-cased title, country and
    pay period. A quartile is always the pay of some posting; a range counts with its middle."""
    paid = postings.withColumns(parse_pay("salary")).where("pay_period is not null").select(
        F.lower("title").alias("title"), "country", "pay_period", "business",
        ((F.col("pay_low") + F.col("pay_high")) / 2).cast("double").alias("pay"))
    groups = ["title", "country", "pay_period"]
    # The distinct pays of a group with their numbers are all that an exact quartile needs.
    quartiles = paid.groupBy(*groups).agg(
        F.count("*").alias("postings"),
        *[F.expr(f"percentile_disc({share}) within group (order by pay)").alias(name)
          for share, name in ((0.25, "pay_p25"), (0.5, "pay_median"), (0.75, "pay_p75"))])
    employers = paid.groupBy(*groups).agg(F.count_distinct("business").alias("employers"))
    same = [quartiles[c].eqNullSafe(employers[c]) for c in groups]
    return quartiles.join(employers, same).select(
        *[quartiles[c] for c in groups], "postings", "employers", "pay_p25", "pay_median", "pay_p75")


def pay_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles of what current postings pay per title, country and pay period."""
    return pay_quartiles(pages.ingest_batch(spark, tables))
