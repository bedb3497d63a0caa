"""The list of open jobs over all boards, searches answered from it, and how long jobs stay advertised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.links import job_identity
from ..functions.pay import parse_pay
from ..operators import cards as C
from ..session import new_run_folder, stored
from ..sources import versioned
from ..sources.tables import read_boards, read_snapshots, table_path
from . import pages
from .vacancies import WORD, match_postings

# A posting counts as open this long after it was last captured.
OPEN_HOURS = 30 * 24

# Pairs of a record and a search's word that one task scores; they are what its memory grows with.
PAIRS_PER_TASK = 500_000

LIST_COLUMNS = ["vacancy", "title", "date", "business", "location", "salary", "country", "pay_low",
                "pay_high", "pay_period", "links", "first_seen", "last_seen"]


def open_vacancies(postings: DataFrame, first_seen: DataFrame, captured_until) -> DataFrame:
    """Each vacancy with a posting captured in the 30 days up to ``captured_until``, once.

    ``postings`` (one row per link, with ``vacancy``) are the current ones and ``first_seen`` (job_link,
    first_seen) says since when each link is known. The newest open posting gives all details."""
    shown = LIST_COLUMNS[1:LIST_COLUMNS.index("links")]
    is_open = F.col("captured_at") >= F.lit(captured_until) - F.expr(f"interval {OPEN_HOURS} hours")
    newest = F.max_by(F.when(is_open, F.struct(*shown)),
                      F.when(is_open, F.struct("captured_at", "page_id", "card_pos")))
    rows = postings.withColumns(parse_pay("salary")).join(first_seen, "job_link")
    return rows.groupBy("vacancy").agg(
        newest.alias("newest"), F.array_sort(F.collect_set(F.when(is_open, F.col("job_link")))).alias("links"),
        F.min("first_seen").alias("first_seen"), F.max("captured_at").alias("last_seen")).where(
        F.size("links") > 0).select("vacancy", "newest.*", "links", "first_seen", "last_seen")


def combined_job_list(spark: SparkSession, tables: str, out_folder: str | None = None) -> DataFrame:
    """The vacancies open now over all boards, each once, with its latest details, its pay and all its
    links. Written as a new version of the list and returned read back; pages are parsed once."""
    out = out_folder or new_run_folder(spark, "combined_job_list")
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    found = pages.ingest_pages(spark, read_boards(spark, table_path(tables, "boards")), snapshots, out)
    first_seen = found.cards.where("status = 'valid'").groupBy("job_link").agg(
        F.min("captured_at").alias("first_seen"))
    latest = snapshots.agg(F.max("captured_at").alias("latest")).first()["latest"]
    listed = open_vacancies(match_postings(found.postings), first_seen, latest)
    return spark.read.parquet(versioned.write_version(listed.select(*LIST_COLUMNS), f"{out}/list"))


# --- searches -------------------------------------------------------------------------------

def url_parameter(url, name: str) -> Column:
    """First value of a query parameter, decoded; '' if the url has none. A value with a broken escape is
    taken as written."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    value = F.regexp_extract(query, f"(?:^|&){name}=([^&]*)", 1)
    return F.coalesce(F.try_url_decode(value), F.translate(value, "+", " "))


def _words(*columns: str) -> Column:
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *columns)), F.lit(WORD), F.lit(0))


def match_scores(searches: DataFrame, records: DataFrame) -> DataFrame:
    """The score of each record (vacancy, title, business, location) for each search (q, place) that shares
    a word with it, by BM25: rare words count more, repeated ones and those of long records less.

    Each task scores its share of the records. The more pairs share a word, the more tasks there are."""
    held = stored(records.select("vacancy", _words("title", "business", "location").alias("words")),
                  "record-words")
    records_n, mean = held.agg(F.count("*"), F.avg(F.size("words"))).first()
    if not mean:
        mean = 1.0
    length = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean))
    terms = stored(held.select("vacancy", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "vacancy", "length", "word").agg(F.count("*").alias("times")), "record-terms")
    spread = terms.groupBy("word").agg(F.count("*").alias("n")).withColumn("rarity", F.log(
        1 + (F.lit(records_n) - F.col("n") + 0.5) / (F.col("n") + 0.5)))
    asked = stored(searches.select("q", "place", F.explode(F.array_distinct(_words("q", "place"))).alias("word"))
                   .join(spread, "word"), "search-words")
    tasks = 1 + (asked.agg(F.sum("n")).first()[0] or 0) // PAIRS_PER_TASK
    weight = F.col("rarity") * 2.2 * F.col("times") / (F.col("times") + length)
    return terms.repartition(tasks, "vacancy").join(asked, "word").groupBy("vacancy", "q", "place").agg(
        F.round(F.sum(weight), 6).alias("score"))


def best_matches(searches: DataFrame, records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` records (vacancy, title, business, location) with the greatest scores for each search
    (q, place). Only records that share a word with a search are compared with it."""
    order = Window.partitionBy("q", "place").orderBy(F.desc("score"), "vacancy")
    best = match_scores(searches, records).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(records.select("vacancy", "title", "business", "location"), "vacancy").select(
        "q", "place", "rank", "vacancy", "title", "business", "location", "score")


def search_job_list(spark: SparkSession, tables: str) -> DataFrame:
    """Every search made on the boards, answered with the ten best-matching open vacancies of all boards."""
    searches = read_snapshots(spark, table_path(tables, "snapshots")).select("url").distinct().select(
        url_parameter("url", "q").alias("q"), url_parameter("url", "where").alias("place")).distinct()
    return best_matches(searches, combined_job_list(spark, tables))


# --- how long jobs stay advertised ----------------------------------------------------------

def advertised_days(sightings: DataFrame, captured_until) -> DataFrame:
    """Per lower-cased title: jobs, those still open, the share open after 30 days and the median number
    of days, by the Kaplan-Meier estimate, which counts a job still open for as long as it is known.

    A job is all links of one identity. It is closed if last seen more than 30 days before
    ``captured_until``."""
    newest = F.max_by(F.struct("title", "captured_at"), F.struct("captured_at", "page_id", "card_pos"))
    last_day = utc_day("newest.captured_at")
    closed = last_day < F.date_sub(utc_day(F.lit(captured_until)), 30)
    jobs = sightings.groupBy(job_identity("job_link").alias("identity")).agg(
        newest.alias("newest"), F.min("date").alias("posted")).select(
        F.lower("newest.title").alias("title"), closed.cast("long").alias("closed"),
        F.greatest(F.datediff(last_day, "posted"), F.lit(0)).alias("days"))
    ends = jobs.groupBy("title", "days").agg(F.count("*").alias("jobs"), F.sum("closed").alias("closed"))
    by_days = Window.partitionBy("title").orderBy("days")
    at_risk = F.sum("jobs").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    ends = ends.withColumn("left", 1 - F.col("closed") / at_risk)
    ends = ends.withColumn("open", F.product("left").over(
        by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ends.groupBy("title").agg(
        F.sum("jobs").alias("jobs"), F.sum(F.col("jobs") - F.col("closed")).alias("still_open"),
        F.coalesce(F.min(F.when(F.col("days") <= 30, F.col("open"))), F.lit(1.0)).alias("open_after_30"),
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"))


def vacancy_durations(spark: SparkSession, tables: str) -> DataFrame:
    """How long jobs stay advertised per title, counting those still open without bias."""
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"))
    latest = snapshots.agg(F.max("captured_at").alias("latest")).first()["latest"]
    cards = pages.classified_page_cards(snapshots, read_boards(spark, table_path(tables, "boards")))
    return advertised_days(C.postings(cards), latest)
