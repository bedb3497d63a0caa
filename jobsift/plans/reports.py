"""Reports over the page pipeline: extraction quality, sightings of job links, and summaries
of the current postings.

All counts treat repeated captures (same page_id) and thus repeated cards (same page_id and
card_pos) once. Copies are collapsed on small per-card rows, partially on the map side, so even
a page captured very many times never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.links import link_identity, with_serialized_link
from ..functions.selectors import JOB_CARDS
from ..operators import cards as C
from ..operators.extract import extract
from ..session import new_run_folder
from ..operators.merge import collapse_store, typed_store
from ..sources.tables import read_boards, read_posting_store, read_snapshots, table_path
from . import pages

# Default moment of the postings_as_of reconstruction.
DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def classified_rows(snapshots: DataFrame, boards: DataFrame) -> DataFrame:
    """Every card of every page, classified, plus one marker row (card_pos and status null) for
    each page without cards, including failed captures."""
    rows = extract(snapshots, JOB_CARDS, keep=pages.PAGE_COLUMNS, keep_empty_pages=True)
    classified = C.classify(rows, boards)
    return classified.withColumn(
        "status", F.when(F.col("card_pos").isNotNull(), F.col("status")))


def _classified(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    captured = None if as_of is None else F.col("captured_at") <= F.lit(as_of)
    snapshots = read_snapshots(spark, table_path(tables, "snapshots"), captured)
    return classified_rows(snapshots, read_boards(spark, table_path(tables, "boards")))


def distinct_card_status(classified: DataFrame) -> DataFrame:
    """One row per distinct (page_id, card_pos), marker rows included, with page columns,
    status and job link."""
    return (classified.select(*pages.PAGE_COLUMNS, "card_pos", "status", "job_link")
            .dropDuplicates(["page_id", "card_pos"]))


def _count_status(status: str):
    return F.count(F.when(F.col("status") == status, F.lit(1))).cast("int")


def page_yield(cards: DataFrame) -> DataFrame:
    """Per page: cards found, dropped, rejected and valid (before collapsing by link)."""
    return cards.groupBy("page_id").agg(
        F.max("board_id").alias("board_id"), F.max("crawl_id").alias("crawl_id"),
        F.max("captured_at").alias("captured_at"),
        F.count("card_pos").cast("int").alias("cards"),
        _count_status("dropped").alias("dropped"), _count_status("rejected").alias("rejected"),
        _count_status("valid").alias("valid"))


def page_card_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Per captured page: cards found, dropped, rejected and kept valid."""
    cards = distinct_card_status(_classified(spark, tables))
    return page_yield(cards).select("page_id", "board_id", "crawl_id", "captured_at", "cards",
                                    "dropped", "rejected", "valid")


def board_daily_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per board and UTC capture day: pages, empty pages, cards, dropped, rejected, valid and
    distinct valid links."""
    cards = distinct_card_status(_classified(spark, tables))
    with_cards = F.countDistinct(F.when(F.col("card_pos").isNotNull(), F.col("page_id")))
    daily = cards.groupBy("board_id", utc_day("captured_at").alias("day")).agg(
        F.countDistinct("page_id").alias("pages"), with_cards.alias("with_cards"),
        F.count("card_pos").alias("cards"),
        *[_count_status(s).cast("long").alias(s) for s in ("dropped", "rejected", "valid")],
        F.countDistinct(F.when(F.col("status") == "valid", F.col("job_link"))).alias("valid_links"))
    return daily.select("board_id", "day", "pages",
                        (F.col("pages") - F.col("with_cards")).alias("empty_pages"), "cards",
                        "dropped", "rejected", "valid", "valid_links")


def reject_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Dropped and rejected cards per board, stage and error code."""
    classified = _classified(spark, tables)
    rejects = C.rejects(classified, "page_id", extra=("board_id",))
    rejects = rejects.dropDuplicates(["page_id", "card_pos"])
    codes = rejects.select("board_id", "stage", F.explode(F.array_distinct("errors")).alias("code"))
    return codes.groupBy("board_id", "stage", "code").agg(F.count(F.lit(1)).alias("cards"))


def _valid_cards(classified: DataFrame) -> DataFrame:
    """Valid cards, copies included: enough for first and last sightings and distinct links."""
    return classified.filter(F.col("status") == "valid")


def valid_sightings(classified: DataFrame) -> DataFrame:
    """Valid cards in stored form, one row per distinct (page_id, card_pos)."""
    return C.postings(_valid_cards(classified)).dropDuplicates(["page_id", "card_pos"])


def sighting_history(sightings: DataFrame) -> DataFrame:
    """Per job link: first and last valid sighting, number of sightings, pages and crawls.

    Aggregated in two levels (link and page, then link), each partially on the map side, so a
    link seen everywhere is spread over tasks before it is counted."""
    per_page = sightings.groupBy("job_link", "page_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("crawl_id").alias("crawl_id"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))
    return per_page.groupBy("job_link").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n").cast("long").alias("sightings"), F.count(F.lit(1)).alias("pages"),
        F.countDistinct("crawl_id").alias("crawls"))


def link_sighting_history(spark: SparkSession, tables: str) -> DataFrame:
    """For each job link: first and last seen valid, sightings, pages and crawls."""
    sightings = valid_sightings(_classified(spark, tables))
    return sighting_history(sightings).select("job_link", "first_seen", "last_seen",
                                              "sightings", "pages", "crawls")


def top_sighted_links(spark: SparkSession, tables: str, top: int = 100) -> DataFrame:
    """The ``top`` job links with the most valid sightings (ties by link)."""
    history = link_sighting_history(spark, tables)
    ranked = history.orderBy(F.desc("sightings"), F.asc("job_link")).limit(top)
    order = Window.orderBy(F.desc("sightings"), F.asc("job_link"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "job_link",
                         "sightings", "first_seen", "last_seen")


def new_postings_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Job links seen valid for the first time, per board and UTC day of that first sighting."""
    sightings = _valid_cards(_classified(spark, tables))
    first = sightings.groupBy("job_link").agg(F.min_by(
        F.struct("board_id", "captured_at"),
        F.struct("captured_at", "page_id", "card_pos")).alias("f"))
    return (first.select(F.col("f.board_id").alias("board_id"),
                         utc_day("f.captured_at").alias("day"))
            .groupBy("board_id", "day").agg(F.count(F.lit(1)).alias("new_links")))


def postings_as_of(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF
                   ) -> DataFrame:
    """The current postings as they stood at ``as_of`` (UTC), from the pages captured by then,
    whenever they arrived. The capture-time filter reaches the Parquet scan."""
    classified = _classified(spark, tables, as_of=as_of).filter(F.col("card_pos").isNotNull())
    current = C.latest_per_link(C.postings(classified), "page_id")
    return current.select(*pages.POSTING_COLUMNS)


def _current_postings(spark: SparkSession, tables: str) -> DataFrame:
    classified = _classified(spark, tables).filter(F.col("card_pos").isNotNull())
    return C.latest_per_link(C.postings(classified), "page_id").select(*pages.POSTING_COLUMNS)


def link_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs kept under several link keys that differ only by session parameters, query,
    fragment or scheme and host case."""
    links = _current_postings(spark, tables).select(
        "job_link", link_identity("job_link").alias("identity"))
    groups = links.groupBy("identity").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.sort_array(F.collect_list("job_link")).alias("links"))
    return groups.filter(F.col("variants") >= 2).select("identity", "variants", "links")


def crawl_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawl session: pages, cards, kept cards, distinct links among them, and the share of
    kept cards that repeat a link already counted."""
    cards = distinct_card_status(_classified(spark, tables))
    kept = F.col("status").isin("rejected", "valid")
    per_crawl = cards.groupBy("crawl_id").agg(
        F.max("board_id").alias("board_id"),
        F.countDistinct("page_id").alias("pages"),
        F.count("card_pos").alias("cards"),
        F.sum(kept.cast("long")).alias("kept"),
        F.countDistinct(F.when(kept, F.col("job_link"))).alias("distinct_links"))
    share = F.when(F.col("kept") > 0, 1 - F.col("distinct_links") / F.col("kept"))
    return per_crawl.select("crawl_id", "board_id", "pages", "cards",
                            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                            "distinct_links", share.cast("double").alias("repeat_share"))


def approx_distinct_links_per_day(spark: SparkSession, tables: str, rsd: float = 0.01
                                  ) -> DataFrame:
    """Estimated distinct valid links per board and UTC capture day (HyperLogLog++, relative
    standard deviation ``rsd``), for dashboards where exact distinct counts cost too much."""
    sightings = _valid_cards(_classified(spark, tables))
    return (sightings.groupBy("board_id", utc_day("captured_at").alias("day"))
            .agg(F.approx_count_distinct("job_link", rsd).cast("double").alias("approx_links")))


def approx_sightings_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000
                               ) -> DataFrame:
    """Approximate median and 90th percentile of valid sightings per link, per board of the
    link's latest sighting."""
    per_link = valid_sightings(_classified(spark, tables)).groupBy("job_link").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.max_by("board_id", F.struct("captured_at", "page_id", "card_pos")).alias("board_id"))
    return per_link.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.percentile_approx("sightings", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("sightings", 0.9, accuracy).cast("long").alias("p90"))


def postings_per_business(spark: SparkSession, tables: str) -> DataFrame:
    """Current postings per employer name (exact, as stored) on each board."""
    current = _current_postings(spark, tables)
    has_salary = F.coalesce(F.col("salary"), F.lit("")) != ""
    return current.groupBy("board_id", "business").agg(
        F.count(F.lit(1)).alias("postings"), F.sum(has_salary.cast("long")).alias("with_salary"))


FEED_COLUMNS = ["job_link", "export_link", "title", "date", "business", "location", "salary",
                "logo", "source", "country"]


def postings_feed(current: DataFrame) -> DataFrame:
    """Current postings in export form: link serialised, date as ISO text, key unchanged."""
    feed = with_serialized_link(current, "job_link", "export_link")
    return feed.select("job_link", "export_link", "title",
                       F.date_format("date", "yyyy-MM-dd").alias("date"), "business",
                       "location", "salary", "logo", "source", "country")


def export_postings_feed(spark: SparkSession, tables: str, out_folder: str | None = None
                         ) -> DataFrame:
    """Write the current postings as a JSON-lines feed; returns the feed read back."""
    out = out_folder or new_run_folder(spark, "export_feed")
    feed = postings_feed(_current_postings(spark, tables))
    feed.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{out}/feed")
    return spark.read.schema(feed.schema).json(f"{out}/feed").select(*FEED_COLUMNS)


# --- reports added for operating the posting collection -------------------------------------

# Shapes of salary text on the boards, checked in this order.
SALARY_FORMS = [
    ("hourly", r"^\$[0-9][0-9,]*(\.[0-9]+)? hourly$"),
    ("annual_range", r"^\$[0-9][0-9,]* to \$[0-9][0-9,]* annually$"),
    ("annual", r"^\$[0-9][0-9,]* annually$"),
    ("not_available", r"(?i)not available"),
]


def salary_form(salary) -> F.Column:
    """'null', 'blank', one of the SALARY_FORMS names, or 'other'."""
    c = F.col(salary) if isinstance(salary, str) else salary
    form = F.when(c.isNull(), F.lit("null")).when(c == "", F.lit("blank"))
    for name, pattern in SALARY_FORMS:
        form = form.when(c.rlike(pattern), F.lit(name))
    return form.otherwise(F.lit("other"))


def salary_text_forms(spark: SparkSession, tables: str) -> DataFrame:
    """How the current postings of each board write their salary, to see how much of it could
    be parsed into numbers: postings per (board, form) with the smallest example text."""
    current = _current_postings(spark, tables)
    return (current.withColumn("form", salary_form("salary"))
            .groupBy("board_id", "form")
            .agg(F.count(F.lit(1)).alias("postings"), F.min("salary").alias("example")))


def stale_store_postings(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Stored postings whose job link has no valid sighting in the ``days`` before the latest
    capture: candidates for expiry. ``last_seen`` is null for links never sighted at all."""
    sightings = _valid_cards(_classified(spark, tables))
    latest = read_snapshots(spark, table_path(tables, "snapshots")).agg(
        F.max("captured_at")).first()[0]
    stored = collapse_store(typed_store(read_posting_store(
        spark, table_path(tables, "posting_store")))).select("job_link", "record_id",
                                                                "title", "business")
    seen = sightings.groupBy("job_link").agg(F.max("captured_at").alias("last_seen"))
    cutoff = F.lit(latest) - F.expr(f"INTERVAL {int(days)} DAYS")
    out = stored.join(seen, "job_link", "left")
    if latest is not None:
        out = out.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
    return out.select("job_link", "record_id", "title", "business", "last_seen")


# Fields of a posting that its board can edit while the job link stays the same.
EDITABLE_FIELDS = ["title", "date", "business", "location", "salary"]


def edit_summary(sightings: DataFrame) -> DataFrame:
    """Per job link seen with at least two distinct versions of its editable fields: versions,
    sightings, the fields that changed (in EDITABLE_FIELDS order) and first and last seen.

    A null and a value are different versions; two nulls are the same. Both levels are plain
    grouped aggregations (distinct versions per link, then per link), each partially
    aggregated on the map side, so a link sighted on a third of all pages is reduced per task
    before it is shuffled."""
    versions = sightings.groupBy("job_link", *EDITABLE_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"))
    rows = F.count(F.lit(1))

    def changed(f: str) -> F.Column:
        differs = F.coalesce(F.min(f) != F.max(f), F.lit(False))
        some_null = (F.count(f) > 0) & (F.count(f) < rows)
        return (differs | some_null).alias(f)

    per_link = versions.groupBy("job_link").agg(
        rows.cast("int").alias("versions"), F.sum("n").cast("long").alias("sightings"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *[changed(f) for f in EDITABLE_FIELDS])
    changed_fields = F.array_compact(F.array(
        *[F.when(F.col(f), F.lit(f)) for f in EDITABLE_FIELDS]))
    return (per_link.filter(F.col("versions") >= 2)
            .select("job_link", "versions", "sightings", changed_fields.alias("changed_fields"),
                    "first_seen", "last_seen"))


def posting_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Job links whose valid sightings show the posting edited under the same link (title,
    date, business, location or salary changed), to see how often boards revise postings and
    which fields they revise."""
    return edit_summary(valid_sightings(_classified(spark, tables)))
