"""How postings change over time: every version that a board showed under a link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..schemas import CONTENT_FIELDS
from ..session import stored
from ..sources.tables import read_boards, read_snapshots, table_path
from . import reports

HISTORY_COLUMNS = ["job_link", "version", "valid_from", "valid_to", "sightings", "title", "date",
                   "business", "location", "salary", "logo", "source", "country"]


def posting_versions(sightings: DataFrame) -> DataFrame:
    """One row for each version of each link among ``sightings`` (job_link, captured_at, page_id,
    card_pos and the posting fields; each sighting once).

    Changes are found within the days of a link, each on its own, so that a link seen on very many
    pages is no single task. What then crosses days is a row for each link and day: its first and
    last state, and how many changes it had."""
    order = ["captured_at", "page_id", "card_pos"]
    rows = sightings.select("job_link", *order, utc_day("captured_at").alias("day"),
                            F.struct(*CONTENT_FIELDS).alias("state"))
    in_day = Window.partitionBy("job_link", "day").orderBy(*order)
    before = F.lag("state").over(in_day)
    changed = (F.row_number().over(in_day) > 1) & ~F.col("state").eqNullSafe(before)
    rows = rows.withColumn("changed", changed.cast("long")).withColumn(
        "part", F.sum("changed").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    parts = stored(rows.groupBy("job_link", "day", "part").agg(
        F.count("*").alias("sightings"), F.min("captured_at").alias("valid_from"),
        F.any_value("state").alias("state")), "posting-states")

    days = parts.groupBy("job_link", "day").agg(
        F.min_by("state", "part").alias("first"), F.max_by("state", "part").alias("last"),
        F.max("part").alias("changes"))
    link = Window.partitionBy("job_link").orderBy("day")
    carried_on = F.row_number().over(link) > 1
    opens = (~carried_on | ~F.col("first").eqNullSafe(F.lag("last").over(link))).cast("long")
    so_far = F.sum(F.col("opens") + F.col("changes")).over(
        link.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("opens", opens).select(
        "job_link", "day", (so_far - F.col("changes")).alias("at_start"))

    versions = stored(parts.join(days, ["job_link", "day"]).groupBy(
        "job_link", (F.col("at_start") + F.col("part")).alias("version")).agg(
        F.sum("sightings").alias("sightings"), F.min("valid_from").alias("valid_from"),
        F.any_value("state").alias("state")), "posting-versions")
    following = versions.select("job_link", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["job_link", "version"], "left").select(
        "job_link", "version", "valid_from", "valid_to", "sightings", "state.*")


def posting_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each posting with the time it applied, from the captured pages."""
    classified = reports.classified_rows(read_snapshots(spark, table_path(tables, "snapshots")),
                                         read_boards(spark, table_path(tables, "boards")))
    return posting_versions(reports.valid_sightings(classified)).select(*HISTORY_COLUMNS)
