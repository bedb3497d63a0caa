"""Cards to postings: building candidates, dropping broken cards, validating, normalising.

Every step is a projection over whole tables (no shuffle) except the join with the boards table,
which is broadcast after its size is checked. A card frame has an id column (``capture_id`` for
extracted card tables, ``page_id`` for cards parsed from snapshots), ``card_pos``, ``board_id``,
``captured_at`` and the raw fields ``title_raw``, ``date_raw``, ``business_raw``,
``location_nodes``, ``salary_raw`` and ``href``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_posted_date
from ..functions.links import is_http_link, link_status, resolve_link
from ..functions.text import clean_text, clean_title, is_missing, join_location, strip_ws

# Why a card cannot become a posting at all (first that applies).
NO_DATE_NODE = "no_date_node"
NO_LINK_ATTR = "no_link_attr"
UNRESOLVABLE_LINK = "unresolvable_link"

# Validation errors of a candidate posting, in the order they are reported.
MISSING = [("title", "missing_title"), ("date", "missing_date"),
           ("business", "missing_business"), ("location", "missing_location"),
           ("job_link", "missing_job_link")]
INVALID_DATE_FORMAT = "invalid_date_format"
INVALID_JOB_LINK = "invalid_job_link"

EXTRACT_STAGE = "extract"
VALIDATE_STAGE = "validate"

BOARD_COLUMNS = ["board_id", "base_url", "unwanted_text", "logo_url", "source_label", "country"]


def with_boards(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Cards with their board's profile columns; unknown boards give nulls."""
    profile = boards.select(*BOARD_COLUMNS)
    return cards.join(profile, "board_id", "left")


def stamp_provenance(cards: DataFrame) -> DataFrame:
    """logo, source and country of the card's board, whatever the card held before."""
    return cards.withColumns({"logo": F.col("logo_url"), "source": F.col("source_label"),
                              "country": F.col("country")})


def resolved_links(cards: DataFrame) -> DataFrame:
    """Adds ``job_link`` (resolved against the board's base URL) and ``link_status``."""
    cards = cards.withColumn("job_link", resolve_link("href", "base_url"))
    return cards.withColumn("link_status", link_status("href", "job_link"))


def drop_reason(cards: DataFrame) -> DataFrame:
    """Adds ``drop_reason``: why the card cannot become a posting, or null if it can."""
    return cards.withColumn(
        "drop_reason",
        F.when(F.col("date_raw").isNull(), F.lit(NO_DATE_NODE))
        .when(F.col("href").isNull(), F.lit(NO_LINK_ATTR))
        .when(F.col("job_link").isNull(), F.lit(UNRESOLVABLE_LINK)))


def candidate_fields(cards: DataFrame) -> DataFrame:
    """The nine posting fields of each card, before validation (cards joined with boards and
    with resolved links). Null and '' stay distinct."""
    return stamp_provenance(cards).withColumns({
        "title": clean_title("title_raw", "unwanted_text"),
        "date": strip_ws("date_raw"),
        "business": clean_text("business_raw"),
        "location": join_location("location_nodes"),
        "salary": clean_text("salary_raw"),
    })


def date_ok(date) -> F.Column:
    """Null when the date text is missing, else whether it is a real 'Month D, YYYY' date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.when(~is_missing(date), parse_posted_date(date).isNotNull())


def missing_fields(df: DataFrame) -> F.Column:
    return F.array_compact(F.array(*[F.when(is_missing(f), F.lit(code)) for f, code in MISSING]))


def validation_errors(df: DataFrame) -> F.Column:
    """All errors of a candidate, in fixed order: missing fields, bad date, bad link."""
    return F.concat(missing_fields(df), F.array_compact(F.array(
        F.when(F.col("date_ok") == F.lit(False), F.lit(INVALID_DATE_FORMAT)),
        F.when(F.col("link_ok") == F.lit(False), F.lit(INVALID_JOB_LINK)))))


def validate(candidates: DataFrame) -> DataFrame:
    """Adds ``date_ok``, ``link_ok``, ``errors`` and ``valid`` to candidate postings."""
    df = candidates.withColumns({"date_ok": date_ok("date"), "link_ok": is_http_link("job_link")})
    df = df.withColumn("errors", validation_errors(df))
    return df.withColumn("valid", F.size("errors") == 0)


def normalize(valid: DataFrame) -> DataFrame:
    """Valid candidates in stored form: the title cleaned a second time (which closes double
    spaces left by removing the phrase, and may leave '') and the date parsed."""
    return valid.withColumns({"title": clean_title("title", "unwanted_text"),
                              "date": parse_posted_date("date")})


def classify(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Every card with its candidate fields, drop reason, validation result and final status:
    ``status`` is 'dropped', 'rejected' or 'valid'."""
    df = drop_reason(resolved_links(with_boards(cards, boards)))
    df = validate(candidate_fields(df))
    kept = F.col("drop_reason").isNull()
    return df.withColumns({
        "errors": F.when(kept, F.col("errors")),
        "valid": kept & F.col("valid"),
        "status": F.when(~kept, F.lit("dropped"))
                   .when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected")),
    })


def rejects(classified: DataFrame, key: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per dropped or rejected card: stage and error codes (plus ``extra`` columns)."""
    dropped = F.col("status") == "dropped"
    return (classified.filter(F.col("status").isin("dropped", "rejected"))
            .select(key, "card_pos", *extra,
                    F.when(dropped, F.lit(EXTRACT_STAGE)).otherwise(F.lit(VALIDATE_STAGE))
                    .alias("stage"),
                    F.when(dropped, F.array(F.col("drop_reason"))).otherwise(F.col("errors"))
                    .alias("errors")))


def postings(classified: DataFrame) -> DataFrame:
    """Valid cards in stored form, one row per sighting."""
    return normalize(classified.filter(F.col("status") == "valid"))


def latest_per_link(sightings: DataFrame, key: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per exact job link: the sighting with the greatest (captured_at, key, card_pos)
    wins whole, nulls and ``extra`` columns included.

    An aggregate with map-side partial aggregation, so a link seen in a third of all rows is
    first reduced to one row per task before the shuffle, never collected into one group.
    """
    fields = ["title", "date", "business", "location", "salary", "logo", "source", "country",
              key, "card_pos", "board_id", "captured_at", *extra]
    order = F.struct("captured_at", key, "card_pos")
    winner = F.max_by(F.struct(*fields), order).alias("w")
    out = sightings.groupBy("job_link").agg(winner)
    return out.select("job_link", *[F.col(f"w.{f}").alias(f) for f in fields])
