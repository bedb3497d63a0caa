"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or leave out its documents that
meet the target, entropy balancing takes the rates closest to one copy each (in relative entropy),
with a limit on copies. Their form is known: ``rate = min(limit, exp(multiplier * size))``, with one
multiplier per source, the minimum of a convex dual that Newton's method finds. Rates are then
rounded into whole copies so that the words of a source still add up to its target.

A rate depends on source and size alone, so documents are first counted by source and size, and
each Newton step is an aggregation over these counts. Copies are dealt back to documents in hash
order, in slices, so that one frequent size is shared out too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import free_names, stored, text_key, with_decision

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
_NEWTON_STEPS = 40
_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, most: float = MAX_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with each one's ``target`` in words.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; the excess goes to the others by weight. The
    last rule means that targets are ``min(most * size, weight * level)`` for one common level, found
    by filling sources up in order of size per weight: the level rises while full sources are left out, and is right at its
    highest. One row per source is sorted in one task."""
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(Window.orderBy(
                              F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1)
                          .cast("int"))
    limit = (F.col("source_size") * most).alias("limit")
    weighed = sources.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    filled = (weighed.withColumn("total", F.sum("source_size").over(everyone) * share)
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before),
                                                                F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("level", F.max("level").over(everyone)))
    return filled.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _join_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Left join on source (null included) and the columns ``also``."""
    keys = ["source", *also]
    other = right.withColumnsRenamed({c: f"_{c}" for c in keys})
    same = F.col("source").eqNullSafe(F.col("_source"))
    for name in also:
        same = same & (F.col(name) == F.col(f"_{name}"))
    return left.join(other, same, "left").drop(*(f"_{c}" for c in keys))


def _rate(most: int) -> Column:
    """Copies of a document at its source's multiplier ``at``."""
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("at") * F.col("size") / F.col("scale"),
                                                     F.lit(50.0))))


def _multipliers(cells: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """The dual's minimum for each source: (source, at). Newton steps run for all sources together,
    each as one aggregation over the counted sizes; a step that leaves the bracket known to hold
    the solution is replaced by its middle."""
    less = F.col("target") < F.col("source_size")
    least = F.col("least") / F.col("scale")
    share = F.log(F.greatest("target", F.lit(1e-9)) / F.col("source_size"))
    # A source whose target is the limit itself takes every document that often.
    full = F.col("target") >= F.col("source_size") * (most * (1 - 1e-9))
    high = F.when(less, F.lit(0.0)).otherwise(F.log(F.lit(float(most))) / least)
    state = stored(sources.where("source_size > 0").select(
        "source", F.when(full, high).otherwise(share).alias("at"),
        F.when(less, share / least).otherwise(F.lit(0.0)).alias("low"), high.alias("high")),
        "multipliers")
    words = _rate(most) * F.col("rows") * F.col("size")
    for _ in range(_NEWTON_STEPS):
        sums = _join_source(cells, state).groupBy("source", "target", "at", "low", "high").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(_rate(most) < most, words * F.col("size") / F.col("scale"))
                  .otherwise(0.0)).alias("slope"))
        over = F.col("words") - F.col("target")
        near = F.abs(over) <= F.greatest(F.col("target") * 1e-6, F.lit(0.5))
        step = (sums.withColumn("low", F.when(over <= 0, F.col("at")).otherwise(F.col("low")))
                .withColumn("high", F.when(over > 0, F.col("at")).otherwise(F.col("high")))
                .withColumn("next", F.col("at") - F.try_divide(over, F.col("slope"))))
        state = stored(step.select(
            "source", F.when(near, F.col("at")).when(
                F.col("next").between(F.col("low"), F.col("high")), F.col("next")).otherwise(
                (F.col("low") + F.col("high")) / 2).alias("at"), "low", "high",
            near.alias("near")), "multipliers")
        if state.where("not near").isEmpty():
            break
        state = state.drop("near")
    return state.select("source", "at")


def _whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """``cells`` with ``copies`` of all rows of a size together. Rates are added up along the sizes of
    a source and the sums rounded, so that sizes with few rows share their fractions with the next.
    The words that this leaves over, less than the longest document has, are settled by documents of
    about that size; none leaves the two whole numbers around its rate."""
    source = Window.partitionBy("source")
    rated = cells.withColumn("rate", _rate(most))
    until = F.sum(F.col("rows") * F.col("rate")).over(source.orderBy("size"))
    state = stored(rated.withColumn("until", F.round(until).cast("long")).withColumn(
        "copies", F.least(F.col("until") - F.lag("until", 1, 0).over(source.orderBy("size")),
                          F.col("rows") * most)).select(
        "source", "size", "rows", "target", "rate", "copies"), "rounded-copies")
    debt, size = F.col("debt"), F.col("size")
    room = F.when(debt > 0, F.ceil("rate") * F.col("rows") - F.col("copies")).otherwise(
        F.col("copies") - F.floor("rate") * F.col("rows"))
    # A copy of less than twice the debt brings the source nearer to its target.
    fits = (F.col("room") > 0) & (size < 2 * F.abs(debt))
    best = source.orderBy(F.when(fits, F.abs(F.abs(debt) - size)).asc_nulls_last(), "size")
    count = F.least("room", F.greatest(F.floor(F.abs(debt) / size), F.lit(1))) * F.signum(debt)
    while True:
        moved = stored(state.withColumn(
            "debt", F.round("target") - F.sum(F.col("copies") * size).over(source))
            .withColumn("room", room).withColumn("place", F.row_number().over(best)).withColumn(
            "moved", F.when(fits & (F.col("place") == 1), count).otherwise(0).cast("long")).select(
            "source", "size", "rows", "target", "rate",
            (F.col("copies") + F.col("moved")).alias("copies"), "moved"), "settled-copies")
        state = moved.drop("moved")
        if moved.where("moved != 0").isEmpty():
            return state.select("source", "size", "rows", "copies")


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MAX_COPIES) -> DataFrame:
    """For each row of ``docs`` (columns doc_id, text, source): doc_id, size, source_size, target,
    copies, taken (words the mix takes of it: copies times size), source and text_key.

    Documents without words get one copy and count nothing. Null is a source of its own. The same
    rows always give the same plan; rows that repeat a doc_id are planned one by one. An empty table
    gives no rows."""
    sizes = stored(docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"),
                               word_count(F.col("text")).alias("size"))
                   .withColumn("order", F.xxhash64("doc_id", "text_key"))
                   .withColumn("slice", F.pmod("order", F.lit(_SLICES))), "document-sizes")
    slices = stored(sizes.groupBy("source", "size", "slice").agg(F.count("*").alias("rows")),
                    "size-counts")
    counts = slices.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    sources = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.avg("size").alias("scale"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    targets = stored(_join_source(source_targets(sources, weights, share, most),
                                  sources.drop("source_size")), "source-targets")
    cells = stored(_join_source(counts.where("size > 0"), targets), "mix-cells")
    copies = _whole_copies(_join_source(cells, _multipliers(cells, targets, most)), most)
    earlier = (Window.partitionBy("source", "size").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    dealt = _join_source(slices.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier),
                                                              F.lit(0))).drop("rows"),
                      copies, "size")
    place = F.col("earlier") + F.row_number().over(
        Window.partitionBy("source", "size", "slice").orderBy("order", "doc_id", "text_key"))
    planned = _join_source(_join_source(sizes, dealt, "size", "slice"),
                           targets.select("source", "source_size", "target")).withColumn(
        "copies", F.when(F.col("size") == 0, F.lit(1)).otherwise(
            F.floor(F.col("copies") / F.col("rows"))
            + (place <= F.col("copies") % F.col("rows")).cast("int")).cast("int"))
    return planned.select("doc_id", "size", "source_size", "target", "copies",
                          (F.col("copies") * F.col("size")).alias("taken"), "source", "text_key")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most: int = MAX_COPIES) -> DataFrame:
    """``docs`` with each row as often as the plan takes it, all columns unchanged."""
    plan = stored(plan_copies(docs, weights, share, most), "mix-plan")
    copies, copy, key = free_names(docs, "copies", "copy", "key")
    counted = plan.groupBy("doc_id", "text_key").agg(
        F.sum("copies").alias(copies), F.count("*").alias("_rows")).where(F.col(copies) > 0)
    # Rows that repeat a doc_id and text are alike: each takes its part of their copies.
    taken = with_decision(docs, counted.where("_rows = 1").drop("_rows"), copies)
    alike = with_decision(docs, counted.where("_rows > 1").drop("_rows"), copies).withColumn(
        key, text_key(F.col("text")))
    taken = taken.unionByName(alike.dropDuplicates(["doc_id", key]).drop(key))
    times = F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))
    return taken.withColumn(copy, times).drop(copy, copies)
