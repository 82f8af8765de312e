"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates between 0 and a ceiling that
meet the targets, entropy balancing picks those closest (in relative entropy) to taking each
document once. The solution is an exponential tilt: the odds ``rate / (ceiling - rate)`` of a document
of ``x`` words change by the factor ``exp(t * x)``, with one multiplier ``t`` per source, the root of
the convex dual's gradient. Newton steps find all multipliers at once, each step one Spark aggregate
over the counts of documents per (source, size), which are far fewer than documents. Rates then
become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

#: Rounding thresholds are found to one part in this many of the unit interval.
ROUNDING_STEPS = 1 << 15
#: The documents of one source meet its figures in so many groups, so a large source is no one task's.
SPREAD = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   ceiling: float = 2.0) -> DataFrame:
    """Share ``share`` times all words among the sources by weight.

    ``sources`` has one row per source: ``source`` and ``source_size``. Sources take the weights in
    turn, by code point, null last. A target stops at ``ceiling`` times the source's size; what is
    over is shared again by weight until no target is above its stop. That fixed point is a common
    level ``L`` with target ``min(ceiling * size, weight * L)``, found with two running sums over
    the sources ordered by how soon they are full.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fullness = Window.orderBy("full_at", "source_no")
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    up_to_here = by_fullness.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("source_no", F.row_number().over(in_order))
        .withColumn("weight", weight)
        .withColumn("stop", F.col("source_size") * F.lit(float(ceiling)))
        .withColumn("full_at", F.col("stop") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
    )
    levelled = ranked.withColumn(
        "level", (F.col("budget") - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
        / F.sum("weight").over(from_here))
    # The first source that does not fill up sets the level for itself and all after it.
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source_no", "level"))).over(every)
    return (
        levelled.withColumn("common", level["level"])
        .withColumn("filled", F.count(F.when(F.col("full_at") > F.col("level"), 1)).over(up_to_here) == 0)
        .select("source", "source_no", "source_size",
                F.when(F.col("filled") | F.col("common").isNull(), F.col("stop"))
                .otherwise(F.col("weight") * F.col("common")).alias("target"))
    )


def _tilts(sizes: DataFrame, targets: DataFrame, ceiling: float, tolerance: float, max_steps: int) -> DataFrame:
    """Solve for the multiplier of every source: ``source_no`` and ``tilt`` (per word)."""
    state = targets.select(
        "source_no", "target", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), F.lit(False).alias("done"),
        (F.col("source_size") * F.lit(float(ceiling))).alias("most"))
    rate = tilted_rate(F.col("tilt") * F.col("size"), ceiling)
    for _ in range(max_steps):
        words = (
            sizes.join(state, "source_no")
            .groupBy(*state.columns)
            .agg(F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                 F.sum(F.col("n") * F.col("size") * F.col("size") * rate * (1 - rate / ceiling)).alias("slope"))
        )
        # Newton on the log-odds of the words taken, which are close to linear in the multiplier.
        odds = F.col("words") * (F.col("most") - F.col("target")) / (F.col("target") * (F.col("most") - F.col("words")))
        step = F.log(odds) * F.col("words") * (F.col("most") - F.col("words")) / (F.col("slope") * F.col("most"))
        over = F.col("words") > F.col("target")
        narrowed = (
            words.withColumn("done", F.abs(F.col("words") - F.col("target")) <= F.col("target") * tolerance)
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when((F.col("slope") > 0) & (odds > 0), F.col("tilt") - step))
        )
        outside = (F.col("next").isNull() | F.coalesce(F.col("next") <= F.col("low"), F.lit(False))
                   | F.coalesce(F.col("next") >= F.col("high"), F.lit(False)))
        middle = (F.coalesce("low", F.col("high") * 2 - 1) + F.coalesce("high", F.col("low") * 2 + 1)) / 2
        state = narrowed.withColumn(
            "tilt", F.when(F.col("done"), F.col("tilt")).when(outside, middle).otherwise(F.col("next"))
        ).select(*state.columns).checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source_no", "tilt")


def tilted_rate(exponent: Column, ceiling: float) -> Column:
    """``ceiling`` times the logistic function, shifted to give a rate of 1 at exponent 0."""
    return F.lit(float(ceiling)) / (1 + (ceiling - 1) * F.exp(F.least(-exponent, F.lit(700.0))))


def _with_source_figures(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's one row in ``figures``, which is repeated ``SPREAD`` times."""
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SPREAD))
    repeated = figures.withColumnRenamed("source", "of_source").withColumn(
        "of_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.join(repeated, rows["source"].eqNullSafe(repeated["of_source"]) & (part == repeated["of_part"])
                     ).drop("of_source", "of_part")


def _in_line(rows: DataFrame, ceiling: float) -> DataFrame:
    """Add each document's ``rate``, its ``whole`` copies and its ``place`` in line for one ``more``."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    rate = (F.when(F.col("size") == 0, 0.0).when(F.col("tilt").isNull(), float(ceiling))
            .otherwise(tilted_rate(F.col("tilt") * F.col("size"), ceiling)))
    return (
        rows.withColumn("rate", rate)
        .withColumn("whole", F.floor(F.col("rate") + 1e-9))
        # Documents whose fraction beats their draw by most come first.
        .withColumn("place", F.floor((1 - (F.col("rate") - F.col("whole")) + draw) * ROUNDING_STEPS))
        .withColumn("more", (F.col("whole") + 1 <= ceiling) & (F.col("size") > 0))
    )


def _source_figures(sized: DataFrame, weights: tuple[float, ...], share: float, ceiling: float, tolerance: float,
                    max_steps: int) -> DataFrame:
    """What decides the copies of a source's documents: ``source``, ``source_size``, ``target``, ``tilt``, ``last_place``.

    A source that is taken to the ceiling has no tilt.
    """
    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share, ceiling).checkpoint()
    below = targets.where(F.col("target") < F.col("source_size") * ceiling)
    numbered = sizes.where("size > 0").join(below, sizes["source"].eqNullSafe(below["source"])).select(
        "source_no", "size", "n").checkpoint()
    tilted = targets.join(_tilts(numbered, below, ceiling, tolerance, max_steps), "source_no", "left").checkpoint()

    # A line has at most 2 * ROUNDING_STEPS places however many documents stand in it.
    line = _in_line(_with_source_figures(sized, tilted), ceiling).groupBy("source_no", "target", "place").agg(
        F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("extra"),
        F.sum(F.col("size") * F.col("whole")).alias("sure"))
    of_source = Window.partitionBy("source_no")
    so_far = of_source.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        line.withColumn("missing", F.col("target") - F.sum("sure").over(of_source))
        .withColumn("middle", F.sum("extra").over(so_far) - F.col("extra") / 2)
        .groupBy("source_no")
        .agg(F.max(F.when(F.col("middle") < F.col("missing"), F.col("place"))).alias("last_place"))
    )
    return tilted.join(last, "source_no", "left").select(
        "source", "source_size", "target", "tilt", "last_place").checkpoint()


def _with_copies(docs: DataFrame, weights: tuple[float, ...], share: float, ceiling: float, tolerance: float,
                 max_steps: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``copies`` and what they follow from."""
    shared_dir(docs.sparkSession)
    size = word_count(F.col("text")).alias("size")
    sized = docs.select("doc_id", "source", size).checkpoint()
    figures = _source_figures(sized, weights, share, ceiling, tolerance, max_steps)
    rows = docs.select("doc_id", "source", size, F.struct(*docs.columns).alias("row"))
    one_more = F.when(F.col("more") & (F.col("place") <= F.col("last_place")), 1).otherwise(0)
    return _in_line(_with_source_figures(rows, figures), ceiling).withColumn(
        "copies", (F.col("whole") + one_more).cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                ceiling: float = 2.0, tolerance: float = 1e-4, max_steps: int = 40) -> DataFrame:
    """Decide how often every document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. A document's size is its number of words
    (null text: 0); see ``source_targets`` for the targets. Returns one row per row of ``docs``:
    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken`` (its words in the mix,
    repeats counted), ``copies`` and ``rate``. Documents without words get no copies. A null source is
    a source of its own. Whole copies are chosen by rate and a hash of the id, so reruns agree, and a
    source's total misses its target by about one document at most; rows with the same id (or none)
    and size are decided alike.
    """
    return _with_copies(docs.select("doc_id", "source", "text"), weights, share, ceiling, tolerance, max_steps).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    ceiling: float = 2.0, tolerance: float = 1e-4, max_steps: int = 40) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as ``mix_sources`` takes it.

    All columns stay; ``mix_copy`` numbers the copies of a row from 1 and replaces a column of that name.
    """
    rows = _with_copies(docs.drop("mix_copy"), weights, share, ceiling, tolerance, max_steps)
    return rows.where("copies > 0").select(
        "row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("mix_copy"))
