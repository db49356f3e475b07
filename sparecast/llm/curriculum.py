"""Curriculum data mixing with source weights that change during training.

A source's *schedule* is a piecewise linear weight function with evenly spaced knots from the start (0) to the end (1)
of training. Its integral determines the source's share of the words, and the integral up to a given time is how much of
that share should have been read by then. Each source's documents are shuffled once, and every epoch reuses that order.
Evaluating the schedule's inverse CDF at a document's word offset gives its *position*, and sorting by position
interleaves the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.llm.expressions import let, sanitized_text
from sparecast.llm.frames import with_duplicate_index, unique_column_name, stored
from sparecast.operators.keys import null_safe_join
from sparecast.operators.ranking import running_totals
from sparecast.sizing import task_count

_SCHEDULE_COLUMNS = ("size", "source_size", "target", "positions", "taken")


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last. Returns `source` and `weights`."""
    sources = stored(
        docs.select("source").distinct().withColumn("corpus", F.lit(0)), "sources"
    )
    ranked = running_totals(sources, ["corpus"], [F.asc_nulls_last("source")], F.lit(1))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("position") - 1) % len(schedules)).cast("int")
    return ranked.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each document is read in a training mix of `volume` times the corpus word count.

    `schedules` has one row per `source`, with two or more non-negative `weights`. Each source's target is capped at
    `max_epochs` times its size, and the excess is redistributed to the other sources by weight. Documents are never
    split, so a source can miss its target by up to half a document, however long that document is.

    Returns all input rows and columns, adding or replacing `size`, `source_size`, `target`, `positions` (one per read)
    and `taken` (words read, including repeats). The result depends on `seed` but not on row order or partitioning.
    Word counts are computed once, and the schedule is built without the text column.

    A null source is treated as a separate source, and sources without a schedule are not sampled. Null, empty and
    blank texts have size 0 and are never read. Rows with null or duplicate ids, and duplicate rows, are scheduled
    individually, so even identical rows are spread across tasks and throughout training. Empty input returns no rows.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    key_col = unique_column_name(docs, "lot")
    plan_col = unique_column_name(docs, "plan")
    keyed = with_duplicate_index(docs, key_col).withColumn(
        key_col, F.xxhash64(F.lit(seed), "doc_id", "text", key_col)
    )
    doc_sizes = stored(
        keyed.select(
            F.col(key_col).alias("lot"), "doc_id", "source", word_count().alias("size")
        ),
        "tickets",
    )
    plans = _compute_schedule(doc_sizes, schedules, volume, max_epochs).select(
        F.struct("*").alias(plan_col)
    )
    plan = F.col(plan_col)
    scheduled = keyed.join(
        plans,
        (F.col(key_col) == plan["lot"]) & F.col("doc_id").eqNullSafe(plan["doc_id"]),
    )
    return scheduled.withColumns({name: plan[name] for name in _SCHEDULE_COLUMNS}).drop(
        key_col, plan_col
    )


def _compute_schedule(
    doc_sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute `_SCHEDULE_COLUMNS` per `lot` and `doc_id` from materialized rows that also have `source` and `size`."""
    # Bucket each source by the high bits of the random sort key (`lot`) so no single task has to sum a whole source.
    bucket_id = F.shiftright(
        "lot", 64 - (4 * task_count(doc_sizes.sparkSession)).bit_length()
    )
    bucketed = doc_sizes.withColumn("stretch", F.concat_ws(" ", bucket_id, "source"))
    by_bucket = bucketed.groupBy("stretch", "source", bucket_id.alias("number"))
    bucket_sizes = stored(
        by_bucket.agg(F.sum("size").alias("words")), "queue-stretches"
    )
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    targets = source_targets(source_sizes, schedules, volume, max_epochs)
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("number")
    ) - F.col("words")
    bucket_plans = null_safe_join(
        bucket_sizes.withColumn("before", bucket_offset), targets, ["source"], "inner"
    )
    joined = bucketed.join(
        bucket_plans.select("stretch", "before", "source_size", "target", "weights"),
        "stretch",
    )

    size, target = F.col("size"), F.col("target")
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("lot", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = joined.withColumn(
        "middle", F.col("before") + F.sum(size).over(running_window) - size / 2
    )
    midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < target)
    )
    positions = F.transform(
        within_target,
        lambda midpoint: schedule_quantile(F.col("weights"), midpoint / target),
    )
    scheduled = with_midpoints.withColumns(
        {"positions": positions, "taken": size * F.size(within_target)}
    )
    return scheduled.select("lot", "doc_id", *_SCHEDULE_COLUMNS)


def explode_in_training_order(
    scheduled: DataFrame, keep_unread: bool = False
) -> DataFrame:
    """Return one row per document read, with its zero-based `epoch` and its `position`, globally sorted by position.

    These two columns replace `positions` and overwrite any existing columns with the same names. With `keep_unread`,
    documents that are never read are sorted last, with a null epoch and position.
    """
    explode = F.posexplode_outer if keep_unread else F.posexplode
    exploded = scheduled.drop("epoch", "position").select(
        "*", explode("positions").alias("epoch", "position")
    )
    return exploded.drop("positions").orderBy(
        F.asc_nulls_last("position"), "source", "doc_id"
    )


def source_targets(
    sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's `source_size`, `weights` and `target` word count, allocated by water-filling.

    Every source gets the same number of words per unit of weight, up to its cap. Sources reach their caps in order of
    cap-to-weight ratio. Assuming that exactly the sources before a given one are capped never overestimates the words
    per unit of weight, and is exact for one of them, so the maximum of these estimates is the solution.
    """
    is_valid = (F.size("weights") >= 2) & F.forall(
        "weights", lambda weight: weight.between(0, 1e300)
    )
    checked = schedules.groupBy("source").agg(
        ((F.count("*") == 1) & F.every(is_valid.eqNullSafe(True))).alias("ok")
    )
    if invalid := checked.filter("NOT ok").first():
        raise ValueError(
            f"source {invalid.source!r} needs one schedule of two or more finite weights, none negative"
        )

    renamed = schedules.select(
        F.col("source").alias("scheduled"), F.col("weights").cast("array<double>")
    )
    last_knot = F.size("weights") - 1
    weight = F.coalesce(
        _cumulative_area(F.col("weights"), last_knot) / last_knot, F.lit(0.0)
    )
    joined = sizes.join(
        renamed, F.col("source").eqNullSafe(F.col("scheduled")), "left"
    ).drop("scheduled")
    columns = {
        "weight": weight,
        "cap": F.col("source_size") * max_epochs,
        "corpus": F.lit(0),
    }
    sources = stored(joined.withColumns(columns), "source-weights")
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)

    order = [F.col("cap") / F.col("weight"), F.col("source")]
    capped = running_totals(
        sources.filter("weight > 0"), ["corpus"], order, F.col("cap")
    )
    remaining = capped.select(
        *sources.columns,
        (budget - (F.col("running_total") - F.col("cap"))).alias("words_left"),
    )
    weight_totals = running_totals(
        remaining, ["corpus"], [column.desc() for column in order], F.col("weight")
    )
    words_per_weight = (
        weight_totals.agg(F.max(F.col("words_left") / F.col("running_total"))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", "weights", target.alias("target"))


def schedule_quantile(weights: Column, fraction: Column) -> Column:
    """Return the earliest time in [0, 1] at which the schedule's integral reaches a positive `fraction` of its total."""
    num_segments = F.size(weights) - 1

    def invert_integral(area: Column) -> Column:
        def solve_in_segment(segment: Column) -> Column:
            start = F.get(weights, segment)
            end = F.get(weights, segment + 1)
            remaining = area - _cumulative_area(weights, segment)
            # Solve start * x + (end - start) * x ** 2 / 2 = remaining, in a form that also handles a flat segment.
            weight_at_root = F.sqrt(
                F.greatest(start * start + 2 * (end - start) * remaining, F.lit(0.0))
            )
            return (
                segment
                + F.least(
                    F.try_divide(2 * remaining, start + weight_at_root), F.lit(1.0)
                )
            ) / num_segments

        prior_knots = F.filter(
            F.sequence(F.lit(1), num_segments),
            lambda knot: _cumulative_area(weights, knot) < area,
        )
        return let(F.size(prior_knots), solve_in_segment)

    return let(fraction * _cumulative_area(weights, num_segments), invert_integral)


def _cumulative_area(weights: Column, knot: Column) -> Column:
    """Integrate the schedule up to `knot` using the trapezoidal rule with unit spacing."""
    total = F.aggregate(
        F.slice(weights, 1, knot + 1), F.lit(0.0), lambda acc, weight: acc + weight
    )
    return total - (F.get(weights, 0) + F.get(weights, knot)) / 2
