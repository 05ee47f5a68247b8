"""Curriculum-based mixing of data sources to target weights, using only Spark SQL functions.

Training time runs from 0 to 1, and each source has a time-varying weight. The integral of that weight gives the
source's share of all words and its cumulative word demand at any time. Each source's documents are put in a seeded
order that repeats every epoch. Inverting the cumulative demand at a document's word offset gives its training
time, and a range sort by time gives the training order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fitloom.frames import materialize
from fitloom.functions.evaluation import bind
from fitloom.llm.documents import array_sum, document_struct, text_or_empty, word_count
from fitloom.llm.ordering import with_prefix_sums
from fitloom.session import get_fixed_partition_count

# Takes one row per ``source`` with its ``source_size`` and adds ``schedule``: two or more non-negative weights
# at evenly spaced times from the start to the end of training. Weights are linearly interpolated in between.
type Curriculum = Callable[[DataFrame], DataFrame]

# Schedules with mean weights of 1, 2 and 3: decreasing, peaking at the midpoint, and increasing.
DEFAULT_SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))


def round_robin_curriculum(
    schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES,
) -> Curriculum:
    """Return a curriculum that assigns schedules round-robin to sources sorted by code point, nulls last."""
    if not schedules or any(
        len(schedule) < 2 or min(schedule) < 0 for schedule in schedules
    ):
        raise ValueError(
            "every schedule needs two or more weights, none of them negative"
        )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )

    def assign_schedules(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
        return ranked.withColumn(
            "schedule", schedule_array[(col("rank") % len(schedules)).cast("int")]
        ).drop("rank")

    return assign_schedules


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan how often and when each document is sampled, producing one row per input row.

    A total of ``budget`` times the corpus word count is allocated to sources by mean weight. Each source is capped
    at ``max_epochs`` times its size, and the excess is redistributed by weight. Documents are never split, so a
    source misses its target by at most half a document. The result depends on ``seed``, but not on partitioning
    or row order.

    Returns ``document`` (the columns in ``keep``), ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (words sampled) and ``positions`` (one time from 0 to 1 per occurrence). A null source is treated as a
    regular source. Null or empty texts have no words and are never sampled. Duplicate rows are counted separately
    and are adjacent in their source's order.
    """
    # Bucket each source by the top bits of the sort hash to spread a large source's running sum across tasks.
    bucket_bits = (16 * get_fixed_partition_count(docs.sparkSession)).bit_length()
    bucketed_docs = docs.select(
        document_struct(keep),
        struct("source").alias("queue"),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("ticket"),
    ).withColumn("stretch", shiftright("ticket", 64 - bucket_bits))

    bucket_sizes = materialize(
        bucketed_docs.groupBy("queue", "stretch").agg(F.sum("size").alias("words"))
    )
    sources = bucket_sizes.groupBy(col("queue.source").alias("source")).agg(
        F.sum("words").alias("source_size")
    )
    targets = _with_word_targets(curriculum(sources), budget, max_epochs)
    preceding_words = F.sum("words").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - col("words")
    bucket_offsets = bucket_sizes.select(
        "queue", "stretch", preceding_words.alias("stretch_start")
    ).join(
        targets.select(
            struct("source").alias("queue"), "source_size", "schedule", "target"
        ),
        "queue",
    )

    bucket_window = (
        Window.partitionBy("queue", "stretch")
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        col("stretch_start") + F.sum("size").over(bucket_window) - col("size") / 2
    )
    docs_with_offsets = bucketed_docs.join(
        bucket_offsets, ["queue", "stretch"]
    ).withColumn("middle", midpoint)

    target, size = col("target"), col("size")
    epoch_offsets = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < target) & (size > 0)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: schedule_quantile(col("schedule"), offset / target),
    )
    return docs_with_offsets.select(
        "document",
        "size",
        "source_size",
        "target",
        (F.size(sampled_offsets) * size).alias("taken"),
        positions.alias("positions"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per ``document`` occurrence with its zero-based ``epoch``, range-sorted by ``position``."""
    occurrences = plan.select(
        "document", posexplode("positions").alias("epoch", "position")
    )
    return occurrences.orderBy("position", "document.source", "document.doc_id")


def schedule_quantile(schedule: Column, fraction: Column) -> Column:
    """Return the time at which a schedule has consumed ``fraction`` of its words, for ``0 < fraction < 1``."""

    def invert_step_area(step: Column, area: Column) -> Column:
        # Solve intercept * x + slope * x**2 / 2 = area, in a form that is also valid when the slope is zero.
        intercept = schedule[step]
        slope = schedule[step + 1] - schedule[step]
        root = try_divide(
            2 * area,
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * area, lit(0.0))),
        )
        return least(coalesce(root, lit(1.0)), lit(1.0))

    def advance(acc: Column, step: Column) -> Column:
        step_fraction = when(
            acc["area"] > 0, invert_step_area(step, acc["area"])
        ).otherwise(0.0)
        return _progress_struct(
            acc["steps"] + step_fraction, acc["area"] - _step_area(schedule, step)
        )

    initial = _progress_struct(lit(0.0), fraction * _total_area(schedule))
    return bind(
        _step_indices(schedule),
        lambda steps: aggregate(steps, initial, advance)["steps"] / F.size(steps),
    )


def _with_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's word ``target``, ``min(cap, weight * level)``, using non-iterative water-filling.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming that all
    earlier sources are saturated. The true level is the maximum of these candidates.
    """
    schedule = col("schedule")
    weight = col("weight")
    cap = col("cap")
    weighted = sources.withColumn(
        "weight", _total_area(schedule) / (F.size(schedule) - 1)
    )
    max_words = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    weighted = materialize(weighted.withColumn("cap", max_words))
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()

    prefix_sums = with_prefix_sums(
        weighted.filter(weight > 0),
        [cap / weight, col("source")],
        full=cap,
        gone=weight,
    )
    candidate_levels = try_divide(
        budget * (total_words or 0) - col("full"), (total_weight or 0.0) - col("gone")
    )
    level = prefix_sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    return weighted.withColumn("target", least(cap.cast("double"), level * weight))


def _step_indices(schedule: Column) -> Column:
    return sequence(lit(0), F.size(schedule) - 2)


def _step_area(schedule: Column, step: Column) -> Column:
    return (schedule[step] + schedule[step + 1]) / 2


def _total_area(schedule: Column) -> Column:
    return array_sum(
        transform(_step_indices(schedule), lambda step: _step_area(schedule, step)),
        "double",
    )


def _progress_struct(elapsed_steps: Column, remaining_area: Column) -> Column:
    return struct(elapsed_steps.alias("steps"), remaining_area.alias("area"))
