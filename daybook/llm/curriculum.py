"""Source mixing with weights that vary during training.

Training runs from position 0 to 1. A source's *schedule* gives its weight at evenly spaced
positions, with linear interpolation between them. The schedule's integral determines the source's
share of the budget, and its cumulative integral is the demand for its words up to a position.

Each source's documents are sampled in shuffled order, over as many epochs as its target requires.
Each copy of a document is placed where cumulative demand reaches that copy's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sqrt,
    transform,
    when,
    xxhash64,
)

from daybook.llm.expressions import (
    let,
    pack_row,
    text_or_empty,
    unpack_row,
    split_words,
)
from daybook.operators.skew import task_count
from daybook.session import materialize, temporary_tables

# Split each source's shuffled order into at least this many slices per task, to avoid skew when one
# source dominates the corpus. The slice count does not affect the result.
_SLICES_PER_TASK = 16
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.size(split_words(text_or_empty())).cast("long")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``positions`` and the per-source ``source_size`` and ``target`` to ``docs``.

    ``schedules`` has the columns ``source`` and ``weights``. The sources share ``budget`` times the
    corpus size, which is measured in words unless ``size`` is given. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. A document gets
    one position per sampled copy, and a source misses its target by at most half a document.

    Every row is returned, and empty input produces empty output. Null is treated as a regular
    source. Sources without a schedule are not sampled; null and negative weights count as 0. A text
    that is null or has no words has size 0 and is never sampled; long texts are never truncated.
    Each source is ordered by a hash of ``shuffle_by``, so the result is deterministic, and
    duplicate rows count as separate, consecutive documents. Other columns pass through.
    """
    slice_bits = (_SLICES_PER_TASK * task_count(docs)).bit_length()
    packed = pack_row(
        docs,
        source=_source_join_key(),
        size=word_count() if size is None else coalesce(size.cast("long"), lit(0)),
        lot=xxhash64(lit(seed), *shuffle_by),
    ).withColumn("slice", shiftright("lot", 64 - slice_bits))

    with temporary_tables(docs.sparkSession) as materialize_temp:
        slices = materialize_temp(
            packed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
        )
        sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
        scheduled = materialize_temp(
            sources.join(_integrate_schedules(schedules), "source", "left")
        )
        slice_start = _exclusive_cumulative_size(["source"], ["slice"]).alias(
            "slice_start"
        )
        targets = _with_targets(scheduled, budget, max_epochs)
        offsets = materialize(
            slices.select("source", "slice", slice_start).join(targets, "source")
        )

    doc_size = col("size")
    source_size = col("source_size")
    target = col("target")
    start = col("slice_start") + _exclusive_cumulative_size(
        ["slice", "source"], ["lot", "size"]
    )
    joined = packed.join(offsets, ["slice", "source"]).withColumn(
        "middle", start + doc_size / 2
    )
    epochs = when(doc_size > 0, ceil((target - col("middle")) / source_size)).otherwise(
        0
    )
    positions = transform(
        array_repeat(col("middle"), epochs.cast("int")),
        lambda midpoint, epoch: _schedule_position(
            (midpoint + epoch * source_size) / target
        ),
    )
    return unpack_row(
        joined,
        size=doc_size,
        source_size=source_size,
        target=target,
        positions=positions,
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per ``position``, globally sorted by position and then by id."""
    exploded = plan.withColumn("position", explode_outer("positions")).drop("positions")
    return exploded.filter(col("position").isNotNull()).orderBy("position", "doc_id")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ordered = sources.orderBy(asc_nulls_last("source"))
    indexed = materialize(ordered.withColumn("mark", monotonically_increasing_id()))
    indexed = indexed.withColumn("range", shiftright("mark", _ROW_BITS))
    # Source cardinality is unbounded, so the global window gets only one row per range partition.
    partition_sizes = indexed.groupBy("range").agg(count("*").alias("size"))
    offsets = partition_sizes.select(
        "range", _exclusive_cumulative_size([], ["range"]).alias("start")
    )
    index = (col("start") + col("mark") % (1 << _ROW_BITS)) % len(schedules)
    weights = lit([[float(w) for w in schedule] for schedule in schedules])[
        index.cast("int")
    ]
    return indexed.join(broadcast(offsets), "range").select(
        "source", weights.alias("weights")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in an array to make a null-safe join key."""
    return array(col("source").cast("string"))


def _exclusive_cumulative_size(partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return one schedule per source, with cumulative trapezoidal ``areas`` and mean ``weight``."""
    weights = col("weights")
    clamped = transform(
        weights, lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    points = when(F.size(weights) == 1, concat(clamped, clamped)).otherwise(clamped)

    def append_area(acc: Column, weight: Column) -> Column:
        segment_area = (weights[F.size(acc) - 1] + weight) / 2
        return array_append(acc, element_at(acc, -1) + segment_area)

    areas = aggregate(F.slice(weights, 2, F.size(weights)), lit([0.0]), append_area)
    return (
        schedules.filter(F.size(weights) > 0)
        .groupBy(_source_join_key().alias("source"))
        .agg(F.max(points).alias("weights"))
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / (F.size(weights) - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until the budget is used."""
    limit = col("source_size") * max_epochs
    weight = coalesce("weight", lit(0.0))
    level = 0.0
    while True:
        is_capped = limit <= weight * level
        # Sum as decimal so that the result does not depend on row order.
        size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (size * budget - capped_size) / uncapped_weight) <= level
        ):
            return sources.withColumn("target", least(limit, weight * level))
        level = next_level


def _schedule_position(fraction: Column) -> Column:
    """Return the position at which a row's schedule reaches ``fraction`` of its target."""
    weights, areas = col("weights"), col("areas")

    def invert_integral(area: Column) -> Column:
        def solve_segment(i: Column) -> Column:
            # Solve w0 * t + slope * t^2 / 2 = remaining for t, in a form that allows a slope of 0.
            w0 = weights[i]
            slope = weights[i + 1] - weights[i]
            remaining = area - areas[i]
            weight_at_t = sqrt(greatest(w0 * w0 + 2 * slope * remaining, lit(0.0)))
            return (i + 2 * remaining / (w0 + weight_at_t)) / (F.size(weights) - 1)

        return let(F.size(F.filter(areas, lambda x: x < area)) - 1, solve_segment)

    return let(least(fraction, lit(1.0)) * element_at(areas, -1), invert_integral)
