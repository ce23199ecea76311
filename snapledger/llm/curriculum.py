"""Mix sources according to target weights that change during training.

Each source has a schedule: its weight as a function of training time, from 0 to 1. The integral of the schedule
determines how many words the source contributes, and the cumulative integral determines when. A source's documents
are shuffled with a seed and repeated for as many epochs as needed; a document's position is the time at which the
cumulative demand for its source reaches the document's midpoint. Sorting by position interleaves the sources as
scheduled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.llm.corpus import (
    WORD,
    deduplicate_by_id,
    select_hashed_texts,
    select_texts,
    join_documents,
)
from snapledger.operators.frames import join_null_safe, look_up
from snapledger.operators.ranges import add_row_numbers
from snapledger.session import get_parallelism
from snapledger.sources.scratch import materialize_as_table

# Schedules with mean weights 5, 2 and 1: high-weight sources dominate early, and low-weight ones ramp up later.
ANNEALED_SCHEDULES = ((6.0, 5.5, 3.0), (1.5, 2.0, 2.5), (0.5, 0.5, 2.5))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = ANNEALED_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted in code point order with nulls last."""
    sources = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("source").cast("string"))
        .distinct()
    )
    schedule_array = F.array(
        *(F.lit(list(schedule)).cast("array<double>") for schedule in schedules)
    )
    ranked = add_row_numbers(
        sources.withColumn("unnamed", F.isnull("source")),
        by=[],
        order=["unnamed", "source"],
    )
    return ranked.select(
        "source",
        schedule_array[((F.col("place") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document appears in training.

    ``docs`` must also have a ``source`` column. ``schedules`` has one row per ``source``, whose ``schedule`` lists
    non-negative weights at evenly spaced times. Weights are linearly interpolated; a single weight is a constant.
    A total of ``budget`` times the corpus word count is allocated to sources in proportion to their mean weight.
    Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others.

    Returns one row per id: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    number of words ``taken`` and the ``positions`` of the copies. Documents are never split, so a source misses its
    target by at most half a document. Null is treated as a regular source. Documents without words and sources
    without a schedule are never sampled. The plan depends on ``seed`` but not on the partitioning.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be positive"
        )
    doc_sizes = materialize_as_table(_add_size_and_shuffle_key(docs, seed))
    # Compute cumulative sums per section of the shuffled order, so that a skewed source is spread over all tasks.
    source_window = Window.partitionBy("source")
    section_sizes = doc_sizes.groupBy("source", "section").agg(
        F.sum("size").alias("words")
    )
    sections = materialize_as_table(
        section_sizes.select(
            "source",
            "section",
            (
                F.sum("words").over(source_window.orderBy("section")) - F.col("words")
            ).alias("section_start"),
            F.sum("words").over(source_window).alias("source_size"),
        )
    )
    targets = _compute_source_targets(
        sections.select("source", "source_size").distinct(),
        schedules,
        budget,
        max_epochs,
    )
    joined = join_null_safe(
        doc_sizes, join_null_safe(sections, targets, ["source"]), ["source", "section"]
    )

    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "section").orderBy("lot", "doc_id")
    )
    joined = joined.withColumn(
        "middle", F.col("section_start") + cumulative_size - F.col("size") / 2
    )
    midpoint = F.col("middle")
    source_size = F.col("source_size")
    target = F.col("target")
    num_copies = F.when(
        (F.col("size") > 0) & (midpoint < target),
        F.ceil((target - midpoint) / source_size),
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, num_copies.cast("int")),
        lambda offset, epoch: _invert_schedule_cdf(
            (offset + epoch * source_size) / target
        ),
    )
    sampled_words = (num_copies * F.col("size")).alias("taken")
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words,
        positions.alias("positions"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per copy, with its ``epoch`` and ``position``, globally sorted by position."""
    copies = plan.select(
        "*", F.posexplode("positions").alias("epoch", "position")
    ).drop("positions")
    return copies.orderBy("position", "doc_id", "epoch")


def build_training_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in training order, each repeated as often as the plan specifies."""
    return build_training_order(
        join_documents(plan.select("doc_id", "positions"), docs)
    ).select("document.*")


def restore_stored_order(mix: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the zero-based row index ``sequence`` of a sorted table read back from storage.

    Spark does not read files in a guaranteed order, so ``sequence`` is derived from the file path and the row index
    within the file. It is null for rows that are not read directly from Parquet files.
    """
    try:
        metadata = mix.metadataColumn("_metadata")
        rows = select_texts(
            mix, metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
        )
    except AnalysisException:
        return select_texts(mix, F.lit(None).cast("long").alias("sequence"))
    preceding_rows = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    file_offsets = materialize_as_table(
        rows.groupBy("file").count().select("file", preceding_rows.alias("earlier"))
    )
    return select_texts(
        look_up(rows, file_offsets, ["file"], "row"),
        (F.col("earlier") + F.col("row")).alias("sequence"),
    )


def _add_size_and_shuffle_key(docs: DataFrame, seed: int) -> DataFrame:
    """Return each document's word count (``size``), shuffle key (``lot``) and the key's leading bits (``section``)."""
    rows = select_hashed_texts(docs, F.col("source").cast("string").alias("source"))
    sizes = rows.withColumn(
        "size", F.regexp_count("text", F.lit(WORD)).cast("long")
    ).drop("text")
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    section = F.shiftright(
        shuffle_key, 64 - get_parallelism(docs.sparkSession).bit_length()
    )
    deduplicated = deduplicate_by_id(sizes, "text_hash", "source")
    return deduplicated.select(
        "doc_id", "source", "size", shuffle_key.alias("lot"), section.alias("section")
    )


def _compute_source_targets(
    sources: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` word count, schedule ``knots`` and cumulative ``areas`` up to each knot."""
    unique_schedules = schedules.groupBy("source").agg(
        F.max(F.col("schedule").cast("array<double>")).alias("schedule")
    )
    knots = F.when(F.size("schedule") == 1, F.concat("schedule", "schedule")).otherwise(
        F.col("schedule")
    )
    weighted = materialize_as_table(
        join_null_safe(sources, unique_schedules, ["source"], "left")
        .withColumn("knots", knots)
        .withColumn("areas", _running_integral(F.col("knots")))
        .withColumn(
            "weight", F.coalesce(F.try_element_at("areas", F.lit(-1)), F.lit(0.0))
        )
    )
    max_words = F.col("source_size") * float(max_epochs)
    rate = _solve_words_per_weight(weighted, max_words, budget)
    return weighted.select(
        "source",
        "knots",
        "areas",
        F.least(F.col("weight") * rate, max_words).alias("target"),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Increase the words-per-weight rate until the uncapped sources cover the shortfall of the capped ones."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= max_words
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate, has_invalid_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight")))),
            F.bool_or(
                F.exists(
                    "knots",
                    lambda weight: weight.isNull()
                    | (weight < 0)
                    | (weight >= float("inf")),
                )
            ),
        ).first()
        if has_invalid_weight:
            raise ValueError(
                "the weights of a schedule must be finite and not negative"
            )
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _running_integral(knots: Column) -> Column:
    def integrate_to_knot(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(knots, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (knots[0] + weight) / 2) / (F.size(knots) - 1)

    return F.transform(knots, integrate_to_knot)


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return when a source reaches ``fraction`` of its target by solving a quadratic within one schedule segment."""
    knots = F.col("knots")
    areas = F.col("areas")
    num_segments = F.size("knots") - 1
    target_area = fraction * areas[num_segments]
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    start = knots[segment]
    end = knots[segment + 1]
    remaining_area = (target_area - areas[segment]) * num_segments
    sqrt_discriminant = F.sqrt(
        F.greatest(start * start + 2 * (end - start) * remaining_area, F.lit(0.0))
    )
    return (segment + 2 * remaining_area / (start + sqrt_discriminant)) / num_segments
