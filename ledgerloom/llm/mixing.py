"""Weighted source mixing using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would exceed ``max_epochs`` is
capped and its excess is redistributed to the others, iterating until the targets are feasible. Each full epoch
includes all of a source's documents; the fractional epoch samples documents in seeded order until the target is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import WORD_PATTERN, unique_column_name, coalesce_to_empty
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.workspace import materialize, materialize_to_parquet


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source (``None`` for the null source) to weight, which excludes unlisted
    sources, or a sequence assigned cyclically to the sources in code point order with null last. ``budget`` is the
    output size as a multiple of the corpus size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def allocate_samples(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row is sampled.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` (sampled words),
    ``copies`` and ``source``.

    A source's sampled word count differs from its target by at most half the size of the cutoff document. A null
    source is treated like any other, and a source with no words gets no copies. If the caps sum to less than the
    budget, every source stops at its cap. Duplicate rows each count and are sampled equally often. Results are
    deterministic for a given seed and input. Other columns are not read, and empty input produces empty output.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    plan = _build_sampling_plan(doc_sizes, config)
    copies = _num_copies(F.col("draw"), F.col("plan"))
    return doc_sizes.join(
        plan, F.col("source").eqNullSafe(F.col("plan.source"))
    ).select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with all columns and each row repeated as computed by :func:`allocate_samples`."""
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    plans = _build_sampling_plan(_compute_document_sizes(docs, config), config).toDF(
        plan_col
    )
    docs_with_plan = docs.join(
        plans, F.col("source").eqNullSafe(F.col(plan_col)["source"])
    )
    repeats = F.array_repeat(
        F.lit(0), _num_copies(_sampling_hash(config), F.col(plan_col)).cast("int")
    )
    return docs_with_plan.withColumn(copy_col, F.explode(repeats)).drop(
        plan_col, copy_col
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` based on ``source_size`` and ``weight``. Each pass scans only this table and collects two sums."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    water_level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * water_level >= cap)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum(size) * float(budget)
            - F.sum(F.when(is_capped, size).otherwise(0)) * float(max_epochs),
            # Decimal sums are order-independent, so reruns produce identical results.
            F.sum(F.when(~is_capped, weight).cast("decimal(30, 15)")).cast("double"),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= water_level:
            return sources.withColumn("target", F.least(cap, weight * water_level))
        water_level = remaining_budget / uncapped_weight


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed), F.col("doc_id").cast("long"), coalesce_to_empty("text")
    )


def _num_copies(sampling_hash: Column, plan: Column) -> Column:
    return plan["whole_epochs"] + F.when(
        sampling_hash <= plan["last_draw"], 1
    ).otherwise(0)


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(coalesce_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(config).alias("draw"),
        )
    )


def _assign_source_weights(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_lookup = doc_sizes.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()],
            "name string, weight double",
        )
        return (
            sources.join(
                weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
            )
            .drop("name")
            .fillna(0, "weight")
        )
    ranked = with_running_aggregates(
        sources.withColumn("unnamed", F.isnull("source")),
        [],
        ["unnamed", "source"],
        place=("sum", "1"),
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        "source",
        "source_size",
        weight_array[(F.col("place") - 1) % len(weights)].alias("weight"),
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Build one ``plan`` struct per source, with its full epoch count and the hash cutoff for its fractional epoch.

    The running sum is range-partitioned by sampling hash, so even a very large source is distributed across tasks.
    """
    targets = water_fill(
        materialize(_assign_source_weights(doc_sizes, config.weights)),
        config.budget,
        config.max_epochs,
    )
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = materialize_to_parquet(
        targets.withColumn("whole_epochs", whole_epochs).select(
            F.struct("*").alias("plan")
        ),
        "targets",
    )
    join_condition = F.col("source").eqNullSafe(F.col("plan.source"))

    sizes_by_hash = materialize(
        doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_aggregates(
        sizes_by_hash, ["source"], ["draw"], through=("sum", "size")
    ).join(plans, join_condition)
    remainder = F.col("plan.target") - F.col("plan.whole_epochs") * F.col(
        "plan.source_size"
    )
    sampled = running_totals.filter(F.col("through") - F.col("size") / 2 < remainder)
    cutoffs = sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
    plan_with_cutoff = (
        F.col("plan").withField("last_draw", F.col("last_draw")).alias("plan")
    )
    return materialize_to_parquet(
        plans.join(cutoffs, join_condition, "left").select(plan_with_cutoff), "mix-plan"
    )
