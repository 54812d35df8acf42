"""Mixes sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in pure Spark SQL.

A source sampled at a rate of 1.4 contributes every document once, plus an extra copy with probability 0.4. That
probability times the document's word count is its *mass*. Each pivotal step randomly transfers mass between two
documents, preserving both expectations, until one has full or zero mass; the other carries over to the next step.
Small groups are processed in parallel, and their residuals are merged by tree reduction. Total mass is conserved, so
a source deviates from its target only by the rounding error of the one document left at the root.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.draws import uniform
from cohortwise.plans.frames import union_all
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.running import with_running_aggregates
from cohortwise.plans.staging import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CANDIDATES_PER_NODE = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    order = F.asc_nulls_last("source")
    sources = (
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("range", F.spark_partition_id())
    )
    ranked = with_running_aggregates(
        stage(sources, "sources"),
        [],
        F.col("range"),
        [order],
        before={"rank": (F.sum, F.lit(1))},
    )
    index = F.coalesce("rank", F.lit(0)) % len(cycle)
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[index.cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    unbiased: bool = False,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``source``, ``text``) to include in the mix.

    ``budget`` times the total word count is allocated to sources by ``weights`` (``source``, ``weight``). Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. The plan is
    deterministic for the same rows and seed, regardless of partitioning.

    Each source's residual document is rounded to the nearest whole copy, which keeps the source within half a
    document of its target but biases that document's inclusion probability. If ``unbiased``, it is sampled like the
    others and the source may be off by a whole document; prefer this when there are very many small sources.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, the words ``taken``, ``source`` and ``copies``
    for each row; other columns are ignored. Null is treated as a regular source, and sources without a weight are not
    sampled. A null or blank text has size 0 and is not sampled. Rows with the same id, source and text are sampled
    together as one document. Empty input returns no rows.
    """
    units = _allocate_copies(docs, weights, budget, max_copies, seed, unbiased)
    joined = lookup_join(
        docs.select("doc_id", "source", _sampling_unit_key()), units, "unit"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    unbiased: bool = False,
) -> DataFrame:
    """Return each row, with all columns unchanged, repeated by its number of copies from :func:`plan_mix`."""
    sampled = (
        _allocate_copies(docs, weights, budget, max_copies, seed, unbiased)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), _sampling_unit_key()),
        sampled,
        "unit",
        how="inner",
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _sampling_unit_key() -> Column:
    """Build the join key that identifies a document. Like ``origin``, it is a struct so that joins are null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "unit"
    )


def _allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
    unbiased: bool,
) -> DataFrame:
    """Compute ``size``, ``source_size``, ``target`` and ``copies`` for each sampling ``unit``."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    doc_sizes = docs.select(
        _sampling_unit_key(),
        F.struct("source").alias("origin"),
        word_count.alias("size"),
    )
    units = stage(
        doc_sizes.groupBy("unit", "origin", "size").agg(F.sum("size").alias("words")),
        "mix-units",
    )
    sources = _compute_source_targets(units, weights, budget, max_copies)

    rate = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    allocated = lookup_join(units, sources, "origin").withColumns(
        {
            "copies": F.floor(rate).cast("int"),
            "mass": (rate - F.floor(rate)) * F.col("words"),
        }
    )
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    rounded = _apply_pivotal_rounding(
        allocated.filter("mass > 0"), max_leaves, seed, unbiased
    )
    return union_all([rounded, allocated.filter("mass = 0")]).select(
        "unit", "size", "source_size", "target", "copies"
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and the number of reduction tree ``leaves`` for each source (``origin``)."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = units.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.count("*") / _CANDIDATES_PER_NODE).alias("leaves"),
    )
    weighted = sizes.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = stage(weighted, "mix-sources")

    # Water-filling: raise the words per unit of weight until no more sources hit their cap. Only totals are collected.
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                "leaves",
                F.least(cap, weight * level).alias("target"),
            )
        level = next_level


def _apply_pivotal_rounding(
    units: DataFrame, max_leaves: int, seed: int, unbiased: bool
) -> DataFrame:
    """Increment ``copies`` for units that are rounded up. ``max_leaves`` is the leaf count of the largest tree."""
    candidate = F.struct(
        F.xxhash64(F.lit(seed), "unit").alias("ticket"),
        *("unit", "size", "source_size", "target", "copies", "words", "mass"),
    )
    candidates = units.select(
        "origin",
        F.pmod(candidate["ticket"], "leaves").alias("node"),
        candidate.alias("entrant"),
    )
    resolved, n_nodes = [], max_leaves
    while n_nodes:
        grouped = candidates.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list("entrant")).alias("lineup")
        )
        sampled = grouped.select(
            "origin",
            "node",
            _pivotal_sample_node(F.col("lineup"), seed, len(resolved)).alias("outcome"),
        )
        outcomes = stage(sampled, "mix-level")
        resolved.append(outcomes.select(F.inline("outcome.settled")))
        candidates = outcomes.selectExpr(
            "origin",
            f"node DIV {_CANDIDATES_PER_NODE} AS node",
            "outcome.holder AS entrant",
        )
        n_nodes = math.ceil(n_nodes / _CANDIDATES_PER_NODE) if n_nodes > 1 else 0

    # Resolved units have full or zero mass, so the threshold only affects the residual unit at each root.
    threshold = (1 - uniform(seed, "ticket") if unbiased else 0.5) * F.col("words")
    all_units = union_all([*resolved, candidates.select("entrant.*")])
    return all_units.withColumn(
        "copies", F.col("copies") + (F.col("mass") >= threshold).cast("int")
    )


def _pivotal_sample_node(candidates: Column, seed: int, level: int) -> Column:
    """Run sequential pivotal sampling on a node. Returns the residual unit (``holder``) and the rest (``settled``)."""

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        residual = acc["holder"]
        total_mass = residual["mass"] + candidate["mass"]
        min_mass = F.greatest(total_mass - candidate["words"], F.lit(0.0))
        max_mass = F.least(total_mass, residual["words"])

        def resolve_unit(unit: Column, mass: Column, other: Column) -> Column:
            resolved = F.array_append(acc["settled"], unit.withField("mass", mass))
            return F.struct(
                other.withField("mass", total_mass - mass).alias("holder"),
                resolved.alias("settled"),
            )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            capacity = recipient["words"].cast("double")
            return F.when(
                total_mass >= capacity, resolve_unit(recipient, capacity, donor)
            ).otherwise(resolve_unit(donor, F.lit(0.0), recipient))

        residual_gains_mass = (
            min_mass
            + uniform(seed, F.lit(level), candidate["ticket"]) * (max_mass - min_mass)
            < residual["mass"]
        )
        return F.when(
            residual_gains_mass, transfer_mass(residual, candidate)
        ).otherwise(transfer_mass(candidate, residual))

    initial = F.struct(
        candidates[0].alias("holder"), F.slice(candidates, 1, 0).alias("settled")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial, pivotal_step
    )
