"""Mix corpus sources to target weights using pivotal sampling (dependent rounding).

A source's target implies a fractional number of copies of each of its documents. Rounding each one
independently would add random error to the total. Instead, pivotal sampling transfers size-weighted
probability between two documents at a time until one reaches 0 or 1 (Deville and Tillé, 1998). This
preserves the source's total word count and each document's expected number of copies. Rounding is
hierarchical: each tree node resolves all but one of its documents and passes that one to its parent,
so no task processes more than `fan_in` documents of a source at once.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    signum,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wardlens.functions.draws import DEFAULT_SEED, uniform
from wardlens.llm.blocks import rebatch_by_key
from wardlens.llm.columns import content_hash, null_to_empty, split_words
from wardlens.llm.staging import stage_to_storage
from wardlens.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_row_number,
)
from wardlens.operators.skew import join_dimension, find_hot_keys, skew_join

Weights = Mapping[str | None, float] | Sequence[float]

_UNIT = "_unit"
_PLAN = "_plan"
_ROW = "_row"
_RANK = "_rank"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = DEFAULT_SEED,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (doc_id, text, source) to include in the mix.

    A budget of `scale` times the total word count is allocated to sources by weight. `weights` is either
    a mapping, where unlisted sources get weight 0, or a list cycled over the sources in code point order,
    nulls last. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources by weight.

    Adds `size` (word count), `source_size`, `target`, `copies` and `taken` (size times copies), overwriting
    existing columns with those names. Each source deviates from its target by less than one of its
    documents. The result is deterministic for the same rows and seed, regardless of order or partitioning.

    A null source is treated as its own source. Null or empty texts have size 0 and no copies. IDs may be
    null or duplicated; copies are split evenly among rows that match on all three columns. Empty input
    returns an empty DataFrame.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "scale must be 0 or more, max_copies 1 or more and fan_in 2 or more"
        )
    dedup_key = struct(
        "source", "doc_id", xxhash64(null_to_empty("text")).alias("text")
    )
    keyed_docs = docs.withColumn(_UNIT, content_hash(to_json(dedup_key)))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name"))
    word_count = size(split_words(null_to_empty("text"))).cast("long")
    doc_sizes = stage_to_storage(
        keyed_docs.select(_UNIT, source_key.alias("source"), word_count.alias("size"))
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_nodes")
    )
    sources = _with_targets(
        stage_to_storage(_with_weights(sources, weights)), scale, max_copies
    )
    units = doc_sizes.groupBy(_UNIT, "source", "size").agg(F.count("*").alias("n_rows"))
    expected_copies = (
        coalesce(try_divide("target", "source_size"), lit(0.0))
        * col("n_rows")
        * signum("size")
    )
    units = join_dimension(units, sources, "source", spread_by=_UNIT).withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
        }
    )
    rounded = _hierarchical_round(
        units, sources.agg(F.max("n_nodes")).first()[0] or 0, fan_in, seed
    )

    plans = rounded.select(
        _UNIT, struct("size", "source_size", "target", "copies", "n_rows").alias(_PLAN)
    )
    hot_keys = find_hot_keys(doc_sizes, _UNIT)
    plan = col(_PLAN)
    indexed_docs = keyed_docs.withColumn(_ROW, monotonically_increasing_id())
    ranked_docs = with_running_aggregates(
        indexed_docs,
        [_UNIT],
        [_ROW],
        {_RANK: RunningAggregate("sum", lit(1))},
        hot_keys,
    )
    copies = floor((plan["copies"] + col(_RANK) - 1) / plan["n_rows"])
    return (
        skew_join(ranked_docs, plans, _UNIT, spread_by=_RANK, hot=hot_keys)
        .withColumns({name: plan[name] for name in ("size", "source_size", "target")})
        .withColumns({"copies": copies, "taken": copies * plan["size"]})
        .drop(_UNIT, _PLAN, _ROW, _RANK)
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a 1-based index in `copy`."""
    return plan_df.where(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    ordered = with_row_number(sources, [source_name.asc_nulls_last()])
    return ordered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_idx)
    ).drop("position")


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's target word count using water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    capacity = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-14):
            return sources.withColumn(
                "target", least(weight * level, capacity.cast("double"))
            ).drop("weight")
        level = next_level


def _hierarchical_round(
    units: DataFrame, max_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Increment `copies` with probability `chance`. `n_nodes` is a source's tree width below the current level."""
    resolved_dfs = []
    for level in count():
        parents = units.withColumn("n_nodes", ceil(col("n_nodes") / fan_in))
        node_id = xxhash64(
            "source", floor(uniform(_UNIT, f"node {level}", seed) * col("n_nodes"))
        )
        assigned_units = parents.withColumns(
            {"node": node_id, "draw": uniform(_UNIT, f"pivot {level}", seed)}
        )
        # Process large documents first so that the unresolved one tends to be small.
        sorted_units = assigned_units.repartition("node").sortWithinPartitions(
            "node", desc("size"), _UNIT
        )
        units = stage_to_storage(
            sorted_units.mapInArrow(_pivotal_sample_nodes, assigned_units.schema)
        )
        if fan_in ** (level + 1) >= max_nodes:
            break
        is_resolved = col("chance").isin(0.0, 1.0)
        resolved_dfs.append(units.where(is_resolved))
        units = units.where(~is_resolved)
    round_up = uniform(_UNIT, "root", seed) < col("chance")
    return reduce(DataFrame.union, resolved_dfs, units).withColumn(
        "copies", col("copies") + round_up.cast("long")
    )


def _pivotal_sample_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        probs = pivotal_sample(
            *(batch[name].to_numpy().tolist() for name in ("chance", "size", "draw"))
        )
        yield batch.set_column(
            batch.schema.get_field_index("chance"),
            "chance",
            pa.array(probs, pa.float64()),
        )


def pivotal_sample(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but one of `probs` to 0 or 1, preserving their size-weighted sum and each expected value."""
    probs, pivot = list(probs), None
    for i, draw in enumerate(draws):
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + probs[i] * sizes[i]
        min_mass = max(0.0, total_mass - sizes[i])
        max_mass = min(sizes[pivot], total_mass)
        winner, loser = (
            (pivot, i)
            if draw * (max_mass - min_mass) < pivot_mass - min_mass
            else (i, pivot)
        )
        if total_mass >= sizes[winner]:
            probs[winner], probs[loser], pivot = (
                1.0,
                min(1.0, (total_mass - sizes[winner]) / sizes[loser]),
                loser,
            )
        else:
            probs[winner], probs[loser], pivot = total_mass / sizes[winner], 0.0, winner
    return probs
