"""Distributed exchange clustering (Martin, Liermann and Ney, 1998; Uszkoreit and Brants, 2008).

Assigns units (e.g. words) to classes to maximise the corpus likelihood under a class bigram model. Units are
63-bit hashes, range-partitioned into shards. Each shard stores its units and their neighbours, and moves each unit
to the class with the highest gain. Moves only become visible to other shards in the next round, so only half of
the units may move per round.

Class assignments stay distributed. Adjacency is symmetric, so each shard can determine which of its units the other
shards need and send only those classes. Concatenated in sender order, these messages align with the receiving
shard's sorted vocabulary (its local units and their neighbours).
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlens.llm.arrays import (
    slice_by_weight,
    is_run_start,
    offsets_to_segment_ids,
    stable_argsort,
    value_counts,
)
from wardlens.llm.staging import briefly_staged, stage_to_storage

# Separator between texts. Its value is also the ID of a class reserved for this unit.
BOUNDARY_UNIT = 0

PARTIAL_COUNTS_SCHEMA = "shard long, bigrams binary"

# Rare units barely affect the counts, so their gains are computed in batches, capped at this many units and at
# this fraction of the average class's token count. Each unit is still assigned its own best class.
_BATCH_UNITS = 512
_BATCH_FRACTION = 1 / 64

# Log-likelihood gains below this threshold are treated as rounding error.
_GAIN_TOLERANCE = 1e-6

# A shard's bigrams are aggregated in this many bands, so only one band is in a hash table at a time.
_N_BANDS = 16

_MERGE_THRESHOLD_ROWS = 2**20
_GRAPH_SCHEMA = "shard long, units binary, links binary, readers binary, classes binary"
_CLASSES_SCHEMA = "shard long, sender long, classes binary"


def count_bigrams_by_shard(
    tokens: np.ndarray, units: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in a batch of texts and emit each count to the shards of both of its units.

    `tokens` are indices into the sorted `units`, with a boundary token after each text. A single array of pairs is
    sorted in place; everything else is allocated one shard at a time.
    """
    shards, shard_slices = _find_runs(_get_shard_ids(units, n_shards))
    shard_bounds = np.array(
        [shard_slice.start for shard_slice in shard_slices[1:]], np.int64
    ) * len(units)
    pairs = np.empty(len(tokens), np.int64)
    for is_outgoing in (False, True):
        np.multiply(tokens, len(units), out=pairs, dtype=np.int64)
        pairs += np.roll(tokens, -1 if is_outgoing else 1)
        pairs.sort()
        for shard, shard_pairs in zip(
            shards, np.split(pairs, np.searchsorted(pairs, shard_bounds))
        ):
            if len(shard_pairs):
                starts = np.flatnonzero(is_run_start(shard_pairs))
                unit_idx, neighbour_idx = np.divmod(shard_pairs[starts], len(units))
                directions = np.full(len(unit_idx), is_outgoing)
                freqs = np.diff(starts, append=len(shard_pairs))
                payload = _serialize_table(
                    unit=units[unit_idx],
                    other=units[neighbour_idx],
                    follows=directions,
                    times=freqs,
                )
                yield pa.record_batch({"shard": [shard], "bigrams": [payload]})


def cluster_units(
    partial_counts: DataFrame,
    n_shards: int,
    seed_units: Sequence[int],
    n_classes: int,
    rounds: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the `class` of each `unit` and the class bigram count matrix, indexed by [class, next class].

    `partial_counts` comes from `count_bigrams_by_shard`. Up to `n_classes - 2` `seed_units` start in singleton
    classes, and all other units start in one shared class. Returns the highest-likelihood assignment across rounds.
    """
    with ExitStack() as stack:
        graph = stack.enter_context(
            briefly_staged(
                _build_graph(partial_counts, n_shards, seed_units, n_classes)
            )
        )
        classes = graph.select("shard", col("shard").alias("sender"), "classes")
        history = [(classes, _count_class_bigrams(graph, classes, n_classes))]
        for round_idx in range(rounds):
            classes, counts = history[-1]
            reassign = partial(
                _reassign_and_emit_classes, counts=counts, turn=round_idx % 2
            )
            updated_classes = _map_shards(
                graph,
                ["shard", "links", "readers"],
                classes,
                n_classes,
                reassign,
                _CLASSES_SCHEMA,
            )
            classes = stack.enter_context(briefly_staged(updated_classes))
            history.append((classes, _count_class_bigrams(graph, classes, n_classes)))
        classes, counts = max(history, key=lambda state: log_likelihood(state[1]))
        return (
            stage_to_storage(
                _map_shards(
                    graph,
                    ["units"],
                    classes,
                    n_classes,
                    _get_local_classes,
                    "unit long, class int",
                )
            ),
            counts,
        )


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return float(_n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum())


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _get_shard_ids(units: np.ndarray, n_shards: int) -> np.ndarray:
    return (units >> 32) * n_shards >> 31


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], list(map(slice, starts, [*starts[1:], len(values)]))


def _serialize_table(**columns: np.ndarray) -> bytes:
    """Serialize columns to a compressed Arrow IPC blob, which Spark transfers much faster than individual rows."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _deserialize_columns(payload: pa.Scalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in _deserialize_table(payload).columns]


def _build_graph(
    partial_counts: DataFrame, n_shards: int, seed_units: Sequence[int], n_classes: int
) -> DataFrame:
    """Build the bigram graph with one row per shard.

    Partial counts are merged incrementally, so task memory scales with the number of distinct bigrams.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_unmerged_rows = [], 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for payload in batch["bigrams"]:
                if n_unmerged_rows > _MERGE_THRESHOLD_ROWS and n_unmerged_rows > len(
                    buffered[0]
                ):
                    buffered = [_merge_counts(buffered)]
                    n_unmerged_rows = 0
                buffered.append(_deserialize_table(payload))
                n_unmerged_rows += len(buffered[-1])
        buffered = [_merge_counts(buffered)]
        pa.default_memory_pool().release_unused()
        row = _build_shard_row(buffered.pop(), shard, n_shards, seed_units, n_classes)
        # Workers are reused, so Arrow would otherwise retain the largest shard's memory through all later steps.
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist([row])

    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, _GRAPH_SCHEMA)


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    bigrams = pa.concat_tables(tables)
    bands = np.concatenate(
        [
            (chunk.to_numpy() % _N_BANDS).astype(np.uint8)
            for chunk in bigrams["other"].chunks
        ]
    )
    partitions = (
        bigrams.filter(bands == band) for band in np.flatnonzero(np.bincount(bands))
    )
    groups = (
        partition.group_by(["unit", "other", "follows"], use_threads=False)
        for partition in partitions
    )
    sums = [group.aggregate([("times", "sum")]) for group in groups]
    return pa.concat_tables(sums).rename_columns({"times_sum": "times"})


def _build_shard_row(
    bigrams: pa.Table,
    shard: int,
    n_shards: int,
    seed_units: Sequence[int],
    n_classes: int,
) -> dict[str, int | bytes]:
    """Build a shard's graph row, encoding its local `units` and their neighbours as indices into a sorted vocabulary.

    `links` holds the local units' bigrams, ordered by descending unit frequency. `readers` lists the shards that
    reference each local unit, and `classes` holds the initial class of every unit in the vocabulary.
    """
    vocabulary, _ = value_counts(
        np.concatenate([bigrams[name].unique() for name in ("unit", "other")])
    )
    unit_idx, neighbour_idx = (
        pc.index_in(bigrams[name], value_set=pa.array(vocabulary)).to_numpy()
        for name in ("unit", "other")
    )
    is_outgoing = bigrams["follows"].to_numpy()
    freqs = bigrams["times"].to_numpy()
    # Release Arrow's pooled memory, which NumPy cannot reuse.
    del bigrams
    pa.default_memory_pool().release_unused()
    unit_totals = np.bincount(unit_idx, freqs).astype(np.int64)
    order = stable_argsort(
        stable_argsort(stable_argsort(unit_totals.max() - unit_totals))[unit_idx]
    )
    shard_ids = _get_shard_ids(vocabulary, n_shards)
    local_idx = np.flatnonzero(shard_ids == shard)
    routing_keys, _ = value_counts(
        np.append(
            shard_ids[neighbour_idx] * len(vocabulary) + unit_idx,
            shard * len(vocabulary) + local_idx,
        )
    )
    seed_ranks = (
        pc.index_in(vocabulary, value_set=pa.array(seed_units, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    classes = np.where(vocabulary == BOUNDARY_UNIT, BOUNDARY_UNIT, 2 + seed_ranks)
    return {
        "shard": shard,
        "units": _serialize_table(unit=vocabulary[local_idx], place=local_idx),
        "links": _serialize_table(
            own=unit_idx[order],
            other=neighbour_idx[order],
            follows=is_outgoing[order],
            times=freqs[order],
        ),
        "readers": _serialize_table(
            reader=routing_keys // len(vocabulary),
            place=(routing_keys % len(vocabulary)).astype(np.int32),
        ),
        "classes": classes.astype(np.min_scalar_type(n_classes)).tobytes(),
    }


def _map_shards(
    graph: DataFrame,
    columns: Sequence[str],
    classes: DataFrame,
    n_classes: int,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard, passing the classes of its vocabulary and the selected graph `columns`."""

    def process_shard(rows: pa.Table) -> pa.Table:
        graph_row, *message_rows = np.argsort(rows["sender"].to_numpy())
        messages = rows["classes"].to_pylist()
        unit_classes = np.frombuffer(
            b"".join(messages[row] for row in message_rows),
            np.min_scalar_type(n_classes),
        )
        result = func(
            unit_classes.astype(np.int64), *(rows[name][graph_row] for name in columns)
        )
        pa.default_memory_pool().release_unused()
        return result

    shards = graph.select(*dict.fromkeys(["shard", *columns]), lit(-1).alias("sender"))
    return (
        shards.unionByName(classes, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _get_local_classes(classes: np.ndarray, units: pa.Scalar) -> pa.Table:
    local_units, local_idx = _deserialize_columns(units)
    return pa.table({"unit": local_units, "class": classes[local_idx].astype(np.int32)})


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, freqs: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(rows * shape[1] + columns, freqs, shape[0] * shape[1]).reshape(
        shape
    )


def _count_class_bigrams(
    graph: DataFrame, classes: DataFrame, n_classes: int
) -> np.ndarray:
    def count_shard_bigrams(unit_classes: np.ndarray, links: pa.Scalar) -> pa.Table:
        unit_idx, neighbour_idx, is_outgoing, freqs = _deserialize_columns(links)
        counts = _build_count_matrix(
            unit_classes[unit_idx],
            unit_classes[neighbour_idx],
            freqs * is_outgoing,
            (n_classes, n_classes),
        )
        return pa.table({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})

    shard_counts = _map_shards(
        graph,
        ["links"],
        classes,
        n_classes,
        count_shard_bigrams,
        "cell long, count double",
    )
    with briefly_staged(
        shard_counts.groupBy("cell").agg(F.sum("count").alias("count"))
    ) as global_counts:
        cells = global_counts.toArrow()
    totals = np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), n_classes**2
    )
    return totals.reshape(n_classes, n_classes).astype(np.float64)


def _reassign_and_emit_classes(
    classes: np.ndarray,
    shard: pa.Scalar,
    links: pa.Scalar,
    readers: pa.Scalar,
    counts: np.ndarray,
    turn: int,
) -> pa.Table:
    classes = _reassign_classes(
        classes, counts, *_select_movable_links(classes, links, turn)
    )
    reader_shards, unit_idx = _deserialize_columns(readers)
    classes_to_send = classes[unit_idx].astype(np.min_scalar_type(len(counts)))
    shards, shard_slices = _find_runs(reader_shards)
    messages = [classes_to_send[shard_slice].tobytes() for shard_slice in shard_slices]
    return pa.table(
        {
            "shard": shards,
            "sender": np.full(len(shards), shard.as_py()),
            "classes": messages,
        }
    )


def _select_movable_links(
    classes: np.ndarray, links: pa.Scalar, turn: int
) -> list[np.ndarray]:
    unit_idx, *other_columns = _deserialize_columns(links)
    is_movable = ((np.arange(len(classes)) % 2 == turn) & (classes != BOUNDARY_UNIT))[
        unit_idx
    ]
    return [column[is_movable] for column in (unit_idx, *other_columns)]


def _reassign_classes(
    classes: np.ndarray,
    counts: np.ndarray,
    unit_idx: np.ndarray,
    neighbour_idx: np.ndarray,
    is_outgoing: np.ndarray,
    freqs: np.ndarray,
) -> np.ndarray:
    """Return a copy of `classes` with each unit in `unit_idx` reassigned to its highest-gain class."""
    classes = classes.copy()
    offsets = np.append(np.flatnonzero(is_run_start(unit_idx)), len(unit_idx))
    units = unit_idx[offsets[:-1]]
    ranks = offsets_to_segment_ids(offsets)
    left = np.where(is_outgoing, unit_idx, neighbour_idx)
    right = np.where(is_outgoing, neighbour_idx, unit_idx)
    self_loops = np.bincount(ranks, freqs * (unit_idx == neighbour_idx)) / 2
    non_loop_freqs = freqs * (unit_idx != neighbour_idx)
    max_batch_weight = int(_BATCH_FRACTION * counts.sum() / len(counts))
    weights = np.maximum(
        np.bincount(ranks, freqs * is_outgoing).astype(np.int64),
        1 + max_batch_weight // _BATCH_UNITS,
    )
    in_batch = np.zeros(len(classes), bool)
    pending = list(slice_by_weight(weights, max_batch_weight))[::-1]
    while pending:
        batch = pending.pop()
        batch_units = units[batch]
        link_slice = slice(offsets[batch.start], offsets[batch.stop])
        context_rows = 2 * (ranks[link_slice] - batch.start) + is_outgoing[link_slice]
        context_counts = _build_count_matrix(
            context_rows,
            classes[neighbour_idx[link_slice]],
            non_loop_freqs[link_slice],
            (2 * len(batch_units), len(counts)),
        )
        old_classes = classes[batch_units]
        gains = _compute_gains(
            counts,
            old_classes,
            context_counts[::2],
            context_counts[1::2],
            self_loops[batch],
        )
        gains[:, BOUNDARY_UNIT] = -np.inf
        expected_gains = (
            gains.max(axis=1) - gains[np.arange(len(old_classes)), old_classes]
        )
        if expected_gains.max() <= _GAIN_TOLERANCE:
            continue
        # Avoid double counting: a bigram between two units in the batch is listed under both.
        in_batch[batch_units] = True
        deduped_freqs = freqs[link_slice] * (
            is_outgoing[link_slice] | ~in_batch[neighbour_idx[link_slice]]
        )
        in_batch[batch_units] = False
        new_counts = counts - _build_count_matrix(
            classes[left[link_slice]],
            classes[right[link_slice]],
            deduped_freqs,
            counts.shape,
        )
        classes[batch_units] = np.where(
            expected_gains > _GAIN_TOLERANCE, gains.argmax(axis=1), old_classes
        )
        new_counts += _build_count_matrix(
            classes[left[link_slice]],
            classes[right[link_slice]],
            deduped_freqs,
            counts.shape,
        )
        if (
            len(batch_units) == 1
            or log_likelihood(new_counts) - log_likelihood(counts)
            >= expected_gains.sum() / 2
        ):
            counts = new_counts
        else:
            # The moves conflict (e.g. all units pick the same empty class), so roll back and retry each half.
            classes[batch_units], midpoint = (
                old_classes,
                (batch.start + batch.stop) // 2,
            )
            pending += [slice(midpoint, batch.stop), slice(batch.start, midpoint)]
    return classes


def _compute_gains(
    counts: np.ndarray,
    old_classes: np.ndarray,
    in_counts: np.ndarray,
    out_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each unit (row) to each class (column) after removal from its old one.

    `in_counts` and `out_counts` count each unit's predecessors and successors by class. `self_loops` counts its
    bigrams with itself.
    """
    gains = _compute_row_gains(
        counts, old_classes, in_counts, out_counts, self_loops
    ) + _compute_row_gains(counts.T, old_classes, out_counts, in_counts, self_loops)
    # Correct the diagonal cell, which receives both the row and the column update.
    unit_idx, new_classes = np.nonzero(
        (in_counts * out_counts > 0) | (self_loops[:, None] > 0)
    )
    incoming = in_counts[unit_idx, new_classes]
    outgoing = out_counts[unit_idx, new_classes]
    diagonal_delta = incoming + outgoing + self_loops[unit_idx]
    diagonal = (
        counts[new_classes, new_classes]
        - (new_classes == old_classes[unit_idx]) * diagonal_delta
    )
    gains[unit_idx, new_classes] += _n_log_n_delta(
        diagonal + incoming, diagonal_delta - incoming
    ) - _n_log_n_delta(diagonal, outgoing)
    class_totals = counts.sum(axis=1)
    unit_totals = out_counts.sum(axis=1) + self_loops
    unique_totals, inverse = np.unique(unit_totals, return_inverse=True)
    losses = _n_log_n_delta(class_totals, unique_totals[:, None])[inverse]
    losses[np.arange(len(old_classes)), old_classes] = _n_log_n_delta(
        class_totals[old_classes] - unit_totals, unit_totals
    )
    return gains - 2 * losses


def _compute_row_gains(
    counts: np.ndarray,
    old_classes: np.ndarray,
    in_counts: np.ndarray,
    out_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the contribution of the new class's row to `_compute_gains`.

    Relies on every unit having at least one successor, which may be the boundary unit.
    """
    unit_idx, next_classes = np.nonzero(out_counts)
    freqs = out_counts[unit_idx, next_classes]
    source_classes = old_classes[unit_idx]
    unique_keys, inverse = np.unique(
        freqs.astype(np.int64) * len(counts) + next_classes, return_inverse=True
    )
    deltas = _n_log_n_delta(
        counts.T[unique_keys % len(counts)], unique_keys[:, None] // len(counts)
    )[inverse]
    # These terms are shared across units, except in the row and column of each unit's old class.
    is_source_class = next_classes == source_classes
    deltas[is_source_class] = _n_log_n_delta(
        counts.T[next_classes[is_source_class]] - in_counts[unit_idx[is_source_class]],
        freqs[is_source_class, None],
    )
    remaining_counts = (
        counts[source_classes, next_classes]
        - freqs
        - is_source_class * (in_counts[unit_idx, source_classes] + self_loops[unit_idx])
    )
    deltas[np.arange(len(unit_idx)), source_classes] = _n_log_n_delta(
        remaining_counts, freqs
    )
    return np.add.reduceat(deltas, np.flatnonzero(is_run_start(unit_idx)))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)
