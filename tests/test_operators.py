"""Compare the generic operators with brute-force results, with and without skew handling."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.support import collect_by_key, create_session, values
from wardlens.functions.columns import null_to_zero
from wardlens.operators.chains import find_roots, traverse_from_roots
from wardlens.operators.ordered import (
    RunningAggregate,
    latest_per_key,
    with_running_aggregates,
    top_per_group,
    with_row_number,
)
from wardlens.operators.pairs import pair_totals
from wardlens.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    join_one_to_many,
    find_hot_keys,
    find_skewed_keys,
    skew_join,
)


def create_partitioned_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)


def generate_skewed_rows(seed, n_rows=400):
    """Generate rows where about a third share one hot key and a sixth have a null key."""
    rng = Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(40)}" for _ in range(3))]
            ),
            "value": rng.choice([None, rng.randint(-9, 9)]),
        }
        for row_id in range(n_rows)
    ]


def generate_intervals(seed):
    """Generate intervals with many tied start or end timestamps and some null ones."""
    rng = Random(seed)

    def random_timestamp():
        return (
            None
            if rng.random() < 0.05
            else datetime(2024, 1, 1) + timedelta(rng.choice([9, rng.randrange(40)]))
        )

    return [
        row | {"start": random_timestamp(), "end": random_timestamp()}
        for row in generate_skewed_rows(seed)
    ]


def brute_force_predecessors(rows, is_eligible):
    predecessors = {}
    for row in rows:
        candidates = [
            other
            for other in rows
            if row["key"] and row["start"] and other["end"] and is_eligible(row, other)
            if other["key"] == row["key"] and other["end"] < row["start"]
        ]
        predecessors[row["id"]] = max(
            candidates,
            key=lambda other: (other["end"], -other["id"]),
            default={"id": None},
        )["id"]
    return predecessors


def test_find_hot_keys_flags_only_frequent_keys(spark):
    df = spark.range(900_000).withColumn(
        "key", when(col("id") < 300_000, -1).otherwise(col("id"))
    )
    assert values(
        df.where(find_hot_keys(df, "key").matches()).select("key").distinct(), "key"
    ) == [-1]
    assert not find_hot_keys(df, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(strained, how):
    fact_df = create_partitioned_df(strained, generate_skewed_rows(1))
    lookup_df = create_partitioned_df(
        strained,
        [
            {"key": key, "label": str(key)}
            for key in ["hot", None, "k1", "k2", "unused"]
        ],
    )
    joined_df = skew_join(fact_df, lookup_df, "key", how, spread_by="id")
    assert Counter(values(joined_df)) == Counter(
        values(fact_df.join(lookup_df, "key", how))
    )


def test_skew_join_distributes_hot_key_across_partitions(strained):
    fact_df = strained.range(3000).withColumn("key", least("id", lit(0)))
    joined_df = skew_join(fact_df, strained.range(5).toDF("key"), "key", spread_by="id")
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1800


def test_join_one_to_many_keeps_each_unmatched_parent_once(strained):
    parents_df = create_partitioned_df(
        strained, [{"key": key} for key in ["hot", "k1", "childless"]]
    )
    # Salting on a constant gives every child the same hash, so most tasks get none of the hot parent's children.
    children_df = create_partitioned_df(strained, generate_skewed_rows(2)).withColumn(
        "same", lit(1)
    )
    for salt_col in ("id", "same"):
        joined_df = join_one_to_many(parents_df, children_df, "key", spread_by=salt_col)
        assert Counter(values(joined_df)) == Counter(
            values(parents_df.join(children_df, "key", "left"))
        )


def test_running_aggregates(either):
    rows = generate_skewed_rows(3)
    expected = {}
    for row in rows:
        window_values = [
            other["value"]
            for other in rows[: row["id"] + 1]
            if other["key"] == row["key"]
        ]
        non_null = [value for value in window_values if value is not None]
        expected[row["id"]] = (
            (sum(non_null), min(non_null)) if non_null else (None, None)
        )
    aggregates = {
        "total": RunningAggregate("sum", col("value")),
        "least": RunningAggregate("min", col("value")),
    }
    assert (
        collect_by_key(
            with_running_aggregates(
                create_partitioned_df(either, rows), ["key"], ["id"], aggregates
            ),
            "id",
            "total",
            "least",
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(either):
    rows = generate_skewed_rows(4)
    sorted_rows = sorted(
        rows, key=lambda row: (row["key"] is None, row["key"], -row["id"])
    )
    numbered_df = with_row_number(
        create_partitioned_df(either, rows), [asc_nulls_last("key"), desc("id")]
    )
    assert collect_by_key(numbered_df, "id", "position") == {
        row["id"]: position for position, row in enumerate(sorted_rows, start=1)
    }


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group(strained, k):
    df = strained.range(1500).withColumn("key", col("id") < 2)
    ranks = collect_by_key(
        top_per_group(df, ["key"], [desc("id")], k, "rank"), "id", "rank"
    )
    assert ranks == {1: 1, 0: 2} | {1500 - rank: rank for rank in range(1, k + 1)}


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        {"key": 1, "seq": 1, "value": "old"},
        *[{"key": 1, "seq": 2, "value": None}] * 2,
    ]
    assert values(
        latest_per_key(create_partitioned_df(spark, versions), "key", "seq")
    ) == [(1, 2, None)]


def generate_parent_graph():
    """Return a parent map and root paths covering a 300-node chain, a hub, cycles of length 1-3, orphans and random edges."""
    rng = Random(9)
    parents = (
        {0: None}
        | {node: node - 1 for node in range(1, 300)}
        | {300: 300, 301: 302, 302: 301}
    )
    parents |= {303: 304, 304: 305, 305: 303, 306: 9999}
    parents |= {
        node: rng.choice([None, 2, 2, rng.randrange(290, 520)])
        for node in range(307, 500)
    }
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        paths[node] = path if len(path) <= len(parents) else None
    return parents, paths


def test_find_roots_resolves_root_at_any_depth(either):
    parents, paths = generate_parent_graph()
    flagged_nodes = {150, 306, 400}
    nodes_df = create_partitioned_df(
        either,
        [
            {"id": node, "up": parent, "mark": node in flagged_nodes}
            for node, parent in parents.items()
        ],
    )
    actual = collect_by_key(
        find_roots(nodes_df, "id", "up", ["mark"]), "id", "top", "path_length", "mark"
    )

    assert actual.keys() == {
        node for node, parent in parents.items() if parent is not None
    }
    for node, (root, path_length, flag) in actual.items():
        if path := paths[node]:
            assert (root, path_length, flag) == (
                path[-1],
                len(path),
                bool(flagged_nodes & set(path)),
            )
        else:
            assert (root, path_length) == (None, None)


@pytest.mark.parametrize(("max_depth", "lazy"), [(5, False), (5, True), (1, False)])
def test_traverse_from_roots_stops_at_max_depth(either, max_depth, lazy):
    parents, paths = generate_parent_graph()
    nodes_df = create_partitioned_df(
        either,
        [{"id": node, "up": parent, "value": node} for node, parent in parents.items()],
    )
    expected = {
        node: (len(path), sum(path[1:]) if path[1:] else None)
        for node, path in paths.items()
        if path and len(path) <= max_depth and parents[path[-1]] is None
    }
    result_df = traverse_from_roots(
        nodes_df,
        "id",
        "up",
        max_depth,
        "value",
        lambda acc, value: null_to_zero(acc) + value,
        lazy,
    )
    assert collect_by_key(result_df, "id", "depth", "inherited") == expected


def test_pair_totals(spark):
    rng = Random(10)
    itemsets = [
        {"items": sorted(rng.sample(range(8), rng.randrange(7))), "weight": 1 + n % 5}
        for n in range(90)
    ]
    expected = Counter()
    for row in itemsets:
        expected.update(dict.fromkeys(combinations(row["items"], 2), row["weight"]))
    actual = values(
        pair_totals(
            create_partitioned_df(spark, itemsets), "items", "a", "b", ["weight"]
        )
    )
    assert {(a, b): weight for a, b, weight in actual} == expected


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    session = create_session(
        spark, {HOT_KEY_ROWS_SETTING: "3", "spark.sql.shuffle.partitions": "2500"}
    )
    df = session.range(3 * 2400, numPartitions=2).withColumn("key", col("id") % 2400)
    assert len(find_hot_keys(df, "key").hashes) == 2400


@pytest.mark.parametrize(("n_tasks", "expected"), [(2, []), (100, [4999])])
def test_key_is_skewed_when_it_exceeds_average_partition_size(spark, n_tasks, expected):
    session = create_session(spark, {"spark.sql.shuffle.partitions": str(n_tasks)})
    df = session.range(30_000).withColumn("key", greatest("id", lit(4999)))
    assert (
        values(
            df.where(find_skewed_keys(df, "key").matches()).select("key").distinct(),
            "key",
        )
        == expected
    )
    assert not find_hot_keys(df, "key")
