"""Test skew-resistant operators against plain Python, with block sizes that split every group."""

import math
import random
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lanewise.operators import percentiles, skew
from lanewise.operators.components import connected_components
from lanewise.operators.ordering import add_running_totals
from lanewise.operators.paths import shortest_paths
from lanewise.operators.timelines import collapse_state_runs
from lanewise.schemas import TIME
from tests.building import timestamp_at, make_df
from tests.comparing import assert_same_rows, plan_of

pytestmark = pytest.mark.usefixtures("many_partitions")

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate (key, value) rows with distinct values, about half of them under one hot key."""
    rng = random.Random(0)
    keys = ["hot"] * 20 + ["", *map(str, range(19))]
    return [
        (rng.choice(keys), value) for value in rng.sample(range(-9, n_rows), n_rows)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list]:
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_distribute_hot_key_across_partitions(spark):
    rows = make_skewed_rows(2000)
    totals = add_running_totals(
        make_df(spark, KEY_VALUE_SCHEMA, rows),
        ["key"],
        ["value"],
        {"sum": col("value")},
    )
    expected = [
        (key, value, running_total, sum(values))
        for key, values in group_by_key(rows).items()
        for value, running_total in zip(values, accumulate(values))
    ]
    assert_same_rows(totals, expected)
    assert get_max_partition_fraction(totals.filter("sum IS NOT NULL")) < 0.2


@pytest.mark.parametrize("values_per_task", [0, percentiles.VALUES_PER_TASK])
def test_percentiles_use_nearest_rank(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(percentiles, "VALUES_PER_TASK", values_per_task)
    rows = [("alone", 5), *((key, value // 7) for key, value in make_skewed_rows(800))]
    percents = {"low": 15, "median": 50, "top": 100}
    histogram = percentiles.Histogram.of(
        make_df(spark, KEY_VALUE_SCHEMA, rows), "key", "value"
    )
    expected = [
        (
            key,
            len(values),
            *(values[math.ceil(len(values) * p / 100) - 1] for p in percents.values()),
        )
        for key, values in group_by_key(rows).items()
    ]
    assert_same_rows(histogram.percentiles(**percents), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_threshold_uses_salted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    df = make_df(spark, KEY_VALUE_SCHEMA, [*make_skewed_rows(5000), (None, 0)])
    labels = [
        ("hot", "x" * 1000),
        ("hot", "again"),
        ("", None),
        ("unused", ""),
        (None, "null"),
    ]
    lookup = make_df(spark, {"key": "string", "label": "string"}, labels)
    joined = skew.lookup_join(df, lookup, "key", how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    assert "Broadcast" not in plan_of(joined)
    if how == "left":
        assert get_max_partition_fraction(joined) < 0.35


@pytest.mark.parametrize("min_length", [1, 4])
def test_state_runs_are_merged_across_chunks(spark, min_length):
    rng = random.Random(1)
    points, expected = [], []
    for key, states in {"a": [1], "b": [1, 1, 1, 1, 2, None], "c": [1, 2]}.items():
        timeline = [
            (timestamp_at(m), rng.choice(states))
            for m in sorted(rng.sample(range(400), 150))
        ]
        points += [(key, *point) for point in timeline]
        runs = [list(run) for _, run in groupby(timeline, key=lambda point: point[1])]
        for run, next_at in zip(runs, [*(run[0][0] for run in runs[1:]), None]):
            if len(run) >= min_length:
                expected.append(
                    (key, run[0][1], run[0][0], run[-1][0], len(run), next_at)
                )
    df = make_df(spark, {"key": "string", "at": TIME, "state": "bigint"}, points)
    assert_same_rows(
        collapse_state_runs(df, "key", min_length, chunk_seconds=600), expected
    )


def test_connected_components_handle_chains_hubs_self_loops_and_duplicate_edges(spark):
    chain = [f"n{number}" for number in random.Random(2).sample(range(1000), 300)]
    spokes = [f"spoke{number}" for number in range(200)]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [("loop", "loop"), ("", "x"), ("x", ""), ("", "x")]
    schema = dict.fromkeys(("src", "dst", "area"), "string")
    labels = connected_components(make_df(spark, schema, edges), edges_per_block=130)
    components = group_by_key(
        [(component, node) for node, component in labels.collect()]
    ).values()
    assert sorted(components) == sorted(
        map(sorted, [chain, ["hub", *spokes], ["loop"], ["", "x"]])
    )


@pytest.mark.parametrize("goals", [None, ["1", "7", "8", "9", "unreached"]])
def test_shortest_paths_span_blocks(spark, monkeypatch, goals):
    monkeypatch.setattr("lanewise.operators.paths.ORIGINS_PER_COPY", 1)
    rng, max_cost = random.Random(3), 2.0
    nodes = [str(number) for number in range(25)]
    edges = [(*rng.choices(nodes, k=2), rng.random(), f"e{i}", None) for i in range(70)]
    starts = [
        ("one", "0"),
        ("two", "1"),
        ("two", "2"),
        ("two", "2"),
        ("nowhere", "island"),
    ]
    best_paths = dict.fromkeys(starts, (0.0, []))
    for _ in nodes:
        for (origin, node), (cost, labels) in list(best_paths.items()):
            for src, dst, edge_cost, label, _ in edges:
                if (
                    src == node
                    and cost + edge_cost < best_paths.get((origin, dst), (max_cost,))[0]
                ):
                    best_paths[origin, dst] = (cost + edge_cost, [*labels, label])
    schema = dict.fromkeys(("src", "dst", "cost", "mark", "area"), "string") | {
        "cost": "double"
    }
    paths = shortest_paths(
        make_df(spark, schema, edges),
        make_df(spark, {"origin": "string", "node": "string"}, starts),
        goals and make_df(spark, {"node": "string"}, zip(goals)),
        max_cost,
        edges_per_block=30,
    )
    expected = [
        (*endpoints, *path)
        for endpoints, path in best_paths.items()
        if not goals or endpoints[1] in goals
    ]
    assert_same_rows(paths, expected)
