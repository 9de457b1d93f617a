"""Tests for generic DataFrame operators, checked against plain Python results."""

import math
from random import Random

import pytest
from pyspark.sql.functions import collect_list, count, expr, spark_partition_id, struct

from intentscope.analysis.spending import price_history
from intentscope.operators import components
from intentscope.operators.components import connected_components
from intentscope.operators.frames import (
    exact_percentiles,
    number_rows,
    number_rows_by,
    salted_join,
    sort_into_partitions,
)
from tests.builders import make_df, request, response, collect_sorted, table, usage


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE partition coalescing disabled, to mimic a large dataset."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_rows_are_numbered_across_partitions(unmerged):
    rng = Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), value)
        for value in rng.sample(range(10**6), 2000)
    ]
    df = make_df(unmerged, "g string, v int", rows)
    hot_key_df = sort_into_partitions(df, ["g", "v"]).filter("g = 'hot'")
    assert hot_key_df.select("slice").distinct().count() > 4
    globally_numbered = collect_sorted(number_rows(df, ["v"], "n"), "n", "v")
    assert globally_numbered == list(enumerate(sorted(value for _, value in rows), 1))
    numbered = number_rows_by(df, ["g"], ["v"], "n").collect()
    for group in ("hot", "cold", None):
        expected = sorted(value for name, value in rows if name == group)
        assert sorted((row.n, row.v) for row in numbered if row.g == group) == list(
            enumerate(expected, 1)
        )


def test_salted_join_spreads_skewed_key_across_partitions(unmerged):
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = unmerged.range(8000).selectExpr("id", "if(id < 4000, 0, id) AS k")
    lookup_df = unmerged.range(0, 8000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = salted_join(skewed_df, lookup_df, "k", expr("id div 20"), "left")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "k", "left")
    )
    partition_sizes = collect_sorted(
        joined_df.groupBy(spark_partition_id()).agg(count("*").alias("n")), "n"
    )
    assert max(partition_sizes) < (1600,)


def test_price_periods_span_partitions(unmerged):
    periods = [(2.5, 300), (1.0, 1), (2.5, 50), *[(3.0, 1), (4.0, 1)] * 60, (2.5, 200)]
    lines = response(
        1,
        *(
            usage(prompt_unit_price=price)
            for price, length in periods
            for _ in range(length)
        ),
    )
    log = table(unmerged, "response_lines", lines)
    history = price_history(table(unmerged, "requests", [request(1)]), log)
    assert collect_sorted(
        history, "period_no", "prompt_usd_per_million", "n_events"
    ) == [(period_no, *period) for period_no, period in enumerate(periods, 1)]


def test_percentiles_are_exact(spark):
    rng = Random(0)
    groups = {
        "wide": [rng.randrange(-(10**7), 10**9) for _ in range(1000)],
        "repeats": [rng.choice([5, 5, 5, 65_535, 65_536]) for _ in range(777)],
        None: [42],
    }
    percents = [1, 50, 95, 100]
    df = make_df(
        spark,
        "g string, v bigint",
        [(name, v) for name, group in groups.items() for v in group],
    )
    assert set(map(tuple, exact_percentiles(df, ["g"], "v", percents).collect())) == {
        (name, percent, sorted(group)[math.ceil(percent * len(group) / 100) - 1])
        for name, group in groups.items()
        for percent in percents
    }


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -1)]
    )
    nodes_by_component = {}
    components_df = connected_components(
        make_df(spark, "source int, target int", edges)
    )
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1],
        list(range(151)),
        list(range(1000, 1100)),
    ]


@pytest.mark.parametrize("ends", [("source", "target"), ("target", "source")])
def test_hub_nodes_and_large_components_do_not_skew_partitions(unmerged, ends):
    def get_max_partition_size(df):
        partitions_df = df.groupBy(spark_partition_id()).agg(collect_list(struct("*")))
        return max(len(rows) for _, rows in partitions_df.collect())

    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star_edges = unmerged.range(1, 8000).selectExpr("0L", "id")
    merges, contracted_edges = components._merge(star_edges.toDF(*ends), seed=0)
    component_by_node = dict(collect_sorted(merges))
    assert collect_sorted(contracted_edges, *ends) == sorted(
        (component_by_node[0], component_by_node[leaf]) for leaf in range(1, 8000)
    )
    assert get_max_partition_size(contracted_edges) < 2400

    next_merges = make_df(unmerged, "node bigint, component bigint", [(0, -1)])
    relabeled_df = components.follow(star_edges.toDF("component", "node"), next_merges)
    assert collect_sorted(relabeled_df) == [(leaf, -1) for leaf in range(1, 8000)]
    assert get_max_partition_size(relabeled_df) < 2400
