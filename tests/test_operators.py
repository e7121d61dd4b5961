"""Test the shared DataFrame operators against row-by-row reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from calltide.operators.components import with_components
from calltide.operators.joins import Lookup, broadcast_if_small, null_safe_join
from calltide.operators.neighbours import filter_rows_with_neighbours
from calltide.operators.ordered import exact_quantile, with_preceding
from calltide.operators.skew import is_hot_key
from calltide.session import HOT_KEY_ROWS_CONF, temporary_settings
from tests.support import assert_rows, plan_of, rows


@pytest.fixture
def pick():
    return random.Random(5)


@pytest.mark.parametrize("block_size", [None, 1, 7])
def test_preceding_totals_are_independent_of_block_size(spark, pick, block_size):
    data = [
        (pick.choice(["a", "", None]), pick.randrange(-30, 30), n) for n in range(150)
    ]
    block = F.floor(F.col("position") / F.lit(block_size))
    result = with_preceding(
        spark.createDataFrame(data, "key string, position long, value long"),
        ["key"],
        "position",
        block,
        before=(F.sum, F.col("value")),
    )

    def sum_preceding(key, position):
        preceding = [
            value
            for row_key, row_position, value in data
            if row_key == key and row_position < position
        ]
        return sum(preceding) if preceding else None

    assert_rows(result, [(*row, sum_preceding(*row[:2])) for row in data])


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_exact_quantile_of_weighted_values(spark, pick, percent):
    values = [
        0,
        0,
        -1,
        2**22 - 1,
        2**22,
        *(pick.randrange(-(2**25), 2**25) for _ in range(30)),
    ]
    data = [(pick.choice(["a", None]), value, pick.randint(1, 4)) for value in values]
    df = spark.createDataFrame(
        [*data, ("b", None, 1)], "key string, value long, weight int"
    )

    def compute_quantile(key):
        expanded_values = sorted(
            value for k, value, weight in data for _ in range(weight) if k == key
        )
        return expanded_values[math.ceil(len(expanded_values) * percent / 100) - 1]

    result = exact_quantile(df, ["key"], "value", "weight", percent)
    assert_rows(result, [(key, compute_quantile(key)) for key in ("a", None)])


def test_finds_connected_components_in_chain_star_and_ring_graphs(spark, pick):
    chain = list(range(200))
    star = list(range(200, 260))
    ring = pick.sample(range(260, 300), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star * 2),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result = with_components(
        spark.range(301), "id", spark.createDataFrame(edges, "a long, b long")
    )
    components = result.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members")
    )
    assert_rows(
        components.select("members"), [[chain], [star], [sorted(ring)], [[300]]]
    )


def test_keeps_rows_with_neighbour_in_same_or_adjacent_slot(spark, pick):
    data = [
        (n, pick.choice(["a", "b", None]), pick.randrange(-60, 60)) for n in range(80)
    ]

    def has_neighbour(row_id, key, slot):
        return any(n != row_id and k == key and abs(s - slot) <= 1 for n, k, s in data)

    df = spark.createDataFrame(data, "number int, key string, slot long")
    assert_rows(
        filter_rows_with_neighbours(df, ["key"]),
        [row for row in data if has_neighbour(*row)],
    )


def test_only_hot_key_is_flagged(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 999).alias("key")
    )
    with temporary_settings(spark, {HOT_KEY_ROWS_CONF: "1000"}):
        assert rows(df.filter(is_hot_key(df, ["key"])).distinct()) == [(None,)]


def test_null_keys_match_in_full_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, one int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, other int")
    joined = null_safe_join(left, right, ["key"], "full")
    assert_rows(joined, [(None, 1, 3), ("a", 2, None), ("b", None, 4)])


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (100, False)])
def test_only_tables_within_size_limit_are_broadcast(spark, limit, is_broadcast):
    labels = spark.range(100).withColumn("label", F.lit("x"))
    facts = spark.range(1000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labelled = Lookup(labels, ["id"], limit).label(facts)
        for joined in (labelled, facts.join(broadcast_if_small(labels, limit), "id")):
            assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast
            assert joined.filter("label = 'x'").count() == 100
