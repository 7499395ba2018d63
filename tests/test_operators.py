from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgersift import runtime
from ledgersift.operators import joins
from ledgersift.operators.changes import replace_groups, upsert
from ledgersift.operators.graph import connected_components, find_descendants
from ledgersift.operators.numbering import assign_next_ids, add_row_numbers
from ledgersift.operators.rows import (
    explode_children,
    conform_to_layout,
    create_literal_df,
    stratified_sample,
)
from ledgersift.sources.tables import SourceTables
from tests.support import (
    collect_as_dict,
    get_executed_plan,
    plans_of_passes,
    rows,
    settings,
)

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 60,000 rows, a third of them with key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_lookup_join_on_aggregate_allows_aqe_skew_split_unlike_plain_join(
    spark, shuffled, skewed
):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_conf):
        plain_df = skewed.join(lookup_df, "key", "left")
        optimized_df = joins.lookup_join(skewed, lookup_df, "key")
        assert sorted(optimized_df.collect()) == sorted(plain_df.collect())
    assert "skew=true" in get_executed_plan(optimized_df)
    assert "skew=true" not in get_executed_plan(plain_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, shuffled, skewed, how):
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")
    hot_hashes = joins.hot_keys(skewed, "key")["key"]
    assert 0 < len(hot_hashes) <= 1 / joins.HOT_KEY_THRESHOLD
    salted_df = joins.salted_lookup(skewed, lookup_df, "key", hot_hashes, how)
    assert rows(salted_df) == rows(skewed.join(lookup_df, "key", how))


def test_salting_spreads_duplicate_rows_across_partitions(spark, shuffled):
    duplicates_df = spark.range(40_000, numPartitions=32).selectExpr("'hot' AS key")
    lookup_df = create_literal_df(spark, [("hot", 1)], "key string, value int")
    salted_df = joins.salted_lookup(
        duplicates_df, lookup_df, "key", joins.hot_keys(duplicates_df, "key")["key"]
    )
    assert max_partition_size(salted_df) <= 40_000 / 2


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id"
        )


def test_existence_joins_never_match_nulls_and_preserve_duplicates(spark):
    left = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    right = create_literal_df(spark, [(1,), (1,), (None,)], "key int")
    assert rows(joins.semi_join(left, right, "key")) == [(1,), (1,)]
    assert rows(joins.anti_join(left, right, "key")) == [(None,), (2,)]
    flagged_df = joins.flag_present(left, right, "key", "found")
    assert rows(flagged_df) == [(None, False), (1, True), (1, True), (2, False)]


def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    left = spark.range(400).selectExpr(
        "nullif(if(id < 300, 0, id % 50), 7) AS key", "id AS a"
    )
    right = spark.range(300).selectExpr(
        "nullif(if(id < 200, 0, id % 70), 7) AS key", "id AS b"
    )
    tiled_df = joins.tiled_join(left, right, "key", "a", "b", side=20)
    expected = rows(left.join(right, "key"))
    assert rows(tiled_df) == expected
    assert max_partition_size(tiled_df) < len(expected) / 8


def test_tiled_join_handles_unmatched_hot_key(spark, skewed):
    right = create_literal_df(spark, [(1, 5)], "key bigint, b int")
    assert rows(joins.tiled_join(skewed, right, "key", "id", "b")) == [(1, 1, 5)]


def test_rows_are_numbered_across_partitions(spark, shuffled, skewed):
    numbered = rows(add_row_numbers(skewed.repartition(5), ["key", "id"], "n"))
    assert [n for _, _, n in numbered] == list(range(1, 60_001))


@pytest.mark.parametrize(("existing", "first"), [([(3,), (41,)], 42), ([], 1)])
def test_assign_next_ids_continues_after_max_id(spark, existing, first):
    new_df = create_literal_df(spark, [("b",), (None,), ("B",)], "name string")
    numbered_df = assign_next_ids(
        new_df, create_literal_df(spark, existing, "id bigint"), ["name"], "id"
    )
    assert rows(numbered_df) == [(None, first), ("B", first + 1), ("b", first + 2)]
    assert rows(add_row_numbers(new_df.limit(0), ["name"], "n")) == []


def test_upsert_and_replace_groups_apply_changes_by_key(spark):
    target_df = create_literal_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "key int, one string, two string"
    )
    changes_df = create_literal_df(spark, [(2, None), (3, "c")], "key int, one string")
    assert rows(upsert(target_df, changes_df, ["key"])) == [
        (1, "a", "x"),
        (2, None, "y"),
        (3, "c", None),
    ]
    duplicates_df = target_df.union(target_df)
    replaced_df = replace_groups(
        duplicates_df, target_df.filter("key = 2").withColumn("one", lit("z")), "key"
    )
    assert rows(replaced_df) == [(1, "a", "x"), (1, "a", "x"), (2, "z", "y")]


def test_conform_to_layout_orders_columns_and_fills_defaults(spark):
    df = create_literal_df(spark, [(1, 2)], "a int, dropped int")
    conformed_df = conform_to_layout(
        df, ["system", "reserved", "a"], {"system": "CORE"}
    )
    assert conformed_df.first().asDict() == {"system": "CORE", "reserved": "", "a": 1}


def test_explode_children_prunes_nested_schema(spark, sample_dir):
    master_df = SourceTables(spark, sample_dir)["customer_master"]
    plan = get_executed_plan(explode_children(master_df, "cases", ["family", "status"]))
    assert "ReadSchema: struct<cases:array<struct<family:string,status:int>>>" in plan


def test_stratified_sample_is_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(8000).selectExpr(
        "id DIV 4 AS stratum", "id % 4 AS member"
    )
    sampled = rows(stratified_sample(population_df, ["stratum"], ["member"], 1, seed=7))
    assert len(sampled) == 2000
    assert all(
        420 < count < 580 for count in Counter(member for _, member in sampled).values()
    )
    repartitioned_df = population_df.repartition(3)
    assert sampled == rows(
        stratified_sample(repartitioned_df, ["stratum"], ["member"], 1, seed=7)
    )
    assert sampled != rows(
        stratified_sample(population_df, ["stratum"], ["member"], 1, seed=8)
    )
    assert (
        stratified_sample(population_df, ["stratum"], ["member"], 9, seed=7).count()
        == 8000
    )


def test_find_descendants_matches_ancestor_traversal(spark):
    rng = random.Random(3)
    parents = {node: rng.choice([None, 999, *range(60)]) for node in range(60)}
    parents |= {node: node - 1 for node in range(100, 240)}
    parents |= {300: 300, 310: 312, 311: 310, 312: 311, 313: 312}
    roots = {*range(0, 60, 4), 100, 170, 300, 310, 311}
    expected = []
    for node in parents:
        ancestor, path = node, []
        while ancestor in parents and ancestor not in path:
            path.append(ancestor)
            ancestor = parents[ancestor]
        expected += [
            (root, node, depth) for depth, root in enumerate(path) if root in roots
        ]
    nodes = create_literal_df(
        spark, parents.items(), "node_id bigint, parent_id bigint"
    )
    assert rows(
        find_descendants(nodes, nodes.filter(col("node_id").isin(roots)))
    ) == sorted(expected)
    assert rows(find_descendants(nodes, nodes.limit(0))) == []


@pytest.mark.parametrize("depth", [4, 16, 17])
def test_find_descendants_handles_pass_boundaries_and_root_missing_from_nodes(
    spark, depth
):
    chain = spark.range(1, depth + 1).selectExpr("id AS node_id", "id - 1 AS parent_id")
    descendants = find_descendants(chain, spark.range(1).toDF("node_id"))
    assert rows(descendants) == [(0, node, node) for node in range(depth + 1)]


def test_find_descendants_does_not_broadcast_edges_of_large_forest(spark):
    chain_exprs = "id AS node_id", "if(id % 7 > 0, id - 1, NULL) AS parent_id"
    forest = spark.range(140_000).selectExpr(*chain_exprs)
    with plans_of_passes() as plans:
        descendants = find_descendants(
            forest, forest.filter("node_id % 7000 = 0").distinct()
        )
    roots = range(0, 140_000, 7000)
    assert rows(descendants) == [
        (root, root + depth, depth) for root in roots for depth in range(7)
    ]
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [0, 0]


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [(node, node + 1) for node in range(200, 260)] + [
        (300, n) for n in range(300, 400)
    ]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    edges_df = create_literal_df(spark, edges, "a int, b int")
    labels = collect_as_dict(connected_components(edges_df), "node", "component")
    assert {
        n: frozenset(m for m in labels if labels[m] == labels[n]) for n in labels
    } == components
    assert rows(connected_components(edges_df.limit(0))) == []


@pytest.mark.parametrize("finish_at, most_passes", [(30, 8), (1_000, 1)])
def test_connected_components_finish_in_one_task_when_few_edges_remain(
    spark, finish_at, most_passes
):
    edges_df = (
        spark.range(600).filter("id % 200 > 0").selectExpr("id - 1 AS a", "id AS b")
    )
    with plans_of_passes() as plans:
        labels = collect_as_dict(
            connected_components(edges_df, finish_at), "node", "component"
        )
    assert sorted(labels) == list(range(600)) and len(set(labels.values())) == 3
    assert all(node // 200 == label // 200 for node, label in labels.items())
    assert 1 <= len(plans) <= most_passes


def test_find_descendants_materializes_only_reachable_nodes(spark):
    chain_exprs = "id AS node_id", "if(id % 50 > 0, id - 1, NULL) AS parent_id"
    forest = spark.range(20_000).selectExpr(*chain_exprs)
    materialized_dfs = []
    original_materialize = runtime.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    with mock.patch.object(runtime, "materialize", materialize_and_record):
        descendants = find_descendants(forest, forest.filter("node_id = 42"))
    assert descendants.count() == sum(df.count() for df in materialized_dfs) == 8
