"""Tests for performance and reliability on a cluster: query plans, salting and lineage."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    size,
    spark_partition_id,
)

from linkrank import Graph
from linkrank.operators import skew
from linkrank.operators.hosts import edges_with_hosts
from linkrank.operators.ordering import (
    top_per_group,
    with_group_positions,
    with_positions,
    with_running_totals,
)
from linkrank.operators.pagerank import next_rank, pagerank
from linkrank.operators.routes import LOOP_SETTINGS, iterate, open_routes, chain_steps
from linkrank.operators.skew import HOT_KEY_SETTING, find_hot_keys, salted_join
from linkrank.scratch import checkpoint, get_checkpoint_root, scratch_scope, stage
from linkrank.session import temporary_settings
from linkrank.sources import files
from linkrank.sources.crawl import Crawl
from tests.brute_force import SmallGraph
from tests.comparison import assert_rows_equal, collect_by_id, collect_tuples
from tests.graphs import MIXED_EDGES, make_graph, table


@pytest.fixture
def many_ranges(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_each_iteration_shuffles_once_and_reads_cached_edges(spark, plan_of):
    with open_routes(make_graph(spark, MIXED_EDGES)) as routes:
        step = routes.step(next_rank())
        state = iterate(routes.ids.withColumn("rank", lit(0.15)), step, 1)
        plan = plan_of(chain_steps(state, step, 4))
    assert plan.count("ENSURE_REQUIREMENTS") == 4
    assert plan.count("InMemoryTableScan") == 4
    assert plan.count("partial_sum") == 4
    assert "Broadcast" not in plan and "Python" not in plan


def test_pagerank_truncates_lineage(spark, plan_of):
    assert "Join" not in plan_of(pagerank(make_graph(spark, MIXED_EDGES), 2))


def test_clearing_edge_cache_does_not_change_ranks(spark):
    with open_routes(make_graph(spark, MIXED_EDGES)) as routes:
        step = routes.step(next_rank())
        ranks = iterate(routes.ids.withColumn("rank", lit(0.15)), step, 2)
        spark.catalog.clearCache()
        ranks = iterate(ranks, step, 2)
    assert_rows_equal(ranks, SmallGraph(MIXED_EDGES).pagerank(4).items())


def test_open_routes_restores_config_and_unpersists_on_failure(spark):
    keys = [*LOOP_SETTINGS, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key) for key in keys]
    with pytest.raises(KeyError), open_routes(make_graph(spark, MIXED_EDGES)) as routes:
        raise KeyError
    assert [spark.conf.get(key) for key in keys] == original_values
    assert not routes.lists.is_cached


@pytest.mark.parametrize(("src", "dst"), [("0L", "id"), ("id", "0L"), ("0L", "1L")])
def test_hot_key_edges_are_balanced_across_partitions(spark, src, dst):
    skewed = spark.range(2000).selectExpr(f"{src} AS src", f"{dst} AS dst")
    uniform = spark.range(4000).selectExpr("id % 1999 AS src", "id * 7 % 1999 AS dst")
    with (
        temporary_settings(spark, {HOT_KEY_SETTING: "50"}),
        open_routes(Graph.from_edges(skewed.union(uniform)), both_ways=True) as routes,
    ):
        lengths = collect_tuples(
            routes.lists.select(spark_partition_id(), size("targets"))
        )
    loads = [
        sum(n for part, n in lengths if part == p)
        for p in {part for part, _ in lengths}
    ]
    assert max(n for _, n in lengths) < 100
    assert max(loads) < 1.2 * min(loads)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, salting, how):
    keys = [1] * 40 + [2] * 9 + [3, 4] + [None] * 9
    left = table(
        spark, "key long, n long", [(key, n % 20) for n, key in enumerate(keys)]
    )
    right = table(
        spark, "key long, tag string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert_rows_equal(
        salted_join(left, right, "key", how),
        collect_tuples(left.join(right, "key", how)),
    )


def test_hot_keys_beyond_broadcast_limit_are_salted(spark, salting, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 2)
    df = spark.range(201).selectExpr("id", "id div 20 AS key")
    salt_plan = find_hot_keys(df, "key")
    is_salted = (
        salt_plan.split(df, "id").groupBy("key").agg(count_distinct("_shard") > 1)
    )
    assert_rows_equal(is_salted, [(key, key < 10) for key in range(11)])
    assert (salt_plan.hot(df).count(), salt_plan.cold(df).count()) == (200, 1)
    assert salt_plan.join(df, spark.range(11).toDF("key")).count() == 201


def test_duplicate_links_are_aggregated_before_host_join(spark):
    links = (
        spark.range(6000)
        .selectExpr("greatest(id, 1999) AS src")
        .withColumn("dst", lit(1))
    )
    hosts = spark.range(6000).selectExpr("id", "string(id % 3) AS host")
    joined = edges_with_hosts(Graph.from_edges(links), hosts)
    assert collect_tuples(joined.agg(count("*"), F.sum("copies"))) == [(4001, 6000)]


def test_positions_and_running_totals_span_partitions(spark, many_ranges, plan_of):
    df = spark.range(1, 501).repartition(7)
    numbered = with_positions(df, [desc("id")])
    assert collect_tuples(numbered) == [
        (501 - position, position) for position in range(1, 501)
    ]
    running_totals, grand_totals = with_running_totals(df, ["id"], total=col("id"))
    assert collect_by_id(running_totals, "total") == dict(
        enumerate(accumulate(range(1, 501)), 1)
    )
    assert grand_totals == {"total": 125250}
    assert "SinglePartition" not in plan_of(numbered) + plan_of(running_totals)


def test_group_positions_span_partitions(spark, many_ranges):
    df = spark.range(500).withColumn("group", (col("id") >= 10).cast("int"))
    positions = collect_by_id(with_group_positions(df, "group", ["id"]), "position")
    assert positions == {n: n + 1 if n < 10 else n - 9 for n in range(500)}


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_per_group(spark.range(99).selectExpr("id", "id % 3 AS g"), ["g"], ["id"], 2)
    )
    assert "2, Partial" in plan.partition("Exchange")[2]


def test_degrees_plan_prunes_name_and_label_columns(spark, crawl_folder, plan_of):
    plan = plan_of(Crawl(spark, crawl_folder("tricky")).graph().degrees())
    assert "name" not in plan and "label" not in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert plan.count("Exchange") == 1


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_root(spark).partition(":")[2] in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    (unscoped_file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert files.glob_paths(spark, unscoped_file) and not files.glob_paths(
        spark, scoped_file
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
