"""Tests for connected components against a brute-force reference, and for salted joins."""

import pytest

from tabcast.llm.components import connected_components
from tabcast.llm.frames import salted_left_join
from tabcast.llm.hot_keys import HotKeys
from tests.llm.support import reference_connected_components
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hub_links", [3, 1000])
def test_connected_components_handles_long_chains_and_hubs(table, hub_links):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 300)]
    edges += [(3, 2), (7, 7), (400, 400)]
    nodes_df = table("node bigint, id bigint", [(n, -n) for n in range(402)])
    expected = reference_connected_components(
        range(-401, 1), [(-a, -b) for a, b in edges]
    )
    result_df = connected_components(
        nodes_df, table("a bigint, b bigint", edges), hub_links
    )
    assert dict(collect_sorted_rows(result_df, "id", "component_id")) == expected


def test_salted_join_distributes_hot_key_across_partitions(spark, table):
    skewed_df = spark.range(8000).selectExpr("id", "CASE WHEN id > 0 THEN 1 END AS key")
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        joined_df = salted_left_join(
            skewed_df, table("key int, value int", [(1, 5)]), "key", "id"
        )
        partition_pdf = joined_df.selectExpr(
            "spark_partition_id() AS part", "value"
        ).toPandas()
    assert (len(partition_pdf), partition_pdf["value"].count()) == (8000, 7999)
    assert partition_pdf["part"].value_counts().max() < 8000 / 3


def test_hot_key_lookup_mitigates_skew_without_aqe(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        hot_keys = HotKeys.among(skewed_df.groupBy("key").count(), rows_per_share=50)
        joined_df = hot_keys.lookup(skewed_df, lookup_df, "key", "id")
        partition_pdf = joined_df.selectExpr(
            "spark_partition_id() AS part", "value"
        ).toPandas()
    assert hot_keys.shares == ((0, 60),)
    assert partition_pdf["part"].value_counts().max() < 2 * 9000 / 16
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_hot_key_count_is_capped_at_partition_count(spark):
    with settings(spark, FIXED_PARTITIONS_CONF):
        hot_keys = HotKeys.among(
            spark.range(1000).selectExpr("id", "id AS rows"), rows_per_share=1
        )
    assert [key for key, _ in hot_keys.shares] == list(range(999, 983, -1))
