"""Tests for operators on synthetic data, with a focus on data skew."""

import json
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.warehouse import assert_rows, collect_rows
from treemill.frames import local_frame, repartition_if_small
from treemill.functions.keys import interleaved_id
from treemill.operators.extract import shred
from treemill.operators.inference import infer_layout
from treemill.operators.joins import fits_broadcast, join_lookup, join_skewed
from treemill.operators.nodes import unnest_records
from treemill.operators.profile import frequent_values
from treemill.operators.quality import check_rules
from treemill.operators.reshape import flatten_structs
from treemill.operators.running_total import with_exclusive_running_total
from treemill.operators.versions import classify_duplicates
from treemill.plans.layout import REST_FIELD, Layout
from treemill.plans.mapping import TableSpec
from treemill.plans.rules import Rule
from treemill.session import scoped_settings


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to simulate large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


def even_keys(spark):
    return spark.range(0, 30_000, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = skewed_rows(spark)
    right = even_keys(spark).union(even_keys(spark).filter("key < 9"))
    expected = collect_rows(left.join(right, "key", how))
    assert_rows(join_skewed(left, right, ["key"], "id", how), expected)


def test_salted_join_spreads_hot_keys_across_partitions(spark, as_if_large):
    joined_df = join_skewed(
        skewed_rows(spark), even_keys(spark), ["key"], "id", costly=True
    )
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("value")
    )
    assert max(row_count for _, row_count, _ in collect_rows(counts_df)) < 30_000 / 4


@pytest.mark.parametrize(("keys", "is_salted"), [(50, False), (10**7, True)])
def test_join_lookup_broadcasts_only_small_tables(
    spark, as_if_large, capsys, keys, is_salted
):
    join_lookup(
        skewed_rows(spark), spark.range(keys).toDF("key"), "key", "id"
    ).explain()
    assert ("salt" in capsys.readouterr().out) == is_salted


@pytest.mark.parametrize(
    ("limit", "fits"), [("-1", False), ("7k", False), ("1MB", True)]
)
def test_fits_broadcast_respects_session_threshold(spark, limit, fits):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(1000)) == fits


def test_classify_duplicates_handles_hot_key(spark, as_if_large):
    records_df = spark.range(3000).selectExpr(
        "id AS record_id",
        "timestamp_seconds(id) AS received_at",
        "if(id < 2000, 0, id) AS order_id",
        "least(id, 999) AS content_hash",
    )
    revised_rows = [(n, 0, 0, None, "revised") for n in range(1, 1000)]
    resent_rows = [(n, 0, 0, 999, "resent") for n in range(1000, 2000)]
    assert_rows(classify_duplicates(records_df, "order_id"), revised_rows + resent_rows)


def test_interleaved_ids_are_contiguous_for_balanced_partitions(spark):
    assert_rows(
        spark.range(100, numPartitions=4).select(interleaved_id(4)), zip(range(100))
    )


def test_running_total_accumulates_across_partitions(spark, as_if_large):
    df = (
        spark.range(5000)
        .selectExpr("id * id AS key", "id % 7 AS amount")
        .repartition(5)
    )
    totals = accumulate((n % 7 for n in range(5000)), initial=0)
    expected = [(n * n, n % 7, total) for n, total in zip(range(5000), totals)]
    assert_rows(with_exclusive_running_total(df, "key", "amount", "before"), expected)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 50 = 0, -1, nullif(id, id - id % 10 + 1)) k"
    )
    counts = {
        key: count
        for _, key, _, count in collect_rows(frequent_values({"t": df}, 0.015))
    }
    assert counts == {"-1": pytest.approx(12_000, abs=600), None: 60_000}


def test_repartition_if_small_skips_large_table(spark):
    df = spark.range(10**12)
    assert repartition_if_small(df) is df


def test_invalid_rule_does_not_block_other_rules(spark):
    tables = {
        "child": local_frame(
            spark, [(1, "a"), (1, "a"), (2, "b"), (None, None)], "p int, s string"
        ),
        "parent": local_frame(spark, [(1,), (None,)], "id bigint"),
    }
    rules = [
        Rule("child", "linked", "found_in", "p", "parent", "id"),
        Rule("child", "once", "unique", "s"),
        Rule("child", "above_zero", "positive", "p"),
        Rule("child", "no_column", "filled", "gone"),
        Rule("child", "no_check", "sorted", "p"),
        Rule("gone", "no_table", "filled", "p"),
    ]
    results_df = check_rules(tables, rules).select(
        "rule_name", "bad_rows", "total_rows", "passed"
    )
    evaluated_rows = [
        ("linked", 2, 4, False),
        ("once", 1, 4, False),
        ("above_zero", 1, 4, False),
    ]
    assert_rows(
        results_df,
        evaluated_rows + [(rule.name, None, None, False) for rule in rules[3:]],
    )


def test_flatten_structs_handles_arbitrary_schema_and_separator(spark):
    nested_df = spark.sql(
        "SELECT struct(1 AS `x.y`, struct(array(2) AS z) AS b) AS a, 3 AS `a/x.y`"
    )
    flat_df = flatten_structs(nested_df, "/")
    assert flat_df.first().asDict() == {"a/x.y": 1, "a/b/z": [2], "a/x.y_": 3}


def test_audit_column_shadows_element_with_same_name(spark):
    schema = "record_id bigint, record_xml string"
    records_df = local_frame(
        spark, [(5, "<R><record_id>x</record_id><a>1</a></R>")], schema
    )
    layout = Layout.of("R", {"record_id": "string", "a": "int"})
    assert_rows(
        shred(records_df, layout, TableSpec("t", {"id": "record_id", "a": "a"})),
        [(5, 1)],
    )


def test_unnest_and_shred_handle_deeply_nested_records(spark):
    depth = 600
    xml = "<R><C>" * depth + '<R ID="core"/>' + "</C></R>" * depth
    records_df = local_frame(spark, [(1, xml)], "record_id bigint, record_xml string")
    entries_df = unnest_records(records_df, "R", "C", {"entry_id": "@ID"})
    expected = [
        (n, "core" if n == depth else None, depth - n) for n in range(depth + 1)
    ]
    assert_rows(entries_df.select("depth", "entry_id", "descendant_count"), expected)
    rest_df = shred(
        records_df, infer_layout(records_df, "R"), TableSpec("t", {"rest": REST_FIELD})
    )
    assert json.loads(rest_df.first().rest) == {"/C/R" * depth + "/@ID": ["core"]}
