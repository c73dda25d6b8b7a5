"""Test that skew-handling operators return exact results and that physical plans scale to large inputs."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan
from tillvoice.operators.components import connected_components
from tillvoice.operators.language import LanguageDetector, build_profiles
from tillvoice.operators.skew import (
    SLICE_COLUMN,
    lookup_join,
    running_total,
    salted_lookup_join,
    assign_range_slices,
)
from tillvoice.operators.texts import distinct_texts
from tillvoice.plans import enrichment, intake, loading, quality, reports
from tillvoice.reports.baskets import product_affinity
from tillvoice.reports.sales import rollup
from tillvoice.sources.datasets import Datasets


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 500)
    return spark.range(40_000, numPartitions=8).select(
        "id", key.alias("key"), (F.hash("id") % 9).alias("amount")
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(lopsided, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.filter("key is null and count = 20000").count() == 20_000


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    lopsided, like_a_cluster
):
    key_counts_df = lopsided.groupBy("key").agg(F.count("*").alias("copies"))
    lookup_df = key_counts_df.filter("key is null or key > 10")
    joined_df = salted_lookup_join(lopsided, lookup_df, ["key"], key_counts_df)
    assert_same_rows(joined_df, lookup_join(lopsided, lookup_df, ["key"]))
    assert max(joined_df.rdd.glom().map(len).collect()) < 10_000


def test_range_slices_split_hot_key(lopsided, like_a_cluster):
    slice_counts_df = (
        assign_range_slices(lopsided, ["key"], "id").groupBy(SLICE_COLUMN).count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 10_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_matches_window_sum(lopsided, like_a_cluster, keys):
    window = Window.partitionBy(*keys)
    expected_columns = {
        "running_total": F.sum("amount").over(window.orderBy(F.desc("id"))),
        "group_total": F.sum("amount").over(window),
    }
    assert_same_rows(
        running_total(lopsided, keys, F.desc("id"), "amount"),
        lopsided.withColumns(expected_columns),
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 1000)
    chain = nodes[:600]
    star = nodes[600:990]
    ring = nodes[990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


def test_oversized_basket_is_counted_without_enumerating_pairs(spark):
    large_basket_df = spark.range(30_000).select(
        F.lit("caterer"), F.format_string("p%05d", "id")
    )
    small_baskets_df = spark.createDataFrame(
        [("ana", "p00001"), ("ana", "p29999"), ("bo", "p00001")],
        "username string, product string",
    )
    pairs_df = product_affinity(
        small_baskets_df.union(large_basket_df).withColumn(
            "sale_date", F.lit(date(2025, 1, 1))
        )
    )
    assert pairs_df.collect() == [("p00001", "p29999", 2, 3, 2, 1.0)]


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_rollup_scales_partitions_with_input_and_distributes_guest_account(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr("tillvoice.reports.sales.SALES_PER_TASK", 100)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    sales_df = spark.range(100 * num_tasks).selectExpr(
        "if(id % 2 = 0, 'guest', string(nullif(id % 37, 0))) AS username",
        "date_add(DATE '2025-01-01', int(nullif(id % 11, 0)) * 30) AS sale_date",
        "string(nullif(id % 3, 0)) AS country",
        "string(nullif(id % 13, 0)) AS product",
        "CAST(nullif(id % 7, 0) / 4 AS DECIMAL(10, 2)) AS total_amount",
    )
    cube = sales_df.withColumn("quarter", F.trunc("sale_date", "quarter")).cube(
        "quarter", "country", "product"
    )
    expected_df = cube.agg(
        F.lit(["qcp", "qc", "qp", "q", "cp", "c", "p", "all"])[F.grouping_id()].alias(
            "level"
        ),
        F.count("*").alias("sale_count"),
        F.zeroifnull(F.sum("total_amount")).alias("revenue"),
        F.count_distinct("username").alias("buyers"),
    )
    totals_df = rollup(sales_df)
    assert re.search(
        rf"hashpartitioning\(username#\d+, product#\d+, {num_tasks}\)",
        get_final_plan(totals_df),
    )
    assert_same_rows(totals_df, expected_df)


@pytest.mark.parametrize(
    "query",
    [
        enrichment.lexicon_sentiment,
        intake.intake_rejects,
        loading.sales_csv_scan,
        loading.sales_load_faults,
        quality.validation_failed_rows,
        reports.feedback_by_product,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, odd_folder, query):
    assert "ShuffleQueryStage" not in get_final_plan(query(spark, odd_folder))


def test_language_detection_shuffles_texts_once_and_never_shuffles_tokens(
    spark, odd_folder
):
    datasets = Datasets(spark, odd_folder)
    detector = LanguageDetector(build_profiles(datasets["language_samples"]))
    plan = get_final_plan(detector.detect(distinct_texts(datasets["feedback_curated"])))
    assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 1
    assert "hashpartitioning(token" not in get_final_plan(
        enrichment.detect_language(spark, odd_folder)
    )


def test_review_sample_applies_group_limit_before_shuffle(spark, odd_folder):
    plan = get_final_plan(reports.feedback_review_sample(spark, odd_folder))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_daily_checks_scan_each_table_once_with_column_pruning(spark, odd_folder):
    plan = get_final_plan(quality.daily_quality_checks(spark, odd_folder))
    assert [
        line.rpartition("ReadSchema: ")[2]
        for line in plan.splitlines()
        if "FileScan" in line
    ] == [
        "struct<sale_date:date,quantity:int>",
        "struct<feedback_date:date,comment:string>",
    ]
