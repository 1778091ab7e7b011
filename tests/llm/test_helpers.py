"""Tests for the helpers shared by several corpus operators."""

import operator
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, spark_partition_id, struct

from loanlens.llm import batches, quantiles
from loanlens.llm.boosting import BoostedTrees
from loanlens.llm.calibration import best_threshold, fit_sigmoid, sigmoid
from loanlens.llm.columns import AliasedFrame, prefix_scan
from loanlens.llm.components import find_connected_components, build_spanning_edges
from loanlens.llm.joins import join_lookup_table, with_group_min
from tests.comparing import assert_same_rows, get_final_plan


def test_prefix_scan_computes_cumulative_sums(spark):
    numbers = F.slice(sequence(lit(1), lit(40)), 1, col("id").cast("int"))
    sums = spark.range(35).select(prefix_scan(numbers, operator.add)).collect()
    assert [row[0] for row in sums] == [
        list(accumulate(range(1, n + 1))) for n in range(35)
    ]


def test_restore_overwrites_columns_case_insensitively(spark):
    aliased = AliasedFrame(spark.sql("SELECT 1 AS Score, 2 AS `a.b`, 3 AS given_0"))
    restored_df = aliased.restore(
        aliased.rows.withColumn("score", aliased["a.b"] * 10), "score"
    )
    assert restored_df.first().asDict() == {"a.b": 2, "given_0": 3, "score": 20}
    with pytest.raises(ValueError, match="no column text"):
        aliased.name("text")


def test_batches_are_split_by_text_size(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 10)
    batch = pa.record_batch({"text": ["12345", None, "123456", "x" * 50, "", "1"]})
    slices = batches.split_batches_by_text_size([batch, batch.slice(0, 0)], "text")
    assert [len(part) for part in slices] == [3, 1, 2]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_table_is_broadcast_only_within_size_limit(spark, set_conf, limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(50).withColumn("k", col("id") % 3)
    joined_df = join_lookup_table(
        df, spark.range(2).selectExpr("id AS k", "id + 10 AS v"), "k", "id", limit
    )
    assert ("Broadcast" in get_final_plan(joined_df)) == bool(limit)
    assert_same_rows(
        joined_df.collect(), [(n % 3, n, [10, 11, None][n % 3]) for n in range(50)]
    )


def test_group_min_spreads_skewed_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = with_group_min(spark.range(5, 2005).withColumn("k", col("id") < 0), "k", "id")
    partition_counts = df.groupBy("least", spark_partition_id()).count().collect()
    assert {row.least for row in partition_counts} == {5}
    assert max(row["count"] for row in partition_counts) < 1100


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    expected = [(node, -60) for node in range(-59, 60)]
    expected += [(node, 500) for node in [*range(501, 800), 900]]
    assert build_spanning_edges(np.array(edges)).tolist() == [
        list(edge) for edge in expected
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges * 2)), names=["a", "b"]))
    assert_same_rows(find_connected_components(edges_df).collect(), expected)


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 2, 1700)]
    )
    df = spark.createDataFrame(pa.table({"part": np.arange(2000) % 7, "value": values}))
    sketches = quantiles.build_sketches(
        df.withColumn("whole", lit(0)), ["whole", "part"], "value"
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(
        quantiles.merge(sketches, ["whole"]), ["whole"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates["count"] == 2000
    assert estimates[2:] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_fit_sigmoid_recovers_parameters_and_handles_degenerate_data():
    scores = np.linspace(-3, 3, 13)
    positives = 10_000 * sigmoid(2 * scores - 1)
    assert fit_sigmoid(scores, positives, 10_000 - positives) == pytest.approx(
        (2, -1), abs=0.01
    )
    assert 0 < fit_sigmoid(scores, 1.0 * (scores > 0), 1.0 * (scores < 0))[0] < 10
    assert fit_sigmoid(*np.empty((3, 0)), prior=(1, -2)) == pytest.approx((1, -2))


def test_higher_recall_weight_lowers_threshold():
    probabilities = np.repeat([0.05, 0.3, 0.9], 10)
    labels = np.concatenate([np.arange(10) < count for count in (0, 3, 9)])
    assert (
        0.05
        < best_threshold(probabilities, labels, 3)
        <= 0.3
        < best_threshold(probabilities, labels, 0.5)
    )


def test_boosted_trees_learn_interaction_and_compile_to_equivalent_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 2)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    model = BoostedTrees.fit(["a", "b"], features[:400], labels[:400], trees=10)
    assert ((model.margins(features[400:]) > 0) == labels[400:]).all()
    df = spark.createDataFrame(pa.table(list(features.T), names=["a", "b"]))
    margins = (
        df.select(struct("a", "b").alias("x")).selectExpr(model.sql("x")).collect()
    )
    assert [row[0] for row in margins] == pytest.approx(model.margins(features))
