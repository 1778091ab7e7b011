"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from loanlens.operators import joins, markov, skew
from loanlens.operators.date_filters import filter_incremental, filter_by_lookback
from loanlens.operators.joins import lookup_join
from loanlens.operators.previous_row import with_previous, with_previous_in_slices
from loanlens.operators.ranking import max_row_per_key, top_n_per_key
from loanlens.operators.running import cumulative_counts
from loanlens.operators.sessions import sessionize
from tests.comparing import assert_same_rows, column, get_final_plan


def create_df(spark, column_names, rows):
    columns = dict(zip(column_names.split(), map(list, zip(*rows))))
    schema = pa.table(columns).schema
    spark_types = {
        pa.int64(): "long",
        pa.float64(): "double",
        pa.date32(): "date",
        pa.string(): "string",
    }
    ddl_schema = ", ".join(
        f"{f.name} {spark_types.get(f.type, 'timestamp_ntz')}" for f in schema
    )
    return spark.createDataFrame(pa.table(columns), ddl_schema)


def test_max_row_per_key_takes_all_columns_from_same_row(spark):
    df = create_df(
        spark, "k a b", [("x", 2, None), ("x", 1, 9), ("y", None, 1), ("y", None, 2)]
    )
    max_rows_df = max_row_per_key(df, ["k"], ["a", "b"], n=F.count("*"))
    assert_same_rows(max_rows_df.collect(), [("x", 2, None, 2), ("y", None, 2, 2)])


def test_top_n_per_key_rejects_n_above_window_group_limit(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_key(spark.range(1), ["id"], ["id"], 10**6, "place")


def test_lookup_join_is_null_safe(spark):
    df = create_df(spark, "k", [("a",), (None,)])
    lookup_df = create_df(spark, "k v", [(None, 1), ("b", 2)])
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], "left").collect(), [("a", None), (None, 1)]
    )


@pytest.mark.parametrize("count", [10, 1000])
def test_broadcast_if_small_respects_size_threshold(
    spark, set_conf, monkeypatch, count
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    matched_df = spark.range(5000).join(
        joins.broadcast_if_small(spark.range(count)), "id", "left_semi"
    )
    assert ("Broadcast" in get_final_plan(matched_df)) == (count == 10)
    assert matched_df.count() == count


@pytest.mark.parametrize("operator", [with_previous, with_previous_in_slices])
def test_previous_row_handles_duplicates_and_nulls(spark, operator):
    rng = Random(1)
    rows = [
        (rng.choice("aab"), rng.randrange(30), rng.choice([None, 1, 2]))
        for _ in range(400)
    ]
    rows += [("a", 15, 1)] * 300 + [("c", 0, None)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (*r[:2], r[2] or 0)), lambda r: r[0]
    ):
        first, *rest = group_rows = list(group)
        expected.append((*first, False, None))
        expected += [
            (*row, True, previous[2]) for previous, row in zip(group_rows, rest)
        ]

    lagged_df = operator(
        create_df(spark, "k t v", rows).repartition(6), ["k"], ["t", "v"], ["v"]
    )
    actual_df = lagged_df.select(
        "k", "t", "v", col("previous").isNotNull(), "previous.v"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_with_previous_in_slices_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(6000, numPartitions=6).select(
        lit("a").alias("k"), lit(1).alias("v")
    )
    lagged_df = with_previous_in_slices(duplicates_df, ["k"], ["v"], ["v"])
    rows = lagged_df.withColumn("task", spark_partition_id()).collect()
    assert [row.previous for row in rows].count(None) == 1
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_find_hot_keys_respects_row_threshold(spark):
    df = spark.range(90_000).select(when(col("id") % 3 == 0, -1).otherwise(col("id")))
    df = df.toDF("k")
    assert column(skew.find_hot_keys(df, "k", 10_000), "k") == [-1]
    assert skew.find_hot_keys(df, "k", 60_000) is None


def test_find_hot_keys_detects_many_keys_without_false_positives(spark):
    df = spark.range(9000).union(spark.range(3000))
    assert column(skew.find_hot_keys(df, "id", 2), "id") == list(range(3000))


def test_cumulative_counts_across_blocks(spark):
    rng = Random(2)
    values = [None, 0, -1, 1, *(rng.randrange(-(10**6), 10**6) for _ in range(150))]
    rows = [(rng.choice(["a", None]), rng.choice(values)) for _ in range(600)]
    non_null_rows = [row for row in rows if row[1] is not None]
    expected = [
        (
            group,
            value,
            non_null_rows.count((group, value)),
            sum(g == group and v < value for g, v in non_null_rows),
            sum(g == group for g, _ in non_null_rows),
        )
        for group, value in set(non_null_rows)
    ]
    counts_df = cumulative_counts(
        create_df(spark, "g v", rows), ["g"], "v", n=F.count("*")
    )
    assert_same_rows(counts_df.collect(), expected)


def test_sessionize_merges_intervals_within_inclusive_gap(spark):
    def to_timestamp(seconds):
        return datetime(1969, 12, 31, 23, 59) + timedelta(seconds=seconds)

    sessions = {
        (0, 20): [(0, 0), (10, 10), (20, 20)],
        (31, 110): [(31, 100), (45, 45), (75, 76), (110, 110)],
        (121, 121): [(121, 121), (121, 121)],
    }
    rows = [
        ("k", to_timestamp(start), to_timestamp(end))
        for intervals in sessions.values()
        for start, end in intervals
    ]
    sessions_df = sessionize(
        create_df(spark, "k start end", rows), "k", "start", "end", 10_000_000
    )
    expected = [
        ("k", *map(to_timestamp, bounds))
        for bounds, intervals in sessions.items()
        for _ in intervals
    ]
    assert_same_rows(sessions_df.collect(), expected)


def evaluate(spark, expression):
    return np.array(spark.range(1).select(expression).first()[0])


def test_project_distributions_matches_matrix_powers(spark):
    counts = [[3.0, 1.0, 0.0, 4.0], [0.0] * 4, [1.0] * 4, [5.0, 0.0, 5.0, 0.0]]
    matrix = np.array(
        [[0.375, 0.125, 0, 0.5], [0, 1, 0, 0], [0, 0, 1, 0], [0.5, 0, 0.5, 0]]
    )
    initial = [10.0, 0.0, 2.0, 5.0]
    distributions = markov.project_distributions(
        lit(initial), markov.transition_matrix(lit(counts), absorbing=2), 4
    )
    expected = [initial @ np.linalg.matrix_power(matrix, step) for step in range(5)]
    assert evaluate(spark, distributions) == pytest.approx(np.array(expected))


def test_absorption_probabilities_with_closed_class_and_near_absorbing_state(spark):
    matrix = [
        [1.0, 0.0, 0.0, 0.0, 0.0],
        [1e-15, 1 - 4e-15, 1e-15, 0.0, 2e-15],
        [0.0, 0.0, 0.0, 1.0, 0.0],
        [0.0, 0.0, 0.5, 0.5, 0.0],
        [0.0, 0.0, 0.0, 0.0, 1.0],
    ]
    probabilities = markov.absorption_probabilities(
        lit(matrix), passing=[1, 2, 3], goal=4, escape=0
    )
    assert evaluate(spark, probabilities)[1:4] == pytest.approx([0.5, 0, 0])


DAYS = [
    date(2025, 2, 27),
    date(2025, 2, 28),
    date(2025, 3, 2),
    date(2025, 5, 28),
    date(2025, 6, 9),
]


@pytest.mark.parametrize(("days", "first"), [(None, 2), (0, 2), (3, 3), (92, 1)])
def test_filter_by_lookback_includes_start_date_and_future_dates(spark, days, first):
    df = create_df(spark, "d", zip([*DAYS, None]))
    assert (
        column(filter_by_lookback(df, "d", date(2025, 5, 31), days), "d")
        == DAYS[first:]
    )


def test_filter_incremental_uses_target_high_watermark(spark):
    source_df = create_df(spark, "d", zip([*DAYS, None]))
    target_df = create_df(spark, "d", [(date(2025, 5, 31),)])
    assert (
        column(filter_incremental(source_df, target_df, "d", months=3), "d") == DAYS[1:]
    )
    assert (
        column(filter_incremental(source_df, target_df, "d", days=3), "d") == DAYS[3:]
    )
    assert column(
        filter_incremental(source_df, target_df.limit(0), "d", days=3), "d"
    ) == [None, *DAYS]
