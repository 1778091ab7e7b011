"""Tests for graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import nn_descent
from loanlens.llm.graph_search import beam_search
from loanlens.llm.neighbours import NeighbourIndex, RecallTarget
from loanlens.llm.recall import find_exact_neighbours
from loanlens.storage import scratch
from tests.llm import corpus
from tests.measuring import measured

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def create_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


@pytest.fixture
def own_scratch(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: tmp_path.as_uri())
    return tmp_path / "loanlens"


def test_recall_for_unseen_queries_on_noise_and_tight_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))[np.arange(1200) % 12]
    vectors = np.vstack([rng.normal(size=(2400, 16)), rng.normal(centres, 0.02)])
    vectors = rng.permutation(vectors).astype(np.float32)
    index_vectors = vectors[100:].astype(float)
    query_vectors = vectors[:100].astype(float)
    df = create_embeddings_df(
        spark, [(-100 * i, vector) for i, vector in enumerate(index_vectors)]
    )
    index = NeighbourIndex.build(df, degree=12)
    result = index.search(
        create_embeddings_df(spark, enumerate(query_vectors, 1)), beam=48, target=None
    ).collect()

    distances = np.linalg.norm(query_vectors[:, None] - index_vectors, axis=2)
    exact = {
        (q, n) for q, ranking in enumerate(distances.argsort()) for n in ranking[:10]
    }
    pairs = [(row.query_id - 1, row.neighbour_id // -100) for row in result]
    assert len(pairs) == 1000 and len(exact & set(pairs)) >= 950
    assert [row.distance for row in result] == pytest.approx(
        [distances[p] for p in pairs], 1e-12
    )


def test_search_widens_beam_or_logs_missed_recall_target(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(1540, 32)).astype(np.float32)
    index_vectors = vectors[40:]
    query_vectors = vectors[:40]
    index = NeighbourIndex.build(
        create_embeddings_df(spark, enumerate(index_vectors)), degree=6, max_passes=1
    )
    rankings = np.linalg.norm(query_vectors[:, None] - index_vectors, axis=2).argsort()
    exact = {(q, n) for q, ranking in enumerate(rankings) for n in ranking[:10]}

    def measure_recall(target):
        queries_df = create_embeddings_df(spark, enumerate(query_vectors))
        result = index.search(
            queries_df, beam=22, target=target, skip_own_id=False
        ).collect()
        return len(exact & {(row.query_id, row.neighbour_id) for row in result}) / len(
            exact
        )

    assert measure_recall(RecallTarget(0.95)) >= 0.95 and "recall" not in caplog.text
    capped_beam_recall = measure_recall(RecallTarget(0.95, max_beam=22))
    assert (
        capped_beam_recall < 0.95
        and f"recall {capped_beam_recall:.3f} with a beam of 22" in caplog.text
    )


def test_exact_search_merges_batches_and_breaks_ties_by_id(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    nodes_df = (
        spark.range(40)
        .selectExpr("id AS node", "array(double(id)) AS vector")
        .repartition(4)
    )
    queries_df = nodes_df.filter("node IN (0, 20)").withColumnRenamed("node", "walker")
    result = sorted(find_exact_neighbours(nodes_df, queries_df, 3, audited=5).collect())
    assert result == [(0, 1), (0, 2), (0, 3), (20, 18), (20, 19), (20, 21)]
    assert find_exact_neighbours(nodes_df, queries_df, 3, audited=1).count() == 3


def test_duplicate_vectors_and_ties_are_ranked_by_id(spark):
    rows = [(n, [1, 1]) for n in range(10, 500)]
    rows += [(7, [1, 2]), (5, [2, 1]), (600, [2, 2]), (3, [9, 9])]
    df = create_embeddings_df(spark, rows)
    result_df = NeighbourIndex.build(df).search(
        df.filter("vec_id IN (11, 499, 600)"), k=3
    )
    ranked_ids = [
        row.neighbour_id for row in result_df.orderBy("query_id", "rank").collect()
    ]
    assert ranked_ids == [10, 12, 13, 10, 11, 12, 5, 7, 10]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1, 1])]
    rows += [(10, [3, 0]), (10, [3, 0]), (11, [0, 4]), (12, [3e38, 0])]
    df = corpus.with_conflicting_columns(create_embeddings_df(spark, rows))
    result = NeighbourIndex.build(df).search(df).orderBy("query_id", "rank").collect()
    expected = [
        (10, 1, 11),
        (10, 2, 12),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 10),
        (12, 2, 11),
    ]
    assert [row[:3] for row in result] == expected and result[0].distance == 5


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert NeighbourIndex.build(df).search(df).collect() == []


def test_beam_search_limits_shuffled_rows_and_retains_one_checkpoint(
    spark, own_scratch
):
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(7), "vector": list(np.c_[0.0:7])})
    )
    adjacency_df = nodes_df.selectExpr("node", "sequence(0L, 6L) AS links")
    queries_df = nodes_df.selectExpr(
        "node AS walker", "vector", "array(0L) AS frontier"
    )
    with measured(spark) as metrics:
        beams = beam_search(
            nodes_df, adjacency_df, queries_df, beam=14, blocks=7
        ).collect()
    expected = {q: sorted(range(7), key=lambda node: abs(node - q)) for q in range(7)}
    assert {row.walker: row.nodes for row in beams} == expected
    assert metrics.rows_shuffled < 7**3 + 50
    assert len(list(own_scratch.iterdir())) == 1


def test_batched_build_finds_nearest_neighbours_and_retains_one_graph(
    spark, own_scratch
):
    vectors = np.random.default_rng(2).normal(size=(200, 3)).astype(np.float32)
    nodes_df = create_embeddings_df(spark, enumerate(vectors)).toDF("node", "vector")
    build_options = {
        "degree": 8,
        "groups": 4,
        "blocks": 37,
        "max_passes": 2,
        "tolerance": 0,
    }
    adjacency = dict(nn_descent.build_knn_graph(nodes_df, **build_options).collect())
    nearest = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort()[:, 1]
    assert all(neighbour in adjacency[node] for node, neighbour in enumerate(nearest))
    stored_columns = [
        spark.read.parquet(str(path)).columns for path in own_scratch.iterdir()
    ]
    assert sum("distances" in columns for columns in stored_columns) == 1


def test_quantization_keeps_full_precision_only_for_small_neighbour_radius(spark):
    nodes_df = spark.sql(
        "SELECT *, array(1D, -0.3D) AS vector FROM VALUES (1L, 1D), (2L, 1e-6)"
    )
    quantized, full_precision = nn_descent.quantize_vectors(
        nodes_df.toDF("node", "radius", "vector")
    ).collect()
    assert quantized.vector is None and np.frombuffer(
        quantized.code, np.int8
    ).tolist() == [127, -38]
    assert full_precision.vector == [1, -0.3]
