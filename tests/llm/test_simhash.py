"""Tests for SimHash grouping and Hamming distance search against an all-pairs comparison."""

from itertools import combinations, product
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loanlens.llm import pigeonhole
from loanlens.llm.simhash import SimHashDedup
from tests.comparing import get_final_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)


def fingerprint_by_definition(text):
    tokens = words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_fingerprints_and_groups_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE", "two Words", "Two\n\twords ", "a b c d", "É", "é"]
    texts += [
        f"{generate_text(seed, 400)} {generate_text(100 + n, n)}"
        for seed in range(4)
        for n in range(12)
    ]
    expected = list(map(fingerprint_by_definition, texts))
    components = find_connected_components(
        len(texts), find_near_duplicate_pairs(expected, 2)
    )
    assert len(set(components)) < len(set(expected))
    rows = collect_by_doc_id(
        SimHashDedup().groups(create_docs_from_texts(spark, texts))
    )
    assert [rows[n].fingerprint % 2**64 for n in range(len(texts))] == expected
    assert [rows[n].component_id for n in range(len(texts))] == components


@pytest.mark.parametrize(
    ("distance", "options"),
    [(2, {"bucket_rows": 60}), (2, {"partitions": 2}), (4, {"partitions": 3})],
)
def test_hamming_search_is_exact_on_skewed_and_clustered_fingerprints(
    spark, distance, options
):
    rng, fingerprints = Random(distance), set()
    for centre in [rng.getrandbits(64) for _ in range(60)] + [1 << 63] * 40:
        for _ in range(8):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            )
    fingerprints = list(fingerprints | {rng.getrandbits(22) for _ in range(300)})
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    node_ids = {fingerprint: i for i, fingerprint in enumerate(signed.tolist())}
    edges = pigeonhole.find_near_duplicate_edges(df, distance, **options).collect()
    components = find_connected_components(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert components == find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        total_costs = {
            choice: query_costs[range(3), np.add(choice, 1)].sum()
            for choice in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 2)) < 0.5, 32) ^ (rng.random((2000, 64)) < 0.2)
    ) * 1.0
    partitions = pigeonhole.partition_bits_by_correlation(bits.T @ bits, 2000, 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_keeps_one_row_per_group_with_edge_cases_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 200_000)
    rows = [(n, text) for n in (*range(5, 300), 5, None)] + [
        (5, text.replace(" ", "\n"))
    ]
    rows += [(None, "alone", None, None), (400, None), (401, "")]
    rows += [(500, long_text), (501, long_text + " x")]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated_df = SimHashDedup().keep(docs)
    result = deduplicated_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in result] == [None, 5, 400, 500]
    assert (
        deduplicated_df.columns == docs.columns
        and corpus.preserves_conflicting_columns(result)
    )


def test_handles_empty_input(spark):
    assert SimHashDedup().groups(documents(spark, [])).collect() == []


def test_deduplication_shuffles_texts_once(spark, set_conf, small_dir):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(
        SimHashDedup().keep(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
