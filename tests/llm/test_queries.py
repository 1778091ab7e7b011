"""Tests for the corpus queries on the sample tables."""

import hashlib
import os
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanlens.llm import definitions, queries
from tests.comparing import assert_matches_sql
from tests.llm.corpus import collect_by_doc_id, sha256
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_simhash import fingerprint_by_definition


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, definitions.LINE_DEDUP_SQL),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_deduplication_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    assert any(row[2] for row in connection.sql(sql).fetchall())
    assert_matches_sql(query(spark, medium_dir), connection, sql)


def test_pii_counts_and_digests_match_reference(spark, small_dir):
    rows = collect_by_doc_id(queries.personal_data(spark, small_dir))
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        row = rows[doc_id]
        assert (sum(row[1:5]), row.base_sha256) == (len(spans), sha256(",".join(spans)))
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_secret_counts_and_digests_match_spans(spark, medium_dir):
    rows = queries.secret_findings(spark, medium_dir).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.base_sha256 == sha256(row.spans)
        assert row[1:4] == tuple(map(row.spans.count, ("assign", "access", "hex")))


def test_source_mix_meets_targets_within_tolerance(spark, medium_dir):
    source_by_id = read_column_by_id(medium_dir, "documents", "source")
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_dir).collect():
        rows_by_source[source_by_id.pop(row.doc_id)].append(row)
    assert not source_by_id
    for rows in rows_by_source.values():
        assert (
            abs(sum(r.taken for r in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    fingerprints = dict(
        queries.simhash_groups(spark, small_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert fingerprints == {
        n: f"{fingerprint_by_definition(text):016x}" for n, text in texts.items()
    }


def test_toxicity_f1_on_held_out_labels(spark, large_dir):
    rows = collect_by_doc_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in rows.items()
    )
    labels = read_column_by_id(large_dir, "labels", "toxic")
    y_true, y_pred = np.array(
        [(y, rows[n].predicted) for n, y in labels.items() if rows[n].held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85


def test_neighbour_recall(spark, large_dir):
    vectors_by_id = read_column_by_id(large_dir, "embeddings", "embedding")
    vectors = np.array([vectors_by_id[vec_id] for vec_id in range(len(vectors_by_id))])
    query_ids = range(0, len(vectors), 100)
    rankings = {
        q: np.linalg.norm(vectors - vectors[q], axis=1).argsort() for q in query_ids
    }
    exact = {(q, neighbour) for q in query_ids for neighbour in rankings[q][1:11]}
    result_df = queries.nearest_neighbours(spark, large_dir)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())
    assert len(
        exact & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) >= 0.95 * len(exact)


def test_token_counts_and_digests_match_reference_tokenizer(spark, medium_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    rows = collect_by_doc_id(queries.bpe_round_trip(spark, medium_dir))
    for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items():
        ids = np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        assert rows[doc_id][1:] == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            sha256(text),
        )


def test_quality_predictions_match_labels(spark, large_dir):
    rows = collect_by_doc_id(queries.quality_rules(spark, large_dir))
    labels = read_column_by_id(large_dir, "labels", "quality")
    for label in (0, 1):
        predictions = [
            rows[n].kept
            for n, y in labels.items()
            if y == label and not rows[n].base_failed
        ]
        assert predictions.count(bool(label)) >= 0.99 * len(predictions)
