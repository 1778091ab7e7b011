"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated before comparison. `pigeonhole` finds near-duplicate edges between the
distinct fingerprints, and `components` groups them into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanlens.llm.batches import configure_arrow_batch_size, encode_utf8
from loanlens.llm.columns import AliasedFrame, row_key
from loanlens.llm.components import find_connected_components
from loanlens.llm.joins import add_salt, with_group_min
from loanlens.llm.pigeonhole import bit_matrix, find_near_duplicate_edges
from loanlens.storage.scratch import materialize, transient_scratch

HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingles = map(
        b" ".join, zip(*(tokens[i:] for i in range(min(shingle_words, len(tokens)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    majority_bits = bit_matrix(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little"), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    A null text, or one with no words, has a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(doc, shingle_words) for doc in encode_utf8(texts)], pa.int64()
        )

    return simhash(text)


@dataclass(frozen=True)
class SimHashDedup:
    """Transitively groups documents whose fingerprints are within Hamming distance `max_distance`.

    Null and empty texts have a fingerprint of zero and are matched like any other. Long texts are
    not truncated. Duplicate rows belong to the same group. A row with a null id is grouped as
    usual, but represents its group only if all of the group's ids are null. Empty input produces
    empty output.
    """

    shingle_words: int = 3
    max_distance: int = 2
    id_col: str = "doc_id"
    text_col: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `fingerprint` and `component_id` (the smallest id in its group)."""
        fingerprints = self._fingerprinted(AliasedFrame(docs))
        with_min = with_group_min(self._portions(fingerprints), "root", "first")
        components = with_min.select(
            "portion.*", col("least.key.id").alias("component_id")
        )
        doc_id = col("key.id").alias(self.id_col)
        labelled = fingerprints.join(components, ["fingerprint", "salt"])
        return labelled.select(doc_id, "fingerprint", "component_id")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the row with the smallest id in each group.

        Ties are broken by content hash. All input columns are preserved regardless of their names.
        """
        aliased = AliasedFrame(docs)
        groups = self._portions(self._fingerprinted(aliased)).groupBy("root")
        canonical_keys = groups.agg(F.min("first")["key"].alias("key"))
        content_hash = xxhash64(to_json(struct(*aliased.rows.columns)))
        row_num = row_number().over(Window.partitionBy("key").orderBy(content_hash))
        deduplicated = (
            self._keyed(aliased).withColumn("copy", row_num).filter("copy = 1")
        )
        return aliased.restore(deduplicated.join(canonical_keys, "key", "left_semi"))

    def _keyed(self, aliased: AliasedFrame) -> DataFrame:
        return aliased.rows.withColumn(
            "key", row_key(aliased[self.id_col], aliased[self.text_col])
        )

    def _fingerprinted(self, aliased: AliasedFrame) -> DataFrame:
        configure_arrow_batch_size(aliased.rows.sparkSession)
        simhash = fingerprint(aliased[self.text_col], self.shingle_words).alias(
            "fingerprint"
        )
        return add_salt(materialize(self._keyed(aliased).select("key", simhash)), "key")

    def _portions(self, fingerprints: DataFrame) -> DataFrame:
        """Return the minimum sort key (`first`) and component `root` per (fingerprint, salt)."""
        with transient_scratch(fingerprints.sparkSession):
            distinct = materialize(fingerprints.select("fingerprint").distinct())
            roots = find_connected_components(
                find_near_duplicate_edges(distinct, self.max_distance)
            )
            roots = materialize(roots, lasting=True)
        sort_key = struct(col("key.id").isNull().alias("nameless"), "key")
        return (
            fingerprints.groupBy("fingerprint", "salt")
            .agg(F.min(sort_key).alias("first"))
            .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", coalesce("root", "fingerprint"))
            .select(struct("fingerprint", "salt").alias("portion"), "root", "first")
        )
