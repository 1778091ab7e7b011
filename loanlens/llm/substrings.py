"""Removal of repeated passages by fixed-block anchors.

Every text is cut into blocks of half a window, so any repeat of a whole window contains a block of
its first occurrence. The work has three steps:

1. The blocks are indexed by fingerprint, and every rolling window of a block's length probes them.
2. Each hit is extended to the left and right, into all the windows of full length around it. Those
   that also start at an earlier hit are repeats. Extensions are compared by sorting their hashes,
   never in pairs, so a passage with a million occurrences costs a million steps.
3. Overlapping extensions are chained into maximal repeats, which are cut out.

Texts are dealt into shards of bounded size once and stay there. Shards exchange only fingerprints,
as one array per bucket of the hash space, and name no fingerprint more than twice in an array.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from loanlens.llm.batches import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    repeat_per_element,
    run_start_mask,
    encode_utf8,
)
from loanlens.llm.columns import WHITESPACE, AliasedFrame
from loanlens.llm.joins import hash_bucket, shuffle_partitions

_PROBES_SCHEMA = "shard long, bucket long, blocks array<int>, probes array<int>"
_HITS_SCHEMA = "shard long, hits array<long>"
_EXTENSIONS_SCHEMA = (
    "shard long, bucket long, high array<int>, low array<long>, ids array<long>"
)
_REPEATS_SCHEMA = "shard long, bucket long, is_later array<boolean>"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
)

# Odd multipliers of two unrelated polynomial hashes over the hashes of words.
_ROUTING_BASE = 0x9E3779B97F4A7C15
_CHECKING_BASE = 0xC2B2AE3D27D4EB4F
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))


def _rolling_hashes(word_hashes: np.ndarray, length: int, base: int) -> np.ndarray:
    """For every position, the hash of the `length` words that start there."""
    padded = np.concatenate([word_hashes, np.zeros(length, np.uint64)])
    hashes = np.zeros_like(word_hashes)
    for offset in range(length):
        hashes *= np.uint64(base)
        hashes += padded[offset : offset + len(hashes)]
    return hashes


def _is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(wanted)).to_numpy(zero_copy_only=False)


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks the positions below `size` that lie less than `length` after one of `starts`."""
    opened = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    closed = np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(opened - closed)[:size] > 0


def _remove_word_spans(text: bytes, spans: np.ndarray) -> str:
    """The text without these ranges of words, each with the white space that follows it."""
    space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(space[:-1] & ~space[1:]), len(text))
    edges = [0, *word_starts[spans.ravel()], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(edges[::2], edges[1::2])
    ).decode()


def _match_probes(bucket: pa.Table) -> pa.Table:
    """The hits of each shard. A block always finds itself, so a hit takes a second probe."""
    probes = flatten_list_column(bucket["probes"])
    shards = repeat_per_element(bucket["shard"], bucket["probes"])
    indexed = _is_in(probes, flatten_list_column(bucket["blocks"]))
    probes, shards = probes[indexed], shards[indexed]
    _, which, counts = np.unique(probes, return_inverse=True, return_counts=True)
    hit = counts[which] > 1
    addresses = (
        probes[hit].view(np.uint32).astype(np.int64) | bucket["bucket"][0].as_py() << 32
    )
    present, sizes = np.unique(shards[hit], return_counts=True)
    by_shard = addresses[np.argsort(shards[hit], kind="stable")]
    return pa.table(
        {"shard": present, "hits": to_list_array(lengths_to_offsets(sizes), by_shard)}
    )


def _flag_duplicate_extensions(bucket: pa.Table) -> pa.Table:
    """For each extension, in the order sent, whether a document of smaller id holds it too."""
    high = flatten_list_column(bucket["high"])
    low = flatten_list_column(bucket["low"])
    order = np.lexsort((flatten_list_column(bucket["ids"]), low, high))
    is_later = np.empty(len(high), bool)
    is_later[order] = ~run_start_mask(high[order], low[order])
    offsets = lengths_to_offsets(pc.list_value_length(bucket["ids"]).to_numpy())
    return bucket.select(["shard", "bucket"]).append_column(
        "is_later", to_list_array(offsets, is_later)
    )


class _Shard:
    """The rows of a shard in order of precedence, with their words numbered straight through."""

    def __init__(self, rows: pa.Table, id_col: str, text_col: str) -> None:
        self.rows = rows.sort_by([(id_col, "ascending"), (text_col, "ascending")])
        self.number = rows["shard"][0].as_py()
        self.texts = encode_utf8(self.rows[text_col])
        self.ids = self.rows[id_col].cast(pa.int64())
        hashed = [
            np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
            for t in self.texts
        ]
        self.word_hashes = np.concatenate(hashed)
        self.lengths = np.array([len(text) for text in hashed])
        self.offsets = lengths_to_offsets(self.lengths)
        self.row_of = np.repeat(np.arange(len(hashed), dtype=np.int32), self.lengths)

    def places(self) -> np.ndarray:
        """For every word, its position in its own text."""
        return np.arange(len(self.row_of)) - self.offsets[self.row_of]

    def fits(self, length: int) -> np.ndarray:
        """Marks the words at which `length` words of one text with an id begin."""
        usable = np.where(self.ids.is_valid().to_numpy(), self.lengths, 0)
        return self.places() + length <= usable[self.row_of]


@dataclass(frozen=True)
class _ShardSearch:
    """The steps that tasks run on one shard at a time."""

    window: int
    buckets: int
    id_col: str
    text_col: str

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _addresses(self, shard: _Shard, length: int) -> np.ndarray:
        """For every position, a bucket in the high half and a fingerprint in the low half."""
        hashes = _rolling_hashes(shard.word_hashes, length, _ROUTING_BASE)
        return (hashes % np.uint64(self.buckets << 32)).view(np.int64)

    def index_and_probe(self, rows: pa.Table) -> pa.Table:
        """A shard's blocks and probes by bucket. Two equal probes say as much as any number."""
        shard = _Shard(rows, self.id_col, self.text_col)
        addresses = self._addresses(shard, self.block)
        fits = shard.fits(self.block)
        blocks = np.sort(addresses[fits & (shard.places() % self.block == 0)])
        blocks = blocks[run_start_mask(blocks)]
        probes = np.sort(addresses[fits])
        probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])
        buckets = (probes >> 32)[run_start_mask(probes >> 32)]
        columns = {"shard": np.full(len(buckets), shard.number), "bucket": buckets}
        for name, found in (("blocks", blocks), ("probes", probes)):
            offsets = np.append(np.searchsorted(found, buckets << 32), len(found))
            columns[name] = to_list_array(offsets, found.astype(np.int32))
        return pa.table(columns)

    def _extensions(self, shard: _Shard, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, address and check hash of the windows around hits, equal ones side by side."""
        anchors = _is_in(self._addresses(shard, self.block), hits) & shard.fits(
            self.block
        )
        around = _coverage_mask(
            np.flatnonzero(anchors) - self.block + 1, self.block, len(anchors)
        )
        starts = np.flatnonzero(around & shard.fits(self.window))
        high = self._addresses(shard, self.window)[starts]
        low = _rolling_hashes(
            shard.word_hashes.byteswap(), self.window, _CHECKING_BASE
        )[starts]
        order = np.lexsort((low, high))
        return starts[order], high[order], low[order].view(np.int64)

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """The first occurrence in this shard of every extension, by bucket."""
        shard = _Shard(rows, self.id_col, self.text_col)
        starts, high, low = self._extensions(shard, flatten_list_column(hits["hits"]))
        first = run_start_mask(high, low)
        starts = starts[first]
        high = high[first]
        low = low[first]
        buckets, counts = np.unique(high >> 32, return_counts=True)
        contents = {
            "high": high.astype(np.int32),
            "low": low,
            "ids": shard.ids.fill_null(0).to_numpy()[shard.row_of[starts]],
        }
        packed = {
            name: to_list_array(lengths_to_offsets(counts), values)
            for name, values in contents.items()
        }
        return pa.table(
            {"shard": np.full(len(buckets), shard.number), "bucket": buckets, **packed}
        )

    def remove(self, rows: pa.Table, findings: pa.Table) -> pa.Table:
        """Chain the repeats within this shard and those across shards, and cut them out."""
        shard = _Shard(rows, self.id_col, self.text_col)
        starts, high, low = self._extensions(
            shard, flatten_list_column(findings["hits"])
        )
        is_repeat = ~run_start_mask(high, low)
        is_repeat[~is_repeat] = flatten_list_column(
            findings.sort_by("bucket")["is_later"]
        )
        removed = _coverage_mask(starts[is_repeat], self.window, len(shard.row_of))
        n_removed = np.bincount(shard.row_of[removed], minlength=len(shard.texts))
        texts = shard.rows[self.text_col].to_pylist()
        spans = [np.empty((0, 2), np.int64)] * len(texts)
        for row in np.flatnonzero(n_removed):
            marks = removed[shard.offsets[row] : shard.offsets[row + 1]]
            spans[row] = np.flatnonzero(
                np.diff(marks, prepend=False, append=False)
            ).reshape(-1, 2)
            texts[row] = _remove_word_spans(shard.texts[row], spans[row])
        bounds = pa.StructArray.from_arrays(
            list(np.concatenate(spans).T), ["start", "end"]
        )
        columns = {
            name: shard.rows[name] for name in rows.column_names if name != "shard"
        }
        columns[self.text_col] = pa.array(texts, rows[self.text_col].type)
        repeats = to_list_array(
            lengths_to_offsets([len(found) for found in spans]), bounds
        )
        results = {"n_words": shard.lengths, "n_removed": n_removed, "repeats": repeats}
        return pa.table(columns | results)


def deduplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_bytes: int = 6 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word that lies in `window` consecutive words which also start somewhere earlier.

    Earlier means in a document of smaller integer id, or further up in the same text, always as
    given. Words lie between ASCII white space and are compared unchanged, through hashes of more
    than 96 bits per window. A task holds about `shard_bytes` of text at a time, and some twenty
    times that in working arrays; the result does not depend on it.

    Every row comes back with what is left of its text, `n_words` (before removal), `n_removed` and
    `repeats`, the removed ranges of words with exclusive ends. These replace columns of the same
    name; all others pass through. A null text has no words and stays null; texts of any length are
    read whole. Rows that share an id take precedence by their text, so of repeated rows one stays
    intact. Rows without an id take no part and stay as they are. An empty table stays empty.
    """
    if window < 1:
        raise ValueError("a window needs one word at least")
    given = AliasedFrame(docs)
    doc_id, text = given[id_col], given[text_col]
    total_bytes = given.rows.agg(F.sum(octet_length(text))).first()[0] or 0
    count = max(shuffle_partitions(docs), math.ceil(total_bytes / shard_bytes))
    search = _ShardSearch(window, count, given.name(id_col), given.name(text_col))
    shard = hash_bucket(coalesce(doc_id, xxhash64(text)), count)
    shards = given.rows.withColumn("shard", shard).groupBy("shard")

    probes = shards.applyInArrow(
        lambda rows: search.index_and_probe(rows), _PROBES_SCHEMA
    )
    hits = probes.groupBy("bucket").applyInArrow(_match_probes, _HITS_SCHEMA)
    extensions = shards.cogroup(hits.groupBy("shard")).applyInArrow(
        lambda rows, found: search.extend(rows, found), _EXTENSIONS_SCHEMA
    )
    repeats = extensions.groupBy("bucket").applyInArrow(
        _flag_duplicate_extensions, _REPEATS_SCHEMA
    )
    findings = hits.unionByName(repeats, allowMissingColumns=True)
    results = StructType.fromDDL(_RESULT_SCHEMA)
    cleaned = shards.cogroup(findings.groupBy("shard")).applyInArrow(
        lambda rows, found: search.remove(rows, found),
        StructType([*given.rows.schema, *results]),
    )
    return given.restore(cleaned, *results.names)
