"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target gives each of its documents an expected number of copies. The integer part is
always included. To round the fractional parts, probability mass is transferred at random between
two documents until one is fully included or excluded, which preserves each document's expectation
and the pair's word count. The undecided document is paired with the next, and any left undecided in
a tree node move up to its parent. Only built-in functions are used, and all randomness comes from
hashes, so results are deterministic across reruns and retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanlens.functions.columns import alias_columns
from loanlens.llm.columns import AliasedFrame, let, row_key, words
from loanlens.llm.joins import join_lookup_table
from loanlens.storage.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with one row per source, identified by `source.name`."""

# Mass is a fixed-point integer with this many units per word, so transfers have no rounding error.
_UNITS_PER_COPY = 1 << 20
_MEMBER_FIELDS = ("ticket", "key", "whole", "full", "mass")


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source.name").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source.name").asc_nulls_last()
        partitioned = sources.repartitionByRange(order).withColumn(
            "block", spark_partition_id()
        )
        partitioned = materialize(partitioned)
        counts = dict(partitioned.groupBy("block").count().collect())
        offsets = accumulate(
            (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
        )
        local_idx = row_number().over(Window.partitionBy("block").orderBy(order)) - 1
        cycle_idx = (lit(list(offsets))[col("block")] + local_idx) % len(cycle)
        weight = lit([float(value) for value in cycle])[cycle_idx]
        return partitioned.withColumn("weight", weight).drop("block")

    return assign_weights


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        totals = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        capped_total, uncapped_weight = sources.agg(*totals).first()
        next_scale = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _is_decided(member: Column) -> Column:
    return (member["mass"] == 0) | (member["mass"] == member["full"])


def _pivotal_step(pivot: Column, candidate: Column, level: int) -> Column:
    """Randomly transfer mass between two members and return both, the decided one first."""
    gain = least(pivot["full"] - pivot["mass"], candidate["mass"])
    loss = least(pivot["mass"], candidate["full"] - candidate["mass"])
    random_bits = shiftrightunsigned(
        xxhash64(pivot["ticket"], candidate["ticket"], lit(level)), 11
    )

    def transfer_mass(delta: Column) -> Column:
        first = pivot.withField("mass", pivot["mass"] + delta)
        second = candidate.withField("mass", candidate["mass"] - delta)
        return when(_is_decided(first), array(first, second)).otherwise(
            array(second, first)
        )

    return let(
        when(random_bits / 2.0**53 * (gain + loss) < loss, gain).otherwise(-loss),
        transfer_mass,
    )


def _sample_within_nodes(undecided: DataFrame, level: int) -> DataFrame:
    """Run sequential pivotal sampling in each node, leaving at most one member undecided."""

    def apply_step(acc: Column, candidate: Column) -> Column:
        decided = F.slice(acc, 1, size(acc) - 1)
        return concat(decided, _pivotal_step(element_at(acc, -1), candidate, level))

    members = sort_array(collect_list(struct(*_MEMBER_FIELDS))).alias("members")
    candidates = F.slice("members", 2, size("members"))
    sampled = aggregate(candidates, F.slice("members", 1, 1), apply_step)
    nodes = undecided.groupBy("source", "node").agg(members)
    return nodes.select("source", "node", inline_outer(sampled))


def _round_copies(members: DataFrame, num_leaves: int, fan_in: int) -> DataFrame:
    """Compute integer `copies` per key. A member undecided at the root is rounded to nearest."""
    levels = []
    num_nodes = num_leaves
    is_decided = _is_decided(struct("mass", "full"))
    while num_nodes > 1:
        sampled = materialize(_sample_within_nodes(members, len(levels)))
        levels.append(sampled.filter(is_decided))
        members = sampled.filter(~is_decided).withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = math.ceil(num_nodes / fan_in)
    levels.append(_sample_within_nodes(members, len(levels)))
    copies = col("whole") + (col("mass") >= col("full") - col("mass")).cast("long")
    return reduce(DataFrame.unionByName, levels).select(
        "source", "key", copies.alias("copies")
    )


@dataclass(frozen=True)
class SourceMixer:
    """Upsamples and downsamples whole documents so each source meets its target word count.

    The budget, `budget_share` times the total word count, is split by `weights`, with each source
    capped at `max_copies` times its own size. A source's sampled size differs from its target by at
    most half its longest document. Each tree node holds about `fan_in` documents, regardless of
    source size.

    A null or empty text has size 0 and is never sampled; texts are never truncated. Null sources
    and ids are treated as regular values. Rows with the same id, source and text all count and are
    sampled together as one longer document. Empty input returns an empty result.
    """

    weights: Weighting
    budget_share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.max_copies < 1 or self.budget_share < 0:
            raise ValueError(
                "fan_in must be 2, max_copies 1 and budget_share 0 at least"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, source, `size` and `copies`, with `source_size` and `target`."""
        return self._decide(AliasedFrame(docs)).select(
            col("key.id").alias(self.id_col),
            col("source.name").alias(self.source_col),
            *("size", "copies", "source_size", "target"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, preserving all input columns regardless of name."""
        aliased = AliasedFrame(docs)
        copy_counts = (
            self._decide(aliased)
            .filter("copies > 0")
            .select("source", "key", "copies")
            .distinct()
        )
        copy_number = explode(sequence(lit(1), "copies"))
        sampled = self._keyed(aliased).join(copy_counts, ["source", "key"])
        return aliased.restore(sampled.withColumn("copy", copy_number))

    def _keyed(self, aliased: AliasedFrame) -> DataFrame:
        source = struct(aliased[self.source_col].alias("name"))
        key = row_key(aliased[self.id_col], aliased[self.text_col])
        return aliased.rows.withColumns({"source": source, "key": key})

    def _decide(self, aliased: AliasedFrame) -> DataFrame:
        word_count = size(words(aliased[self.text_col])).cast("long").alias("size")
        doc_sizes = materialize(
            self._keyed(aliased).select("source", "key", word_count)
        )
        source_aggs = {
            "source_size": F.sum("size"),
            "leaves": ceil(count("*") / self.fan_in),
        }
        sources = materialize(
            self.weights(doc_sizes.groupBy("source").agg(*alias_columns(source_aggs)))
        )
        targets = _allocate_budget(sources, self.budget_share, self.max_copies)
        docs_with_targets = join_lookup_table(
            doc_sizes, targets, "source", spread_by="key"
        )
        num_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        copy_counts = _round_copies(
            self._members(docs_with_targets), num_leaves, self.fan_in
        )
        return docs_with_targets.join(copy_counts, ["source", "key"], "left").fillna(
            0, "copies"
        )

    def _members(self, docs_with_targets: DataFrame) -> DataFrame:
        """Assign each document a leaf node, its guaranteed copies and its fractional mass."""
        sampling_rate = col("target") / col("source_size")
        full_mass = col("full")
        key_hash = xxhash64(lit(self.seed), "key")
        member_cols = {
            "node": pmod(key_hash, "leaves"),
            "ticket": key_hash,
            "whole": floor(sampling_rate),
            "mass": floor((sampling_rate - floor(sampling_rate)) * full_mass + 0.5),
        }
        return (
            docs_with_targets.filter("size > 0")
            .groupBy("source", "key", "source_size", "target", "leaves")
            .agg((F.sum("size") * _UNITS_PER_COPY).alias("full"))
            .select("source", "key", "full", *alias_columns(member_cols))
        )
