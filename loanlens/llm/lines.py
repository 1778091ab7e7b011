"""Line-level deduplication to remove boilerplate shared by many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from loanlens.llm.columns import WHITESPACE, AliasedFrame, let, coalesce_empty, row_key
from loanlens.llm.joins import add_salt
from loanlens.storage.scratch import materialize


def _split_lines(text: Column) -> Column:
    return split(coalesce_empty(text), "\n")


def _hash_lines(docs: DataFrame, text: Column, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each normalized line that meets `min_length`."""
    stripped = btrim("line", lit(WHITESPACE))
    digest = sha2(translate(stripped, ascii_uppercase, ascii_lowercase), 256)
    return (
        docs.select("key", posexplode(_split_lines(text)).alias("position", "line"))
        .filter(length(stripped) >= min_length)
        .select("key", "position", unhex(substring(digest, 1, 32)).alias("line_hash"))
    )


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the line positions to drop from each affected document.

    Rows are salted by document id, so the per-salt distinct document counts sum to the exact total.
    """
    salted = add_salt(line_hashes, "key.id")
    line_window = Window.partitionBy("line_hash")
    common_lines = (
        salted.groupBy("line_hash", "salt")
        .agg(
            count_distinct(struct("key.id")).alias("holders"),
            F.max("key.id").alias("keeper"),
        )
        .withColumns(
            {
                "holders": F.sum("holders").over(line_window),
                "keeper": F.max("keeper").over(line_window),
            }
        )
        .filter(col("holders") >= min_documents)
    )
    return (
        salted.join(common_lines, ["line_hash", "salt"])
        .filter(~col("key.id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )


def _remove_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    return array_join(transform(keep_positions, lambda position: lines[position]), "\n")


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    min_length: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines shared by at least `min_documents` documents, except in the one with the max id.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z; those shorter than
    `min_length` code points are always kept. Every row is returned with its text rebuilt, plus
    `n_lines` (before dropping) and `n_dropped`. These overwrite columns of the same name; all other
    columns pass through.

    A null or empty text counts as one empty line and is unchanged. Texts are never truncated. Rows
    that share an id count as one document, and a null id sorts below all others. Empty input
    returns an empty result.
    """
    aliased = AliasedFrame(docs)
    text = aliased[text_col]
    drop_positions = col("dropped")
    keyed = aliased.rows.withColumn("key", row_key(aliased[id_col], text))
    line_hashes = materialize(_hash_lines(keyed, text, min_length))
    rebuilt_text = let(
        _split_lines(text), lambda lines: _remove_lines(lines, drop_positions)
    )
    cleaned = keyed.join(
        _find_positions_to_drop(line_hashes, min_documents), "key", "left"
    ).withColumns(
        {
            aliased.name(text_col): when(drop_positions.isNull(), text).otherwise(
                rebuilt_text
            ),
            "n_lines": size(_split_lines(text)).cast("long"),
            "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
        }
    )
    return aliased.restore(cleaned, "n_lines", "n_dropped")
