"""Small synthetic corpora and edge-case rows that every operator must handle."""

import hashlib
import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Covers nulls, blank strings, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\v\f",
    "one",
    "É\u00a0é\u2028İ\x1c\x00",
    "😀 a😀\r\n𝔘",
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "salt",
        "group",
        "shard",
        "size",
        "copies",
        "copy",
        "kept",
        "dropped",
        "count",
    ),
    *("fingerprint", "candidates", "line", "given_0", "id", "a.b"),
)


def documents(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source)."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [
        dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)


def create_docs_from_texts(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed, num_words):
    """Generate a string of `num_words` random words."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "an", "é"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_doc_id(df):
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}
