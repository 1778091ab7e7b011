"""Tests for BPE round trips and parity with the reference `tokenizers` library."""

import os
import sys
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm import bpe
from loanlens.llm.queries import VOCABULARY_FILE, load_tokenizer
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def encode_with_reference(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "<|end", "aa", "\x85"]
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text() | FRAGMENTS).map("".join), min_size=1))
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode_array(pa.array(texts))
    assert token_ids.to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode_array(token_ids).to_pylist() == texts


def test_tied_ranks_merge_leftmost_first_for_single_and_batched_inputs(
    tokenizer, library
):
    rng = Random(1)
    texts = [char * length for char in "a.0=" for length in range(1, 70)]
    texts += ["".join(rng.choices("aenst", k=rng.randint(2, 150))) for _ in range(1500)]
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )
    for text in texts[:276:7]:
        assert tokenizer.encode_array(
            pa.array([text])
        ).to_pylist() == encode_with_reference(library, [text])


def test_pretokenize_matches_reference_across_code_points(library):
    characters = [
        chr(code) for code in range(sys.maxunicode // 4) if not 0xD800 <= code < 0xE000
    ]
    for start in range(0, len(characters), 200):
        text = "".join(f"a{c}1{c}!{c}" for c in characters[start : start + 200])
        expected = [
            text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert bpe.pretokenize(text) == expected


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(tokenizer, library):
    rng = Random(2)
    id_sequences = [
        rng.choices([*range(120, 256), 50256, 60000], k=8) for _ in range(300)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert tokenizer.decode_array(pa.array(id_sequences)).to_pylist() == expected
    assert tokenizer.decode_array(pa.array([None, [None, -1, 64]])).to_pylist() == [
        "",
        "a",
    ]


def test_round_trip_with_edge_cases_long_texts_and_conflicting_columns(
    spark, tokenizer, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 20_000).replace(" ", ""),
        "a<|endoftext|> b",
    ]
    docs = documents(
        spark, [*enumerate(texts), (5, "one"), (None, "no id", None, None)]
    )
    encoded_df = tokenizer.encode(corpus.with_conflicting_columns(docs))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    assert [row.token_ids for row in rows] == encode_with_reference(
        library, [row.text for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert len(rows) == len(texts) + 2 and corpus.preserves_conflicting_columns(rows)


def test_encode_handles_empty_dataframe(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.load(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
