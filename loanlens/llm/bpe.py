"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are pre-tokenized into pieces, each distinct piece in a batch is merged once by `merge_trees`,
and the token IDs are reassembled per document. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from loanlens.llm.batches import add_text_columns, to_list_array, lengths_to_offsets
from loanlens.llm.merge_trees import MergeTable

_PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits assigned after Unicode 16, which the tokenizers library splits as symbols.
_NEWER_UNICODE_CHARS = re.compile(
    r"[^\0-\u0557](?<=["
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F])"
)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and non-printable bytes use code points 256+."""
    extra_code_points = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _validate_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        model.get("dropout") or model.get("ignore_merges"),
        model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def pretokenize(text: str) -> list[str]:
    """Split text into words, numbers, symbols and whitespace runs. Merges never span pieces."""
    masked, num_replaced = (
        (text, 0) if text.isascii() else _NEWER_UNICODE_CHARS.subn("?", text)
    )
    if num_replaced:
        return [
            text[match.start() : match.end()]
            for match in _PRETOKENIZER_PATTERN.finditer(masked)
        ]
    return _PRETOKENIZER_PATTERN.findall(text)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer. Its vocabulary (about 1 MB) is serialized with the tasks."""

    merges: MergeTable
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array

    @classmethod
    def load(cls, path: str | Path) -> BytePairTokenizer:
        """Load a JSON file from the tokenizers library. Truncation and padding are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in pairs
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token_id: (
                token.encode()
                if token in special_ids
                else bytes(map(alphabet.get, token))
            )
            for token, token_id in (vocab | special_ids).items()
        }
        return cls(
            MergeTable(
                np.array(list(merges), np.int64),
                np.array(list(merges.values()), np.int32),
            ),
            np.array([vocab[character] for character in alphabet], np.int32),
            special_ids,
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ]
            ),
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the `token_ids` column, leaving other columns unchanged.

        Special tokens are never inserted, but any that appear in the text map to their IDs. Null or
        empty text yields an empty array, and texts and words are never truncated. Merge rank ties
        resolve leftmost first. Duplicate rows encode identically; empty input gives empty output.
        """
        return add_text_columns(
            docs, text_col, "token_ids array<int>", lambda t: [self.encode_array(t)]
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        Null and unknown IDs are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
        decodes to an empty string.
        """

        @arrow_udf("string")
        def bpe_decode(id_arrays: pa.Array) -> pa.Array:
            return self.decode_array(id_arrays)

        return bpe_decode(ids)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ID arrays."""
        pieces_per_doc = [
            pa.array(self._pieces(text or ""), pa.string())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(pieces_per_doc).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        doc_offsets = encoded.offsets.to_numpy()[
            lengths_to_offsets([len(doc) for doc in pieces_per_doc])
        ]
        return to_list_array(doc_offsets, encoded.values)

    def decode_array(self, id_arrays: pa.Array) -> pa.Array:
        """Decode a batch of token ID arrays to strings."""
        ids = pc.fill_null(pc.list_flatten(id_arrays), -1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        lengths = pc.fill_null(pc.list_value_length(id_arrays), 0).to_numpy()
        token_bytes = to_list_array(
            lengths_to_offsets(lengths), self.spellings.take(valid_ids).fill_null(b"")
        )
        doc_bytes = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in doc_bytes], pa.string()
        )

    def _pieces(self, text: str) -> list[str]:
        special_tokens = sorted(
            (t for t in self.special_ids if t in text), key=len, reverse=True
        )
        if not special_tokens:
            return pretokenize(text)
        parts = re.split(f"({'|'.join(map(re.escape, special_tokens))})", text)
        return [
            piece
            for i, part in enumerate(parts)
            for piece in ([part] if i % 2 else pretokenize(part))
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        byte_buffer = pc.binary_join(to_list_array([0, len(pieces)], pieces), "")[
            0
        ].as_buffer()
        tokens = self.byte_ids[np.frombuffer(byte_buffer, np.uint8)]
        merged = self.merges.merge(tokens, pc.binary_length(pieces).to_numpy())
        special_indices = pc.index_in(
            pieces, pa.array(list(self.special_ids), pa.string())
        )
        if special_indices.null_count == len(special_indices):
            return merged
        special_encodings = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        return pc.coalesce(special_encodings.take(special_indices), merged)
