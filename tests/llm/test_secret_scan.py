"""Tests for secret detection and span offsets in plain text and nested encodings."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product

import zstandard

from loanlens.llm import decoders, secret_scan
from loanlens.llm.secret_scan import scan_secrets
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_from_texts,
    generate_text,
)

# All credentials in this file are synthetic test data.
SECRET = "password=made-up-1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

TEXT_ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "base64": base64.urlsafe_b64encode,
    "hex": lambda data: data.hex().upper().encode(),
}
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def collect_scan_results(spark, texts, **options):
    return (
        scan_secrets(create_docs_from_texts(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def extract_secret_matches(row):
    return [(span.kind, row.text[span.start : span.end]) for span in row.secrets]


def test_plaintext_detection_boundary_cases(spark):
    digest = "0123456789abcdef01234567"
    cases = {
        f"😀 API_Key\" : '{digest}'": [
            ("assign", f"API_Key\" : '{digest}"),
            ("hex", digest),
        ],
        f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        "token=12345 secret:123456": [("assign", "secret:123456")],
        f"token=token:123456 ſecret=123456 token\t=123456 {digest[1:]} {digest.upper()}": [],
    }
    rows = collect_scan_results(spark, cases)
    assert [extract_secret_matches(row) for row in rows] == list(cases.values())
    assert all(span.encodings == [] for row in rows for span in row.secrets)


def test_detects_secrets_in_all_three_layer_encodings(spark):
    encoders = TEXT_ENCODERS | COMPRESSORS
    encoding_chains = list(product(TEXT_ENCODERS, encoders, encoders))
    payload = f"{'padding ' * 30}{SECRET} {'padding ' * 30}".encode()
    blobs = [
        encoders[a](encoders[b](encoders[c](payload))).decode()
        for a, b, c in encoding_chains
    ]
    rows = collect_scan_results(spark, [f"😀 see {blob} here" for blob in blobs])
    for chain, blob, row in zip(encoding_chains, blobs, rows):
        assert row.secrets and row.fully_decoded, chain
        assert all(
            6 <= span.start < span.end <= 6 + len(blob) for span in row.secrets
        ), chain
    nested_span = rows[encoding_chains.index(("url", "base64", "gzip"))].secrets[0]
    assert (nested_span.kind, nested_span.encodings) == (
        "assign",
        ["url", "base64", "gzip"],
    )


def test_spans_cover_only_the_encoded_secret(spark):
    def encode_base64(text, encoding="utf-8"):
        return base64.b64encode(text.encode(encoding)).decode()

    encoded_secrets = [
        "pass%77ord%253Dmade-up-%31",
        r"password&#61;made\x2dup-1",
        "ｐassword＝made\u200b-up-1",
        encode_base64(SECRET),
        encode_base64(SECRET, "utf-16-le"),
    ]
    texts = [f"é%20😀 {encoded} %21" for encoded in encoded_secrets]
    texts += [
        encode_base64(f"first {SECRET} last"),
        f"https://host.example/x/{encode_base64(SECRET)}",
    ]
    line_wrapped = base64.encodebytes(f"{' ' * 48}{SECRET}".encode()).decode()
    expected = [
        *encoded_secrets,
        encode_base64(SECRET),
        encode_base64(SECRET),
        line_wrapped[64:-1],
    ]
    matches = [
        extract_secret_matches(row)
        for row in collect_scan_results(spark, [*texts, line_wrapped])
    ]
    assert matches == [[("assign", span)] for span in expected]


def test_decodes_any_depth_but_flags_decompression_bombs(spark):
    deeply_encoded = "password%" + "25" * 400 + "3Dmade-up-1"
    gzip_bomb = base64.b64encode(gzip.compress(b" " * 5_000_000)).decode()
    nested_row, bomb_row = collect_scan_results(
        spark, [deeply_encoded, f"{gzip_bomb} {SECRET}"], max_decoded_chars=1_000_000
    )
    assert nested_row.fully_decoded
    assert nested_row.secrets == [
        ("assign", 0, len(deeply_encoded), ["url"] * 401),
        ("hex", 9, 810, []),
    ]
    assert not bomb_row.fully_decoded and extract_secret_matches(bomb_row) == [
        ("assign", SECRET)
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text):
        yield decoders.DecodedText(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(decoders, "escapes", decode_reversed)
    result = secret_scan.scan_text(f"{SECRET[::-1]} x", secret_scan.DETECTORS, 10**6)
    assert result == ([("assign", 0, len(SECRET), ["mirror"])], True)


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    non_secret_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000).replace(" ", ""),
        r"100% \u12 \ud800 &#999999; %zz \\",
    ]
    long_text = f"{generate_text(2, 200_000)} {SECRET}"
    docs = documents(
        spark, [*enumerate(non_secret_texts), *[(None, long_text, None, None)] * 2]
    )
    rows = (
        scan_secrets(corpus.with_conflicting_columns(docs)).orderBy("doc_id").collect()
    )
    assert [extract_secret_matches(row) for row in rows] == [
        [("assign", SECRET)]
    ] * 2 + [[]] * len(non_secret_texts)
    assert all(
        row.fully_decoded for row in rows
    ) and corpus.preserves_conflicting_columns(rows)


def test_handles_empty_input(spark):
    assert collect_scan_results(spark, []) == []
