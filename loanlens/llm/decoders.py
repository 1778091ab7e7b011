"""Decoders that remove one layer of encoding and map decoded spans back to source offsets.

Decoded bytes are stored as Latin-1 strings, so every layer can be scanned and decoded the same way.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import zstandard

SpanMap = Callable[[int, int], tuple[int, int]]

_URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
# Matches escapes, numeric entities, UTF-16 null bytes, and zero-width and fullwidth characters.
_UNICODE_ESCAPE = re.compile(
    r"[\\%&\0\u200B-\u200D\u2060\uFEFF\uFF01-\uFF5E](?:"
    r"(?<=[\\%])u(?P<hex4>[0-9A-Fa-f]{4})"
    r"|(?<=\\)(?:x(?P<hex2>[0-9A-Fa-f]{2})|U000(?P<hex8>[0-9A-Fa-f]{5})"
    r"|u\{(?P<hex>[0-9A-Fa-f]{1,5})\}|(?P<literal>[\"'/\\]))"
    r"|(?<=&)#(?:[xX](?P<hex_entity>[0-9A-Fa-f]{1,5})|(?P<decimal>[0-9]{1,6}));"
    r"|(?<=\0)(?:(?=(?:[ -~]\0){3})|(?<=(?:[ -~]\0){4}))"
    r"|(?<![\\%&\0]))"
)
_FULLWIDTH_OFFSET = 0xFEE0
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
_LINE_BREAK = re.compile(r"\r?\n")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
# Magic bytes for each compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    r"|(?P<xz>\xfd7zXZ\0)|(?P<zstd>\(\xb5/\xfd)"
)
# Decoded bytes can only contain a secret in a compressed stream or a long enough printable run.
_PAYLOAD_PREFILTER = re.compile(r"(?:[ -~]\0?){12}|" + _COMPRESSION_MAGIC.pattern)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
}


@dataclass(frozen=True)
class DecodedText:
    """The result of decoding one layer, with a mapping from decoded spans to source spans."""

    encoding: str
    text: str
    outward: SpanMap


def _substitute_with_span_map(
    text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
) -> tuple[str, SpanMap]:
    """Replace each match with at most one character, returning the new text and its span map."""
    output_offsets = [0]
    source_offsets = [0]
    parts = []
    cursor = 0
    for match in pattern.finditer(text):
        parts += [text[cursor : match.start()], replace(match)]
        output_offsets.append(
            output_offsets[-1] + match.start() - cursor + len(parts[-1])
        )
        source_offsets.append(cursor := match.end())

    def to_source_offset(offset: int) -> int:
        segment = bisect_right(output_offsets, offset) - 1
        return source_offsets[segment] + offset - output_offsets[segment]

    return "".join(parts) + text[cursor:], lambda start, end: (
        to_source_offset(start),
        to_source_offset(end),
    )


def _decode_unicode_match(match: re.Match) -> str:
    """Decode an escape or fullwidth character; drop UTF-16 null bytes and zero-width characters."""
    group_name = match.lastgroup
    if group_name is None:
        return chr(ord(match[0]) - _FULLWIDTH_OFFSET) if match[0] >= "\uff01" else ""
    if group_name == "literal":
        return match[group_name]
    return chr(int(match[group_name], 10 if group_name == "decimal" else 16))


def escapes(text: str) -> Iterator[DecodedText]:
    """Yield separate URL-decoded and Unicode-unescaped versions of the text, where applicable."""
    if _URL_ESCAPE.search(text):
        yield DecodedText(
            "url",
            *_substitute_with_span_map(
                text, _URL_ESCAPE, lambda match: chr(int(match[1], 16))
            ),
        )
    if _UNICODE_ESCAPE.search(text):
        yield DecodedText(
            "unicode",
            *_substitute_with_span_map(text, _UNICODE_ESCAPE, _decode_unicode_match),
        )


def _build_digit_span_map(
    run_start: int, offset: int, bits_per_digit: int, unwrap_map: SpanMap
) -> SpanMap:
    """Build a map from decoded byte spans to the source digits that encode them."""

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        span_start, span_end = unwrap_map(
            offset + 8 * start // bits_per_digit, offset + -(-8 * end // bits_per_digit)
        )
        return run_start + span_start, run_start + span_end

    return to_source_span


def decode_base64_and_hex(text: str) -> Iterator[DecodedText]:
    """Decode base64 and hex runs at every alignment, since a run may include adjacent text."""
    for run in _BASE64.finditer(text):
        digits, unwrap_map = _substitute_with_span_map(
            run[0], _LINE_BREAK, lambda _: ""
        )
        standard_base64 = digits.encode().translate(_URL_SAFE)
        for offset in range(min(4, len(digits) - 15)):
            end = len(digits) - ((len(digits) - offset) % 4 == 1)
            content = binascii.a2b_base64(standard_base64[offset:end] + b"==").decode(
                "latin-1"
            )
            if _PAYLOAD_PREFILTER.search(content):
                yield DecodedText(
                    "base64",
                    content,
                    _build_digit_span_map(run.start(), offset, 6, unwrap_map),
                )
        for hex_run in _HEX.finditer(digits):
            for offset in (hex_run.start(), hex_run.start() + 1):
                end = hex_run.end() - (hex_run.end() - offset) % 2
                content = bytes.fromhex(digits[offset:end]).decode("latin-1")
                if _PAYLOAD_PREFILTER.search(content):
                    yield DecodedText(
                        "hex",
                        content,
                        _build_digit_span_map(run.start(), offset, 4, unwrap_map),
                    )


def _decompress(codec: str, data: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Return up to `max_bytes` of decompressed data and the number of known trailing bytes."""
    if codec != "zstd":
        decompressor = _DECOMPRESSORS[codec]()
        return decompressor.decompress(data, max_bytes), len(decompressor.unused_data)
    content = zstandard.ZstdDecompressor().stream_reader(data).read(max_bytes)
    if len(content) == max_bytes:
        return content, 0
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    return decompressor.decompress(data), len(decompressor.unused_data)


def decompress_streams(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Decompress up to `max_bytes` per stream. Every decoded span maps to the entire stream."""
    data = memoryview(text.encode("latin-1", "replace"))
    for magic in _COMPRESSION_MAGIC.finditer(text):
        try:
            content, trailing_bytes = _decompress(
                magic.lastgroup, data[magic.start() :], max_bytes
            )
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            continue
        stream_span = (magic.start(), len(text) - trailing_bytes)
        yield DecodedText(
            magic.lastgroup,
            content.decode("latin-1"),
            lambda *_, span=stream_span: span,
        )
