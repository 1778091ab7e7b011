"""Secret scanning through arbitrarily nested URL, Unicode, base64, hex and compression layers.

Each document is searched breadth-first, starting from its raw text. Every dequeued layer is scanned
and its decoded outputs are enqueued, until no new layers appear. Findings are mapped back through
their parent layers to code point offsets in the original document.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm import decoders
from loanlens.llm.batches import add_text_columns


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    `min_length` applies to the last capture group, or to the whole match if there are no groups.
    """

    kind: str
    pattern: re.Pattern
    min_length: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches that meet `min_length`."""
        for match in self.pattern.finditer(text):
            if len(match[self.pattern.groups]) >= self.min_length:
                yield match.span()


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
DETECTORS = (
    Detector(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
        min_length=6,
    ),
    Detector("access", re.compile(r"AKIA[A-Z0-9]+"), min_length=20),
    Detector("hex", re.compile(r"[0-9a-f][0-9a-f]{23,}")),
)

_TYPICAL_EXPANSION_RATIO = 16
_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, encodings: array<string>>>, "
    "fully_decoded boolean"
)
_FINDING_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int32(),
        end=pa.int32(),
        encodings=pa.list_(pa.string()),
    )
)


@dataclass(frozen=True)
class _DecodingLayer:
    """A text to scan, with its parent layer (`above`) and the decoding step that produced it."""

    text: str
    decoding: decoders.DecodedText | None = None
    above: _DecodingLayer | None = None

    def _decodings(self) -> Iterator[decoders.DecodedText]:
        layer = self
        while layer.above:
            yield layer.decoding
            layer = layer.above

    def encodings(self) -> list[str]:
        return [decoding.encoding for decoding in self._decodings()][::-1]

    def in_document(self, span: tuple[int, int]) -> tuple[int, int]:
        for decoding in self._decodings():
            span = decoding.outward(*span)
        return span

    def unwrapped(self, max_length: int) -> Iterator[decoders.DecodedText]:
        yield from decoders.escapes(self.text)
        yield from decoders.decode_base64_and_hex(self.text)
        if self.above:
            yield from decoders.decompress_streams(self.text, max_length)


def _deduplicate_findings(findings: dict[tuple[int, int, int], tuple]) -> list[tuple]:
    """Sort the findings, dropping decoded ones contained in another finding of the same kind."""
    max_ends, retained_keys = {}, []
    for start, detector_idx, end in sorted(findings, key=lambda key: (key[0], -key[2])):
        *_, encodings = findings[start, detector_idx, end]
        if not encodings or end > max_ends.get(detector_idx, 0):
            retained_keys.append((start, detector_idx, end))
        max_ends[detector_idx] = max(end, max_ends.get(detector_idx, 0))
    return [findings[key] for key in sorted(retained_keys)]


def scan_text(
    text: str, detectors: Sequence[Detector], char_budget: int
) -> tuple[list[tuple], bool]:
    """Return the findings in a text and whether it was fully decoded within `char_budget`."""
    queue = deque([_DecodingLayer(text)])
    seen = set()
    findings = {}
    while queue:
        layer = queue.popleft()
        for detector_idx, detector in enumerate(detectors):
            for start, end in map(layer.in_document, detector.spans(layer.text)):
                if (start, detector_idx, end) not in findings:
                    findings[start, detector_idx, end] = (
                        detector.kind,
                        start,
                        end,
                        layer.encodings(),
                    )
        for decoding in layer.unwrapped(char_budget + 1) if char_budget >= 0 else ():
            child = _DecodingLayer(decoding.text, decoding, layer)
            # The same text and source span indicate a cycle or another path to a visited layer.
            dedup_key = (child.text, child.in_document((0, len(child.text))))
            if dedup_key not in seen:
                seen.add(dedup_key)
                queue.append(child)
                char_budget -= len(child.text)
            if char_budget < 0:
                break
    return _deduplicate_findings(findings), char_budget >= 0


def scan_secrets(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    max_decoded_chars: int = 64 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Scan each document for credentials, adding `secrets` and `fully_decoded` columns.

    Each finding has a kind, start, exclusive end and `encodings` (outermost first, empty for
    plaintext). Findings are sorted by start, then by detector order. Nesting depth is unlimited,
    but to guard against decompression bombs, decoding stops once a document's decoded layers exceed
    both `max_decoded_chars` and 16 times its length. `fully_decoded` is then false, so the document
    can be quarantined.

    Both output columns overwrite existing columns of the same name. All others pass through, and
    there is no shuffle. Null and empty texts have no findings, and long texts are not truncated.
    Duplicate rows get the same findings. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        results = [
            scan_text(
                text,
                detectors,
                max(max_decoded_chars, _TYPICAL_EXPANSION_RATIO * len(text)),
            )
            for text in texts.fill_null("").to_pylist()
        ]
        findings, fully_decoded = zip(*results)
        return [
            pa.array(findings, pa.list_(_FINDING_TYPE)),
            pa.array(fully_decoded, pa.bool_()),
        ]

    return add_text_columns(docs, text_col, _RESULT_SCHEMA, scan_batch)
