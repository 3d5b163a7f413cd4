"""Secret scanning: detect and redact credentials in text.

Three regex patterns match likely secrets. Other long base64 or hex strings are mostly images,
checksums and certificates, so they are decoded and reported only if they have the structure of a
private key or signed token, or if the decoded text contains a credential.
"""

from __future__ import annotations

import base64
import binascii
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.key_formats import is_signed_jwt, detect_private_key
from celeiro.runtime import with_bounded_batches

PATTERN_KINDS = ("assign", "access", "hex")

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?ai)(?:{_SECRET_NAMES})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_CHARS = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")
_JWT_PATTERN = re.compile(r"(?a)(?<![\w-])(e[wy][\w-]{12,}+)\.[\w-]*+\.([\w-]{43,})")

# No credential is shorter than the shortest assignment.
_MIN_DECODED_BYTES = len("token=") + _MIN_VALUE_CHARS
_MAX_DECODE_DEPTH = 3
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, name_chars: bigint>>"
)


class SecretSpan(NamedTuple):
    """A detected secret, from ``start`` (inclusive) to ``end`` (exclusive) in code points.

    The first ``name_chars`` characters are a prefix such as ``password=``, not the secret value.
    """

    kind: str
    start: int
    end: int
    name_chars: int = 0


@dataclass(frozen=True)
class _Encoding:
    """A binary-to-text encoding whose output may be wrapped across lines."""

    digit: str
    bits: int
    decode: Callable[[str], bytes]

    @property
    def long_run(self) -> str:
        """Regex matching a digit sequence long enough to encode a credential."""
        return f"{self.digit}{{{-(-8 * _MIN_DECODED_BYTES // self.bits)},}}"

    def findings(self, text: str, depth: int) -> Iterator[SecretSpan]:
        """Yield the secrets in each candidate: long encoded lines plus an optional short last line."""
        # Line breaks may be literal, collapsed to a space or JSON-escaped, with optional indentation.
        line_pattern = f"{self.long_run}+"
        line_break_pattern = r"(?:\r?\n|(?:\\r)?\\n| )[ \t]*+"
        candidate_pattern = rf"(?:\\n|(?<!{self.digit}))((?={line_pattern})(?:{line_pattern}{line_break_pattern})*+{self.digit}*+)"
        for candidate in re.finditer(candidate_pattern, text):
            line_matches = re.compile(rf"\\[rn]|({self.digit}+)").finditer(
                text, *candidate.span(1)
            )
            yield from self._confirm(
                text, [m.span() for m in line_matches if m[1]], depth
            )

    def _confirm(
        self, text: str, line_spans: list[tuple[int, int]], depth: int
    ) -> Iterator[SecretSpan]:
        """Try to decode a secret from the start of each line that is not already part of a key.

        Unlike a key, encoded text has no definite end and may appear to continue onto the next
        line. That line is still checked for a key, and for text if its byte alignment differs.
        """
        digits = "".join(text[start:end] for start, end in line_spans)
        offsets = list(
            accumulate((end - start for start, end in line_spans), initial=0)
        )
        # Four digits always decode to whole bytes, so four shifted decodings cover every line.
        decoded = [memoryview(self.decode(digits[shift:])) for shift in range(4)]
        key_end, text_end_by_alignment = 0, {}
        for (start, _), offset in zip(line_spans, offsets):
            data = decoded[offset % 4][offset // 4 * self.bits // 2 :]
            if offset < key_end or not data:
                continue
            key_match = detect_private_key(data)
            alignment = offset * self.bits % 8
            if not key_match and offset < text_end_by_alignment.get(alignment, 0):
                continue
            kind, n_bytes = key_match or _scan_decoded_text(data, depth)
            end_offset = offset - (-8 * n_bytes // self.bits)
            if key_match:
                key_end = end_offset
            else:
                text_end_by_alignment[alignment] = end_offset
            if kind:
                last_line = bisect_left(offsets, end_offset) - 1
                end = line_spans[last_line][0] + end_offset - offsets[last_line]
                yield SecretSpan(
                    kind, start, re.compile("={0,2}").match(text, end).end()
                )


def _decode_base64(digits: str) -> bytes:
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _decode_hex(digits: str) -> bytes:
    return binascii.unhexlify(digits[: len(digits) // 2 * 2])


_BASE64 = _Encoding("[A-Za-z0-9+/_-]", 6, _decode_base64)
_ENCODINGS = (_BASE64, _Encoding("[0-9A-Fa-f]", 4, _decode_hex))
# Every finding contains a secret keyword or a long base64 sequence, which also covers access keys
# and hex strings. Arrow filters out all other texts without Python overhead.
_PREFILTER_PATTERN = f"(?i:{_SECRET_NAMES})|{_BASE64.long_run}"


def scan_text(text: str, depth: int = 0) -> list[SecretSpan]:
    """Return all findings sorted by start. On ties, ``PATTERN_KINDS`` come first, in that order."""
    assignments = [
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_VALUE_CHARS
    ]
    spans = [
        SecretSpan("assign", *match.span(), match.start(1) - match.start())
        for match in assignments
    ]
    spans += [
        SecretSpan("access", *match.span())
        for match in _ACCESS_KEY_PATTERN.finditer(text)
    ]
    spans += [SecretSpan("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(*map(_decode_base64, match.groups())):
            spans.append(SecretSpan("signed_token", *match.span()))
    for encoding in _ENCODINGS:
        spans += encoding.findings(text, depth)
    return sorted(spans, key=lambda span: span.start)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``SecretSpan`` structs.

    The patterns are ``assign``, a name like password or token with a value of 6 or more characters;
    ``access``, a cloud access key id; and ``hex``, 24 or more lowercase hex digits. Spans of
    different kinds may overlap.

    Null and empty texts have no secrets, and long texts are scanned in full. There is one output
    row per input row, including duplicates and null ids, so empty input gives empty output.
    """
    return with_bounded_batches(docs).select(
        "doc_id", _detect_secret_spans(F.col("text")).alias("secrets")
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent secrets share one placeholder. Texts without secrets, including nulls,
    are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _may_contain_secret(texts)
        redacted = [
            _redact_text(text, placeholder)
            for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))

    return with_bounded_batches(docs).withColumn(
        "text", F.arrow_udf(redact_batch, "string")("text")
    )


def _detect_secret_spans(text: Column) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(_may_contain_secret(texts), texts, None).to_pylist()
        span_type = pa.struct(
            dict.fromkeys(SecretSpan._fields, pa.int64()) | {"kind": pa.string()}
        )
        return pa.array(
            [scan_text(text) if text else [] for text in candidates],
            pa.list_(span_type),
        )

    return F.arrow_udf(scan_batch, _SPANS_SCHEMA)(text)


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _scan_decoded_text(data: memoryview, depth: int) -> tuple[str | None, int]:
    """Scan the printable prefix of ``data``. Return the credential kind, if any, and prefix length."""
    text = bytes(re.match(rb"[\t-\r -~]*", data)[0]).decode()
    if len(text) < _MIN_DECODED_BYTES:
        return None, 0
    spans = scan_text(text, depth + 1) if depth < _MAX_DECODE_DEPTH else []
    # Skip plain hex: checksums are often encoded too, and cannot be distinguished from secrets.
    kinds = [span.kind.removeprefix("encoded_") for span in spans if span.kind != "hex"]
    return f"encoded_{kinds[0]}" if kinds else None, len(text)


def _redact_text(text: str, placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (span.start + span.name_chars, span.end) for span in scan_text(text)
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
