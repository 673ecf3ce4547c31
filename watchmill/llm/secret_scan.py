"""Detect and redact credentials in text.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a password-like name), ``access`` (a cloud
access key ID) and ``hex`` (a long hexadecimal string). All other candidates are decoded from base64 or hex and
reported only if the bytes pass validation: a ``private_key``, a ``signed_token``, an HTTP ``basic_auth`` header, or
any secret that has been ``encoded`` again, as is common in configuration files.
"""

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from watchmill.llm.batches import map_column_in_batches, valid_utf8_text
from watchmill.llm.key_formats import is_private_key, is_signed_jwt

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

Span = tuple[str, int, int]

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]|-(?!----))*+)-----END \1-----"
)
_LINE_BREAK = re.compile(r"[\r\n]|\\[rn]")
_HEADER_OR_CHECKSUM = re.compile(r"[\w-]+:|=.{4}$")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{32,})", re.ASCII)
_BASIC_AUTH = re.compile(r"\bBasic ([A-Za-z0-9+/]{8,}={0,2})")
_CREDENTIALS = re.compile(rb"[\w.@+-]+:[ -~]+")
_ENCODED_BLOB = re.compile(r"[\w+/-]{40,}={0,2}", re.ASCII)

# Every finding contains a match for this pattern, so one linear pass in native code filters out most texts.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN})|AKIA|Basic |-----BEGIN |[\w+/-]{{32}}"
)


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def _decode_hex_or_base64(text: str) -> bytes:
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return _decode_base64(text)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span()
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _is_armoured_private_key(label: str, body: str) -> bool:
    """Check whether an ASCII-armoured block is a private key. Lines may be indented or JSON-escaped."""
    lines = ("".join(line.split()) for line in _LINE_BREAK.split(body))
    decoded = _decode_base64(
        "".join(line for line in lines if not _HEADER_OR_CHECKSUM.match(line))
    )
    if "DEK-Info:" in body:
        # Legacy PEM encryption hides the key structure, so only the label, length and block alignment can be checked.
        return (
            label.endswith("PRIVATE KEY")
            and len(decoded) >= 48
            and len(decoded) % 8 == 0
        )
    return is_private_key(decoded)


def _find_validated_spans(text: str) -> Iterator[Span]:
    spans = [
        ("private_key", *match.span())
        for match in _ARMOUR.finditer(text)
        if _is_armoured_private_key(*match.groups())
    ]
    for match in _JWT.finditer(text):
        if is_signed_jwt(_decode_base64(match[1]), _decode_base64(match[2])):
            spans.append(("signed_token", *match.span()))
    for match in _BASIC_AUTH.finditer(text):
        if _CREDENTIALS.fullmatch(_decode_base64(match[1])):
            spans.append(("basic_auth", *match.span(1)))
    yield from spans

    is_covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        is_covered[start:end] = True
    for match in _ENCODED_BLOB.finditer(text):
        if is_covered[match.start()]:
            continue
        decoded = _decode_hex_or_base64(match[0])
        if is_private_key(decoded):
            yield "private_key", *match.span()
        # Each decode shrinks the text by at least 25%, so recursion costs a constant multiple of the first level.
        elif decoded.isascii() and find_secrets(decoded.decode()):
            yield "encoded", *match.span()


def find_secrets(text: str) -> list[Span]:
    """Return all findings as (kind, start, end) with code point offsets, sorted by start and then ``KINDS`` order."""
    spans = [*_find_pattern_spans(text), *_find_validated_spans(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_batch(texts: pa.Array) -> list[list[Span]]:
    findings = [[] for _ in range(len(texts))]
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings[row_idx] = find_secrets(texts[row_idx].as_py())
    return findings


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), placeholder: str | None = None
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``secrets`` column with the output of ``find_secrets``.

    Findings of the same kind never overlap, but findings of different kinds may. If ``placeholder`` is set, a
    ``redacted`` column holds the text with each finding, or group of overlapping findings, replaced by it.

    Null text is treated as empty and has no findings. Texts are never truncated, duplicate rows get identical
    results, and empty input produces empty output.
    """

    def scan(texts: pa.Array) -> list:
        findings = _scan_batch(texts)
        if placeholder is None:
            return [findings]
        return [
            findings,
            [
                _redact_spans(text, spans, placeholder)
                for text, spans in zip(texts.to_pylist(), findings)
            ],
        ]

    output_schema = "secrets array<struct<kind:string,start:int,end:int>>"
    output_schema += "" if placeholder is None else ", redacted string"
    return map_column_in_batches(
        docs, valid_utf8_text(), lambda: scan, output_schema, keep
    )
