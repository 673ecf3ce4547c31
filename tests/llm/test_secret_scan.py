"""Tests for secret detection by regex and by structural validation. All credentials here are synthetic."""

import base64
import hashlib
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as some

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows
from watchmill.llm import queries
from watchmill.llm.key_formats import is_private_key
from watchmill.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, headers: str = "") -> str:
    return f"-----BEGIN PRIVATE KEY-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END PRIVATE KEY-----"


def make_jwt(header: bytes, signature_size: int) -> str:
    parts = (header, b'{"sub":"nobody"}', bytes(range(255, 255 - signature_size, -1)))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P = 2**521 - 1
Q = 2**607 - 1
NOISE = bytes(range(200, 232))
RSA_PRIVATE_KEY = encode_der(0x30, integers(0, P * Q, 65_537, 3, P, Q, 1, 1, 1))
RSA_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")))
SSH_PUBLIC_KEY = encode_ssh_strings(b"ssh-ed25519", NOISE)
PRIVATE_KEYS = {
    "rsa": RSA_PRIVATE_KEY,
    "dsa": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "curve": encode_der(0x30, integers(1), encode_der(4, NOISE)),
    "wrapped": encode_der(
        0x30, integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_PRIVATE_KEY)
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, NOISE),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(SSH_PUBLIC_KEY, b"samesame"),
    "openpgp": b"\xc5\x41\x04" + NOISE * 2 + b"\xb4\x06nobody",
}
INVALID_PRIVATE_KEYS = {
    "random": NOISE * 3,
    "public": encode_der(
        0x30,
        RSA_ALGORITHM_ID,
        encode_der(3, b"\0", encode_der(0x30, integers(P * Q, 65_537))),
    ),
    "public openssh": SSH_PUBLIC_KEY,
    "wrong modulus": encode_der(0x30, integers(0, P * Q + 2, 65_537, 3, P, Q, 1, 1, 1)),
    "wrong inner length": encode_der(
        0x30, integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_PRIVATE_KEY[:-1])
    ),
    **{f"cut {name}": key[:-3] for name, key in PRIVATE_KEYS.items()},
}
SIGNED_JWT = make_jwt(b'{"alg":"HS256"}', 32)


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def brute_force_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
    "é🙂",
    "x",
]


@given(some.lists(some.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert [
        span for span in find_secrets(text) if span[0] in PATTERN_KINDS
    ] == brute_force_secret_spans(text)


@pytest.mark.parametrize(
    "write", [armoured, b64, bytes.hex, lambda key: armoured(key).replace("\n", r"\n")]
)
@pytest.mark.parametrize("name", [*PRIVATE_KEYS, *INVALID_PRIVATE_KEYS])
def test_only_well_formed_private_keys_pass_validation(name, write):
    encoded_key = write((PRIVATE_KEYS | INVALID_PRIVATE_KEYS)[name])
    assert find_validated_secrets(f"é🙂 {encoded_key}, and so on") == [
        ("private_key", encoded_key)
    ] * (name in PRIVATE_KEYS)


def test_detects_armoured_keys_with_checksum_or_legacy_encryption():
    with_checksum = armoured(PRIVATE_KEYS["openpgp"], "Comment: made up\n\n").replace(
        "\n-----END", "\n=AbCd\n-----END"
    )
    encrypted = armoured(
        NOISE * 2, "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
    )
    assert find_validated_secrets(f"{with_checksum}\n{encrypted}") == [
        ("private_key", with_checksum),
        ("private_key", encrypted),
    ]


@given(
    some.sampled_from(list(PRIVATE_KEYS.values())),
    some.integers(0, 70),
    some.binary(max_size=6),
)
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert is_private_key(key[:offset] + replacement + key[offset + 1 :]) in (
        True,
        False,
    )


def test_jwt_requires_valid_header_and_matching_signature_length():
    invalid_jwts = [
        make_jwt(b'{"alg":"HS256"}', 33),
        make_jwt(b'{"alg":"none"}', 32),
        make_jwt(b'{"alg":"HS256"', 32),
    ]
    assert find_validated_secrets(
        " ".join([f"Bearer {SIGNED_JWT}.", *invalid_jwts])
    ) == [("signed_token", SIGNED_JWT)]


def test_detects_basic_auth_and_double_encoded_secrets():
    credentials = b64(b"nobody:made-up")
    double_encoded = b64(b64(armoured(RSA_PRIVATE_KEY).encode()).encode())
    harmless = b64(b"Nothing but an ordinary sentence, at some length.")
    text = f"Basic understanding; Authorization: Basic {credentials} {harmless} {double_encoded}"
    assert find_validated_secrets(text) == [
        ("basic_auth", credentials),
        ("encoded", double_encoded),
    ]


def test_spark_scan_matches_local_scan_on_secrets_and_edge_cases(spark):
    texts = [
        f"{LONG_TEXT} AKIA{'X' * 16}",
        SIGNED_JWT,
        armoured(RSA_PRIVATE_KEY),
        f"Basic {b64(b'me:made-up')}",
        "f" * 32,
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(texts),
        (7, "-----BEGIN KEY-----" * 50_000),
        (8, "ey" * 500_000),
    ]
    actual = scan_secrets(
        with_conflicting_columns(create_docs_df(spark, rows)),
        keep=["doc_id", "secrets"],
    ).collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(
        (doc_id, find_secrets(text or "")) for doc_id, text in rows
    )
    assert sorted(row.doc_id for row in actual if row.secrets) == [0, 1, 2, 3, 4]
    assert scan_secrets(create_docs_df(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans(spark):
    docs_df = create_docs_df(
        spark, [(1, f"🙂 TOKEN={'a' * 40} and {SIGNED_JWT}!"), (2, None)]
    )
    assert [
        row.redacted for row in scan_secrets(docs_df, placeholder="#").collect()
    ] == ["🙂 # and #!", ""]


def test_secret_scan_query_on_sample_data(spark, medium_tables):
    texts = dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    rows = queries.secret_scan(spark, medium_tables).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = brute_force_secret_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
