"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import base64
import json
import random
import textwrap

import pytest

from celeiro.llm.credentials import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.comparison import collect_sorted
from tests.llm.corpora import documents, with_conflicting_columns

noise = random.Random(1).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def token(header, signature):
    parts = [json.dumps(header).encode(), b'{"sub": "nobody"}', signature]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    return [
        (s.kind, text[s.start : s.end])
        for s in scan_text(text)
        if s.kind not in PATTERN_KINDS
    ]


ALGORITHM = encode_der(0x30, encode_der(6, noise(9)), encode_der(5))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *[encode_der(2, noise(64)) for _ in range(8)]
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, noise(40)) for _ in range(5)]
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "pkcs8_key": encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
    "pkcs12_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(0x30, encode_der(6, noise(9)), encode_der(0xA0, encode_der(4, RSA))),
    ),
    "encrypted_key": encode_der(0x30, ALGORITHM, encode_der(4, noise(173))),
    "openssh_key": OPENSSH_HEADER + encode_ssh_strings(noise(51), noise(136)),
}
KEY_ENCODINGS = {
    "one line": b64,
    "wrapped": lambda key: "\r\n  ".join(textwrap.wrap(b64(key), 64)),
    "in JSON": lambda key: "\\n".join(textwrap.wrap(b64(key), 70)),
    "hex": lambda key: key.hex().upper(),
}
NON_SECRETS = {
    "noise": noise(300),
    "public key": encode_der(0x30, ALGORITHM, encode_der(3, noise(140))),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, encode_der(2, noise(8)), ALGORITHM),
        ALGORITHM,
        encode_der(3, noise(64)),
    ),
    "cut off": RSA[:-9],
    "inner length too long": encode_der(
        0x30, encode_der(2, b"\0"), encode_der(0x30, b"\x06\x20abc"), encode_der(4, RSA)
    ),
    "no version": encode_der(0x30, *[encode_der(2, noise(64)) for _ in range(9)]),
    "cut-off OpenSSH": KEYS["openssh_key"][:-9],
    "wrapped prose": b"Nothing in this sentence is confidential in the least.",
    "wrapped checksum": noise(20).hex().encode(),
}


@pytest.mark.parametrize("spelling", KEY_ENCODINGS)
@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_with_exact_span(kind, spelling):
    encoded_key = KEY_ENCODINGS[spelling](KEYS[kind])
    for prefix in ("", "é🙂 see ", "-----\\n", "-" * 60 + "\n", "f" * 41 + " "):
        assert find_validated_secrets(f"{prefix}{encoded_key} and so on") == [
            (kind, encoded_key)
        ]


@pytest.mark.parametrize("spelling", KEY_ENCODINGS)
@pytest.mark.parametrize("name", NON_SECRETS)
def test_ignores_encoded_non_secrets(name, spelling):
    assert (
        find_validated_secrets(f"see {KEY_ENCODINGS[spelling](NON_SECRETS[name])}.")
        == []
    )


def test_detects_all_keys_on_consecutive_lines():
    hex_keys = [key.hex().upper() for key in KEYS.values()]
    assert find_validated_secrets("\n".join(hex_keys)) == list(zip(KEYS, hex_keys))


def test_jwt_requires_valid_header_and_matching_signature_length():
    valid_token = token({"alg": "HS256", "typ": "JWT"}, noise(32))
    assert find_validated_secrets(f"Bearer {valid_token}.") == [
        ("signed_token", valid_token)
    ]
    for header, size in (
        ({"alg": "HS512"}, 32),
        ({"typ": "JWT"}, 32),
        ({"alg": "none"}, 0),
    ):
        assert find_validated_secrets(token(header, noise(size))) == []


def test_detects_base64_encoded_credentials():
    armored = f"-----BEGIN KEY-----\n{KEY_ENCODINGS['wrapped'](RSA)}\n-----END KEY-----\n".encode()
    double_encoded = b64(b64(armored).encode())
    encoded_config = b64(b"user: nobody\npassword: made-up-value\n")
    assert find_validated_secrets(f"{double_encoded}, {encoded_config}") == [
        ("encoded_rsa_key", double_encoded),
        ("encoded_assign", encoded_config),
    ]


def test_detects_and_redacts_minimum_length_encoded_credentials(spark):
    # The access key ID and token values are synthetic.
    access_key = b64(b"AKIA" + b"Z" * 16)
    cases = [("encoded_access", access_key), ("encoded_access", access_key.rstrip("="))]
    cases += [("encoded_assign", b64(b"token=" + b"z" * size)) for size in range(6, 24)]
    cases += [("encoded_assign", b"token=madeup".hex().upper())]
    docs = documents(spark, enumerate(f"see {encoded}." for _, encoded in cases))
    actual = [
        [span[:3] for span in spans] for _, spans in collect_sorted(find_secrets(docs))
    ]
    assert actual == [[(kind, 4, 4 + len(encoded))] for kind, encoded in cases]
    assert set(collect_sorted(redact_secrets(docs, "_"), "text")) == {("see _.",)}


@pytest.mark.parametrize("first", [b"plain ", b"token="])
def test_detects_secret_on_line_after_encoded_text(first):
    access_key = b64(b"AKIA" + b"Z" * 16)
    for size in range(6, 40):
        previous_line = b64(first + b"z" * size).rstrip("=")
        assert find_validated_secrets(f"{previous_line}\n{b64(RSA)}")[-1] == (
            "rsa_key",
            b64(RSA),
        )
        assert find_validated_secrets(f"{previous_line}\n{access_key}")[-1][1].endswith(
            access_key
        )


@pytest.mark.parametrize(
    "text, spans",
    [
        ('🙂 API_Key\' : "abc.de"', [("assign", 2, 20)]),
        ("secret=abcde token\t=abcdef paſſword=abcdef", []),
        ("token=token: abcdefgh", []),
        ("token=" + "a" * 24, [("assign", 0, 30), ("hex", 6, 30)]),
        ("xAKIA" + "Z" * 16 + " AKIA" + "Z" * 15, [("access", 1, 21)]),
        ("g" + "0" * 23 + "g" + "f" * 25, [("hex", 25, 50)]),
    ],
)
def test_patterns_match_expected_spans(text, spans):
    assert [span[:3] for span in scan_text(text)] == spans


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = ("A" * 70 + "\n") * 10_000 + "ey" * 100_000 + " passwd=madeup1"
    duplicate_row = (1, "a token=" + "b" * 30 + " c")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, b64(RSA), None, None),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "a secret"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert [
        (i, [span[:3] for span in spans])
        for i, spans in collect_sorted(find_secrets(docs))
    ] == [
        (None, [("rsa_key", 0, len(b64(RSA)))]),
        *[(1, [("assign", 2, 38), ("hex", 8, 38)])] * 2,
        (2, []),
        (3, []),
        (4, [("assign", len(long_text) - 14, len(long_text))]),
        (5, []),
    ]
    redacted = redact_secrets(docs, "_")
    texts = [text for _, text in collect_sorted(redacted, "doc_id", "text")]
    assert texts == [
        "_",
        "a token=_ c",
        "a token=_ c",
        None,
        "",
        long_text[:-7] + "_",
        "a secret",
    ]
    assert (
        redacted.columns == docs.columns and find_secrets(docs.limit(0)).collect() == []
    )
