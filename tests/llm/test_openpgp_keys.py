"""Tests for OpenPGP key detection. All keys are synthetic, generated from random bytes."""

import base64
import random
import textwrap

import pytest

from celeiro.llm.credentials import scan_text
from celeiro.llm.key_formats import detect_private_key

SIGNATURE = 2
SECRET_KEY = 5
PUBLIC_KEY = 6
SECRET_SUBKEY = 7
USER_ID = 13


def noise(size):
    return random.Random(size).randbytes(size)


def number(n_bits):
    value = random.Random(n_bits).getrandbits(n_bits) | 1 << (n_bits - 1)
    return n_bits.to_bytes(2) + value.to_bytes((n_bits + 7) // 8)


def old_packet(tag, body):
    n_length_bytes = 1 if len(body) < 256 else 2
    return (
        bytes([0x80 | tag << 2 | n_length_bytes - 1])
        + len(body).to_bytes(n_length_bytes)
        + body
    )


def new_packet(tag, body):
    length = (
        bytes([len(body)])
        if len(body) < 192
        else (len(body) - 192 + 0xC000).to_bytes(2)
    )
    return bytes([0xC0 | tag]) + length + body


def long_packet(tag, body):
    return bytes([0xC0 | tag, 255]) + len(body).to_bytes(4) + body


def encode_armor_body(data):
    return "\n".join(textwrap.wrap(base64.b64encode(data).decode(), 64))


RSA = b"\x04" + noise(4) + b"\x01" + number(2048) + number(17)
CURVE = b"\x04" + noise(4) + b"\x16\x09" + noise(9) + number(263)
VERSION_6 = b"\x06" + noise(4) + b"\x1b" + (32).to_bytes(4) + noise(32)


@pytest.mark.parametrize("packet", [old_packet, new_packet, long_packet])
@pytest.mark.parametrize(
    "public", [RSA, CURVE, VERSION_6], ids=["rsa", "curve", "version 6"]
)
def test_secret_key_span_covers_all_packets(packet, public):
    secret = public + b"\xfe" + noise(70)
    parts = {
        SECRET_KEY: secret,
        USER_ID: b"nobody",
        SIGNATURE: noise(300),
        SECRET_SUBKEY: secret,
    }
    body = encode_armor_body(
        b"".join(packet(tag, content) for tag, content in parts.items())
    )
    text = f"pasted:\n\n{body}\n=AAAA\nand more words"
    assert [(s.kind, text[s.start : s.end]) for s in scan_text(text)] == [
        ("openpgp_key", body)
    ]


def test_ignores_public_keys_and_invalid_lengths():
    wrong_bit_count = RSA[:6] + (2047).to_bytes(2) + RSA[8:]
    for data in (
        old_packet(PUBLIC_KEY, RSA) + old_packet(USER_ID, b"nobody"),
        old_packet(SECRET_KEY, RSA),
        old_packet(SECRET_KEY, RSA + b"\0" + noise(70))[:-1],
        old_packet(SECRET_KEY, wrong_bit_count + b"\0" + noise(70)),
    ):
        assert scan_text(encode_armor_body(data)) == []


def test_ignores_random_bytes_after_key_header():
    rng = random.Random(0)
    for _ in range(20_000):
        body = b"\x04" + rng.randbytes(rng.randrange(400))
        assert detect_private_key(memoryview(new_packet(SECRET_KEY, body))) is None
