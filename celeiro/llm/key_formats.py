"""Detect private keys and signed tokens in decoded bytes by validating their structure."""

from __future__ import annotations

import json
import re
from contextlib import suppress

# Field layout of each DER key structure, as a regex over the hex-encoded tags of its elements:
# 02 integer, 04 octet string, 30 sequence, and a0, a1 and 81 for optional fields.
_DER_LAYOUTS = {
    "rsa_key": "(02){9}(30)?",
    "dsa_key": "(02){6}",
    "ec_key": "0204(a0)?(a1)?",
    "pkcs8_key": "023004(a0)?(81)?",
    "pkcs12_store": "0230(30)?",
    "encrypted_key": "3004",
}
_INTEGER = 0x02
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# The first byte of an OpenPGP secret-key packet, in the three old header formats and the new one.
_OPENPGP_SECRET_KEY_HEADERS = (b"\x94", b"\x95", b"\x96", b"\xc5")
# Tags of packets that belong to the preceding key: signatures, subkeys, trust and user attributes.
_OPENPGP_TRAILING_TAGS = (2, 7, 12, 13, 14, 17)
# Public fields of RSA, Elgamal, DSA, ECDH, ECDSA and EdDSA keys, by algorithm ID: n is a
# multiprecision integer (MPI) prefixed with its bit length, s a string prefixed with its byte length.
_OPENPGP_FIELDS = {
    1: "nn",
    2: "nn",
    3: "nn",
    16: "nnn",
    17: "nnnn",
    18: "sns",
    19: "sn",
    22: "sn",
}
# How the secret fields are stored: unencrypted, or in one of three passphrase-protected modes.
_OPENPGP_S2K_USAGES = (0, 253, 254, 255)
# Signature size in bytes for the JWT algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}

TlvElement = tuple[int, memoryview]


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and size in bytes of the private key at the start of ``data``, or None.

    Public keys and certificates also parse, but are rejected because their fields differ.
    """
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_key", _openssh_key_size(data)
        if bytes(data[:1]) in _OPENPGP_SECRET_KEY_HEADERS:
            return _detect_openpgp_key(data)
        return _detect_der_key(data) if data[:1] == bytes([_SEQUENCE]) else None
    except ValueError:
        return None


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Check that the header is a JSON object whose ``alg`` is consistent with the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    if not isinstance(fields, dict) or not isinstance(fields.get("alg"), str):
        return False
    return _SIGNATURE_BYTES.get(fields["alg"], max(len(signature), 32)) == len(
        signature
    )


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    (_, body), rest = _read_der_element(data)
    fields = _parse_der_elements(body)
    pending = list(fields)
    while pending:
        tag, content = pending.pop()
        if tag & _CONSTRUCTED:
            pending += _parse_der_elements(content)

    layout = bytes(tag for tag, _ in fields).hex()
    key_type = next(
        (
            name
            for name, pattern in _DER_LAYOUTS.items()
            if re.fullmatch(pattern, layout)
        ),
        None,
    )
    if key_type is None:
        return None
    # A leading integer must be a small version number; a leading sequence must start with an
    # algorithm OID.
    has_version = fields[0][0] != _INTEGER or bytes(fields[0][1]) in (
        b"\0",
        b"\1",
        b"\3",
    )
    sequences = [content for tag, content in fields[:2] if tag == _SEQUENCE]
    has_algorithm = all(content[:1] == bytes([_OBJECT_ID]) for content in sequences)
    return (key_type, len(data) - len(rest)) if has_version and has_algorithm else None


def _parse_der_elements(content: memoryview) -> list[TlvElement]:
    """Parse consecutive DER elements, which must span ``content`` exactly."""
    elements = []
    while content:
        element, content = _read_der_element(content)
        elements.append(element)
    return elements


def _read_der_element(data: memoryview) -> tuple[TlvElement, memoryview]:
    """Return the first tag-length-value element and the remaining bytes."""
    (tag, length), data = _read_bytes(data, 2)
    if length == 0x80:
        raise ValueError("DER has no open-ended lengths")
    if length > 0x80:
        length_bytes, data = _read_bytes(data, length - 0x80)
        length = int.from_bytes(length_bytes)
    content, rest = _read_bytes(data, length)
    return (tag, content), rest


def _openssh_key_size(data: memoryview) -> int:
    """Return the key size by skipping the cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(rest: memoryview, count: int) -> memoryview:
        for _ in range(count):
            _, rest = _read_length_prefixed(rest, 4)
        return rest

    n_keys, rest = _read_bytes(skip_strings(data[len(_OPENSSH_MAGIC) :], 3), 4)
    return len(data) - len(skip_strings(rest, max(int.from_bytes(n_keys), 1) + 1))


def _detect_openpgp_key(data: memoryview) -> tuple[str, int] | None:
    """Detect an RFC 9580 secret-key packet and its trailing user IDs, signatures and subkeys."""
    (_, body), rest = _read_openpgp_packet(data)
    (s2k_usage,), secret = _read_bytes(_skip_public_key_fields(body), 1)
    if s2k_usage not in _OPENPGP_S2K_USAGES or not secret:
        return None
    # The key ends at the first malformed or unrelated packet.
    with suppress(ValueError):
        while True:
            (tag, _), after_packet = _read_openpgp_packet(rest)
            if (
                tag not in _OPENPGP_TRAILING_TAGS
                and bytes(rest[:1]) not in _OPENPGP_SECRET_KEY_HEADERS
            ):
                break
            rest = after_packet
    return "openpgp_key", len(data) - len(rest)


def _skip_public_key_fields(body: memoryview) -> memoryview:
    (version, *_, algorithm), rest = _read_bytes(body, 6)
    if version in (5, 6):
        return _read_length_prefixed(rest, 4)[1]
    if version != 4 or algorithm not in _OPENPGP_FIELDS:
        raise ValueError("no known kind of OpenPGP key")
    for field in _OPENPGP_FIELDS[algorithm]:
        if field == "s":
            _, rest = _read_length_prefixed(rest, 1)
        else:
            n_bits, rest = _read_bytes(rest, 2)
            mpi, rest = _read_bytes(rest, (int.from_bytes(n_bits) + 7) // 8)
            if int.from_bytes(mpi).bit_length() != int.from_bytes(n_bits):
                raise ValueError("a number hasn't the bits that it announces")
    return rest


def _read_openpgp_packet(data: memoryview) -> tuple[TlvElement, memoryview]:
    """Return the first OpenPGP packet and the remaining bytes."""
    (header,), rest = _read_bytes(data, 1)
    if header >> 6 == 0b10 and header & 3 < 3:
        body, rest = _read_length_prefixed(rest, 1 << (header & 3))
        return (header >> 2 & 15, body), rest
    (length,), rest = _read_bytes(rest, 1)
    if header >> 6 != 0b11 or 224 <= length < 255:
        raise ValueError("no OpenPGP packet of a stated length")
    if length == 255:
        length_bytes, rest = _read_bytes(rest, 4)
        length = int.from_bytes(length_bytes)
    elif length >= 192:
        (low_byte,), rest = _read_bytes(rest, 1)
        length = (length - 192) * 256 + low_byte + 192
    body, rest = _read_bytes(rest, length)
    return (header & 63, body), rest


def _read_length_prefixed(
    data: memoryview, prefix_size: int
) -> tuple[memoryview, memoryview]:
    """Return the value after a ``prefix_size``-byte length prefix, and the remaining bytes."""
    length_bytes, rest = _read_bytes(data, prefix_size)
    return _read_bytes(rest, int.from_bytes(length_bytes))


def _read_bytes(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("a length reaches beyond its container")
    return data[:count], data[count:]
