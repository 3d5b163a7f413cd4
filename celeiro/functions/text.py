"""Text decoding, normalization and templating."""

from __future__ import annotations

import codecs
import re
import string
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Aliases that data providers use for each supported encoding.
LATIN_1 = ("latin1", "latin-1", "iso-8859-1")
UTF_8 = ("utf-8", "utf8", "utf-8-sig")
WINDOWS_1252 = ("cp1252", "windows-1252")
ENCODINGS = LATIN_1 + UTF_8 + WINDOWS_1252

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Windows-1252 is Latin-1 except for these bytes.
_WINDOWS_BYTES = bytes(
    b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")
)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark (BOM) from a binary column."""
    has_bom = F.startswith(content, F.lit(_BYTE_ORDER_MARK))
    return F.when(
        has_bom, F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(content)


def decode(content: Column, encoding: Column) -> Column:
    """Decode a binary column, returning null for an unknown encoding or invalid bytes."""
    encoding_name = F.lower(encoding)
    latin1_text = F.decode(content, "ISO-8859-1")
    cp1252_text = F.translate(
        latin1_text, _WINDOWS_BYTES.decode("latin1"), _WINDOWS_BYTES.decode("cp1252")
    )
    return (
        F.when(encoding_name.isin(*LATIN_1), latin1_text)
        .when(encoding_name.isin(*UTF_8), F.try_validate_utf8(content.cast("string")))
        .when(encoding_name.isin(*WINDOWS_1252), cp1252_text)
    )


def decode_bytes(content: Column, encoding: str) -> Column:
    """Decode a binary column using any standard encoding, returning null for invalid bytes.

    ``utf-16`` and ``utf-32`` require a BOM. The ``ENCODINGS`` are decoded in the JVM. All others
    use Python's codecs, because Spark supports few charsets and raises on invalid bytes.
    """
    if encoding.lower() in ENCODINGS:
        return decode(content, F.lit(encoding))
    codec = normalize_encoding_name(encoding)
    requires_bom = codec in ("utf-16", "utf-32")
    boms = (
        tuple("\ufeff".encode(f"{codec}-{endian}") for endian in ("le", "be"))
        if requires_bom
        else b""
    )

    def decode_value(data: bytes | None) -> str | None:
        try:
            return (
                data.decode(codec)
                if data is not None and data.startswith(boms)
                else None
            )
        except UnicodeError:
            return None

    def decode_batch(contents: pa.Array) -> pa.Array:
        return pa.array(map(decode_value, contents.to_pylist()), pa.string())

    return F.arrow_udf(decode_batch, "string")(content)


def normalize_encoding_name(encoding: str) -> str:
    """Return the canonical name of a text encoding. Raise ValueError if it is unknown."""
    try:
        "".encode(encoding)
    except LookupError:
        raise ValueError(f"unknown encoding: {encoding}") from None
    return codecs.lookup(encoding).name


def normalize_text(text: Column) -> Column:
    """Strip accents, convert to uppercase, and trim spaces and non-breaking spaces.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct values to
    limit the overhead.
    """

    @F.pandas_udf("string")
    def normalize_batch(texts: pd.Series) -> pd.Series:
        accent_pattern = re.compile("[\u0300-\u036f]")
        return texts.map(
            lambda t: accent_pattern.sub("", unicodedata.normalize("NFD", t))
            .upper()
            .strip(" \u00a0"),
            na_action="ignore",
        )

    return normalize_batch(text)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with ``values[name]`` or the column of that name, without escaping."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values.get(name, F.col(name)).cast("string"))
    return F.concat(*parts)
