"""Helpers for converting names from files and catalogs into valid Spark identifiers."""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterable


def quoted(name: str) -> str:
    """Backtick-quote ``name`` so that dots, spaces and accents are valid in the identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(name: str) -> str:
    """Return ``name`` if a catalog stores it unchanged, else a sanitized name with a hash suffix."""
    return name if re.fullmatch(r"[a-z0-9_]+", name) else _hashed_column_name(name)


def sanitize_column_names(
    names: Iterable[str], existing: Collection[str] = (), reserved: Collection[str] = ()
) -> dict[str, str]:
    """Map each source column name to its target column name.

    A name is kept unless a metastore would reject it, it collides with a ``reserved`` name, or it
    differs only in case from another column. Pass the table's ``existing`` columns to keep the
    mapping stable across loads.
    """
    used_names = {name.lower() for name in (*existing, *reserved)}
    mapping = {}
    for name in sorted(set(names), key=lambda name: (name != name.lower(), name)):
        is_existing = name in existing and name not in reserved
        is_available = name.lower() not in used_names and not name.lower().startswith(
            "load_"
        )
        is_valid = re.fullmatch(r"[^,:;]+", name)
        mapping[name] = (
            name
            if is_existing or (is_available and is_valid)
            else _hashed_column_name(name)
        )
        used_names.add(mapping[name].lower())
    return mapping


def resolve_names(
    names: Iterable[str] | None, valid_names: Collection[str], kind: str
) -> list[str]:
    """Return the requested names, defaulting to all valid ones. Raise ValueError if any is unknown."""
    selected = list(dict.fromkeys(names or valid_names))
    unknown = [name for name in selected if name not in valid_names]
    if unknown:
        raise ValueError(
            f"unknown {kind}: {', '.join(unknown)}; expected {', '.join(valid_names)}"
        )
    return selected


def _hashed_column_name(name: str) -> str:
    return f"{re.sub(r'[^a-z0-9]+', '_', name.lower())}_{zlib.crc32(name.encode()):08x}"
