"""Deterministic surrogate keys.

Every warehouse key is a digest of what it identifies, so replays, restarts and
independent producers of the same record agree on it without coordination, and
no lookup join against an id table is ever needed. The layout is:

    md5( tag + part_1 + part_2 + ... )

where each part is written as ``<length in characters>:<value>``, or ``~`` when
null. The length prefix makes the encoding unambiguous (``("ab", "c")`` and
``("a", "bc")`` differ). The 32 hex digits are laid out 8-4-4-4-12 like a UUID.

Expressions are written as Spark SQL text and parsed once on the JVM side: a
key over 28 fields is one expression, not hundreds of Python-built columns.
"""

from __future__ import annotations


UUID_PATTERN = "'^(.{8})(.{4})(.{4})(.{4})(.{12})$'"
UUID_REPLACEMENT = "'$1-$2-$3-$4-$5'"


def _part_sql(p: str) -> str:
    text = f"CAST({p} AS STRING)"
    return f"coalesce(CAST(length({text}) AS STRING) || ':' || {text}, '~')"


def uuid_layout_sql(hex32: str) -> str:
    """Insert hyphens after hex digits 8, 12, 16 and 20 (the digest is referenced once)."""
    return f"regexp_replace({hex32}, {UUID_PATTERN}, {UUID_REPLACEMENT})"


def key_sql(tag: str, *parts: str) -> str:
    """SQL text of the key of ``parts`` (SQL expressions) under ``tag``."""
    body = " || ".join([f"'{tag}'"] + [_part_sql(p) for p in parts])
    return uuid_layout_sql(f"md5({body})")
