"""Expressions that read the feed's free-form text fields.

All are built-in Spark expressions, written as Spark SQL text (the ``*_sql``
functions) so that a whole projection is handed to the JVM in one
``selectExpr``; they stay inside whole-stage code generation, and none is a
Python function called per row. ANSI mode is on, so every cast that can fail is
a ``try_`` cast. The Column-returning wrappers are for ad-hoc use.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache


# ASCII white space as JavaScript's parseInt skips it before a number.
ASCII_WS = r"[\t\n\x0B\f\r ]"


@lru_cache(maxsize=1)
def python_whitespace_class() -> str:
    """A regex class of every character Python's ``str.isspace`` accepts, built by rule."""
    chars = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    return "[" + "".join(f"\\x{{{cp:x}}}" for cp in chars) + "]"


def blank_to_null_sql(c: str) -> str:
    """Treat the empty string as absent."""
    return f"nullif({c}, '')"


def default_if_blank_sql(c: str, default: str | None) -> str:
    """Null or '' becomes ``default``; anything else (even ' ') is kept as is."""
    if default is None:
        return blank_to_null_sql(c)
    return f"coalesce(nullif({c}, ''), '{default}')"


def leading_int_sql(c: str) -> str:
    """The integer a text starts with, as ``parseInt`` reads it.

    Leading white space is skipped, then an optional sign and ASCII digits are
    taken; anything after them is ignored ('2.9' -> 2, '1x' -> 1). No digits, or
    a value outside 32 bits, gives null.
    """
    return f"try_cast(nullif(regexp_extract({c}, r'^{ASCII_WS}*([+-]?[0-9]+)', 1), '') AS INT)"


def count_or_zero_sql(c: str) -> str:
    """Casualty count as the normaliser reads it: blank is 0, else ``leading_int``."""
    return leading_int_sql(f"coalesce(nullif({c}, ''), '0')")


def crash_ts_sql(crash_date: str = "crash_date", crash_time: str = "crash_time") -> str:
    """Wall-clock crash minute, or null when the date or time is unusable.

    The first 10 characters of the date must be ``yyyy-MM-dd`` in ASCII digits
    naming a real calendar day (anything may follow), and the time must be
    exactly ``H:mm`` or ``HH:mm`` with hour 0-23 and minute 0-59. No time zone
    applies.
    """
    d, t = crash_date, crash_time
    hour = f"try_cast(substring_index({t}, ':', 1) AS INT)"
    minute = f"try_cast(substring_index({t}, ':', -1) AS INT)"
    ok = (
        f"substring({d}, 1, 10) rlike r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z' "
        f"AND {t} rlike r'^[0-9]{{1,2}}:[0-9]{{2}}\\z' AND {hour} <= 23 AND {minute} <= 59"
    )
    ts = (
        f"try_make_timestamp_ntz(try_cast(substring({d}, 1, 4) AS INT), try_cast(substring({d}, 6, 2) AS INT), "
        f"try_cast(substring({d}, 9, 2) AS INT), {hour}, {minute}, 0)"
    )
    return f"CASE WHEN {ok} THEN {ts} END"


def lenient_reason_sql(crash_date: str = "crash_date", crash_time: str = "crash_time", ts: str = "_ts") -> str:
    """'missing_date_or_time', 'bad_timestamp' or null, given the crash minute ``ts``."""
    return (
        f"CASE WHEN nullif({crash_date}, '') IS NULL OR nullif({crash_time}, '') IS NULL "
        f"THEN 'missing_date_or_time' WHEN {ts} IS NULL THEN 'bad_timestamp' END"
    )


def message_timestamp_sql(crash_date: str = "crash_date", crash_ts: str = "crash_ts") -> str:
    """The message's ``timestamp`` text: the day, 'T', the padded minute, ':00Z'."""
    return f"substring({crash_date}, 1, 10) || 'T' || substring(CAST({crash_ts} AS STRING), 12, 5) || ':00Z'"


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and the ASCII digit of the same value.

    Built from the Unicode database by rule (general category Nd), so the
    mapping follows whatever script a digit comes from.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def any_script_int_sql(c: str) -> str:
    """An integer as Python's ``int()`` accepts it, else null.

    Optional white space, an optional sign, decimal digits of any script and
    optional white space; '2.0' and '' are not integers. Null for text that does
    not match or does not fit in 32 bits.
    """
    src, dst = decimal_digit_table()
    ws = python_whitespace_class()
    ascii_text = f"regexp_replace(translate({c}, '{src}', '{dst}'), r'^{ws}+|{ws}+$', '')"
    return f"CASE WHEN {c} rlike r'^{ws}*[+-]?\\p{{Nd}}+{ws}*\\z' THEN try_cast({ascii_text} AS INT) END"


def plain_decimal_sql(c: str) -> str:
    """Predicate: ``c`` is a plain decimal number like '-73.91805' (white space allowed around)."""
    ws = python_whitespace_class()
    return f"{c} rlike r'^{ws}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+){ws}*\\z'"


def plain_double_sql(c: str) -> str:
    """A plain decimal number as DOUBLE (null when absent or not a number)."""
    ws = python_whitespace_class()
    return f"CASE WHEN {plain_decimal_sql(c)} THEN try_cast(regexp_replace({c}, r'^{ws}+|{ws}+$', '') AS DOUBLE) END"


def coordinate_sql(c: str) -> str:
    """A plain decimal rounded half up to 6 places as DECIMAL(9,6).

    Null when the text is not a plain decimal or the value needs 4 or more
    integer digits (``out_of_range``).
    """
    ws = python_whitespace_class()
    wide = f"try_cast(regexp_replace({c}, r'^{ws}+|{ws}+$', '') AS DECIMAL(38,20))"
    return f"try_cast(round(CASE WHEN {plain_decimal_sql(c)} THEN {wide} END, 6) AS DECIMAL(9,6))"
