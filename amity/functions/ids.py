"""Parsing of user ids and raw text fields as Spark column expressions.

All of these stay inside the JVM (no Python UDF), so they run in whole-stage
generated code next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from ids and tokens: every code point up to U+0020 (space),
#: which covers tabs, carriage returns, line feeds and other control characters.
WHITESPACE = "".join(chr(code) for code in range(0x21))

#: Largest signed 64-bit integer, as text; ids above it are invalid.
MAX_ID_TEXT = "9223372036854775807"


def strip_ws(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def drop_final_cr(col: Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def _significant_digits(token: Column) -> Column:
    # Leading zeros are allowed ("00123" is 123); keep at least one digit.
    return F.regexp_replace(token, "^0+(?=[0-9])", "")


def is_valid_id(token: Column) -> Column:
    """True when an (already trimmed) token is one or more ASCII digits <= 2^63-1."""
    digits = _significant_digits(token)
    return (
        (F.length(token) > 0)
        & (F.translate(token, "0123456789", "") == "")
        & ((F.length(digits) < 19)
           | ((F.length(digits) == 19) & (digits <= F.lit(MAX_ID_TEXT))))
    )


def id_value(token: Column) -> Column:
    """The BIGINT value of a token that passed ``is_valid_id`` (null otherwise)."""
    return F.when(is_valid_id(token), _significant_digits(token).cast("bigint"))


def means_one_of(text: Column, ids: Iterable[int]) -> Column:
    """True when ``text`` is one of ``ids``, whatever its padding and leading zeros."""
    return _significant_digits(strip_ws(text)).isin([str(i) for i in ids])
