"""Key-field spans in the style of ``sort -k``.

A :class:`KeyField` names a span of a delimited key from character ``begin_char`` of field
``begin_field`` to character ``end_char`` of field ``end_field``. Fields and characters count
from 1 (characters as code points); ``end_field = 0`` means the end of the key and
``end_char = 0`` the end of that field. The span keeps inner separators, a character offset
may run past its field into the following text, an end past the key is clamped, and a start
past the key gives NULL ("missing"). Consecutive separators delimit empty fields.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyField:
    begin_field: int
    begin_char: int = 1
    end_field: int = 0
    end_char: int = 0
    numeric: bool = False
    reverse: bool = False

    @staticmethod
    def of(span: str, numeric: bool = False, reverse: bool = False) -> "KeyField":
        """Build from the short form ``f1[.c1][,f2[.c2]]``."""
        m = re.fullmatch(r"(\d+)(?:\.(\d+))?(?:,(\d+)(?:\.(\d+))?)?", span)
        if not m:
            raise ValueError(f"bad key span {span!r}")
        f1, c1, f2, c2 = m.groups()
        return KeyField(int(f1), int(c1 or 1), int(f2 or 0), int(c2 or 0), numeric, reverse)


def _field_start(key: Column, field: int, sep: str) -> Column:
    """1-based start of ``field`` (assumes the field exists)."""
    if field <= 1:
        return F.lit(1)
    return F.length(F.substring_index(key, sep, field - 1)) + len(sep) + 1


def key_span(key: Column | str, kf: KeyField, sep: str = "\t") -> Column:
    """Text of the span ``kf`` of ``key``, or NULL when the span starts past the key."""
    k = F.col(key) if isinstance(key, str) else key
    fields = F.split(k, re.escape(sep), -1)
    n_fields = F.size(fields)
    klen = F.length(k)
    start = F.when(F.lit(kf.begin_field) <= n_fields,
                   _field_start(k, kf.begin_field, sep) + (kf.begin_char - 1))
    if kf.end_field == 0:
        end = klen
    else:
        f_start = _field_start(k, kf.end_field, sep)
        if kf.end_char == 0:
            f_end = f_start + F.length(F.get(fields, kf.end_field - 1)) - 1
        else:
            f_end = f_start + (kf.end_char - 1)
        end = F.when(F.lit(kf.end_field) <= n_fields, F.least(f_end, klen)).otherwise(klen)
    length = F.greatest(end - start + 1, F.lit(0))
    return F.when(start.isNotNull() & (start <= klen), k.substr(start, length))


def numeric_prefix(span: Column) -> Column:
    """Numeric sort value of a span: optional '-', digits, optional fraction, read from the start.

    Leading zeros are ignored and ``-0`` equals 0; a present span without a number is 0 and a
    missing span stays NULL.
    """
    text = F.regexp_extract(span, r"^(-?[0-9]*(\.[0-9]+)?)", 1)
    value = text.try_cast("decimal(38,10)")
    return F.when(span.isNotNull(), F.coalesce(value, F.lit(0).cast("decimal(38,10)")))


def leading_number(span: Column) -> Column:
    """The number a span starts with, as text: optional '-', digits, optional fraction."""
    return F.regexp_extract(span, r"^-?[0-9]*(?:\.[0-9]+)?", 0)


def numeric_order(number: Column) -> Column:
    """Text whose byte order is the numeric order of :func:`leading_number`, for numbers of any length.

    It holds the sign, the count of digits without leading zeros, the digits and the fraction. Negative
    numbers have each digit replaced by its complement to 9, so that larger magnitudes come first. Text
    without a digit counts as 0; NULL stays NULL.
    """
    unsigned = F.ltrim(number, F.lit("-"))
    whole = F.substring_index(unsigned, ".", 1)
    digits = F.ltrim(whole, F.lit("0"))
    fraction = F.rtrim(unsigned.substr(F.length(whole) + 2, F.length(unsigned)), F.lit("0"))
    magnitude = F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits, fraction)
    return F.when(number.isNotNull(), F.when(F.ltrim(unsigned, F.lit("0.")) == "", F.lit("1"))
                  .when(~number.startswith("-"), F.concat(F.lit("2"), magnitude))
                  .otherwise(F.concat(F.lit("0"), F.translate(magnitude, "0123456789", "9876543210"), F.lit("~"))))
