"""Range-record keys: decoding registry text keys and encoding the fixed-width key format.

A *range* key is two 8-digit hex numbers (either case) joined by ``:``, or two dotted quads
joined by ``:``; both bounds are inclusive. A *point* key is 8 hex digits followed by ``;``.
A *fragment* key is four 8-digit hex numbers joined by ``:`` (clipped bounds, then original
bounds). Anything else is invalid. Keys are never trimmed.

In the encoded form (lower-case, fixed width) byte order equals numeric order, and because
``:`` sorts before ``;`` a range key sorts before the point key of its first address.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ipv4 import QUAD, dotted_to_long

_HEX8 = "[0-9A-Fa-f]{8}"


def _patterns(range_sep: str, point_suffix: str) -> tuple[str, str, str, str]:
    r, p = re.escape(range_sep), re.escape(point_suffix)
    return (rf"^({_HEX8}){r}({_HEX8})\z", rf"^({QUAD}){r}({QUAD})\z", rf"^({_HEX8}){p}\z",
            rf"^({_HEX8}){r}({_HEX8}){r}({_HEX8}){r}({_HEX8})\z")


HEX_RANGE, DOTTED_RANGE, POINT_KEY, FRAGMENT_KEY = _patterns(":", ";")


def _hex(c: Column) -> Column:
    return F.conv(c, 16, 10).try_cast("long")


def decode_range_keys(df: DataFrame, key_col: str = "range_key", range_sep: str = ":",
                      point_suffix: str = ";") -> DataFrame:
    """Add ``kind, range_begin, range_end, swapped, reject_reason`` decoded from ``key_col``.

    ``kind`` is ``range``, ``point``, ``fragment`` or ``invalid``. Only ranges carry bounds;
    reversed bounds are swapped (``swapped`` true). Rejected rows get the reason
    ``point key``, ``fragment key`` or ``invalid key``.
    """
    check_separators(range_sep, point_suffix)
    hex_range, dotted_range, point_key, fragment_key = _patterns(range_sep, point_suffix)
    k = F.col(key_col)
    hex_a = _hex(F.regexp_extract(k, hex_range, 1))
    hex_b = _hex(F.regexp_extract(k, hex_range, 2))
    dot_a = dotted_to_long(F.regexp_extract(k, dotted_range, 1))
    dot_b = dotted_to_long(F.regexp_extract(k, dotted_range, 2))
    is_hex = k.rlike(hex_range)
    is_dotted = k.rlike(dotted_range)
    first = F.when(is_hex, hex_a).when(is_dotted, dot_a)
    second = F.when(is_hex, hex_b).when(is_dotted, dot_b)
    kind = (F.when(is_hex | is_dotted, F.lit("range"))
            .when(k.rlike(point_key), F.lit("point"))
            .when(k.rlike(fragment_key), F.lit("fragment"))
            .otherwise(F.lit("invalid")))
    return (
        df.withColumn("_first", first).withColumn("_second", second)
        .withColumn("kind", kind)
        .withColumn("range_begin", F.least("_first", "_second"))
        .withColumn("range_end", F.greatest("_first", "_second"))
        .withColumn("swapped", F.when(F.col("kind") == "range", F.col("_first") > F.col("_second")))
        .withColumn("reject_reason", F.when(F.col("kind") == "point", F.lit("point key"))
                    .when(F.col("kind") == "fragment", F.lit("fragment key"))
                    .when(F.col("kind") == "invalid", F.lit("invalid key")))
        .drop("_first", "_second")
    )


def encode_range_key(begin: Column | str, end: Column | str, sep: str = ":") -> Column:
    """Fixed-width key ``bbbbbbbb:eeeeeeee`` (lower-case hex) whose byte order is numeric order."""
    b = F.col(begin) if isinstance(begin, str) else begin
    e = F.col(end) if isinstance(end, str) else end
    return F.concat(F.format_string("%08x", b), F.lit(sep), F.format_string("%08x", e))


def encode_point_key(address: Column | str, suffix: str = ";") -> Column:
    """Fixed-width point key ``aaaaaaaa;``; it sorts after every range key beginning at a."""
    a = F.col(address) if isinstance(address, str) else address
    return F.concat(F.format_string("%08x", a), F.lit(suffix))


def check_separators(range_sep: str, point_suffix: str) -> None:
    """Separators must be single non-hex characters with ``range_sep < point_suffix``."""
    for s in (range_sep, point_suffix):
        if len(s) != 1 or s in "0123456789abcdefABCDEF":
            raise ValueError(f"separator {s!r} must be one non-hex character")
    if not range_sep < point_suffix:
        raise ValueError("the range separator must sort before the point suffix")
