"""IPv4 address expressions.

Addresses are unsigned 32-bit values held in a ``long`` (0..4294967295). All helpers are
built-in Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ADDRESS = 4294967295
ADDRESS_SPACE = 4294967296

# One part of a dotted quad: 1 to 3 ASCII digits with a value of at most 255.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
QUAD = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
# A dotted quad: four parts of 1 to 3 ASCII digits, each 0..255.
DOTTED_QUAD = rf"^{QUAD}\z"
# A client address written as exactly 7 or 8 hex digits, either case.
HEX_ADDRESS = r"^[0-9A-Fa-f]{7,8}\z"
HEX8 = r"^[0-9A-Fa-f]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quad_value(text: Column) -> Column:
    parts = F.split(text, r"\.")
    return (F.get(parts, 0).cast("long") * 16777216 + F.get(parts, 1).cast("long") * 65536
            + F.get(parts, 2).cast("long") * 256 + F.get(parts, 3).cast("long"))


def dotted_to_long(text: Column | str) -> Column:
    """Value of a dotted quad, or NULL unless it has four parts of 1-3 digits, each 0..255."""
    t = _col(text)
    return F.when(t.rlike(DOTTED_QUAD), _quad_value(t))


def hex_to_long(text: Column | str, pattern: str = HEX_ADDRESS) -> Column:
    """Value of a hex address matching ``pattern`` (7 or 8 digits by default), else NULL."""
    t = _col(text)
    return F.when(t.rlike(pattern), F.conv(t, 16, 10).try_cast("long"))


def address_value(text: Column | str, allow_hex: bool = True) -> Column:
    """Dotted quad, or (when ``allow_hex``) 7/8 hex digits, to its unsigned value; else NULL."""
    dotted = dotted_to_long(text)
    return F.coalesce(dotted, hex_to_long(text)) if allow_hex else dotted


def long_to_dotted(value: Column | str) -> Column:
    """Dotted decimal text of an address value, without leading zeros."""
    v = _col(value)
    octets = [F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(v.isNotNull(), F.concat_ws(".", *octets))


# A log line starting with a valid client address followed by a space.
_DOTTED_CLIENT = rf"^{QUAD} "
_HEX_CLIENT = r"^[0-9A-Fa-f]{7,8} "


def client_address(line: Column | str) -> tuple[Column, Column]:
    """(ip, reject_reason) of an access-log line.

    The client address is the text before the first space, which must sit at 0-based
    position 7 to 15; it is valid as a dotted quad or as 7 or 8 hex digits (an anchored
    pattern that ends in the space enforces both). Rejected lines get the reason
    ``'no address'`` (space missing or misplaced) or ``'bad address'``.
    """
    ln = _col(line)
    prefix = F.substring_index(ln, " ", 1)
    ip = (F.when(ln.rlike(_DOTTED_CLIENT), _quad_value(prefix))
          .when(ln.rlike(_HEX_CLIENT), F.conv(prefix, 16, 10).cast("long")))
    sp = F.instr(ln, " ")
    reason = (F.when(ip.isNotNull(), F.lit(None).cast("string"))
              .when((sp >= 8) & (sp <= 16), F.lit("bad address"))
              .otherwise(F.lit("no address")))
    return ip, reason


def parse_client_address(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ip``, ``payload`` and ``reject_reason`` parsed from an access-log line column.

    The payload is everything after the first space, unchanged; rejected lines get NULL ip
    and payload (see :func:`client_address` for the rules).
    """
    ip, reason = client_address(line)
    ln = F.col(line)
    with_ip = df.withColumn("ip", ip)
    return (with_ip.withColumn("reject_reason", reason)
            .withColumn("payload", F.when(F.col("ip").isNotNull(),
                                          ln.substr(F.instr(ln, " ") + 1, F.length(ln) + 1))))


def int_div(column_name: str, divisor: int) -> Column:
    """Exact integer division truncating toward zero (SQL ``div``) of a named long column."""
    return F.expr(f"`{column_name}` div {int(divisor)}")


def shard_of(address_col: str, shards: int) -> Column:
    """Equal-width contiguous shard of a named address column: min(n - 1, (a - 1) div (2^32 div n)).

    Upper bounds are inclusive: shard 0 is [0, span], shard k is [k*span + 1, (k+1)*span]
    and the last shard ends at 4294967295. ``div`` truncates toward zero, so address 0 is in
    shard 0.
    """
    span = ADDRESS_SPACE // shards
    return F.least(F.lit(shards - 1), F.expr(f"(`{address_col}` - 1) div {span}")).cast("int")


def shard_first(shard: Column, shards: int) -> Column:
    """First address of a shard."""
    span = ADDRESS_SPACE // shards
    return F.when(shard == 0, F.lit(0).cast("long")).otherwise(shard.cast("long") * span + 1)


def shard_last(shard: Column, shards: int) -> Column:
    """Last address of a shard (inclusive)."""
    span = ADDRESS_SPACE // shards
    return F.when(shard == shards - 1, F.lit(MAX_ADDRESS).cast("long")).otherwise(
        (shard.cast("long") + 1) * span)
