"""Text helpers: key/value splitting, strict integer parsing and CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as written by a program: optional sign, then ASCII digits only.
STRICT_LONG = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_first(line: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """(key, value) split at the first ``sep``; with no separator the line is the key and value ''."""
    ln = _col(line)
    pos = F.instr(ln, sep)
    key = F.when(pos > 0, ln.substr(F.lit(1), pos - 1)).otherwise(ln)
    value = F.when(pos > 0, ln.substr(pos + len(sep), F.length(ln) + 1)).otherwise(F.lit(""))
    return key, value


def strict_long(text: Column | str) -> Column:
    """Signed 64-bit value of an optional sign plus ASCII digits, else NULL (no trimming)."""
    t = _col(text)
    return F.when(t.rlike(STRICT_LONG), t.try_cast("decimal(38,0)")).try_cast("long")


def strict_long_or_fail(text: Column | str, what: str = "value") -> Column:
    """Like :func:`strict_long` but raises, naming the bad text, when it does not parse."""
    t = _col(text)
    v = strict_long(t)
    return F.when(v.isNotNull(), v).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), F.coalesce(t, F.lit("NULL")), F.lit("'")))
    ).cast("long")


def csv_quote(text: Column) -> Column:
    """Wrap text in double quotes, doubling inner quotes (RFC 4180)."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
