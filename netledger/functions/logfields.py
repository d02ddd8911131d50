"""Fields of combined-format access-log payloads.

``request_time`` is the text between the first ``[`` and the next ``]``, read as
``dd/Mon/yyyy:HH:MM:SS +0000`` in UTC; ``status`` is the three digits of the first
``" NNN `` sequence; ``bytes`` is the next space-separated token when it is all digits.
Anything that does not fit is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text between the first '[' and the next ']' must be exactly "dd/Mon/yyyy:HH:MM:SS +0000".
_BRACKETED_TIME = r"^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\]"
_STATUS = r"\" ([0-9]{3}) "
_BYTES = r"\" [0-9]{3} ([^ ]*)"
# A request like "GET /path HTTP/1.1": exactly three parts between the first quotes.
_REQUEST = r'^[^"]*"([^" ]+) ([^" ]+) ([^" ]+)"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_time(payload: Column | str) -> Column:
    """Request timestamp (UTC) of a payload, or NULL."""
    text = F.regexp_extract(_col(payload), _BRACKETED_TIME, 1)
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def request_part(payload: Column | str, part: int) -> Column:
    """Method (1), target (2) or protocol (3) of the request; empty unless it has exactly three parts."""
    return F.regexp_extract(_col(payload), _REQUEST, part)


def status_code(payload: Column | str) -> Column:
    """Three-digit status text, or NULL."""
    p = _col(payload)
    return F.when(p.rlike(_STATUS), F.regexp_extract(p, _STATUS, 1))


def response_bytes(payload: Column | str) -> Column:
    """Bytes served when the token after the status is all digits, else NULL."""
    p = _col(payload)
    token = F.regexp_extract(p, _BYTES, 1)
    return F.when(p.rlike(_STATUS) & token.rlike(r"^[0-9]+\z"), token.try_cast("long"))
