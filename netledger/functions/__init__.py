"""Column expressions used by the jobs: addresses, range keys, log fields, text and key spans."""

from .ipv4 import (ADDRESS_SPACE, MAX_ADDRESS, address_value, dotted_to_long, parse_client_address,
                   hex_to_long, int_div, long_to_dotted, shard_first, shard_last, shard_of)
from .keyfields import KeyField, key_span, leading_number, numeric_order, numeric_prefix
from .logfields import request_time, response_bytes, status_code
from .rangekeys import decode_range_keys, encode_point_key, encode_range_key
from .text import csv_quote, split_first, strict_long, strict_long_or_fail

__all__ = [
    "ADDRESS_SPACE", "MAX_ADDRESS", "address_value", "dotted_to_long", "parse_client_address",
    "hex_to_long", "int_div", "long_to_dotted", "shard_first", "shard_last", "shard_of",
    "KeyField", "key_span", "leading_number", "numeric_order", "numeric_prefix", "request_time", "response_bytes",
    "status_code",
    "decode_range_keys", "encode_point_key", "encode_range_key", "csv_quote", "split_first",
    "strict_long", "strict_long_or_fail",
]
