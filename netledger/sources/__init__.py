"""Sources and sinks: stored tables, key/value text, raw lines with offsets, SequenceFiles and
bucketed tables."""

from .bucketed import read_copartitioned, write_copartitioned
from .kvtext import (job_output_records, read_job_folders, read_kv_text, read_long_pairs, split_kv,
                     write_kv_text)
from .seqfile import read_sequence_file, write_sequence_file
from .tables import read_table

__all__ = [
    "read_copartitioned", "write_copartitioned", "job_output_records", "read_job_folders",
    "read_kv_text", "read_long_pairs", "split_kv", "write_kv_text",
    "read_sequence_file", "write_sequence_file", "read_table",
]
