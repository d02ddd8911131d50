"""Structured Streaming jobs over arriving access-log lines: exactly-once loading, attribution,
hourly counts with a lateness limit and running parse-outcome counters."""

from .log_stream import (hourly_counts, outcome_counts, read_log_stream, stream_attribution, stream_dedupe,
                         stream_hourly_counts, stream_outcome_counts)

__all__ = ["hourly_counts", "outcome_counts", "read_log_stream", "stream_attribution", "stream_dedupe",
           "stream_hourly_counts", "stream_outcome_counts"]
