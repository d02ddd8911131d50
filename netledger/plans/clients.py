"""Jobs about client addresses: who sends the traffic, whom a rate limit would refuse, and a log safe to share."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipv4 import long_to_dotted
from ..functions.logfields import request_part, request_time
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .common import distinct_lines, valid_log, with_request_fields


def pseudonym(ip: str, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256, 128 bits kept) of an address column.

    It runs in Python because a key inside a column expression would be printed in plans and event logs.
    """
    def name_clients(ips: pd.Series) -> pd.Series:
        return ips.map({i: hmac.digest(secret, int(i).to_bytes(4, "big"), "sha256").hex()[:32] for i in ips.unique()})

    return F.pandas_udf(name_clients, "string")(F.col(ip))


def pseudonymize_access_log(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The log without client addresses, user names and query strings, each client's requests still linked.

    One ``secret`` gives an address the same pseudonym in every run. Without one, a random secret is drawn
    and forgotten, so copies from two runs cannot be linked. Short secrets could be guessed and are refused.
    """
    if secret is None:
        secret = secrets.token_bytes(32)
    elif len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    lines = distinct_lines(
        with_request_fields(valid_log(read_table(spark, tables_dir, "access_log")))
        .withColumn("_target", request_part("payload", 2)).filter((F.col("_target") != "") & F.col("status").isNotNull())
        .select("file_name", "offset", "ip", "request_time", request_part("payload", 1).alias("method"),
                F.substring_index("_target", "?", 1).alias("path"), F.col("status").cast("int"), "bytes"))
    return lines.select("file_name", "offset", pseudonym("ip", secret).alias("client"), "request_time", "method", "path",
                        "status", "bytes")


def _replay(batches: Iterator[pa.RecordBatch], burst: int, interval: int) -> Iterator[pa.RecordBatch]:
    """Follow each client's credit over rows ``ip, at, n`` sorted by client and second."""
    columns = ["ip", "requests", "refused", "first_refused"]
    client, credit, last, requests, refused, first = None, 0, 0, 0, 0, None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], columns)

    for rows in batches:
        done = []
        for ip, at, n in zip(*(rows.column(c).to_pylist() for c in ("ip", "at", "n")), strict=True):
            if ip != client:
                if client is not None:
                    done.append((client, requests, refused, first))
                client, credit, requests, refused, first = ip, burst * interval, 0, 0, None
            else:
                credit = min(burst * interval, credit + at - last)
            accepted = min(n, credit // interval)
            credit, last, requests = credit - accepted * interval, at, requests + n
            if accepted < n:
                refused += n - accepted
                first = at if first is None else first
        yield batch(done)
    if client is not None:
        yield batch([(client, requests, refused, first)])


def replay_rate_limit(spark: SparkSession, tables_dir: str, burst: int = 6, interval: int = 600) -> DataFrame:
    """Requests that a limit of ``burst`` at once, then one every ``interval`` seconds, would refuse per client.

    Requests of one second are counted first: which of them are refused does not matter to the result. A
    client thus has at most one row per second of the log, however many requests it sends, and those rows
    stream past one running credit.
    """
    lines = distinct_lines(valid_log(read_table(spark, tables_dir, "access_log"))
                           .select("file_name", "offset", "ip", F.unix_seconds(request_time("payload")).alias("at"))
                           .filter(F.col("at").isNotNull()))
    seconds = lines.groupBy("ip", "at").agg(F.count(F.lit(1)).alias("n"))
    replayed = seconds.repartition("ip").sortWithinPartitions("ip", "at").mapInArrow(
        lambda batches: _replay(batches, burst, interval), "ip long, requests long, refused long, first_refused long")
    return replayed.select("ip", "requests", "refused", F.timestamp_seconds("first_refused").alias("first_refused_at"))


def _block_totals(clients: DataFrame, shortest: int, longest: int) -> DataFrame:
    """``first, length, lines, clients`` of every address block of the given prefix lengths."""
    return (clients.withColumn("length", F.explode(F.sequence(F.lit(shortest), F.lit(longest))))
            .groupBy(F.expr("shiftleft(shiftright(ip, 32 - length), 32 - length)").alias("first"), "length")
            .agg(F.sum("lines").alias("lines"), F.sum("clients").alias("clients")))


def heavy_client_blocks(spark: SparkSession, tables_dir: str, parts: int = 100) -> DataFrame:
    """Address blocks that send at least one of ``parts`` equal parts of the lines, smaller reported blocks left out.

    A reported block holds that many lines, so each prefix length has at most ``parts`` candidates. Lengths up
    to 16 are added up from the 65,536 blocks of length 16, longer ones only inside those that are heavy.
    The choice among the candidates, at most 33 for each part, is made in the driver.
    """
    ensure_checkpoint_dir(spark)
    clients = (distinct_lines(valid_log(read_table(spark, tables_dir, "access_log")).select("file_name", "offset", "ip"))
               .groupBy("ip").agg(F.count(F.lit(1)).alias("lines"), F.lit(1).cast("long").alias("clients")).checkpoint())
    wide = _block_totals(clients, 16, 16).select(F.col("first").alias("ip"), "lines", "clients").checkpoint()
    total = wide.agg(F.sum("lines")).first()[0] or 0
    heavy = F.col("lines") * parts >= total
    inside = clients.join(F.broadcast(wide.filter(heavy).select(F.shiftright("ip", 16).alias("_top"))),
                          F.shiftright("ip", 16) == F.col("_top"), "left_semi")
    candidates = _block_totals(wide, 0, 16).union(_block_totals(inside, 17, 32)).filter(heavy).collect()
    reported: list[tuple[int, int, int, int, int]] = []
    for b in sorted(candidates, key=lambda b: -b.length):
        end = b.first + 2 ** (32 - b.length)
        own = b.lines - sum(r[4] for r in reported if b.first <= r[0] < end)
        if own > 0 and own * parts >= total:
            reported.append((b.first, b.length, b.lines, b.clients, own))
    found = spark.createDataFrame(reported, "first long, length int, lines long, clients long, own_lines long")
    return found.select(F.concat(long_to_dotted("first"), F.lit("/"), "length").alias("block"), "lines", "clients",
                        "own_lines")
