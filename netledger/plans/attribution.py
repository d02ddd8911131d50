"""Attribution jobs: access-log lines matched to the network ranges that contain their address.

The flagship, :func:`attribute_access_log`, parses log lines, decodes and validates range
records, joins them with the binned range join, writes a TAB-separated report and counts
rejects. The other jobs here reuse the same parse, decode and join steps for per-network
traffic, per-shard runs, funnels and quality counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ipv4 import ADDRESS_SPACE, dotted_to_long, long_to_dotted
from ..functions.logfields import request_time
from ..operators.intervals import narrowest_owners, points_within
from ..operators.ordering import number_rows, summarise_before
from ..operators.quality import counter_report, error_budget, stage_funnel
from ..operators.range_join import range_join
from ..operators.shards import shard_by_address, shard_load, split_ranges
from ..session import output_path
from ..sources.kvtext import read_job_folders
from ..sources.tables import read_table
from .common import (attribute, decode_ranges, distinct_lines, parse_log, render_matches, report_line,
                     valid_log, valid_ranges, with_request_fields)

from .networks import listings_in_time


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "access_log"), read_table(spark, tables_dir, "networks")


def log_outcome_totals(log: DataFrame, networks: DataFrame) -> DataFrame:
    """One row of log-line totals: ``total, no_address, bad_address, valid, matched, unmatched,
    matches`` (match rows of the attribution).

    Lines are first counted per (address, reason), so the range join runs over distinct client
    addresses instead of lines; a hot address is one row. Every stored row counts.
    """
    per_ip = parse_log(log).groupBy("ip", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    valid_ips = per_ip.filter(F.col("reject_reason").isNull()).select("ip", "rows")
    hits = (attribute(valid_ips, valid_ranges(networks, ()), how="left")
            .groupBy("ip", "rows").agg(F.count("range_begin").alias("m")))
    line_totals = per_ip.agg(
        F.sum("rows").alias("total"),
        F.sum(F.when(F.col("reject_reason") == "no address", F.col("rows")).otherwise(0)).alias("no_address"),
        F.sum(F.when(F.col("reject_reason") == "bad address", F.col("rows")).otherwise(0)).alias("bad_address"))
    match_totals = hits.agg(
        F.sum("rows").alias("valid"),
        F.sum(F.when(F.col("m") > 0, F.col("rows")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("m") == 0, F.col("rows")).otherwise(0)).alias("unmatched"),
        F.sum(F.col("rows") * F.col("m")).alias("matches"))
    names = ["total", "no_address", "bad_address", "valid", "matched", "unmatched", "matches"]
    both = line_totals.unionByName(match_totals, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in names])


def _counters(one_row: DataFrame, group: str, names: dict[str, str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).cast("long").alias("value"))
                        for n, c in names.items()])
    return one_row.select(F.explode(entries).alias("_e")).select(
        F.lit(group).alias("group"), F.col("_e.name").alias("name"), F.col("_e.value").alias("value"))


def reject_counts(log: DataFrame, networks: DataFrame) -> DataFrame:
    """Counter report of log lines and range records by outcome and reject reason.

    Group ``log``: total, no address, bad address, valid, matched, unmatched. Group
    ``ranges``: total, point key, invalid key (anything neither range nor point), valid,
    swapped. Every stored row counts, repeats included; all names are always present.
    """
    log_counts = _counters(log_outcome_totals(log, networks), "log", {
        "total": "total", "no address": "no_address", "bad address": "bad_address", "valid": "valid",
        "matched": "matched", "unmatched": "unmatched"})
    decoded = decode_ranges(networks)
    range_counts = counter_report(decoded, "ranges", {
        "total": F.lit(True),
        "point key": F.col("kind") == "point",
        "invalid key": ~F.col("kind").isin("range", "point"),
        "valid": F.col("kind") == "range",
        "swapped": F.coalesce(F.col("swapped"), F.lit(False)),
    })
    return log_counts.unionByName(range_counts)


def attribute_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         **join_options) -> DataFrame:
    """Attribute every access-log line to each valid range containing its client address.

    Writes under ``out_dir``: ``matches`` (typed report rows, Parquet), ``report`` (text lines
    ``ip TAB begin TAB end TAB name TAB payload``) and ``rejects`` (counter report). Returns the
    stored match rows ``file_name, offset, ip, range_begin, range_end, name, payload``.
    """
    out_dir = out_dir or output_path(spark, "attribution")
    log, networks = _inputs(spark, tables_dir)
    matches = render_matches(attribute(valid_log(log), valid_ranges(networks), **join_options))
    matches.write.mode("errorifexists").parquet(f"{out_dir}/matches")
    stored = spark.read.parquet(f"{out_dir}/matches")
    report_line(stored).write.mode("errorifexists").option("lineSep", "\n").text(f"{out_dir}/report")
    reject_counts(log, networks).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return stored


def attribute_access_log_sharded(spark: SparkSession, tables_dir: str, shards: int = 10,
                                 out_dir: str | None = None, **join_options) -> DataFrame:
    """The attribution run over ``shards`` contiguous address shards.

    Ranges are split into per-shard fragments; each point joins the fragments of its own shard,
    so a range crossing shards still yields one row per contained line. Writes ``report/shard=k``
    text folders (one per shard), ``matches`` partitioned by shard and ``shard_load``. Returns the
    match rows with ``shard`` and the original, unclipped bounds.
    """
    out_dir = out_dir or output_path(spark, "attribution-sharded")
    log, networks = _inputs(spark, tables_dir)
    fragments = split_ranges(valid_ranges(networks), shards)
    points = shard_by_address(valid_log(log), "ip", shards, "_shard")
    frags = fragments.withColumnRenamed("shard", "_fshard")
    joined = attribute(points, frags.withColumnRenamed("range_begin", "_rb").withColumnRenamed("range_end", "_re")
                       .withColumnRenamed("frag_begin", "range_begin").withColumnRenamed("frag_end", "range_end"),
                       extra_condition=F.col("_shard") == F.col("_fshard"), **join_options)
    typed = joined.select(F.col("_shard").alias("shard"), "file_name", "offset", "ip",
                          F.col("_rb").alias("range_begin"), F.col("_re").alias("range_end"), "name", "payload")
    rendered = render_matches(typed, extra=("shard",))
    # Range-partition on shard, address and line so every task writes a balanced slice of one or two
    # shard folders, and the lines of a busy address are shared by several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rendered.repartitionByRange(parts, "shard", "ip", "file_name", "offset").write.mode("errorifexists").partitionBy("shard")
     .parquet(f"{out_dir}/matches"))
    stored = spark.read.parquet(f"{out_dir}/matches")
    report = stored.select("shard", F.concat_ws("\t", "ip", "range_begin", "range_end",
                                                 F.coalesce("name", F.lit("")), "payload").alias("value"))
    report.write.mode("errorifexists").partitionBy("shard").option("lineSep", "\n").text(f"{out_dir}/report")
    shard_load(fragments, shards).write.mode("errorifexists").parquet(f"{out_dir}/shard_load")
    return stored.select(F.col("shard").cast("int"), "file_name", "offset", "ip", "range_begin",
                         "range_end", "name", "payload")


def read_report_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read report text folders (part files only; missing folders skipped) as typed columns.

    Each line is ``ip, begin, end, name`` then the payload as the rest of the line.
    """
    lines = read_job_folders(spark, {f"part{i}": f for i, f in enumerate(folders)}, sep="\n")
    parts = F.split(F.col("key"), "\t", 5)
    return lines.select(F.get(parts, 0).alias("ip"), F.get(parts, 1).alias("range_begin"),
                        F.get(parts, 2).alias("range_end"), F.get(parts, 3).alias("name"),
                        F.get(parts, 4).alias("payload"))


def merge_report_parts(spark: SparkSession, folders: list[str], out_path: str | None = None,
                       single_file: bool = False) -> DataFrame:
    """Merge report folders into one report ordered by address, range and name.

    A row-preserving union (no join between folders) sorted by the numeric values of ip, begin
    and end (unparseable ones last), then name and payload by bytes; ``pos`` is the 1-based
    position. The ordered report is written as successive part files, or by one task as
    one file when ``single_file`` is true.
    """
    # Address values are columns of their own, or the sort would parse the text again in every comparison.
    keys = {f"_{c}": F.coalesce(dotted_to_long(c), F.lit(ADDRESS_SPACE)) for c in ("ip", "range_begin", "range_end")}
    rows = read_report_folders(spark, folders).withColumns(keys)
    ranked = number_rows(rows.orderBy(*keys, "name", "payload").drop(*keys))
    if out_path:
        # Numbered rows keep their order, so only one single file needs another sort.
        ordered = ranked.orderBy("pos").coalesce(1) if single_file else ranked
        (ordered.select(F.concat_ws("\t", "ip", "range_begin", "range_end", "name", "payload").alias("value"))
         .write.mode("errorifexists").option("lineSep", "\n").text(out_path))
    return ranked.select("pos", "ip", "range_begin", "range_end", "name", "payload")


def merge_attribution_parts(spark: SparkSession, tables_dir: str, shards: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Run the sharded attribution, then merge its per-shard report folders into one report."""
    out_dir = out_dir or output_path(spark, "attribution-merge")
    attribute_access_log_sharded(spark, tables_dir, shards, f"{out_dir}/sharded")
    folders = [f"{out_dir}/sharded/report/shard={k}" for k in range(shards)]
    return merge_report_parts(spark, folders, f"{out_dir}/merged")


def daily_attribution_append(spark: SparkSession, tables_dir: str, day: str | None = None,
                             table_path: str | None = None, **join_options) -> DataFrame:
    """Attribute one ingestion day (or, with ``day=None``, every day) into a day-partitioned table.

    Input rows are those ingested on the day, re-delivered copies kept once. The day's partition
    of ``table_path`` is written as a folder of its own, also when nothing matched, so a rerun
    replaces that day and touches no other; ``day=None`` replaces the whole table. Reject counts for the day go to ``{table_path}_rejects``. Returns the stored table.
    """
    table_path = table_path or output_path(spark, "attribution-daily")
    log, networks = _inputs(spark, tables_dir)
    log = log.withColumn("ingest_day", F.to_date("ingested_at"))
    if day is not None:
        log = log.filter(F.col("ingest_day") == F.lit(day).cast("date"))
    log = distinct_lines(log)
    matches = render_matches(attribute(valid_log(log, keep=("ingest_day",)), valid_ranges(networks),
                                       **join_options), extra=("ingest_day",))
    parsed = parse_log(log, keep=("ingest_day",))
    rejects = (parsed.groupBy("ingest_day")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("reject_reason") == "no address").alias("no_address"),
                    F.count_if(F.col("reject_reason") == "bad address").alias("bad_address"),
                    F.count_if(F.col("reject_reason").isNull()).alias("valid")))
    for rows, path in ((matches, table_path), (rejects, f"{table_path}_rejects")):
        if day is None:
            rows.write.mode("overwrite").partitionBy("ingest_day").parquet(path)
        else:
            rows.drop("ingest_day").write.mode("overwrite").parquet(f"{path}/ingest_day={day}")
    stored = spark.read.parquet(table_path)
    if day is not None:
        stored = stored.filter(F.col("ingest_day") == F.lit(day).cast("date"))
    return stored.select("ingest_day", "file_name", "offset", "ip", "range_begin", "range_end", "name", "payload")


def access_log_counter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter report of log lines and range records by outcome and reject reason."""
    log, networks = _inputs(spark, tables_dir)
    return reject_counts(log, networks)


def access_log_error_budget(spark: SparkSession, tables_dir: str, min_ok: float = 0.9) -> DataFrame:
    """Judge the log load against an error budget: total, parsed, rejected and status."""
    parsed = parse_log(read_table(spark, tables_dir, "access_log"))
    return error_budget(parsed, F.col("reject_reason").isNull(), min_ok)


def access_log_stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of the attribution's stages: read, parse, attribute, report.

    All counts come from one query of plain aggregates, so retried tasks never count twice.
    """
    log, networks = _inputs(spark, tables_dir)
    return stage_funnel(log_outcome_totals(log, networks),
                        [("read", "total", "total"), ("parse", "total", "valid"),
                         ("attribute", "valid", "matched"), ("report", "matched", "matches")])


def _distinct_attributed(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines joined to valid ranges: one row per (stored line, range row).

    Re-delivered copies of a line are not removed here: they are identical rows, so the
    per-(name, line) deduplication each report does after the join removes them too, and the
    log is shuffled once instead of twice.
    """
    log, networks = _inputs(spark, tables_dir)
    lines = with_request_fields(valid_log(log, keep)).drop("payload")
    return attribute(lines, valid_ranges(networks))


def _per_name_lines(matches: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per (name, line) with ``columns`` (all derived from the line): a line inside two
    ranges of one name, or delivered twice, counts once."""
    return matches.select("name", "file_name", "offset", *columns).distinct()


def network_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct clients and bytes served per network name (NULL name its own group)."""
    per_name = _per_name_lines(_distinct_attributed(spark, tables_dir), ("ip", "bytes"))
    return per_name.groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("clients"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def approx_distinct_clients_by_network(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients per network name from mergeable HLL sketches.

    DataSketches HLL keeps small groups as lists of hashed coupons (near exact) and large ones
    as ``2^lg_config_k`` registers (relative standard error about 0.8% at the default 14), so
    state stays small for small networks and bounded for huge ones.
    """
    matches = _distinct_attributed(spark, tables_dir)
    return (matches.groupBy("name").agg(F.hll_sketch_agg("ip", lg_config_k).alias("_s"))
            .select("name", F.hll_sketch_estimate("_s").cast("double").alias("clients_estimate")))


def approx_response_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes per network name."""
    per_name = _per_name_lines(_distinct_attributed(spark, tables_dir), ("bytes",)).filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (per_name.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("name", "n", *[F.col("_q")[i].cast("double").alias(a) for i, a in enumerate(("p50", "p90", "p99"))]))


def top_networks_by_requests(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per request day, the ``top`` network names with the most attributed requests."""
    matches = (_distinct_attributed(spark, tables_dir)
               .filter(F.col("request_time").isNotNull() & F.col("name").isNotNull())
               .withColumn("day", F.to_date("request_time")))
    counts = _per_name_lines(matches, ("day",)).groupBy("day", "name").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "name", "requests"))


def network_status_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed requests per network name, request hour and status class (``2xx`` ...)."""
    matches = (_distinct_attributed(spark, tables_dir)
               .filter(F.col("request_time").isNotNull() & F.col("status").isNotNull())
               .withColumn("hour", F.date_trunc("hour", "request_time"))
               .withColumn("status_class", F.concat(F.substring("status", 1, 1), F.lit("xx"))))
    return (_per_name_lines(matches, ("hour", "status_class")).groupBy("name", "hour", "status_class")
            .agg(F.count(F.lit(1)).alias("requests")))


def network_traffic_spikes(spark: SparkSession, tables_dir: str, factor: int = 2, least: int = 10) -> DataFrame:
    """Hours in which a network had more than ``factor`` times its hourly average of the 24 hours before.

    Hours with fewer than ``least`` requests are left out, and so is the log's first day, which has no whole
    day before it. A name has one row per hour when its hours are compared.
    """
    first = valid_log(read_table(spark, tables_dir, "access_log")).agg(
        F.min(F.unix_seconds(request_time("payload")))).first()[0] or 0
    matches = (_distinct_attributed(spark, tables_dir).filter(F.col("request_time").isNotNull())
               .withColumn("hour", F.date_trunc("hour", "request_time")))
    hours = _per_name_lines(matches, ("hour",)).groupBy("name", "hour").agg(F.count(F.lit(1)).alias("requests"))
    number = F.expr("unix_seconds(hour) div 3600")
    complete = number >= first // 3600 + 24
    day_before = Window.partitionBy("name").orderBy(number).rangeBetween(-24, -1)
    judged = hours.withColumn("_day", F.coalesce(F.sum("requests").over(day_before), F.lit(0)))
    return (judged.filter(complete & (F.col("requests") >= least) & (F.col("requests") * 24 > F.col("_day") * factor))
            .select("name", "hour", "requests", (F.col("_day") / 24).alias("usual")))


def network_daily_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct client addresses and requests per request day and network name."""
    matches = (_distinct_attributed(spark, tables_dir).filter(F.col("request_time").isNotNull())
               .withColumn("day", F.to_date("request_time")))
    return (_per_name_lines(matches, ("day", "ip")).groupBy("day", "name")
            .agg(F.countDistinct("ip").alias("clients"), F.count(F.lit(1)).alias("requests")))


def range_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines and clients per distinct valid range (begin, end, name), idle ranges included."""
    log, networks = _inputs(spark, tables_dir)
    ranges = valid_ranges(networks).distinct()
    clients = (distinct_lines(valid_log(log).select("file_name", "offset", "ip")).groupBy("ip")
               .agg(F.count(F.lit(1)).alias("hits"), F.lit(1).alias("clients")))
    return ranges.join(points_within(clients, ranges, ["hits", "clients"]), ["range_begin", "range_end"]).select(
        "range_begin", "range_end", "name", "hits", "clients")


def most_specific_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct valid line, the narrowest valid range containing its address.

    Ties go to the smaller begin, then name by bytes (NULL last). Lines in no range keep NULL range
    columns. Ranges are first compiled into disjoint segments, so a line meets one of them at most.
    """
    log, networks = _inputs(spark, tables_dir)
    named = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name"))
    ranges = valid_ranges(networks).groupBy("range_begin", "range_end").agg(named.alias("_n")).select(
        "range_begin", "range_end", F.col("_n.name").alias("name"))
    lines = distinct_lines(valid_log(log).select("file_name", "offset", "ip"))
    found = range_join(lines, narrowest_owners(ranges), begin="segment_begin", end="segment_end", how="left")
    return found.select("file_name", "offset", "ip", "range_begin", "range_end", "name")


def attribute_log_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's networks under the listing in force when it was made.

    A listing holds from its time to that of the range's next one, so every line meets at most one
    listing of a range and later renames leave it as it is.
    """
    log, networks = _inputs(spark, tables_dir)
    lines = distinct_lines(valid_log(log).select("file_name", "offset", "ip", request_time("payload").alias("request_time"))
                           .filter(F.col("request_time").isNotNull()))
    listings = listings_in_time(valid_ranges(networks, ("name", "source", "listed_at")))
    held = summarise_before(listings.withColumn("_back", -F.unix_micros("listed_at")), ["range_begin", "range_end"],
                            ["_back"], maxima={"_next": "_back"}).drop("_back")
    made = F.unix_micros("request_time")
    in_force = (F.col("request_time") >= F.col("listed_at")) & (F.col("_next").isNull() | (made < -F.col("_next")))
    return attribute(lines, held, extra_condition=in_force).select(
        "file_name", "offset", "ip", "request_time", "range_begin", "range_end", "name", "source", "listed_at")


def unmatched_client_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses of valid lines that no valid range contains, with volume and ingestion window."""
    log, networks = _inputs(spark, tables_dir)
    lines = valid_log(log, keep=("ingested_at",)).select("file_name", "offset", "ip", "ingested_at")
    joined = attribute(lines, valid_ranges(networks, ()).distinct(), how="left")
    return (distinct_lines(joined.filter(F.col("range_begin").isNull())).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .select("ip", long_to_dotted("ip").alias("ip_text"), "lines", "first_ingested_at", "last_ingested_at"))


def address_bin_load(spark: SparkSession, tables_dir: str, bin_bits: int = 16) -> DataFrame:
    """Load of each address bin of the range join: valid lines probing it, range rows indexed in
    it, the candidate pairs the join tests there and the pairs that match.

    Bins with many lines are where adaptive skew handling must split the shuffle join; the
    total of ``ranges`` is the row count the broadcast size check measures.
    """
    log, networks = _inputs(spark, tables_dir)
    clients = valid_log(log).groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))
    lines = clients.groupBy(F.shiftright("ip", bin_bits).alias("bin")).agg(F.sum("lines").alias("lines"))
    ranges = valid_ranges(networks, ())
    binned = (ranges.select(F.explode(F.sequence(F.shiftright("range_begin", bin_bits),
                                                 F.shiftright("range_end", bin_bits))).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("ranges")))
    matches = (attribute(clients, ranges)
               .groupBy(F.shiftright("ip", bin_bits).alias("bin")).agg(F.sum("lines").alias("matches")))
    joined = lines.join(binned, "bin", "full").join(matches, "bin", "left")
    return joined.select(
        F.col("bin").cast("long"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("ranges", F.lit(0)).cast("long").alias("ranges"),
        (F.coalesce("lines", F.lit(0)) * F.coalesce("ranges", F.lit(0))).cast("long").alias("candidate_pairs"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
