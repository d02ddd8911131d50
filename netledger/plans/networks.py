"""Network-registry jobs: validated ranges, key export, shard fragments and interval analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipv4 import long_to_dotted
from ..functions.rangekeys import encode_range_key
from ..operators.intervals import (coverage_intervals, merge_touching, narrowest_owners, overlap_pairs,
                                   range_depth_histogram)
from ..operators.ordering import summarise_before
from ..operators.shards import shard_load as count_shard_load
from ..operators.shards import split_ranges
from ..session import complete_versions, ensure_checkpoint_dir, output_path
from ..sources.tables import read_table
from .common import decode_ranges, valid_ranges

# Later sources win ties between listings of one range made at the same time, in this order.
SOURCE_ORDER = ["registry-east", "registry-west", "manual"]


def _networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "networks")


def validate_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every range record into typed bounds, swapping reversed ones, with a reason for rejects.

    Writes ``valid`` (typed ranges) and ``rejected`` (records with reasons) under ``out_dir`` and
    returns all rows.
    """
    out_dir = out_dir or output_path(spark, "ranges")
    decoded = decode_ranges(_networks(spark, tables_dir)).select(
        "range_key", "kind", "range_begin", "range_end", "swapped", "reject_reason", "name", "source", "listed_at")
    decoded.write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/decoded")
    stored = spark.read.parquet(f"{out_dir}/decoded")
    stored.filter(F.col("kind") == "range").drop("reject_reason").write.mode("errorifexists").parquet(f"{out_dir}/valid")
    stored.filter(F.col("kind") != "range").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return stored.select("range_key", "kind", "range_begin", "range_end", "swapped", "reject_reason",
                         "name", "source", "listed_at")


def encode_address_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export valid ranges as fixed-width ``bbbbbbbb:eeeeeeee`` keys whose byte order is numeric order.

    Writes ``key TAB name`` text lines to ``out_dir`` and returns ``range_key, range_begin,
    range_end, name``.
    """
    ranges = valid_ranges(_networks(spark, tables_dir))
    keyed = ranges.select(encode_range_key("range_begin", "range_end").alias("range_key"),
                          "range_begin", "range_end", "name")
    out_dir = out_dir or output_path(spark, "range-keys")
    (keyed.select(F.concat_ws("\t", "range_key", F.coalesce("name", F.lit(""))).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(out_dir))
    return keyed


def split_ranges_by_shard(spark: SparkSession, tables_dir: str, shards: int = 10) -> DataFrame:
    """Fragments of every valid range, one per address shard it touches, clipped to the shard."""
    return split_ranges(valid_ranges(_networks(spark, tables_dir)), shards).select(
        "shard", "frag_begin", "frag_end", "range_begin", "range_end", "name")


def shard_load(spark: SparkSession, tables_dir: str, shards: int = 10) -> DataFrame:
    """Fragments per shard (all shards listed) to expose skew across the address space."""
    return count_shard_load(split_ranges(valid_ranges(_networks(spark, tables_dir), ()), shards), shards)


def range_depth_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid range rows have each nesting depth at their first address."""
    return range_depth_histogram(valid_ranges(_networks(spark, tables_dir), ())).select(
        F.col("depth").cast("long"), F.col("ranges").cast("long"))


def network_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct valid intervals sharing addresses, nested or partial."""
    return overlap_pairs(valid_ranges(_networks(spark, tables_dir), ()))


def network_coverage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address space covered by valid ranges as maximal disjoint, non-adjacent intervals."""
    ensure_checkpoint_dir(spark)
    return coverage_intervals(valid_ranges(_networks(spark, tables_dir), ()))


def _source_rank() -> Column:
    rank = F.lit(-1)
    for i, s in enumerate(SOURCE_ORDER):
        rank = F.when(F.col("source") == s, F.lit(i)).otherwise(rank)
    return rank


def _preferred() -> Column:
    """Orders listings made at one time: the later source in :data:`SOURCE_ORDER` comes first, then the
    smaller name by bytes with NULL last."""
    return F.struct((-_source_rank()).alias("rank"), F.col("name").isNull().alias("unnamed"), "name", "source")


def current_listings(ranges: DataFrame) -> DataFrame:
    """One row per (range_begin, range_end): the latest listing, of several at one time that which
    :func:`_preferred` puts first, and the number of listings."""
    latest = F.struct((-F.unix_micros("listed_at")).alias("age"), _preferred().alias("of"), "listed_at")
    return (ranges.groupBy("range_begin", "range_end").agg(F.min(latest).alias("_w"), F.count(F.lit(1)).alias("listings"))
            .select("range_begin", "range_end", F.col("_w.of.name").alias("name"), F.col("_w.of.source").alias("source"),
                    F.col("_w.listed_at").alias("listed_at"), "listings"))


def listings_in_time(ranges: DataFrame) -> DataFrame:
    """The one listing that counts for each range and time: ``range_begin, range_end, listed_at, name, source``."""
    return (ranges.groupBy("range_begin", "range_end", "listed_at").agg(F.min(_preferred()).alias("_w"))
            .select("range_begin", "range_end", "listed_at", F.col("_w.name").alias("name"),
                    F.col("_w.source").alias("source")))


def merge_history(spark: SparkSession, ranges: DataFrame, history_path: str) -> DataFrame:
    """Merge listings into the stored history of changes at ``history_path``.

    A listing takes its place by ``listed_at`` whenever it arrives, and the row after it is corrected.
    Each merge writes a version of its own, as :func:`merge_registry` does; a rerun changes no row.
    """
    columns = ["range_begin", "range_end", "listed_at", "name", "source"]
    versions = complete_versions(spark, history_path)
    if versions:
        ranges = ranges.select(*columns).union(
            spark.read.parquet(f"{history_path}/version={versions[-1]}").select(*columns))
    seen = summarise_before(listings_in_time(ranges), ["range_begin", "range_end"], ["listed_at"],
                            maxima={"_last": F.struct("listed_at", "name")})
    previous = F.col("_last.name")
    change = (F.when(F.col("_last").isNull(), "inserted").when(F.col("name").eqNullSafe(previous), "re-listed")
              .otherwise("renamed"))
    new = f"{history_path}/version={versions[-1] + 1 if versions else 0}"
    (seen.select("range_begin", "range_end", "listed_at", change.alias("change"), "name",
                 previous.alias("previous_name"), "source").write.mode("overwrite").parquet(new))
    return spark.read.parquet(new)


def network_registry_history(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Every listing of every range as inserted, renamed or re-listed, stored beside the registry."""
    registry_path = registry_path or output_path(spark, "registry")
    ranges = valid_ranges(_networks(spark, tables_dir), ("name", "source", "listed_at"))
    return merge_history(spark, ranges, f"{registry_path}_history")


def network_lookup_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat table in which each address finds one network, the most specific; written to ``out_dir``."""
    out_dir = out_dir or output_path(spark, "network-lookup")
    ranges = current_listings(valid_ranges(_networks(spark, tables_dir), ("name", "source", "listed_at")))
    narrowest_owners(ranges.select("range_begin", "range_end", "name")).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def network_cidr_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network name's addresses as the shortest list of CIDR blocks.

    Of the aligned blocks of one size inside an interval, only the first and the last can lie in no
    larger block that is inside too: the first if its number is odd, the last if its number is even.
    """
    ranges = current_listings(valid_ranges(_networks(spark, tables_dir), ("name", "source", "listed_at")))
    spans = merge_touching(ranges, ["name"], "range_begin", "range_end")
    sized = (spans.select("name", "range_begin", "range_end", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bits"))
             .withColumn("size", F.expr("shiftleft(1L, bits)"))
             .withColumn("first", F.expr("(range_begin + size - 1) div size"))
             .withColumn("stop", F.expr("(range_end + 1) div size")).filter("first < stop"))
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("stop") % 2 == 1, F.col("stop") - 1))
    blocks = sized.select("name", "bits", "size", F.explode(ends).alias("number")).filter("number is not null")
    return blocks.select("name", F.concat(long_to_dotted(F.col("number") * F.col("size")), F.lit("/"), 32 - F.col("bits"))
                         .alias("block"), F.col("size").alias("addresses"))


def merge_registry(spark: SparkSession, listings: DataFrame, registry_path: str) -> DataFrame:
    """Merge current listings into the stored registry at ``registry_path`` (one row per range).

    New ranges are inserted; for a range in both, the listing that wins the same ordering
    replaces the stored one and ``listings`` takes the incoming count, so rerunning the same
    input leaves the registry unchanged.

    Each merge writes a folder ``version=<n>`` beside the one before it. Only finished versions are
    read, so a merge that was stopped changes nothing and the next one starts from the last whole
    registry.
    """
    versions = complete_versions(spark, registry_path)
    if not versions:
        merged = listings
    else:
        existing = spark.read.parquet(f"{registry_path}/version={versions[-1]}")
        both = listings.withColumn("_new", F.lit(1)).unionByName(existing.withColumn("_new", F.lit(0)))
        counts = both.groupBy("range_begin", "range_end").agg(
            F.max(F.struct("_new", "listings")).getField("listings").alias("listings"))
        merged = current_listings(both.drop("listings")).drop("listings").join(
            counts, ["range_begin", "range_end"])
    new = f"{registry_path}/version={versions[-1] + 1 if versions else 0}"
    merged.write.mode("overwrite").parquet(new)
    return spark.read.parquet(new)


def upsert_network_registry(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Merge all valid network listings into the current registry and return it."""
    registry_path = registry_path or output_path(spark, "registry")
    ranges = valid_ranges(_networks(spark, tables_dir), ("name", "source", "listed_at"))
    return merge_registry(spark, current_listings(ranges), registry_path).select(
        "range_begin", "range_end", "name", "source", "listed_at", "listings")


def _plain_name() -> Column:
    """``name`` in lower case without spaces and TABs around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(F.col("name"), F.lit(" \t"))), F.lit(""))


def network_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges whose listings use different names after trimming spaces/TABs and lower-casing."""
    ranges = valid_ranges(_networks(spark, tables_dir))
    grouped = ranges.groupBy("range_begin", "range_end").agg(
        F.array_sort(F.collect_set(_plain_name())).alias("names"),
        F.count(F.lit(1)).alias("listings"))
    return grouped.filter(F.size("names") >= 2).select("range_begin", "range_end", "names", "listings")


def _name_changes(ranges: DataFrame, source: str) -> DataFrame:
    """Addresses at which what ``source`` lists changes: ``at`` and its state from there on."""
    current = current_listings(ranges.filter(F.col("source") == source)).select("range_begin", "range_end", "name")
    named = narrowest_owners(current).select("segment_begin", "segment_end", _plain_name().alias("name"))
    begins = F.struct(F.col("segment_begin").alias("at"), F.struct(F.lit(True).alias("listed"), "name").alias("state"))
    ends = F.struct((F.col("segment_end") + 1).alias("at"), F.struct(
        F.lit(False).alias("listed"), F.lit(None).cast("string").alias("name")).alias("state"))
    # Where one segment follows another, the new one's state is the greater of the two.
    return (named.select(F.explode(F.array(begins, ends)).alias("_c")).groupBy("_c.at")
            .agg(F.max("_c.state").alias("state")))


def compare_registries(spark: SparkSession, tables_dir: str, east: str = "registry-east",
                       west: str = "registry-west") -> DataFrame:
    """Maximal runs of addresses on which two registries agree, differ, or only one lists a network.

    Each registry is first compiled into a flat lookup table of its own. One sweep over the addresses where
    either changes then carries the last state of both.
    """
    ranges = valid_ranges(_networks(spark, tables_dir), ("name", "source", "listed_at"))
    changes = (_name_changes(ranges, east).withColumnRenamed("state", "east")
               .join(_name_changes(ranges, west).withColumnRenamed("state", "west"), "at", "full"))
    last = {f"_{side}": F.when(F.col(side).isNotNull(), F.struct("at", side)) for side in ("east", "west")}
    held = summarise_before(changes, [], ["at"], maxima={"_from": "at", **last}).select(
        F.col("_from").alias("segment_begin"), (F.col("at") - 1).alias("segment_end"),
        F.coalesce("_east.east.listed", F.lit(False)).alias("in_east"), F.col("_east.east.name").alias("east_name"),
        F.coalesce("_west.west.listed", F.lit(False)).alias("in_west"), F.col("_west.west.name").alias("west_name"))
    status = (F.when(~F.col("in_west"), "east only").when(~F.col("in_east"), "west only")
              .when(F.col("east_name").eqNullSafe(F.col("west_name")), "agree").otherwise("differ"))
    runs = merge_touching(held.filter("in_east or in_west").withColumn("status", status),
                          ["status", "east_name", "west_name"], "segment_begin", "segment_end")
    return runs.select("segment_begin", "segment_end", "status", "east_name", "west_name")
