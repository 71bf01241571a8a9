"""Bookkeeping over delivered files: counts, listings, duplicates, redeliveries.

These read only the columns they need; ``content`` is touched only where the
bytes matter (duplicates, redeliveries, formats), and then reduced to a
SHA-256 digest before any shuffle so that file bodies never cross the network.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.functions import formats, paths
from docintake.operators.common import broadcast_if_small, number_rows


def count_files(files: DataFrame, by: tuple[str, ...] = ("source_id", "extension")) -> DataFrame:
    """Files and bytes per group, plus a grand total row with every group column NULL."""
    keyed = files.select(
        "source_id", "length", F.lower(paths.extension("path")).alias("extension")
    )
    return keyed.groupingSets([list(by), []], *by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def union_listings(*listings: DataFrame) -> DataFrame:
    """Concatenate listings by column name, keeping every row (no de-duplication)."""
    return reduce(lambda a, b: a.unionByName(b), listings)


def listing(files: DataFrame, name: str, *suffixes: str) -> DataFrame:
    """Rows whose path ends with one of ``suffixes`` (case-sensitive), tagged ``listing``."""
    cond = reduce(lambda a, b: a | b, [F.endswith(F.col("path"), F.lit(s)) for s in suffixes])
    return files.where(cond).select("file_id", "path", F.lit(name).alias("listing"))


def filter_extensions(files: DataFrame, allowed: DataFrame) -> DataFrame:
    """Files whose extension (case-sensitive, without dot) is in ``allowed``: a semi join."""
    keyed = files.select("file_id", "path", paths.extension("path").alias("extension")).where(
        F.col("extension") != F.lit("")
    )
    return keyed.join(broadcast_if_small(allowed.select("extension")), "extension", "left_semi").select(
        "file_id", "path", "extension"
    )


def number_paths(files: DataFrame, start: int = 0) -> DataFrame:
    """Each distinct path's gap-free position in code point order."""
    return number_rows(files, "path", "position", start)


def with_digest(files: DataFrame) -> DataFrame:
    """Add ``digest``, the lower-case hex SHA-256 of ``content``."""
    return files.withColumn("digest", F.sha2(F.col("content"), 256))


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Contents held by two or more non-empty files: copies, distinct paths, first file."""
    keyed = with_digest(files.where(F.col("length") > 0)).select("digest", "path", "file_id")
    per_path = keyed.groupBy("digest", "path").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("file_id").alias("_first")
    )
    return (
        per_path.groupBy("digest")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("paths"),
            F.min("_first").alias("first_file_id"),
        )
        .where(F.col("copies") >= 2)
    )


# Aggregations below keep fixed-width buffers only (longs, decimals), so Spark
# aggregates them by hashing with a partial step before the shuffle, instead of
# sorting every delivery.
_KEY = "decimal(38,0)"
_TWO64 = Decimal(2 ** 64)
_TWO63 = Decimal(2 ** 63)
_EPOCH = datetime(1970, 1, 1)


def latest_key(time_col: str, id_col: str, time_type: T.DataType) -> Column:
    """(time, id) packed into one exact decimal ordered by time, then id.

    ``max`` of it picks the latest row, ties to the larger id, as a plain
    hashable aggregate; :func:`id_of_key` recovers the id.  Microseconds since
    1970 times 2^64 plus the id shifted to be non-negative fit 38 digits for
    any time up to about year 170000.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast(time_type), F.col(time_col))
    return (micros.cast(_KEY) * F.lit(_TWO64).cast(_KEY)
            + (F.col(id_col).cast(_KEY) + F.lit(_TWO63).cast(_KEY)))


def id_of_key(key: Column) -> Column:
    """The id packed into a :func:`latest_key`."""
    return ((key % F.lit(_TWO64).cast(_KEY)) - F.lit(_TWO63).cast(_KEY)).cast("long")


def digest_words(content: str = "content") -> list[Column]:
    """SHA-256 of ``content`` as four signed 64-bit words, in order; equal words mean equal digests."""
    hexed = F.sha2(F.col(content), 256)
    return [F.conv(F.substring(hexed, 1 + 16 * i, 16), 16, -10).cast("long").alias(f"_w{i}") for i in range(4)]


def redelivered(files: DataFrame) -> DataFrame:
    """Paths delivered more than once, with first and last delivery and whether bytes changed.

    Bytes changed when the deliveries hold more than one distinct SHA-256,
    that is when any of its four words differs between its minimum and
    maximum over the path.
    """
    time_type = files.schema["modification_time"].dataType
    keyed = files.select("path", "modification_time",
                         latest_key("modification_time", "file_id", time_type).alias("_latest"),
                         *digest_words("content"))
    words = range(4)
    calls = keyed.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("modification_time").alias("first_time"),
        F.max("modification_time").alias("last_time"),
        F.max("_latest").alias("_latest"),
        *[F.min(f"_w{i}").alias(f"_lo{i}") for i in words],
        *[F.max(f"_w{i}").alias(f"_hi{i}") for i in words],
    )
    changed = reduce(lambda a, b: a | b, [F.col(f"_lo{i}") != F.col(f"_hi{i}") for i in words])
    return calls.where(F.col("deliveries") >= 2).select(
        "path", "deliveries", "first_time", "last_time",
        id_of_key(F.col("_latest")).alias("latest_file_id"), changed.alias("changed"))


def format_mismatches(files: DataFrame) -> DataFrame:
    """Files whose bytes are of another format than their extension promises."""
    keyed = files.select(
        "file_id",
        "path",
        formats.declared_format(paths.extension("path")).alias("declared"),
        formats.detected_format("content").alias("detected"),
    )
    return keyed.where((F.col("declared") != F.lit("other")) & (F.col("declared") != F.col("detected")))


def latest_per_path(files: DataFrame) -> DataFrame:
    """One row per path: the latest delivery, ties to the larger file_id."""
    time_type = files.schema["modification_time"].dataType
    latest = files.groupBy("path").agg(
        F.max(latest_key("modification_time", "file_id", time_type)).alias("_k")
    ).select("path", id_of_key(F.col("_k")).alias("file_id"))
    return files.join(latest, ["path", "file_id"], "left_semi")
