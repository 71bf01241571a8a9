"""File discovery over folders, and line reading of delivered text files.

Listing uses Spark's ``binaryFile`` source, so the folder walk and glob
filtering are distributed and ``content`` is read only when selected.  Like
Hadoop's listing, it skips zero-byte files and names starting with ``_`` or
``.``; a missing folder is an error, not an empty result.  Glob matching is
case-sensitive (``B.PDF`` does not match ``*.pdf``).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.text import strip_ws
from docintake.session import ship_package

DOCUMENT_PATTERN = "*.{pdf,jpg,jpeg,png}"
DOCUMENT_SUFFIXES = (".pdf", ".jpg", ".jpeg", ".png")


def _modified(paths_: pd.Series) -> pd.Series:
    """Microseconds since 1970 of each file's last change, null where the path is not local."""
    def of(path: str) -> int | None:
        local = path.removeprefix("file:")
        try:
            return os.stat(local).st_mtime_ns // 1000 if local.startswith("/") else None
        except OSError:
            return None

    return paths_.map(of).astype("Int64")


def _listing(spark: SparkSession, folder: str, pattern: str | None, recursive: bool, content: bool) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    tz = spark.conf.get("spark.sql.session.timeZone")
    # binaryFile gives an instant; the intake tables hold wall-clock times in UTC.
    wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
    cols = [F.col("path"), wall.alias("modification_time"), F.col("length")]
    if content:
        cols.append(F.col("content"))
    return df.select(*cols).where(F.col("length") > 0)


def exact_mtimes(listing: DataFrame) -> DataFrame:
    """Replace listed modification times (milliseconds) by the file system's microseconds.

    Only paths go to Python, file bodies stay where they are, and the step
    disappears from plans that do not use the time.
    """
    ship_package(listing.sparkSession)
    found = F.timestamp_micros(F.pandas_udf(_modified, "long")("path"))
    tz = listing.sparkSession.conf.get("spark.sql.session.timeZone")
    exact = F.convert_timezone(F.lit(tz), F.lit("UTC"), found.cast("timestamp_ntz"))
    return listing.withColumn("modification_time", F.coalesce(exact, "modification_time"))


def scan_files(spark: SparkSession, root: str, folder: str, pattern: str, content: bool = True) -> DataFrame:
    """Files directly in ``root/folder`` whose names match ``pattern``; paths relative to ``root``."""
    listing = _listing(spark, f"{root.rstrip('/')}/{folder}", pattern, recursive=False, content=content)
    listing = exact_mtimes(listing)
    cols = ["path", "modification_time", "length"] + (["content"] if content else [])
    return listing.withColumn("path", paths.relative_to("path", root)).select(*cols)


def scan_files_recursive(spark: SparkSession, root: str, pattern: str = DOCUMENT_PATTERN,
                         content: bool = False) -> DataFrame:
    """Files at any depth below ``root`` matching ``pattern`` (PDF, JPG, JPEG, PNG by default), listed once."""
    listing = exact_mtimes(_listing(spark, root, pattern, recursive=True, content=content))
    cols = ["path", "modification_time", "length"] + (["content"] if content else [])
    return listing.withColumn("path", paths.relative_to("path", root)).select(*cols)


def discovery_counts(listing: DataFrame, depth: int = 2) -> DataFrame:
    """Per top folder (first ``depth`` path parts): PDFs and all listed documents, distinct paths."""
    folder = F.array_join(F.slice(F.split("path", "/"), 1, depth), "/")
    keyed = listing.select(folder.alias("folder"), "path")
    return keyed.groupBy("folder").agg(
        F.count_distinct(F.when(F.endswith(F.col("path"), F.lit(".pdf")), F.col("path"))).alias("pdf_files"),
        F.count_distinct("path").alias("documents"),
    )


def text_lines(files: DataFrame, suffix: str = ".txt") -> DataFrame:
    """One stripped string per line of each text file; blank lines kept as empty strings.

    All built-in expressions, one stage with no Python: bytes are read as
    UTF-8 with each invalid sequence replaced by U+FFFD (``make_valid_utf8``,
    which replaces exactly as Python's ``errors="replace"`` does), a leading
    byte-order mark is dropped, lines are split at LF, CR and CRLF, numbered
    and stripped.  A final line ending adds no line.
    """
    txt = files.where(F.endswith(F.col("path"), F.lit(suffix)))
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\uFEFF", "")
    decoded = txt.select("file_id", text.alias("text"))
    body = F.regexp_replace(F.col("text"), r"(\r\n|\r|\n)\z", "")
    lines = F.when(F.col("text") == F.lit(""), F.array()).otherwise(F.split(body, r"\r\n|\r|\n", -1))
    return decoded.select("file_id", F.posexplode(lines).alias("line_no", "line")).select(
        "file_id", F.col("line_no").cast("long").alias("line_no"), strip_ws("line").alias("line"))
