"""Streaming text, record and file intake."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docintake import schemas
from docintake.functions import formats, paths
from docintake.operators import records as record_ops
from docintake.operators import text as text_ops
from docintake.sources.files import DOCUMENT_PATTERN, DOCUMENT_SUFFIXES


# How much older than the newest file an arriving file may be and still be taken: a century, so none
# is too old.  The source remembers every path for as long; watch one folder per delivery day to bound that.
MAX_FILE_AGE = "36500d"

# Fixed schema of Spark's binaryFile source, required for a streaming read.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def run_available(df: DataFrame, sink: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                  max_files: int | None = None) -> None:
    """Process everything that has arrived, append it to ``sink`` and stop."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query: StreamingQuery = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def text_outcome_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Outcomes of text batches arriving as Parquet files in ``source``.

    Stateless, so an outcome never depends on arrival order and late rows
    need no watermark.
    """
    reader = spark.readStream.schema(schemas.TEXT_BATCHES).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return text_ops.text_outcomes(reader.parquet(source))


def run_text_intake(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Append the outcomes of newly arrived texts to ``sink``, partitioned by status."""
    run_available(text_outcome_stream(spark, source, max_files), sink, checkpoint, ("status",))


def record_outcome_stream(spark: SparkSession, source: str, routes: DataFrame,
                          max_files: int | None = None) -> DataFrame:
    """Outcomes of records arriving as Parquet files, joined to the static route table."""
    reader = spark.readStream.schema(schemas.DOC_RECORDS).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    outcomes = record_ops.record_outcomes(reader.parquet(source), routes)
    return outcomes.withColumn(
        "disposition",
        F.when(F.col("status") == F.lit("ok"), F.lit("accepted")).otherwise(F.lit("quarantine")))


def run_record_intake(spark: SparkSession, source: str, routes: DataFrame, sink: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Append newly arrived records to the accepted or quarantine table (sink partitions)."""
    run_available(record_outcome_stream(spark, source, routes, max_files), sink, checkpoint, ("disposition",))


def file_stream(spark: SparkSession, root: str, pattern: str = DOCUMENT_PATTERN,
                max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Documents appearing below ``root``: path relative to it, length and format from the bytes.

    Delivered files keep the modification time the scanner gave them, which
    can be months older than the newest file; ``max_file_age`` must cover
    that spread, or the source would skip such files as too old.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
             .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .option("maxFileAge", max_file_age)
             .load(root))
    ends = F.lit(False)
    for s in DOCUMENT_SUFFIXES:
        ends = ends | F.endswith(F.col("path"), F.lit(s))
    return files.where((F.col("length") > 0) & ends).select(
        paths.relative_to("path", root).alias("path"), "length",
        formats.detected_format("content").alias("format"))


LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def _listed_in_place(spark: SparkSession, root: str) -> Iterator[None]:
    """Let a stream over a mounted folder find its files without a Spark job.

    The file source lists the whole folder twice at every start and each batch
    file by file, and keeps the names in the driver.  As jobs, these listings
    run a task per file and send every name back several times; on a mount a
    name takes microseconds to read.  Object stores are still listed by jobs.
    """
    before = spark.conf.get(LISTING_KEY)
    if root.startswith(("/", "file:")):
        spark.conf.set(LISTING_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)


def run_file_intake(spark: SparkSession, root: str, sink: str, checkpoint: str) -> None:
    """Record each newly arrived document file once in ``sink``.

    A task reads only a few documents and leaves a short row for each, so the
    rows are brought together before they are stored: ``sink`` then grows by
    files of a useful size, not by one for every task.
    """
    with _listed_in_place(spark, root):
        run_available(file_stream(spark, root).hint("rebalance"), sink, checkpoint)
