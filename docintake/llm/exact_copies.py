"""Exact copies among texts that keep arriving, found by a stream that remembers every text it has seen.

The stream keeps one state row per distinct text, on the executors' disks
(RocksDB) and in the stream's checkpoint, and never drops one.  It holds the
digest of the text, how many documents have it, and of the document that stays
the id and the locator of its text: the file and the row within it.  A text
itself is never kept as state, so state grows by about a hundred bytes per
distinct text.  Copies that arrive together are summed up before they are
shuffled, so a text that a third of all documents share is a few rows.

A digest seen before is a hit.  For every hit the whole texts are compared:
the text that stays is fetched by its locator and meets the others in parts of
bounded size.  Texts that share a digest but not their bytes are told apart.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators.common import broadcast_if_small, materialize
from docintake.session import work_path
from docintake.sources.stored import Folder
from docintake.streaming.jobs import MAX_FILE_AGE

# Documents that meet one copy of the text they are compared with.
PART_DOCS = 1_000
HITS = "digest string, stays struct<doc_id:bigint,file:string,row:bigint>, size bigint"
_STATE = "spark.sql.streaming.stateStore"
# The stream stops once it is up to date, so each store is closed after its commit: an open one holds disk and memory.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.unloadOnCommit": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the time a stream starts; a stream keeps those it started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents read from files with their digest and, as ``at``, their id and locator."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        digest(text).alias("digest"), text.alias("text"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("at"))


def take_arrived(spark: SparkSession, source: str, place: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Bring the stream at ``place`` up to date with the Parquet files (doc_id, text) that arrived in ``source``.

    ``source`` is a folder or one file, without a slash at its end.  ``place``
    holds the stream's checkpoint and its hits: a row (digest, the
    document that stays, number of documents) whenever a text that occurs more
    than once was met again.  Numbers and ids only grow, so the largest are
    the current ones, and hits written twice after a failure do no harm.
    """
    hits = f"{place}/hits"
    if not Folder(spark, place).matching("hits"):
        spark.range(0).select(F.from_json(F.lit(""), HITS).alias("h")).select("h.*").write.parquet(hits)
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    # A stream takes a path that is a single file only as a pattern, so the last letter is written as one.
    arrived = (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
               .parquet(f"{source[:-1]}[{source[-1]}]"))
    seen = (_located(arrived, digest).groupBy("digest")
            .agg(F.max("at").alias("stays"), F.count(F.lit(1)).alias("size")))

    def record(batch: DataFrame, _: int) -> None:
        batch.where("size > 1").write.mode("append").parquet(hits)

    with _settings(spark, STATE_SETTINGS):
        stream = (seen.writeStream.outputMode("update").foreachBatch(record)
                  .option("checkpointLocation", f"{place}/checkpoint").trigger(availableNow=True).start())
    stream.awaitTermination()


def exact_copies(spark: SparkSession, source: str, place: str,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Class of equal texts for every document in the Parquet files of ``source`` (doc_id, text).

    Takes what has arrived since the last call for this ``place`` first.
    Returns doc_id, keep_id (largest doc_id with the same text), group_size
    (documents with it), kept (true for the one that stays) and text_digest.

    - A null text counts as empty; empty texts are copies of each other.
    - Rows that repeat a doc_id are documents of their own; of those with the
      largest doc_id of a text, the last one in the last file stays.
    - A row without doc_id stays only if no row with the same text has one.
    - An empty table gives an empty result; further columns are ignored.
    """
    take_arrived(spark, source, place, digest)
    docs = _located(spark.read.parquet(source), digest)
    hits = materialize(spark.read.schema(HITS).parquet(f"{place}/hits").groupBy("digest")
                       .agg(F.max("stays").alias("stays"), F.max("size").alias("size")), "exact_copies")
    others = materialize(_unlike(docs, hits), "exact_copies")
    found = docs.select("at", "digest").join(broadcast_if_small(hits), "digest", "left").select(
        "at", "digest", F.coalesce("stays", "at").alias("stays"), F.coalesce("size", F.lit(1)).alias("size"))
    if not others.isEmpty():
        found = _told_apart(found, others)
    return found.select("at.doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                        F.expr("at = stays").alias("kept"), F.col("digest").alias("text_digest"))


def _unlike(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Documents whose text differs from the one that stays for their digest, by comparing whole texts."""
    parts = hits.withColumn("parts", F.ceil(F.col("size") / PART_DOCS))
    hit = docs.join(broadcast_if_small(parts), "digest")
    stays = hit.where("at = stays").select("digest", F.col("text").alias("other"),
                                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    asks = hit.where("at <> stays").select("digest", "at", "text",
                                           F.pmod(F.xxhash64("at"), "parts").cast("long").alias("part"))
    return asks.join(stays, ["digest", "part"]).where("text <> other").select("digest", "at", "text")


def _told_apart(found: DataFrame, others: DataFrame) -> DataFrame:
    """``found`` with ``others``, which share a digest but not the text that stays, in classes of their own."""
    classes = others.groupBy("digest", "text").agg(F.max("at").alias("own"), F.count(F.lit(1)).alias("own_size"))
    own = others.join(classes, ["digest", "text"]).select("at", "own", "own_size")
    fewer = others.groupBy("digest").agg(F.count(F.lit(1)).alias("fewer"))
    return (found.join(own, "at", "left").join(fewer, "digest", "left").select(
        "at", "digest", F.coalesce("own", "stays").alias("stays"),
        F.coalesce(F.col("own_size"), F.col("size") - F.coalesce("fewer", F.lit(0))).alias("size")))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents, as one new stream over the table's files."""
    found = exact_copies(spark, f"{base}/documents.parquet", work_path(spark, "exact_copies"))
    return found.withColumnRenamed("text_digest", "text_sha256")
