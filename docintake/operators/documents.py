"""What is known of each document: its newest text outcome, its records and its service calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.text import blank_status
from docintake.operators.records import record_outcomes
from docintake.operators.service import MAX_ATTEMPTS, usable
from docintake.operators.text import text_outcomes
from docintake.sources.stored import Folder

# A document's newest text is the greatest in these columns, compared from left to right.
AGE = ("received_at", "batch_id", "position")
TEXT_COLUMNS = "doc_id long, batch_id long, position int, received_at timestamp_ntz, status string, content string"
OUTCOME_COLUMNS = f"{TEXT_COLUMNS}, texts long"


def update_outcomes(delivery: DataFrame, place: str) -> None:
    """Bring the table of current document outcomes at ``place`` up to date with delivered texts.

    Every update that brings new texts makes one folder ``version=N`` with the
    texts it added and the outcomes after it.  The folder gets that name only
    when it is complete, so readers see the state before or after an update,
    and one that fails halfway changes nothing.  Texts recorded before, told
    by batch and position, are left out: a repeated delivery adds no version.
    Updates of one table must run one after the other.  Outcomes of older
    versions are no longer read; their texts are.
    """
    spark = delivery.sparkSession
    folder = Folder(spark, place)
    versions = folder.matching("version=*")
    texts = text_outcomes(delivery, keep=("received_at",)).distinct()
    if versions:
        known = spark.read.schema(TEXT_COLUMNS).parquet(f"{place}/version=*/texts").select("batch_id", "position")
        texts = texts.join(known, ["batch_id", "position"], "left_anti")
    staged = folder.stage()
    texts.write.parquet(f"{place}/{staged}/texts")
    added = spark.read.schema(TEXT_COLUMNS).parquet(f"{place}/{staged}/texts").withColumn("texts", F.lit(1).cast("long"))
    if added.isEmpty() and versions:
        folder.clear(staged)
        return
    both = added.unionByName(read_outcomes(spark, place)) if versions else added
    newest = both.groupBy("doc_id").agg(F.max(F.struct(*AGE, "status", "content")).alias("newest"),
                                        F.sum("texts").alias("texts"))
    newest.select("doc_id", "newest.*", "texts").write.parquet(f"{place}/{staged}/outcomes")
    folder.publish(staged)


def read_outcomes(spark: SparkSession, place: str) -> DataFrame:
    """The latest state of the table that :func:`update_outcomes` keeps at ``place``: one row per document."""
    latest = Folder(spark, place).latest()
    return (spark.read.schema(OUTCOME_COLUMNS).parquet(f"{place}/{latest}/outcomes")
            .select("doc_id", "batch_id", "position", "received_at", "status", "content", "texts"))


def document_register(texts: DataFrame, records: DataFrame, routes: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per document with its newest text's status, its records and calls, and the first open step.

    ``open_step`` is ``text`` without a usable newest text, ``records``
    without an accepted record, ``service`` with a failed call, else NULL.
    The three sources are brought into one shape and meet in one aggregation,
    which sums them up before its shuffle, so no join multiplies rows.
    """
    def rows(df: DataFrame, **given) -> DataFrame:
        empty = {"text": F.lit(None).cast("struct<received_at:timestamp_ntz,batch_id:bigint,position:int,status:string>"),
                 **{c: F.lit(0).cast("long") for c in counts}}
        return df.select("doc_id", *[given.get(c, e).alias(c) for c, e in empty.items()])

    def one_if(condition):
        return F.when(condition, 1).otherwise(0).cast("long")

    counts = ["accepted_records", "rejected_records", "calls_ok", "calls_failed"]
    accepted = F.col("status") == "ok"
    won = usable(F.col("response"), F.col("failure")) & F.col("attempt").between(1, MAX_ATTEMPTS)
    calls = attempts.groupBy("call_id").agg(F.min("doc_id").alias("doc_id"), F.max(won).alias("won"))
    every = (rows(texts, text=F.struct(*AGE, blank_status("text").alias("status")))
             .unionByName(rows(record_outcomes(records, routes), accepted_records=one_if(accepted),
                               rejected_records=one_if(~accepted)))
             .unionByName(rows(calls, calls_ok=one_if(F.col("won")), calls_failed=one_if(~F.coalesce("won", F.lit(False))))))
    found = every.groupBy("doc_id").agg(F.max("text").alias("text"), *[F.sum(c).alias(c) for c in counts])
    step = (F.when(~F.col("text_status").eqNullSafe("ok"), "text").when(F.col("accepted_records") == 0, "records")
            .when(F.col("calls_failed") > 0, "service"))
    return found.select("doc_id", F.col("text.status").alias("text_status"), *counts).withColumn("open_step", step)
