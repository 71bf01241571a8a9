"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes (spark, docs, base), where ``docs`` is what the stage before
kept and ``base`` the folder of the tables, and works on all of it.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm import kneser_ney, near_duplicates, packing, site_lines, source_mix
from docintake.llm.tasks import read
from docintake.operators.common import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a model of trusted text does not find too surprising."""
    judged = kneser_ney.judge_by_perplexity(docs, kneser_ney.trusted_documents(spark, base), docs.columns)
    return judged.where("kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that many documents of their source carry."""
    return (site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return source_mix.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their places."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_fluent),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over all documents."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"pipeline/{name.replace(' ', '_')}")
    return docs
