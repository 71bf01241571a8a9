"""Text batch jobs: validate, normalise, filter and report received texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.text import WS
from docintake.operators import fields
from docintake.operators import text as ops
from docintake.session import run_path, stored_path
from docintake.sources.stored import Folder
from docintake.sources.tables import read_table, scan_texts as to_texts
from docintake.sources.sinks import write_partitioned

OUTCOME_COLUMNS = ["doc_id", "batch_id", "position", "status", "content"]


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_batches")


def scan_texts(spark: SparkSession, base: str) -> DataFrame:
    """The text batch in (doc_id, text) shape with its batch and position, untouched."""
    return to_texts(_texts(spark, base)).select("doc_id", "batch_id", "position", "text")


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Every text stripped of white space at both ends and upper-cased."""
    return ops.normalize(_texts(spark, base))


def reject_blank(spark: SparkSession, base: str) -> DataFrame:
    """Every text's status: error (NULL), empty (blank) or ok."""
    return ops.reject_blank(_texts(spark, base))


def filter_contains(spark: SparkSession, base: str, needle: str = "Fattura") -> DataFrame:
    """Texts that contain ``needle`` as a case-sensitive substring."""
    return ops.filter_contains(_texts(spark, base), needle).select("doc_id", "batch_id", "position", "text")


def text_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return ops.text_outcomes(_texts(spark, base))


def text_batch_intake(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per received text, stored as a table partitioned by status.

    Returns the stored table read back, so what a caller sees is what was written.
    """
    out = run_path(spark, "text_batch_intake", base)
    write_partitioned(text_outcomes(spark, base), out, "status")
    return spark.read.parquet(out).select(*OUTCOME_COLUMNS)


def write_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Store the outcomes partitioned by status, in place of those of an earlier run, and report rows per status."""
    folder = Folder(spark, stored_path(spark, "outcomes", base))
    staged = folder.stage()
    write_partitioned(text_outcomes(spark, base), f"{folder.path}/{staged}", "status")
    return spark.read.parquet(folder.publish(staged)).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def outcome_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rows per source and status."""
    return ops.status_counts(ops.text_outcomes(_texts(spark, base), keep=("source_id",)))


def distinct_normalized_texts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised contents of usable texts, with documents and rows carrying each."""
    return ops.distinct_contents(text_outcomes(spark, base))


def extract_invoice_fields(spark: SparkSession, base: str) -> DataFrame:
    """VAT number, total and document type read from every received text, typed and as a JSON object."""
    return fields.invoice_fields(_texts(spark, base), keep=("doc_id", "batch_id", "position"))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicate rows of the text batches collapsed, with their number of copies."""
    cols = ["doc_id", "batch_id", "position", "source_id", "received_at", "text"]
    return _texts(spark, base).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


# DuckDB upper-cases ß to ẞ; Spark and Python give SS, so the oracle spells it out.
TEXT_OUTCOMES_SQL = f"""
SELECT doc_id, batch_id, position,
       CASE WHEN text IS NULL THEN 'error'
            WHEN trim(text, '{WS}') = '' THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN text IS NOT NULL AND trim(text, '{WS}') <> ''
            THEN upper(replace(trim(text, '{WS}'), 'ß', 'SS')) END AS content
FROM text_batches
"""

NORMALIZED_TEXT_SQL = f"""
SELECT doc_id, batch_id, position, upper(replace(trim(text, '{WS}'), 'ß', 'SS')) AS normalized
FROM text_batches
"""

BLANK_STATUS_SQL = f"""
SELECT doc_id, batch_id, position,
       CASE WHEN text IS NULL THEN 'error'
            WHEN trim(text, '{WS}') = '' THEN 'empty' ELSE 'ok' END AS status
FROM text_batches
"""

SCANNED_TEXTS_SQL = "SELECT doc_id, batch_id, position, text FROM text_batches"

TEXTS_CONTAINING_FATTURA_SQL = """
SELECT doc_id, batch_id, position, text FROM text_batches WHERE contains(text, 'Fattura')
"""

OUTCOMES_PER_STATUS_SQL = f"SELECT status, count(*) AS rows FROM ({TEXT_OUTCOMES_SQL}) GROUP BY status"

OUTCOMES_PER_SOURCE_STATUS_SQL = f"""
SELECT source_id,
       CASE WHEN text IS NULL THEN 'error'
            WHEN trim(text, '{WS}') = '' THEN 'empty' ELSE 'ok' END AS status,
       count(*) AS texts
FROM text_batches GROUP BY ALL
"""

DISTINCT_CONTENTS_SQL = f"""
SELECT content, count(DISTINCT doc_id) AS documents, count(*) AS rows
FROM ({TEXT_OUTCOMES_SQL}) WHERE status = 'ok' GROUP BY content
"""

DISTINCT_TEXT_ROWS_SQL = """
SELECT doc_id, batch_id, position, source_id, received_at, text, count(*) AS copies
FROM text_batches GROUP BY ALL
"""

_FOUND = "CASE WHEN regexp_matches(text, '{p}') THEN regexp_extract(text, '{p}', 1) END"

INVOICE_FIELDS_SQL = f"""
WITH found AS (
  SELECT doc_id, batch_id, position, text,
         replace({_FOUND.format(p=fields.VAT_PATTERN)}, ' ', '') AS vat_id,
         {_FOUND.format(p=fields.TOTAL_PATTERN)} AS raw_total,
         regexp_replace({_FOUND.format(p=fields.TYPE_PATTERN)}, '{fields.SP}+', ' ', 'g') AS kind
  FROM text_batches),
typed AS (
  SELECT *,
         CASE WHEN regexp_matches(raw_total, '{fields.ITALIAN_AMOUNT}')
              THEN replace(replace(raw_total, '.', ''), ',', '.') ELSE raw_total END AS plain,
         CASE WHEN kind = 'Bolla di consegna' THEN 'Bolla' ELSE kind END AS doc_type,
         CASE WHEN text IS NULL THEN 'error'
              WHEN trim(text, '{WS}') = '' THEN 'empty' ELSE 'ok' END AS blank
  FROM found),
valued AS (
  SELECT *, CASE WHEN regexp_matches(trim(plain), '^-?[0-9]{{1,16}}([.][0-9]+)?$')
                 THEN TRY_CAST(trim(plain) AS DECIMAL(18,2)) END AS total
  FROM typed)
SELECT doc_id, batch_id, position,
       CASE WHEN blank <> 'ok' THEN blank
            WHEN vat_id IS NULL AND total IS NULL AND doc_type IS NULL THEN 'no_fields'
            ELSE 'ok' END AS status,
       vat_id, total, doc_type,
       CASE WHEN blank = 'ok'
            THEN to_json({{'partita_iva': vat_id, 'totale': total, 'tipo': doc_type}}) END AS fields_json
FROM valued
"""
