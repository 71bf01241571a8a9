"""Service jobs: parse responses safely and resolve retried calls from the attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.text import WS
from docintake.operators import service as ops
from docintake.session import run_path
from docintake.sources.sinks import write_partitioned
from docintake.sources.tables import read_table

CALL_COLUMNS = ["call_id", "doc_id", "status", "attempts_used", "result"]


def safe_apply(spark: SparkSession, base: str) -> DataFrame:
    """Page count parsed from every logged response; failures are rows."""
    attempts = read_table(spark, base, "api_attempts")
    parsed = ops.safe_apply(attempts, ops.pages_from_response, "response", ["call_id", "attempt"])
    return parsed.select("call_id", "attempt", "status", F.col("result").alias("pages"), "error_kind")


def apply_with_retry(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per service call; calls whose three attempts all failed are stored as alerts.

    The outcome table is partitioned by status, so its ``status=retries_exhausted``
    folder is the alert table, written in the same pass as the rest.
    """
    calls = ops.resolve_retries(read_table(spark, base, "api_attempts"))
    out = run_path(spark, "service_calls", base)
    write_partitioned(calls, out, "status")
    return spark.read.parquet(out).select(*CALL_COLUMNS)


def api_call_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Calls per retry outcome and first successful attempt."""
    calls = ops.retry_outcomes(read_table(spark, base, "api_attempts"))
    return calls.groupBy("status", "attempts_used").agg(F.count(F.lit(1)).alias("calls"))


_JSON = "CASE WHEN json_valid(response) THEN response END"
_PAGES_OK = f"""CASE WHEN ({_JSON}) IS NULL THEN false
     WHEN json_type({_JSON}) <> 'OBJECT' THEN false
     WHEN coalesce(json_type({_JSON}, '$.pages'), '') NOT IN ('BIGINT', 'UBIGINT') THEN false
     ELSE TRY_CAST(json_extract({_JSON}, '$.pages') AS INTEGER) IS NOT NULL END"""

PARSED_RESPONSES_SQL = f"""
SELECT call_id, attempt, status, CASE WHEN status = 'ok' THEN pages END AS pages,
       CASE WHEN status <> 'ok' THEN status END AS error_kind
FROM (SELECT call_id, attempt,
             CASE WHEN response IS NULL THEN 'error'
                  WHEN trim(response, '{WS}') = '' THEN 'empty'
                  WHEN {_PAGES_OK} THEN 'ok' ELSE 'error' END AS status,
             CASE WHEN {_PAGES_OK} THEN TRY_CAST(json_extract({_JSON}, '$.pages') AS INTEGER) END AS pages
      FROM api_attempts)
"""

CALL_OUTCOMES_SQL = """
WITH won AS (
  SELECT call_id, min(attempt) AS attempt FROM api_attempts
  WHERE attempt BETWEEN 1 AND 3 AND failure IS NULL AND response IS NOT NULL AND response <> ''
  GROUP BY call_id),
calls AS (SELECT call_id, min(doc_id) AS doc_id FROM api_attempts GROUP BY call_id)
SELECT c.call_id, c.doc_id,
       CASE WHEN w.attempt IS NULL THEN 'retries_exhausted' ELSE 'ok' END AS status,
       coalesce(w.attempt, 3) AS attempts_used,
       (SELECT any_value(a.response) FROM api_attempts a
        WHERE a.call_id = c.call_id AND a.attempt = w.attempt) AS result
FROM calls c LEFT JOIN won w USING (call_id)
"""

CALL_OUTCOME_COUNTS_SQL = f"""
SELECT status, attempts_used, count(*) AS calls FROM ({CALL_OUTCOMES_SQL}) GROUP BY ALL
"""
