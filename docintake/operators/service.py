"""Running a step per document safely, and resolving retried service calls.

:func:`safe_apply` runs a user's Python step inside executor tasks, one Arrow
batch at a time, and turns each row's outcome into a status: ``ok``, a known
failure the step signals with :class:`KnownFailure`, or ``error`` for anything
unexpected.  The batch always completes.

:func:`resolve_retries` works from a log of attempts instead of calling a
service: the first usable result among the first three attempts wins, and a
call with none becomes a ``retries_exhausted`` alert.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.functions.text import WS
from docintake.session import ship_package

MAX_ATTEMPTS = 3


class KnownFailure(Exception):
    """A failure the step expects; ``kind`` becomes the row's status."""

    def __init__(self, kind: str, message: str = ""):
        super().__init__(message or kind)
        self.kind = kind


def pages_from_response(response: str | None) -> int:
    """Integer member ``pages`` of a JSON object; a blank response is the known failure ``empty``."""
    if response is not None and response.strip(WS) == "":
        raise KnownFailure("empty", "blank response")
    value = json.loads(response)  # TypeError for None, ValueError for bad JSON
    if not isinstance(value, dict):
        raise ValueError("response is not a JSON object")
    pages = value["pages"]
    if isinstance(pages, bool) or not isinstance(pages, int) or not -(2**31) <= pages < 2**31:
        raise ValueError("pages is not an integer")
    return pages


def _run_step(batches: Iterator[pa.RecordBatch], step: Callable, input_col: str, keys: list[str],
              out_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(input_col).to_pylist()
        results, statuses, kinds, messages = [], [], [], []
        for v in values:
            try:
                results.append(step(v))
                statuses.append("ok")
                kinds.append(None)
                messages.append(None)
            except KnownFailure as exc:
                results.append(None)
                statuses.append(exc.kind)
                kinds.append(exc.kind)
                messages.append(str(exc))
            except Exception as exc:  # any other failure is unexpected, not fatal
                results.append(None)
                statuses.append("error")
                kinds.append("error")
                messages.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in keys), pa.array(statuses, pa.string()), pa.array(results, out_type),
             pa.array(kinds, pa.string()), pa.array(messages, pa.string())],
            names=[*keys, "status", "result", "error_kind", "error_message"],
        )


def safe_apply(df: DataFrame, step: Callable, input_col: str, keys: list[str],
               result_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Run ``step`` on ``input_col`` of every row; failures become rows, never a failed job.

    Returns ``keys``, ``status``, ``result``, ``error_kind`` and ``error_message``.
    Only the key and input columns travel to Python.
    """
    ship_package(df.sparkSession)
    fields = [df.schema[k] for k in keys]
    schema = T.StructType([
        *fields,
        T.StructField("status", T.StringType()),
        T.StructField("result", result_type),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ])
    arrow_type = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.StringType(): pa.string(),
                  T.DoubleType(): pa.float64()}[result_type]

    def run(batches):
        return _run_step(batches, step, input_col, keys, arrow_type)

    return df.select(*keys, input_col).mapInArrow(run, schema)


def _run_retry(batches, fn, input_col, keys, attempts, out_type):
    for batch in batches:
        statuses, used, results = [], [], []
        for v in batch.column(input_col).to_pylist():
            result, n = None, 0
            for n in range(1, attempts + 1):
                try:
                    result = fn(v)
                except Exception:  # a raising call is a failed attempt, like a falsy result
                    result = None
                if result:
                    break
            ok = bool(result)
            statuses.append("ok" if ok else "retries_exhausted")
            used.append(n if ok else attempts)
            results.append(result if ok else None)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in keys), pa.array(statuses, pa.string()), pa.array(used, pa.int32()),
             pa.array(results, out_type)],
            names=[*keys, "status", "attempts_used", "result"])


def call_with_retry(df: DataFrame, fn: Callable, input_col: str, keys: list[str],
                    attempts: int = MAX_ATTEMPTS, result_type: T.DataType = T.StringType()) -> DataFrame:
    """Call ``fn`` on each row's ``input_col`` up to ``attempts`` times, stopping at the first truthy result.

    A call that raises counts as a failed attempt; there is no delay between
    attempts.  Rows whose attempts all fail get ``retries_exhausted`` (the alert),
    ``attempts_used`` = ``attempts`` and a NULL result.  Spark may rerun a task,
    so ``fn`` must be safe to call again.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("status", T.StringType()),
                           T.StructField("attempts_used", T.IntegerType()), T.StructField("result", result_type)])
    arrow_type = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.StringType(): pa.string(),
                  T.DoubleType(): pa.float64()}[result_type]

    def run(batches):
        return _run_retry(batches, fn, input_col, keys, attempts, arrow_type)

    return df.select(*keys, input_col).mapInArrow(run, schema)


def usable(response, failure):
    """An attempt succeeded: it raised nothing and returned a non-empty string."""
    return failure.isNull() & response.isNotNull() & (response != F.lit(""))


def resolve_retries(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per call: the first usable attempt among the first ``max_attempts``.

    Logged copies of an attempt are equal in every column, so they change no
    minimum and need no separate de-duplication pass: a single aggregation,
    partially computed before the shuffle, resolves every call.
    """
    ok = usable(F.col("response"), F.col("failure"))
    won = F.when(ok, F.struct(F.col("attempt"), F.col("response")))
    calls = attempts.groupBy("call_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.when(F.col("attempt").between(1, max_attempts), won)).alias("_first"),
    )
    success = F.col("_first").isNotNull()
    return calls.select(
        "call_id",
        "doc_id",
        F.when(success, F.lit("ok")).otherwise(F.lit("retries_exhausted")).alias("status"),
        F.when(success, F.col("_first.attempt")).otherwise(F.lit(max_attempts)).cast("int").alias("attempts_used"),
        F.col("_first.response").alias("result"),
    )


def retry_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Status and attempts used per call, as :func:`resolve_retries` gives them, without the response.

    Only the number of the first usable attempt is kept, an integer minimum,
    so the aggregation hashes (with a partial step before the shuffle)
    instead of sorting every attempt as a minimum over (attempt, response)
    must.
    """
    ok = usable(F.col("response"), F.col("failure")) & F.col("attempt").between(1, max_attempts)
    calls = attempts.groupBy("call_id").agg(F.min(F.when(ok, F.col("attempt"))).alias("_first"))
    success = F.col("_first").isNotNull()
    return calls.select(
        "call_id",
        F.when(success, F.lit("ok")).otherwise(F.lit("retries_exhausted")).alias("status"),
        F.coalesce(F.col("_first"), F.lit(max_attempts)).cast("int").alias("attempts_used"),
    )
