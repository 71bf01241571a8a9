"""Text batch steps: validation, normalisation, filtering, outcome reports.

All of them are single projections or filters over built-in expressions: one
stage, no Python, no shuffle, so they keep the scan's partitioning and stream
as well as they batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.functions import text as T

KEYS = ("doc_id", "batch_id", "position")


def normalize(texts: DataFrame, text_col: str = "text", out: str = "normalized") -> DataFrame:
    """Strip :data:`~docintake.functions.text.WS` at both ends and upper-case."""
    return texts.select(*KEYS, T.normalize_text(text_col).alias(out))


def reject_blank(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Status per text: ``error`` for NULL, ``empty`` for blank, else ``ok``."""
    return texts.select(*KEYS, T.blank_status(text_col).alias("status"))


def text_outcomes(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One outcome per text: status, and the normalised content for ``ok`` texts.

    Validation happens before transformation, as a CASE that Spark evaluates
    lazily, so a bad text yields a failure row and never stops the batch.
    """
    status = T.blank_status(text_col)
    return texts.select(
        *KEYS,
        *keep,
        status.alias("status"),
        F.when(status == F.lit(T.STATUS_OK), T.normalize_text(text_col)).alias("content"),
    )


def filter_contains(texts: DataFrame, needle: str, text_col: str = "text") -> DataFrame:
    """Texts containing ``needle``, case-sensitive, by code points; NULL never matches."""
    return texts.where(F.contains(F.col(text_col), F.lit(needle)))


def status_counts(outcomes: DataFrame, by: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """Outcome rows per group and status (partial aggregation before the shuffle)."""
    return outcomes.groupBy(*by, "status").agg(F.count(F.lit(1)).alias("texts"))


def distinct_contents(outcomes: DataFrame) -> DataFrame:
    """Distinct normalised contents of ``ok`` outcomes, with documents and rows carrying each.

    Texts are long, so rows are first reduced to (content, doc_id) pairs with a
    row count, which makes the distinct-document count a plain count over an
    already shuffled, duplicate-free set instead of a second distinct pass.
    """
    pairs = (
        outcomes.where(F.col("status") == F.lit(T.STATUS_OK))
        .groupBy("content", "doc_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return pairs.groupBy("content").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("_rows").alias("rows")
    )
