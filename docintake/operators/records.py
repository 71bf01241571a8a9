"""Record checks: VAT prefix, quality gate, routing by type, typed money.

Each check yields a status; :func:`record_outcomes` keeps the first failure
in a fixed order, so a record reports the most basic thing wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import money
from docintake.operators.common import broadcast_if_small

QUALITY_THRESHOLD = 0.5


def vat_status(vat: Column, prefix: str = money.ITALIAN_VAT_PREFIX) -> Column:
    return (
        F.when(vat.isNull(), F.lit("error"))
        .when(money.has_prefix(vat, prefix), F.lit("ok"))
        .otherwise(F.lit("foreign_vat"))
    )


def quality_status(score: Column, threshold: float = QUALITY_THRESHOLD) -> Column:
    return (
        F.when(score.isNull(), F.lit("error"))
        .when(score < F.lit(threshold), F.lit("low_quality"))
        .otherwise(F.lit("ok"))
    )


def check_vat_prefix(records: DataFrame, vat_col: str = "vat_id", prefix: str = "IT") -> DataFrame:
    """``ok`` when the VAT number starts with ``prefix`` exactly; ``foreign_vat`` otherwise."""
    return records.select("record_id", vat_col, vat_status(F.col(vat_col), prefix).alias("status"))


def quality_gate(records: DataFrame, score_col: str = "quality_score",
                 threshold: float = QUALITY_THRESHOLD) -> DataFrame:
    """Reject scores strictly below ``threshold``, keeping the score with the failure."""
    status = quality_status(F.col(score_col), threshold)
    return records.select(
        "record_id",
        score_col,
        status.alias("status"),
        F.when(status == F.lit("low_quality"), F.col(score_col)).alias("error_score"),
    )


def with_route(records: DataFrame, routes: DataFrame, type_col: str = "doc_type") -> DataFrame:
    """Attach the route whose type equals ``type_col`` exactly (case and spaces matter).

    The rule table is joined by broadcast after a size check; a left join keeps
    records whose type has no route, with a NULL route.
    """
    r = routes.select(F.col("doc_type").alias("_route_type"), F.col("route"))
    return records.join(broadcast_if_small(r), records[type_col] == F.col("_route_type"), "left").drop(
        "_route_type"
    )


def route_by_type(records: DataFrame, routes: DataFrame, type_col: str = "doc_type") -> DataFrame:
    """Route per record, ``unknown_type`` when none matches."""
    routed = with_route(records, routes, type_col)
    return routed.select(
        "record_id",
        type_col,
        "route",
        F.when(F.col("route").isNotNull(), F.lit("ok")).otherwise(F.lit("unknown_type")).alias("status"),
    )


def invoice_record(records: DataFrame, vat_col: str = "vat_id", total_col: str = "total") -> DataFrame:
    """Typed invoice record: VAT number as given and the total as exact money."""
    amount = money.parse_amount(total_col)
    return records.select(
        "record_id",
        vat_col,
        amount.alias("total_amount"),
        F.when(amount.isNotNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def record_outcomes(records: DataFrame, routes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type, route and check each record, keeping the first failure and the columns ``keep``.

    Order: ``error`` (a needed value is missing or the total is not a plain
    amount), ``foreign_vat``, ``unknown_type``, ``low_quality``, else ``ok``.
    """
    routed = with_route(records.withColumn("total_amount", money.parse_amount("total")), routes)
    vat, score = F.col("vat_id"), F.col("quality_score")
    status = (
        F.when(
            vat.isNull() | F.col("doc_type").isNull() | score.isNull() | F.col("total_amount").isNull(),
            F.lit("error"),
        )
        .when(~money.has_prefix(vat), F.lit("foreign_vat"))
        .when(F.col("route").isNull(), F.lit("unknown_type"))
        .when(score < F.lit(QUALITY_THRESHOLD), F.lit("low_quality"))
        .otherwise(F.lit("ok"))
    )
    return routed.select(
        "record_id", "doc_id", "route", "vat_id", "total_amount", "quality_score", status.alias("status"), *keep
    )
