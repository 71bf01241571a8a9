"""Invoice fields from the recorded replies of a model that was asked for one JSON object."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.functions.text import WS, blank_status
from docintake.operators.service import MAX_ATTEMPTS
from docintake.session import ship_package

FIELDS = "usable boolean, vat_id string, total_amount decimal(18,2), doc_type string"
UNUSABLE = (False, None, None, None)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def fields_of_reply(reply: str | None) -> tuple:
    """(usable, VAT number, total, type) of a reply.

    Usable is exactly one JSON object with ``partita_iva`` and ``tipo`` as text
    or null and ``totale`` as number or null.  Numbers are read as written and
    rounded half away from zero to cents; one of more than 16 integer digits gives None.
    """
    try:
        found = json.loads(reply.strip(WS), parse_float=Decimal, parse_int=Decimal, parse_constant=_no_constant)
        vat, total, kind = found["partita_iva"], found["totale"], found["tipo"]
        if not (isinstance(vat, str | None) and isinstance(total, Decimal | None) and isinstance(kind, str | None)):
            return UNUSABLE
        f"{vat}{kind}".encode()  # half of a surrogate pair is not text
        if total is not None:
            total = total.quantize(Decimal("0.01"), ROUND_HALF_UP) if not total or total.adjusted() < 16 else None
        return True, vat, total if total is None or abs(total) < 10 ** 16 else None, kind
    except Exception:  # whatever a model writes, the reply is only unusable
        return UNUSABLE


def fields_from_replies(texts: DataFrame, replies: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fields of every text from the first usable one of its first ``attempts`` replies.

    One row per (batch_id, position).  Status ``error`` for a NULL text,
    ``empty`` for a blank one, ``ok`` with a usable reply, else
    ``retries_exhausted``.  Repeated texts and replies change nothing.
    """
    @F.pandas_udf(FIELDS)
    def parse(reply: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fields_of_reply(r) for r in reply], columns=["usable", "vat_id", "total_amount", "doc_type"])

    ship_package(texts.sparkSession)
    keys = ["batch_id", "position"]
    read = replies.where(F.col("attempt").between(1, attempts)).select(*keys, "attempt", parse("reply").alias("f"))
    first = (read.where("f.usable").groupBy(*keys)
             .agg(F.min(F.struct("attempt", "f.vat_id", "f.total_amount", "f.doc_type")).alias("first")))
    asked = texts.select(*keys, "doc_id", blank_status("text").alias("text_status")).distinct()
    answer = F.when(F.col("text_status") == "ok", F.col("first"))
    status = (F.when(F.col("text_status") != "ok", F.col("text_status")).when(F.col("first").isNotNull(), "ok")
              .otherwise("retries_exhausted"))
    return (asked.join(first, keys, "left").select(*keys, "doc_id", status.alias("status"), answer.alias("a"))
            .select(*keys, "doc_id", "status", F.col("a.attempt").alias("attempts_used"), "a.vat_id", "a.total_amount",
                    "a.doc_type"))
