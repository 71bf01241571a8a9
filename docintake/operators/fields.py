"""Invoice fields read from extracted document text: VAT number, total and document type.

Texts coming back from extraction name these fields in fixed phrases
("Partita IVA IT...", "Totale documento: ... EUR", "Fattura n. ..."), so
they are read with built-in regular expressions: one projection inside
whole-stage code generation, no shuffle and no Python.  The result is the
object an extraction service in JSON mode would return, ``partita_iva``,
``totale`` and ``tipo``, both as JSON text and as typed columns ready for
record intake (VAT prefix check, routing by type).

Patterns spell white space and letter case out instead of using ``\\s`` or
case-insensitive flags, whose meaning differs between regular-expression
engines; the leftmost phrase wins when a text names several documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import money
from docintake.functions.text import blank_status

# White space the patterns accept between words: space, tab, LF, VT, FF, CR.
SP = "[ \\t\\n\\x0B\\f\\r]"

# "Partita IVA", an optional colon, then IT and 11 digits (optionally one space after
# the prefix) or 11 bare digits.
VAT_PATTERN = f"[Pp]artita{SP}+(?:IVA|iva|Iva){SP}*:?{SP}*([A-Z][A-Z] ?[0-9]{{11}}|[0-9]{{11}})"

# "Totale documento", an optional colon and EUR, then the amount.
TOTAL_PATTERN = f"[Tt]otale{SP}+documento{SP}*:?{SP}*(?:EUR{SP}*)?([0-9][0-9.,]*[0-9]|[0-9])"

# Document types as they are written in the texts, each followed by "n." and its number.
TYPE_PATTERN = (f"(Fattura|DDT|Bolla{SP}+di{SP}+consegna|Nota{SP}+di{SP}+credito|Preventivo|Ordine|Ricevuta)"
                f"{SP}+n\\.")

# Italian thousands-and-comma form of an amount, e.g. 1.234,50.
ITALIAN_AMOUNT = "^[0-9]{1,3}(\\.[0-9]{3})*,[0-9]+$"


def _found(text: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``text``, NULL when it does not occur.

    Every pattern here captures at least one character, so an empty capture
    can only mean no match: one regular-expression pass per field.
    """
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def amount(raw: Column) -> Column:
    """Exact money from an amount written 1234.50 or 1.234,50; NULL otherwise."""
    plain = F.when(raw.rlike(ITALIAN_AMOUNT),
                   F.regexp_replace(F.regexp_replace(raw, "\\.", ""), ",", ".")).otherwise(raw)
    return money.parse_amount(plain)


def document_type(text: Column) -> Column:
    """Leftmost document type named in ``text``; a delivery note ("Bolla di consegna") is Bolla."""
    found = F.regexp_replace(_found(text, TYPE_PATTERN), f"{SP}+", " ")
    return F.when(found == F.lit("Bolla di consegna"), F.lit("Bolla")).otherwise(found)


def invoice_fields(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """VAT number, total and type of every text, with its JSON object and a status.

    status is ``error`` for a NULL text, ``empty`` for a blank one,
    ``no_fields`` when none of the three phrases occurs, else ``ok``.
    """
    t = F.col(text_col)
    found = texts.select(
        *keep,
        blank_status(t).alias("_blank"),
        F.regexp_replace(_found(t, VAT_PATTERN), " ", "").alias("vat_id"),
        amount(_found(t, TOTAL_PATTERN)).alias("total"),
        document_type(t).alias("doc_type"),
    )
    # A second projection over the named fields: each field is extracted once
    # and only referenced here, which keeps the generated code small.
    vat, total, kind, blank = F.col("vat_id"), F.col("total"), F.col("doc_type"), F.col("_blank")
    status = (F.when(blank != F.lit("ok"), blank)
              .when(vat.isNull() & total.isNull() & kind.isNull(), F.lit("no_fields"))
              .otherwise(F.lit("ok")))
    fields = F.struct(vat.alias("partita_iva"), total.alias("totale"), kind.alias("tipo"))
    return found.select(
        *keep,
        status.alias("status"),
        "vat_id",
        "total",
        "doc_type",
        F.when(blank == F.lit("ok"), F.to_json(fields, {"ignoreNullFields": "false"})).alias("fields_json"),
    )
