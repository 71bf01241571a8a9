"""Invoice fields from text: hand-made cases, a brute-force twin over the tables, and DuckDB SQL."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import BASES, assert_matches_sql
from docintake.functions.text import WS
from docintake.operators import fields as ops
from docintake.plans import texts as plans
from docintake.sources.tables import read_table

# Made-up texts in the shape extraction returns, with odd spacing, formats and gaps.
CASES = [
    (1, "Fattura n. 2024/1 del 01/02/2024 Partita IVA IT12345678901 Totale documento: 1234.50 EUR - IVA 22%",
     ("ok", "IT12345678901", Decimal("1234.50"), "Fattura")),
    (2, "Bolla  di  consegna  n.  2025/3  Totale  documento:  99.00  EUR", ("ok", None, Decimal("99.00"), "Bolla")),
    (3, "partita iva 12345678901, Totale documento: 1.234,50 EUR", ("ok", "12345678901", Decimal("1234.50"), None)),
    (4, None, ("error", None, None, None)),
    (5, " \t　 ", ("empty", None, None, None)),
    (6, "Preventivo n. 7 poi Fattura n. 8", ("ok", None, None, "Preventivo")),
    (7, "un DDT senza numero", ("no_fields", None, None, None)),
    (8, "Partita IVA IT 12345678901", ("ok", "IT12345678901", None, None)),
    (9, "Totale documento: EUR 10", ("ok", None, Decimal("10.00"), None)),
    (10, "Partita IVA IT1234 e basta", ("no_fields", None, None, None)),
    (11, "Nota di credito n. 5", ("ok", None, None, "Nota di credito")),
    (12, "Totale documento: 12345678901234567.00 EUR", ("no_fields", None, None, None)),
    (13, "Ricevuta n. 1 Totale documento: 0.005 EUR", ("ok", None, Decimal("0.01"), "Ricevuta")),
]


def test_hand_made_cases(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in CASES], "doc_id long, text string")
    got = {r.doc_id: r for r in ops.invoice_fields(df, keep=("doc_id",)).collect()}
    for i, _, want in CASES:
        r = got[i]
        assert (r.status, r.vat_id, r.total, r.doc_type) == want, i
        if want[0] in ("error", "empty"):
            assert r.fields_json is None
        else:
            obj = json.loads(r.fields_json)
            assert list(obj) == ["partita_iva", "totale", "tipo"]
            assert obj["partita_iva"] == want[1] and obj["tipo"] == want[3]
            assert (obj["totale"] is None) == (want[2] is None)


def _twin(text):
    """The same rules with Python's re, row by row."""
    if text is None:
        return ("error", None, None, None)
    if text.strip(WS) == "":
        return ("empty", None, None, None)

    def first(pattern):
        m = re.search(pattern, text)
        return m.group(1) if m else None

    vat = first(ops.VAT_PATTERN)
    vat = vat.replace(" ", "") if vat is not None else None
    raw = first(ops.TOTAL_PATTERN)
    total = None
    if raw is not None:
        if re.fullmatch(ops.ITALIAN_AMOUNT.strip("^$"), raw):
            raw = raw.replace(".", "").replace(",", ".")
        if re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]+)?", raw):
            total = Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    kind = first(ops.TYPE_PATTERN)
    if kind is not None:
        kind = re.sub(ops.SP + "+", " ", kind)
        kind = "Bolla" if kind == "Bolla di consegna" else kind
    status = "no_fields" if vat is None and total is None and kind is None else "ok"
    return (status, vat, total, kind)


@pytest.mark.parametrize("base", BASES)
def test_matches_a_row_by_row_twin(spark, base):
    texts = read_table(spark, base, "text_batches")
    got = {(r.doc_id, r.batch_id, r.position): (r.status, r.vat_id, r.total, r.doc_type)
           for r in plans.extract_invoice_fields(spark, base).collect()}
    want = {(r.doc_id, r.batch_id, r.position): _twin(r.text) for r in texts.collect()}
    assert got == want
    assert {s for s, *_ in got.values()} >= {"ok", "no_fields"}


@pytest.mark.parametrize("base", BASES)
def test_matches_sql(spark, base):
    assert_matches_sql(plans.extract_invoice_fields(spark, base), base, plans.INVOICE_FIELDS_SQL)


def test_one_projection_no_shuffle(spark):
    df = ops.invoice_fields(spark.createDataFrame([(1, "x")], "doc_id long, text string"), keep=("doc_id",))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
