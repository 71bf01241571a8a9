from decimal import Decimal

import pytest

from conftest import BASES, assert_matches_sql
from docintake.functions.money import parse_amount
from docintake.operators import records as ops
from docintake.plans import records as plans

SCHEMA = "record_id long, doc_id long, doc_type string, vat_id string, total string, quality_score double"
# Made-up extracted records covering each rule and its edge.
RECORDS = [
    (1, 10, "Fattura", "IT12345678901", "150.50", 0.9),
    (2, 10, "DDT", "12345678901", "150.50", 0.9),
    (3, 11, "Bolla", "IT", "1.234,50", 0.9),
    (4, 12, "fattura", "IT1", "12.345", 0.9),
    (5, 13, "Fattura", "it123", "12", 0.9),
    (6, 14, " DDT", "IT9", "-12.345", 0.49),
    (7, 15, "Fattura", "IT9", " 7.005 ", 0.5),
    (8, 16, "Fattura", None, "1", 0.9),
    (9, 17, "Fattura", "IT9", "EUR 12.00", 0.9),
    (10, 18, None, "IT9", "1", 0.9),
    (11, 19, "Fattura", "IT9", "1234567890123456789", 0.9),
    (12, 20, "Bolla", "IT9", "1", None),
    (13, 21, "Bolla", "ΙΤ9", "1", 0.9),
    (14, 22, "Bolla", "IT9", "1", 0.1),
    (15, 23, "", "", "n/d", 0.9),
]
ROUTES = [("Fattura", "invoice"), ("DDT", "transport"), ("Bolla", "transport")]


@pytest.fixture(scope="module")
def recs(spark):
    return spark.createDataFrame(RECORDS, SCHEMA)


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame(ROUTES, "doc_type string, route string")


def test_vat_prefix(recs):
    got = {r.record_id: r.status for r in ops.check_vat_prefix(recs).collect()}
    assert got[1] == "ok" and got[3] == "ok" and got[2] == "foreign_vat" and got[5] == "foreign_vat"
    assert got[8] == "error" and got[13] == "foreign_vat" and got[15] == "foreign_vat"


def test_quality_gate(recs):
    got = {r.record_id: (r.status, r.error_score) for r in ops.quality_gate(recs).collect()}
    assert got[6] == ("low_quality", 0.49) and got[7] == ("ok", None) and got[12] == ("error", None)


def test_routes_match_exactly(recs, routes):
    got = {r.record_id: (r.route, r.status) for r in ops.route_by_type(recs, routes).collect()}
    assert got[1] == ("invoice", "ok") and got[3] == ("transport", "ok")
    assert got[4] == (None, "unknown_type") and got[6] == (None, "unknown_type") and got[10] == (None, "unknown_type")


def test_amounts(recs):
    got = {r.record_id: r.total_amount for r in ops.invoice_record(recs).collect()}
    assert got[1] == Decimal("150.50") and got[3] is None and got[4] == Decimal("12.35")
    assert got[6] == Decimal("-12.35") and got[7] == Decimal("7.01") and got[9] is None and got[11] is None


def test_first_failure_wins(recs, routes):
    got = {r.record_id: r.status for r in ops.record_outcomes(recs, routes).collect()}
    assert got == {1: "ok", 2: "foreign_vat", 3: "error", 4: "unknown_type", 5: "foreign_vat",
                   6: "unknown_type", 7: "ok", 8: "error", 9: "error", 10: "error", 11: "error",
                   12: "error", 13: "foreign_vat", 14: "low_quality", 15: "error"}


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [
    (plans.check_vat_prefix, plans.VAT_STATUS_SQL),
    (plans.quality_gate, plans.QUALITY_STATUS_SQL),
    (plans.route_by_type, plans.ROUTED_RECORDS_SQL),
    (plans.invoice_record, plans.INVOICE_RECORDS_SQL),
    (plans.record_intake, plans.RECORD_OUTCOMES_SQL),
])
def test_jobs_match_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)


def test_amount_with_a_line_feed_is_no_plain_amount(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 12 ",)], "raw string")
    assert [r[0] is None for r in df.select(parse_amount("raw")).collect()] == [False, True, False]
