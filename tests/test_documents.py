import csv
import itertools
import json
from datetime import datetime
from decimal import Decimal

import pytest

from conftest import BASES, assert_matches_sql, rows
from docintake.operators import documents, exports
from docintake.operators.replies import UNUSABLE, fields_from_replies, fields_of_reply
from docintake.plans import documents as plans
from docintake.sources.stored import Folder
from docintake.sources.tables import read_table


@pytest.mark.parametrize("base", BASES)
def test_register_matches_sql(spark, base):
    assert_matches_sql(plans.document_register(spark, base), base, plans.DOCUMENT_REGISTER_SQL)


@pytest.mark.parametrize("base", BASES)
def test_outcomes_after_deliveries_match_sql(spark, base, tmp_path):
    texts = read_table(spark, base, "text_batches")
    for part in (1, 0):
        documents.update_outcomes(texts.where(f"pmod(batch_id, 2) = {part}"), str(tmp_path))
    assert_matches_sql(documents.read_outcomes(spark, str(tmp_path)), base, plans.CURRENT_OUTCOMES_SQL)


def test_order_and_repetition_of_deliveries_change_nothing(spark, tmp_path):
    # Made-up texts: document 1 is corrected by a blank text, and an older text of it arrives late.
    texts = [[(1, 1, 0, datetime(2024, 1, 2), "primo"), (2, 1, 1, datetime(2024, 1, 2), None)],
             [(1, 2, 0, datetime(2024, 1, 3), " "), (1, 1, 0, datetime(2024, 1, 2), "primo")],
             [(1, 3, 0, datetime(2024, 1, 1), "vecchio")]]
    schema = "doc_id long, batch_id long, position int, received_at timestamp_ntz, text string"
    want = [(1, 2, 0, datetime(2024, 1, 3), "empty", None, 3), (2, 1, 1, datetime(2024, 1, 2), "error", None, 1)]
    for i, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        place = str(tmp_path / str(i))
        for part in (*order, order[0]):
            documents.update_outcomes(spark.createDataFrame(texts[part], schema), place)
        assert rows(documents.read_outcomes(spark, place)) == rows(want)


@pytest.mark.parametrize("base", BASES)
def test_monthly_totals_match_sql(spark, base):
    assert_matches_sql(plans.monthly_invoice_export(spark, base), base, plans.MONTHLY_TOTALS_SQL)


def test_exported_files_read_back(spark, tmp_path):
    # Made-up VAT numbers with every character that needs quoting.
    invoices = [(1, 10, 'IT1,"2"', Decimal("12.50"), "2024-01"), (2, 10, " IT\n3 ", Decimal("-0.10"), "2024-01"),
                (3, 11, "IT\r4", Decimal("7.00"), "2024-02")]
    df = spark.createDataFrame(
        invoices, "record_id long, doc_id long, vat_id string, total_amount decimal(18,2), month string")
    exports.export_months(df.limit(0), str(tmp_path / "out")).collect()
    exports.export_months(df, str(tmp_path / "out")).collect()  # takes the place of the first export
    current = Folder(spark, str(tmp_path / "out")).latest()
    files = sorted(p for p in (tmp_path / "out" / current).iterdir() if not p.name.startswith("."))
    assert [p.name for p in files] == ["fatture_2024-01.csv", "fatture_2024-02.csv"]
    found = []
    for p in files:
        with open(p, encoding="utf-8", newline="") as fh:
            head, *lines = csv.reader(fh)
        assert head == exports.FILE_COLUMNS
        found += lines
    assert found == [[str(v) for v in r[:4]] for r in invoices]


def test_fields_of_replies():
    # Made-up model replies, some of them broken on purpose.
    good = '{"partita_iva": "IT1", "totale": %s, "tipo": null}'
    for raw, total in [("1.005", "1.01"), ("-2.345", "-2.35"), ("1e2", "100.00"), ("0e99", "0.00"), ("1e30", None),
                       ("null", None), ("9999999999999999.999", None)]:
        assert fields_of_reply(f"\n {good % raw} ") == (True, "IT1", total and Decimal(total), None)
    bad = [None, "", "null", "[]", "{}", good % '"1"', good % "true", good % "NaN", good % "01", (good % 1) * 2,
           "```json\n" + good % 1 + "\n```", "{'partita_iva': null, 'totale': 1, 'tipo': null}", "[" * 100_000,
           json.dumps({"partita_iva": 1, "totale": 1, "tipo": None}), '{"partita_iva": "\\ud800", "totale": 1, "tipo": null}']
    assert [fields_of_reply(b) for b in bad] == [UNUSABLE] * len(bad)


def test_first_usable_reply_counts(spark):
    # Made-up texts and replies.
    texts = spark.createDataFrame([(1, 0, 5, "a"), (1, 0, 5, "a"), (1, 1, 6, None), (1, 2, 7, " "), (1, 3, 8, "b"), (1, 4, 9, "c")],
                                  "batch_id long, position int, doc_id long, text string")
    ok = '{"partita_iva": "IT%d", "totale": 3, "tipo": "DDT"}'
    replies = spark.createDataFrame([(1, 0, 3, ok % 3), (1, 0, 2, ok % 2), (1, 0, 2, ok % 2), (1, 0, 1, "no"), (1, 1, 1, ok % 1),
                                     (1, 2, 1, ok % 1), (1, 3, 4, ok % 4)], "batch_id long, position int, attempt int, reply string")
    none = (None,) * 4
    assert rows(fields_from_replies(texts, replies)) == rows(
        [(1, 0, 5, "ok", 2, "IT2", Decimal("3.00"), "DDT"), (1, 1, 6, "error", *none), (1, 2, 7, "empty", *none),
         (1, 3, 8, "retries_exhausted", *none), (1, 4, 9, "retries_exhausted", *none)])


@pytest.mark.parametrize("base", BASES)
def test_every_text_has_one_row_of_service_fields(spark, base):
    found = plans.invoice_fields_from_service(spark, base)
    texts = read_table(spark, base, "text_batches").select("batch_id", "position").distinct()
    assert found.count() == texts.count() == found.join(texts, ["batch_id", "position"]).count()
