import pytest
from pyspark.sql import functions as F

from conftest import BASES, SF, assert_matches_sql
from docintake.functions import text as T
from docintake.operators import text as ops
from docintake.plans import texts as plans
from docintake.session import stored_path
from docintake.sources.stored import Folder

# Made-up texts for the test: blanks of several kinds, case, inner spaces, non-ASCII.
CASES = [
    (1, "Bolla di reso n. 7", "ok", "BOLLA DI RESO N. 7"),
    (2, "\n \t", "empty", None),
    (3, "saldo: 12,50", "ok", "SALDO: 12,50"),
    (4, None, "error", None),
    (5, "", "empty", None),
    (6, "\t", "empty", None),
    (7, " ", "empty", None),
    (8, "　\u0085\x0b\x0c\n", "empty", None),
    (9, "straße è", "ok", "STRASSE È"),
    (10, " a  b ", "ok", "A  B"),
    (11, "​", "ok", "​"),
    (12, " x½€ ", "ok", "X½€"),
]


@pytest.fixture(scope="module")
def texts(spark):
    data = [(i, 7, i, t) for i, t, _s, _c in CASES]
    return spark.createDataFrame(data, "doc_id long, batch_id long, position int, text string")


def test_outcomes_of_literal_cases(texts):
    got = {r.doc_id: (r.status, r.content) for r in ops.text_outcomes(texts).collect()}
    assert got == {i: (s, c) for i, _t, s, c in CASES}


def test_normalize_is_idempotent_and_case_blind(texts):
    once = texts.select("doc_id", T.normalize_text("text").alias("n"))
    twice = once.select("doc_id", T.normalize_text("n").alias("n2"), "n")
    assert all(r.n == r.n2 for r in twice.collect())
    lower = texts.select("doc_id", T.normalize_text(F.lower("text")).alias("a"), T.normalize_text("text").alias("b"))
    assert all(r.a == r.b for r in lower.collect() if r.doc_id != 9)


def test_content_never_has_outer_white_space(spark):
    out = plans.text_outcomes(spark, SF).where("status = 'ok'").select("content").collect()
    assert all(r.content == r.content.strip(T.WS) and r.content for r in out)


def test_filter_contains(spark):
    df = spark.createDataFrame([(f,) for f in ["saldo", "bolla", "conto", "resi", "marca", None]], "text string")
    assert sorted(r.text for r in ops.filter_contains(df, "a").collect()) == ["bolla", "marca", "saldo"]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [
    (plans.text_outcomes, plans.TEXT_OUTCOMES_SQL),
    (plans.normalize_text, plans.NORMALIZED_TEXT_SQL),
    (plans.reject_blank, plans.BLANK_STATUS_SQL),
    (plans.scan_texts, plans.SCANNED_TEXTS_SQL),
    (plans.filter_contains, plans.TEXTS_CONTAINING_FATTURA_SQL),
    (plans.outcome_status_counts, plans.OUTCOMES_PER_SOURCE_STATUS_SQL),
    (plans.distinct_normalized_texts, plans.DISTINCT_CONTENTS_SQL),
    (plans.distinct_values, plans.DISTINCT_TEXT_ROWS_SQL),
])
def test_jobs_match_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)


def test_intake_writes_partitioned_table(spark):
    out = plans.text_batch_intake(spark, SF)
    assert_matches_sql(out, SF, plans.TEXT_OUTCOMES_SQL)
    again = plans.write_outcomes(spark, SF)
    again2 = plans.write_outcomes(spark, SF)
    assert_matches_sql(again2, SF, plans.OUTCOMES_PER_STATUS_SQL)
    assert sorted(again.collect()) == sorted(again2.collect())
    place = Folder(spark, stored_path(spark, "outcomes", SF))
    current = spark.read.parquet(f"{place.path}/{place.latest()}").select(*plans.OUTCOME_COLUMNS)
    assert_matches_sql(current, SF, plans.TEXT_OUTCOMES_SQL)


def test_outcome_plan_stays_in_the_jvm(spark):
    plan = plans.text_outcomes(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "Exchange" not in plan


def test_each_run_stores_in_a_new_folder(spark):
    first = plans.text_batch_intake(spark, SF)
    second = plans.text_batch_intake(spark, SF)
    first_dirs = {f.rsplit("/status=", 1)[0] for f in first.inputFiles()}
    second_dirs = {f.rsplit("/status=", 1)[0] for f in second.inputFiles()}
    assert len(first_dirs) == len(second_dirs) == 1 and first_dirs != second_dirs
    assert sorted(first.collect()) == sorted(second.collect())
