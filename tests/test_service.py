import pytest

from conftest import BASES, assert_matches_sql
from docintake.operators import service as ops
from docintake.plans import service as plans

# Made-up service logs: responses, failures, missing and repeated attempts.
ATTEMPTS = [
    (1, 100, 1, '{"status":"ok","pages":3}', None),
    (2, 200, 1, None, "timeout"),
    (2, 200, 2, "", None),
    (2, 200, 3, '{"pages":5}', None),
    (2, 200, 3, '{"pages":5}', None),
    (3, 300, 1, None, "http_503"),
    (3, 300, 2, None, "http_503"),
    (3, 300, 3, None, "http_503"),
    (3, 300, 4, '{"pages":1}', None),
    (4, 400, 2, "   ", None),
    (5, 500, 1, "{}", "tls_error"),
]


@pytest.fixture(scope="module")
def attempts(spark):
    return spark.createDataFrame(
        ATTEMPTS, "call_id long, doc_id long, attempt int, response string, failure string")


def test_retries_resolve(attempts):
    got = {r.call_id: (r.status, r.attempts_used, r.result) for r in ops.resolve_retries(attempts).collect()}
    assert got == {
        1: ("ok", 1, '{"status":"ok","pages":3}'),
        2: ("ok", 3, '{"pages":5}'),
        3: ("retries_exhausted", 3, None),
        4: ("ok", 2, "   "),
        5: ("retries_exhausted", 3, None),
    }


@pytest.mark.parametrize("response,expected", [
    ('{"pages": 4}', ("ok", 4)), ("", ("empty", None)), (" \t", ("empty", None)), (None, ("error", None)),
    ("[1]", ("error", None)), ('{"pages": "4"}', ("error", None)), ('{"pages": 4.5}', ("error", None)),
    ('{"pages": true}', ("error", None)), ("{", ("error", None)), ('{"pages": 99999999999}', ("error", None)),
])
def test_parse_step(spark, response, expected):
    df = spark.createDataFrame([(1, 1, response)], "call_id long, attempt int, response string")
    r = ops.safe_apply(df, ops.pages_from_response, "response", ["call_id", "attempt"]).collect()[0]
    assert (r.status, r.result) == expected
    assert r.error_kind == (None if expected[0] == "ok" else expected[0])


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [
    (plans.safe_apply, plans.PARSED_RESPONSES_SQL),
    (plans.apply_with_retry, plans.CALL_OUTCOMES_SQL),
    (plans.api_call_outcome_counts, plans.CALL_OUTCOME_COUNTS_SQL),
])
def test_jobs_match_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)



def test_call_with_retry(spark, tmp_path):
    import os

    def flaky(succeed_at: dict):
        """A made-up service: fails (raises or returns nothing) until the given attempt."""

        def call(key):
            path = os.path.join(str(tmp_path), key)
            n = int(open(path).read()) + 1 if os.path.exists(path) else 1
            with open(path, "w") as fh:
                fh.write(str(n))
            target = succeed_at.get(key)
            if target is None or n < target:
                if n % 2:
                    raise ConnectionError("service unavailable")
                return ""
            return f"result-{key}"

        return call

    fn = flaky({"a": 1, "b": 3, "c": 4})
    df = spark.createDataFrame([(i, k) for i, k in enumerate("abcd")], "id long, key string").coalesce(1)
    got = {r.id: (r.status, r.attempts_used, r.result) for r in ops.call_with_retry(df, fn, "key", ["id"]).collect()}
    assert got == {0: ("ok", 1, "result-a"), 1: ("ok", 3, "result-b"),
                   2: ("retries_exhausted", 3, None), 3: ("retries_exhausted", 3, None)}


def test_outcomes_without_responses_agree(attempts):
    full = {r.call_id: (r.status, r.attempts_used) for r in ops.resolve_retries(attempts).collect()}
    light = {r.call_id: (r.status, r.attempts_used) for r in ops.retry_outcomes(attempts).collect()}
    assert light == full
    plan = ops.retry_outcomes(attempts)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
