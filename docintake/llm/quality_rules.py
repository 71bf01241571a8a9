"""Quality rules as a cascade: the rule that rejects most per second of work is asked first.

Each measure of a text is one SQL expression and each rule a condition over
measures.  A rule's cost and its share of rejections are taken from a sample,
and the rules become the branches of one CASE expression in the order of
rejections per cost.  Spark evaluates branches in turn and stops at the first
that holds, so most bad texts never reach the later rules.  The order
changes the work, never the verdict: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import read
from docintake.operators.common import materialize

SAMPLE_ROWS = 2_000

_SPACES = r"' \t\n\u000B\u000C\r'"
_WORDS = rf"split(nullif(trim(BOTH {_SPACES} FROM text), ''), '[\\x20\\x09-\\x0D]+')"

# Measures of a text.  ``words`` and ``windows`` are steps that others build on.
# ``windows`` holds a hash for every run of three words, whose low bits (``places`` of them) are
# replaced by the run's position, so that equal runs are neighbours once sorted.
MEASURES = {
    "words": f"coalesce({_WORDS}, array())",
    "n_words": "cast(size(words) as bigint)",
    "word_chars": rf"cast(coalesce(length(translate(text, {_SPACES}, '')), 0) as bigint)",
    "n_symbols": "cast(coalesce(length(text) - length(translate(text, '#*$%&|<>', '')), 0) as bigint)",
    "n_capitals": "coalesce(length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')), 0)",
    "text_lines": r"coalesce(filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]'), array())",
    "n_lines": "cast(size(text_lines) as bigint)",
    "n_dup_lines": "cast(size(text_lines) - size(array_distinct(text_lines)) as bigint)",
    "places": "shiftleft(1L, length(bin(size(words)))) - 1",
    "windows": """if(size(words) < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, greatest(size(words) - 3, 0)),
        i -> (xxhash64(words[i], words[i + 1], words[i + 2]) | places) - places + i)))""",
    "repeated": """filter(windows, (k, i) -> (i > 0 and (windows[greatest(i - 1, 0)] | places) = (k | places))
        or (i < size(windows) - 1 and (windows[least(i + 1, size(windows) - 1)] | places) = (k | places)))""",
    "n_repeat_words": """cast(size(array_distinct(flatten(transform(repeated,
        k -> array(k & places, (k & places) + 1, (k & places) + 2))))) as bigint)""",
}

# A text is rejected if any of these holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_phrases")


def measure(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` (with a ``text``) plus the named measures, each computed once per row.

    A null text has no words and all measures 0.
    """
    needed: list[str] = []

    def need(name: str) -> None:
        for other in MEASURES:
            if other != name and re.search(rf"\b{other}\b", MEASURES[name]):
                need(other)
        if name not in needed:
            needed.append(name)

    for name in names:
        need(name)
    kept = [c for c in docs.columns if c not in MEASURES]
    out = docs.select(*[F.col(f"`{c}`") for c in kept])
    for name in needed:
        out = out.withColumn(name, F.expr(MEASURES[name]))
    return out.select(*[F.col(f"`{c}`") for c in kept], *names)


def _measures_of(rule: str) -> list[str]:
    return [m for m in MEASURES if re.search(rf"\b{m}\b", RULES[rule])]


def order_rules(docs: DataFrame, rules: tuple[str, ...], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """``rules`` by rejections per second of work on a sample of ``docs``, best first.

    The sample only sets the order in which rules are asked.
    """
    sample = materialize(docs.select("text").limit(sample_rows), "quality_rules")
    worth = {}
    for rule in rules:
        start = time.perf_counter()
        # Counted rather than filtered: Spark moves a filter below the measures and repeats their work in it.
        rejected = measure(sample, *_measures_of(rule)).agg(F.count_if(F.expr(RULES[rule]))).first()[0]
        worth[rule] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda r: -worth[r])


def cascade(order: list[str]) -> str:
    """SQL over measured columns for the first rule of ``order`` that rejects a text, else null."""
    branches = " ".join(f"when {RULES[r]} then '{r}'" for r in order)
    return f"case {branches} end" if order else "cast(null as string)"


def apply_rules(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES)) -> DataFrame:
    """``docs`` with ``rejected_by``: a rule that rejects the text, or null if all accept it.

    Write the result before filtering on it, or Spark measures texts again inside the filter.

    - A null, empty or blank text has no words and is rejected by ``few_words``.
    - Of several rules that reject a text, the one asked first is named.
    - Other columns pass unchanged, except those named like a measure or ``rejected_by``, which are left out.
    """
    needed = dict.fromkeys(m for r in rules for m in _measures_of(r))
    others = [c for c in docs.columns if c not in MEASURES and c != "rejected_by"]
    return measure(docs, *needed).select(
        *[F.col(f"`{c}`") for c in others], F.expr(cascade(order_rules(docs, rules))).alias("rejected_by"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    order = order_rules(docs, tuple(r for r in RULES if r not in BASE_RULES))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = " or ".join(f"({RULES[r]})" for r in BASE_RULES)
    return (measure(docs, *shown, "n_capitals", "n_lines").withColumn("base_failed", F.expr(failed))
            .select("doc_id", *shown, "base_failed",
                    F.expr(f"not base_failed and ({cascade(order)}) is null").alias("kept")))
