"""Language of web pages from the evidence of text, markup, address and site together.

Bayes' rule adds up what four witnesses say for each language: how likely the
main text is under the language's byte model, how often pages of that language
declare what this page's markup declares, how often they have its address
suffix, and how common the language is on its host.  The last three are
learnt from the pages themselves, by counting what the text alone suggests.
A host with few pages leans on its domain, and a domain on all pages.  A
page's own vote is left out of what is learnt for it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docintake.llm.kneser_ney import SHARED, _symbols, fit_models, symbol_table
from docintake.llm.main_text import main_text
from docintake.llm.tasks import map_batches, read
from docintake.llm.words import chunks, utf8
from docintake.operators.common import broadcast_if_small, materialize

# A language's model is fitted on at most this many of its texts, chosen by a hash of their ids.
KNOWN_TEXTS = 5_000
# Neighbouring bytes say much the same, so their evidence counts at a fraction.
TEXT_WEIGHT = 0.2
# Pages' worth of trust in the wider group when a narrower one is counted.
PRIOR_PAGES = 5.0

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.I)


def page_languages(pages: DataFrame, known: DataFrame, known_texts: int = KNOWN_TEXTS) -> DataFrame:
    """Most probable language of each row of ``pages`` (page_id, url, html).

    ``known`` (doc_id, lang, text) gives texts of known language; every
    language found there can be answered, and no other.  Up to ``known_texts``
    of each are used, so a rare one counts as much as a common one.  The models
    take 1 MB a language in every task.  Returns page_id, host, declared
    (the markup's language or null), text_lang (by text alone), lang and
    probability.

    - A page without text is judged by the other evidence; with none at all, by the languages' overall shares.
    - Missing or unreadable markup languages and addresses count as values of their own.
    - Repeated rows count as pages.  Without known texts, lang is null for all pages.
    - An empty table gives an empty result; further columns are ignored.
    """
    chosen = materialize(_known_sample(known, known_texts), "page_language")
    table = symbol_table(chosen)
    models = fit_models(chosen, table, most=None)
    langs = sorted(m for m in models if m != SHARED)
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    if not langs:
        return pages.select(F.col("page_id").cast("long"), host.alias("host"), *[
            F.lit(None).cast(t).alias(c) for c, t in
            (("declared", "string"), ("text_lang", "string"), ("lang", "string"), ("probability", "double"))])
    read_ = materialize(_text_evidence(pages.withColumn("_host", host), models, langs, table), "page_language")
    pages_ = (read_.withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
              .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)))

    def votes(key: str) -> DataFrame:
        """Pages of each text language per value of ``key``; one row per value."""
        counts = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(len(langs))])
        return pages_.groupBy(F.col(key).alias(f"_{key}")).agg(counts.alias(f"n_{key}"))

    joined = pages_.crossJoin(F.broadcast(pages_.agg(  # one row
        F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(len(langs))]).alias("n_all"))))
    for key in ("declared", "suffix", "domain", "host"):
        found = votes(key)
        joined = joined.join(found, joined[key].eqNullSafe(found[f"_{key}"]), "left").drop(f"_{key}")
    m, size = PRIOR_PAGES, len(langs)
    own = "if(i = best, 1D, 0D)"
    # Shares with the page's own vote left out; each level is smoothed by the one above, which is held as ``above``
    # in an array of one, so that it is worked out once and not for every language.
    overall = joined.withColumn("p_all", F.expr(
        f"transform(n_all, (n, i) -> (n - {own} + 1) / (aggregate(n_all, 0D, (a, x) -> a + x) - if(best is null, 0, 1) + {size}))"))
    for key, above in (("domain", "p_all"), ("host", "p_domain")):
        overall = overall.withColumn(f"p_{key}", F.expr(
            f"transform(array({above}), above -> transform(n_{key}, (n, i) -> (n - {own} + {m} * above[i])"
            f" / (aggregate(n_{key}, 0D, (a, x) -> a + x) - if(best is null, 0, 1) + {m})))[0]"))
    # How often a language's pages declare this value or have this suffix, against all pages.
    said = " + ".join(
        f"ln((n_{key}[i] - {own} + {m} * aggregate(n_{key}, 1D, (a, x) -> a + x)"
        f" / (aggregate(n_all, 1D, (a, x) -> a + x))) / (n_all[i] - {own} + {m}))" for key in ("declared", "suffix"))
    scored = overall.withColumn("scores", F.expr(
        f"transform(array(p_host), share -> transform(likelihood, (l, i) -> "
        f"struct({TEXT_WEIGHT} * l + {said} + ln(share[i]) as score, -i as i)))[0]"))
    top = scored.withColumn("top", F.array_max("scores"))
    names = F.array(*map(F.lit, langs))
    return top.select(
        "page_id", "host", "declared", F.get(names, F.col("best")).alias("text_lang"),
        F.get(names, -F.col("top.i")).alias("lang"),
        F.expr("1 / aggregate(scores, 0D, (a, s) -> a + exp(s.score - top.score))").alias("probability"))


def _known_sample(known: DataFrame, most: int) -> DataFrame:
    """At most ``most`` texts of each language, those whose doc_id hashes lowest.

    Texts that cannot be among them are left out by their hash before any are sorted.
    """
    texts = known.where("lang is not null").select("doc_id", "lang", "text", (
        F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5).alias("place"))
    counts = broadcast_if_small(texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    order = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    return (texts.join(counts, "lang").where(F.col("place") * F.col("texts") <= 2 * most + 20)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("lang", "text"))


def _text_evidence(pages: DataFrame, models: dict, langs: list[str], table: np.ndarray) -> DataFrame:
    """page_id, host, declared, log-likelihood of the main text per language, and the best one's index."""
    shared = pages.sparkSession.sparkContext.broadcast((np.stack([models[m] for m in langs]), table))

    def run(batches):
        known, symbols = shared.value
        for batch in batches:
            declared, texts = [], []
            for html in batch.column("html"):
                html = html.as_py() or ""
                found = _DECLARED.search(html)
                declared.append(found[1].lower() if found else None)
                texts.append(main_text(html))
            data, offsets = utf8(pa.array(texts, pa.string()))
            scores = np.zeros((len(texts), len(langs)))
            for first, end in chunks(offsets):
                part = offsets[first:end + 1] - offsets[first]
                codes = _symbols(data[offsets[first]:offsets[end]], part, symbols)
                for i in range(first, end):
                    scores[i] = known[:, codes[part[i - first]:part[i - first + 1]]].sum(1, dtype=float)
            best = pa.array(scores.argmax(1), pa.int32(), mask=np.diff(offsets) == 0)
            flat = pa.array(scores.ravel())
            ends = pa.array(np.arange(0, scores.size + 1, len(langs)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("_host"), pa.array(declared, pa.string()),
                 pa.ListArray.from_arrays(ends, flat), best], ["page_id", "host", "declared", "likelihood", "best"])

    return map_batches(pages.select("page_id", "_host", "html"), run,
                       "page_id long, host string, declared string, likelihood array<double>, best int")


def web_page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every web page, with the documents as texts of known language."""
    return page_languages(read(spark, base, "pages"), read(spark, base, "documents"))
